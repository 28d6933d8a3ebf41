"""Self-join of a corpus on the Jaccard similarity of word shingles.

Identical texts are deduplicated first. A MinHash LSH forest generates candidate pairs among the distinct texts,
and each pair is verified against the full shingle sets. Tasks emit only each text's link count and a spanning
tree of the links, so the output grows linearly with the size of a near-duplicate cluster.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, md5, min_by, monotonically_increasing_id, unhex

from fundatlas.functions.names import column
from fundatlas.llm.arrays import iter_text_slices, rebatch_by_key
from fundatlas.llm.batches import with_small_arrow_batches
from fundatlas.llm.columns import pack_columns, unpack_columns
from fundatlas.llm.forest import (
    SearchParams,
    partition_by_tile,
    iter_candidate_pairs,
    search_forest,
    hash_shingles,
    compute_tree_labels,
)
from fundatlas.operators.graph import connected_components, label_components
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.skew import broadcast_if_small, lookup, with_group_aggregates
from fundatlas.session import register_pickle_by_value
from fundatlas.workspace import materialize

register_pickle_by_value(__name__)

# Above this many candidate pairs per text, a matrix product is faster than pairwise set intersections.
DENSE_PAIRS_PER_TEXT = 8

_DOCUMENT_KEYS = ["doc_id", "digest"]
_TEXT_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2048


class SimilarityConfig(NamedTuple):
    """Similarity and LSH settings. ``recall`` is the target fraction of matching pairs that become candidates."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    n_trees: int = 32


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shingle_counts = np.zeros(len(batch), np.int64)
        labels = np.zeros((len(batch), config.n_trees), np.int64)
        for rows, texts in iter_text_slices(batch["text"]):
            shingles = hash_shingles(texts, config.shingle_words)
            shingle_counts[rows], labels[rows] = shingles.lengths, compute_tree_labels(
                shingles, config.n_trees
            )
        label_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * config.n_trees, labels.ravel()
        )
        yield batch.select(_DOCUMENT_KEYS).append_column(
            "n_shingles", pa.array(shingle_counts)
        ).append_column("labels", label_lists)


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for each given pair of ``sets``, which are sorted arrays."""
    set_ids, matrix_rows = np.unique(np.concatenate([left, right]), return_inverse=True)
    if len(left) <= DENSE_PAIRS_PER_TEXT * len(set_ids):
        return np.array(
            [
                len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                for i, j in zip(left, right)
            ]
        )

    selected_sets = [sets[set_id] for set_id in set_ids]
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(selected_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    n_columns = int((doc_freqs > 1).sum())
    rows = np.repeat(
        np.arange(len(set_ids)), [len(hashes) for hashes in selected_sets]
    )[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    counts = np.zeros(len(left), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(set_ids), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence @ incidence.T)[
            matrix_rows[: len(left)], matrix_rows[len(left) :]
        ].astype(np.int64)
    return counts


def _verify_candidates(
    batches: Iterator[pa.RecordBatch],
    config: SimilarityConfig,
    search_params: SearchParams,
) -> Iterator[pa.RecordBatch]:
    """Check exact Jaccard similarity and yield each matched text's linked document count and component root per tile."""
    for tiles in rebatch_by_key(batches, "tile", _TEXT_BATCH_SIZE):
        shingle_sets = []
        for _, texts in iter_text_slices(tiles["text"]):
            shingles = hash_shingles(texts, config.shingle_words)
            for hashes in map(
                np.sort, np.split(shingles.values, shingles.offsets[1:-1])
            ):
                shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        left, right = map(
            np.concatenate, zip(*iter_candidate_pairs(tiles, search_params))
        )
        tile = tiles["tile"].to_numpy()[left]
        boundaries = np.flatnonzero(tile[1:] != tile[:-1]) + 1
        overlaps = np.concatenate(
            [
                intersection_sizes(shingle_sets, *pairs)
                for pairs in zip(
                    np.split(left, boundaries), np.split(right, boundaries)
                )
            ]
        )
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        is_match = (
            overlaps / (sizes[left] + sizes[right] - overlaps) >= config.threshold
        )
        left, right = left[is_match], right[is_match]

        copies = tiles["copies"].to_numpy()
        n_links = np.zeros(len(tiles), np.int64)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = tiles["text_id"].take(label_components(left, right, len(tiles)))
        links = pa.record_batch(
            {"text_id": tiles["text_id"], "root": roots, "n_links": n_links}
        )
        yield links.filter(pa.array(n_links > 0))


def _document_key_columns(doc_id: str, text: str) -> dict[str, Column]:
    return {
        "doc_id": column(doc_id).cast("long"),
        "digest": unhex(md5(column(text).cast("string"))),
    }


def _find_verified_links(
    corpus: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find and verify candidate pairs among the distinct ``texts``. Only texts with a candidate are fetched."""
    signatures = texts.select("text_id", "n_shingles", "labels", "copies")
    members, search_params = search_forest(
        signatures, config.threshold, config.recall, config.n_trees
    )
    candidate_keys = materialize(
        texts.select(*_DOCUMENT_KEYS, "text_id").join(members, "text_id", "semi"),
        "candidates",
    )
    candidate_texts = join_on_keys(
        corpus, broadcast_if_small(candidate_keys), _DOCUMENT_KEYS, "inner"
    ).select("text_id", "text")
    links = partition_by_tile(
        members.join(candidate_texts.dropDuplicates(["text_id"]), "text_id")
    ).mapInArrow(
        lambda batches: _verify_candidates(batches, config, search_params),
        "text_id long, root long, n_links long",
    )
    return materialize(links, "links")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``class_id``, ``n_links`` and ``component`` (null if unlinked) for each row."""
    if not (
        0 < config.threshold <= 1 and 0 < config.recall < 1 and config.shingle_words > 0
    ):
        raise ValueError(
            f"{config} needs a threshold in (0, 1], a recall in (0, 1) and a word per shingle"
        )
    corpus = pack_columns(
        docs, **_document_key_columns(doc_id, text), text=column(text).cast("string")
    ).drop("row")
    signatures = with_small_arrow_batches(corpus).mapInArrow(
        lambda batches: _compute_signatures(batches, config),
        "doc_id long, digest binary, n_shingles long, labels array<long>",
    )
    signatures = materialize(signatures, "signatures")
    texts = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "labels")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    # Materialize before use so that a task retry cannot assign different ids.
    texts = materialize(
        texts.withColumn("text_id", monotonically_increasing_id()), "distinct-texts"
    )

    links = _find_verified_links(corpus, texts, config)
    components = connected_components(
        links.filter("text_id <> root").select("text_id", "root")
    )
    linked_texts = (
        texts.join(
            links.groupBy("text_id").agg(F.sum("n_links").alias("n_links")),
            "text_id",
            "left",
        )
        .filter("copies > 1 OR n_links > 0")
        .join(components.toDF("text_id", "component"), "text_id", "left")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "nvl(component, text_id) AS component",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
    )
    clusters = with_group_aggregates(
        linked_texts, ["component"], class_id=F.min("doc_id")
    ).drop("doc_id")
    return lookup(
        signatures.select(*_DOCUMENT_KEYS), materialize(clusters, "classes"), "digest"
    ).selectExpr(
        *_DOCUMENT_KEYS,
        "nvl(class_id, doc_id) AS class_id",
        "nvl(n_links, 0) AS n_links",
        "component",
    )


def find_jaccard_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their full shingle sets meets the threshold.
    ``n_links`` counts a document's linked documents, including exact duplicates. A cluster is a connected
    component of the link graph, and ``class_id`` is its smallest document id. Words are split on ASCII
    whitespace and compared without normalization.

    A text with fewer words than the shingle size yields one shingle. Null texts and texts without words
    have no links. Repeated rows count as exact duplicates. A row with a null id is linked as usual but
    never supplies the ``class_id``. Other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, config, doc_id, text).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per cluster from ``find_jaccard_clusters``, choosing the smallest id."""
    linked_docs = _cluster_documents(docs, config, doc_id, text).filter("n_links > 0")
    linked_docs = linked_docs.selectExpr(
        *_DOCUMENT_KEYS, "component", "doc_id <=> class_id AS is_first"
    ).distinct()
    linked_docs = broadcast_if_small(materialize(linked_docs, "near-copies"))
    packed_docs = pack_columns(docs, **_document_key_columns(doc_id, text))
    representatives = join_on_keys(
        packed_docs, linked_docs.filter("is_first"), _DOCUMENT_KEYS, "inner"
    ).groupBy("component")
    singletons = join_on_keys(packed_docs, linked_docs, _DOCUMENT_KEYS, "anti")
    return unpack_columns(
        singletons.select("row").union(
            representatives.agg(min_by("row", "digest").alias("row")).select("row")
        ),
        {},
    )
