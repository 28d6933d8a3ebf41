"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension is treated as a term with an integer weight. The index splits documents into blocks
of consecutive ids, and each block stores per-term min/max weights and a forward index of its documents.
A query computes an upper bound per block from those weights, scores blocks in descending order of bound,
and stops when the next bound is below its k-th score.

Blocks are partitioned into shards and queries into groups, both of bounded size. Each task searches one
shard for one query group, so neither side is broadcast or has to fit in memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
)

from fundatlas.functions.names import column
from fundatlas.llm.arrays import lengths_to_offsets
from fundatlas.session import register_pickle_by_value
from fundatlas.workspace import materialize

register_pickle_by_value(__name__)

DOCUMENTS_PER_SHARD = 8192
QUERIES_PER_GROUP = 8192


def quantize(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    scale: int = 256
) -> DataFrame:
    """Return ``vec_id`` and integer ``weights``, quantizing each component as ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Other columns
    are ignored.
    """
    components = column(embedding).cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(column(vec_id).isNotNull() & is_finite).select(
        column(vec_id).cast("long").alias("vec_id"),
        transform(components, lambda x: floor(scale * x)).alias("weights"),
    )


def _to_padded_matrix(lists: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix with at least ``min_width`` columns."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        weights = _to_padded_matrix(pa.chunked_array([batch["weights"]]), 1)
        starts = np.arange(0, len(batch), block_size)
        width = weights.shape[1]
        row_offsets = np.append(starts, len(batch))
        term_offsets = lengths_to_offsets(np.full(len(starts), width))
        yield pa.record_batch(
            {
                "shard": batch["shard"].take(starts),
                "vec_ids": pa.ListArray.from_arrays(row_offsets, batch["vec_id"]),
                "maxima": pa.ListArray.from_arrays(
                    term_offsets, np.maximum.reduceat(weights, starts).ravel()
                ),
                "minima": pa.ListArray.from_arrays(
                    term_offsets, np.minimum.reduceat(weights, starts).ravel()
                ),
                "forward": pa.ListArray.from_arrays(row_offsets, batch["weights"]),
            }
        )


def build_block_index(vectors: DataFrame, *, block_size: int = 16) -> DataFrame:
    """Build a block-max index over all rows, using their ``vec_id`` and ``weights``.

    Returns a materialized table with one row per block: its ``shard``, its ``vec_ids``, the ``maxima`` and
    ``minima`` of each term, and the document weights as ``forward``. Pruning is most effective when weights
    are sparse or nearby ids have similar vectors; search results are exact either way.
    """
    n_shards = max(1, math.ceil(vectors.count() / DOCUMENTS_PER_SHARD))
    blocks = (
        vectors.select("vec_id", "weights")
        .repartitionByRange(n_shards, "vec_id")
        .sortWithinPartitions("vec_id")
        .withColumn("shard", spark_partition_id())
        .mapInArrow(
            lambda batches: _split_into_blocks(batches, block_size),
            "shard int, vec_ids array<long>, maxima array<long>, minima array<long>, forward array<array<long>>",
        )
    )
    return materialize(blocks, "block-index")


def _select_exact_dtype(queries: np.ndarray, documents: np.ndarray) -> type:
    """Return the fastest dtype that computes every inner product without rounding or overflow."""
    score_bound = (
        np.abs(queries, dtype=float).sum(axis=1).max()
        * np.abs(documents, dtype=float).max()
    )
    exact_bits = ((np.float32, 24), (np.float64, 52), (np.int64, 62))
    return next((dtype for dtype, bits in exact_bits if score_bound < 2**bits), object)


class Shard:
    """The in-memory blocks of one shard, stored in a dtype that gives exact scores for the given queries."""

    def __init__(self, blocks: pa.Table, queries: pa.ChunkedArray) -> None:
        documents = _to_padded_matrix(
            pa.chunked_array([blocks["forward"].combine_chunks().flatten()]), 1
        )
        width = documents.shape[1]
        queries = _to_padded_matrix(queries, width)[:, :width]
        dtype = _select_exact_dtype(queries, documents)
        self.queries = queries.astype(dtype)
        self.vec_ids = _to_padded_matrix(blocks["vec_ids"])
        block_sizes = blocks["vec_ids"].combine_chunks().value_lengths().to_numpy()
        self.is_filled = np.arange(self.vec_ids.shape[1]) < block_sizes[:, None]
        self.forward = np.zeros((*self.vec_ids.shape, width), dtype)
        self.forward[self.is_filled] = documents
        self.maxima, self.minima = (
            _to_padded_matrix(blocks[name], width).astype(dtype)
            for name in ("maxima", "minima")
        )

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` documents, and the number of blocks scored."""
        upper_bounds = self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(
            query, 0
        )
        pending = np.argsort(-upper_bounds)
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0, query.dtype)
        n_scored = 0
        while len(pending):
            # Double the batch size on each iteration to keep the number of array operations small.
            blocks = pending[: n_scored + 1]
            pending = pending[n_scored + 1 :]
            n_scored += len(blocks)
            ids = self.vec_ids[blocks].ravel()
            scores = self.forward[blocks].reshape(-1, len(query)) @ query
            is_candidate = self.is_filled[blocks].ravel()
            if excluded_id is not None:
                is_candidate &= ids != excluded_id
            if len(top_ids) == k:
                is_candidate &= scores >= top_scores[-1]
            ids = np.append(top_ids, ids[is_candidate])
            scores = np.append(top_scores, scores[is_candidate])
            top_indices = np.lexsort((ids, -scores))[:k]
            top_ids = ids[top_indices]
            top_scores = scores[top_indices]
            if len(top_indices) == k:
                margins = upper_bounds[pending] - top_scores[-1]
                pending = pending[
                    (margins > 0)
                    | ((margins == 0) & (self.vec_ids[pending, 0] < top_ids[-1]))
                ]
        return top_ids, top_scores.astype(np.int64), n_scored


def _search_shard(
    blocks: pa.Table, queries: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(blocks) and len(queries):
        shard = Shard(blocks, queries["weights"])
        for query_id, query in zip(queries["vec_id"].to_numpy(), shard.queries):
            ids, scores, _ = shard.search(query, k, query_id if exclude_own else None)
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(hits))))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def top_k(
    index: DataFrame, queries: DataFrame, k: int, *, exclude_own: bool = True
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` must have ``vec_id`` and ``weights``. With ``exclude_own``, documents with the query's id are
    excluded. Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them
    all. Shorter vectors are zero-padded. Duplicate documents are separate candidates; queries are
    deduplicated by id, keeping the maximum ``weights`` array. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(
        queries.groupBy("vec_id").agg(F.max("weights").alias("weights")), "queries"
    )
    n_groups = max(1, math.ceil(queries.count() / QUERIES_PER_GROUP))
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)

    blocks = index.withColumn("group", _explode_range(n_groups))
    keyed_queries = queries.withColumn("group", pmod(F.hash("vec_id"), lit(n_groups)))
    keyed_queries = keyed_queries.withColumn("shard", _explode_range(n_shards))
    hits = (
        blocks.groupBy("shard", "group")
        .cogroup(keyed_queries.groupBy("shard", "group"))
        .applyInArrow(
            lambda shard, group: _search_shard(shard, group, k, exclude_own),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
