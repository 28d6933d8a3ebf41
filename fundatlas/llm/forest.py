"""A MinHash LSH forest that generates candidate pairs of texts with similar word shingles.

In each tree, a text's label is eight one-byte MinHash values. Sorted by label, a tree's leaves form a
prefix trie, where a bucket is a range of adjacent leaves with the same prefix. Collisions between adjacent
leaves give an estimate of the corpus's similarity distribution. Starting from the maximum depth, the
prefix length is reduced until the expected recall for that distribution meets the target.

Candidate pairs are never materialized as rows. Each bucket is split into tiles of bounded size, and tasks
process a tile's pairs as arrays. A pair that collides in several trees is assigned to the first of them,
so it is emitted exactly once.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from fundatlas.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    iter_bounded_slices,
    mix64,
    lengths_to_offsets,
    ranges,
    rebatch_by_key,
    hash_words,
)
from fundatlas.operators.skew import with_group_aggregates
from fundatlas.session import get_static_partition_count, register_pickle_by_value
from fundatlas.workspace import materialize

register_pickle_by_value(__name__)

MAX_DEPTH = 8

# A tile compares two chunks of a bucket. These are the approximate size limits per chunk.
TEXTS_PER_CHUNK = 1024
SHINGLES_PER_CHUNK = 1_000_000

_PAIR_BATCH_SIZE = 1 << 16
_LEAF_BATCH_SIZE = 4096
# A two-chunk tile cross-joins its lower and upper sides. A single-chunk tile is a self-join.
_LOWER, _BOTH, _UPPER = -1, 0, 1


class SearchParams(NamedTuple):
    """Candidate criteria: a common prefix of ``depth`` values in some tree and ``min_agreement`` equal values overall."""

    depth: int
    min_agreement: int


def hash_shingles(texts: RaggedArray, n_words: int) -> RaggedArray:
    """Compute a 64-bit hash per shingle of ``n_words`` words. A shorter text yields one shingle, or none if it has no words."""
    words = hash_words(texts)
    padding = n_words - 1
    padded = np.zeros(len(words.values) + padding * (words.n_rows + 1), np.uint64)
    starts = words.offsets[:-1] + padding * np.arange(words.n_rows)
    padded[ranges(starts, words.lengths)] = words.values
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(n_words):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    counts = np.maximum(words.lengths - padding, np.minimum(words.lengths, 1))
    return RaggedArray(
        mix64(hashes[ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def compute_tree_labels(shingles: RaggedArray, n_trees: int) -> np.ndarray:
    """Compute each text's MinHash signature, packed into one 64-bit label per tree."""
    multipliers = mix64(np.arange(1, n_trees * MAX_DEPTH + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    values = shingles.values.astype(np.uint32) | np.uint32(1)
    has_shingles = shingles.lengths > 0
    starts = shingles.offsets[:-1][has_shingles]
    permuted = np.empty_like(values)
    min_hashes = np.empty((len(multipliers), len(starts)), np.uint32)
    for multiplier, row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((shingles.n_rows, len(multipliers)), np.uint8)
    signatures[has_shingles] = mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)
    return signatures.view("<i8")


def collision_probability(similarity: float, depth: int, n_trees: int) -> float:
    """Return the probability that two texts share a prefix of ``depth`` values in at least one tree."""
    return 1 - (1 - similarity**depth) ** n_trees


def depth_for_recall(
    histogram: Mapping[float, int],
    observed_depth: int,
    threshold: float,
    recall: float,
    n_trees: int,
) -> int:
    """Return the largest prefix length that achieves ``recall``, given a histogram of observed similarities.

    Counts are weighted by inverse collision probability to account for missed pairs. One pair at the threshold
    is always included, so an empty histogram gives the depth at which even the least similar matches meet the target.
    """
    weighted_counts = [
        (threshold, 1.0),
        *(
            (s, n / collision_probability(s, observed_depth, n_trees))
            for s, n in histogram.items()
        ),
    ]
    for depth in range(MAX_DEPTH, 0, -1):
        if sum(
            n * collision_probability(s, depth, n_trees) for s, n in weighted_counts
        ) >= recall * sum(n for _, n in weighted_counts):
            return depth
    raise ValueError(
        f"{n_trees} trees cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def _min_matching_hashes(threshold: float, n_hashes: int, risk: float) -> int:
    """Return how many equal MinHash values to require, keeping the false negative rate at the threshold below ``risk``."""
    pmf = np.ones(1)
    for _ in range(n_hashes):
        pmf = np.convolve(pmf, [1 - threshold, threshold])
    return next(
        count
        for count, cumulative_prob in enumerate(accumulate(pmf))
        if cumulative_prob >= risk
    )


def _label_prefixes(labels: np.ndarray, depth: int) -> np.ndarray:
    return labels >> 8 * (MAX_DEPTH - depth)


def _find_matching_leaves(
    batches: Iterator[pa.RecordBatch], min_depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted leaves that share a prefix of at least ``min_depth`` values with an adjacent leaf.

    ``matched`` is the longest common prefix length. ``successor`` is the next leaf's text id if that leaf matches.
    """
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy()
        prefix_lengths = sum(
            _label_prefixes(labels[1:] ^ labels[:-1], depth) == 0
            for depth in range(1, MAX_DEPTH + 1)
        )
        successors = pa.array(
            np.roll(batch["text_id"], -1),
            mask=np.append(prefix_lengths < min_depth, True),
        )
        # Keep leaves at batch boundaries, since they may match a leaf in the adjacent batch.
        match_depths = np.maximum(
            np.append(prefix_lengths, MAX_DEPTH), np.append(MAX_DEPTH, prefix_lengths)
        )
        leaves = batch.append_column("matched", pa.array(match_depths)).append_column(
            "successor", successors
        )
        yield leaves.filter(pa.array(match_depths >= min_depth))


def _build_tries(texts: DataFrame, min_depth: int) -> DataFrame:
    leaves = texts.select(
        posexplode("labels").alias("tree", "label"), "text_id", "n_shingles"
    )
    tries = leaves.orderBy("tree", "label", "text_id").mapInArrow(
        lambda batches: _find_matching_leaves(batches, min_depth),
        f"{leaves.schema.toDDL()}, matched long, successor long",
    )
    return materialize(tries, "tries")


def _estimate_similarity_histogram(
    tries: DataFrame, min_depth: int, threshold: float, n_trees: int
) -> Counter[float]:
    """Count adjacent pairs by similarity, estimated from the number of trees in which they collide.

    In larger buckets, colliding texts are not always adjacent. This underestimates their similarity,
    which is conservative: it can only make the prefixes shorter than necessary.
    """
    pair_columns = ("text_id", "successor")
    histogram = Counter()
    pairs = tries.filter("successor IS NOT NULL").groupBy(
        least(*pair_columns), greatest(*pair_columns)
    )
    for n_matches, n_pairs in (
        pairs.agg(F.count("*").alias("n_matches"))
        .groupBy("n_matches")
        .count()
        .collect()
    ):
        histogram[
            min(max((n_matches / n_trees) ** (1 / min_depth), threshold), 1)
        ] += n_pairs
    return histogram


def _assign_tiles(tries: DataFrame, depth: int) -> DataFrame:
    """Split each bucket at ``depth`` into tiles, returning ``tile``, ``side``, ``tree`` and ``text_id``."""
    prefix = shiftright("label", 8 * (MAX_DEPTH - depth)).alias("prefix")
    buckets = with_group_aggregates(
        tries.filter(col("matched") >= depth).select(
            "tree", prefix, "text_id", "n_shingles"
        ),
        ["tree", "prefix"],
        size=F.count("*"),
        load=F.sum("n_shingles"),
        members=bit_xor(xxhash64("text_id")),
    )
    n_chunks = ceil(
        greatest(col("size") / TEXTS_PER_CHUNK, col("load") / SHINGLES_PER_CHUNK)
    )
    chunk = pmod(xxhash64("text_id"), "n_chunks")
    other_chunk = col("other_chunk")
    return (
        buckets.filter("size > 1")
        # Reuse one shuffle for both this aggregation and the join to the labels.
        .repartition("text_id")
        # Deduplicate buckets with identical members, since pairs are assigned only to the first tree.
        .groupBy("text_id", "members", n_chunks.alias("n_chunks"))
        .agg(F.min("tree").alias("tree"))
        .withColumn("other_chunk", explode(sequence(lit(0), col("n_chunks") - 1)))
        .select(
            xxhash64(
                "members", least(chunk, other_chunk), greatest(chunk, other_chunk)
            ).alias("tile"),
            when(chunk < other_chunk, _LOWER)
            .when(chunk > other_chunk, _UPPER)
            .otherwise(_BOTH)
            .alias("side"),
            "tree",
            "text_id",
        )
    )


def partition_by_tile(members: DataFrame) -> DataFrame:
    """Partition and sort tiles for ``iter_candidate_pairs``. Avoids coalescing, since byte size understates compute cost."""
    return members.repartition(
        get_static_partition_count(members.sparkSession), "tile"
    ).sortWithinPartitions("tile", "side")


def iter_candidate_pairs(
    tiles: pa.RecordBatch, search_params: SearchParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate pairs as left and right row indices. ``tiles`` must contain complete tiles."""
    tile, side, tree = (tiles[name].to_numpy() for name in ("tile", "side", "tree"))
    labels = tiles["labels"].flatten().to_numpy().reshape(len(tiles), -1)
    prefixes = np.ascontiguousarray(_label_prefixes(labels, search_params.depth).T)
    signatures = labels.view(np.uint8)

    rows = np.arange(len(tiles))
    tile_ends = np.searchsorted(tile, tile, "right")
    upper_offsets = lengths_to_offsets(side == _UPPER)
    pair_counts = np.select(
        [side == _BOTH, side == _LOWER],
        [tile_ends - rows - 1, upper_offsets[tile_ends] - upper_offsets[rows]],
    )
    for row_slice in iter_bounded_slices(
        lengths_to_offsets(pair_counts), _PAIR_BATCH_SIZE, len(tiles)
    ):
        left = np.repeat(rows[row_slice], pair_counts[row_slice])
        right = ranges(
            tile_ends[row_slice] - pair_counts[row_slice], pair_counts[row_slice]
        )
        for earlier_tree in range(tree[row_slice].max()):
            is_new_pair = (tree[left] <= earlier_tree) | (
                prefixes[earlier_tree][left] != prefixes[earlier_tree][right]
            )
            left = left[is_new_pair]
            right = right[is_new_pair]
        is_candidate = (signatures[left] == signatures[right]).sum(
            axis=1
        ) >= search_params.min_agreement
        yield left[is_candidate], right[is_candidate]


def _filter_candidate_members(
    batches: Iterator[pa.RecordBatch], search_params: SearchParams
) -> Iterator[pa.RecordBatch]:
    """Keep the members that appear in at least one of their tile's candidate pairs."""
    for tiles in rebatch_by_key(batches, "tile", _LEAF_BATCH_SIZE):
        has_candidate = np.zeros(len(tiles), bool)
        for left, right in iter_candidate_pairs(tiles, search_params):
            has_candidate[left] = has_candidate[right] = True
        yield tiles.filter(pa.array(has_candidate))


def search_forest(
    texts: DataFrame, threshold: float, recall: float, n_trees: int
) -> tuple[DataFrame, SearchParams]:
    """Return the tile members that have candidates, with all columns of ``texts``, and the search parameters used.

    ``texts`` must be a materialized table with ``text_id``, ``n_shingles`` and ``labels``.
    """
    min_depth = depth_for_recall({}, MAX_DEPTH, threshold, recall, n_trees)
    tries = _build_tries(texts, min_depth)
    histogram = _estimate_similarity_histogram(tries, min_depth, threshold, n_trees)
    search_params = SearchParams(
        depth=depth_for_recall(histogram, min_depth, threshold, recall, n_trees),
        min_agreement=_min_matching_hashes(
            threshold, n_trees * MAX_DEPTH, risk=(1 - recall) / 100
        ),
    )
    members = partition_by_tile(
        _assign_tiles(tries, search_params.depth).join(texts, "text_id")
    )
    candidates = members.mapInArrow(
        lambda batches: _filter_candidate_members(batches, search_params),
        members.schema,
    )
    return materialize(candidates, "tiles"), search_params
