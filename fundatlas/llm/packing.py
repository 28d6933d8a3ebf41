"""Pack documents into training sequences with the minimum bin slack heuristic.

Each document is split into full-length chunks and a shorter remainder. Bin packing runs on the histogram
of chunk lengths, which has at most ``capacity`` entries regardless of corpus size. Spark then ranks
the chunks of each length and joins them to their slots, so the result does not depend on how
the input is partitioned.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from fundatlas.functions.names import column
from fundatlas.llm.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    ranges,
)
from fundatlas.llm.batches import with_small_arrow_batches
from fundatlas.llm.columns import pack_columns, unpack_columns
from fundatlas.llm.tokens import broadcast_encoder
from fundatlas.session import register_pickle_by_value
from fundatlas.workspace import materialize

register_pickle_by_value(__name__)

DEFAULT_SEQUENCE_LENGTH = 1024

_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and
    ``token_ids`` (little-endian 32-bit integers). A null or empty text yields one chunk containing ``end_id``.
    Every row is treated as a document, including duplicates and rows with null ids. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids in encoder().encode(batch["text"]):
                ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                doc_tokens = ids.lengths + 1
                n_chunks = -(-doc_tokens // capacity)
                doc_indices = np.repeat(np.arange(ids.n_rows), n_chunks)
                starts = capacity * ranges(np.zeros_like(n_chunks), n_chunks)
                lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
                token_ids = to_binary_array(
                    RaggedArray(
                        ids_with_eos.view(np.uint8), 4 * lengths_to_offsets(lengths)
                    )
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "token_ids": token_ids.cast(pa.binary()),
                    }
                )

    texts = docs.select(
        column(doc_id).cast("long").alias("doc_id"),
        column(text).cast("string").alias("text"),
    )
    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    return with_small_arrow_batches(texts).mapInArrow(chunk_batches, schema)


def closest_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths from ``length_counts`` with the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Lengths are tried in the
    order of ``length_counts``, and backtracking uses as few of the later ones as possible.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length, count in length_counts.items():
        if length > capacity or not count:
            continue
        history.append((length, reachable))
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= (reachable << group_size * length) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def iter_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield the packing patterns (multisets of lengths) that cover a histogram, each with its sequence count.

    Each pattern starts with the longest remaining chunk and prefers long chunks for the rest, which
    reserves short chunks for the gaps that only they can fill.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + closest_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= n_sequences * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the lookup table that maps each chunk length and rank range to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in iter_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + n_sequences * count
            slots.append(
                dict(
                    zip(
                        _SLOT_FIELDS,
                        (
                            length,
                            next_rank[length],
                            end_rank,
                            count,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length], offset = end_rank, offset + count * length
        first_sequence += n_sequences
    return pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SLOT_FIELDS)
    )


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Rank the n chunks of each length from 0, using sqrt(n) buckets so that no single task processes them all."""
    n_buckets = ", ".join(
        str(math.isqrt(histogram.get(length, 1))) for length in range(capacity + 1)
    )
    bucketed = chunks.withColumn(
        "bucket", expr(f"pmod(draw, array({n_buckets})[int(length)])")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    buckets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("draw", xxhash64("row"))
    )
    return bucketed.join(buckets, ["length", "bucket"]).withColumn(
        "rank", col("before") + row_number - 1
    )


def pack_chunks(
    chunks: DataFrame, *, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length`` columns.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Duplicate chunks each get their
    own slot, and empty input returns no rows. Other columns pass through one shuffle and are preserved unless
    they share a name with an output column. Raises ``ValueError`` if a length is outside 1 to ``capacity``.
    """
    chunks = materialize(chunks, "pieces")
    histogram = dict(
        chunks.groupBy("length").count().orderBy("length").limit(capacity + 1).collect()
    )
    if not set(histogram) <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    packed_rows = pack_columns(
        chunks, length=col("length"), draw=xxhash64("doc_id", "start")
    )
    slots = broadcast(
        chunks.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    )
    assigned = _rank_within_length(packed_rows, histogram, capacity).join(
        slots, expr("length = slot_length AND rank >= first_rank AND rank < end_rank")
    )
    return unpack_columns(
        assigned,
        {
            "sequence_id": expr(
                "first_sequence + (rank - first_rank) DIV per_sequence"
            ),
            "offset": expr(
                "first_offset + (rank - first_rank) % per_sequence * length"
            ),
        },
    )


def assemble_sequences(
    chunks: DataFrame, *, capacity: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the chunks' ``doc_ids`` and ``offsets``, and ``token_ids``.
    Token ids are padded to ``capacity`` with ``pad_id``, unless the token count is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        ),
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    n_bytes = expr(f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, n_bytes, lit(pad_id.to_bytes(4, "little"))).alias("token_ids"),
    )
