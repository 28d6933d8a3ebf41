"""Cross-document deduplication of line blocks using pairwise alignment.

A *run* is the shortest window of consecutive lines, starting or ending at a given line, that meets the minimum
block length. Every line of a block is covered by a run within that block. Each document is paired with the
earliest document containing each of its runs, so a passage in n documents produces n - 1 pairs. Each pair is
aligned by patience diff on its line hashes, and unmatched lines are realigned to detect moved or repeated blocks.
The aligned blocks, and any runs split by the alignment, are removed from the later document. Once the lines are
hashed, only this last step processes the text itself.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fundatlas.functions.names import column
from fundatlas.functions.values import evaluate_once
from fundatlas.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from fundatlas.llm.columns import pack_columns, unpack_columns
from fundatlas.operators.skew import (
    broadcast_if_small,
    lookup,
    repartition_if_small,
    with_group_aggregates,
)
from fundatlas.session import register_pickle_by_value
from fundatlas.workspace import materialize

register_pickle_by_value(__name__)

# The document key includes a text hash because ids may not be unique.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_FIELDS = ("position", "number", "hash", "chars")
_RUN_FIELDS = (*_DOCUMENT_KEYS, "first_line", "last_line", "hash")
_BLOCK_FIELDS = (
    *_DOCUMENT_KEYS,
    "first_line",
    "last_line",
    "earlier_id",
    "earlier_first_line",
)
_LINE_WHITESPACE = " \t\v\f\r"


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        node = (pair, piles[pile_index - 1] if pile_index else None)
        pile_tops[pile_index : pile_index + 1], piles[pile_index : pile_index + 1] = [
            pair[1]
        ], [node]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_unique_lines(
    lines: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:stop])
    return {
        lines[index]: index for index in range(start, stop) if counts[lines[index]] == 1
    }


def patience_matches(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs aligned by patience diff, in ascending order on both sides.

    The common prefix and suffix are matched first. Among the remaining lines that occur once on each side,
    the longest common subsequence provides anchors, and the gaps between anchors are aligned the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, left_end, j, right_end = gaps.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if i == left_end or j == right_end:
            continue
        left_unique, right_unique = _index_unique_lines(
            left, i, left_end
        ), _index_unique_lines(right, j, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (index, right_unique[line])
                for line, index in left_unique.items()
                if line in right_unique
            ]
        )
        for anchor in anchors:
            matches.append(anchor)
            gaps.append((i, anchor[0], j, anchor[1]))
            i, j = anchor[0] + 1, anchor[1] + 1
        if anchors:
            gaps.append((i, left_end, j, right_end))
    return sorted(matches)


def matches_with_moves(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Extend ``patience_matches`` to every line of ``left`` that occurs in ``right``, sorted by left index.

    A single alignment cannot reorder or reuse lines, so unmatched lines are split in half and each half is
    aligned separately with its lines' first occurrences in ``right``. A line takes part in at most log n alignments.
    """
    first_index_by_line = {
        line: index for index, line in reversed(list(enumerate(right)))
    }
    matches = dict(patience_matches(left, right))
    pending = [
        [
            i
            for i, line in enumerate(left)
            if i not in matches and line in first_index_by_line
        ]
    ]
    while pending:
        left_indices = pending.pop()
        right_indices = sorted({first_index_by_line[left[i]] for i in left_indices})
        new_matches = patience_matches(
            [left[i] for i in left_indices], [right[j] for j in right_indices]
        )
        matches.update((left_indices[i], right_indices[j]) for i, j in new_matches)
        unmatched = [i for i in left_indices if i not in matches]
        pending += filter(
            None, (unmatched[: len(unmatched) // 2], unmatched[len(unmatched) // 2 :])
        )
    return sorted(matches.items())


def _iter_aligned_blocks(
    later: list[dict], earlier: list[dict]
) -> Iterator[list[tuple[dict, dict]]]:
    """Yield blocks of matched lines that are contiguous in both documents."""
    common_hashes = {line["hash"] for line in later} & {
        line["hash"] for line in earlier
    }
    later, earlier = (
        [line for line in lines if line["hash"] in common_hashes]
        for lines in (later, earlier)
    )
    matches = matches_with_moves(
        [line["hash"] for line in later], [line["hash"] for line in earlier]
    )

    def get_block_key(indexed_match: tuple[int, tuple[int, int]]) -> tuple[int, int]:
        match_index, (i, j) = indexed_match
        return later[i]["position"] - match_index, earlier[j]["position"] - match_index

    for _, block_matches in groupby(enumerate(matches), get_block_key):
        yield [(later[i], earlier[j]) for _, (i, j) in block_matches]


def _iter_line_lists(line_lists: pa.ListArray) -> Iterator[list[dict]]:
    """Yield each row's lines, converting only one document at a time to Python objects."""
    fields = [line_lists.values.field(name).to_numpy() for name in _LINE_FIELDS]
    offsets = line_lists.offsets.to_numpy()
    for start, stop in zip(offsets, offsets[1:]):
        yield [
            dict(zip(_LINE_FIELDS, line))
            for line in zip(*(field[start:stop].tolist() for field in fields))
        ]


def _find_duplicate_spans(
    later: list[dict], earlier: list[dict], runs: list[dict], min_block_chars: int
) -> Iterator[dict]:
    """Yield aligned blocks of at least ``min_block_chars`` characters, plus any shared ``runs`` they do not cover.

    The alignment splits a run when it matches one of its lines to a different occurrence in the earlier document.
    """
    aligned_spans = []
    for block in _iter_aligned_blocks(later, earlier):
        if sum(line["chars"] for line, _ in block) >= min_block_chars:
            (first, earlier_first), (last, _) = block[0], block[-1]
            line_range = {"first_line": first["number"], "last_line": last["number"]}
            aligned_spans.append(
                {**line_range, "earlier_first_line": earlier_first["number"]}
            )
    covered_lines = set()
    for span in aligned_spans + runs:
        line_numbers = range(span["first_line"], span["last_line"] + 1)
        if not covered_lines.issuperset(line_numbers):
            covered_lines.update(line_numbers)
            yield span


def _align_pairs(
    batches: Iterator[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema((name, pa.int64()) for name in _BLOCK_FIELDS)
    for batch in batches:
        blocks = []
        pairs = batch.select([*_DOCUMENT_KEYS, "earlier_id"]).to_pylist()
        line_iterators = _iter_line_lists(batch["lines"]), _iter_line_lists(
            batch["earlier_lines"]
        )
        for pair, runs, later, earlier in zip(pairs, batch["runs"], *line_iterators):
            blocks += (
                pair | span
                for span in _find_duplicate_spans(
                    later, earlier, runs.as_py(), min_block_chars
                )
            )
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _hash_runs(
    batches: Iterator[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Find and hash the runs in each document's shared lines, producing at most two runs per line."""
    for batch in filter(len, batches):
        lines, rows = (
            batch["lines"].flatten(),
            batch["lines"].value_parent_indices().to_numpy(),
        )
        position, line_number, line_hash, chars = (
            lines.field(name).to_numpy().astype(np.int64) for name in _LINE_FIELDS
        )
        index = np.arange(len(lines))
        offsets = lengths_to_offsets(chars)
        min_chars = max(min_block_chars, 1)
        forward_ends = np.searchsorted(offsets, offsets[:-1] + min_chars) - 1
        backward_starts = np.searchsorted(offsets, offsets[1:] - min_chars, "right") - 1
        is_new_run = forward_ends[backward_starts] != index
        first, last = np.append(index, backward_starts[is_new_run]), np.append(
            forward_ends, index[is_new_run]
        )
        in_bounds = (first >= 0) & (last < len(lines))
        first, last = first[in_bounds], last[in_bounds]
        is_contiguous = (rows[first] == rows[last]) & (
            position[last] - position[first] == last - first
        )
        first, last = first[is_contiguous], last[is_contiguous]

        hashes = np.zeros(len(first), np.uint64)
        for step in range((last - first).max(initial=0) + 1):
            active_runs = np.flatnonzero(first + step <= last)
            hashes[active_runs] = mix64(
                hashes[active_runs] * GOLDEN_GAMMA
                + line_hash[first[active_runs] + step].view(np.uint64)
            )
        doc_keys = (batch[name].take(rows[first]) for name in _DOCUMENT_KEYS)
        yield pa.record_batch(
            [*doc_keys, line_number[first], line_number[last], hashes.view(np.int64)],
            names=_RUN_FIELDS,
        )


def _long_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _document_key_columns(doc_id: str, text: str) -> dict[str, Column]:
    return {"doc_id": column(doc_id).cast("long"), "text_hash": xxhash64(column(text))}


def _find_shared_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Find lines that occur in multiple documents. ``number`` indexes all lines, ``position`` only non-blank ones."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
        )

    trimmed_lines = transform(
        split(column(text), "\n"), lambda line: btrim(line, lit(_LINE_WHITESPACE))
    )
    non_blank_lines = F.filter(
        transform(trimmed_lines, build_line_struct), lambda line: line.chars > 0
    )
    lines = (
        pack_columns(
            repartition_if_small(docs),
            **_document_key_columns(doc_id, text),
            lines=non_blank_lines,
        )
        .select(*_DOCUMENT_KEYS, posexplode_outer("lines").alias("position", "line"))
        .filter("doc_id IS NOT NULL AND position IS NOT NULL")
        .select(*_DOCUMENT_KEYS, "position", "line.*")
    )
    lines_with_id_range = with_group_aggregates(
        materialize(lines, "lines"),
        ["hash"],
        first_id=F.min("doc_id"),
        last_id=F.max("doc_id"),
    )
    return lines_with_id_range.filter("first_id < last_id").drop("first_id", "last_id")


def _find_overlapping_pairs(sequences: DataFrame, min_block_chars: int) -> DataFrame:
    """Pair each document with the earliest document containing each of its runs, collecting those ``runs`` per pair."""
    runs = sequences.mapInArrow(
        lambda batches: _hash_runs(batches, min_block_chars),
        _long_fields_ddl(_RUN_FIELDS),
    )
    runs_with_origin = with_group_aggregates(
        materialize(runs, "runs"),
        ["hash"],
        origin=F.min(struct("doc_id", "first_line")),
    )
    run = struct(
        "first_line", "last_line", col("origin.first_line").alias("earlier_first_line")
    )
    return (
        runs_with_origin.filter("origin.doc_id < doc_id")
        .groupBy(*_DOCUMENT_KEYS, col("origin.doc_id").alias("earlier_id"))
        .agg(sort_array(collect_set(run)).alias("runs"))
    )


def remove_duplicate_blocks(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_block_chars: int = 50,
    prefix: str = "",
) -> DataFrame:
    """Remove blocks of lines that also occur in a document with a smaller id.

    Lines are split on line feeds and trimmed before comparison. Consecutive lines totalling at least
    ``min_block_chars`` characters are removed if they are also consecutive in an earlier document, along with
    any blank lines inside an aligned block. This applies regardless of how many documents contain a block, or
    of its order and frequency in the later document. A line is always kept in the earliest document containing it.

    Every row is returned, with ``n_removed_lines`` and ``removed_blocks`` (zero-based ``first_line`` and
    ``last_line``, ``earlier_id`` and ``earlier_first_line``). Both columns are prefixed with ``prefix`` and
    overwrite existing columns of the same name; all others pass through. A fully duplicated text becomes blank.
    Null texts, empty texts and rows with a null id are unchanged. Rows with the same id are not deduplicated
    against each other, so duplicate rows get the same result. Empty input returns no rows.
    """
    shared_lines = _find_shared_lines(docs, doc_id, text)
    sequences = shared_lines.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set(struct(*_LINE_FIELDS))).alias("lines")
    )
    sequences = materialize(sequences, "line-sequences")
    pairs = _find_overlapping_pairs(sequences, min_block_chars).join(
        sequences, _DOCUMENT_KEYS
    )
    pairs = lookup(
        pairs,
        sequences.selectExpr("doc_id AS earlier_id", "lines AS earlier_lines"),
        "earlier_id",
        "inner",
    )
    blocks = pairs.mapInArrow(
        lambda batches: _align_pairs(batches, min_block_chars),
        _long_fields_ddl(_BLOCK_FIELDS),
    )
    block = struct(*_BLOCK_FIELDS[len(_DOCUMENT_KEYS) :])
    edits = materialize(
        blocks.groupBy(*_DOCUMENT_KEYS).agg(
            sort_array(collect_set(block)).alias("blocks")
        ),
        "blocks",
    )

    spans = transform("blocks", lambda span: sequence(span.first_line, span.last_line))
    removed_indices = array_distinct(flatten(spans)).cast("array<int>")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    is_edited = col("blocks").isNotNull()
    packed_docs = pack_columns(
        docs, **_document_key_columns(doc_id, text), text=column(text)
    )
    return unpack_columns(
        packed_docs.join(broadcast_if_small(edits), _DOCUMENT_KEYS, "left"),
        {
            text: when(
                is_edited, evaluate_once(split("text", "\n"), rebuild_text)
            ).otherwise(col("text")),
            f"{prefix}n_removed_lines": when(is_edited, size(removed_indices))
            .otherwise(0)
            .cast("long"),
            f"{prefix}removed_blocks": coalesce("blocks", array()),
        },
    )
