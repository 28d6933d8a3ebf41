"""Tests comparing token ids with the reference tokenizer and sequence packing with brute-force subset search."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundatlas.llm.packing import (
    assemble_sequences,
    closest_subset_sum,
    tokenize_and_chunk,
    iter_packing_patterns,
    pack_chunks,
)
from fundatlas.llm.queries import packed_pieces
from fundatlas.llm.tokens import DEFAULT_VOCABULARY, TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.results import assert_same_rows, collect_rows, read_parquet_rows
from tests.support.tables import make_df

PIECES_SCHEMA = "doc_id long, start long, length long"
FRAGMENTS = [
    *" \t\n\r\xa0 　\x85\x1c'.,!<|1é中😀",
    " ",
    " ",
    "a",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=5)


def definition(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("vocabulary", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_fragment_encoding_matches_reference_tokenizer(vocabulary):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(definition(vocabulary))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)]
    encoded = TextEncoder(definition(vocabulary)).encode(pa.array(texts))
    actual = [
        token_ids.tolist()
        for _, ids in encoded
        for token_ids in np.split(ids.values, ids.offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 60))
def test_closest_subset_sum_matches_brute_force(histogram, capacity):
    sums = (
        np.dot(list(histogram), counts)
        for counts in product(*(range(count + 1) for count in histogram.values()))
    )
    subset = closest_subset_sum(histogram, capacity)
    assert subset <= Counter(histogram) and sum(subset.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_packing_uses_each_chunk_once_with_bounded_pattern_count(base_histogram, scale):
    histogram = {length: count * scale for length, count in base_histogram.items()}
    packed_counts = Counter()
    patterns = list(iter_packing_patterns(histogram, 40))
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram) and len(patterns) <= 40


def test_edge_case_documents_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(2), 30_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    chunks_df = tokenize_and_chunk(
        with_colliding_columns(documents(spark, rows)), capacity=100
    )
    packed_df = pack_chunks(with_colliding_columns(chunks_df), capacity=100)
    sequences = {}
    for sequence_id, n_tokens, _, _, token_ids in collect_rows(
        assemble_sequences(packed_df, capacity=100, pad_id=7)
    ):
        sequences[sequence_id] = ids = np.frombuffer(token_ids, "<u4").tolist()
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
    actual = [
        (doc_id, start, sequences[sequence_id][offset : offset + length])
        for doc_id, start, length, *_, sequence_id, offset in collect_rows(packed_df)
    ]
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + 100])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    ]
    assert_same_rows(actual, expected)


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    sequences = assemble_sequences(
        pack_chunks(tokenize_and_chunk(documents(spark, [None] * 4)))
    )
    assert collect_rows(sequences.select("offsets", "token_ids")) == [
        ([0, 1, 2, 3], bytes(16))
    ]


def test_finds_exact_packing_missed_by_greedy_regardless_of_partitioning(spark):
    chunks_df = make_df(
        spark,
        PIECES_SCHEMA,
        *((doc_id, 0, length) for doc_id, length in enumerate([5, 4, 3, 3, 3, 2] * 50)),
    )
    packed_df = pack_chunks(chunks_df, capacity=10)
    assert_same_rows(
        packed_df.groupBy("sequence_id").sum("length"),
        [(sequence_id, 10) for sequence_id in range(100)],
    )
    assert_same_rows(
        pack_chunks(chunks_df.repartition(5), capacity=10), collect_rows(packed_df)
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        assemble_sequences(
            pack_chunks(tokenize_and_chunk(documents(spark, [])))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(make_df(spark, PIECES_SCHEMA, (1, 0, 11)), capacity=10)


def test_packs_sample_documents_with_low_padding_overhead(spark, sample_dir, ids_of):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_parquet_rows(f"{sample_dir}/documents.parquet")
    }
    doc_positions = defaultdict(list)
    sequence_positions = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_rows(packed_pieces(spark, sample_dir)):
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(tokens_by_doc[doc_id])
        doc_positions[doc_id] += range(start, start + length)
        sequence_positions[sequence_id] += range(offset, offset + length)
    assert all(
        sorted(doc_positions[doc_id]) == list(range(len(ids)))
        for doc_id, ids in tokens_by_doc.items()
    )
    assert all(
        sorted(positions) == list(range(min(len(positions), 1024)))
        for positions in sequence_positions.values()
    )
    assert (
        sum(map(len, tokens_by_doc.values())) / (1024 * len(sequence_positions)) >= 0.99
    )
