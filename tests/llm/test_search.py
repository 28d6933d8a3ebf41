"""Tests comparing block-max search with brute-force scoring of every query-vector pair."""

import math
import random

import pyarrow as pa
import pytest

from fundatlas.llm import search
from fundatlas.llm.queries import nearest_embeddings
from fundatlas.llm.search import Shard, build_block_index, quantize, top_k
from tests.llm.corpus import with_colliding_columns
from tests.support.results import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import make_df

VECTORS_SCHEMA = "vec_id long, weights array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings, nearest_embeddings(spark, sample_dir), sample_dir
    )


@pytest.mark.parametrize(
    "weights", [[-1, 0, 0, 1], [-70_001, 3, 70_003], [-(2**29) - 1, 1, 2**29 + 3]]
)
def test_sharded_top_k_handles_ties_duplicates_uneven_lengths_and_large_weights(
    spark, monkeypatch, weights
):
    monkeypatch.setattr(search, "DOCUMENTS_PER_SHARD", 70)
    monkeypatch.setattr(search, "QUERIES_PER_GROUP", 9)
    rng = random.Random(1)
    vectors = [
        (vec_id, rng.choices(weights, k=rng.choice([0, 3, 5, 5])))
        for vec_id in range(-50, 150)
    ]
    queries = [*vectors[::7], (999, [1] * 9)]
    index = build_block_index(
        with_colliding_columns(make_df(spark, VECTORS_SCHEMA, *vectors, vectors[3])),
        block_size=4,
    )
    result_df = top_k(
        index,
        with_colliding_columns(make_df(spark, VECTORS_SCHEMA, *queries, queries[0])),
        5,
    )
    assert_same_rows(
        result_df, list(brute_force_top_k(queries, [*vectors, vectors[3]], 5))
    )


def test_prunes_blocks_with_low_upper_bound(spark):
    clustered_vectors = [
        (n, [100 + n % 7 if term == n // 100 else 1 for term in range(10)])
        for n in range(1000)
    ]
    blocks = build_block_index(
        make_df(spark, VECTORS_SCHEMA, *clustered_vectors), block_size=10
    ).toArrow()
    shard = Shard(blocks, pa.chunked_array([[clustered_vectors[450][1]]]))
    ids, scores, n_scored = shard.search(shard.queries[0], 5, 450)
    assert list(zip(ids, scores)) == [
        hit[2:]
        for hit in brute_force_top_k([clustered_vectors[450]], clustered_vectors, 5)
    ]
    assert n_scored <= 10 < len(blocks) == 100


def test_excludes_invalid_vectors(spark):
    invalid_rows = [
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings = make_df(
        spark,
        "vec_id long, embedding array<float>",
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        *invalid_rows,
    )
    vectors = quantize(with_colliding_columns(embeddings))
    assert_same_rows(vectors, [(0, [128, -1]), (1, [256, 256])])
    assert_same_rows(
        top_k(build_block_index(vectors), vectors, 5),
        [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)],
    )


def test_handles_empty_and_single_row_input(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA)
    single_row_df = make_df(spark, VECTORS_SCHEMA, (1, [2]))
    index = build_block_index(single_row_df)
    assert (
        collect_rows(top_k(build_block_index(empty_df), single_row_df, 1))
        == collect_rows(top_k(index, empty_df, 1))
        == []
    )
    assert collect_rows(top_k(index, single_row_df, 1)) == [] and collect_rows(
        top_k(index, single_row_df, 1, exclude_own=False)
    ) == [(1, 1, 1, 4)]
