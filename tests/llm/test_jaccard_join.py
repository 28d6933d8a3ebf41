"""Test near-duplicate clusters and link counts against brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundatlas.llm import forest
from fundatlas.llm.arrays import strings_to_bytes, rebatch_by_key, hash_words
from fundatlas.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_clusters,
)
from fundatlas.llm.queries import near_copy_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
    words_of,
)
from tests.support.results import assert_same_rows, collect_rows, read_parquet_rows


def brute_force_jaccard_join(rows, threshold=0.8, n_words=5) -> list[tuple]:
    shingles = []
    for words in (words_of(text) for _, text in rows):
        shingles.append(
            {
                tuple(words[pos : pos + n_words])
                for pos in range(max(len(words) - n_words + 1, bool(words)))
            }
        )
    clusters = [{index} for index in range(len(rows))]
    n_links = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if (
            overlap
            and overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold
        ):
            n_links[i], n_links[j], merged = (
                n_links[i] + 1,
                n_links[j] + 1,
                clusters[i] | clusters[j],
            )
            for member in merged:
                clusters[member] = merged
    cluster_doc_ids = [
        {rows[member][0] for member in members} - {None} for members in clusters
    ]
    return [
        (row[0], min(doc_ids, default=None), count)
        for row, doc_ids, count in zip(rows, cluster_doc_ids, n_links)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=30), max_size=6))
def test_word_hashes_match_only_for_equal_words(texts):
    hashes = hash_words(strings_to_bytes(pa.array(texts, pa.string())))
    words = list(map(words_of, texts))
    assert hashes.lengths.tolist() == list(map(len, words))
    assert (
        len(set(zip(hashes.values, sum(words, []))))
        == len(set(hashes.values))
        == len(set(sum(words, [])))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5))
def test_rebatching_never_splits_a_key(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(3)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", batch_size)
    ]
    assert sum(rebatched, []) == sorted(keys) and sum(
        len(set(batch_keys)) for batch_keys in rebatched
    ) == len(set(keys))


def test_prefix_collision_rate_matches_recall_formula():
    texts = [
        " ".join(f"{pair}.{word}" for word in range(size))
        for pair in range(2000)
        for size in (84, 104)
    ]
    labels = forest.compute_tree_labels(
        forest.hash_shingles(strings_to_bytes(pa.array(texts)), 5), 4
    )
    for depth in (2, 5, 8):
        collisions = ((labels[::2] ^ labels[1::2]) >> 8 * (8 - depth) == 0).any(axis=1)
        assert np.mean(collisions) == pytest.approx(
            forest.collision_probability(0.8, depth, 4), abs=0.03
        )


def test_prefix_depth_decreases_only_as_needed_for_target_recall():
    similarity_counts = [
        {0.99: 100_000},
        {0.99: 100_000, 0.8: 500},
        {0.99: 100, 0.8: 500},
        {},
    ]
    assert [
        forest.depth_for_recall(counts, 8, 0.8, 0.99999, 32)
        for counts in similarity_counts
    ] == [8, 7, 5, 5]
    with pytest.raises(ValueError, match="cannot reach"):
        forest.depth_for_recall({}, 8, 0.1, 0.99999, 2)


def test_readme_documents_worst_case_recall_at_threshold():
    config = SimilarityConfig()
    depth = forest.depth_for_recall(
        {0.99: 100_000},
        forest.MAX_DEPTH,
        config.threshold,
        config.recall,
        config.n_trees,
    )
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert (
        depth == forest.MAX_DEPTH
        and f"{forest.collision_probability(config.threshold, depth, config.n_trees):.2%}"
        in readme
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(f"{sample_dir}/documents.parquet")
    ]
    assert_same_rows(
        near_copy_classes(spark, sample_dir), brute_force_jaccard_join(rows)
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=3, threshold=0.6)]
)
def test_large_cluster_across_chunks_counts_each_link_once(
    spark, nothing_is_small, monkeypatch, similarity
):
    monkeypatch.setattr(forest, "TEXTS_PER_CHUNK", 40)
    rng = random.Random(1)
    original = generate_text(rng, 200)
    texts = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3, 5, 12, 20]))
        for _ in range(300)
    ]
    rows = list(enumerate(texts + texts[:20]))
    expected = brute_force_jaccard_join(
        rows, similarity.threshold, similarity.shingle_words
    )
    assert_same_rows(
        find_jaccard_clusters(documents(spark, rows), similarity), expected
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    chain = [
        " ".join(f"w{word}" for word in range(size + 4)) for size in (64, 80, 100, 126)
    ]
    long_text = generate_text(rng, 60_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *chain,
                long_text,
                apply_random_edits(rng, long_text, 50),
                f"{long_text[:9000]} {generate_text(rng, 9000)}",
            ]
        )
    ]
    rows += [(90, "twice over"), (90, "twice over"), (90, "same id, other text")]
    rows += [(None, "twice\nover"), (None, "alone")]
    docs = with_colliding_columns(documents(spark, rows))
    expected = brute_force_jaccard_join(rows)
    assert [row[1:] for row in expected[16:20]] == [(16, 1), (16, 2), (16, 1), (19, 0)]
    assert_same_rows(find_jaccard_clusters(docs), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        list(
            {
                row
                for row, assignment in zip(rows, expected)
                if assignment[0] == assignment[1]
            }
        ),
    )


def test_handles_empty_input(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
