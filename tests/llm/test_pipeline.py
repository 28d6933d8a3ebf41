"""End-to-end tests that run each corpus pipeline stage on the previous stage's output."""

import random
from collections import Counter

import corpus_pipeline
from fundatlas.workspace import materialize
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support.results import assert_same_rows, collect_rows


def test_each_stage_produces_expected_output(spark, data_dir):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, generate_text(rng, 150), "en", "web" if doc_id < 90 else None, 0)
        for doc_id in range(100)
    ]
    clean_rows.append((100, generate_text(rng, 20_000, "de"), "de", "books", None))
    unique_suffix = generate_text(rng, 40)
    dirty_rows = [
        (200, None, "en", "web"),
        (201, "12 34", None, "web"),
        (202, clean_rows[0][1], "en", "web"),
        (203, f"{clean_rows[1][1]}\n{unique_suffix}", "en", "web", 0),
        (204, f"{clean_rows[2][1]} thing", "en", "web"),
        clean_rows[3],
    ]
    docs, results = (
        with_colliding_columns(documents(spark, clean_rows + dirty_rows)),
        {},
    )
    docs = docs.selectExpr("*", "'mine' AS n_removed_lines", "'mine' AS copy_index")
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = [row[:5] for row in collect_rows(docs)]

    trimmed_row = (203, unique_suffix, "en", "web", len(unique_suffix))
    assert sorted(row[0] for row in results["language_id"]) == sorted(
        [*range(101), 3, 202, 203, 204]
    )
    assert_same_rows(
        results["line_dedup"],
        [*clean_rows, clean_rows[3], trimmed_row, (*dirty_rows[4], None)],
    )
    assert_same_rows(results["jaccard_join"], [*clean_rows, trimmed_row])
    copy_counts = Counter(row[0] for row in results["mixing"])
    assert (
        set(results["mixing"]) <= set(results["jaccard_join"])
        and sum(copy_counts[n] for n in range(90, 100)) > 15
    )
    assert (
        Counter(doc_id for doc_id, start, *_ in results["packing"] if start == 0)
        == copy_counts
    )


def test_packs_sample_documents_with_low_padding_overhead(spark, small_dir):
    sequence_lengths = [
        size
        for _, size in collect_rows(
            corpus_pipeline.run(spark, small_dir).groupBy("sequence_id").sum("length")
        )
    ]
    assert max(sequence_lengths) == 1024 and sum(sequence_lengths) >= 0.95 * 1024 * len(
        sequence_lengths
    )


def test_handles_empty_input(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
