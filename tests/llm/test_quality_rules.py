"""Tests for text quality metrics against a brute-force reference and robust estimation with injected outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fundatlas.llm.covariance import chi_squared_quantile, fit_robust_covariance
from fundatlas.llm.quality_rules import COUNTS, apply_quality_rules
from fundatlas.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
    words_of,
)
from tests.support.results import assert_same_rows, collect_rows, read_parquet_rows
from tests.support.tables import make_df


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_edge_case_metrics_match_reference(spark, nothing_is_small):
    rng = random.Random(3)
    text_at_repetition_limit = " ".join(
        ["a b c d e", *map(str, range(40)), "a b c d e"]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        "x " * 5,
        "a\n\na\r\na\n \n ",
        text_at_repetition_limit,
        generate_text(rng, 100_000),
    ]
    texts += ["".join(rng.choices("ab# \n", k=80)) for _ in range(30)]
    rows = [
        (doc_id, text, *rng.choices(["one", None], k=2))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[-1], (None, generate_text(rng, 50), "alone", "alone")]
    results = collect_rows(
        apply_quality_rules(with_colliding_columns(documents(spark, rows)))
    )
    assert_same_rows(
        [row[:7] for row in results],
        [(row[0], *reference_quality_metrics(row[1])) for row in rows],
    )
    assert all(
        kept is not None and not (failed and kept) for *_, failed, kept, _ in results
    )
    assert [row[7:] for row in results if row[0] is None] == [
        (True, pytest.approx(0, abs=1e-5))
    ]


def test_handles_empty_input(spark):
    result_df = apply_quality_rules(documents(spark, []), groups=[])
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", *COUNTS, "base_failed", "kept", "distance"],
        0,
    )


def test_detects_outliers_per_source(spark):
    rng = random.Random(4)
    styles_by_source = {
        "news": ["plain"] * 240 + ["marked"] * 50,
        "code": ["marked"] * 240 + ["plain"] * 50,
    }
    cases = [
        (source, style)
        for source, styles in styles_by_source.items()
        for style in styles
    ]
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(60, 200)).replace(
                " ", "&& " if style == "marked" else " "
            ),
            "en",
            source,
        )
        for doc_id, (source, style) in enumerate(cases)
    ]
    retained_df = (
        apply_quality_rules(documents(spark, rows)).filter("kept").select("doc_id")
    )
    assert Counter(cases[doc_id] for (doc_id,) in collect_rows(retained_df)) == {
        ("news", "plain"): 240,
        ("code", "marked"): 240,
    }


def test_robust_covariance_ignores_multivariate_outliers(spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[1, 0.95, 0], [0.95, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    outliers = rng.normal([2.5, 0.5, 3], 0.3, (800, 3))
    points = make_df(
        spark,
        "group string, vector array<double>",
        *(("g", point) for point in [*inliers, *outliers]),
    )
    ((centre, precision),) = collect_rows(
        fit_robust_covariance(points, [0.001] * 3).select("centre", "precision")
    )
    assert centre == pytest.approx([1, 2, 3], abs=0.1)
    assert np.linalg.inv(np.reshape(precision, (3, 3))) == pytest.approx(
        covariance, rel=0.1, abs=0.1
    )


def test_chi_squared_quantiles_match_published_values():
    assert [
        chi_squared_quantile(0.975, 6),
        chi_squared_quantile(0.5, 1),
    ] == pytest.approx([14.449, 0.455], abs=1e-3)


def test_sample_metrics_match_reference_and_high_quality_documents_are_retained(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(f"{sample_dir}/documents.parquet")
    }
    high_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(f"{sample_dir}/labels.parquet")
        if row["quality"]
    }
    results = collect_rows(quality_verdicts(spark, sample_dir))
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:7] for row in results], expected)
    kept_flags = [
        kept
        for doc_id, *_, failed, kept, _ in results
        if doc_id in high_quality_ids and not failed
    ]
    assert sum(kept_flags) / len(kept_flags) >= 0.99
