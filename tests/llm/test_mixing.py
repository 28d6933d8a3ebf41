"""Tests for Poisson sampling and mixing sources to target proportions."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from fundatlas.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from fundatlas.llm.queries import mixed_documents
from tests.llm.corpus import documents, with_colliding_columns
from tests.support.results import assert_same_rows, collect_rows
from tests.support.settings import FORCE_SHUFFLE_CONF, changed_settings
from tests.support.tables import make_df


def test_poisson_quantile_is_exact_even_at_large_rates(spark):
    def reference_quantile(rate, probability):
        pmf = (
            math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
            for count in range(10_000)
        )
        return (
            next(
                count for count, cdf in enumerate(accumulate(pmf)) if cdf > probability
            )
            if rate
            else 0
        )

    cases = [
        (rate, probability)
        for rate in (0.0, 0.01, 1.0, 7.5, 5000.0)
        for probability in (1e-9, 0.2, 0.5, 0.995, 1 - 1e-9)
    ]
    quantiles_df = make_df(spark, "rate double, u double", *cases).select(
        "*", poisson_quantile(col("rate"), col("u"))
    )
    assert sorted(collect_rows(quantiles_df)) == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_computes_sampling_rates_from_source_sizes_and_weights(spark):
    docs = documents(
        spark,
        [(1, "x" * 79, None, "web"), (2, None, None, "web"), (3, "x" * 8, None, None)],
    )
    assert_same_rows(
        compute_sampling_rates(docs),
        [("web", 81, 0.75, 0.75 * 90 / 81), (None, 9, 0.25, 2.5)],
    )
    weighted_rates = compute_sampling_rates(docs, {None: 3, "absent": 5}, epochs=2)
    assert_same_rows(weighted_rates, [("web", 81, 0.0, 0.0), (None, 9, 1.0, 20.0)])
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})


def test_mix_matches_target_proportions_and_is_shuffled_evenly(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'same' AS text", "if(id < 19000, 'hot', 'rare') AS source"
    )
    rates = compute_sampling_rates(docs, {"hot": 1, "rare": 3})
    with changed_settings(spark, FORCE_SHUFFLE_CONF):
        rows = collect_rows(
            mix_sources(docs, rates).select(
                "doc_id", "copy_index", "source", spark_partition_id()
            )
        )
    assert Counter(row[2] for row in rows) == pytest.approx(
        {"hot": 5000, "rare": 15_000}, rel=0.04
    )
    assert len({row[0] for row in rows if row[2] == "hot"}) == pytest.approx(
        19_000 * -math.expm1(-5 / 19), rel=0.04
    )
    assert max(Counter(row[3] for row in rows).values()) < 0.3 * len(rows) and len(
        set(rows)
    ) == len(rows)
    assert sum(row[2] == "hot" for row in rows[:1000]) == pytest.approx(250, abs=50)
    assert_same_rows(
        mix_sources(docs.repartition(3), rates).select("doc_id", "copy_index"),
        [row[:2] for row in rows],
    )
    assert mix_sources(docs, rates, seed=1).count() != len(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 100_000),
    ]
    docs = with_colliding_columns(documents(spark, rows)).withColumn(
        "Copy_Index", lit("mine")
    )
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, epochs=20))
    assert mixed_df.columns == [*docs.columns[:-1], "copy_index", "shuffle_key"]
    assert_same_rows(
        mixed_df.where("copy_index = 0").drop("copy_index", "shuffle_key"),
        collect_rows(docs.drop("copy_index")),
    )
    assert mix_sources(docs, compute_sampling_rates(docs, {})).count() == 0
    assert (
        mix_sources(docs.limit(0), compute_sampling_rates(docs.limit(0))).count() == 0
    )


def test_sample_query_plan_has_no_python_udfs_or_nested_loop_joins(
    spark, sample_dir, capsys
):
    mixed_df = mixed_documents(spark, sample_dir)
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "NestedLoop"))
    assert mixed_df.count() == pytest.approx(1000, rel=0.15)
