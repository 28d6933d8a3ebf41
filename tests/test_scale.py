"""Test skew handling, broadcast size limits and the query plan properties required for large inputs."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from fundatlas.catalog import all_jobs
from fundatlas.operators import skew
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.ordering import sort_rows, with_running_total
from tests.support.results import assert_same_rows, collect_rows
from tests.support.settings import FORCE_SHUFFLE_CONF, changed_settings
from tests.support.tables import make_df

JOBS = all_jobs()


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame of 60,000 rows, half of which are exact duplicates with a null key."""
    df = spark.range(0, 60_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, NULL, id % 999) AS key", "id % 2 * id AS amount"
    )
    with changed_settings(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        yield df


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_rows(
            df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_group_aggregates_match_window_results_without_partition_skew(lopsided):
    actual_df = skew.with_group_aggregates(
        lopsided, ["key"], total=F.sum("amount"), n=count("*")
    )
    window = Window.partitionBy("key")
    window_df = lopsided.withColumns(
        {"total": F.sum("amount").over(window), "n": count("*").over(window)}
    )
    assert_same_rows(actual_df, collect_rows(window_df))
    assert largest_partition_share(window_df.where("n > 0")) >= 0.5
    assert largest_partition_share(actual_df.where("n > 0")) < 0.2


def test_large_table_lookup_distributes_hot_key_across_partitions(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(1000).selectExpr("nullif(id, 999) AS key", "id AS label")
    assert (
        largest_partition_share(skew.lookup(lopsided, lookup_df, "key", "inner")) < 0.3
    )


def test_sort_distributes_ties_across_partitions(lopsided):
    assert largest_partition_share(sort_rows(lopsided, ["key"])) < 0.2


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_salted_lookup_matches_unsalted_join(spark, nothing_is_small, how, nulls_match):
    df = spark.range(0, 60, 1, 5).selectExpr(
        "id", "nullif(id % 7 * (id % 2), 0) AS key"
    )
    lookup_df = make_df(
        spark,
        "code long, label string",
        (None, "none"),
        (1, "a"),
        (1, "b"),
        (3, "c"),
        (6, "d"),
        (9, "e"),
    )
    expected = join_on_keys(
        df, lookup_df, {"key": "code"}, how, nulls_match=nulls_match
    )
    assert_same_rows(
        skew.lookup(df, lookup_df, {"key": "code"}, how, nulls_match=nulls_match),
        collect_rows(expected),
    )


def test_lookup_computes_derived_inputs_once(spark, nothing_is_small):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df, lookup_df = (
        spark.range(size).mapInArrow(count_rows, "id long") for size in (100, 10)
    )
    assert (
        skew.lookup(df, lookup_df, "id", "inner").count(),
        rows_processed.value,
    ) == (10, 110)


def test_broadcast_check_measures_bytes_not_rows(spark):
    assert skew.fits_broadcast(
        spark.range(40).selectExpr("id", "repeat('x', 1000) AS shape")
    )
    assert not skew.fits_broadcast(
        spark.range(40).selectExpr("id", "repeat('x', 1000000) AS shape")
    )
    assert not skew.fits_broadcast(
        spark.range(40).selectExpr("id", "array(repeat('x', 1000000)) AS shapes")
    )
    assert not skew.fits_broadcast(spark.range(5_000_000))


def test_running_totals_continue_across_range_partitions(spark, nothing_is_small):
    df = spark.range(0, 90, 1, 3).selectExpr(
        "nullif(int(id >= 80), 0) AS key", "id", "id % 5 AS weight"
    )
    expected = []
    for key, ids in ((None, range(80)), (1, range(80, 90))):
        totals = list(accumulate(row_id % 5 for row_id in ids))
        expected += [
            (key, row_id, total, totals[-1]) for row_id, total in zip(ids, totals)
        ]
    actual_df = with_running_total(df, ["key"], "id", "weight")
    assert_same_rows(
        actual_df.select("key", "id", "running_total", "grand_total"), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "discrepancy_report",
        "key_coverage_audit",
        "district_code_join",
        "top_name_mismatches",
        "unmatched_district_counts",
        "geo_enriched_export",
        "profile_columns",
        "discrepancy_changes",
        "region_year_totals",
    ],
)
def test_core_jobs_avoid_python_udfs_and_non_equi_joins(spark, small_dir, capsys, name):
    plan = get_query_plan(JOBS[name](spark, small_dir), capsys)
    assert re.search(
        r"portfolio\w*\.parquet", plan
    ), "the plan must start from the input, not from a stored result"
    assert not re.search("Python|InArrow|InPandas|NestedLoop|Cartesian", plan)


def test_discrepancy_report_prunes_unused_columns(spark, small_dir, capsys):
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        get_query_plan(JOBS["discrepancy_report"](spark, small_dir), capsys),
    )
    assert read_schemas and all(
        re.fullmatch(r"struct<((im|tec|fy\d+):\w+,?)+>", schema)
        for schema in read_schemas
    )


def test_discrepancy_report_scans_the_portfolio_once(
    spark, small_dir, capsys, nothing_is_small
):
    report = JOBS["discrepancy_report"](spark, small_dir)
    report.collect()
    final_plan = get_query_plan(report, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan


def test_province_filter_is_pushed_down(spark, awkward_dir, capsys):
    df = JOBS["district_totals"](spark, awkward_dir, province="ALDA")
    assert "EqualTo(province,ALDA)" in get_query_plan(df, capsys)
    assert_same_rows(
        df,
        [
            row
            for row in collect_rows(JOBS["district_totals"](spark, awkward_dir))
            if row[0] == "ALDA"
        ],
    )


def test_extreme_values_apply_window_group_limit_before_shuffle(
    spark, small_dir, capsys
):
    assert (
        get_query_plan(JOBS["profile_extreme_values"](spark, small_dir), capsys).count(
            "row_number(), 5, Partial"
        )
        == 2
    )
