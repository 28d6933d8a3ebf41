"""Test exact profiles against their definitions and approximate profiles against exact results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from fundatlas.operators import profile, sketches
from fundatlas.plans.profiling import estimates
from tests.support.results import assert_same_rows, collect_rows, read_parquet_rows
from tests.support.tables import NAN, YEARS, make_df


def test_distribution_matches_the_pairwise_definitions(spark, nothing_is_small):
    rng = random.Random(3)
    values = [rng.choice([0.0, 5.5, rng.uniform(-1e6, 1e6)]) for _ in range(300)]
    (row,) = collect_rows(
        profile.summarize_distributions(
            make_df(spark, "x double", *zip([*values, None, NAN]))
        )
    )
    n = len(values)
    gini = np.mean([abs(x - y) for x, y in combinations(values, 2)])
    tie_correction = (
        1 - sum((count / n) ** 3 for count in Counter(values).values())
    ) / (1 - 1 / n**2)
    assert row == pytest.approx(
        (
            "x",
            n,
            np.mean(values),
            *np.percentile(values, profile.PERCENTILES),
            gini,
            tie_correction,
            None,
        )
    )


def test_distribution_of_indicator_and_sparse_columns(spark):
    df = make_df(
        spark,
        "flag int, one double, none long, text string",
        (1, 7.0, None, "a"),
        (0, None, None, "b"),
        (1,),
    )
    summary = profile.summarize_distributions(df).select(
        "column_name", "n", "p50", "gini_mean_diff", "indicator_sum"
    )
    assert_same_rows(
        summary,
        [
            ("flag", 3, 1.0, 2 / 3, 2.0),
            ("one", 1, 7.0, None, None),
            ("none", 0, None, None, None),
        ],
    )


def test_any_flat_table_can_be_profiled(spark):
    df = spark.sql("""SELECT * FROM VALUES
             (9007199254740992, true, date'2018-01-01', timestamp'2018-11-04 05:30:00Z', X'FF', 1.50, float(0), NULL),
             (9007199254740993, true, date'2018-01-02', timestamp'2018-11-04 06:30:00Z', X'FE', 1.5, -float(0), NULL),
             (NULL, false, NULL, NULL, X'', NULL, float('NaN'), NULL)
           AS t(`a.b`, value, position, instant, bytes, exact, zero, nothing)""")
    summary = collect_rows(
        profile.column_summary(df)
        .orderBy("position")
        .select("n_present", "n_missing", "n_distinct")
    )
    assert summary == [
        (2, 1, 2),
        (3, 0, 2),
        (2, 1, 2),
        (2, 1, 2),
        (3, 0, 3),
        (2, 1, 1),
        (2, 1, 1),
        (0, 3, 0),
    ]


def test_value_frequencies_skip_columns_above_the_cardinality_limit(spark):
    df = spark.range(420).selectExpr("id % 20 AS twenty", "id % 21 AS more", "id")
    assert Counter(row[0] for row in collect_rows(profile.value_frequencies(df))) == {
        "twenty": 20
    }
    assert collect_rows(profile.value_frequencies(df.select("id"))) == []


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name="portfolio") -> list[dict]:
    return read_parquet_rows(f"{folder}/{name}.parquet")


def read_funded_cells(folder) -> list[tuple[dict, str, float]]:
    return [
        (row, year, row[year])
        for row in table(folder)
        for year in YEARS
        if row[year] and not np.isnan(row[year])
    ]


def is_present(value) -> bool:
    return (
        bool(value.strip(" "))
        if isinstance(value, str)
        else value is not None and value == value
    )


def test_estimated_distinct_counts(spark, folder):
    rows = table(folder)
    result = collect_rows(estimates.approx_profile_distinct(spark, folder))
    assert [name for name, _, _ in result] == list(rows[0])
    for name, n_present, approx in result:
        present = [row[name] for row in rows if is_present(row[name])]
        assert n_present == len(present)
        assert approx == pytest.approx(len(set(present)), rel=0.05)


def test_estimated_quantiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for row, year, amount in read_funded_cells(folder):
        groups[year, row["granularity"]].append(amount)
    result = collect_rows(estimates.approx_amount_quantiles(spark, folder))
    assert len(result) == len(groups) * len(profile.PERCENTILES)
    for year, level, percentile, n, amount in result:
        amounts = sorted(groups[year, level])
        tolerance = 0.005 * n + 1
        min_rank = amounts.index(amount) + 1
        assert n == len(amounts)
        assert (
            min_rank - tolerance
            <= percentile / 100 * n
            <= min_rank + amounts.count(amount) - 1 + tolerance
        )


def test_frequent_values_are_all_found(spark, folder):
    rows = table(folder)
    counts = Counter(
        (name, value)
        for row in rows
        for name, value in row.items()
        if isinstance(value, str)
    )
    estimated = {
        (name, value): n
        for name, value, n in collect_rows(
            estimates.approx_frequent_values(spark, folder)
        )
    }
    assert {key for key, n in counts.items() if n >= 0.01 * len(rows)} <= set(estimated)
    for key, n in estimated.items():
        assert abs(n - counts[key]) <= 0.005 * len(rows) <= counts[key]


def test_estimated_mechanisms_per_area(spark, folder):
    groups = defaultdict(list)
    for row, year, _ in read_funded_cells(folder):
        area = row["province"]
        for key in [
            ("province_year", area, year),
            ("province", area, None),
            ("year", None, year),
            ("all", None, None),
        ]:
            if row["im"] is not None:
                groups[key].append(row["im"])
    result = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.approx_mechanisms_per_area(spark, folder))
    }
    assert result == {
        key: (len(ims), pytest.approx(len(set(ims)), rel=0.05, abs=2))
        for key, ims in groups.items()
    }


def test_estimated_key_overlap(spark, folder):
    result = collect_rows(estimates.approx_key_overlap(spark, folder))
    assert [row[0] for row in result] == ["im", "province", "district"]
    for name, *counts in result:
        x, y = (
            {row[name] for row in table(folder, source)}
            for source in ("portfolio", "portfolio_legacy")
        )
        assert counts == pytest.approx(
            [len(x - y), len(y - x), len(x & y)], abs=0.03 * len(x | y)
        )


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(0, 600_000, 1, 8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 201 = 1 THEN 'too rare' ELSE string(id) END AS key"
    )
    n_distinct = 2 + sum(
        number % 100 != 0 and number % 201 != 1 for number in range(600_000)
    )
    assert collect_rows(sketches.estimate_distinct_per_column(df)) == [
        ("key", 600_000, pytest.approx(n_distinct, rel=0.05))
    ]
    assert collect_rows(sketches.find_frequent_values(df)) == [
        ("key", "frequent", pytest.approx(6000, abs=3000))
    ]
    (overlap,) = collect_rows(
        sketches.estimate_key_overlap(
            spark.range(600_000), spark.range(500_000, 900_000), ["id"]
        )
    )
    assert overlap[1:] == pytest.approx((500_000, 300_000, 100_000), abs=0.03 * 900_000)
    quantiles = collect_rows(
        sketches.estimate_quantiles(
            spark.range(0, 600_000, 1, 8), [], "id", [5, 50, 95]
        )
    )
    assert quantiles == [
        (percentile, 600_000, pytest.approx(6000 * percentile, abs=3000))
        for percentile in (5, 50, 95)
    ]
