"""Test reshaping and reconciliation on a small portfolio with hand-computed expected results."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fundatlas.operators.locations import (
    key_coverage,
    unmatched_names,
    with_boundary_by_name,
)
from fundatlas.operators.reconcile import discrepancies, build_long_table
from fundatlas.operators.reshape import (
    split_by_conditions,
    label_by_conditions,
    level_conditions,
    unpivot_funded_cells,
    unpivot_years,
)
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import NAN, make_df

# The mechanisms and locations are synthetic.
SHEET_ROWS = [
    ("A", "ALDA", "PIRA", 1109, "District", "300", "100", "50"),
    ("A", "ALDA", None, None, "Provincial", "300", "150", "0"),
    ("B", "NATIONWIDE", None, None, "Nationwide", "102", "100", None),
    ("C", "CETI", "`", None, "Provincial", "101.5", "0", "100"),
    ("D", "DUNA", "BOLO", 3201, "District", "50", "100", "-20"),
    ("E", "BORE", "KAURR", 1704, "District", None, "10", None),
    ("F", "BORE", "SELU", 9999, "District", "500", "0", None),
    ("G", "ALDA", "PIRA", 1109, "District", "100", "10", "10"),
    ("G", "ALDA", None, None, "Provincial", "400", "10", "0"),
    (None, "ALDA", None, None, None, "7", "7", None),
]
BOUNDARIES = [
    ("PIRA", 1109, "ALDA"),
    ("BOLO", 3201, "DUNA"),
    ("BOLO", 3271, "DUNA"),
    ("KAUR", 1704, "BORE"),
    ("SELU", 1705, "BORE"),
    ("MANU", 5103, "ESKA"),
]


@pytest.fixture(
    params=[("double", float), ("decimal(12, 2)", Decimal)], ids=["double", "decimal"]
)
def sheet(spark, request):
    data_type, parse_number = request.param
    base_schema = "IM string, Province string, District string, KABKOT_ID long, Granularity string"
    rows = [
        (*row[:5], *(text and parse_number(text) for text in row[5:]))
        for row in SHEET_ROWS
    ]
    return make_df(
        spark,
        f"{base_schema}, TEC {data_type}, FY15 {data_type}, FY16 {data_type}",
        *rows,
    )


@pytest.fixture
def crosswalk(spark):
    return make_df(spark, "KABKOT string, KABKOT_ID long, PROVINSI string", *BOUNDARIES)


def test_long_table_columns_and_flags(sheet):
    long_df = build_long_table(sheet)
    assert [name.lower() for name in long_df.columns] == [
        *[
            "im",
            "amount",
            "tec",
            "total_amt",
            "tec_diff",
            "province",
            "district",
            "kabkot_id",
            "granularity",
        ],
        *["fiscal_year", "prov", "dist", "national"],
    ]
    flags = {"A": 1, "C": 1, None: 1, "B": 0, "D": 0, "G": 0, "E": None}
    assert set(collect_rows(long_df.select("im", "tec_diff"))) == set(flags.items())


def test_discrepancies_are_sorted_by_signed_difference_descending(sheet):
    assert collect_rows(discrepancies(sheet)) == [
        ("G", 200, 30, 170),
        ("B", 102, 100, 2),
        ("D", 50, 80, -30),
    ]


def test_tolerance_is_configurable(sheet):
    assert [row[0] for row in collect_rows(discrepancies(sheet, tolerance=31))] == ["G"]


def test_row_with_null_level_appears_only_in_the_full_extract(sheet):
    counts = (
        label_by_conditions(unpivot_funded_cells(sheet), level_conditions(), "extract")
        .groupBy("extract")
        .count()
    )
    assert dict(collect_rows(counts)) == {"dist": 7, "prov": 3, "natl": 1, "all": 12}


def test_conditions_accept_sql_strings_or_columns(sheet):
    splits = split_by_conditions(
        unpivot_funded_cells(sheet), {"text": "amount < 0", "column": col("amount") < 0}
    )
    assert collect_rows(splits["text"]) == collect_rows(splits["column"]) != []


def test_key_coverage_checks_both_directions(sheet, crosswalk):
    assert_same_rows(
        key_coverage(sheet, crosswalk),
        [("province", 1, 1, False), ("district_code", 1, 3, False)],
    )


def test_join_on_duplicate_name_double_counts_amounts(sheet, crosswalk):
    joined = with_boundary_by_name(unpivot_funded_cells(sheet), crosswalk)
    assert collect_rows(joined.selectExpr("count(*)", "sum(amount)")) == [(9, 340)]


def test_null_and_invalid_names_are_unmatched(sheet, crosswalk):
    assert_same_rows(
        unmatched_names(sheet, crosswalk), [(None, 4), ("`", 1), ("KAURR", 1)]
    )


def test_unknown_columns_pass_through_and_year_columns_are_cast_to_numeric(spark):
    schema = "im string, tec double, granularity string, `a.b` string, FY15 int, `fy 16.5` string, Fy17 double"
    wide_df = make_df(
        spark,
        schema,
        ("A", 3.0, "District", "kept", 1, "2", NAN),
        ("A", 3.0, None, None, 0, "TBD", None),
    )
    long_df = build_long_table(wide_df.withColumn("fy18", lit(None)))
    assert_same_rows(
        long_df.select("`a.b`", "fiscal_year", "amount", "total_amt"),
        [("kept", "FY15", 1.0, 3.0), ("kept", "fy 16.5", 2.0, 3.0)],
    )


@pytest.mark.parametrize("name", ["Amount", "total_amt", "Fiscal_Year", "DIST"])
def test_name_collision_with_a_derived_column_raises(spark, name):
    with pytest.raises(ValueError, match=name):
        build_long_table(
            make_df(
                spark,
                f"im string, tec double, granularity string, fy15 double, {name} int",
            )
        )


CELLS = st.sampled_from([None, NAN, 0.0]) | st.integers(-9, 9).map(float)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.tuples(CELLS, CELLS, CELLS), max_size=8))
def test_unpivot_preserves_all_cells_and_filtering_preserves_funded_amounts(
    spark, rows
):
    wide_df = make_df(spark, "fy1 double, fy2 double, fy3 double", *rows)
    assert len(collect_rows(unpivot_years(wide_df, wide_df.columns))) == 3 * len(rows)
    funded = [cell for row in rows for cell in row if cell and cell is not NAN]
    assert sorted(
        amount for _, amount in collect_rows(unpivot_funded_cells(wide_df))
    ) == sorted(funded)
