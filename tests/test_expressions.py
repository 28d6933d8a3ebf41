"""Tests for column expressions and row-level operators."""

import re
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fundatlas.functions.amounts import year_columns
from fundatlas.functions.dates import serial_to_timestamp
from fundatlas.functions.text import normalize_name, sort_characters
from fundatlas.functions.values import if_else, strict_mean, total, within_tolerance
from fundatlas.operators.cleaning import (
    drop_missing,
    move_columns_first,
    sentinel_to_null,
    with_indicators,
)
from tests.support.results import collect_rows
from tests.support.tables import NAN, make_df


def test_if_else_returns_null_for_null_condition(spark):
    df = make_df(spark, "test boolean", (True,), (False,), (None,))
    assert collect_rows(df.select(if_else(col("test"), "yes", "no"))) == [
        ("yes",),
        ("no",),
        (None,),
    ]


@pytest.mark.parametrize(
    ("kind", "number"), [("double", float), ("decimal(9, 2)", Decimal)]
)
def test_tolerance_bounds_are_exclusive(spark, kind, number):
    df = make_df(
        spark,
        f"x {kind}",
        *((number(text),) for text in ("101.99", "102", "98", "98.01")),
        (None,),
    )
    assert collect_rows(df.select(within_tolerance(col("x"), lit(100)))) == [
        (True,),
        (False,),
        (False,),
        (True,),
        (None,),
    ]


def test_total_skips_nulls_and_strict_mean_propagates_them(spark):
    df = make_df(
        spark, "k int, x double", (1, 1.0), (1, 3.0), (2, 1.0), (2, None), (3, None)
    )
    result = df.groupBy("k").agg(total("x"), strict_mean("x")).orderBy("k")
    assert collect_rows(result) == [(1, 4.0, 2.0), (2, 1.0, None), (3, 0.0, None)]


def test_normalize_name_matches_nfd_reference_for_all_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    expected = [
        (
            re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", text)).upper()
            or None,
        )
        for text in texts
    ]
    assert (
        collect_rows(
            spark.createDataFrame(pa.table({"text": texts})).select(
                normalize_name("text")
            )
        )
        == expected
    )


def test_sort_characters_ignores_input_order(spark):
    df = make_df(spark, "text string", ("NORTHPIRA",), ("PIRANOTRH",), (None,))
    assert collect_rows(df.select(sort_characters("text"))) == [
        ("AHINOPRRT",),
        ("AHINOPRRT",),
        (None,),
    ]


def test_serial_to_timestamp_supports_1900_and_1904_date_systems(spark):
    cases = {
        (42278.0, False): datetime(2015, 10, 1),
        (40816.0, True): datetime(2015, 10, 1),
        (42071.104166666664, False): datetime(2015, 3, 8, 2, 30),
        (1.0, False): datetime(1900, 1, 1),
        (60.0, False): None,
        (61.0, False): datetime(1900, 3, 1),
        (0.0, True): datetime(1904, 1, 1),
        (-1.0, False): None,
        (1e300, False): None,
        (NAN, True): None,
    }
    df = make_df(spark, "serial double, date1904 boolean", *cases)
    assert collect_rows(
        df.select(serial_to_timestamp(col("serial"), col("date1904")))
    ) == [(t,) for t in cases.values()]


def test_sentinel_to_null_replaces_exact_matches_and_preserves_column_case(spark):
    cleaned_df = sentinel_to_null(
        make_df(spark, "District string", ("`",), ("``",), (" `",), (None,))
    )
    assert cleaned_df.columns == ["District"]
    assert collect_rows(cleaned_df) == [(None,), ("``",), (" `",), (None,)]


def test_nan_counts_as_missing(spark):
    assert collect_rows(
        drop_missing(make_df(spark, "x double", (0.0,), (NAN,), (None,)), "x")
    ) == [(0.0,)]


def test_year_columns_are_case_insensitive_and_required(spark):
    assert year_columns(make_df(spark, "FY15 int, notify int, fy16 int")) == [
        "FY15",
        "fy16",
    ]
    with pytest.raises(ValueError, match="No fiscal-year column"):
        year_columns(make_df(spark, "im string"))


def test_column_names_with_dots_and_backticks_are_escaped(spark):
    df = make_df(spark, "a int, `b.c` int, `d``e` int", (1, 2, 3))
    assert collect_rows(move_columns_first(df, ["d`e", "b.c"])) == [(3, 2, 1)]


def test_with_indicators_rejects_case_insensitive_name_collision(spark):
    with pytest.raises(ValueError, match="Prov"):
        with_indicators(
            make_df(spark, "level string, Prov string"), "level", {"prov": "Provincial"}
        )
