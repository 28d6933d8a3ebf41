"""Row-level cleaning and column transformations. None of them requires a shuffle."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import NumericType

from fundatlas.functions.names import (
    column,
    columns_except,
    quoted,
    require_columns_absent,
    require_columns,
)
from fundatlas.functions.values import FLOATING_TYPES, indicator
from fundatlas.vocabulary import JUNK_DISTRICT


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, regardless of table width."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column. NaN would otherwise pass ``!= 0`` filters and propagate through sums."""
    float_columns = [
        field.name for field in df.schema if isinstance(field.dataType, FLOATING_TYPES)
    ]
    return _replace_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_columns}
    )


def nullify_unfunded_cells(df: DataFrame, years: Sequence[str]) -> DataFrame:
    """Replace zeros in the year columns, and NaN in any column, with null.

    Zero means no funding; negative amounts represent withdrawn funds and are kept.
    Non-numeric year columns, such as those that were entirely blank, are cast to double.
    """
    expressions = {}
    for field in df.schema:
        expr = quoted(field.name)
        if isinstance(field.dataType, FLOATING_TYPES):
            expr = expressions[field.name] = f"nanvl({expr}, NULL)"
        if field.name in years:
            if not isinstance(field.dataType, NumericType):
                expr = f"nanvl(try_cast({expr} AS DOUBLE), NULL)"
            expressions[field.name] = f"CASE WHEN {expr} <> 0 THEN {expr} END"
    return _replace_columns(df, expressions)


def sentinel_to_null(
    df: DataFrame, name: str = "district", sentinel: Any = JUNK_DISTRICT
) -> DataFrame:
    """Replace a sentinel value with null in one column, keeping all rows."""
    require_columns(df, [name])
    (resolved_name,) = (
        column_name for column_name in df.columns if column_name.lower() == name.lower()
    )
    return df.withColumn(
        resolved_name, when(column(resolved_name) != sentinel, column(resolved_name))
    )


def drop_missing(df: DataFrame, *names: str) -> DataFrame:
    """Drop the rows that are null or NaN in any of the named columns."""
    require_columns(df, names)
    fields = df.select(*map(quoted, names)).schema
    conditions = [f"{quoted(field.name)} IS NOT NULL" for field in fields]
    conditions += [
        f"NOT isnan({quoted(field.name)})"
        for field in fields
        if isinstance(field.dataType, FLOATING_TYPES)
    ]
    return df.filter(" AND ".join(conditions))


def move_columns_first(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named columns to the front, preserving the order of the rest."""
    return df.selectExpr(*map(quoted, [*names, *columns_except(df, names)]))


def with_indicators(df: DataFrame, name: str, flags: Mapping[str, Any]) -> DataFrame:
    """Append a 0/1 column per ``{flag: value}`` entry, indicating whether column ``name`` equals that value."""
    require_columns_absent(df, flags)
    return df.withColumns(
        {flag: indicator(column(name) == value) for flag, value in flags.items()}
    )
