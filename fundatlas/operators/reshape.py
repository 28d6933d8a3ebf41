"""Unpivot fiscal year columns from wide to long format, and split the result into named subsets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, explode, inline, lit, struct, when

from fundatlas.functions.amounts import is_funded, year_columns
from fundatlas.functions.names import (
    WIDE_TABLE_THRESHOLD,
    column,
    columns_except,
    quoted,
    require_columns_absent,
    string_array_literal,
)
from fundatlas.operators.cleaning import nullify_unfunded_cells
from fundatlas.vocabulary import LEVEL_EXTRACTS

Condition = Column | str


def filter_funded_rows(wide_df: DataFrame, years: Sequence[str]) -> DataFrame:
    """Return the rows funded in at least one year, with their unfunded year cells set to null."""
    # Filter first: filtering on the nullified cells would double Spark's planning time with each year column.
    return nullify_unfunded_cells(wide_df.filter(is_funded(years)), years)


def unpivot_columns(
    wide_df: DataFrame, columns: Sequence[str], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``columns`` into rows, with each column's name in ``label_col`` and its value in ``value_col``."""
    ids = [quoted(name) for name in columns_except(wide_df, columns)]
    values = [quoted(name) for name in columns]
    if len(columns) < WIDE_TABLE_THRESHOLD:
        return wide_df.unpivot(ids, values, label_col, value_col)
    # Spark's built-in unpivot compiles one projection per column, so explode an array for very wide tables.
    pairs = arrays_zip(
        string_array_literal(columns).alias(label_col),
        F.expr(f"array({', '.join(values)})").alias(value_col),
    )
    return wide_df.select(*ids, inline(pairs))


def unpivot_years(wide_df: DataFrame, years: Sequence[str]) -> DataFrame:
    """Unpivot the year columns, keeping empty cells. ``fiscal_year`` holds the source column name."""
    require_columns_absent(wide_df, ["fiscal_year", "amount"])
    return unpivot_columns(wide_df, years, "fiscal_year", "amount")


def unpivot_if_too_wide(
    wide_df: DataFrame, years: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Return the DataFrame and its amount columns, unpivoting first if there are too many year columns.

    With ``WIDE_TABLE_THRESHOLD`` or more years, they are unpivoted into a single ``amount`` column,
    because expressions across hundreds of columns take minutes to plan and compile.
    """
    return (
        (wide_df, years)
        if len(years) < WIDE_TABLE_THRESHOLD
        else (unpivot_years(wide_df, years), ["amount"])
    )


def unpivot_funded_cells(
    wide_df: DataFrame, years: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per funded cell, dropping zero, null and NaN amounts but keeping negative ones."""
    years = years or year_columns(wide_df)
    return unpivot_years(nullify_unfunded_cells(wide_df, years), years).filter(
        "amount IS NOT NULL"
    )


def stack_column_groups(
    label_col: str, column_groups: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator expression for ``select`` that unpivots groups of columns into labelled rows.

    ``column_groups`` is ``{label value: {output column: expression}}``. This lets a job aggregate the wide
    table and unpivot only the small result.
    """
    structs = [
        struct(
            lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for label, exprs in column_groups.items()
    ]
    return inline(array(*structs))


def split_by_conditions(
    df: DataFrame, conditions: Mapping[str, Condition]
) -> dict[str, DataFrame]:
    """Return one filtered DataFrame per named condition. A condition is a SQL string or a ``Column``."""
    return {name: df.filter(condition) for name, condition in conditions.items()}


def label_by_conditions(
    df: DataFrame, conditions: Mapping[str, Condition], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition in a single pass, prepending the condition name as ``label_col``."""
    require_columns_absent(df, [label_col])
    labels = [
        when(F.expr(cond) if isinstance(cond, str) else cond, name)
        for name, cond in conditions.items()
    ]
    labelled_df = df.select(
        explode(array(*labels).cast("array<string>")).alias(label_col), "*"
    )
    return labelled_df.filter(column(label_col).isNotNull())


def level_conditions(level: str = "granularity") -> dict[str, Condition]:
    """Return the filter conditions for the four dashboard extracts. Null or unknown levels match only ``all``."""
    return {
        **{name: column(level) == value for name, value in LEVEL_EXTRACTS.items()},
        "all": lit(True),
    }
