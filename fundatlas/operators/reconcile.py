"""Reconcile each mechanism's declared total (``tec``) with the sum of its yearly amounts.

Mechanisms are identified by the exact value of ``im``; rows with a null ``im`` form a single mechanism.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    lit,
    when,
)

from fundatlas.functions.amounts import (
    funded_years,
    is_funded,
    row_amount,
    year_columns,
)
from fundatlas.functions.names import (
    column,
    columns_except,
    require_columns_absent,
    require_columns,
)
from fundatlas.functions.values import indicator, within_tolerance
from fundatlas.operators.aggregates import count_by_keys
from fundatlas.operators.cleaning import (
    nullify_unfunded_cells,
    move_columns_first,
    with_indicators,
)
from fundatlas.operators.reshape import (
    filter_funded_rows,
    unpivot_if_too_wide,
    unpivot_years,
)
from fundatlas.operators.skew import with_group_aggregates
from fundatlas.vocabulary import LEVEL_FLAGS, TOLERANCE, YEAR_PREFIX

LEADING_COLUMNS = ("im", "amount", "tec", "total_amt", "tec_diff")
COMPUTED_COLUMNS = ("amount", "total_amt", "tec_diff", "fiscal_year", *LEVEL_FLAGS)


def totals_match_flag(tolerance: float = TOLERANCE, total: str = "tec") -> Column:
    """Build the ``tec_diff`` flag. Despite its name, 1 means that the declared ``total`` matches ``total_amt``."""
    return indicator(within_tolerance(column(total), col("total_amt"), tolerance))


def unpivot_with_totals(
    wide_df: DataFrame,
    *,
    mechanism: str = "im",
    total: str = "tec",
    prefix: str = YEAR_PREFIX,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Unpivot funded cells and add ``total_amt`` and ``tec_diff``, shuffling in wide format where possible."""
    require_columns_absent(wide_df, ["total_amt", "tec_diff"])
    df, amount_columns = unpivot_if_too_wide(wide_df, year_columns(wide_df, prefix))
    totals_df = with_group_aggregates(
        filter_funded_rows(df, amount_columns),
        [mechanism],
        total_amt=F.sum(row_amount(amount_columns)),
    )
    flagged_df = totals_df.withColumn("tec_diff", totals_match_flag(tolerance, total))
    return (
        unpivot_years(flagged_df, amount_columns).filter("amount IS NOT NULL")
        if df is wide_df
        else flagged_df
    )


def build_long_table(
    wide_df: DataFrame,
    *,
    mechanism: str = "im",
    total: str = "tec",
    level: str = "granularity",
    prefix: str = YEAR_PREFIX,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Build the unsorted dashboard table, with one row per source row and funded year.

    ``total_amt`` is the mechanism's total across all levels. It and the declared ``total`` repeat on every row,
    so only ``amount`` is safe to sum. Unrecognized columns pass through unchanged.
    """
    require_columns(wide_df, [mechanism, total, level], "The portfolio")
    long_df = unpivot_with_totals(
        wide_df, mechanism=mechanism, total=total, prefix=prefix, tolerance=tolerance
    )
    leading_columns = [
        {"im": mechanism, "tec": total}.get(name, name) for name in LEADING_COLUMNS
    ]
    return move_columns_first(
        with_indicators(long_df, level, LEVEL_FLAGS), leading_columns
    )


def build_long_table_from_cells(df: DataFrame, cells_col: str) -> DataFrame:
    """Build the ``build_long_table`` output from ``cells_col``, an array of ``(fiscal_year, amount)`` structs."""
    funded_df = df.withColumn(
        cells_col, F.filter(cells_col, lambda cell: cell["amount"] != 0)
    )
    row_total = aggregate(cells_col, lit(0.0), lambda acc, cell: acc + cell["amount"])
    totals_df = with_group_aggregates(
        funded_df, ["im"], total_amt=F.sum(row_total)
    ).withColumn("tec_diff", totals_match_flag())
    long_df = totals_df.select("*", inline(cells_col)).drop(cells_col)
    return move_columns_first(
        with_indicators(long_df, "granularity", LEVEL_FLAGS), LEADING_COLUMNS
    )


def discrepancies(
    wide_df: DataFrame,
    *,
    mechanism: str = "im",
    total: str = "tec",
    prefix: str = YEAR_PREFIX,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the mechanisms whose declared and computed totals differ, sorted by signed ``diff`` descending.

    If the declared ``total`` varies within a mechanism, it is averaged over the mismatched long-format rows.
    Mechanisms with no funding or no declared total are excluded; ``classify_mechanisms`` includes them.
    """
    require_columns(wide_df, [mechanism, total], "The portfolio")
    df, amount_columns = unpivot_if_too_wide(wide_df, year_columns(wide_df, prefix))
    declared_totals = (
        nullify_unfunded_cells(df, amount_columns)
        .groupBy(column(mechanism).alias("im"), column(total).alias("tec"))
        .agg(
            F.sum(row_amount(amount_columns)).alias("amount"),
            F.sum(funded_years(amount_columns)).alias("n_long_rows"),
        )
        .filter("n_long_rows > 0")
    )
    return (
        with_group_aggregates(declared_totals, ["im"], fy_amount=F.sum("amount"))
        .filter(~within_tolerance(col("tec"), col("fy_amount"), tolerance))
        .groupBy("im")
        .agg(
            expr("sum(tec * n_long_rows) / sum(n_long_rows) AS tec"),
            F.max("fy_amount").alias("fy_amount"),
        )
        .selectExpr("*", "tec - fy_amount AS diff")
        .orderBy(desc("diff"), asc_nulls_last("im"))
        .toDF(mechanism, total, "fy_amount", "diff")
    )


def classify_mechanisms(
    wide_df: DataFrame, *, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each mechanism's row count, computed total, min and max declared total, and reconciliation status."""
    years = year_columns(wide_df)
    mechanisms = (
        nullify_unfunded_cells(wide_df, years)
        .groupBy("im")
        .agg(
            count("*").alias("n_rows"),
            F.sum(row_amount(years)).alias("fy_amount"),
            F.min("tec").alias("tec_min"),
            F.max("tec").alias("tec_max"),
            bool_or(is_funded(years)).alias("funded"),
        )
    )
    declared_total = col("tec_max")
    computed_total = col("fy_amount")
    status = (
        when(~col("funded"), "no_amounts")
        .when(declared_total.isNull(), "no_tec")
        .when(col("tec_min") != declared_total, "tec_varies")
        .when(within_tolerance(declared_total, computed_total, tolerance), "agrees")
        .when(declared_total > computed_total, "declared_higher")
        .otherwise("declared_lower")
    )
    return mechanisms.withColumn("status", status).drop("funded")


def _row_matches_declared_total(years: list[str], tolerance: float) -> Column:
    return within_tolerance(col("tec"), row_amount(years), tolerance).eqNullSafe(True)


def pre_tallied(wide_df: DataFrame, *, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the non-null mechanisms with multiple funded rows that each sum to the full declared total."""
    years = year_columns(wide_df)
    return (
        filter_funded_rows(wide_df.filter("im IS NOT NULL"), years)
        .groupBy("im")
        .agg(
            count("*").alias("n_rows"),
            F.max("tec").alias("tec"),
            F.sum(row_amount(years)).alias("fy_amount"),
            bool_and(_row_matches_declared_total(years, tolerance)).alias(
                "always_whole"
            ),
        )
        .filter("always_whole AND n_rows >= 2")
        .selectExpr("im", "n_rows", "tec", "fy_amount", "fy_amount - tec AS overstated")
    )


def diagnose_discrepancies(
    wide_df: DataFrame, *, tolerance: float = TOLERANCE
) -> DataFrame:
    """Label each mechanism in ``discrepancies`` with the first common data entry error that explains the mismatch.

    The ``cause`` is ``tec_varies``, ``pasted_rows`` (duplicate rows), ``pre_tallied``, ``wrong_unit`` (the
    largest amount is 1,000 times too large) or ``unexplained``.
    """
    years = year_columns(wide_df)
    year_amounts = [column(year) for year in years]
    deduplicated_df = count_by_keys(
        filter_funded_rows(wide_df, years),
        columns_except(wide_df, ["row_id"]),
        name="_copies",
    )
    mechanisms = deduplicated_df.groupBy("im").agg(
        F.min("tec").alias("tec_min"),
        F.max("tec").alias("tec"),
        F.sum(row_amount(years) * col("_copies")).alias("fy_amount"),
        F.sum(row_amount(years)).alias("without_copies"),
        bool_and(_row_matches_declared_total(years, tolerance)).alias("always_whole"),
        F.max(greatest(*year_amounts, lit(0))).alias("largest"),
    )
    computed_total = col("fy_amount")

    def matches_declared_total(amount: Column) -> Column:
        return within_tolerance(col("tec"), amount, tolerance) & within_tolerance(
            col("tec_min"), amount, tolerance
        )

    cause = (
        when(col("tec_min") != col("tec"), "tec_varies")
        .when(matches_declared_total(col("without_copies")), "pasted_rows")
        .when(col("always_whole"), "pre_tallied")
        .when(
            matches_declared_total(
                computed_total - col("largest") + col("largest") / 1000
            ),
            "wrong_unit",
        )
        .otherwise("unexplained")
    )
    return mechanisms.filter(~matches_declared_total(computed_total)).select(
        "im", "tec", "fy_amount", cause.alias("cause")
    )
