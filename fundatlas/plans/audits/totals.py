"""Audits of the totals per mechanism, level and year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from fundatlas.catalog import job
from fundatlas.functions.amounts import common_year_columns, year_columns
from fundatlas.functions.names import quoted
from fundatlas.operators.cleaning import nullify_unfunded_cells, drop_missing
from fundatlas.operators.reconcile import (
    diagnose_discrepancies,
    classify_mechanisms,
    pre_tallied,
)
from fundatlas.operators.reshape import filter_funded_rows, stack_column_groups
from fundatlas.sources import tables
from fundatlas.vocabulary import DISTRICT, LEVELS, NATIONWIDE, PROVINCIAL, TOLERANCE


@job
def mechanism_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reconciliation status for every mechanism, including those with no funding or no declared total."""
    return classify_mechanisms(tables.portfolio(spark, data_dir))


@job
def pre_tallied_mechanisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mechanisms whose rows each repeat the full declared total, so that summing them overstates funding."""
    return pre_tallied(tables.portfolio(spark, data_dir))


@job
def discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mechanism's discrepancy as duplicate rows, pre-tallying, a unit error or none of these."""
    return diagnose_discrepancies(tables.portfolio(spark, data_dir))


@job
def level_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly control totals for the sheet, each level's extract and funding assigned to no level."""
    portfolio = tables.portfolio(spark, data_dir)
    years = year_columns(portfolio)
    level = when(col("granularity").isin(*LEVELS), col("granularity"))
    year_aggregates = {
        year: {"amount": F.sum(quoted(year)), "n": count(quoted(year))}
        for year in years
    }
    grouped = nullify_unfunded_cells(portfolio, years).groupBy(level.alias("level"))
    level_totals = grouped.agg(stack_column_groups("fiscal_year", year_aggregates))
    all_years = spark.range(0, 1, 1, 1).select(
        explode(array(*map(lit, years))).alias("fiscal_year")
    )

    def sum_amount_where(condition: str, prefix: str) -> Column:
        return expr(
            f"coalesce(sum(amount) FILTER (WHERE {condition}), 0) AS {prefix}_amount"
        )

    return (
        level_totals.unionByName(all_years, allowMissingColumns=True)
        .groupBy("fiscal_year")
        .agg(
            sum_amount_where("true", "sheet"),
            sum_amount_where(f"level = '{DISTRICT}'", "district"),
            sum_amount_where(f"level = '{PROVINCIAL}'", "provincial"),
            sum_amount_where(f"level = '{NATIONWIDE}'", "national"),
            sum_amount_where("level IS NULL", "unassigned"),
            expr("coalesce(sum(n) FILTER (WHERE level IS NULL), 0) AS n_unassigned"),
        )
    )


@job
def legacy_current_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy and current funding per mechanism and year, for the years in both portfolios."""
    current = drop_missing(tables.portfolio(spark, data_dir), "im")
    legacy = tables.read_legacy_portfolio(spark, data_dir)
    years = common_year_columns(current, legacy)

    def tag_funded_rows(portfolio: DataFrame, side: str) -> DataFrame:
        return filter_funded_rows(
            portfolio.select("im", *map(quoted, years)), years
        ).withColumn("side", lit(side))

    def sum_by_side(year: str) -> dict[str, Column]:
        sides = ("legacy", "current")
        return {
            f"{side}_amount": expr(
                f"sum({quoted(year)}) FILTER (WHERE side = '{side}')"
            )
            for side in sides
        }

    legacy_amount = col("legacy_amount")
    current_amount = col("current_amount")
    status = (
        when(current_amount.isNull(), "legacy_only")
        .when(legacy_amount.isNull(), "current_only")
        .when(F.round(F.abs(legacy_amount - current_amount), 2) < TOLERANCE, "agrees")
        .otherwise("differs")
    )
    return (
        tag_funded_rows(current, "current")
        .union(tag_funded_rows(legacy, "legacy"))
        .groupBy("im")
        .agg(
            stack_column_groups(
                "fiscal_year", {year: sum_by_side(year) for year in years}
            )
        )
        .filter(legacy_amount.isNotNull() | current_amount.isNotNull())
        .withColumn("status", status)
    )
