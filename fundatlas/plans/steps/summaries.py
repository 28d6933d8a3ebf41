"""Jobs that compute counts, totals and rankings for manual review of a portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from fundatlas.catalog import job
from fundatlas.functions.amounts import row_amount, year_columns
from fundatlas.functions.values import strict_mean, within_tolerance
from fundatlas.operators.aggregates import count_groups, frequency_table, count_by_keys
from fundatlas.operators.cleaning import nullify_unfunded_cells
from fundatlas.operators.ordering import sort_rows, top_rows
from fundatlas.operators.profile import extreme_values, value_frequencies
from fundatlas.operators.reshape import unpivot_funded_cells
from fundatlas.operators.skew import with_group_aggregates
from fundatlas.plans.steps.cleaning import funded_year_cells, row_totals
from fundatlas.sources import tables


@job
def rows_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by province, district and district code."""
    return count_by_keys(
        tables.portfolio(spark, data_dir), ["province", "district", "kabkot_id"]
    )


@job
def rows_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per non-null sector, sorted alphabetically."""
    return frequency_table(tables.portfolio(spark, data_dir), "sector")


@job
def money_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts (as ``n``) by province and sector across all years and geographic levels."""
    portfolio = tables.portfolio(spark, data_dir)
    year_cols = year_columns(portfolio)
    amounts = nullify_unfunded_cells(portfolio, year_cols).select(
        "province", "sector", row_amount(year_cols).alias("amount")
    )
    return count_by_keys(amounts, ["province", "sector"], weight="amount")


@job
def count_mechanism_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct mechanism and location combinations; a higher row count indicates duplicates."""
    return count_groups(
        tables.portfolio(spark, data_dir), ["im", "province", "district"]
    )


@job
def province_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct province spellings, including null."""
    return tables.portfolio(spark, data_dir).select("province").distinct()


@job
def partners_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of location and implementing partner."""
    return (
        tables.portfolio(spark, data_dir)
        .select("province", "district", "partner")
        .distinct()
    )


@job
def mechanism_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean declared total, mean yearly amount and reconciliation difference for every funded mechanism.

    The mean declared total is null if it is missing from any of the mechanism's unpivoted rows.
    """
    return (
        unpivot_funded_cells(tables.portfolio(spark, data_dir))
        .groupBy("im")
        .agg(
            strict_mean("tec").alias("tec"),
            avg("amount").alias("mean_amount"),
            F.sum("amount").alias("fy_amount"),
        )
        .selectExpr("*", "tec - fy_amount AS diff")
    )


@job
def rows_with_mechanism_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source rows, including unfunded ones, with their row total and mechanism total."""
    totals = row_totals(spark, data_dir).select("row_id", "im", "tec", "row_amount")
    return with_group_aggregates(totals, ["im"], total_amt=F.sum("row_amount"))


@job
def row_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row's declared total is within tolerance of its mechanism total; null if missing."""
    is_within_tolerance = within_tolerance(col("tec"), col("total_amt"))
    return rows_with_mechanism_total(spark, data_dir).select(
        "row_id", "tec", "total_amt", is_within_tolerance.alias("agrees")
    )


@job
def cells_by_mechanism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort funded cells by mechanism and fiscal year, with null mechanisms last."""
    return sort_rows(
        funded_year_cells(spark, data_dir), ["im", "fiscal_year", "row_id"]
    )


@job
def cells_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort funded cells by amount descending, so refunds (negative amounts) come last."""
    return sort_rows(
        funded_year_cells(spark, data_dir),
        ["amount", "row_id", "fiscal_year"],
        descending=True,
    )


@job
def largest_amounts(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` funded cells by amount, with their rank."""
    return top_rows(
        funded_year_cells(spark, data_dir),
        ["amount", "row_id", "fiscal_year"],
        count,
        descending=True,
    )


@job
def legacy_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the legacy portfolio: extreme values per column, plus frequencies for low-cardinality columns."""
    legacy = tables.read_legacy_portfolio(spark, data_dir)
    frequencies = value_frequencies(legacy).withColumn("side", lit("all"))
    return extreme_values(legacy).unionByName(frequencies, allowMissingColumns=True)
