"""Approximate profiling for large portfolios, where exact results would require expensive shuffles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from fundatlas.catalog import job
from fundatlas.functions.amounts import year_columns
from fundatlas.functions.names import column
from fundatlas.operators import sketches
from fundatlas.operators.cleaning import drop_missing
from fundatlas.operators.profile import PERCENTILES
from fundatlas.operators.reshape import filter_funded_rows, unpivot_funded_cells
from fundatlas.sources import tables

AREA_GRAINS = {
    "province_year": ("province", "fiscal_year"),
    "province": ("province",),
    "year": ("fiscal_year",),
    "all": (),
}


@job
def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count (within 5%)."""
    return sketches.estimate_distinct_per_column(tables.portfolio(spark, data_dir))


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the funded amounts per fiscal year and level, within 0.5% rank error."""
    cells = unpivot_funded_cells(tables.portfolio(spark, data_dir))
    return sketches.estimate_quantiles(
        cells, ["fiscal_year", "granularity"], "amount", PERCENTILES
    )


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values of each string column that occur in roughly 1% of rows or more."""
    return sketches.find_frequent_values(tables.portfolio(spark, data_dir))


@job
def approx_mechanisms_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active mechanisms per province and year (within 5%), including non-additive subtotals."""
    portfolio = tables.portfolio(spark, data_dir)
    years = year_columns(portfolio)
    active_by_year = {year: when(column(year).isNotNull(), col("im")) for year in years}
    funded = filter_funded_rows(drop_missing(portfolio, "im"), years).withColumn(
        "im", xxhash64("im")
    )
    base_sketches = sketches.build_distinct_sketches(
        funded, ["province"], "fiscal_year", active_by_year
    )
    return sketches.estimate_distinct_per_grain(
        base_sketches, AREA_GRAINS
    ).withColumnRenamed("approx_distinct", "approx_mechanisms")


@job
def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in mechanisms, provinces and districts between the current (x) and legacy (y) sheets."""
    legacy = tables.read_table(spark, data_dir, "portfolio_legacy")
    return sketches.estimate_key_overlap(
        tables.portfolio(spark, data_dir), legacy, ["im", "province", "district"]
    )
