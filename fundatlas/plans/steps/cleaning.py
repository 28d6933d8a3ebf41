"""Jobs that expose the output of each row-level portfolio transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from fundatlas.catalog import job
from fundatlas.functions.amounts import funded_years, row_amount, year_columns
from fundatlas.functions.names import quoted
from fundatlas.functions.values import if_else
from fundatlas.operators.cleaning import (
    nullify_unfunded_cells,
    move_columns_first,
    nan_to_null,
    sentinel_to_null,
    with_indicators,
)
from fundatlas.operators.reshape import (
    label_by_conditions,
    level_conditions,
    unpivot_funded_cells,
    unpivot_years,
)
from fundatlas.sources import tables
from fundatlas.vocabulary import LEVEL_FLAGS, NATIONWIDE_PROVINCE


@job
def declared_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mechanism and declared total of each row."""
    return nan_to_null(tables.portfolio(spark, data_dir).select("row_id", "im", "tec"))


@job
def year_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fiscal year columns, identified by their prefix."""
    portfolio = tables.portfolio(spark, data_dir)
    return nan_to_null(
        portfolio.select("row_id", *map(quoted, year_columns(portfolio)))
    )


@job
def money_columns_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the portfolio so the mechanism, declared total and year columns come first."""
    portfolio = nan_to_null(tables.portfolio(spark, data_dir))
    return move_columns_first(portfolio, ["im", "tec", *year_columns(portfolio)])


@job
def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's total across years, number of funded years and share of the declared total."""
    portfolio = tables.portfolio(spark, data_dir)
    year_cols = year_columns(portfolio)
    derived_cols = {
        "row_amount": row_amount(year_cols),
        "funded_years": funded_years(year_cols),
        "share_of_tec": try_divide(row_amount(year_cols), "tec"),
    }
    return (
        nullify_unfunded_cells(portfolio, year_cols)
        .withColumns(derived_cols)
        .select("row_id", "im", "tec", *derived_cols)
    )


@job
def cleaned_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's location, replacing the backtick sentinel in ``district`` with null."""
    return sentinel_to_null(tables.portfolio(spark, data_dir)).select(
        "row_id", "province", "district", "kabkot_id"
    )


@job
def named_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy portfolio, excluding rows with no mechanism."""
    return nan_to_null(tables.read_legacy_portfolio(spark, data_dir))


@job
def local_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows with a specific province, excluding nationwide rows and null provinces."""
    local_df = tables.portfolio(spark, data_dir).filter(
        col("province") != NATIONWIDE_PROVINCE
    )
    return local_df.select("row_id", "im", "province", "district", "granularity")


@job
def date_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row's start and end dates as ``swapped`` or ``in_order``, or null if either is missing."""
    date_order = if_else(col("startdate") > col("enddate"), "swapped", "in_order")
    return tables.portfolio(spark, data_dir).select(
        "row_id", "startdate", "enddate", date_order.alias("date_order")
    )


@job
def level_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's geographic level as three 0/1 indicator columns for dashboard filters."""
    levels = tables.portfolio(spark, data_dir).select("row_id", "granularity")
    return with_indicators(levels, "granularity", LEVEL_FLAGS)


@job
def all_year_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per source row and fiscal year, including empty amounts."""
    portfolio = nan_to_null(tables.portfolio(spark, data_dir))
    return unpivot_years(portfolio, year_columns(portfolio)).select(
        "row_id", "im", "fiscal_year", "amount"
    )


@job
def funded_year_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per source row and fiscal year, dropping zero and missing amounts."""
    return unpivot_funded_cells(tables.portfolio(spark, data_dir)).select(
        "row_id", "im", "fiscal_year", "amount"
    )


@job
def extract_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per funded cell and dashboard extract that includes it."""
    labelled = label_by_conditions(
        unpivot_funded_cells(tables.portfolio(spark, data_dir)),
        level_conditions(),
        "extract_name",
    )
    return labelled.select(
        "extract_name", "row_id", "granularity", "fiscal_year", "amount"
    )
