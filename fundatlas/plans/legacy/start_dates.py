"""Profiling and standardization of legacy start dates, which mix years with spreadsheet serial dates."""

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.functions.dates import parse_start_date
from fundatlas.functions.names import column
from fundatlas.operators.aggregates import frequency_table
from fundatlas.operators.cleaning import nan_to_null
from fundatlas.sources import tables
from fundatlas.sources.sinks import write_csv, write_table
from fundatlas.workspace import new_scratch_path


@job
def start_date_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw start date, sorted ascending to separate years from serial dates."""
    return frequency_table(tables.read_legacy_portfolio(spark, data_dir), "startdate")


@job
def standardize_start_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each legacy start date into a year and, where available, a full date.

    Writes the table ``repaired``, which keeps the raw value, and the CSV ``invalid_values``.
    """
    output_dir = output_dir or new_scratch_path(spark, "standardize_start_dates")
    date_columns = parse_start_date(column("startdate"))
    portfolio = nan_to_null(tables.read_legacy_portfolio(spark, data_dir))
    repaired = write_table(
        portfolio.withColumns(date_columns), f"{output_dir}/repaired"
    )
    write_csv(
        frequency_table(repaired.filter("date_kind = 'invalid'"), "startdate"),
        f"{output_dir}/invalid_values",
    )
    return repaired.select("im", "province", "district", "startdate", *date_columns)
