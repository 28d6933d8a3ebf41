"""Funding jobs for the current portfolio: the long-format table, reconciliation and exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.functions.amounts import year_columns
from fundatlas.operators.cleaning import sentinel_to_null
from fundatlas.operators.ordering import sort_rows
from fundatlas.operators.reconcile import discrepancies, build_long_table
from fundatlas.operators.reshape import (
    Condition,
    filter_funded_rows,
    label_by_conditions,
    unpivot_funded_cells,
)
from fundatlas.sources import tables
from fundatlas.sources.sinks import write_csv, write_outputs, write_table
from fundatlas.workspace import new_scratch_path, materialize

# Default filter conditions, keyed by extract name.
STANDARD_FILTERS = {
    "refunds": "amount < 0",
    "large_local": "province != 'NATIONWIDE' AND amount >= 1000000",
    "uncoded": "granularity = 'District' AND kabkot_id IS NULL",
}


def sort_for_dashboard(long_df: DataFrame) -> DataFrame:
    """Sort long-format rows by mechanism, fiscal year and original sheet order."""
    sheet_order = [
        name for name in ("row_id", "file_id", "sheet_row") if name in long_df.columns
    ]
    return sort_rows(long_df, ["im", "fiscal_year", *sheet_order])


def build_dashboard_table(wide_df: DataFrame) -> DataFrame:
    """Build the sorted long-format table, replacing sentinel district values with null."""
    return sort_for_dashboard(build_long_table(sentinel_to_null(wide_df)))


@job
def portfolio_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot each portfolio row to one row per funded year, with its mechanism's total and level flags.

    Writes the table ``long``, ordered by mechanism and year.
    """
    output_dir = output_dir or new_scratch_path(spark, "portfolio_long")
    return write_table(
        build_dashboard_table(tables.portfolio(spark, data_dir)), f"{output_dir}/long"
    )


@job
def discrepancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mechanisms whose declared total differs from the sum of their yearly amounts, with the difference."""
    return discrepancies(tables.portfolio(spark, data_dir))


@job
def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct geographic levels of funded rows. Rows with a misspelled level are in no level's extract."""
    portfolio = tables.portfolio(spark, data_dir)
    return (
        filter_funded_rows(portfolio, year_columns(portfolio))
        .select("granularity")
        .distinct()
    )


@job
def filter_by_expression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    conditions: Mapping[str, Condition] = STANDARD_FILTERS,
) -> DataFrame:
    """Filter long-format rows into named extracts using SQL strings or Column expressions.

    Writes each extract as CSV under its name, with all columns, and returns an index of the extracted rows.
    """
    output_dir = output_dir or new_scratch_path(spark, "filter_by_expression")
    labelled = materialize(
        label_by_conditions(
            unpivot_funded_cells(tables.portfolio(spark, data_dir)),
            conditions,
            "cut_name",
        ),
        "cuts",
    )
    extracts = {
        name: labelled.filter(labelled["cut_name"] == name).drop("cut_name")
        for name in conditions
    }
    write_outputs(output_dir, csv=extracts)
    return labelled.select(
        "cut_name", "row_id", "fiscal_year", "im", "province", "granularity", "amount"
    )


@job
def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the portfolio to CSV and read it back. NaN and ``NA`` become null; other values are unchanged."""
    output_dir = output_dir or new_scratch_path(spark, "csv_round_trip")
    return write_csv(tables.portfolio(spark, data_dir), f"{output_dir}/portfolio")
