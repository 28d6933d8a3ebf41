"""Row-level portfolio audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from fundatlas.catalog import job
from fundatlas.functions.amounts import row_amount, year_columns
from fundatlas.functions.names import columns_except, quoted
from fundatlas.operators.cleaning import nan_to_null
from fundatlas.operators.locations import with_rule_violations
from fundatlas.sources import tables
from fundatlas.sources.sinks import write_outputs
from fundatlas.workspace import new_scratch_path


@job
def validate_portfolio_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rows that would be missing or misplaced on the map, with one record per rule violation.

    Every portfolio row is written with all its columns to exactly one of ``quarantine`` and ``clean``.
    """
    output_dir = output_dir or new_scratch_path(spark, "validate_portfolio_rows")
    validated = with_rule_violations(
        tables.portfolio(spark, data_dir), tables.district_crosswalk(spark, data_dir)
    )
    is_clean = col("broken_rules").isNull()
    outputs = {
        "quarantine": validated.filter(~is_clean),
        "clean": validated.filter(is_clean).drop("broken_rules"),
    }
    quarantine = write_outputs(output_dir, tables=outputs)["quarantine"]
    return quarantine.select("row_id", explode("broken_rules").alias("rule_name"), "im")


@job
def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows (ignoring ``row_id``) and the surplus amount that the extra copies add."""
    portfolio = nan_to_null(tables.portfolio(spark, data_dir))
    surplus_amount = (col("n_copies") - 1) * row_amount(year_columns(portfolio))
    return (
        portfolio.groupBy(*map(quoted, columns_except(portfolio, ["row_id"])))
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("n_copies"))
        .filter("n_copies > 1")
        .select(
            "first_row_id", "im", "n_copies", surplus_amount.alias("surplus_amount")
        )
    )
