"""Anomaly detection for funding amounts."""

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.models.amounts import AmountModel
from fundatlas.operators.ordering import sort_rows
from fundatlas.operators.reshape import unpivot_funded_cells
from fundatlas.sources import tables
from fundatlas.sources.sinks import write_csv, write_table
from fundatlas.workspace import new_scratch_path

ANOMALY_SORT_COLUMNS = ("score", "row_id", "fiscal_year")


@job
def amount_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score funded cells against the expected amount for their mechanism, sector, level and year, highest score first.

    Writes the table ``scores`` and the CSV ``findings``, which contains only the cells flagged for review.
    """
    output_dir = output_dir or new_scratch_path(spark, "amount_anomaly_scores")
    cells = unpivot_funded_cells(tables.portfolio(spark, data_dir))
    cells = cells.select(
        "row_id", "fiscal_year", "im", "sector", "granularity", "amount"
    )
    scores = write_table(AmountModel.fit(cells).score(cells), f"{output_dir}/scores")
    write_csv(
        sort_rows(
            scores.filter("finding IS NOT NULL"), ANOMALY_SORT_COLUMNS, descending=True
        ),
        f"{output_dir}/findings",
    )
    return sort_rows(scores, ANOMALY_SORT_COLUMNS, descending=True)
