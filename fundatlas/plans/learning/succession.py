"""Record linkage between the legacy and current portfolios."""

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.models.linkage import link_rows
from fundatlas.operators.recodes import resolve_recodes
from fundatlas.sources import tables


@job
def link_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each legacy row to its current ``row_id``, tolerating changes in spellings, dates and amounts.

    ``row_id`` is null if the row was dropped or changed too much to match. ``score`` reaches its
    maximum of 1 for an unchanged row.
    """
    recodes = resolve_recodes(tables.read_table(spark, data_dir, "district_recodes"))
    return link_rows(
        tables.read_legacy_portfolio(spark, data_dir),
        tables.portfolio(spark, data_dir),
        recodes,
    )
