"""End-to-end release pipeline for the current portfolio."""

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.functions.names import require_columns
from fundatlas.operators.locations import (
    join_districts_by_code,
    key_coverage,
    count_rows_per_place,
)
from fundatlas.operators.profile import column_summary
from fundatlas.operators.reconcile import discrepancies
from fundatlas.operators.reshape import split_by_conditions, level_conditions
from fundatlas.plans.current.funding import build_dashboard_table
from fundatlas.sources import tables
from fundatlas.sources.release import publish
from fundatlas.sources.sinks import cached
from fundatlas.vocabulary import CURRENT_COLUMNS
from fundatlas.workspace import new_scratch_path

# Spreadsheet row limit, excluding the header. Larger extracts are read programmatically, so they are compressed.
MAX_PLAIN_ROWS = 1_048_575


def release_portfolio(
    portfolio: DataFrame,
    districts: DataFrame,
    provinces: DataFrame,
    output_dir: str,
    compression: str | None = None,
) -> DataFrame:
    """Publish the release for a wide portfolio and the two crosswalks, and return its manifest.

    Fails before writing anything if a required column is missing. Audits are non-blocking: every funded
    row is exported regardless of their results. Unless ``compression`` is set (e.g. ``none`` or ``gzip``), all
    CSV extracts are gzipped if the long-format table exceeds ``MAX_PLAIN_ROWS`` rows, and uncompressed otherwise.
    """
    require_columns(portfolio, CURRENT_COLUMNS, "The portfolio")
    with cached(count_rows_per_place(portfolio)) as location_counts, cached(
        build_dashboard_table(portfolio)
    ) as long_df:
        reports = {
            "profile": column_summary(portfolio),
            "district_crosswalk": districts,
            "province_crosswalk": provinces,
            "key_audit": key_coverage(location_counts, districts),
            "district_join": join_districts_by_code(location_counts, districts),
            "discrepancies": discrepancies(portfolio),
        }
        extracts = {
            f"investments_{name}": extract
            for name, extract in split_by_conditions(
                long_df, level_conditions()
            ).items()
        }
        if compression is None and long_df.count() > MAX_PLAIN_ROWS:
            compression = "gzip"
        options = {"compression": compression} if compression else {}
        return publish(
            output_dir, csv=extracts, tables=reports, summed=extracts, **options
        )


@job
def portfolio_release_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Publish the full release: profile, crosswalks, key audits, discrepancies and the four dashboard extracts.

    Returns the record count of each output and the total amount in each extract. Extracts that exceed the
    spreadsheet row limit are gzipped by default; set ``compression`` to ``none`` to disable this.
    """
    return release_portfolio(
        tables.portfolio(spark, data_dir),
        tables.district_crosswalk(spark, data_dir),
        tables.province_crosswalk(spark, data_dir),
        output_dir or new_scratch_path(spark, "portfolio_release"),
        compression,
    )
