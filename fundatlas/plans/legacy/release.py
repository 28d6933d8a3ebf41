"""End-to-end release pipeline for the legacy portfolio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.functions.names import quoted, require_columns
from fundatlas.operators.cleaning import drop_missing
from fundatlas.operators.locations import (
    name_mismatches,
    review_list,
    unmatched_names,
    with_boundary_by_name,
)
from fundatlas.operators.ordering import sort_rows
from fundatlas.operators.profile import column_summary
from fundatlas.operators.reconcile import discrepancies, build_long_table
from fundatlas.operators.spatial import strip_geometry
from fundatlas.plans.legacy.funding import EXPORT_SORT_COLUMNS, join_boundaries
from fundatlas.plans.legacy.names import MISMATCH_SORT_COLUMNS
from fundatlas.sources import tables
from fundatlas.sources.release import publish
from fundatlas.sources.sinks import cached
from fundatlas.vocabulary import LEGACY_ATTRIBUTES, LEGACY_COLUMNS
from fundatlas.workspace import new_scratch_path


def release_legacy_portfolio(
    sheet: DataFrame,
    boundaries: DataFrame,
    output_dir: str,
    *,
    profiled: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the release for an older wide sheet and its spatial table, and return the manifest.

    A missing column fails before anything is written. Unmatched names are reported and never stop it.
    The profile covers the ``profiled`` columns, by default all.
    """
    require_columns(sheet, LEGACY_COLUMNS, "The older portfolio")
    portfolio = drop_missing(sheet, "im")
    crosswalk = strip_geometry(boundaries, LEGACY_ATTRIBUTES)
    with (
        cached(sort_rows(build_long_table(portfolio), EXPORT_SORT_COLUMNS)) as long_df,
        cached(review_list(portfolio, crosswalk)) as review_df,
    ):
        exports = {
            "portfolio": long_df,
            "review_list": review_df,
            "crosswalk": crosswalk,
            "geojoin": with_boundary_by_name(long_df, crosswalk),
        }
        reports = {
            "profile": column_summary(
                portfolio
                if profiled is None
                else portfolio.select(*map(quoted, profiled))
            ),
            "discrepancies": discrepancies(portfolio),
            "mismatches": sort_rows(
                name_mismatches(review_df), MISMATCH_SORT_COLUMNS, descending=True
            ),
            "unmatched": unmatched_names(portfolio, crosswalk),
            "shapes": join_boundaries(long_df, boundaries),
        }
        return publish(
            output_dir,
            csv=exports,
            tables=reports,
            summed=("portfolio", "geojoin", "shapes"),
        )


@job
def legacy_release_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full legacy portfolio release: profile, discrepancies, name audits, exports and shapes.

    Returns the record count of each output, and the total amount for outputs that contain amounts.
    """
    return release_legacy_portfolio(
        tables.read_table(spark, data_dir, "portfolio_legacy"),
        tables.boundaries(spark, data_dir, "legacy_boundaries"),
        output_dir or new_scratch_path(spark, "legacy_release"),
    )
