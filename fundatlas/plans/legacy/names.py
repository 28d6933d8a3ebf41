"""Reports on which legacy district names match a boundary and which need recoding."""

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.operators.aggregates import count_groups
from fundatlas.operators.locations import name_mismatches, review_list, unmatched_names
from fundatlas.operators.ordering import sort_rows, top_rows
from fundatlas.sources import tables
from fundatlas.sources.sinks import tee_csv
from fundatlas.workspace import new_scratch_path

MISMATCH_SORT_COLUMNS = ("province", "district")


def _load_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_list(
        tables.read_legacy_portfolio(spark, data_dir),
        tables.read_legacy_crosswalk(spark, data_dir),
    )


@job
def district_review_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join funded district names to boundaries, keeping unmatched rows from both sides.

    Writes the CSV ``review_list``.
    """
    output_dir = output_dir or new_scratch_path(spark, "district_review_list")
    return tee_csv(_load_review_list(spark, data_dir), f"{output_dir}/review_list")


@job
def name_mismatch_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the district names that match no boundary with an ID. Also writes the full ``review_list``."""
    mismatches = name_mismatches(district_review_list(spark, data_dir, output_dir))
    return sort_rows(mismatches, MISMATCH_SORT_COLUMNS, descending=True)


@job
def top_name_mismatches(
    spark: SparkSession, data_dir: str, count: int = 66
) -> DataFrame:
    """Return the first ``count`` rows of the name mismatch report, with row numbers."""
    return top_rows(
        name_mismatches(_load_review_list(spark, data_dir)),
        MISMATCH_SORT_COLUMNS,
        count,
        descending=True,
    )


@job
def unmatched_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy portfolio rows for each district name that has no matching boundary."""
    return unmatched_names(
        tables.read_legacy_portfolio(spark, data_dir),
        tables.read_legacy_crosswalk(spark, data_dir),
    )


@job
def count_district_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct (province, district) pairs in the legacy portfolio."""
    return count_groups(
        tables.read_legacy_portfolio(spark, data_dir), ["province", "district"]
    )


@job
def legacy_crosswalk_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the legacy boundary attributes, without geometry, to the CSV ``crosswalk``."""
    output_dir = output_dir or new_scratch_path(spark, "legacy_crosswalk_export")
    return tee_csv(
        tables.read_legacy_crosswalk(spark, data_dir), f"{output_dir}/crosswalk"
    )
