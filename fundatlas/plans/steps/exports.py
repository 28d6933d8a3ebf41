"""Jobs that export intermediate tables for manual review in a spreadsheet."""

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.operators.locations import join_districts_by_code, count_rows_per_place
from fundatlas.operators.reconcile import build_long_table, classify_mechanisms
from fundatlas.operators.reshape import split_by_conditions, level_conditions
from fundatlas.sources import tables
from fundatlas.sources.release import publish
from fundatlas.sources.sinks import cached, tee_csv, write_csv
from fundatlas.workspace import new_scratch_path


@job
def reconciliation_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each mechanism's reconciliation status to the ``reconciliation`` CSV and read it back."""
    output_dir = output_dir or new_scratch_path(spark, "reconciliation_export")
    return write_csv(
        classify_mechanisms(tables.portfolio(spark, data_dir)),
        f"{output_dir}/reconciliation",
    )


@job
def legacy_level_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the legacy portfolio's four dashboard extracts as CSV and return their row counts and total amounts."""
    output_dir = output_dir or new_scratch_path(spark, "legacy_level_extracts")
    with cached(
        build_long_table(tables.read_legacy_portfolio(spark, data_dir))
    ) as long_df:
        extracts = split_by_conditions(long_df, level_conditions())
        return publish(output_dir, csv=extracts, tables={}, summed=extracts)


@job
def unreached_district_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return districts whose code matches no boundary. Also write the unfiltered join to the ``districts`` CSV."""
    output_dir = output_dir or new_scratch_path(spark, "unreached_district_codes")
    place_counts = count_rows_per_place(tables.portfolio(spark, data_dir))
    joined = join_districts_by_code(
        place_counts, tables.district_crosswalk(spark, data_dir)
    )
    unmatched = tee_csv(joined, f"{output_dir}/districts").filter("objectid IS NULL")
    return unmatched.select("province", "district", "kabkot_id", "n")
