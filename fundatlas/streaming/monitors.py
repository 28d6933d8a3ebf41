"""Streaming monitors for incoming revisions. Redelivered revisions are deduplicated and counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from fundatlas.catalog import job
from fundatlas.operators.locations import filter_district_level
from fundatlas.operators.skew import with_match_flag
from fundatlas.sources import tables
from fundatlas.sources.keyed_table import KeyedTable
from fundatlas.streaming.runner import (
    FILES_PER_BATCH,
    upsert_streaming_aggregate,
    read_stream,
)
from fundatlas.workspace import new_scratch_path

_MICROSECONDS_PER_DAY = 86_400_000_000


@job
def stream_location_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain an ``alerts`` table of district codes and names in revisions that do not match the crosswalk."""
    output_dir = output_dir or new_scratch_path(spark, "stream_location_alerts")
    crosswalk = tables.district_crosswalk(spark, data_dir)
    revisions = read_stream(spark, data_dir, "portfolio_revisions", files_per_batch)
    district_rows = filter_district_level(revisions.filter("change_type <> 'delete'"))
    district_rows = with_match_flag(district_rows, crosswalk, "kabkot_id", "known_code")
    district_rows = with_match_flag(
        district_rows,
        crosswalk,
        {"kabkot_id": "kabkot_id", "district": "kabkot"},
        "fits",
    )

    keys = ["kabkot_id", "district"]
    unmatched_rows = district_rows.filter("NOT fits").select(
        "revision_id", *keys, "known_code", "revised_at"
    )
    problem_expr = """CASE WHEN kabkot_id IS NULL THEN 'missing_code'
                      WHEN bool_or(known_code) THEN 'name_differs'
                      ELSE 'unknown_code' END"""
    alerts = (
        unmatched_rows.dropDuplicates(["revision_id"])
        .groupBy(*keys)
        .agg(
            expr(problem_expr).alias("problem"),
            count("*").alias("n_revisions"),
            F.min("revised_at").alias("first_revised_at"),
            F.max("revised_at").alias("last_revised_at"),
        )
    )
    return upsert_streaming_aggregate(
        alerts, KeyedTable(spark, f"{output_dir}/alerts", keys), output_dir
    )


@job
def stream_daily_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a ``days`` table counting revisions, deletes and arrivals over a day late per UTC revision date."""
    output_dir = output_dir or new_scratch_path(spark, "stream_daily_revisions")
    revisions = read_stream(
        spark, data_dir, "portfolio_revisions", files_per_batch
    ).selectExpr(
        "revision_id",
        "date(timestampadd(MICROSECOND, unix_micros(revised_at), timestamp_ntz'1970-01-01')) AS revised_day",
        "change_type = 'delete' AS is_delete",
        f"unix_micros(received_at) - unix_micros(revised_at) > {_MICROSECONDS_PER_DAY} AS is_late",
    )
    daily_counts = (
        revisions.dropDuplicates(["revision_id"])
        .groupBy("revised_day")
        .agg(
            count("*").alias("n_revisions"),
            count_if("is_delete").alias("n_deletes"),
            count_if("is_late").alias("n_late"),
        )
    )
    return upsert_streaming_aggregate(
        daily_counts,
        KeyedTable(spark, f"{output_dir}/days", ["revised_day"], max_changes=0),
        output_dir,
    )
