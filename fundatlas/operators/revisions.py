"""Apply field office revisions to stored tables.

A revision inserts, updates or deletes one whole portfolio row. Conflicts are resolved last-write-wins by
edit time, regardless of arrival order. Each stored row therefore records the revision that produced it, and
deleted rows are kept as tombstones so that a late-arriving older revision cannot restore them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from fundatlas.functions.names import (
    columns_except,
    quoted,
    require_columns_absent,
    require_columns,
)
from fundatlas.operators.aggregates import latest_per_key
from fundatlas.operators.cleaning import nan_to_null
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.reconcile import totals_match_flag
from fundatlas.operators.reshape import unpivot_funded_cells
from fundatlas.operators.skew import lookup, with_group_aggregates
from fundatlas.workspace import materialize

# These columns order a row's revisions; the highest version takes precedence.
REVISION_VERSION_COLUMNS = ("revised_at", "revision_id")

# Revision log metadata columns, which are not part of the source sheet.
LOG_COLUMNS = (*REVISION_VERSION_COLUMNS, "change_type", "received_at")

# Stored tables are partitioned into row ID ranges of this size.
ROWS_PER_RANGE = 4_000_000


def split_by_arrival_time(revision_log: DataFrame, count: int) -> list[DataFrame]:
    """Split the revision log into ``count`` batches for replay, each covering an equal ``received_at`` interval."""
    if count < 1:
        raise ValueError(f"A log is loaded in at least one batch, not {count}")
    received_at = col("received_at")
    min_ts, max_ts = (
        revision_log.agg(
            unix_micros(F.min(received_at)), unix_micros(F.max(received_at))
        )
        .fillna(0)
        .first()
    )
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * index // count))
        for index in range(count + 1)
    ]
    return [
        revision_log.filter((received_at >= start) & (received_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def with_default_revision_columns(df: DataFrame) -> DataFrame:
    """Convert unrevised rows to the storage schema, replacing NaN with null and adding default revision columns."""
    require_columns_absent(df, [*REVISION_VERSION_COLUMNS, "deleted"])
    return nan_to_null(df).selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_LTZ) AS revised_at",
        "CAST(NULL AS BIGINT) AS revision_id",
        "false AS deleted",
    )


def get_latest_revisions(revisions: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest revision per ``row_id`` in the storage schema, with the given source ``columns``."""
    require_columns(revisions, columns, "The revision log")
    normalized_df = nan_to_null(revisions).selectExpr(
        *map(quoted, columns),
        *REVISION_VERSION_COLUMNS,
        "change_type = 'delete' AS deleted",
    )
    return latest_per_key(normalized_df, ["row_id"], REVISION_VERSION_COLUMNS)


def filter_unapplied_revisions(
    latest_revisions: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Drop the revisions whose row already has the same or a newer version in ``target_df``."""
    applied_versions = target_df.filter("revision_id IS NOT NULL").select(
        col("row_id").alias("_row_id"),
        struct(*REVISION_VERSION_COLUMNS).alias("_version"),
    )
    is_stale = (col("row_id") == col("_row_id")) & (
        struct(*REVISION_VERSION_COLUMNS) <= col("_version")
    )
    return latest_revisions.join(applied_versions, is_stale, "anti")


def compute_portfolio_upserts(target_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows to upsert by ``row_id`` into a stored wide table, skipping revisions already applied."""
    return filter_unapplied_revisions(
        get_latest_revisions(revisions, columns_except(revisions, LOG_COLUMNS)),
        target_df,
    )


def compute_long_table_upserts(
    target_df: DataFrame, matched_df: DataFrame, revisions: DataFrame, years: list[str]
) -> DataFrame:
    """Return the rows that replace all rows with the same ``row_id`` in a stored long table.

    ``matched_df`` is the subset of ``target_df`` whose row IDs appear in ``revisions``. Totals are recomputed
    only for the old and new mechanisms of revised rows, whose other rows are found in one scan of ``target_df``.
    A row left with no funding becomes a tombstone with ``deleted`` set.
    """
    derived_columns = [
        "fiscal_year",
        "amount",
        "total_amt",
        "tec_diff",
        *REVISION_VERSION_COLUMNS,
        "deleted",
    ]
    latest_revisions = get_latest_revisions(
        revisions, [*columns_except(target_df, derived_columns), *years]
    )
    revised_df = materialize(
        filter_unapplied_revisions(latest_revisions, matched_df), "revised-rows"
    )
    new_rows = unpivot_funded_cells(revised_df.filter("NOT deleted"), years)

    old_mechanisms = (
        matched_df.filter("NOT deleted").join(revised_df, "row_id", "semi").select("im")
    )
    affected_mechanisms = materialize(
        old_mechanisms.union(new_rows.select("im")).distinct(), "affected-mechanisms"
    )
    active_rows = target_df.filter("NOT deleted").drop("total_amt", "tec_diff")
    unrevised_rows = materialize(
        lookup(active_rows, affected_mechanisms, "im", "semi").join(
            revised_df, "row_id", "anti"
        ),
        "siblings",
    )
    tombstones = revised_df.join(new_rows, "row_id", "anti").selectExpr(
        "row_id", *REVISION_VERSION_COLUMNS, "true AS deleted"
    )
    totals_df = with_group_aggregates(
        unrevised_rows.unionByName(new_rows), ["im"], total_amt=F.sum("amount")
    )
    upserts = totals_df.withColumn("tec_diff", totals_match_flag()).unionByName(
        tombstones, allowMissingColumns=True
    )
    return upserts.select(*map(quoted, target_df.columns))


def _with_valid_to(events: DataFrame) -> DataFrame:
    """Append ``valid_to``, the time of the row's next event. Events are bucketed by hour to limit hot-key skew."""
    bucketed_df = events.withColumn("_hour", floor(unix_seconds("revised_at") / 3600))
    next_bucket_start = lead(F.min("revised_at")).over(
        Window.partitionBy("row_id").orderBy("_hour")
    )
    next_bucket_df = bucketed_df.groupBy("row_id", "_hour").agg(
        next_bucket_start.alias("_later")
    )
    next_in_bucket = lead("revised_at").over(
        Window.partitionBy("row_id", "_hour").orderBy("revised_at")
    )
    joined_df = join_on_keys(bucketed_df, next_bucket_df, ["row_id", "_hour"], "inner")
    return joined_df.withColumn("valid_to", coalesce(next_in_bucket, "_later")).drop(
        "_hour", "_later"
    )


def compute_history_upserts(
    stored_events: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return the full event history of each row whose history is changed by ``revisions``.

    ``stored_events`` holds the existing events for the row IDs in ``revisions``. Deletions count as events.
    Revisions with the same ``row_id`` and ``revised_at`` are deduplicated, keeping the highest ``revision_id``.
    """
    event_keys = ["row_id", "revised_at"]
    incoming_events = nan_to_null(revisions).withColumn(
        "deleted", col("change_type") == "delete"
    )
    incoming_events = latest_per_key(
        incoming_events.drop("change_type", "received_at"), event_keys, ["revision_id"]
    )
    stored_versions = stored_events.selectExpr(*event_keys, "revision_id AS _known")
    new_events = (
        incoming_events.join(stored_versions, event_keys, "left")
        .filter("_known IS NULL OR _known < revision_id")
        .drop("_known")
    )
    new_events = materialize(new_events, "new-events")
    retained_events = (
        stored_events.join(new_events.select("row_id").distinct(), "row_id", "semi")
        .join(new_events, event_keys, "anti")
        .drop("valid_to")
    )
    return _with_valid_to(
        materialize(
            retained_events.unionByName(new_events, allowMissingColumns=True), "events"
        )
    )


def get_versions_as_of(versions: DataFrame, as_of: Column) -> DataFrame:
    """Return a point-in-time snapshot of the portfolio: the row versions that were valid at ``as_of``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    return versions.filter(
        has_started & (col("valid_to").isNull() | (as_of < col("valid_to")))
    )
