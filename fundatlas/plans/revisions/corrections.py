"""Jobs that apply field office revisions to the portfolio, its long table and its discrepancies.

Stored tables are updated one commit at a time. Rerun a job with the same ``output_dir`` to resume
an interrupted run or ingest new revisions; applying a revision is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_timestamp_ltz

from fundatlas.catalog import job
from fundatlas.functions.amounts import row_amount, year_columns
from fundatlas.functions.names import columns_except, quoted
from fundatlas.functions.values import within_tolerance
from fundatlas.operators.reconcile import unpivot_with_totals
from fundatlas.operators.reshape import filter_funded_rows
from fundatlas.operators.revisions import (
    LOG_COLUMNS,
    ROWS_PER_RANGE,
    split_by_arrival_time,
    with_default_revision_columns,
    compute_history_upserts,
    compute_long_table_upserts,
    compute_portfolio_upserts,
    get_versions_as_of,
    get_latest_revisions,
)
from fundatlas.sources import tables
from fundatlas.sources.keyed_table import KeyedTable
from fundatlas.workspace import new_scratch_path


def open_portfolio_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a portfolio table, range-partitioned by ``row_id`` so that small updates rewrite few partitions."""
    return KeyedTable(spark, path, ["row_id"], keys_per_range=ROWS_PER_RANGE)


def load_portfolio_and_revisions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load both tables and align their sheet columns, so a year column present in only one is not lost."""
    portfolio = tables.portfolio(spark, data_dir)
    revisions = tables.read_table(spark, data_dir, "portfolio_revisions")
    empty_revisions = revisions.drop(*LOG_COLUMNS).limit(0)
    return (
        portfolio.unionByName(empty_revisions, allowMissingColumns=True),
        revisions.unionByName(portfolio.limit(0), allowMissingColumns=True),
    )


@job
def merge_portfolio_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge all updates, inserts and deletes into the ``portfolio`` table and return its current rows.

    Revisions are split into ``batches`` by arrival time. ``revision_id`` is null for rows that were never revised.
    """
    output_dir = output_dir or new_scratch_path(spark, "merge_portfolio_revisions")
    portfolio, revisions = load_portfolio_and_revisions(spark, data_dir)
    table = open_portfolio_table(spark, f"{output_dir}/portfolio")
    table.overwrite(with_default_revision_columns(portfolio), version=0)
    for batch in split_by_arrival_time(revisions, batches):
        table.replace(compute_portfolio_upserts(table.read(keys=batch), batch))
    return (
        table.read()
        .filter("NOT deleted")
        .select(*map(quoted, portfolio.columns), "revision_id")
    )


@job
def portfolio_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    as_of: str | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 table ``history`` and return every row version with its validity interval.

    ``valid_from`` is null for the original version and ``valid_to`` for the current one; a delete leaves a gap.
    If ``as_of`` is given (e.g. 2018-08-01T00:00:00Z), returns only the snapshot at that time.
    """
    output_dir = output_dir or new_scratch_path(spark, "portfolio_history")
    portfolio, revisions = load_portfolio_and_revisions(spark, data_dir)
    table = open_portfolio_table(spark, f"{output_dir}/history")
    table.overwrite(
        with_default_revision_columns(portfolio).withColumn(
            "valid_to", col("revised_at")
        ),
        version=0,
    )
    for batch in split_by_arrival_time(revisions, batches):
        table.replace(compute_history_upserts(table.read(keys=batch), batch))
    sheet_columns = map(quoted, columns_except(portfolio, ["row_id"]))
    events = table.read().filter("NOT deleted")
    versions = events.selectExpr(
        "row_id", "revision_id", "revised_at AS valid_from", "valid_to", *sheet_columns
    )
    return (
        versions
        if as_of is None
        else get_versions_as_of(versions, to_timestamp_ltz(lit(as_of)))
    )


@job
def refresh_long_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    carried: tuple[str, ...] = ("granularity",),
) -> DataFrame:
    """Apply all revisions to the ``long`` table, recomputing totals and flags for all rows of affected mechanisms.

    ``carried`` lists the sheet columns to pass through in addition to the mechanism and its amounts.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh_long_table")
    portfolio, revisions = load_portfolio_and_revisions(spark, data_dir)
    wide_df = portfolio.select(
        "row_id", "im", "tec", *map(quoted, [*carried, *year_columns(portfolio)])
    )
    table = open_portfolio_table(spark, f"{output_dir}/long")
    table.overwrite(
        with_default_revision_columns(unpivot_with_totals(wide_df)), version=0
    )
    table.replace(
        compute_long_table_upserts(
            table.read(), table.read(keys=revisions), revisions, year_columns(revisions)
        )
    )
    columns = (
        "row_id",
        "fiscal_year",
        "im",
        "amount",
        "tec",
        "total_amt",
        "tec_diff",
        *map(quoted, carried),
    )
    return table.read().filter("NOT deleted").select(*columns)


@job
def discrepancy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each discrepancy as closed, opened or remaining after revisions are applied."""
    portfolio, revisions = load_portfolio_and_revisions(spark, data_dir)
    years = year_columns(portfolio)
    latest_revisions = get_latest_revisions(revisions, ["row_id", "im", "tec", *years])

    def select_amounts(df: DataFrame, before: Column, after: Column) -> DataFrame:
        amount = row_amount(years).alias("amount")
        return filter_funded_rows(df, years).select(
            "im", "tec", amount, before.alias("before"), after.alias("after")
        )

    def build_reconciliation_aggs(state: str) -> list[Column]:
        # Checking the min and max declared totals is enough to detect a mismatch in any row.
        amount = expr(f"coalesce(sum(amount) FILTER (WHERE {state}), 0)")
        min_total, max_total = (
            expr(f"{agg_func}(tec) FILTER (WHERE {state})")
            for agg_func in ("min", "max")
        )
        is_reconciled = within_tolerance(min_total, amount) & within_tolerance(
            max_total, amount
        )
        return [
            amount.alias(f"amount_{state}"),
            is_reconciled.eqNullSafe(False).alias(f"off_{state}"),
        ]

    flagged = portfolio.join(
        latest_revisions.selectExpr("row_id", "true AS _revised"), "row_id", "left"
    )
    originals = select_amounts(
        flagged, before=lit(True), after=col("_revised").isNull()
    )
    replacements = select_amounts(
        latest_revisions.filter("NOT deleted"), before=lit(False), after=lit(True)
    )
    status = "CASE WHEN NOT off_after THEN 'closed' WHEN NOT off_before THEN 'opened' ELSE 'remains' END AS status"
    return (
        originals.union(replacements)
        .groupBy("im")
        .agg(*build_reconciliation_aggs("before"), *build_reconciliation_aggs("after"))
        .filter("off_before OR off_after")
        .selectExpr("im", status, "amount_before", "amount_after")
    )
