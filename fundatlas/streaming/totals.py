"""Running totals per mechanism and per district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fundatlas.catalog import job
from fundatlas.functions.amounts import row_amount, year_columns
from fundatlas.functions.names import quoted
from fundatlas.operators.cleaning import nullify_unfunded_cells
from fundatlas.operators.locations import filter_district_level
from fundatlas.operators.reconcile import totals_match_flag
from fundatlas.operators.reshape import filter_funded_rows, unpivot_funded_cells
from fundatlas.operators.revisions import (
    LOG_COLUMNS,
    with_default_revision_columns,
    compute_portfolio_upserts,
)
from fundatlas.plans.revisions.corrections import (
    open_portfolio_table,
    load_portfolio_and_revisions,
)
from fundatlas.sources import tables
from fundatlas.sources.keyed_table import KeyedTable
from fundatlas.sources.sinks import cached
from fundatlas.streaming.runner import (
    FILES_PER_BATCH,
    upsert_streaming_aggregate,
    read_stream,
    run_available_now,
)
from fundatlas.workspace import new_scratch_path


@job
def stream_mechanism_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a ``totals`` table with each mechanism's running total and reconciliation flag.

    The declared total is the mechanism's last non-null ``tec`` in sheet order.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_mechanism_totals")
    years = year_columns(tables.portfolio(spark, data_dir))
    rows = read_stream(spark, data_dir, "portfolio", files_per_batch, years)
    totals = (
        nullify_unfunded_cells(rows, years)
        .groupBy("im")
        .agg(
            count("*").alias("n_rows"),
            F.sum(row_amount(years)).alias("total_amt"),
            expr("max_by(tec, CASE WHEN tec IS NOT NULL THEN row_id END) AS tec"),
        )
        .withColumn("tec_diff", totals_match_flag())
    )
    return upsert_streaming_aggregate(
        totals, KeyedTable(spark, f"{output_dir}/totals", ["im"]), output_dir
    )


def _compute_deltas(df: DataFrame, sign: int) -> DataFrame:
    """Return the deltas that add stored rows to the totals (+1) or retract them (-1).

    Integer and fractional parts are summed separately. Integer sums are exact, so retracting a very large
    amount does not leave its rounding error in a small total.
    """
    return unpivot_funded_cells(
        filter_district_level(df.filter("NOT deleted"))
    ).selectExpr(
        "kabkot_id",
        "fiscal_year",
        f"{sign} AS n_rows",
        f"{sign} * rint(amount) AS units",
        f"{sign} * (amount - rint(amount)) AS fractions",
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n_rows", "units", "fractions"))
    totals = deltas.groupBy("kabkot_id", "fiscal_year").agg(*sum_exprs)
    return totals.filter("n_rows > 0").selectExpr("*", "units + fractions AS amount")


@job
def stream_revised_district_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a ``totals`` table of district-level funding per district code and year as revisions arrive.

    The ``rows`` table stores each row's current contribution so that a revision can retract it.
    Both tables are versioned by batch ID, so a replayed batch starts from the same state.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_revised_district_totals")
    rows_table = open_portfolio_table(spark, f"{output_dir}/rows")
    totals_table = KeyedTable(
        spark, f"{output_dir}/totals", ["kabkot_id", "fiscal_year"]
    )

    portfolio, _ = load_portfolio_and_revisions(spark, data_dir)
    years = year_columns(portfolio)
    district_rows = filter_district_level(portfolio).select(
        "row_id", "kabkot_id", "granularity", *map(quoted, years)
    )
    rows_table.overwrite(
        with_default_revision_columns(filter_funded_rows(district_rows, years)),
        version=0,
    )
    totals_table.overwrite(
        _sum_deltas(_compute_deltas(rows_table.read(), +1)), version=0
    )

    def apply_batch(revisions: DataFrame, batch_id: int) -> None:
        old_rows = rows_table.read(batch_id, keys=revisions)
        with cached(compute_portfolio_upserts(old_rows, revisions)) as upserts:
            rows_table.replace(upserts, version=batch_id + 1)
            deltas = _compute_deltas(upserts, +1).union(
                _compute_deltas(old_rows.join(upserts, "row_id", "semi"), -1)
            )
            totals_table.overwrite(
                _sum_deltas(totals_table.read(batch_id).drop("amount").union(deltas)),
                version=batch_id + 1,
            )

    stream = read_stream(spark, data_dir, "portfolio_revisions", files_per_batch, years)
    stream = stream.select(*LOG_COLUMNS, *map(quoted, district_rows.columns))
    run_available_now(spark, stream.writeStream.foreachBatch(apply_batch), output_dir)
    return totals_table.read().select("kabkot_id", "fiscal_year", "n_rows", "amount")
