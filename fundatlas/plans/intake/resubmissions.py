"""Incremental ingestion of sheet rows, where a resubmitted workbook replaces its previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fundatlas.catalog import job
from fundatlas.operators.revisions import split_by_arrival_time
from fundatlas.operators.skew import broadcast_if_small
from fundatlas.plans.intake.workbooks import uploads
from fundatlas.sources import workbooks
from fundatlas.sources.keyed_table import KeyedTable
from fundatlas.sources.workbooks import CURRENT_LAYOUT, UPLOAD_VERSION
from fundatlas.vocabulary import CURRENT_SHEET, YEAR_PREFIX
from fundatlas.workspace import new_scratch_path, materialize


def open_sheet_rows_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open ``sheet_rows``. Each path has an extra row with a null ``sheet_row`` so empty sheets keep their version."""
    return KeyedTable(spark, f"{output_dir}/sheet_rows", ["file_path"])


def upsert_uploads(table: KeyedTable, batch: DataFrame) -> None:
    """Replace the rows of every path that has a newer valid upload in ``batch``, in a single commit.

    Stale or already ingested uploads are filtered out by path and version without being decoded.
    """
    version = struct(*UPLOAD_VERSION)
    if table.has(0):
        stored = workbooks.summaries(table.read(keys=batch)).select(
            "file_path", version.alias("_stored")
        )
        is_newer = col("_stored").isNull() | (version > col("_stored"))
        new_uploads = (
            batch.select("file_path", *UPLOAD_VERSION)
            .join(stored, "file_path", "left")
            .filter(is_newer)
        )
        new_uploads = materialize(new_uploads.select(*UPLOAD_VERSION), "new-uploads")
        (min_file_id,) = new_uploads.agg(F.min("file_id")).first()
        if min_file_id is None:
            return
        # Predicate pushdown on the lower bound lets the scan skip files that contain only older uploads.
        batch = batch.filter(col("file_id") >= min_file_id).join(
            broadcast_if_small(new_uploads), "file_id", "semi"
        )
    records = materialize(
        workbooks.decode_sheets(batch, [CURRENT_SHEET]), "sheet-records"
    )
    non_year_layout = {
        header: dtype
        for header, dtype in CURRENT_LAYOUT.items()
        if not header.startswith(YEAR_PREFIX)
    }
    extra_columns = (
        "file_path",
        *UPLOAD_VERSION,
        "sheet_row",
        workbooks.year_cells().alias("years"),
    )
    table.replace(
        workbooks.typed_rows(
            workbooks.current_uploads(records), non_year_layout, *extra_columns
        )
    )


@job
def upsert_resubmitted_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the latest valid workbook per path into the ``sheet_rows`` table and return its rows.

    Uploads are split into ``batches`` by arrival time. Rerun with the same ``output_dir`` to
    resume an interrupted run or ingest new uploads.
    """
    table = open_sheet_rows_table(
        spark, output_dir or new_scratch_path(spark, "upsert_resubmitted_workbooks")
    )
    for batch in split_by_arrival_time(uploads(spark, data_dir), batches):
        upsert_uploads(table, batch)
    row_amount = "aggregate(years.amount, 0D, (total, amount) -> total + coalesce(amount, 0)) AS row_amount"
    df = workbooks.sheet_rows(table.read())
    return df.selectExpr(
        "file_path", "sheet_row", "file_id", "im", "district", "tec", row_amount
    )
