"""Streaming job that unpivots uploaded workbooks to long format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, when

from fundatlas.catalog import job
from fundatlas.operators.cleaning import sentinel_to_null
from fundatlas.sources import workbooks
from fundatlas.streaming.runner import FILES_PER_BATCH, read_stream, run_available_now
from fundatlas.vocabulary import CURRENT_COLUMNS, CURRENT_SHEET
from fundatlas.workspace import new_scratch_path


@job
def stream_workbook_long_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append one row per sheet row and funded year for each valid upload, with exactly-once semantics.

    The ``uploads`` table is partitioned by ``status``: unpivoted rows go to ``ok``, and each rejected upload gets
    one row under its rejection reason. Using a single sink commits both atomically and decodes each file once.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_workbook_long_rows")
    uploads = read_stream(spark, data_dir, "workbook_files", files_per_batch)
    records = workbooks.decode_sheets(uploads, [CURRENT_SHEET]).withColumn(
        "status", workbooks.upload_status()
    )
    is_accepted = col("status") == "ok"
    layout = {header: workbooks.CURRENT_LAYOUT[header] for header in CURRENT_COLUMNS}
    years = when(is_accepted, workbooks.year_cells()).alias("years")
    rows = (
        records.filter(is_accepted == col("sheet_row").isNotNull())
        .transform(
            workbooks.typed_rows,
            layout,
            "status",
            "file_id",
            "file_path",
            "error",
            "sheet_row",
            years,
        )
        .select("*", inline_outer("years"))
        .filter(~is_accepted | (col("amount") != 0))
        .drop("years")
        .transform(sentinel_to_null)
    )
    path = f"{output_dir}/uploads"
    run_available_now(
        spark,
        rows.writeStream.format("parquet").partitionBy("status").option("path", path),
        output_dir,
    )
    accepted_rows = spark.read.schema(rows.schema).parquet(path).filter(is_accepted)
    return accepted_rows.select(
        "file_id", "sheet_row", "fiscal_year", *CURRENT_COLUMNS, "amount"
    )
