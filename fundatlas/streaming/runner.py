"""Helpers for reading input tables as streams and running queries over all available input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fundatlas.functions.names import quoted
from fundatlas.session import (
    SHUFFLE_PARTITIONS_KEY,
    defaults,
    get_static_partition_count,
)
from fundatlas.sources.keyed_table import KeyedTable

_SHEET_FIELDS = """
    im string, province string, district string, kabkot_id bigint, granularity string, sector string,
    partner string, startdate timestamp_ntz, enddate timestamp_ntz, tec double, notes string
"""
STREAM_SCHEMAS = {
    "portfolio": f"row_id bigint, {_SHEET_FIELDS}",
    "portfolio_revisions": f"""
        revision_id bigint, row_id bigint, change_type string,
        revised_at timestamp_ltz, received_at timestamp_ltz, {_SHEET_FIELDS}
    """,
    "workbook_files": "file_id bigint, file_path string, received_at timestamp_ltz, file_bytes binary",
}

FILES_PER_BATCH = 1000

# By default Spark ignores new files whose modification time is more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"

# State grows with the number of mechanisms and revisions, so use RocksDB to keep it on disk instead of the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int,
    years: Sequence[str] = (),
) -> DataFrame:
    """Read an input table as a stream, using its fixed schema plus the given year columns."""
    schema = ", ".join(
        [STREAM_SCHEMAS[name], *(f"{quoted(year)} double" for year in years)]
    )
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The braces make the path a glob, which is the only way the file stream source accepts a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Process all available input, resuming from the checkpoint in ``output_dir``."""
    # A query copies the session config on start, so these settings only need to apply until then.
    with defaults(
        spark,
        {
            **STATE_STORE_CONF,
            SHUFFLE_PARTITIONS_KEY: str(get_static_partition_count(spark)),
        },
    ):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, table: KeyedTable, output_dir: str
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into ``table`` and return its final contents.

    Rows are running aggregates rather than deltas, so replaying a batch after a restart is idempotent.
    """
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    run_available_now(table.spark, writer, output_dir)
    return (
        table.read()
        if table.has(0)
        else table.spark.createDataFrame([], aggregate_df.schema)
    )
