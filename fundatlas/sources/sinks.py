"""Distributed writers. Each output is a directory of part files and may only overwrite a previous Spark output."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import BinaryType, StructType

from fundatlas.functions.names import quoted
from fundatlas.functions.values import NESTED_TYPES
from fundatlas.operators.cleaning import nan_to_null
from fundatlas.session import defaults
from fundatlas.workspace import has_non_spark_files

Result = TypeVar("Result")

# CSV dialect expected by the dashboard: header row, NA for null, doubled quotes, ISO 8601 timestamps, no trimming.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_MAX_CONCURRENT_ACTIONS = 8


def _overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    if has_non_spark_files(df.sparkSession, path):
        raise FileExistsError(
            f"{path} is not an earlier output, so it is not replaced; choose another folder"
        )
    # Always write the _SUCCESS marker, since an output is only considered complete once it has one.
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, preserving column metadata such as geometry annotations."""
    _overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. The literal string ``NA`` is indistinguishable from null and is read as null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as CSV and read it back.

    Part files sorted by name preserve the row order of ``df``. Nested values are serialized as JSON.
    ``options`` are storage options passed to the Spark writer, such as ``compression``.
    """
    binary_columns = [
        field.name for field in df.schema if isinstance(field.dataType, BinaryType)
    ]
    if binary_columns:
        raise ValueError(
            f"CSV cannot hold the binary columns {binary_columns}; strip the geometry first"
        )
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    df = nan_to_null(df).withColumns(
        {name: to_json(quoted(name)) for name in nested_columns}
    )
    _overwrite_writer(df, path).options(**CSV_DIALECT, **options).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def tee_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return it unchanged. It is not cached, so downstream actions recompute it."""
    write_csv(df, path)
    return df


def write_outputs(
    output_dir: str,
    *,
    csv: Mapping[str, DataFrame] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    **csv_options: str,
) -> dict[str, DataFrame]:
    """Write CSV exports and Parquet tables concurrently, each to ``output_dir/<name>``, and read them back."""
    writes = {}
    for writer, outputs in (
        (partial(write_csv, **csv_options), csv or {}),
        (write_table, tables or {}),
    ):
        for name, df in outputs.items():
            if not name.strip(".") or "/" in name or name in writes:
                raise ValueError(
                    f"Outputs need distinct, plain folder names, unlike {name!r}"
                )
            writes[name], spark = (
                partial(writer, df, f"{output_dir}/{name}"),
                df.sparkSession,
            )
    return run_concurrently(spark, writes) if writes else {}


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across outputs and unpersist it on exit. Lost blocks are recomputed from lineage."""
    # Without this setting a cached DataFrame keeps every shuffle partition, producing many small files.
    with defaults(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
