"""Helpers for running lightweight file decoders on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fundatlas.session import register_pickle_by_value

register_pickle_by_value(__name__)

Decoder = Callable[..., Iterable[dict[str, Any]]]

_RECORDS_PER_BATCH = 2048
_BYTES_PER_BATCH = 16 * 1024 * 1024


def repartition_files(files: DataFrame, partition_key: str) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Decoding a file costs far more than shuffling it."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = 0 if files.isStreaming else files.rdd.getNumPartitions()
    return (
        files
        if n_partitions >= parallelism
        else files.repartition(parallelism, partition_key)
    )


def decode_files(
    files: DataFrame, content_cols: Sequence[str], decoder: Decoder, schema_ddl: str
) -> DataFrame:
    """Apply ``decoder`` to the ``content_cols`` of each row and return the decoded records.

    ``schema_ddl`` defines the record schema; missing fields are null. All other input columns are
    passed through to each output record. Only one file at a time is held as Python objects.
    """
    passthrough_schema = files.drop(*content_cols).schema
    record_schema = StructType.fromDDL(schema_ddl)
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(record_schema)
    binary_cols = [
        field.name for field in record_schema if isinstance(field.dataType, BinaryType)
    ]

    def build_batch(
        source: pa.RecordBatch, row_indices: list[int], records: list[dict[str, Any]]
    ) -> pa.RecordBatch:
        left = source.select(passthrough_cols).take(row_indices)
        right = pa.RecordBatch.from_pylist(records, arrow_schema)
        return pa.RecordBatch.from_arrays(
            left.columns + right.columns, left.schema.names + right.schema.names
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            for index in range(batch.num_rows):
                for record in decoder(
                    *(batch[name][index].as_py() for name in content_cols)
                ):
                    row_indices.append(index)
                    records.append(record)
                    buffered_bytes += sum(
                        len(record.get(name) or b"") for name in binary_cols
                    )
                    if (
                        len(records) == _RECORDS_PER_BATCH
                        or buffered_bytes >= _BYTES_PER_BATCH
                    ):
                        yield build_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield build_batch(batch, row_indices, records)

    return files.mapInArrow(
        decode_batches, StructType(passthrough_schema.fields + record_schema.fields)
    )
