"""Publish related outputs as a single release with a manifest."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from fundatlas.functions.values import total
from fundatlas.sources.sinks import write_outputs, write_table


def _build_manifest_row(output_name: str, df: DataFrame, summed: bool) -> DataFrame:
    amount = total("amount") if summed else lit(None)
    return df.agg(
        lit(output_name).alias("output_name"),
        count("*").alias("n_rows"),
        amount.cast("double").alias("amount"),
    )


def publish(
    output_dir: str,
    *,
    csv: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
    summed: Collection[str],
    **csv_options: str,
) -> DataFrame:
    """Write ``csv`` exports and Parquet ``tables`` under ``output_dir`` and return the release manifest.

    The manifest lists each output's row count and, for those in ``summed``, its total ``amount``, both
    computed from the written files. It is truncated first and populated last, so a release is complete
    if and only if ``output_dir/manifest`` has rows. Each output is fully overwritten, so an interrupted
    run is safe to retry.
    """
    spark = next(iter({**csv, **tables}.values())).sparkSession
    manifest_path = f"{output_dir}/manifest"
    write_table(
        _build_manifest_row("", spark.range(0), summed=False).limit(0), manifest_path
    )
    outputs = write_outputs(output_dir, csv=csv, tables=tables, **csv_options)
    manifest_rows = [
        _build_manifest_row(name, df, name in summed) for name, df in outputs.items()
    ]
    return write_table(
        reduce(DataFrame.union, manifest_rows).coalesce(1), manifest_path
    )
