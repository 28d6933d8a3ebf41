"""Sorting, top-N and running totals. Nulls sort last; strings sort by code point unless a language is given."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collate,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StringType

from fundatlas.functions.names import column, quoted
from fundatlas.operators.joins import join_on_keys
from fundatlas.workspace import materialize


def _sort_keys(
    df: DataFrame, keys: Sequence[str], language: str | None
) -> list[Column]:
    """Build the sort keys. If ``language`` is given, strings use its collation, with ties broken by code point."""
    columns = []
    for field in df.select(*map(quoted, keys)).schema:
        if language and isinstance(field.dataType, StringType):
            columns.append(collate(column(field.name), language))
        columns.append(column(field.name))
    return columns


def _sort_order(
    df: DataFrame, keys: Sequence[str], descending: bool, language: str | None = None
) -> list[Column]:
    return list(
        map(
            desc_nulls_last if descending else asc_nulls_last,
            _sort_keys(df, keys, language),
        )
    )


def sort_rows(
    df: DataFrame,
    keys: Sequence[str],
    *,
    descending: bool = False,
    language: str | None = None,
) -> DataFrame:
    """Sort the DataFrame globally, optionally using the collation of a ``language`` such as ``en`` or ``sv``.

    Spark sends equal sort keys to the same task, so the input partition ID is added as a final sort
    key to spread heavily skewed keys across tasks.
    """
    return df.orderBy(
        *_sort_order(df, keys, descending, language), spark_partition_id()
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], count: int, *, descending: bool = False
) -> DataFrame:
    """Return the first ``count`` rows in sort order, numbered from 1 in a leading ``place`` column."""
    order = _sort_order(df, keys, descending)
    return (
        df.orderBy(*order)
        .limit(count)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], output_col: str, *, language: str | None = None
) -> DataFrame:
    """Prepend a 1-based row number in ``sort_rows`` order, without moving all rows to a single partition."""
    sort_exprs = [
        expr for key in _sort_keys(df, keys, language) for expr in (key.isNull(), key)
    ]
    sort_key = struct(
        *(expr.alias(f"part_{index}") for index, expr in enumerate(sort_exprs))
    )
    numbered_df = with_running_total(
        df.withColumns({"_order": sort_key, "_one": lit(1)}), [], "_order", "_one"
    )
    return numbered_df.select(
        col("running_total").alias(output_col), *map(quoted, df.columns)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Append the ``running_total`` and ``grand_total`` of ``weight_col`` per group, ascending by ``order_col``.

    Rows are range-partitioned into evenly sized partitions. Each partition is summed independently and
    then offset by the totals of the preceding ones, so no task has to process an entire group.
    """
    key_columns = [quoted(key) for key in keys]
    partitioned_df = df.repartitionByRange(*key_columns, quoted(order_col)).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds are sampled, so materialize to give both reads below the same partition assignments.
    partitioned_df = materialize(partitioned_df, "ranges")

    group_window = Window.partitionBy(*key_columns)
    offsets = (
        partitioned_df.groupBy(*key_columns, "_range")
        .agg(F.sum(column(weight_col)).alias("_weight"))
        .select(
            *key_columns,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("grand_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*key_columns, "_range")
        .orderBy(quoted(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_on_keys(partitioned_df, offsets, [*keys, "_range"], "inner")
        .withColumn(
            "running_total",
            col("_offset") + F.sum(column(weight_col)).over(cumulative_window),
        )
        .drop("_range", "_offset")
    )
