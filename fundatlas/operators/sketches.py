"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of values.

Each task builds its own sketches. They are merged in two stages, first by bucket, because a single
task could not merge all the partial sketches of a large input.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from fundatlas.functions.names import column, quoted
from fundatlas.functions.values import normalize_field_value, total
from fundatlas.operators.cleaning import drop_missing
from fundatlas.operators.joins import require_comparable_types
from fundatlas.operators.reshape import stack_column_groups

MERGE_BUCKETS = 256

# Log2 of the sketch sizes. The standard errors are about 0.8% (HLL) and 0.4% (Theta).
_HLL_LG_K = 14
_THETA_LG_K = 16

# KLL quantile sketch size, which keeps the rank error below 0.1%.
_KLL_K = 4096


def _group_by_merge_bucket(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS).groupBy(
        *map(quoted, keys), "_lane"
    )


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch of the non-null values, hashing them first to support any data type."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_K)


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], label_col: str, values: Mapping[str, Column]
) -> DataFrame:
    """Compute the non-null count ``n_rows`` and an HLL ``sketch`` per group and expression in ``values``.

    Each expression's name is stored in ``label_col``.
    """
    partial_sketches = _group_by_merge_bucket(df, *keys).agg(
        *(
            count(value).alias(f"n{index}")
            for index, value in enumerate(values.values())
        ),
        *(
            _distinct_sketch(value).alias(f"s{index}")
            for index, value in enumerate(values.values())
        ),
    )
    merge_exprs = {
        name: {"n_rows": total(f"n{index}"), "sketch": hll_union_agg(f"s{index}")}
        for index, name in enumerate(values)
    }
    return partial_sketches.groupBy(*map(quoted, keys)).agg(
        stack_column_groups(label_col, merge_exprs)
    )


def estimate_distinct_per_column(df: DataFrame) -> DataFrame:
    """Return the exact count ``n_present`` and ``approx_distinct`` of each column's non-missing values."""
    sketches = build_distinct_sketches(
        df,
        [],
        "column_name",
        {field.name: normalize_field_value(field) for field in df.schema},
    )
    return sketches.selectExpr(
        "column_name",
        "n_rows AS n_present",
        "hll_sketch_estimate(sketch) AS approx_distinct",
    )


def estimate_distinct_per_grain(
    sketches: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Roll up ``build_distinct_sketches`` output into ``n_rows`` and ``approx_distinct`` at each named grain.

    Distinct counts are not additive, but sketches are mergeable, so only the finest grain is sketched.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    grouping_sets = {
        name: {key: column(key) if key in grain else lit(None) for key in keys}
        for name, grain in grains.items()
    }
    return (
        sketches.filter("n_rows > 0")
        .select(stack_column_groups("grain", grouping_sets), "n_rows", "sketch")
        .groupBy("grain", *map(quoted, keys))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct"),
        )
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact count ``n`` and an observed value approximating the quantile, per group and ``pct``."""
    grouped = _group_by_merge_bucket(drop_missing(df, value_col), *keys)
    partial_sketches = grouped.agg(
        kll_sketch_agg_double(column(value_col).cast("double"), _KLL_K).alias("sketch")
    )
    merged = partial_sketches.groupBy(*map(quoted, keys)).agg(
        kll_merge_agg_double("sketch", _KLL_K).alias("sketch")
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), quantiles)).alias(
        "pct", value_col
    )
    estimates = merged.select(
        *map(quoted, keys), by_percentile, kll_sketch_get_n_double("sketch").alias("n")
    )
    return estimates.select(*map(quoted, keys), "pct", "n", quoted(value_col))


def find_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the frequent values of each string column, with estimated counts in ``approx_rows``.

    Includes every value with a relative frequency of at least ``min_support``, and none below half of it.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        raise ValueError(f"None of {df.dtypes} is text")
    # Tracking this many values keeps the error within 0.2 * min_support, so a 0.75 * min_support cutoff is safe.
    max_tracked = math.ceil(20 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = _group_by_merge_bucket(df).agg(
        count("*").alias("n_rows"),
        *(
            expr(f"approx_top_k_accumulate({quoted(name)}, {max_tracked}) AS s{i}")
            for i, name in enumerate(string_cols)
        ),
    )
    top_k_exprs = {
        name: {
            "top": expr(
                f"approx_top_k_estimate(approx_top_k_combine(s{i}, {max_tracked}), {top_k})"
            )
        }
        for i, name in enumerate(string_cols)
    }
    # Group by a constant so that an empty input, which has no sketches to combine, produces no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n_rows").alias("n_rows"), stack_column_groups("column_name", top_k_exprs)
    )
    return (
        merged.select(
            "column_name", "n_rows", inline("top").alias("text_value", "approx_rows")
        )
        .filter(
            col("text_value").isNotNull()
            & (col("approx_rows") >= col("n_rows") * 0.75 * min_support)
        )
        .drop("n_rows")
    )


def estimate_key_overlap(x: DataFrame, y: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate how many distinct values of each key column are only in ``x``, only in ``y``, and in both.

    Null counts as a value. The error is a small fraction of the union's cardinality.
    """
    sides = [side.select(*map(quoted, keys)) for side in (x, y)]
    for fields in zip(sides[0].schema, sides[1].schema):
        require_comparable_types(*fields)
    tagged = (
        sides[0]
        .withColumn("_from_x", lit(True))
        .union(sides[1].withColumn("_from_x", lit(False)))
    )
    partial_sketches = _group_by_merge_bucket(tagged, "_from_x").agg(
        *(
            theta_sketch_agg(xxhash64(quoted(key)), _THETA_LG_K).alias(f"s{i}")
            for i, key in enumerate(keys)
        )
    )
    merge_exprs = {
        key: {
            "x": expr(f"theta_union_agg(s{i}, {_THETA_LG_K}) FILTER (WHERE _from_x)"),
            "y": expr(
                f"theta_union_agg(s{i}, {_THETA_LG_K}) FILTER (WHERE NOT _from_x)"
            ),
        }
        for i, key in enumerate(keys)
    }
    return partial_sketches.agg(stack_column_groups("key_name", merge_exprs)).select(
        "key_name",
        theta_sketch_estimate(theta_difference("x", "y")).alias("x_only"),
        theta_sketch_estimate(theta_difference("y", "x")).alias("y_only"),
        theta_sketch_estimate(theta_intersection("x", "y")).alias("in_both"),
    )
