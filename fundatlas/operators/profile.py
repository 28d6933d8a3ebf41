"""Exact data profiling for any DataFrame with a flat schema.

Nulls, NaNs and blank strings count as missing. Every statistic is derived from counts per
distinct value, so a column skewed towards one value is cheaper to profile, not more expensive.
"""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc,
    broadcast,
    col,
    desc,
    element_at,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from fundatlas.functions.names import quoted, string_array_literal
from fundatlas.functions.values import normalize_field_value
from fundatlas.operators.ordering import with_running_total
from fundatlas.operators.reshape import unpivot_columns
from fundatlas.workspace import materialize

PERCENTILES = (5, 10, 25, 50, 75, 90, 95)

# Each value is reported in the output column that matches its data type.
VALUE_SLOTS = {
    "number_value": "double",
    "text_value": "string",
    "time_value": "timestamp_ntz",
}


def _value_slot_expressions(data_type: DataType) -> list[str]:
    """Build SQL expressions that cast ``value`` into its ``VALUE_SLOTS`` column and set the other two to null."""
    if isinstance(data_type, NumericType):
        slot_exprs = {"number_value": "value"}
    elif isinstance(data_type, (DateType, TimestampNTZType)):
        slot_exprs = {"time_value": "value"}
    elif isinstance(data_type, TimestampType):
        slot_exprs = {
            "time_value": "timestampadd(MICROSECOND, unix_micros(value), timestamp_ntz'1970-01-01')"
        }
    elif isinstance(data_type, BinaryType):
        slot_exprs = {"text_value": "hex(value)"}
    else:
        slot_exprs = {"text_value": "value"}
    return [
        f"CAST({slot_exprs.get(slot, 'NULL')} AS {dtype}) AS {slot}"
        for slot, dtype in VALUE_SLOTS.items()
    ]


def value_counts(df: DataFrame) -> DataFrame:
    """Count rows (``n``) per column ``position`` and distinct value, with missing values grouped into one row.

    Columns of the same type are counted together, so values are compared in their native type and each
    column is read once.
    """
    columns_by_type = defaultdict(dict)
    for position, field in enumerate(df.schema, 1):
        columns_by_type[field.dataType][str(position)] = normalize_field_value(
            field
        ).alias(str(position))
    if not columns_by_type:
        return value_counts(df.select(lit(0)).limit(0))
    count_dfs = [
        unpivot_columns(
            df.select(*columns.values()), list(columns), "position", "value"
        )
        .groupBy(expr("int(position) AS position"), "value")
        .count()
        .selectExpr(
            "position",
            "value IS NOT NULL AS present",
            *_value_slot_expressions(data_type),
            "count AS n",
        )
        for data_type, columns in columns_by_type.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def _column_name(df: DataFrame) -> Column:
    return element_at(string_array_literal(df.columns), col("position")).alias(
        "column_name"
    )


def _schema_to_df(df: DataFrame) -> DataFrame:
    """Return one row per schema field, so that columns with no values are still reported."""
    type_map = map_from_arrays(
        string_array_literal(df.columns),
        string_array_literal(dtype for _, dtype in df.dtypes),
    )
    schema_df = df.sparkSession.range(0, 1, 1, 1).select(posexplode(type_map))
    return schema_df.selectExpr(
        "key AS column_name", "pos + 1 AS position", "value AS data_type"
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and counts of present, missing and distinct values."""
    column_stats = (
        value_counts(df)
        .groupBy("position")
        .agg(
            expr("sum(n) FILTER (WHERE present) AS n_present"),
            expr("sum(n) FILTER (WHERE NOT present) AS n_missing"),
            expr("count_if(present) AS n_distinct"),
        )
    )
    summary = _schema_to_df(df).join(column_stats, "position", "left").fillna(0)
    return summary.select(
        "column_name", "position", "data_type", "n_present", "n_missing", "n_distinct"
    )


def extreme_values(df: DataFrame, count: int = 5) -> DataFrame:
    """Return each column's ``count`` lowest and highest distinct values, with their ``side`` and rank (``place``).

    Spark applies the rank limit in every task before the shuffle, so no single task receives an entire column.
    """
    distinct_values = value_counts(df).filter("present")

    def select_extremes(side: str, order: list[Column]) -> DataFrame:
        rank = row_number().over(Window.partitionBy("position").orderBy(*order))
        top_values = distinct_values.withColumn("place", rank).filter(
            col("place") <= count
        )
        return top_values.select(
            _column_name(df), lit(side).alias("side"), "place", *VALUE_SLOTS
        )

    return select_extremes("low", list(map(asc, VALUE_SLOTS))).union(
        select_extremes("high", list(map(desc, VALUE_SLOTS)))
    )


def value_frequencies(df: DataFrame, max_distinct: int = 20) -> DataFrame:
    """Return the count and share of each value in columns with at most ``max_distinct`` distinct values.

    An approximate distinct count first prunes high-cardinality columns so that their values are never
    shuffled. The limit itself is applied to exact counts.
    """
    estimates = df.agg(
        *(approx_count_distinct(normalize_field_value(field)) for field in df.schema)
    ).first()
    pruned_df = df.select(
        *(
            quoted(name)
            for name, estimate in zip(df.columns, estimates)
            if estimate <= 4 * max_distinct
        )
    )
    column_window = Window.partitionBy("position")
    return (
        value_counts(pruned_df)
        .filter("present")
        .withColumns(
            {
                "place": row_number().over(column_window.orderBy(*VALUE_SLOTS)),
                "share": col("n") / F.sum("n").over(column_window),
                "n_distinct": F.count("*").over(column_window),
            }
        )
        .filter(col("n_distinct") <= max_distinct)
        .select(_column_name(pruned_df), "place", *VALUE_SLOTS, "n", "share")
    )


def _quantile(percentage: int) -> Column:
    """Build an aggregate for the exact quantile, interpolating linearly between the two adjacent values."""
    scaled_rank = f"{percentage} * (grand_total - 1)"
    lower = f"min(number_value) FILTER (WHERE running_total > {scaled_rank} DIV 100)"
    upper = (
        f"min(number_value) FILTER (WHERE running_total > ({scaled_rank} + 99) DIV 100)"
    )
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % 100) / 100) AS p{percentage:02d}"
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def summarize_distributions(df: DataFrame) -> DataFrame:
    """Compute each numeric column's count, mean, exact quantiles, Gini mean difference and tie index.

    ``indicator_sum`` is the column sum if all values are 0 or 1, and null otherwise. The Gini mean
    difference is computed without a self-join: in sorted order, each value is added once per row with
    a smaller value and subtracted once per row with a larger one.
    """
    numeric_df = df.select(*map(quoted, _numeric_columns(df)))
    if not numeric_df.columns:
        raise ValueError(f"None of {df.dtypes} is numeric")
    counts = (
        value_counts(numeric_df)
        .filter("present")
        .select("position", "number_value", "n")
    )
    n_rows = "double(sum(n))"
    gini_weight = "(2 * running_total - n - grand_total)"
    column_stats = (
        with_running_total(counts, ["position"], "number_value", "n")
        .groupBy("position")
        .agg(
            F.sum("n").alias("n"),
            expr(f"sum(number_value * n) / {n_rows} AS mean"),
            *map(_quantile, PERCENTILES),
            expr(
                f"try_divide(2 * sum(number_value * n * {gini_weight}), {n_rows} * ({n_rows} - 1))"
            ).alias("gini_mean_diff"),
            expr(
                f"try_divide(1 - sum(pow(n / grand_total, 3)), 1 - pow({n_rows}, -2)) AS tie_index"
            ),
            expr(
                "CASE WHEN every(number_value IN (0, 1)) THEN sum(number_value * n) END AS indicator_sum"
            ),
        )
    )
    schema_df = _schema_to_df(numeric_df).select("column_name", "position")
    return (
        schema_df.join(column_stats, "position", "left")
        .drop("position")
        .fillna(0, ["n"])
    )


def drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute ``n_current`` and the exact ``drift`` for each shared numeric column that has values.

    Drift is the Kolmogorov-Smirnov distance: the largest difference between the two empirical CDFs. It is
    null if only one table has values. Scaling by both counts turns the difference into one integer running total.
    """
    current_columns = {name.lower() for name in _numeric_columns(current_df)}
    common_columns = [
        quoted(name)
        for name in _numeric_columns(baseline_df)
        if name.lower() in current_columns
    ]
    baseline_counts, current_counts = (
        value_counts(df.select(*common_columns)).filter("present")
        for df in (baseline_df, current_df)
    )
    counts = (
        baseline_counts.selectExpr(
            "position", "number_value", "n AS n_before", "0L AS n_now"
        )
        .union(current_counts.selectExpr("position", "number_value", "0L", "n"))
        .groupBy("position", "number_value")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_now").alias("n_now"))
    )
    counts = materialize(counts, "value-counts")
    sample_sizes = counts.groupBy("position").agg(
        F.sum("n_before").alias("n_older"), F.sum("n_now").alias("n_current")
    )
    step_expr = "CAST(n_before AS DECIMAL(18)) * n_current - CAST(n_now AS DECIMAL(18)) * n_older AS step"
    # Safe to broadcast: there is only one row per profiled column.
    cdf_steps = counts.join(broadcast(sample_sizes), "position").selectExpr(
        "*", step_expr
    )
    return (
        with_running_total(cdf_steps, ["position"], "number_value", "step")
        .groupBy("position", "n_older", "n_current")
        .agg(
            expr(
                "try_divide(double(max(abs(running_total))), double(n_older) * n_current) AS drift"
            )
        )
        .select(_column_name(baseline_df.select(*common_columns)), "n_current", "drift")
    )
