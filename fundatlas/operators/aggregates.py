"""Grouped aggregations. Null keys form their own group, and all use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, struct

from fundatlas.functions.names import columns_except, quoted
from fundatlas.functions.values import total
from fundatlas.operators.cleaning import drop_missing, nan_to_null
from fundatlas.operators.reshape import stack_column_groups


def count_by_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None, name: str = "n"
) -> DataFrame:
    """Count rows per key combination or, if ``weight`` is given, sum that column, ignoring null and NaN."""
    if weight is None:
        return df.groupBy(*map(quoted, keys)).agg(count("*").alias(name))
    return (
        nan_to_null(df)
        .groupBy(*map(quoted, keys))
        .agg(total(quoted(weight)).alias(name))
    )


def count_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct key combinations as one ``n_groups`` row. Unlike ``count_distinct``, this includes null keys."""
    return df.select(*map(quoted, keys)).distinct().agg(count("*").alias("n_groups"))


def frequency_table(df: DataFrame, name: str) -> DataFrame:
    """Count rows per value of a column, sorted by value and excluding null and NaN."""
    return count_by_keys(drop_missing(df, name), [name]).orderBy(quoted(name))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_columns``, compared in order."""
    row = struct(*map(quoted, columns_except(df, keys)))
    latest = df.groupBy(*map(quoted, keys)).agg(
        max_by(row, struct(*map(quoted, version_columns))).alias("_row")
    )
    return latest.selectExpr(*map(quoted, keys), "_row.*").selectExpr(
        *map(quoted, df.columns)
    )


def yearly_totals(
    funded: DataFrame, keys: Sequence[str], years: Sequence[str]
) -> DataFrame:
    """Compute the total ``amount`` and exact ``n_mechanisms`` per key combination and funded year.

    Expects the output of ``reshape.filter_funded_rows``. The data stays in wide format until the end and is
    pre-aggregated by mechanism, which reduces skew by spreading a hot area key across its mechanisms.
    """
    key_columns = [quoted(key) for key in keys]
    per_mechanism = funded.groupBy(*key_columns, "im").agg(
        *(F.sum(quoted(year)).alias(year) for year in years)
    )
    per_year = {
        year: {
            "amount": F.sum(quoted(year)),
            "n_mechanisms": expr(
                f"count(im) FILTER (WHERE {quoted(year)} IS NOT NULL)"
            ),
        }
        for year in years
    }
    return (
        per_mechanism.groupBy(*key_columns)
        .agg(stack_column_groups("fiscal_year", per_year))
        .filter("amount IS NOT NULL")
    )
