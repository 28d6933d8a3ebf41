"""Exact profiles of the portfolios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundatlas.catalog import job
from fundatlas.operators import profile
from fundatlas.sources import tables
from fundatlas.sources.sinks import write_table
from fundatlas.workspace import new_scratch_path


def _load_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portfolio without ``row_id``, a surrogate key that is not useful to profile."""
    return tables.portfolio(spark, data_dir).drop("row_id")


@job
def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-missing, missing and distinct counts of every column in both portfolios."""
    current, legacy = (
        profile.column_summary(table).select(lit(name).alias("table_name"), "*")
        for name, table in (
            ("portfolio", tables.portfolio(spark, data_dir)),
            ("portfolio_legacy", tables.read_legacy_portfolio(spark, data_dir)),
        )
    )
    return current.union(legacy)


@job
def profile_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each numeric column's mean, exact quantiles, Gini mean difference and tie index.

    The output table ``distribution`` also includes ``indicator_sum``, the sum of each binary (0/1) column.
    """
    output_dir = output_dir or new_scratch_path(spark, "profile_distribution")
    stats = profile.summarize_distributions(_load_sheet_columns(spark, data_dir))
    return write_table(stats, f"{output_dir}/distribution").drop("indicator_sum")


@job
def profile_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest and five highest distinct values of each column, to help spot invalid data."""
    return profile.extreme_values(_load_sheet_columns(spark, data_dir))


@job
def profile_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and proportions for each column with at most 20 distinct values."""
    return profile.value_frequencies(_load_sheet_columns(spark, data_dir))


@job
def legacy_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric legacy column and measure its distribution drift in the current portfolio.

    ``drift`` is the Kolmogorov-Smirnov statistic: the largest gap between the legacy and current empirical CDFs.
    """
    legacy = tables.read_legacy_portfolio(spark, data_dir)
    stats = profile.summarize_distributions(legacy).drop("indicator_sum")
    drift = profile.drift(legacy, tables.portfolio(spark, data_dir))
    return stats.join(drift, "column_name", "left").fillna(0, ["n_current"])
