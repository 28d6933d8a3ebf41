"""Consistency audits for district names, district codes and boundary editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from fundatlas.catalog import job
from fundatlas.functions.amounts import funded_years, row_amount, year_columns
from fundatlas.operators.aggregates import count_by_keys
from fundatlas.operators.cleaning import drop_missing
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.locations import DISTRICT_NAME_JOIN_KEYS, filter_district_level
from fundatlas.operators.reshape import filter_funded_rows
from fundatlas.operators.skew import with_group_aggregates
from fundatlas.sources import tables
from fundatlas.workspace import materialize


@job
def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district codes and names that do not map one-to-one, flagging each code's most frequent name."""
    keys = ["kabkot_id", "district"]
    pairs = count_by_keys(
        drop_missing(tables.portfolio(spark, data_dir), *keys), keys, name="n_rows"
    )
    pairs = with_group_aggregates(
        materialize(pairs, "code-names"), ["district"], codes_for_name=count("*")
    )
    most_frequent_name = min_by("district", struct(-col("n_rows"), "district"))
    return (
        with_group_aggregates(
            pairs,
            ["kabkot_id"],
            names_for_code=count("*"),
            usual_name=most_frequent_name,
        )
        .filter("names_for_code > 1 OR codes_for_name > 1")
        .selectExpr(
            *keys,
            "n_rows",
            "names_for_code",
            "codes_for_name",
            "district = usual_name AS is_usual_name",
        )
    )


@job
def name_join_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the funding that is double-counted when the legacy portfolio is joined on district name alone."""
    district_rows = filter_district_level(tables.read_legacy_portfolio(spark, data_dir))
    years = year_columns(district_rows)
    funding = (
        filter_funded_rows(district_rows, years)
        .groupBy("district")
        .agg(
            F.sum(funded_years(years)).alias("n_rows"),
            F.sum(row_amount(years)).alias("true_amount"),
        )
    )
    duplicate_names = count_by_keys(
        tables.read_legacy_crosswalk(spark, data_dir), ["kabkot"], name="n_matches"
    ).filter("n_matches > 1")
    return join_on_keys(
        funding, duplicate_names, DISTRICT_NAME_JOIN_KEYS, "inner"
    ).selectExpr(
        "district",
        "n_matches",
        "n_rows",
        "true_amount",
        "n_matches * true_amount AS joined_amount",
        "n_matches * true_amount - true_amount AS excess_amount",
    )


@job
def boundary_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each district code as added, removed, changed or unchanged between editions, with its funding."""

    def summarize_edition(
        crosswalk: DataFrame, code_col: str, edition: str
    ) -> DataFrame:
        aggregates = (F.min("kabkot"), F.min("provinsi"), lit(True))
        codes = drop_missing(crosswalk, code_col).groupBy(code_col).agg(*aggregates)
        return codes.toDF(
            "kabkot_id", f"{edition}_name", f"{edition}_province", f"in_{edition}"
        )

    portfolio = tables.portfolio(spark, data_dir)
    years = year_columns(portfolio)
    funding = (
        filter_funded_rows(portfolio, years)
        .groupBy("kabkot_id")
        .agg(F.sum(row_amount(years)).alias("amount"))
    )
    status = """CASE WHEN in_old IS NULL THEN 'added'
                     WHEN in_new IS NULL THEN 'removed'
                     WHEN old_name <=> new_name AND old_province <=> new_province THEN 'same'
                     ELSE 'changed' END AS status"""
    name_cols = ("old_name", "old_province", "new_name", "new_province")
    return (
        summarize_edition(
            tables.read_legacy_crosswalk(spark, data_dir), "kabcode_nu", "old"
        )
        .join(
            summarize_edition(
                tables.district_crosswalk(spark, data_dir), "kabkot_id", "new"
            ),
            "kabkot_id",
            "full",
        )
        .join(funding, "kabkot_id", "left")
        .selectExpr("kabkot_id", *name_cols, status, "coalesce(amount, 0) AS amount")
    )
