"""Validate portfolio locations against a crosswalk, by district code or by district name."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    expr,
    lit,
    min_by,
    nullif,
    split,
    when,
)

from fundatlas.functions.amounts import year_columns
from fundatlas.functions.text import normalize_name
from fundatlas.operators.aggregates import count_by_keys
from fundatlas.operators.cleaning import drop_missing, sentinel_to_null
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.keys import compare_key_sets, flag_key_membership
from fundatlas.operators.reshape import filter_funded_rows, unpivot_if_too_wide
from fundatlas.operators.skew import lookup, with_match_flag
from fundatlas.vocabulary import DISTRICT, JUNK_DISTRICT, LEVELS, NATIONWIDE_PROVINCE

# The legacy data preparation joins on district name only, ignoring the province.
DISTRICT_NAME_JOIN_KEYS = {"district": "kabkot"}


def filter_district_level(df: DataFrame) -> DataFrame:
    """Return the rows with district-level granularity."""
    return df.filter(col("granularity") == DISTRICT)


def first_feature_per_key(
    crosswalk: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Deduplicate on non-null ``key``, keeping the attributes of the feature with the lowest ``objectid``."""
    agg_exprs = [min_by(name, "objectid").alias(name) for name in attributes]
    return drop_missing(crosswalk, key).groupBy(key).agg(*agg_exprs)


def _filter_named_districts(portfolio: DataFrame) -> DataFrame:
    return drop_missing(sentinel_to_null(portfolio), "district")


def _location_keys(
    portfolio: DataFrame, crosswalk: DataFrame
) -> dict[str, tuple[DataFrame, DataFrame]]:
    provinces = portfolio.filter(col("province") != NATIONWIDE_PROVINCE).select(
        "province"
    )
    return {
        "province": (provinces, crosswalk.select("provinsi")),
        "district_code": (
            _filter_named_districts(portfolio).select("kabkot_id"),
            crosswalk.select("kabkot_id"),
        ),
    }


def key_coverage(portfolio: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count the province names and district codes found only in the portfolio (x) or only in the crosswalk (y)."""
    comparisons = [
        compare_key_sets(*key_dfs).select(lit(name).alias("key_name"), "*")
        for name, key_dfs in _location_keys(portfolio, crosswalk).items()
    ]
    return reduce(DataFrame.union, comparisons)


def uncovered_keys(portfolio: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the unmatched province names and district codes counted by ``key_coverage``."""
    differences = [
        flag_key_membership(*key_dfs).select(
            lit(name).alias("key_name"),
            when(col("in_x"), "portfolio").otherwise("boundaries").alias("side"),
            col("key").cast("string").alias("key_value"),
        )
        for name, key_dfs in _location_keys(portfolio, crosswalk).items()
    ]
    return reduce(DataFrame.union, differences)


def count_rows_per_place(portfolio: DataFrame) -> DataFrame:
    """Count rows (``n``) per province, district and code. Key audits can use this in place of the portfolio."""
    return count_by_keys(portfolio, ["province", "district", "kabkot_id"])


def join_districts_by_code(place_counts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Join the ``count_rows_per_place`` rows that have a district name to the crosswalk on district code."""
    return lookup(_filter_named_districts(place_counts), crosswalk, "kabkot_id")


def review_list(portfolio: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Full outer join the distinct funded places to the crosswalk on district name."""
    places = (
        filter_funded_rows(*unpivot_if_too_wide(portfolio, year_columns(portfolio)))
        .select("district", "province")
        .distinct()
    )
    return join_on_keys(places, crosswalk, DISTRICT_NAME_JOIN_KEYS, "full")


def name_mismatches(review_df: DataFrame) -> DataFrame:
    """Return the ``review_list`` rows that have a district name but no boundary province number (``provno``)."""
    return review_df.filter("provno IS NULL AND district IS NOT NULL").select(
        "district", "province", "provno"
    )


def unmatched_names(portfolio: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count rows (``n``) per district name that is missing from the crosswalk."""
    return join_on_keys(
        count_by_keys(portfolio, ["district"]),
        crosswalk,
        DISTRICT_NAME_JOIN_KEYS,
        "anti",
    )


def unmatched_places(portfolio: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) per ``(province, district)`` whose non-null district matches no boundary name."""
    place_counts = count_by_keys(
        drop_missing(portfolio, "district"), ["province", "district"], name="n_rows"
    )
    return join_on_keys(place_counts, crosswalk, DISTRICT_NAME_JOIN_KEYS, "anti")


def with_boundary_by_name(long_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join the district-level rows to the boundaries on district name.

    If several boundaries share a name, the row is duplicated for each one with its full amount.
    """
    return lookup(filter_district_level(long_df), boundaries, DISTRICT_NAME_JOIN_KEYS)


def with_district_code(
    df: DataFrame, crosswalk: DataFrame, district_col: str = "district"
) -> DataFrame:
    """Append ``n_candidates`` and ``kabkot_id`` by joining on the normalized province and ``district_col``.

    The code is set only when there is exactly one candidate, so the join never duplicates rows.
    """
    join_keys = ["_province", "_district"]
    district_codes = (
        drop_missing(crosswalk, "kabkot_id")
        .groupBy(
            normalize_name("provinsi").alias("_province"),
            normalize_name("kabkot").alias("_district"),
        )
        .agg(
            count_distinct("kabkot_id").cast("int").alias("n_candidates"),
            F.min("kabkot_id").alias("kabkot_id"),
        )
        .withColumn("kabkot_id", expr("CASE WHEN n_candidates = 1 THEN kabkot_id END"))
    )
    keyed_df = df.withColumns(
        {
            "_province": normalize_name("province"),
            "_district": normalize_name(district_col),
        }
    )
    return (
        lookup(keyed_df, district_codes, join_keys, nulls_match=False)
        .drop(*join_keys)
        .fillna(0, ["n_candidates"])
    )


def with_rule_violations(portfolio: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Append ``broken_rules``: the violations that would drop or misplace the row on a map, or null if none."""
    match_checks = {
        "_known_province": {"province": "provinsi"},
        "_known_code": {"kabkot_id": "kabkot_id"},
        "_code_in_province": {"kabkot_id": "kabkot_id", "province": "provinsi"},
    }
    for flag_col, join_keys in match_checks.items():
        portfolio = with_match_flag(portfolio, crosswalk, join_keys, flag_col)
    level = col("granularity")
    province = col("province")
    code = col("kabkot_id")
    rules = {
        "no_im": col("im").isNull(),
        "bad_level": level.isNull() | ~level.isin(*LEVELS),
        "junk_district": col("district") == JUNK_DISTRICT,
        "unknown_province": ~province.eqNullSafe(NATIONWIDE_PROVINCE)
        & ~col("_known_province"),
        "missing_code": (level == DISTRICT) & code.isNull(),
        "unknown_code": code.isNotNull() & ~col("_known_code"),
        "wrong_province": province.isNotNull()
        & col("_known_code")
        & ~col("_code_in_province"),
    }
    violations = concat_ws(
        " ", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return portfolio.withColumn(
        "broken_rules", split(nullif(violations, lit("")), " ")
    ).drop(*match_checks)
