"""Recode district names that do not match any boundary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    levenshtein,
    sort_array,
    upper,
    when,
)

from fundatlas.operators.aggregates import latest_per_key
from fundatlas.operators.cleaning import drop_missing
from fundatlas.operators.graph import resolve_chains
from fundatlas.operators.locations import DISTRICT_NAME_JOIN_KEYS
from fundatlas.operators.similarity import find_top_candidates
from fundatlas.operators.skew import lookup, with_match_flag

PLACE_KEYS = ["province", "district"]


def effective_recodes(recodes: DataFrame) -> DataFrame:
    """Return the ``new_district`` from the latest accepted proposal for each place."""
    accepted_df = drop_missing(recodes.filter("accepted"), "district", "new_district")
    version_columns = ["proposed_at", "recode_id"]
    return latest_per_key(
        accepted_df.select(*PLACE_KEYS, "new_district", *version_columns),
        PLACE_KEYS,
        version_columns,
    ).drop(*version_columns)


def resolve_recodes(recodes: DataFrame) -> DataFrame:
    """Resolve each recode chain to its ``final_district`` and ``n_hops``, flagging cycles with ``is_circular``."""
    chains = resolve_chains(
        effective_recodes(recodes), ["province"], "district", "new_district"
    )
    return chains.selectExpr(
        *PLACE_KEYS,
        "new_district AS final_district",
        "n_hops",
        "n_hops IS NULL AS is_circular"
    )


def with_recoded_district(
    df: DataFrame, recodes: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Append ``final_district`` and ``outcome``, preserving the original ``district`` and the row count.

    A name that matches a boundary is ``matched`` and never recoded. An unmatched name is ``open`` if it has
    no recode. Otherwise a single recode is applied, and the outcome is ``recoded`` or ``still_unmatched``.
    """
    replacements = with_match_flag(
        effective_recodes(recodes), crosswalk, {"new_district": "kabkot"}, "_fixed"
    )
    flagged_df = with_match_flag(df, crosswalk, DISTRICT_NAME_JOIN_KEYS, "_matched")
    joined_df = lookup(
        flagged_df, replacements.withColumnRenamed("new_district", "_new"), PLACE_KEYS
    )
    outcome = (
        when(col("_matched"), "matched")
        .when(col("_fixed"), "recoded")
        .when(col("_new").isNotNull(), "still_unmatched")
        .when(col("district").isNotNull(), "open")
    )
    final_district = coalesce(when(~col("_matched"), col("_new")), "district")
    return joined_df.withColumns(
        {"final_district": final_district, "outcome": outcome}
    ).drop("_matched", "_new", "_fixed")


def find_closest_names(
    places: DataFrame, crosswalk: DataFrame, count: int = 3
) -> DataFrame:
    """Return the ``count`` closest boundary names per distinct place by Levenshtein distance, with no cutoff.

    Matching is case-insensitive. On ties, names from the same province rank first.
    """
    candidates = (
        drop_missing(crosswalk, "kabkot")
        .groupBy("kabkot")
        .agg(
            upper("kabkot").alias("capitals"),
            sort_array(collect_set("provinsi")).alias("provinces"),
        )
        .withColumn("length", F.length("capitals"))
    )
    queries = places.select(
        *PLACE_KEYS,
        col("province").alias("_province"),
        upper("district").alias("_capitals")
    )
    same_province = array_contains("provinces", col("province")).eqNullSafe(True)
    top_candidates = find_top_candidates(
        queries,
        candidates,
        cost=levenshtein("_capitals", "capitals"),
        least_cost=lambda length: F.abs(F.length("_capitals") - length),
        count=count,
        tie_breakers=[~same_province, "kabkot"],
    )
    return top_candidates.withColumn("same_province", same_province).selectExpr(
        *PLACE_KEYS, "place", "kabkot AS candidate", "cost AS distance", "same_province"
    )
