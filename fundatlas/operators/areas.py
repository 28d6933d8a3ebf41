"""Build area crosswalks from duplicated features, some of which have missing attributes.

Feature IDs are only unique within a layer, so each area is assigned a new ``objectid``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, mode

from fundatlas.operators.ordering import number_rows
from fundatlas.vocabulary import DISTRICT_ATTRIBUTES, PROVINCE_ATTRIBUTES


def _most_common_value(name: str) -> Column:
    """Return the most frequent non-null value, breaking ties by the lowest value."""
    return mode(name, deterministic=True).alias(name)


def _find_unmatched_places(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the places that match no area by name and province. A null province matches any province."""
    area_keys = areas.selectExpr("kabkot AS _kabkot", "provinsi AS _provinsi")
    return places.join(
        area_keys,
        expr("kabkot = _kabkot AND coalesce(provinsi = _provinsi, true)"),
        "anti",
    )


def deduplicate_districts(features: DataFrame) -> DataFrame:
    """Deduplicate districts by code, taking the most common non-null value of each attribute.

    A feature without a code is matched by name and province, and becomes a separate district if unmatched.
    """
    areas = (
        features.filter("kabkot_id IS NOT NULL")
        .groupBy("kabkot_id")
        .agg(_most_common_value("kabkot"), _most_common_value("provinsi"))
    )
    uncoded = (
        features.filter("kabkot_id IS NULL AND kabkot IS NOT NULL")
        .select("kabkot", "provinsi")
        .distinct()
    )
    for places in (
        uncoded.filter("provinsi IS NOT NULL"),
        uncoded.filter("provinsi IS NULL"),
    ):
        areas = areas.unionByName(
            _find_unmatched_places(places, areas), allowMissingColumns=True
        )
    return number_rows(areas, ["kabkot_id", "provinsi", "kabkot"], "objectid").select(
        *DISTRICT_ATTRIBUTES
    )


def deduplicate_provinces(features: DataFrame) -> DataFrame:
    """Return one row per non-null province name, with its most common region."""
    areas = (
        features.filter("provinsi IS NOT NULL")
        .groupBy("provinsi")
        .agg(_most_common_value("region_name"))
    )
    return number_rows(areas, ["provinsi"], "objectid").select(*PROVINCE_ATTRIBUTES)
