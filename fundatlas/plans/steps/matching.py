"""Jobs that run each location-to-boundary matching strategy separately on the current portfolio."""

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.operators.cleaning import drop_missing
from fundatlas.operators.keys import compare_key_sets
from fundatlas.operators.locations import (
    filter_district_level,
    review_list,
    unmatched_names,
)
from fundatlas.operators.reshape import unpivot_funded_cells
from fundatlas.operators.skew import lookup
from fundatlas.operators.spatial import strip_geometry
from fundatlas.plans.intake.boundaries import load_layer_records
from fundatlas.sources import layers, tables
from fundatlas.sources.shapefile import Reading
from fundatlas.vocabulary import DISTRICT_ATTRIBUTES


@job
def delivered_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names and codes from each valid delivered layer without decoding geometries."""
    features = layers.build_feature_table(
        load_layer_records(spark, data_dir, Reading.ATTRIBUTES)
    )
    return strip_geometry(
        features, ["layer", "record_no", *DISTRICT_ATTRIBUTES, "region"]
    )


@job
def rows_with_boundary_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join district-level rows to all boundaries with the same district code."""
    district_rows = filter_district_level(tables.portfolio(spark, data_dir)).select(
        "row_id", "province", "district", "kabkot_id"
    )
    return lookup(
        district_rows, tables.district_crosswalk(spark, data_dir), "kabkot_id"
    )


@job
def cells_with_boundary_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join district-level funded cells to all boundaries with the same province and district name.

    The join key includes the province so same-named districts in other provinces do not duplicate amounts.
    """
    cells = unpivot_funded_cells(
        filter_district_level(tables.portfolio(spark, data_dir))
    )
    cells = cells.select("row_id", "fiscal_year", "amount", "province", "district")
    return lookup(
        cells,
        tables.district_crosswalk(spark, data_dir),
        {"province": "provinsi", "district": "kabkot"},
    )


@job
def current_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join funded locations to the current boundaries by name."""
    return review_list(
        tables.portfolio(spark, data_dir), tables.district_crosswalk(spark, data_dir)
    )


@job
def current_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funded locations whose non-null district name matches no current boundary."""
    unmatched = current_review_list(spark, data_dir).filter(
        "objectid IS NULL AND district IS NOT NULL"
    )
    return unmatched.select("district", "province")


@job
def current_unmatched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each district name missing from the current boundaries."""
    return unmatched_names(
        tables.portfolio(spark, data_dir), tables.district_crosswalk(spark, data_dir)
    )


@job
def mechanism_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of mechanisms found only in the current (x) or only in the legacy (y) portfolio."""
    current = drop_missing(tables.portfolio(spark, data_dir), "im")
    return compare_key_sets(
        current.select("im"), tables.read_legacy_portfolio(spark, data_dir).select("im")
    )
