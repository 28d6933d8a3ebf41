"""Jobs that check the current portfolio's provinces and district codes against the map boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundatlas.catalog import job
from fundatlas.operators.locations import (
    join_districts_by_code,
    key_coverage,
    count_rows_per_place,
    uncovered_keys,
)
from fundatlas.operators.spatial import strip_geometry
from fundatlas.sources import tables
from fundatlas.vocabulary import DISTRICT_ATTRIBUTES, PROVINCE_ATTRIBUTES


@job
def boundary_crosswalks(
    spark: SparkSession,
    data_dir: str,
    district_attributes: tuple[str, ...] = DISTRICT_ATTRIBUTES,
    province_attributes: tuple[str, ...] = PROVINCE_ATTRIBUTES,
) -> DataFrame:
    """Return the selected attributes of every district and province boundary, without geometry."""
    districts, provinces = (
        strip_geometry(
            tables.boundaries(spark, data_dir, f"{layer}_boundaries"), attributes
        ).select(lit(layer).alias("layer"), "*")
        for layer, attributes in (
            ("district", district_attributes),
            ("province", province_attributes),
        )
    )
    return districts.unionByName(provinces, allowMissingColumns=True)


@job
def key_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the province names and district codes found only in the portfolio (x) or only in the boundaries (y)."""
    return key_coverage(
        tables.portfolio(spark, data_dir), tables.district_crosswalk(spark, data_dir)
    )


@job
def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the province names and district codes found only in the portfolio or only in the boundaries."""
    return uncovered_keys(
        tables.portfolio(spark, data_dir), tables.district_crosswalk(spark, data_dir)
    )


@job
def district_code_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count portfolio rows per district and join the counts to all boundaries with the same district code."""
    location_counts = count_rows_per_place(tables.portfolio(spark, data_dir))
    return join_districts_by_code(
        location_counts, tables.district_crosswalk(spark, data_dir)
    )
