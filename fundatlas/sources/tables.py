"""Input table readers. Each table is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from fundatlas.operators.cleaning import drop_missing
from fundatlas.operators.spatial import mark_geometry, strip_geometry
from fundatlas.vocabulary import (
    DISTRICT_ATTRIBUTES,
    LEGACY_ATTRIBUTES,
    PROVINCE_ATTRIBUTES,
)
from fundatlas.workspace import list_matching_paths

# Boundary tables are stored in longitude/latitude coordinates.
BOUNDARY_CRS = "OGC:CRS84"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, merging schemas to keep columns found in only some files, such as a new fiscal year."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet", mergeSchema=True)


def portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current portfolio: one row per mechanism and location, one column per fiscal year."""
    return read_table(spark, data_dir, "portfolio")


def read_legacy_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy portfolio, dropping blank and footer rows (those with no mechanism)."""
    return drop_missing(read_table(spark, data_dir, "portfolio_legacy"), "im")


def boundaries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a boundary table and attach geometry metadata to its ``geometry`` column."""
    return mark_geometry(read_table(spark, data_dir, name), crs=BOUNDARY_CRS)


def district_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the names and codes of the current districts."""
    return strip_geometry(
        boundaries(spark, data_dir, "district_boundaries"), DISTRICT_ATTRIBUTES
    )


def province_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the names and regions of the current provinces."""
    return strip_geometry(
        boundaries(spark, data_dir, "province_boundaries"), PROVINCE_ATTRIBUTES
    )


def read_legacy_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the district names and codes from the legacy boundaries."""
    return strip_geometry(
        boundaries(spark, data_dir, "legacy_boundaries"), LEGACY_ATTRIBUTES
    )


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every file under ``input_dir`` as ``file_id``, ``file_path``, ``received_at`` and ``file_bytes``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("file_path"),
        col("modificationTime").alias("received_at"),
        col("content").alias("file_bytes"),
    )


def read_delivered_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read workbooks or shapefiles from ``<name>.parquet``, falling back to the raw files in ``<name>/``."""
    if list_matching_paths(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return read_files(spark, f"{data_dir}/{name}")
