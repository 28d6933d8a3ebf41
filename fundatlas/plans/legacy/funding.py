"""Legacy portfolio funding jobs: long-format export, reconciliation and boundary joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundatlas.catalog import job
from fundatlas.functions.amounts import row_amount, year_columns
from fundatlas.functions.names import columns_except, quoted
from fundatlas.operators.aggregates import count_by_keys
from fundatlas.operators.locations import filter_district_level, with_boundary_by_name
from fundatlas.operators.ordering import sort_rows
from fundatlas.operators.reconcile import discrepancies, build_long_table
from fundatlas.operators.reshape import filter_funded_rows
from fundatlas.operators.spatial import get_geometry_columns
from fundatlas.sources import tables
from fundatlas.sources.sinks import tee_csv, write_table
from fundatlas.workspace import new_scratch_path

# The legacy sheet has no row IDs, so location and amount break ties within a mechanism and year.
EXPORT_SORT_COLUMNS = ("im", "fiscal_year", "province", "district", "amount")


def join_boundaries(long_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """District-level long rows as a spatial table: boundary attributes first, geometry last."""
    joined = with_boundary_by_name(long_df, boundaries).withColumnRenamed(
        "district", "kabkot"
    )
    funding_cols = joined.columns[: len(long_df.columns)]
    geometry_cols = get_geometry_columns(joined)
    attribute_cols = columns_except(joined, [*funding_cols, *geometry_cols])
    return joined.select(
        *map(
            quoted,
            dict.fromkeys(["kabkot", *attribute_cols, *funding_cols, *geometry_cols]),
        )
    )


@job
def legacy_long_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the legacy portfolio in long format, with totals and flags, to the CSV ``portfolio``."""
    output_dir = output_dir or new_scratch_path(spark, "legacy_long_export")
    long_df = sort_rows(
        build_long_table(tables.read_legacy_portfolio(spark, data_dir)),
        EXPORT_SORT_COLUMNS,
    )
    return tee_csv(long_df, f"{output_dir}/portfolio")


@job
def legacy_discrepancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy mechanisms whose declared total differs from the sum of their yearly amounts."""
    return discrepancies(tables.read_legacy_portfolio(spark, data_dir))


@job
def district_totals(
    spark: SparkSession, data_dir: str, province: str | None = None
) -> DataFrame:
    """Sum district-level funding (``n``) per district, for comparison with the spreadsheet's pivot table.

    Covers all provinces unless ``province`` is given.
    """
    df = filter_district_level(tables.read_legacy_portfolio(spark, data_dir))
    if province is not None:
        df = df.filter(col("province") == province)
    years = year_columns(df)
    amounts = filter_funded_rows(df, years).select(
        "province", "district", row_amount(years).alias("amount")
    )
    return count_by_keys(amounts, ["province", "district"], weight="amount")


@job
def geo_enriched_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join district-level long-format rows to boundary attributes by name and write the CSV ``geojoin``.

    A name shared by several boundaries duplicates the amount; ``name_join_double_count`` measures the overcount.
    """
    output_dir = output_dir or new_scratch_path(spark, "geo_enriched_export")
    long_df = build_long_table(tables.read_legacy_portfolio(spark, data_dir))
    return tee_csv(
        with_boundary_by_name(long_df, tables.read_legacy_crosswalk(spark, data_dir)),
        f"{output_dir}/geojoin",
    )


@job
def attach_geometry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Every district-level long row with its boundary's shape, written as the spatial table ``shapes``."""
    output_dir = output_dir or new_scratch_path(spark, "attach_geometry")
    long_df = build_long_table(tables.read_legacy_portfolio(spark, data_dir))
    shapes = join_boundaries(
        long_df, tables.boundaries(spark, data_dir, "legacy_boundaries")
    )
    return write_table(shapes, f"{output_dir}/shapes")
