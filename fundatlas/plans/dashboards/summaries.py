"""Funding aggregated by district, province and region.

Boundaries are deduplicated to the first feature per name or code to avoid double-counting amounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, when

from fundatlas.catalog import job
from fundatlas.functions.amounts import row_amount, year_columns
from fundatlas.functions.names import quoted
from fundatlas.functions.values import total
from fundatlas.operators.aggregates import yearly_totals
from fundatlas.operators.cleaning import sentinel_to_null
from fundatlas.operators.locations import filter_district_level, first_feature_per_key
from fundatlas.operators.reshape import filter_funded_rows
from fundatlas.operators.skew import lookup
from fundatlas.sources import tables
from fundatlas.sources.sinks import tee_csv
from fundatlas.vocabulary import NATIONWIDE_PROVINCE
from fundatlas.workspace import new_scratch_path


def _load_district_funding(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    portfolio = tables.portfolio(spark, data_dir)
    years = year_columns(portfolio)
    return filter_funded_rows(filter_district_level(portfolio), years), years


@job
def district_year_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write funding and mechanism counts for every boundary district and year, funded or not, to the ``map`` CSV."""
    output_dir = output_dir or new_scratch_path(spark, "district_year_map")
    funding, years = _load_district_funding(spark, data_dir)
    district_year_totals = (
        first_feature_per_key(
            tables.district_crosswalk(spark, data_dir),
            "kabkot_id",
            "kabkot",
            "provinsi",
        )
        .withColumn("fiscal_year", explode(array(*map(lit, years))))
        .join(
            yearly_totals(funding, ["kabkot_id"], years),
            ["kabkot_id", "fiscal_year"],
            "left",
        )
        .fillna(0, ["amount", "n_mechanisms"])
    )
    return tee_csv(district_year_totals, f"{output_dir}/map")


@job
def funding_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a district-by-year pivot table of district-level funding, with province subtotals and a grand total."""
    funding, years = _load_district_funding(spark, data_dir)
    year_sums = [total(quoted(year)).alias(year) for year in years]
    district_totals = (
        sentinel_to_null(funding).groupBy("province", "district").agg(*year_sums)
    )
    rollup_rows = district_totals.selectExpr(
        """stack(3, 'district', province, district,
                    'province', province, NULL,
                    'total', NULL, NULL) AS (row_kind, province, district)""",
        *map(quoted, years),
    )
    # A rollup of an empty input has no grand total row, so add one explicitly.
    grand_total = spark.range(0, 1, 1, 1).selectExpr("'total' AS row_kind")
    return (
        rollup_rows.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("row_kind", "province", "district")
        .agg(*year_sums)
        .withColumn("total_amount", row_amount(years))
    )


@job
def region_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funding and mechanism counts per region and year, listing nationwide and unmatched funding separately."""
    portfolio = tables.portfolio(spark, data_dir)
    years = year_columns(portfolio)
    regions = first_feature_per_key(
        tables.province_crosswalk(spark, data_dir), "provinsi", "region_name"
    )
    regions = regions.filter(col("provinsi") != NATIONWIDE_PROVINCE)
    funding = filter_funded_rows(
        portfolio.select("im", "province", *map(quoted, years)), years
    )
    area_kind = (
        when(col("province") == NATIONWIDE_PROVINCE, "nationwide")
        .when(col("region_name").isNotNull(), "region")
        .otherwise("unplaced")
    )
    with_regions = lookup(
        funding, regions, {"province": "provinsi"}, nulls_match=False
    ).withColumn("area_kind", area_kind)
    return yearly_totals(with_regions, ["area_kind", "region_name"], years)


@job
def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each province's boundary districts that receive district-level funding."""
    funding, _ = _load_district_funding(spark, data_dir)
    funded_codes = (
        funding.select("kabkot_id").distinct().withColumn("funded", lit(True))
    )
    return (
        first_feature_per_key(
            tables.district_crosswalk(spark, data_dir), "kabkot_id", "provinsi"
        )
        .join(funded_codes, "kabkot_id", "left")
        .groupBy("provinsi")
        .agg(count("*").alias("n_districts"), count("funded").alias("n_funded"))
        .selectExpr("*", "n_funded / n_districts AS funded_share")
    )
