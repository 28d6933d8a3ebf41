"""Clustering of spelling variants connected by chains of single-edit typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fundatlas.catalog import job
from fundatlas.functions.amounts import row_amount, year_columns
from fundatlas.operators.aggregates import count_by_keys
from fundatlas.operators.cleaning import nullify_unfunded_cells, drop_missing
from fundatlas.operators.recodes import PLACE_KEYS
from fundatlas.operators.similarity import cluster_spellings
from fundatlas.sources import tables


@job
def district_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the district spellings of both portfolios by province and map each to its canonical spelling."""
    current, legacy = (
        tables.read_table(spark, data_dir, name).select(*PLACE_KEYS)
        for name in ("portfolio", "portfolio_legacy")
    )
    spellings = count_by_keys(
        drop_missing(current.union(legacy), *PLACE_KEYS), PLACE_KEYS, name="n_rows"
    )
    clusters = cluster_spellings(spellings, "district", scope=["province"])
    return clusters.selectExpr(
        *PLACE_KEYS, "n_rows", "usual_spelling AS usual_district", "n_spellings"
    )


@job
def mechanism_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mechanisms whose funding is split across spelling variants, with the canonical name and cluster total."""
    portfolio = drop_missing(tables.portfolio(spark, data_dir), "im")
    years = year_columns(portfolio)
    name_totals = (
        nullify_unfunded_cells(portfolio, years)
        .groupBy("im")
        .agg(count("*").alias("n_rows"), F.sum(row_amount(years)).alias("amount"))
    )
    return (
        cluster_spellings(name_totals, "im", cluster_amount=F.sum("amount"))
        .filter("n_spellings > 1")
        .selectExpr(
            "im",
            "n_rows",
            "usual_spelling AS usual_im",
            "n_spellings AS n_names",
            "cluster_amount",
        )
    )
