"""Alphabetical index for looking up mechanisms by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundatlas.catalog import job
from fundatlas.functions.amounts import year_columns
from fundatlas.functions.names import quoted
from fundatlas.operators.ordering import number_rows
from fundatlas.operators.reshape import filter_funded_rows, unpivot_years
from fundatlas.sources import tables


@job
def alphabetical_mechanism_index(
    spark: SparkSession, data_dir: str, language: str = "en"
) -> DataFrame:
    """Sum funding per mechanism and year, numbering rows in the collation order of ``language`` (e.g. en, sv, tr).

    Names are compared by base letters, then accents, then case, so variants of a name sort together.
    """
    portfolio = tables.portfolio(spark, data_dir)
    years = year_columns(portfolio)
    totals = (
        filter_funded_rows(portfolio, years)
        .groupBy("im")
        .agg(*(F.sum(quoted(year)).alias(year) for year in years))
    )
    entries = unpivot_years(totals, years).filter("amount IS NOT NULL")
    return number_rows(entries, ["im", "fiscal_year"], "place", language=language)
