"""Jobs that suggest, resolve and apply new district names and codes for the legacy portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fundatlas.catalog import job
from fundatlas.functions.amounts import row_amount, year_columns
from fundatlas.operators.aggregates import count_by_keys
from fundatlas.operators.cleaning import nullify_unfunded_cells, drop_missing
from fundatlas.operators.locations import (
    filter_district_level,
    unmatched_places,
    with_district_code,
)
from fundatlas.operators.ordering import sort_rows
from fundatlas.operators.recodes import (
    PLACE_KEYS,
    find_closest_names,
    resolve_recodes,
    with_recoded_district,
)
from fundatlas.operators.reshape import filter_funded_rows
from fundatlas.sources import tables
from fundatlas.sources.sinks import tee_csv, write_csv, write_table
from fundatlas.workspace import new_scratch_path, materialize


@job
def recode_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the three closest boundary names for each unmatched district name and write the CSV ``suggestions``."""
    output_dir = output_dir or new_scratch_path(spark, "recode_suggestions")
    crosswalk = tables.read_legacy_crosswalk(spark, data_dir)
    suggestions = find_closest_names(
        unmatched_places(tables.read_legacy_portfolio(spark, data_dir), crosswalk),
        crosswalk,
    )
    return tee_csv(materialize(suggestions, "suggestions"), f"{output_dir}/suggestions")


@job
def apply_district_recodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply accepted recodes to the legacy portfolio and return the outcome per place, including unresolved names.

    Writes the table ``recoded_portfolio``, which preserves all rows and amounts and adds ``final_district``.
    """
    output_dir = output_dir or new_scratch_path(spark, "apply_district_recodes")
    recoded = with_recoded_district(
        tables.read_table(spark, data_dir, "portfolio_legacy"),
        tables.read_table(spark, data_dir, "district_recodes"),
        tables.read_legacy_crosswalk(spark, data_dir),
    )
    valid_df = drop_missing(
        write_table(recoded, f"{output_dir}/recoded_portfolio"), "im", "district"
    )
    places = count_by_keys(
        valid_df, [*PLACE_KEYS, "final_district", "outcome"], name="n_rows"
    )
    return places.select(*PLACE_KEYS, "n_rows", "final_district", "outcome")


@job
def recode_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district names still unmatched after all accepted recodes, sorted by amount descending."""
    df = filter_district_level(tables.read_legacy_portfolio(spark, data_dir))
    years = year_columns(df)
    aggregates = (count("*").alias("n_rows"), F.sum(row_amount(years)).alias("amount"))
    places = with_recoded_district(
        filter_funded_rows(df, years).groupBy(*PLACE_KEYS).agg(*aggregates),
        tables.read_table(spark, data_dir, "district_recodes"),
        tables.read_legacy_crosswalk(spark, data_dir),
    )
    return sort_rows(
        places.filter("outcome IN ('open', 'still_unmatched')"),
        ["amount", *PLACE_KEYS],
        descending=True,
    )


@job
def resolve_recode_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each accepted recode transitively to its final name and flag cycles."""
    return resolve_recodes(tables.read_table(spark, data_dir, "district_recodes"))


@job
def backfill_district_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the current district code for legacy district-level rows whose province and name match exactly one.

    Writes the table ``coded_rows`` and the CSV ``uncoded_names``, which lists ambiguous and unmatched names.
    """
    output_dir = output_dir or new_scratch_path(spark, "backfill_district_codes")
    df = filter_district_level(tables.read_legacy_portfolio(spark, data_dir))
    years = year_columns(df)
    coded = with_district_code(df, tables.district_crosswalk(spark, data_dir))
    coded = write_table(coded, f"{output_dir}/coded_rows")

    uncoded = count_by_keys(
        coded.filter("n_candidates <> 1"), [*PLACE_KEYS, "n_candidates"], name="n_rows"
    )
    problem_expr = "IF(n_candidates = 0, 'unmatched', 'ambiguous') AS problem"
    write_csv(uncoded.selectExpr("*", problem_expr), f"{output_dir}/uncoded_names")
    return nullify_unfunded_cells(coded, years).select(
        "im",
        *PLACE_KEYS,
        "n_candidates",
        "kabkot_id",
        row_amount(years).alias("row_amount"),
    )
