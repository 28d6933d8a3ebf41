"""Migration of the name-based legacy portfolio to the location-coded schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from fundatlas.catalog import job
from fundatlas.functions.dates import parse_start_date
from fundatlas.functions.names import quoted
from fundatlas.operators.aggregates import frequency_table, count_by_keys
from fundatlas.operators.cleaning import nan_to_null
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.locations import (
    filter_district_level,
    first_feature_per_key,
    with_district_code,
)
from fundatlas.operators.recodes import PLACE_KEYS, resolve_recodes
from fundatlas.operators.skew import lookup
from fundatlas.sources import tables
from fundatlas.sources.sinks import write_outputs, write_table
from fundatlas.workspace import new_scratch_path


def _match_places(
    places: DataFrame, recodes: DataFrame, current: DataFrame, legacy: DataFrame
) -> DataFrame:
    """Add ``match``, from the first strategy that finds any code, and ``kabkot``, the name if the code is unique."""
    still_valid = legacy.selectExpr(
        "provinsi", "kabkot", "kabcode_nu AS kabkot_id"
    ).join(current, "kabkot_id", "semi")
    strategies = {
        "name": ("district", current),
        "recode": ("_recoded", current),
        "old_layer": ("_recoded", still_valid),
    }
    df = join_on_keys(places, recodes, PLACE_KEYS).withColumn(
        "_recoded", coalesce("final_district", "district")
    )
    for strategy, (name_column, crosswalk) in strategies.items():
        match_result = struct(
            lit(strategy).alias("matched_by"), "n_candidates", "kabkot_id"
        )
        df = with_district_code(df, crosswalk, name_column)
        df = df.withColumn(strategy, when(col("n_candidates") > 0, match_result)).drop(
            "n_candidates", "kabkot_id"
        )
    matched = df.select(*places.columns, coalesce(*strategies).alias("match"))
    names = first_feature_per_key(current, "kabkot_id", "kabkot")
    return lookup(
        matched.withColumn("kabkot_id", col("match.kabkot_id")), names, "kabkot_id"
    ).drop("kabkot_id")


@job
def migrate_legacy_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy portfolio to the location-coded schema, updating district names and codes and parsing dates.

    District-level rows are matched to a code by raw name, then by recoded name, then by recoded name in
    the legacy boundary layer; ``matched_by`` records the strategy used. Ambiguous names get no code,
    to avoid double counting. Writes ``portfolio.parquet``, which the current jobs can read as their input,
    and the CSVs ``uncoded_names`` and ``invalid_dates`` for review.
    """
    output_dir = output_dir or new_scratch_path(spark, "migrate_legacy_portfolio")
    sheet = nan_to_null(tables.read_legacy_portfolio(spark, data_dir))
    keys = [*PLACE_KEYS, "granularity"]
    places = _match_places(
        filter_district_level(sheet).select(*keys).distinct(),
        resolve_recodes(tables.read_table(spark, data_dir, "district_recodes")),
        tables.district_crosswalk(spark, data_dir),
        tables.read_legacy_crosswalk(spark, data_dir),
    )
    date_columns = parse_start_date(col("startdate"))
    column_exprs = {
        "row_id": monotonically_increasing_id(),
        "typed_district": col("district"),
        "district": expr("if(_match.n_candidates = 1, _kabkot, district)"),
        "kabkot_id": col("_match.kabkot_id"),
        "matched_by": col("_match.matched_by"),
        "n_candidates": coalesce("_match.n_candidates", lit(0)),
        "typed_startdate": col("startdate"),
        "startdate": date_columns["start_date"].cast("timestamp_ntz"),
        **date_columns,
    }
    df = (
        lookup(sheet, places.toDF(*keys, "_match", "_kabkot"), keys)
        .withColumns(column_exprs)
        .drop("_match", "_kabkot")
    )
    df = write_table(df, f"{output_dir}/portfolio.parquet")

    uncoded = count_by_keys(
        filter_district_level(df).filter("n_candidates <> 1"),
        [*PLACE_KEYS, "n_candidates"],
        name="n_rows",
    )
    review_reports = {
        "uncoded_names": uncoded.selectExpr(
            "*", "if(n_candidates = 0, 'unmatched', 'ambiguous') AS problem"
        ),
        "invalid_dates": frequency_table(
            df.filter("date_kind = 'invalid'"), "typed_startdate"
        ),
    }
    write_outputs(output_dir, csv=review_reports)
    column_mapping = {
        "district": ["district", "kabkot_id"],
        "startdate": ["start_year", "start_date"],
    }
    columns = [
        new for old in sheet.columns for new in column_mapping.get(old, [quoted(old)])
    ]
    return df.select(*columns, "typed_district", "matched_by", "n_candidates")
