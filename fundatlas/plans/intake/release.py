"""End-to-end release jobs that ingest workbooks and shapefiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundatlas.catalog import job
from fundatlas.operators.areas import deduplicate_districts, deduplicate_provinces
from fundatlas.operators.reconcile import COMPUTED_COLUMNS
from fundatlas.plans.current.release import release_portfolio
from fundatlas.plans.intake.boundaries import load_layer_records
from fundatlas.plans.intake.workbooks import decoded_sheet
from fundatlas.plans.legacy.release import release_legacy_portfolio
from fundatlas.sources import layers, tables, workbooks
from fundatlas.sources.sinks import write_outputs
from fundatlas.vocabulary import (
    CURRENT_SHEET,
    LEGACY_COLUMNS,
    LEGACY_SHEET,
    YEAR_PREFIX,
)
from fundatlas.workspace import new_scratch_path


@job
def delivered_release_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet: str = CURRENT_SHEET,
    compression: str | None = None,
) -> DataFrame:
    """Build the outputs of ``portfolio_release_run`` directly from uploaded workbooks and delivered shapefiles.

    Uses the latest valid workbook per path and all valid layers, and deduplicates areas delivered more than
    once. Ingested data and rejected inputs are written under ``intake``.
    """
    output_dir = output_dir or new_scratch_path(spark, "delivered_release")
    sheet_records = decoded_sheet(spark, data_dir, sheet)
    layer_records = load_layer_records(spark, data_dir)
    intake_tables = {
        "portfolio": workbooks.sheet_table(
            workbooks.current_uploads(sheet_records), reserved=COMPUTED_COLUMNS
        ),
        "features": layers.build_feature_table(layer_records).withColumnRenamed(
            "region", "region_name"
        ),
        "rejected_workbooks": workbooks.upload_verdicts(sheet_records).filter(
            "status <> 'ok'"
        ),
        "rejected_layers": layers.get_layer_statuses(layer_records).filter(
            "status <> 'ok'"
        ),
    }
    stored = write_outputs(f"{output_dir}/intake", tables=intake_tables)
    is_district = expr("kabkot IS NOT NULL OR kabkot_id IS NOT NULL")
    districts = deduplicate_districts(stored["features"].filter(is_district))
    provinces = deduplicate_provinces(stored["features"].filter(~is_district))
    return release_portfolio(
        stored["portfolio"], districts, provinces, output_dir, compression
    )


@job
def uploaded_legacy_release_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet: str = LEGACY_SHEET,
    year_prefix: str = YEAR_PREFIX,
    mechanism: str = "im",
    total: str = "tec",
    level: str = "granularity",
    province: str = "province",
    district: str = "district",
) -> DataFrame:
    """Build the outputs of ``legacy_release_run`` directly from uploaded workbooks with configurable headers.

    The options set the sheet name, the year header prefix and the five required headers (case-insensitive).
    Uses the latest workbook per path that contains all of them. Ingested data and rejected inputs are
    written under ``intake``.
    """
    output_dir = output_dir or new_scratch_path(spark, "uploaded_legacy_release")
    boundaries = tables.boundaries(spark, data_dir, "legacy_boundaries")
    header_mapping = {
        "im": mechanism,
        "tec": total,
        "granularity": level,
        "province": province,
        "district": district,
    }
    records = workbooks.with_standard_headers(
        decoded_sheet(spark, data_dir, sheet),
        header_mapping,
        year_prefix,
        [*COMPUTED_COLUMNS, *boundaries.columns],
    )
    latest_uploads = workbooks.current_uploads(records, LEGACY_COLUMNS)
    intake_tables = {
        "portfolio": workbooks.sheet_table(latest_uploads, workbooks.LEGACY_LAYOUT),
        "rejected_workbooks": workbooks.upload_verdicts(records, LEGACY_COLUMNS).filter(
            "status <> 'ok'"
        ),
    }
    portfolio = write_outputs(f"{output_dir}/intake", tables=intake_tables)[
        "portfolio"
    ].drop("file_id", "sheet_row")
    return release_legacy_portfolio(
        portfolio,
        boundaries,
        output_dir,
        profiled=workbooks.distinct_headers(latest_uploads),
    )
