"""From delivered shapefiles to verdicts and one spatial table."""

from pyspark.sql import DataFrame, SparkSession

from fundatlas.catalog import job
from fundatlas.sources import layers, tables
from fundatlas.sources.shapefile import Reading
from fundatlas.sources.sinks import write_outputs, write_table
from fundatlas.vocabulary import DISTRICT_ATTRIBUTES
from fundatlas.workspace import new_scratch_path


def load_layer_records(
    spark: SparkSession, data_dir: str, reading: Reading = Reading.SHAPES
) -> DataFrame:
    """Read and decode the records of every delivered layer."""
    return layers.decode_layers(
        tables.read_delivered_files(spark, data_dir, "boundary_files"), reading
    )


@job
def boundary_intake_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation status of every delivered layer, with record counts for the valid ones.

    Writes all statuses to the ``verdicts`` table, and rejected layers with their errors to ``quarantine``.
    """
    output_dir = output_dir or new_scratch_path(spark, "boundary_intake_audit")
    records = load_layer_records(spark, data_dir, Reading.COUNTS)
    statuses = write_table(layers.get_layer_statuses(records), f"{output_dir}/verdicts")
    write_table(
        statuses.filter("status <> 'ok'").select("layer", "status", "error"),
        f"{output_dir}/quarantine",
    )
    return statuses.drop("error")


@job
def ingest_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the features of all valid layers into one table of attributes, CRS and WKB geometry.

    Writes the spatial table ``features``, with the union of all layers' fields, and the table ``skipped``.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest_boundaries")
    records = load_layer_records(spark, data_dir)
    skipped = (
        layers.get_layer_statuses(records)
        .filter("status <> 'ok'")
        .select("layer", "status", "error")
    )
    outputs = write_outputs(
        output_dir,
        tables={"features": layers.build_feature_table(records), "skipped": skipped},
    )
    return outputs["features"].selectExpr(
        "layer",
        "record_no",
        *DISTRICT_ATTRIBUTES,
        "region AS region_name",
        "crs",
        "geometry",
    )
