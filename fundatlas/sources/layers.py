"""Load delivered shapefiles into DataFrames.

Spark groups the component files by layer, and executors decode them into *layer records*: one per
feature, and one summary (with a null ``record_no``) per layer. Each record includes its layer's
field definitions, so layers with different schemas can share one table.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    regexp_replace,
    transform,
)

from fundatlas.functions.values import evaluate_once, whole_number
from fundatlas.operators.spatial import mark_geometry
from fundatlas.session import get_static_partition_count, register_pickle_by_value
from fundatlas.sources import shapefile
from fundatlas.sources.decoding import decode_files, repartition_files
from fundatlas.sources.shapefile import Reading
from fundatlas.workspace import materialize

register_pickle_by_value(shapefile.__name__)

# Expected attribute types for district and province layers, keyed by lowercase field name.
BOUNDARY_FIELDS = {
    "objectid": "bigint",
    "kabkot": "string",
    "kabkot_id": "bigint",
    "provinsi": "string",
    "region": "string",
}

_EXTENSIONS = ("shp", "shx", "dbf", "cpg", "prj")
_SUMMARY_FIELDS = "status string, error string, n_records bigint, n_deleted bigint, n_null_shapes bigint"
_RANGE_FIELDS = "range_no int, packed binary, encoding string"
_FEATURE_FIELDS = """
    fields array<struct<name: string, kind: string, decimals: int>>,
    record_no int, values array<string>, geometry binary
"""


def _group_files_by_layer(files: DataFrame) -> DataFrame:
    """Pivot to one row per layer with a column per file. Paths are unique, so a layer has at most five files."""
    component_files = files.selectExpr(
        "left(file_path, length(file_path) - 4) AS layer",
        "right(file_path, 4) AS ending",
        "file_bytes",
    ).filter(col("ending").isin([f".{extension}" for extension in _EXTENSIONS]))
    content_cols = [
        expr(f"first(file_bytes) FILTER (WHERE ending = '.{ext}') AS {ext}")
        for ext in _EXTENSIONS
    ]
    return (
        repartition_files(component_files, "layer")
        .groupBy("layer")
        .agg(*content_cols)
        .filter("coalesce(shp, shx, dbf) IS NOT NULL")
        .withColumn(
            "crs",
            expr("coalesce(try_validate_utf8(string(prj)), decode(prj, 'ISO-8859-1'))"),
        )
        .drop("prj")
    )


def decode_layers(files: DataFrame, reading: Reading = Reading.SHAPES) -> DataFrame:
    """Decode ``file_path`` and ``file_bytes`` rows into layer records. An invalid layer never fails the job.

    One task validates each layer and decodes its first range of records. The remaining ranges of a large
    layer are repartitioned across tasks. Features are materialized so no file is decoded twice.
    """
    decoder = partial(shapefile.layer_records, reading=reading)
    schema_ddl = ", ".join([_SUMMARY_FIELDS, _RANGE_FIELDS, _FEATURE_FIELDS])
    records = decode_files(
        _group_files_by_layer(files), ["shp", "shx", "dbf", "cpg"], decoder, schema_ddl
    )
    if reading is Reading.COUNTS:
        return records
    records = materialize(records, "layer-records")
    decoded = records.filter("range_no IS NULL").drop("range_no", "packed", "encoding")
    pending_ranges = records.filter("range_no IS NOT NULL")
    if pending_ranges.isEmpty():
        return decoded
    repartitioned = pending_ranges.repartition(
        get_static_partition_count(files.sparkSession), "layer", "range_no"
    )
    packed_ranges = repartitioned.select("layer", "crs", "packed", "encoding")
    features = decode_files(
        packed_ranges, ["packed", "encoding"], shapefile.range_features, _FEATURE_FIELDS
    )
    return decoded.unionByName(
        materialize(features, "layer-records"), allowMissingColumns=True
    )


def get_layer_statuses(records: DataFrame) -> DataFrame:
    """Return each layer's status: ``ok`` (with record counts), ``incomplete``, ``damaged`` or ``count_mismatch``.

    If geometries were read, an otherwise valid point or line layer is reported as ``unsupported_shape``.
    """
    return records.filter("record_no IS NULL").selectExpr(
        "layer",
        "status",
        "n_records",
        "n_deleted",
        "n_null_shapes",
        "crs IS NOT NULL AS has_crs",
        "error",
    )


def _text_of(field: Column | str) -> Column:
    return get("values", array_position("fields.name", field).cast("int") - 1)


def _cast_attribute(field: str, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is missing, blank or cannot be cast."""
    text = _text_of(field)
    if data_type == "bigint":
        return evaluate_once(text, whole_number)
    if data_type == "date":
        return regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3").try_cast(
            "date"
        )
    return text.try_cast(data_type)


def _infer_extra_fields(
    records: DataFrame, known_fields: Mapping[str, str]
) -> dict[str, str]:
    """Infer a common type across layers for each field not in ``known_fields``, sorted by field name."""
    extra_fields = (
        records.filter("record_no IS NULL")
        .select(inline("fields"))
        .filter(~col("name").isin(list(known_fields)))
    )
    data_type = expr("""CASE WHEN every(kind = 'N' AND decimals = 0) THEN 'bigint'
                WHEN every(kind IN ('N', 'F')) THEN 'double'
                WHEN every(kind = 'D') THEN 'date'
                WHEN every(kind = 'L') THEN 'boolean'
                ELSE 'string' END""")
    return dict(sorted(extra_fields.groupBy("name").agg(data_type).collect()))


def build_feature_table(
    records: DataFrame, field_types: Mapping[str, str] = BOUNDARY_FIELDS
) -> DataFrame:
    """One spatial table: ``layer``, ``record_no``, a column per field, ``crs`` and the marked ``geometry``.

    ``fields`` fixes the types of the columns it names, which exist even if no layer has them. All other
    fields follow with the types that their layers declare.
    """
    all_types = {**field_types, **_infer_extra_fields(records, field_types)}
    reserved_names = {"", "layer", "record_no", "crs", "geometry", "other_fields"}
    field_names = [name for name in all_types if name not in reserved_names]
    columns = [
        _cast_attribute(name, all_types[name]).alias(name) for name in field_names
    ]
    if len(field_names) < len(all_types):
        conflicting_names = array_except("fields.name", array(*map(lit, field_names)))
        columns.append(
            map_from_arrays(
                conflicting_names, transform(conflicting_names, _text_of)
            ).alias("other_fields")
        )
    features = records.filter("record_no IS NOT NULL").select(
        "layer", "record_no", *columns, "crs", "geometry"
    )
    return mark_geometry(features, crs_column="crs")
