"""Helpers for spatial tables: regular DataFrames with a WKB column marked as geometry in its metadata.

The metadata is preserved across selects, joins and Parquet round trips. Geometry is only ever passed
through or dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundatlas.functions.names import columns_except, quoted, require_columns

GEOMETRY_METADATA_KEY = "geometry"


def mark_geometry(
    df: DataFrame, geometry_col: str = "geometry", **metadata: str
) -> DataFrame:
    """Mark a binary column as WKB geometry, with any extra ``metadata`` such as ``crs``."""
    if (geometry_col, "binary") not in df.dtypes:
        raise ValueError(
            f"Expected a spatial table with a binary geometry column {geometry_col!r}, got {df.dtypes}"
        )
    return df.withMetadata(
        geometry_col, {GEOMETRY_METADATA_KEY: {"encoding": "WKB", **metadata}}
    )


def get_geometry_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns marked as geometry."""
    return [
        field.name for field in df.schema if GEOMETRY_METADATA_KEY in field.metadata
    ]


def strip_geometry(df: DataFrame, attributes: Sequence[str] | None = None) -> DataFrame:
    """Build a crosswalk by selecting ``attributes`` (all by default) and dropping the geometry columns."""
    geometry_cols = get_geometry_columns(df)
    if not geometry_cols:
        raise ValueError(
            f"Expected a spatial table, but none of {df.columns} is a geometry column"
        )
    if attributes is not None:
        require_columns(df, attributes, "The boundary layer")
        df = df.selectExpr(*map(quoted, attributes))
    return df.selectExpr(*map(quoted, columns_except(df, geometry_cols)))
