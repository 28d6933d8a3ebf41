"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from fundatlas.functions.names import column


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    row_struct = struct(*map(column, df.columns)).alias("row")
    return df.select(
        row_struct, *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_columns(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and add ``outputs``, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update({name.lower(): value.alias(name) for name, value in outputs.items()})
    return df.select(*columns.values())
