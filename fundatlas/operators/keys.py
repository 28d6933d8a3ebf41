"""Set comparisons between key columns. Each input is a single-column DataFrame, and null counts as a value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fundatlas.operators.joins import require_comparable_types


def key_membership(x: DataFrame, y: DataFrame) -> DataFrame:
    """Return each distinct ``key`` from either side with ``in_x`` and ``in_y`` flags, using a single shuffle."""
    if len(x.columns) != 1 or len(y.columns) != 1:
        raise ValueError(
            f"Expected one column on each side, got {x.columns} and {y.columns}"
        )
    require_comparable_types(x.schema[0], y.schema[0])
    tagged_df = (
        x.toDF("key")
        .withColumn("from_x", lit(True))
        .union(y.toDF("key").withColumn("from_x", lit(False)))
    )
    return tagged_df.groupBy("key").agg(
        expr("bool_or(from_x) AS in_x"), expr("bool_or(NOT from_x) AS in_y")
    )


def flag_key_membership(x: DataFrame, y: DataFrame) -> DataFrame:
    """Return the symmetric difference of the key sets; ``in_x`` indicates which side has each key."""
    return key_membership(x, y).filter("in_x <> in_y").select("key", "in_x")


def compare_key_sets(x: DataFrame, y: DataFrame) -> DataFrame:
    """Return one row with the number of keys exclusive to each side and whether the sets are ``identical``."""
    return key_membership(x, y).selectExpr(
        "count_if(NOT in_y) AS x_only",
        "count_if(NOT in_x) AS y_only",
        "count_if(in_x <> in_y) = 0 AS identical",
    )
