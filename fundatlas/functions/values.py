"""Null-aware expressions that propagate missing values instead of substituting a default."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    expr,
    floor,
    lit,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from fundatlas.functions.names import quoted
from fundatlas.vocabulary import TOLERANCE

FLOATING_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType)


def if_else(condition: Column, if_true: Any, if_false: Any) -> Column:
    """Return ``if_true`` or ``if_false``. Unlike ``otherwise``, a null condition yields null."""
    return when(condition, if_true).when(~condition, if_false)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating an expensive ``value`` in each branch that uses it."""
    return transform(array(value), lambda x: func(x))[0]


def whole_number(text: Column) -> Column:
    """Parse a decimal string as a bigint without precision loss. Returns null for fractional or invalid input."""
    decimal_value = text.try_cast("decimal(38, 18)")
    return when(decimal_value == floor(decimal_value), decimal_value.try_cast("bigint"))


def indicator(condition: Column) -> Column:
    """Cast a condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def within_tolerance(x: Column, y: Column, tolerance: float = TOLERANCE) -> Column:
    """Return whether two numbers differ by strictly less than ``tolerance``."""
    return F.abs(x - y) < tolerance


def normalize_field_value(field: StructField) -> Column:
    """Normalize a field for profiling: NaN and blank strings become null, and nested types become JSON."""
    name = quoted(field.name)
    if isinstance(field.dataType, FLOATING_TYPES):
        return expr(f"nanvl({name}, NULL)")
    if isinstance(field.dataType, StringType):
        return expr(f"CASE WHEN trim({name}) <> '' THEN {name} END")
    return to_json(name) if isinstance(field.dataType, NESTED_TYPES) else expr(name)


def total(value: Column | str) -> Column:
    """Return the group sum, or 0 if the group has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def strict_mean(value: Column | str) -> Column:
    """Return the group mean, or null if any value in the group is null."""
    return when(count(value) == count("*"), avg(value))
