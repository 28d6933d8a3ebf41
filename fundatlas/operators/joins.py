"""Equi-joins with null-safe key matching, merged key columns and suffixes for overlapping column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType, StructField

from fundatlas.functions.names import columns_except, quoted, require_columns

JoinKeys = str | Sequence[str] | Mapping[str, str]

_FILTERING_JOINS = ("semi", "anti")
_JOIN_TYPES = ("inner", "left", "right", "full", *_FILTERING_JOINS)


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return the join keys as a ``{left column: right column}`` mapping."""
    if isinstance(on, str):
        return {on: on}
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def require_comparable_types(left: StructField, right: StructField) -> None:
    """Reject string-to-numeric comparisons, where Spark's implicit cast would match the code '0101' to 101."""
    types = (left.dataType, right.dataType)
    if any(isinstance(t, StringType) for t in types) and any(
        isinstance(t, NumericType) for t in types
    ):
        raise TypeError(
            f"Cannot match {left.simpleString()} with {right.simpleString()}; cast one of them first"
        )


def _key_fields(df: DataFrame, names: Sequence[str]) -> list[StructField]:
    require_columns(df, names)
    fields = {field.name.lower(): field for field in df.schema}
    return [fields[name.lower()] for name in names]


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join two DataFrames; ``how`` is inner, left, right, full, semi or anti.

    The join is null-safe unless ``nulls_match`` is false. Each join key appears once, under its left
    name, coalesced across both sides. Other overlapping column names get ``suffixes``. Duplicate
    keys multiply rows. Spark picks the join strategy; use ``skew.lookup`` if ``left`` may be heavily
    skewed on a single key.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"Unknown join {how!r}; choose from {_JOIN_TYPES}")
    key_map = normalize_join_keys(on)
    left_keys = _key_fields(left, list(key_map))
    right_keys = _key_fields(right, list(key_map.values()))
    for left_key, right_key in zip(left_keys, right_keys):
        require_comparable_types(left_key, right_key)

    aliases = {name: f"_right_{index}" for index, name in enumerate(right.columns)}
    key_aliases = {
        left_key.name: aliases[right_key.name]
        for left_key, right_key in zip(left_keys, right_keys)
    }
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {right_alias}"
        for key, right_alias in key_aliases.items()
    )
    joined_df = left.join(right.toDF(*aliases.values()), expr(condition), how)
    if how in _FILTERING_JOINS:
        return joined_df

    right_value_columns = columns_except(right, key_map.values())
    overlapping_names = {name.lower() for name in left.columns} & {
        name.lower() for name in right_value_columns
    }

    def resolve_output_name(name: str, suffix: str) -> str:
        return quoted(name + suffix if name.lower() in overlapping_names else name)

    def build_left_expr(name: str) -> str:
        if name not in key_aliases:
            return f"{quoted(name)} AS {resolve_output_name(name, suffixes[0])}"
        if how in ("right", "full"):
            return f"coalesce({quoted(name)}, {key_aliases[name]}) AS {quoted(name)}"
        return quoted(name)

    return joined_df.selectExpr(
        *map(build_left_expr, left.columns),
        *(
            f"{aliases[name]} AS {resolve_output_name(name, suffixes[1])}"
            for name in right_value_columns
        ),
    )
