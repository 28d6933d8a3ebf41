"""Helpers for column names from spreadsheet headers, which may have mixed case, dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Column count at which expressions switch to more compact forms that give the same results.
WIDE_TABLE_THRESHOLD = 32


def quoted(name: str) -> str:
    """Escape and backtick-quote ``name`` so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a reference to the column ``name``, escaping any special characters."""
    return col(quoted(name))


def string_array_literal(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal, which may be empty."""
    return lit(list(values)).cast("array<string>")


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix`` (case-insensitive), in schema order."""
    return [name for name in df.columns if name.lower().startswith(prefix.lower())]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names not in ``names`` (case-insensitive), in schema order."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "The table"
) -> None:
    """Raise ``ValueError`` listing any of ``names`` that are missing from ``df``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ValueError(f"{table} lacks the columns {missing}; it has {df.columns}")


def require_columns_absent(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if adding ``names`` would overwrite a column, ignoring case (``prov`` vs. ``Prov``)."""
    new_names = {name.lower() for name in names}
    conflicts = [name for name in df.columns if name.lower() in new_names]
    if conflicts:
        raise ValueError(
            f"The columns {conflicts} clash with computed columns; rename them first"
        )
