"""Row-level expressions over the fiscal-year columns of a wide table.

Cells must be an amount or null, as produced by ``operators.cleaning.nullify_unfunded_cells``.
Using the wide format keeps shuffles several times smaller than the long format.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fundatlas.functions.names import WIDE_TABLE_THRESHOLD, columns_with_prefix, quoted
from fundatlas.vocabulary import YEAR_PREFIX


def year_columns(df: DataFrame, prefix: str = YEAR_PREFIX) -> list[str]:
    """Return the fiscal-year column names. Raises ``ValueError`` if there are none."""
    year_cols = columns_with_prefix(df, prefix)
    if not year_cols:
        raise ValueError(
            f"No fiscal-year column: none of {df.columns} starts with {prefix!r}"
        )
    return year_cols


def common_year_columns(left_df: DataFrame, right_df: DataFrame) -> list[str]:
    """Return the shared fiscal-year columns, using the casing of ``left_df``. Raises ``ValueError`` if none."""
    right_year_cols = {year.lower() for year in year_columns(right_df)}
    common_cols = [
        year for year in year_columns(left_df) if year.lower() in right_year_cols
    ]
    if not common_cols:
        raise ValueError("The two tables have no fiscal year in common")
    return common_cols


def _combine_terms(operator: str, terms: Sequence[str]) -> Column:
    """Combine SQL terms left to right with ``operator``, grouping long chains to limit expression tree depth."""
    while len(terms) > WIDE_TABLE_THRESHOLD:
        starts = range(0, len(terms), WIDE_TABLE_THRESHOLD)
        terms = [
            f"({operator.join(terms[start : start + WIDE_TABLE_THRESHOLD])})"
            for start in starts
        ]
    return expr(operator.join(terms))


def row_amount(year_cols: Sequence[str]) -> Column:
    """Return the row's total amount across all years, treating nulls as 0."""
    return _combine_terms(" + ", [f"coalesce({quoted(year)}, 0)" for year in year_cols])


def funded_years(year_cols: Sequence[str]) -> Column:
    """Count the row's funded years, which equals the number of rows it unpivots into."""
    return _combine_terms(
        " + ", [f"int({quoted(year)} IS NOT NULL)" for year in year_cols]
    )


def is_funded(year_cols: Sequence[str]) -> Column:
    """Return whether the row has a non-zero amount in any year. Also accepts raw, uncleaned cells."""
    conditions = [
        f"nanvl(try_cast({quoted(year)} AS DOUBLE), 0) <> 0" for year in year_cols
    ]
    return _combine_terms(" OR ", conditions).eqNullSafe(True)
