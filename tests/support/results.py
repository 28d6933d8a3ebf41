"""Read results and compare them with independent references: DuckDB, the standard CSV parser and brute force."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fundatlas.catalog import equivalent_sql


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _strip_timezone(table) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in _strip_timezone(table).columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    null_mask = [value is None for value in row]
    return (
        exact_values,
        null_mask,
        [
            round(value, 3)
            for value in row
            if isinstance(value, float) and not math.isnan(value)
        ],
    )


def _values_match(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-10, abs_tol=1e-6) or (
            math.isnan(x) and math.isnan(y)
        )
    return x == y


def assert_same_rows(actual, expected) -> None:
    """Assert that a result matches a list of tuples, ignoring row order and floating-point rounding error."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(job, result, data_dir) -> None:
    """Assert that a job's result has the same column names, types and rows as its reference SQL."""
    actual = _strip_timezone(result)
    expected = _strip_timezone(run_sql(equivalent_sql(job), data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_same_rows(actual, collect_rows(expected))


def read_parquet_rows(path) -> list[dict]:
    """Read the rows of a Parquet file or directory in file order."""
    return pq.read_table(path).to_pylist()


def read_csv_records(export_dir) -> tuple[list[str], list[list[str]]]:
    """Read the header and records of a CSV export in part-file order, using the standard library parser."""
    header, records = [], []
    for part_path in sorted(Path(export_dir).glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
            records += rows
    return header, records


def edit_distance(x: str, y: str) -> int:
    """Compute Levenshtein distance with the standard dynamic programming algorithm."""
    row = list(range(len(y) + 1))
    for i, x_char in enumerate(x, 1):
        previous_row, row = row, [i]
        for j, y_char in enumerate(y, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (x_char != y_char),
                )
            )
    return row[-1]
