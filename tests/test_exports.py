"""Tests for job outputs: CSV files, auxiliary tables and full releases."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fundatlas import workspace
from fundatlas.catalog import all_jobs
from fundatlas.operators.spatial import get_geometry_columns
from fundatlas.plans.current import release
from fundatlas.sources import sinks
from tests.support.results import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    collect_rows,
    read_parquet_rows,
)
from tests.support.tables import NAN, TIMES, add_rows, at, make_df

JOBS = all_jobs()


def test_csv_dialect(spark, output_dir):
    schema = "code string, text string, x double, wall timestamp_ntz, instant timestamp"
    df = make_df(
        spark, schema, ("01", 'é "q", \\', NAN, TIMES[1], at(1)), ("", None, 0.1)
    )
    sinks.write_csv(df.coalesce(1), output_dir)
    (part_file,) = Path(output_dir).glob("*.csv")
    assert part_file.read_text(encoding="utf-8").splitlines() == [
        "code,text,x,wall,instant",
        '01,"é ""q"", \\",NA,2015-03-08T02:30:00.000000,2018-07-01T01:00:00.000000Z',
        '"",NA,0.1,NA,NA',
    ]


TEXTS = st.none() | st.text(' \t\r\n",\\#NAé😀', max_size=6)
NUMBERS = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(TEXTS, NUMBERS, TEXTS), min_size=40, max_size=60))
@example(
    [
        ("a\r\nb", 5e-324, "\r"),
        ("#", 1.25e7, '""'),
        ("a", None, "b"),
        ("\ufeff", -0.0, "x\0y"),
        ('"', 0.1, ""),
    ]
)
def test_csv_round_trips_strings_and_numbers(spark, rows):
    stored_df = sinks.write_csv(
        make_df(spark, "a string, x double, b string", *rows),
        workspace.new_scratch_path(spark, "test"),
    )
    expected = [
        tuple(None if value == "NA" else value for value in row) for row in rows
    ]
    assert sorted(collect_rows(stored_df), key=repr) == sorted(expected, key=repr)


def test_csv_overwrites_output_and_writes_header_when_empty(spark, output_dir):
    sinks.write_csv(spark.range(9), output_dir)
    assert collect_rows(sinks.write_csv(spark.range(0), output_dir)) == []
    assert read_csv_records(output_dir) == (["id"], [])


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_rejects_geometry_columns(spark, output_dir):
    with pytest.raises(ValueError, match="geometry"):
        sinks.write_csv(make_df(spark, "shape binary"), output_dir)


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_write_outputs_rejects_unsafe_table_names(spark, output_dir, name):
    with pytest.raises(ValueError, match="plain folder names"):
        sinks.write_outputs(output_dir, csv={name: spark.range(1)})


def test_long_table_output_is_sorted(spark, awkward_dir, output_dir, nothing_is_small):
    JOBS["portfolio_long"](spark, awkward_dir, output_dir)
    keys = [
        (row["im"] is None, row["im"] or "", row["fiscal_year"])
        for row in read_parquet_rows(f"{output_dir}/long")
    ]
    assert keys == sorted(keys) and keys[-1][0]


def test_release_extracts_are_sorted(spark, sample_dir, output_dir, nothing_is_small):
    JOBS["portfolio_release_run"](spark, sample_dir, output_dir)
    for name in ("all", "dist", "prov", "natl"):
        header, records = read_csv_records(f"{output_dir}/investments_{name}")
        keys = [
            (record[0] == "NA", record[0], record[header.index("fiscal_year")])
            for record in records
        ]
        assert keys == sorted(keys) != []


def test_large_release_is_compressed_without_data_loss(
    spark, data_dir, output_dir, monkeypatch
):
    levels = ("District", "Provincial", "Nationwide")
    rows = [
        {
            "row_id": n,
            "im": "Wells",
            "granularity": levels[n % 3],
            "fy15": n + 1,
            "fy16": 5,
        }
        for n in range(900)
    ]
    add_rows(
        data_dir,
        "portfolio",
        [{**row, "notes": 'Two lines,\n"quoted"'} for row in rows],
    )
    add_rows(data_dir, "district_boundaries", [])
    add_rows(data_dir, "province_boundaries", [])
    monkeypatch.setattr(release, "MAX_PLAIN_ROWS", 1000)

    def get_total_extract_bytes():
        return sum(
            part_file.stat().st_size
            for part_file in Path(output_dir).glob("investments_*/part-*")
        )

    manifest = collect_rows(
        release.portfolio_release_run(spark, data_dir, output_dir, compression="none")
    )
    uncompressed = {
        extract_dir: read_csv_records(extract_dir)
        for extract_dir in Path(output_dir).glob("investments_*")
    }
    uncompressed_bytes = get_total_extract_bytes()
    assert_same_rows(
        release.portfolio_release_run(spark, data_dir, output_dir), manifest
    )
    assert len(uncompressed) == 4 and get_total_extract_bytes() < uncompressed_bytes / 4
    for extract_dir, (header, records) in uncompressed.items():
        decompressed_records = []
        for part_file in sorted(extract_dir.glob("part-*")):
            with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
                part_header, *part_records = csv.reader(csv_file)
            assert part_header == header
            decompressed_records += part_records
        assert decompressed_records == records != []


def test_named_filters_write_full_records(spark, awkward_dir, output_dir):
    conditions = {"large": col("amount") > 1000, "nothing": "false"}
    index_rows = collect_rows(
        JOBS["filter_by_expression"](spark, awkward_dir, output_dir, conditions)
    )
    header, records = read_csv_records(f"{output_dir}/large")
    assert "notes" in header and len(records) == len(index_rows) > 0
    assert read_csv_records(f"{output_dir}/nothing") == (header, [])


def test_parquet_output_preserves_geometry_metadata(spark, awkward_dir, output_dir):
    JOBS["attach_geometry"](spark, awkward_dir, output_dir)
    assert get_geometry_columns(spark.read.parquet(f"{output_dir}/shapes")) == [
        "geometry"
    ]


def test_mismatch_report_writes_full_review_list(spark, awkward_dir, output_dir):
    JOBS["name_mismatch_report"](spark, awkward_dir, output_dir)
    review_rows = collect_rows(JOBS["district_review_list"](spark, awkward_dir))
    expected = [
        ["NA" if value is None else str(value) for value in row] for row in review_rows
    ]
    assert sorted(read_csv_records(f"{output_dir}/review_list")[1]) == sorted(expected)


def test_validation_splits_all_rows_into_clean_and_quarantine(
    spark, awkward_dir, output_dir
):
    JOBS["validate_portfolio_rows"](spark, awkward_dir, output_dir)
    clean = read_parquet_rows(f"{output_dir}/clean")
    quarantine = read_parquet_rows(f"{output_dir}/quarantine")
    assert clean and all([row.pop("broken_rules") for row in quarantine])
    input_rows = [
        tuple(row.values())
        for row in read_parquet_rows(f"{awkward_dir}/portfolio.parquet")
    ]
    assert_same_rows([tuple(row.values()) for row in clean + quarantine], input_rows)


def test_recoding_preserves_rows_and_amounts(spark, awkward_dir, output_dir):
    JOBS["apply_district_recodes"](spark, awkward_dir, output_dir)
    recoded = [
        tuple(row.values())[:-2]
        for row in read_parquet_rows(f"{output_dir}/recoded_portfolio")
    ]
    assert_same_rows(
        recoded,
        [
            tuple(row.values())
            for row in read_parquet_rows(f"{awkward_dir}/portfolio_legacy.parquet")
        ],
    )


def test_reports_invalid_dates_and_unresolved_districts(spark, awkward_dir, output_dir):
    JOBS["standardize_start_dates"](spark, awkward_dir, output_dir)
    invalid = [
        float(value) for value, _ in read_csv_records(f"{output_dir}/invalid_values")[1]
    ]
    assert invalid == [1949, 2015.5, 2100, 18263.9, 73051, 1e18]
    JOBS["backfill_district_codes"](spark, awkward_dir, output_dir)
    failure_reasons = {
        tuple(record[:2]): record[-1]
        for record in read_csv_records(f"{output_dir}/uncoded_names")[1]
    }
    assert (
        failure_reasons.pop(("ALDA", "BOLO")) == "ambiguous"
        and "unmatched" in failure_reasons.values()
    )


@pytest.mark.parametrize(
    ("name", "output"),
    [("portfolio_release_run", "investments_prov"), ("legacy_release_run", "geojoin")],
)
def test_interrupted_release_leaves_empty_manifest_and_recovers_on_rerun(
    spark, awkward_dir, output_dir, monkeypatch, name, output
):
    write_csv = sinks.write_csv

    def write_with_failure(df, path):
        if path.endswith(output):
            write_csv(df.limit(1), path)
            raise InterruptedError
        return write_csv(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "write_csv", write_with_failure)
        JOBS[name](spark, awkward_dir, output_dir)
    assert read_parquet_rows(f"{output_dir}/manifest") == []

    manifest = JOBS[name](spark, awkward_dir, output_dir)
    assert_matches_sql(JOBS[name], manifest, awkward_dir)
    assert (output, len(read_csv_records(f"{output_dir}/{output}")[1])) in [
        row[:2] for row in collect_rows(manifest)
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("portfolio_release_run", "portfolio"),
        ("legacy_release_run", "portfolio_legacy"),
    ],
)
@pytest.mark.parametrize(
    ("prefix", "complaint"),
    [("province", "lacks the columns"), ("fy", "No fiscal-year column")],
)
def test_release_with_missing_columns_fails_before_writing(
    spark, awkward_dir, data_dir, output_dir, name, table, prefix, complaint
):
    wide_df = spark.read.parquet(f"{awkward_dir}/{table}.parquet")
    wide_df.drop(
        *(column for column in wide_df.columns if column.startswith(prefix))
    ).write.parquet(f"{data_dir}/{table}.parquet")
    for boundary_path in Path(awkward_dir).glob("*_boundaries.parquet"):
        (Path(data_dir) / boundary_path.name).symlink_to(boundary_path)
    with pytest.raises(ValueError, match=complaint):
        JOBS[name](spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def make_fake_session(master: str, checkpoint_dir: str | None):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        conf={workspace.CHECKPOINT_DIR_KEY: checkpoint_dir}, sparkContext=context
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        workspace.get_shared_dir(make_fake_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_fake_session("local[2]", None)
    assert workspace.get_shared_dir(local_session) == workspace.get_shared_dir(
        local_session
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(make_fake_session("yarn", None))
