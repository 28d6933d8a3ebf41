"""Tests for the command-line interface."""

import pytest

from fundatlas import cli
from fundatlas.catalog import all_jobs
from tests.support.results import read_csv_records, read_parquet_rows


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_job_option_and_writes_parquet(awkward_dir, output_dir):
    cli.main(
        [
            "top_name_mismatches",
            "--data-dir",
            awkward_dir,
            "--count",
            "3",
            "--to-parquet",
            output_dir,
        ]
    )
    assert [row["place"] for row in read_parquet_rows(output_dir)] == [1, 2, 3]


def test_writes_result_as_csv(awkward_dir, output_dir):
    cli.main(
        [
            "district_totals",
            "--data-dir",
            awkward_dir,
            "--province",
            "ALDA",
            "--to-csv",
            output_dir,
        ]
    )
    header, records = read_csv_records(output_dir)
    assert header == ["province", "district", "n"] and {
        record[0] for record in records
    } == {"ALDA"}


def test_accepts_named_filter_conditions(awkward_dir, output_dir, capsys):
    dir_args = ["--data-dir", awkward_dir, "--output-dir", output_dir]
    cli.main(
        [
            "filter_by_expression",
            *dir_args,
            "--conditions",
            "cancelled=im = 'amounts cancel'",
        ]
    )
    assert len(read_csv_records(f"{output_dir}/cancelled")[1]) == 2
    assert "amounts cancel" in capsys.readouterr().out


def test_export_job_requires_output_dir(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["portfolio_release_run", "--data-dir", awkward_dir])
    assert "--output-dir" in capsys.readouterr().err
