"""Tests that stored tables and streams produce the same results regardless of input arrival or interruptions."""

import os
import random
from pathlib import Path

import pytest

from fundatlas.catalog import all_jobs
from fundatlas.operators.revisions import split_by_arrival_time
from fundatlas.sources import keyed_table, sinks
from fundatlas.sources.keyed_table import KeyedTable
from tests.support.files import HEADERS, build_coded_workbook
from tests.support.results import assert_same_rows, collect_rows
from tests.support.settings import FORCE_SHUFFLE_CONF, changed_settings
from tests.support.tables import add_rows, at, make_df

JOBS = all_jobs()


def fail_on_nth_write(patch, n: int) -> None:
    """Make the nth keyed table write fail, leaving partial output with no _SUCCESS marker."""
    write_paths = []

    def write_with_failure(df, path, partition_by):
        write_paths.append(path)
        if len(write_paths) == n:
            partial_writer = df.limit(1).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            partial_writer.partitionBy(*partition_by).parquet(path)
            raise InterruptedError
        return sinks.write_table(df, path, partition_by)

    patch.setattr(keyed_table, "write_table", write_with_failure)


def test_keyed_table_replaces_rows_by_key_and_compacts_changes(spark, output_dir):
    rng, expected = random.Random(5), {}
    for version in range(6):
        batch = {
            key: [(key, version)] * rng.randint(1, 3)
            for key in rng.sample([None, "a", "b", "c"], 2)
        }
        expected |= batch
        table = KeyedTable(spark, output_dir, ["key"], max_changes=3)
        table.replace(
            make_df(spark, "key string, version int", *sum(batch.values(), []))
        )
        assert_same_rows(table.read(), sum(expected.values(), []))
    assert sorted(
        snapshot_dir.name for snapshot_dir in Path(output_dir).glob("full-*")
    ) == ["full-00000000", "full-00000004"]


def test_keyed_table_writes_are_atomic_and_idempotent(spark, output_dir, monkeypatch):
    table = KeyedTable(spark, output_dir, ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, "key int, text string", (1, "old")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_nth_write(patch, 1)
        table.replace(make_df(spark, "key int, text string", (1, "half written")))
    assert collect_rows(table.read()) == [(1, "old")]
    for text in ("new", "repeated"):
        table.replace(make_df(spark, "key int, text string", (1, text)), version=1)
    assert (collect_rows(table.read()), collect_rows(table.read(0))) == (
        [(1, "new")],
        [(1, "old")],
    )


def test_read_after_small_update_prunes_partitions_and_avoids_shuffle(
    spark, output_dir, capsys
):
    table = KeyedTable(spark, output_dir, ["id"], keys_per_range=1000)
    table.overwrite(spark.range(10_000).selectExpr("id", "'old' AS text"))
    batch_df = spark.range(3000, 3010).selectExpr("id", "'new' AS text")
    table.replace(batch_df)
    with changed_settings(spark, FORCE_SHUFFLE_CONF):
        table.read().explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert_same_rows(
            table.read().groupBy("text").count(), [("old", 9990), ("new", 10)]
        )

    # Corrupt the other key ranges so the read fails unless those partitions are pruned.
    for part_file in Path(output_dir).glob("full-*/key_range=[!3]/part-*"):
        part_file.write_bytes(b"unreadable")
    assert_same_rows(
        table.read(keys=spark.range(3009, 3011)), [(3009, "new"), (3010, "old")]
    )


def test_arrival_batches_include_each_revision_exactly_once(spark):
    revisions_df = make_df(
        spark,
        "n int, received_at timestamp",
        *((hour, at(hour)) for hour in (0, 1, 5, 9, 9)),
    )
    assert [
        [row[0] for row in collect_rows(batch_df)]
        for batch_df in split_by_arrival_time(revisions_df, 3)
    ] == [[0, 1], [5], [9, 9]]


def test_schema_evolution_keeps_year_column_added_in_later_file(spark, data_dir):
    add_rows(data_dir, "portfolio", [{"row_id": 1, "im": "A", "fy14": 1.0}])
    appended_df = make_df(spark, "row_id long, im string, fy20 double", (2, "A", 900.0))
    appended_df.write.mode("append").parquet(f"{data_dir}/portfolio.parquet")
    long_df = JOBS["portfolio_long"](spark, data_dir).select(
        "fiscal_year", "amount", "total_amt"
    )
    assert_same_rows(long_df, [("fy14", 1.0, 901.0), ("fy20", 900.0, 901.0)])


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "merge_portfolio_revisions",
            ["row_id", "fy14", "fy20"],
            [(1, 1.0, None), (2, None, 5.0)],
        ),
        (
            "portfolio_history",
            ["revision_id", "fy20"],
            [(None, None), (None, None), (1, None), (2, 5.0)],
        ),
        (
            "refresh_long_table",
            ["row_id", "fiscal_year", "total_amt"],
            [(1, "fy14", 6.0), (2, "fy20", 6.0)],
        ),
        (
            "stream_revised_district_totals",
            ["fiscal_year", "amount"],
            [("fy14", 1.0), ("fy20", 5.0)],
        ),
    ],
)
def test_schema_evolution_keeps_year_column_added_in_later_revisions(
    spark, data_dir, output_dir, name, columns, expected
):
    row = {"im": "A", "granularity": "District", "fy14": 1.0}
    add_rows(data_dir, "portfolio", [{"row_id": row_id, **row} for row_id in (1, 2)])
    first_revision = {
        "revision_id": 1,
        "row_id": 2,
        "change_type": "upsert",
        "revised_at": at(0),
        "received_at": at(0),
    }
    JOBS[name](
        spark,
        add_rows(data_dir, "portfolio_revisions", [{**first_revision, **row}]),
        output_dir,
    )

    log_schema = "revision_id long, row_id long, change_type string, revised_at timestamp, received_at timestamp"
    second_revision = (2, 2, "upsert", at(1), at(1), "A", "District", 5.0)
    revisions_df = make_df(
        spark,
        f"{log_schema}, im string, granularity string, fy20 double",
        second_revision,
    )
    revisions_df.write.mode("append").parquet(f"{data_dir}/portfolio_revisions.parquet")
    resumed_df = JOBS[name](spark, data_dir, output_dir)
    assert_same_rows(resumed_df.select(*columns), expected)
    assert_same_rows(resumed_df, collect_rows(JOBS[name](spark, data_dir)))


def sheet(*mechanisms: str) -> bytes:
    rows = ([im, "ALDA", "`", 1109, "District", 9, 5, -2, 0] for im in mechanisms)
    return build_coded_workbook(*rows, headers=[*HEADERS, " Fy31", "FY32"])


def test_resubmission_replaces_all_rows_for_file_path(
    spark, data_dir, output_dir, monkeypatch
):
    def run_upsert():
        return JOBS["upsert_resubmitted_workbooks"](spark, data_dir, output_dir).select(
            "file_path", "file_id", "im", "row_amount"
        )

    initial_uploads = [
        (1, "shrinks", at(1), sheet("A", "B")),
        (2, "stays", at(5), sheet("C")),
        (3, "emptied", at(6), sheet()),
    ]
    add_rows(data_dir, "workbook_files", initial_uploads)
    assert_same_rows(
        run_upsert(),
        [("shrinks", 1, "A", 3.0), ("shrinks", 1, "B", 3.0), ("stays", 2, "C", 3.0)],
    )

    later_uploads = [
        (4, "shrinks", at(1), sheet("tied, so the higher number wins")),
        (5, "stays", at(9), b"broken"),
        (6, "stays", at(4), sheet("older")),
        (7, "emptied", at(2), sheet("older")),
        (8, "never accepted", at(3), build_coded_workbook(["A"], headers=["IM"])),
    ]
    add_rows(data_dir, "workbook_files", later_uploads)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_nth_write(patch, 1)
        run_upsert()
    assert_same_rows(
        run_upsert(),
        [
            ("shrinks", 4, "tied, so the higher number wins", 3.0),
            ("stays", 2, "C", 3.0),
        ],
    )


def test_each_upload_is_appended_exactly_once(spark, data_dir, output_dir):
    add_rows(
        data_dir,
        "workbook_files",
        [
            (
                1,
                "a",
                at(1),
                build_coded_workbook(["A", None, "PIRA", None, None, None, 4]),
            )
        ],
    )
    JOBS["stream_workbook_long_rows"](spark, data_dir, output_dir)
    # Simulate a failure after the micro-batch is written but before it is committed to the checkpoint.
    for commit_file in Path(output_dir, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    add_rows(
        data_dir, "workbook_files", [(2, "a", at(2), sheet("B")), (3, "b", at(3), b"")]
    )
    add_rows(
        data_dir,
        "workbook_files",
        [
            (
                4,
                "c",
                at(4),
                build_coded_workbook(["C", 1], ["D", 2], headers=["IM", "FY15"]),
            )
        ],
    )
    long_df = JOBS["stream_workbook_long_rows"](
        spark, data_dir, output_dir, files_per_batch=1
    )
    assert_same_rows(
        long_df.select("file_id", "fiscal_year", "district", "amount"),
        [(1, "fy15", "PIRA", 4.0), (2, "fy15", None, 5.0), (2, "fy31", None, -2.0)],
    )
    rejected_df = (
        spark.read.parquet(f"{output_dir}/uploads")
        .filter("status <> 'ok'")
        .select("file_id", "status")
    )
    assert_same_rows(rejected_df, [(3, "unreadable"), (4, "missing_columns")])
