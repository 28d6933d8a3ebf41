"""Test that exiting a scratch space deletes only the intermediate tables materialized within it."""

from functools import partial

import pytest

from fundatlas.sources.sinks import run_concurrently, write_table
from fundatlas.workspace import (
    new_scratch_path,
    list_matching_paths,
    materialize,
    scratch_space,
)


def exists_on_disk(df) -> bool:
    return bool(list_matching_paths(df.sparkSession, df.inputFiles()[0]))


def test_scratch_space_deletes_only_its_own_intermediate_tables(spark):
    before_df = materialize(spark.range(3), "before")
    with scratch_space(spark):
        outer_df = materialize(before_df, "outer")
        with scratch_space(spark):
            inner_df = materialize(outer_df, "inner")
        assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)
        (thread_df,) = run_concurrently(
            spark, {"thread": partial(materialize, outer_df, "thread")}
        ).values()
        output_df = write_table(thread_df, new_scratch_path(spark, "output"))
    after_df = materialize(output_df, "after")
    assert not exists_on_disk(outer_df) and not exists_on_disk(thread_df)
    assert before_df.count() == output_df.count() == after_df.count() == 3
    assert "scratch-" not in after_df.inputFiles()[0]


def test_scratch_space_deletes_intermediate_tables_on_error(spark):
    with pytest.raises(ValueError, match="stopped"), scratch_space(spark):
        df = materialize(spark.range(3), "table")
        raise ValueError("stopped")
    assert not exists_on_disk(df)
