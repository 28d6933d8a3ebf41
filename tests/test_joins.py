"""Tests for joins, key set comparisons and crosswalks."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.keys import compare_key_sets
from fundatlas.operators.spatial import (
    get_geometry_columns,
    mark_geometry,
    strip_geometry,
)
from fundatlas.plans.current.locations import boundary_crosswalks
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import make_df

MATCHED_ROWS = [("a", 1, 10), ("a", 1, 11), (None, 3, 12)]


@pytest.fixture
def left(spark):
    return make_df(spark, "name string, x int", ("a", 1), ("b", 2), (None, 3))


@pytest.fixture
def right(spark):
    return make_df(
        spark, "y int, label string", (10, "a"), (11, "a"), (12, None), (13, "A")
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", MATCHED_ROWS),
        ("left", [*MATCHED_ROWS, ("b", 2, None)]),
        ("right", [*MATCHED_ROWS, ("A", None, 13)]),
        ("full", [*MATCHED_ROWS, ("b", 2, None), ("A", None, 13)]),
        ("semi", [("a", 1), (None, 3)]),
        ("anti", [("b", 2)]),
    ],
)
def test_join_is_null_safe_and_keeps_one_key_column(left, right, how, expected):
    assert_same_rows(join_on_keys(left, right, {"name": "label"}, how), expected)


def test_null_safe_matching_can_be_disabled(left, right):
    assert_same_rows(
        join_on_keys(left, right, {"name": "label"}, "anti", nulls_match=False),
        [("b", 2), (None, 3)],
    )


def test_join_suffixes_overlapping_non_key_columns(left):
    assert join_on_keys(left, left, "name").columns == ["name", "x_x", "x_y"]


def test_rejects_comparing_string_and_numeric_keys(left, right):
    with pytest.raises(TypeError, match="cast"):
        join_on_keys(left, right, {"name": "y"})
    with pytest.raises(TypeError, match="cast"):
        compare_key_sets(left.select("name"), right.select("y"))


KEYS = st.lists(st.none() | st.integers(0, 3), max_size=6)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(KEYS, KEYS)
def test_compare_key_sets_counts_differences_in_both_directions(spark, x, y):
    comparison_df = compare_key_sets(
        *(make_df(spark, "key int", *zip(keys)) for keys in (x, y))
    )
    assert collect_rows(comparison_df) == [
        (len(set(x) - set(y)), len(set(y) - set(x)), set(x) == set(y))
    ]


def test_strip_geometry_requires_spatial_table(spark):
    spatial_df = mark_geometry(
        make_df(spark, "name string, code int, shape binary", *[("a", 1, b"x")] * 2),
        "shape",
    )
    assert strip_geometry(spatial_df).columns == ["name", "code"]
    crosswalk_df = strip_geometry(spatial_df, ["code", "shape"])
    assert collect_rows(crosswalk_df) == [(1,), (1,)]
    with pytest.raises(ValueError, match="spatial table"):
        strip_geometry(crosswalk_df)
    with pytest.raises(ValueError, match="geometry column"):
        mark_geometry(crosswalk_df)


def test_join_preserves_geometry_metadata(spark, left):
    spatial_df = mark_geometry(make_df(spark, "name string, geometry binary"))
    assert get_geometry_columns(join_on_keys(left, spatial_df, "name")) == ["geometry"]
    assert get_geometry_columns(join_on_keys(spatial_df, left, "name", "right")) == [
        "geometry"
    ]


def test_crosswalk_attributes_are_configurable(spark, awkward_dir):
    assert boundary_crosswalks(
        spark, awkward_dir, ("kabkot",), ("provinsi",)
    ).columns == ["layer", "kabkot", "provinsi"]
