"""Test audit and dashboard jobs against hand-calculated results on a small synthetic dataset."""

from datetime import date

import pytest

from fundatlas.catalog import all_jobs
from fundatlas.operators.aggregates import count_groups, frequency_table, count_by_keys
from fundatlas.operators.ordering import sort_rows, top_rows
from fundatlas.operators.profile import extreme_values
from fundatlas.operators.reconcile import discrepancies, build_long_table
from tests.support.results import assert_same_rows, read_csv_records, collect_rows
from tests.support.tables import NAN, YEARS, add_rows, at, make_df

JOBS = all_jobs()

SHEET_COLUMNS = (
    "im",
    "province",
    "district",
    "kabkot_id",
    "granularity",
    "tec",
    "fy15",
    "fy16",
)
PORTFOLIO_ROWS = [
    ("Wells", "ALDA", "PIRA", 1, "District", 32.0, 10.0, 5.0),
    ("Wells", "ALDA", "PIRRA", 1, "District", 32.0, 20.0, -5.0),
    ("Roads", "ALDA", "PIRA", 1, "District", 7.0, 7.0, NAN),
    ("Roads", "ALDA", "PIRA", 1, "District", 7.0, 7.0, None),
    ("Books", "NATIONWIDE", None, None, "Nationwide", 101.5, 100.0, 0.0),
    (None, None, "`", None, "District", None, 3.0, None),
    ("Seeds", "BORE", None, None, "provincial", 1.0, None, 1000.0),
    ("Idle", "BORE", "PIRA", 2, "District", 9.0, 0.0, None),
]
LEGACY_ROWS = [
    ("Wells", "ALDA", "PIRA", None, "District", 28.0, 28.0, None),
    ("Roads", "ALDA", "Pirah", None, "District", 13.0, 13.0, None),
    ("Boats", None, "GONE", None, "District", 6.0, 4.0, 2.0),
    ("Books", "BORE", "OLD KAUR", None, "District", NAN, 0.0, None),
    (None, "ALDA", "PIRA", None, "District", 99.0, 99.0, None),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("example")
    start_dates = [2015.0, 42278.5, 7.0, None, None]
    corrected_row = dict(
        zip(
            SHEET_COLUMNS,
            ("Books", "ALDA", None, None, "Provincial", 102.0, 100.0, None),
        )
    )
    revision_metadata = {
        "change_type": "upsert",
        "revised_at": at(1),
        "received_at": at(1),
    }
    tables = {
        "portfolio": [
            {"row_id": row_id, **dict(zip(SHEET_COLUMNS, row))}
            for row_id, row in enumerate(PORTFOLIO_ROWS, 1)
        ],
        "portfolio_legacy": [
            {**dict(zip(SHEET_COLUMNS, row)), "startdate": start}
            for row, start in zip(LEGACY_ROWS, start_dates)
        ],
        "portfolio_revisions": [
            (1, 4, "delete", at(1), at(9)),
            {"revision_id": 2, "row_id": 5, **revision_metadata, **corrected_row},
        ],
        "district_recodes": [
            (1, "ALDA", "Pirah", "PIRA", True, at(0)),
            (2, None, "GONE", "LOST", True, at(0)),
        ],
        "district_boundaries": [
            (7, "PIRA CITY", 1, "BORE"),
            (3, "PIRA", 1, "ALDA"),
            (4, "KAUR", 2),
            (5, "NEW", 3, "ALDA"),
        ],
        "province_boundaries": [
            (2, "ALDA", "West"),
            (1, "ALDA", "East"),
            (3, "BORE", None),
        ],
        "legacy_boundaries": [
            {"provinsi": province, "kabkot": name, "kabcode_nu": code}
            for province, name, code in [
                ("ALDA", "PIRA", 1),
                ("BORE", "PIRA", 9),
                ("BORE", "OLD KAUR", 2),
            ]
        ],
    }
    for table_name, rows in tables.items():
        add_rows(input_dir, table_name, rows)
    return str(input_dir)


def fill_missing_years(
    values_by_year: dict[str, tuple], default_values: tuple
) -> list[tuple]:
    return [(year, *values_by_year.get(year, default_values)) for year in YEARS]


EXPECTED_RESULTS = {
    "mechanism_reconciliation": [
        ("Wells", 2, 30.0, 32.0, 32.0, "declared_higher"),
        ("Roads", 2, 14.0, 7.0, 7.0, "declared_lower"),
        ("Books", 1, 100.0, 101.5, 101.5, "agrees"),
        (None, 1, 3.0, None, None, "no_tec"),
        ("Seeds", 1, 1000.0, 1.0, 1.0, "declared_lower"),
        ("Idle", 1, 0.0, 9.0, 9.0, "no_amounts"),
    ],
    "pre_tallied_mechanisms": [("Roads", 2, 7.0, 14.0, 7.0)],
    "discrepancy_causes": [
        ("Wells", 32.0, 30.0, "unexplained"),
        ("Roads", 7.0, 14.0, "pasted_rows"),
        ("Seeds", 1.0, 1000.0, "wrong_unit"),
    ],
    "discrepancy_changes": [
        ("Wells", "remains", 30.0, 30.0),
        ("Roads", "closed", 14.0, 7.0),
        ("Books", "opened", 100.0, 100.0),
        ("Seeds", "remains", 1000.0, 1000.0),
    ],
    "level_control_totals": fill_missing_years(
        {
            "fy15": (147.0, 47.0, 0.0, 100.0, 0.0, 0),
            "fy16": (1000.0, 0.0, 0.0, 0.0, 1000.0, 1),
        },
        (*[0.0] * 5, 0),
    ),
    "legacy_current_comparison": [
        ("Wells", "fy15", 28.0, 30.0, "differs"),
        ("Wells", "fy16", None, 0.0, "current_only"),
        ("Roads", "fy15", 13.0, 14.0, "agrees"),
        ("Boats", "fy15", 4.0, None, "legacy_only"),
        ("Boats", "fy16", 2.0, None, "legacy_only"),
        ("Books", "fy15", None, 100.0, "current_only"),
        ("Seeds", "fy16", None, 1000.0, "current_only"),
    ],
    "repeated_rows_audit": [(3, "Roads", 2, 7.0)],
    "code_name_conflicts": [
        (1, "PIRA", 3, 2, 2, True),
        (1, "PIRRA", 1, 2, 1, False),
        (2, "PIRA", 1, 1, 2, True),
    ],
    "name_join_double_count": [("PIRA", 2, 1, 28.0, 56.0, 28.0)],
    "boundary_edition_diff": [
        (1, "PIRA", "ALDA", "PIRA", "ALDA", "same", 44.0),
        (2, "OLD KAUR", "BORE", "KAUR", None, "changed", 0.0),
        (3, None, None, "NEW", "ALDA", "added", 0.0),
        (9, "PIRA", "BORE", None, None, "removed", 0.0),
    ],
    "district_year_map": [
        *(
            (1, *year_row)
            for year_row in fill_missing_years(
                {"fy15": ("PIRA", "ALDA", 44.0, 2), "fy16": ("PIRA", "ALDA", 0.0, 1)},
                ("PIRA", "ALDA", 0.0, 0),
            )
        ),
        *(
            (2, *year_row)
            for year_row in fill_missing_years({}, ("KAUR", None, 0.0, 0))
        ),
        *(
            (3, *year_row)
            for year_row in fill_missing_years({}, ("NEW", "ALDA", 0.0, 0))
        ),
    ],
    "funding_pivot": [
        (*group_keys, 0.0, fy15, fy16, 0.0, 0.0, 0.0, total)
        for *group_keys, fy15, fy16, total in [
            ("district", "ALDA", "PIRA", 24.0, 5.0, 29.0),
            ("district", "ALDA", "PIRRA", 20.0, -5.0, 15.0),
            ("district", None, None, 3.0, 0.0, 3.0),
            ("province", "ALDA", None, 44.0, 0.0, 44.0),
            ("province", None, None, 3.0, 0.0, 3.0),
            ("total", None, None, 47.0, 0.0, 47.0),
        ]
    ],
    "region_year_totals": [
        ("region", "East", "fy15", 44.0, 2),
        ("region", "East", "fy16", 0.0, 1),
        ("nationwide", None, "fy15", 100.0, 1),
        ("unplaced", None, "fy15", 3.0, 0),
        ("unplaced", None, "fy16", 1000.0, 1),
    ],
    "district_coverage": [("ALDA", 2, 1, 0.5), (None, 1, 0, 0.0)],
    "recode_priorities": [(None, "GONE", 1, 6.0, "LOST", "still_unmatched")],
    "alphabetical_mechanism_index": [
        (1, "Books", "fy15", 100.0),
        (2, "Roads", "fy15", 14.0),
        (3, "Seeds", "fy16", 1000.0),
        (4, "Wells", "fy15", 30.0),
        (5, "Wells", "fy16", 0.0),
        (6, None, "fy15", 3.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, example, name):
    assert_same_rows(JOBS[name](spark, example), EXPECTED_RESULTS[name])


def test_drift_is_max_distance_between_distributions(spark, example):
    drift_df = JOBS["legacy_distribution_drift"](spark, example).select(
        "column_name", "n", "p50", "n_current", "drift"
    )
    assert_same_rows(
        drift_df,
        [
            ("startdate", 3, 2015.0, 0, None),
            ("tec", 3, 13.0, 7, 3 / 7),
            ("fy15", 4, 8.5, 7, 3 / 14),
            ("fy16", 1, 2.0, 4, 0.5),
            ("fy17", 0, None, 0, None),
            ("fy18", 0, None, 0, None),
        ],
    )


def test_migrated_portfolio_is_valid_input_for_current_jobs(spark, example, output_dir):
    migrated_df = JOBS["migrate_legacy_portfolio"](spark, example, output_dir)
    assert_same_rows(
        migrated_df.select(
            "typed_district",
            "district",
            "kabkot_id",
            "matched_by",
            "start_year",
            "start_date",
        ),
        [
            ("PIRA", "PIRA", 1, "name", 2015, None),
            ("Pirah", "PIRA", 1, "recode", 2015, date(2015, 10, 1)),
            ("OLD KAUR", "KAUR", 2, "old_layer", None, None),
            ("GONE", "GONE", None, None, None, None),
        ],
    )
    assert read_csv_records(f"{output_dir}/uncoded_names")[1] == [
        ["NA", "GONE", "0", "1", "unmatched"]
    ]
    assert read_csv_records(f"{output_dir}/invalid_dates")[1] == [["7.0", "1"]]
    assert collect_rows(
        JOBS["portfolio_long"](spark, output_dir).groupBy().sum("amount")
    ) == [(47.0,)]


def test_portfolio_history_returns_point_in_time_snapshot(spark, example, output_dir):
    def get_revised_rows(as_of):
        snapshot_df = JOBS["portfolio_history"](spark, example, output_dir, as_of=as_of)
        return snapshot_df.filter("row_id IN (4, 5)").select(
            "row_id", "revision_id", "tec"
        )

    assert_same_rows(
        get_revised_rows("2018-07-01T00:59:59Z"), [(4, None, 7.0), (5, None, 101.5)]
    )
    assert_same_rows(get_revised_rows("2018-07-01T01:00:00Z"), [(5, 2, 102.0)])


@pytest.mark.parametrize(
    ("language", "names"),
    [
        ("en", [" z", "-z", "10", "9", "ab", "Ab", "äb", "\xe4b", "ac", "Zoo", None]),
        ("sv", ["ab", "Zoo", "\xe4b", None]),
    ],
)
def test_names_sort_by_locale_collation(
    spark, data_dir, nothing_is_small, language, names
):
    rows = [
        {"row_id": row_id, "im": name, "fy15": 1.0, "fy16": 2.0}
        for row_id, name in enumerate(reversed(names))
    ]
    index_df = JOBS["alphabetical_mechanism_index"](
        spark, add_rows(data_dir, "portfolio", rows), language
    )
    expected = [(name, year) for name in names for year in ("fy15", "fy16")]
    assert sorted(collect_rows(index_df.drop("amount"))) == [
        (rank, *entry) for rank, entry in enumerate(expected, 1)
    ]
    assert (
        collect_rows(
            sort_rows(
                index_df.select("im", "fiscal_year"),
                ["im", "fiscal_year"],
                language=language,
            )
        )
        == expected
    )


def test_reconciliation_supports_custom_column_names(spark):
    wide_df = make_df(
        spark,
        "Tier string, `Award no.` string, Cost double, y1 double",
        ("District", "A", 5.0, 3.0),
    )
    column_args = {"mechanism": "Award no.", "total": "Cost", "prefix": "y"}
    long_df = build_long_table(wide_df, level="Tier", **column_args)
    report_df = discrepancies(wide_df, **column_args)
    assert long_df.columns[:5] == [
        "Award no.",
        "amount",
        "Cost",
        "total_amt",
        "tec_diff",
    ]
    assert collect_rows(long_df) == [("A", 3.0, 5.0, 3.0, 0, "District", "y1", 0, 1, 0)]
    assert (report_df.columns[:2], collect_rows(report_df)) == (
        ["Award no.", "Cost"],
        [("A", 5.0, 3.0, 2.0)],
    )


def test_summary_operators_handle_nulls_and_nans(spark):
    df = make_df(
        spark,
        "key string, x double",
        ("b", 1.0),
        ("b", NAN),
        (None, 4.0),
        ("a", None),
        ("b", 1.0),
    )
    assert_same_rows(count_by_keys(df, ["key"]), [("a", 1), ("b", 3), (None, 1)])
    assert_same_rows(
        count_by_keys(df, ["key"], weight="x"), [("a", 0.0), ("b", 2.0), (None, 4.0)]
    )
    assert collect_rows(count_groups(df, ["key", "x"])) == [(4,)]
    assert collect_rows(frequency_table(df, "x")) == [(1.0, 2), (4.0, 1)]
    keys_df = df.select("key").distinct()
    assert collect_rows(top_rows(keys_df, ["key"], 3, descending=True)) == [
        (1, "b"),
        (2, "a"),
        (3, None),
    ]
    assert_same_rows(
        extreme_values(df, 1).drop("place", "time_value"),
        [
            ("key", "low", None, "a"),
            ("key", "high", None, "b"),
            ("x", "low", 1.0, None),
            ("x", "high", 4.0, None),
        ],
    )
