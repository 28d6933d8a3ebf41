"""Evaluate the learned models on held-out labels. Injected errors are synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel

from fundatlas.models import link_scores, link_search, linkage
from fundatlas.models.district_matcher import PRIOR_WEIGHTS, DistrictMatcher
from fundatlas.models.levels import with_predicted_level
from fundatlas.plans.learning.oddities import amount_anomaly_scores
from fundatlas.plans.learning.predictions import (
    learned_district_matcher,
    learned_level_imputation,
)
from fundatlas.plans.learning.succession import link_legacy_rows
from fundatlas.sources import tables
from fundatlas.vocabulary import LEVELS
from tests.support.results import (
    assert_same_rows,
    read_csv_records,
    collect_rows,
    read_parquet_rows,
)
from tests.support.tables import YEARS, add_rows, at, make_df


def test_levels_are_predicted_for_held_out_and_new_rows(
    spark, sample_dir, data_dir, output_dir
):
    rows = read_parquet_rows(f"{sample_dir}/portfolio.parquet")
    predicted = {
        row_id: rest
        for row_id, *rest in collect_rows(
            learned_level_imputation(spark, sample_dir, output_dir)
        )
    }
    hits = defaultdict(list)
    for row in rows:
        split, level, confidence = predicted[row["row_id"]]
        assert level in LEVELS and 0 <= confidence <= 1
        assert split == (
            "unlabelled"
            if row["granularity"] not in LEVELS
            else "train" if row["row_id"] % 5 else "held_out"
        )
        if split == "held_out":
            hits[row["granularity"]].append(level == row["granularity"])
    accuracy = {
        level: sum(level_hits) / len(level_hits) for level, level_hits in hits.items()
    }
    assert min(accuracy.values()) >= 0.95
    assert {
        row["granularity"]: row["accuracy"]
        for row in read_parquet_rows(f"{output_dir}/accuracy")
    } == pytest.approx(accuracy)

    add_rows(
        data_dir,
        "portfolio",
        [{**row, "row_id": -row["row_id"], "granularity": None} for row in rows[:500]],
    )
    scored_df = with_predicted_level(
        tables.portfolio(spark, data_dir), PipelineModel.load(f"{output_dir}/model")
    )
    for row_id, *prediction in collect_rows(
        scored_df.select("row_id", "predicted_level", "confidence")
    ):
        assert prediction == predicted[-row_id][1:]


def test_districts_are_matched_without_leaking_held_out_labels(
    spark, sample_dir, data_dir, output_dir
):
    predictions = collect_rows(learned_district_matcher(spark, sample_dir, output_dir))
    names = {
        row["kabkot"]
        for row in read_parquet_rows(f"{sample_dir}/legacy_boundaries.parquet")
    } - {None}
    labels = defaultdict(list)
    for recode in read_parquet_rows(f"{sample_dir}/district_recodes.parquet"):
        labels[recode["province"], recode["district"]].append(recode)
    held_out = {
        location
        for location, recodes in labels.items()
        if min(row["recode_id"] for row in recodes) % 5 == 0
    }
    hits = []
    for province, district, is_held_out, name, confidence in predictions:
        assert (
            name in names
            and 0 <= confidence <= 1
            and is_held_out == ((province, district) in held_out)
        )
        true_names = names & {
            row["new_district"]
            for row in labels.get((province, district), [])
            if row["accepted"]
        }
        if is_held_out and true_names:
            hits.append(name in true_names)
    assert len(hits) >= 20 and sum(hits) >= 0.8 * len(hits)
    assert read_parquet_rows(f"{output_dir}/accuracy") == [
        {"n_held_out": len(hits), "accuracy": sum(hits) / len(hits)}
    ]

    for table in ("portfolio_legacy", "legacy_boundaries"):
        add_rows(data_dir, table, read_parquet_rows(f"{sample_dir}/{table}.parquet"))
    flipped = [
        {**row, "accepted": not row["accepted"]} if location in held_out else row
        for location, recodes in labels.items()
        for row in recodes
    ]
    assert_same_rows(
        learned_district_matcher(
            spark, add_rows(data_dir, "district_recodes", flipped)
        ),
        predictions,
    )


def test_saved_matcher_resolves_former_names_and_ignores_a_single_bad_label(
    spark, output_dir
):
    crosswalk = make_df(
        spark,
        "provinsi string, kabkot string",
        *(("ALDA", name) for name in ("PIRAMO", "KAURIN", "SELUVA")),
    )
    recodes = [("OLDHAVEN", "PIRAMO"), ("OLDHAVN", "PIRAMO"), ("KAURINN", "SELUVA")]
    recodes += [("WESTGUT", "PIRAMO"), ("WESTGTU", "PIRAMO")]
    schema = "province string, district string, new_district string, accepted boolean"
    labels_df = make_df(spark, schema, *(("ALDA", *recode, True) for recode in recodes))
    DistrictMatcher.fit(
        labels_df,
        crosswalk,
        labels_df.selectExpr("province", "district", "1 AS n_rows"),
    ).save(output_dir)
    raw_locations = [("ALDA", "Old Havenn"), ("ALDA", "West Gut"), (None, "KAURINN")]
    locations_df = make_df(spark, "province string, district string", *raw_locations)
    predicted = (
        DistrictMatcher.load(spark, output_dir)
        .predict(locations_df)
        .select("district", "predicted_kabkot")
    )
    assert_same_rows(
        predicted,
        [("Old Havenn", "PIRAMO"), ("West Gut", "PIRAMO"), ("KAURINN", "KAURIN")],
    )


def test_single_label_updates_matcher_weights(spark):
    crosswalk = make_df(spark, "provinsi string, kabkot string", ("ALDA", "PIRAMO"))
    schema = "province string, district string, new_district string, accepted boolean, n_rows long"
    rejected = make_df(spark, schema, ("ALDA", "PIRAMA", "PIRAMO", False, 1))
    usage = rejected.select("province", "district", "n_rows")
    assert (
        DistrictMatcher.fit(rejected.limit(0), crosswalk, usage).weights
        == PRIOR_WEIGHTS
    )
    assert (
        DistrictMatcher.fit(rejected, crosswalk, usage).weights["spelling"]
        < PRIOR_WEIGHTS["spelling"]
    )


def test_injected_unit_errors_rank_first(spark, data_dir, output_dir):
    rng, rows = random.Random(6), []
    for mechanism in range(150):
        log_size = rng.gauss(4, 0.8)
        sector = rng.choice(["Health", "Energy", None])
        for level in rng.choices(LEVELS, k=rng.randint(2, 6)):
            log_mean = log_size + 0.5 * LEVELS.index(level) + (sector == "Health")
            amounts = {
                year: rng.choice([1, 1, 1, -1]) * 10 ** rng.gauss(log_mean, 0.25)
                for year in YEARS[:3]
            }
            rows.append(
                {
                    "row_id": len(rows),
                    "im": f"M{mechanism}",
                    "sector": sector,
                    "granularity": level,
                    **amounts,
                }
            )
    injected = {(row_id, rng.choice(YEARS[:3])) for row_id in range(0, len(rows), 50)}
    for row_id, year in injected:
        rows[row_id][year] *= 1000 if row_id % 100 else 0.001
    scores = amount_anomaly_scores(
        spark, add_rows(data_dir, "portfolio", rows), output_dir
    )
    ranked = collect_rows(scores.select("row_id", "fiscal_year", "finding"))
    assert len(ranked) == 3 * len(rows)
    assert set(ranked[: len(injected)]) == {(*cell, "wrong_unit") for cell in injected}
    assert (
        len(injected)
        <= len(read_csv_records(f"{output_dir}/findings")[1])
        <= len(injected) + 3
    )


def maybe_misspell(
    rng: random.Random, name: str | None, probability: float
) -> str | None:
    if not name or rng.random() > probability:
        return name
    pos = rng.randrange(len(name))
    return rng.choice(
        [
            name.lower(),
            f"{name}\xa0",
            name[:pos] + name[pos + 1 :],
            f"{name[:pos]}Q{name[pos:]}",
        ]
    )


def make_legacy_row(rng: random.Random, row: dict) -> dict:
    """Return a noisy copy of the row in the legacy format. ``tec``, which linkage ignores, holds the true row ID."""
    amounts = {year: row[year] and round(row[year], 0) for year in YEARS}
    changed_year = rng.choice(YEARS)
    if amounts[changed_year] and rng.random() < 0.5:
        amounts[changed_year] *= 1.2
    start = row["startdate"] and rng.choice(
        [row["startdate"].year, (row["startdate"] - datetime(1899, 12, 30)).days, None]
    )
    typo_rates = {"im": 0.03, "province": 0.02, "district": 0.25}
    names = {
        name: maybe_misspell(rng, row[name], rate) for name, rate in typo_rates.items()
    }
    return {**row, **amounts, **names, "startdate": start, "tec": row["row_id"]}


def test_legacy_linkage_meets_precision_and_recall_thresholds(
    spark, sample_dir, data_dir
):
    rng = random.Random(8)
    rows = [
        row
        for row in read_parquet_rows(f"{sample_dir}/portfolio.parquet")[:6000]
        if row["im"]
    ]
    current = {row["row_id"]: row for row in rows if rng.random() > 0.1}
    add_rows(data_dir, "portfolio", current.values())
    add_rows(
        data_dir, "portfolio_legacy", [make_legacy_row(rng, row) for row in rows[:3000]]
    )
    add_rows(data_dir, "district_recodes", [])
    links = collect_rows(link_legacy_rows(spark, data_dir).select("tec", "row_id"))

    def content(row_id):
        return repr({**current[row_id], "row_id": None}) if row_id in current else None

    n_correct = sum(
        linked_id is not None and content(linked_id) == content(true_id)
        for true_id, linked_id in links
    )
    assert len(links) == 3000
    assert n_correct / sum(linked_id is not None for _, linked_id in links) >= 0.97
    assert n_correct / sum(true_id in current for true_id, _ in links) >= 0.95


def test_recode_chain_links_a_renamed_district(spark, data_dir):
    def row(district, amount, row_id=None):
        return {
            "row_id": row_id,
            "im": "Wells",
            "province": "ALDA",
            "district": district,
            "fy15": amount,
        }

    add_rows(data_dir, "portfolio", [row("PIRAMO", 10.0, 1), row("KAURIN", 20.0, 2)])
    add_rows(
        data_dir,
        "portfolio_legacy",
        [row("OLDHAVN", 11.0), row("OLDHAVN", 11.0), row("SELUVA", 30.0)],
    )
    recodes = [
        (1, "ALDA", "OLDHAVN", "OLDHAVEN", True, at(0)),
        (2, "ALDA", "OLDHAVEN", "PIRAMO", True, at(0)),
    ]
    links = link_legacy_rows(
        spark, add_rows(data_dir, "district_recodes", recodes)
    ).select("district", "row_id")
    assert_same_rows(links, [("OLDHAVN", 1), ("OLDHAVN", 1), ("SELUVA", None)])


def make_same_location_rows(amounts) -> list[dict]:
    location = {"im": "Wells", "province": "ALDA", "district": "PIRA"}
    return [
        {"row_id": n, "tec": n, **location, **dict(zip(YEARS[1:], values))}
        for n, values in enumerate(amounts)
    ]


def test_duplicate_location_links_both_rows(spark, data_dir):
    add_rows(
        data_dir,
        "portfolio_legacy",
        make_same_location_rows([(100, 200, 310, 410), (5000, 6000, 7100, 8100)]),
    )
    add_rows(
        data_dir,
        "portfolio",
        make_same_location_rows([(100, 200, 300, 400), (5000, 6000, 7000, 8000)]),
    )
    links = link_legacy_rows(spark, add_rows(data_dir, "district_recodes", []))
    assert_same_rows(
        links.select("tec", "row_id", "score"), [(0.0, 0, 0.875), (1.0, 1, 0.875)]
    )


def test_start_date_disambiguates_otherwise_identical_rows(spark, data_dir):
    rows = make_same_location_rows([(100, 200, 300, 400)] * 60)
    first_day = 42_005
    add_rows(
        data_dir,
        "portfolio_legacy",
        [{**row, "startdate": first_day + row["tec"]} for row in rows],
    )
    current = [
        {**row, "startdate": datetime(2015, 1, 1) + timedelta(days=row["tec"])}
        for row in rows
    ]
    add_rows(data_dir, "portfolio", current)
    links = link_legacy_rows(spark, add_rows(data_dir, "district_recodes", []))
    assert_same_rows(
        links.select("tec", "row_id", "score"), [(float(n), n, 1.0) for n in range(60)]
    )


@pytest.mark.parametrize(
    ("successor", "score"), [((100, 201, 900, 900), 0.875), ((900, 900, 900, 900), 0.8)]
)
def test_best_match_is_found_despite_many_candidates_with_closer_amounts(
    spark, data_dir, successor, score
):
    add_rows(
        data_dir, "portfolio_legacy", make_same_location_rows([(100, 200, 310, 410)])
    )
    add_rows(
        data_dir,
        "portfolio",
        make_same_location_rows(
            [successor, *((0, 300, 400, 500 + n) for n in range(40))]
        ),
    )
    links = link_legacy_rows(spark, add_rows(data_dir, "district_recodes", []))
    assert_same_rows(links.select("row_id", "score"), [(0, score)])


def test_fuzzy_match_outranks_identical_row_with_different_start_date(spark, data_dir):
    original, misspelled = make_same_location_rows([(100, 200, 300, 400)] * 2)
    add_rows(data_dir, "portfolio_legacy", [{**original, "startdate": 2015}])
    misspelled |= {"district": "PIRAA", "startdate": datetime(2015, 3, 1)}
    add_rows(
        data_dir,
        "portfolio",
        [{**original, "startdate": datetime(2017, 3, 1)}, misspelled],
    )
    links = link_legacy_rows(spark, add_rows(data_dir, "district_recodes", []))
    assert_same_rows(links.select("row_id", "score"), [(1, 0.98)])


def test_links_match_brute_force_when_amount_changes_reorder_rows(spark, data_dir):
    rng = random.Random(9)
    legacy = [[rng.randrange(1, 10**7) for _ in range(4)] for _ in range(300)]
    current = [list(amounts) for amounts in legacy]
    for amounts in current:
        for year in rng.sample(range(4), rng.randint(1, 3)):
            amounts[year] = rng.randrange(1, 10**7)

    def score(old, new):
        return round(
            0.7
            + 0.25 * sum(1 if abs(x - y) <= 1 else 0.4 for x, y in zip(old, new)) / 4,
            6,
        )

    best = [
        max((score(old, new), row_id) for row_id, new in enumerate(current))
        for old in legacy
    ]
    add_rows(data_dir, "portfolio_legacy", make_same_location_rows(legacy))
    add_rows(data_dir, "portfolio", make_same_location_rows(current))
    links = link_legacy_rows(spark, add_rows(data_dir, "district_recodes", []))
    assert_same_rows(
        links.select("tec", "score", "row_id"),
        [(float(n), *link) for n, link in enumerate(best)],
    )


def test_large_block_links_without_materializing_all_pairs(
    spark, data_dir, monkeypatch
):
    current = [(100.0 * n, 7.0 * n, 3.0 * n, 11.0 * n) for n in range(1, 10_001)]
    add_rows(data_dir, "portfolio", make_same_location_rows(current))
    add_rows(
        data_dir,
        "portfolio_legacy",
        make_same_location_rows((a, b, c + 5, d + 5) for a, b, c, d in current),
    )
    row_counts, materialize = [], linkage.materialize

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(linkage, "materialize", materialize_spy)
    monkeypatch.setattr(link_search, "materialize", materialize_spy)
    links = link_legacy_rows(spark, add_rows(data_dir, "district_recodes", []))
    assert links.filter("row_id = tec").count() == 10_000
    assert max(row_counts) < 30 * 10_000


def test_common_amounts_and_null_districts_do_not_trigger_all_pairs_scoring(
    spark, data_dir, monkeypatch
):
    rng = random.Random(10)
    names = [
        "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=16)) for _ in range(300)
    ]
    unfunded = [
        {"row_id": n, "tec": n, "im": name, "province": "ALDA"}
        for n, name in enumerate(names, 300)
    ]
    grants = make_same_location_rows((500, 10 * n + 10) for n in range(300))
    legacy = [{**row, "district": None} for row in grants] + [
        {**row, "im": row["im"][1:]} for row in unfunded
    ]
    add_rows(data_dir, "portfolio_legacy", legacy)
    add_rows(
        data_dir,
        "portfolio",
        [{**row, "district": name} for row, name in zip(grants, names)] + unfunded,
    )
    n_scored, with_score = [], link_scores.with_score

    def with_score_spy(pairs, agreements):
        n_scored.append(pairs.count())
        return with_score(pairs, agreements)

    monkeypatch.setattr(link_scores, "with_score", with_score_spy)
    links = link_legacy_rows(spark, add_rows(data_dir, "district_recodes", []))
    assert links.filter("row_id = tec").count() == 600
    assert 0 < sum(n_scored) < 10 * 600


def test_tiling_and_candidate_pruning_match_brute_force(spark, data_dir, monkeypatch):
    rng = random.Random(11)
    choices = {
        "province": ["ALDA", "ALDA", None],
        "district": ["PIRAMO", "PIRAMOO", "SELUVA", None],
        "sector": ["Health", "Helth", "Governance", None],
        **dict.fromkeys(YEARS[1:3], [0, 0, -50, 100, 101, 150, 900]),
    }

    def make_rows(count, start_dates):
        fields = choices | {"im": ["Wells"], "startdate": start_dates}
        return [
            {"row_id": n, "tec": n}
            | {name: rng.choice(fields[name]) for name in fields}
            for n in range(count)
        ]

    add_rows(
        data_dir, "portfolio_legacy", make_rows(60, [None, 2015, 2016, 42_005, 42_006])
    )
    add_rows(
        data_dir,
        "portfolio",
        make_rows(
            300,
            [None, datetime(2015, 1, 1), datetime(2015, 1, 2), datetime(2016, 5, 1)],
        ),
    )
    add_rows(data_dir, "district_recodes", [])

    def run_linkage(top_k, size_threshold):
        monkeypatch.setattr(linkage, "SHORTLIST", top_k)
        monkeypatch.setattr(link_search, "CROWDED", size_threshold)
        return link_legacy_rows(spark, data_dir).select("tec", "row_id", "score")

    monkeypatch.setattr(link_search, "TILE_OLDER", 8)
    monkeypatch.setattr(link_search, "TILE_CURRENT", 40)
    assert_same_rows(
        run_linkage(top_k=1, size_threshold=1),
        collect_rows(run_linkage(top_k=301, size_threshold=300)),
    )
