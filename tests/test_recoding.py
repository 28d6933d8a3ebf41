"""Test clustering, chain resolution and recode suggestions against brute force. All spellings are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fundatlas.operators import graph
from fundatlas.plans.recoding.clusters import (
    district_spelling_clusters,
    mechanism_name_clusters,
)
from fundatlas.plans.recoding.districts import recode_suggestions
from tests.support.results import (
    assert_same_rows,
    read_csv_records,
    edit_distance,
    collect_rows,
    read_parquet_rows,
)
from tests.support.tables import add_rows, make_df


def components(nodes, edges) -> list[frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for x, y in edges:
        merged = groups[x] | groups[y]
        groups.update(dict.fromkeys(merged, merged))
    return list(set(groups.values()))


def reference_clusters(names) -> list[frozenset]:
    similar_pairs = [
        (x, y)
        for x, y in combinations(names, 2)
        if edit_distance(x.upper(), y.upper()) <= 1
    ]
    return components(names, similar_pairs)


def test_connected_components_of_path_star_and_random_graphs(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_CHUNK", 50)
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    actual = defaultdict(list)
    for node, component in collect_rows(
        graph.connected_components(make_df(spark, "x long, y long", *edges))
    ):
        actual[component].append(node)
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_long_chains_resolve_and_cycles_return_null(spark):
    long_chain = [(None, f"n{n}", f"n{n + 1}") for n in range(70)]
    cyclic = [
        ("P", "self", "self"),
        ("P", "n0", "n1"),
        ("P", "n1", "n2"),
        ("P", "n2", "n0"),
        ("P", "tail", "n1"),
    ]
    edges = make_df(
        spark, "scope string, name string, next string", *long_chain, *cyclic
    )
    expected = [(None, f"n{n}", "n70", 70 - n) for n in range(70)] + [
        (*edge[:2], None, None) for edge in cyclic
    ]
    assert_same_rows(graph.resolve_chains(edges, ["scope"], "name", "next"), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_district_clusters(spark, request, folder):
    folder = request.getfixturevalue(folder)
    by_province = defaultdict(Counter)
    for row in read_parquet_rows(f"{folder}/portfolio.parquet") + read_parquet_rows(
        f"{folder}/portfolio_legacy.parquet"
    ):
        if None not in (row["province"], row["district"]):
            by_province[row["province"]][row["district"]] += 1
    expected = [
        (
            province,
            name,
            counts[name],
            min(cluster, key=lambda other: (-counts[other], other)),
            len(cluster),
        )
        for province, counts in by_province.items()
        for cluster in reference_clusters(counts)
        for name in cluster
    ]
    assert_same_rows(district_spelling_clusters(spark, folder), expected)


def test_mechanism_clusters_match_brute_force(spark, data_dir):
    rng = random.Random(4)
    names = ["".join(rng.choices("aAbßsé😀 ", k=rng.randint(3, 6))) for _ in range(300)]
    names += [
        "",
        "q",
        "xyzw",
        "xzyw",
        "L" * 200 + "1",
        "L" * 200 + "2",
        "L" * 200 + "34",
    ]
    counts = Counter(names + rng.choices(names, k=100))
    add_rows(
        data_dir,
        "portfolio",
        [{"im": name, "fy15": 2.0, "fy16": 0.5} for name in [*counts.elements(), None]],
    )
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda x: (-counts[x], x)),
            len(cluster),
            2.5 * sum(map(counts.get, cluster)),
        )
        for cluster in reference_clusters(counts)
        for name in cluster
        if len(cluster) > 1
    ]
    assert_same_rows(mechanism_name_clusters(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_suggestions_are_the_nearest_names_by_edit_distance(
    spark, request, output_dir, folder
):
    if folder == "awkward_dir":
        request.getfixturevalue("nothing_is_small")
    folder = request.getfixturevalue(folder)
    known = {
        (row["provinsi"], row["kabkot"])
        for row in read_parquet_rows(f"{folder}/legacy_boundaries.parquet")
    }
    names = {name for _, name in known} - {None}
    rows = read_parquet_rows(f"{folder}/portfolio_legacy.parquet")
    expected = []
    for province, district in {
        (row["province"], row["district"]) for row in rows if row["im"] is not None
    }:
        if district is not None and district not in names:
            ranked = sorted(
                (
                    edit_distance(district.upper(), name.upper()),
                    province is None or (province, name) not in known,
                    name,
                )
                for name in names
            )
            for rank, (distance, province_mismatch, name) in enumerate(ranked[:3], 1):
                expected.append(
                    (province, district, rank, name, distance, not province_mismatch)
                )
    assert_same_rows(recode_suggestions(spark, folder, output_dir), expected)
    assert len(read_csv_records(f"{output_dir}/suggestions")[1]) == len(expected) > 0
