"""Record linkage from legacy portfolio rows to their successors in the current portfolio.

Rows are reduced to *profiles*: their comparable fields, normalized to tolerate spelling and rounding differences.
A legacy profile can link to any current profile with the same mechanism, or to one with a similar mechanism name and
equal place, sector and amounts. Each legacy profile gets a shortlist of candidates and, in each round, proposes to the
best one with remaining capacity, until no proposal is rejected. An exhausted shortlist is rebuilt from the profiles
that are still open, so the shortlist size never affects the result.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from fundatlas.functions.amounts import common_year_columns
from fundatlas.functions.dates import parse_start_date
from fundatlas.functions.names import quoted
from fundatlas.functions.text import normalize_name
from fundatlas.models.link_scores import (
    NAME_FIELDS,
    max_amount_similarity,
    ceiling,
    with_score,
)
from fundatlas.models.link_search import (
    profile_key,
    shortlists,
    filter_candidate_profiles,
)
from fundatlas.operators.cleaning import nan_to_null
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.ordering import with_running_total
from fundatlas.operators.recodes import PLACE_KEYS
from fundatlas.operators.skew import lookup, repartition_if_small
from fundatlas.sources.sinks import run_concurrently
from fundatlas.workspace import materialize

# Rows scanned on either side by the exact-match fast path. Any match it misses falls back to the full search.
NEIGHBOURS = 6

# Initial shortlist size. Rebuilt shortlists cover fewer profiles and are proportionally longer.
SHORTLIST = 16
_MAX_SHORTLIST_SIZE = 128

_SOURCE_COLUMNS = dict(zip(NAME_FIELDS, ("im", "province", "_district", "sector")))


def _with_profile(
    df: DataFrame, recodes: DataFrame, years: Sequence[str], year: Column, day: Column
) -> DataFrame:
    recoded = lookup(nan_to_null(df), recodes, PLACE_KEYS).withColumn(
        "_district", coalesce("_district", "district")
    )
    amounts = array(*(expr(f"rint(coalesce({quoted(name)}, 0))") for name in years))
    profile = struct(
        *(
            normalize_name(source).alias(field)
            for field, source in _SOURCE_COLUMNS.items()
        ),
        year.alias("start_year"),
        day.alias("start_date"),
        amounts.alias("amounts"),
    )
    profiled = recoded.withColumn("_profile", profile).drop("_district")
    return profiled.withColumn(
        "_id",
        xxhash64("_profile", *(isnull(f"_profile.{field}") for field in NAME_FIELDS)),
    )


def _aggregate_profiles(df: DataFrame) -> DataFrame:
    """Aggregate to one row per profile, with its first row ID, row count and the fields used for exact matching."""
    columns = {
        "key": profile_key(
            *NAME_FIELDS, *(f"{field} IS NULL" for field in NAME_FIELDS), "amounts"
        ),
        "start_year": col("_profile.start_year"),
        "start_date": col("_profile.start_date"),
        "amounts": when(col("is_old"), max_amount_similarity(1.0)),
        "ceiling": when(col("is_old"), ceiling(1.0)),
    }
    grouped = df.withColumns(columns).groupBy("is_old", "_id", *columns)
    profiles = grouped.agg(F.min("row_id").alias("row_id"), count("*").alias("n_rows"))
    return materialize(profiles.withColumn("room", col("n_rows")), "row-profiles")


def _propose_exact_matches(profiles: DataFrame) -> DataFrame:
    """Pair legacy profiles with an exact current match, which has the maximum score, and keep their block ``key``.

    A block has at most one profile per sheet and start, so a window function is sufficient.
    """
    blocks = profiles.join(profiles.filter("is_old").select("key"), "key", "semi")
    blocks = blocks.withColumn("began", struct("start_year", "start_date"))
    candidate = expr(
        "if(is_old, NULL, struct(_id AS new_id, began AS new, row_id, n_rows, room))"
    )
    by_start = (
        Window.partitionBy("key")
        .orderBy("began", "is_old")
        .rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    )
    old_profiles = blocks.withColumn(
        "nearby", collect_list(candidate).over(by_start)
    ).filter("is_old")
    pairs = old_profiles.selectExpr(
        "key",
        "_id AS old_id",
        "began AS old",
        "n_rows AS n_linked",
        "amounts",
        "ceiling",
        "inline(nearby)",
    )
    return (
        with_score(pairs, dict.fromkeys(NAME_FIELDS, lit(1.0)))
        .filter("score >= ceiling")
        .withColumn(
            "choice",
            row_number().over(Window.partitionBy("key", "old_id").orderBy("row_id")),
        )
        .filter("choice = 1")
        .drop("choice")
    )


def _split_old_and_new(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    return profiles.filter("is_old"), profiles.filter("NOT is_old")


def _accept_proposals(proposals: DataFrame, block: Sequence[str] = ()) -> DataFrame:
    """Flag each current profile's highest-scoring proposals as ``linked`` until its capacity (``room``) is used up.

    No shuffle is needed if each profile belongs to a single ``block`` and the proposals are partitioned by it.
    """
    by_score = Window.partitionBy(*block, "new_id").orderBy(desc("score"), "old_id")
    used_capacity = F.sum("n_linked").over(by_score) - col("n_linked")
    return materialize(
        proposals.withColumn("linked", used_capacity < col("room")).drop(*block),
        "row-links",
    )


def _get_open_profiles(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Return the unlinked legacy profiles and the current profiles with remaining capacity."""
    endpoints = links.selectExpr(
        "stack(2, true, old_id, false, new_id) AS (is_old, _id)", "n_linked"
    )
    used_capacity = endpoints.groupBy("is_old", "_id").agg(
        F.sum("n_linked").alias("used")
    )
    remaining = profiles.join(used_capacity, ["is_old", "_id"], "left").withColumn(
        "room", expr("room - nvl(used, 0)")
    )
    return remaining.filter("room > 0").drop("used")


def _prune_shortlists(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Drop the shortlists of linked profiles, and any candidate without capacity unless it is flagged ``is_last``."""
    used_capacity = links.groupBy("new_id").agg(F.sum("n_linked").alias("used"))
    pending = candidates.join(links.select("old_id"), "old_id", "anti").join(
        used_capacity, "new_id", "left"
    )
    return (
        pending.withColumn("room", expr("room - nvl(used, 0)"))
        .filter("room > 0 OR is_last")
        .drop("used")
    )


def _with_proposals(candidates: DataFrame) -> DataFrame:
    """Flag the top remaining candidate in each shortlist as ``is_asked`` and materialize the result."""
    top_rank = F.min("choice").over(Window.partitionBy("old_id"))
    return materialize(
        candidates.withColumn("is_asked", col("choice") == top_rank), "shortlists"
    )


def _link_changed_profiles(profiles: DataFrame) -> list[DataFrame]:
    """Return the links from each round, in which unlinked legacy profiles propose to their best available candidate."""
    old, new = _split_old_and_new(profiles)
    links, budget = [], SHORTLIST * old.count()
    if not budget:
        return links
    candidates = shortlists(old, new, SHORTLIST)
    while True:
        candidates = _with_proposals(candidates)
        n_candidates, n_full, n_exhausted = candidates.selectExpr(
            "count(*)", "count_if(is_last)", "count_if(is_asked AND room <= 0)"
        ).first()
        if not n_candidates:
            return links
        if n_exhausted:
            # Rebuild all potentially truncated shortlists together, which avoids a search in most later rounds.
            rebuild_ids = candidates.filter("is_last").selectExpr("old_id AS _id")
            proposers = materialize(
                old.join(rebuild_ids, "_id", "semi"), "row-profiles"
            )
            available = _get_open_profiles(
                filter_candidate_profiles(new, proposers),
                reduce(DataFrame.unionByName, links),
            )
            rebuilt = shortlists(
                proposers,
                materialize(available, "row-profiles"),
                min(budget // n_full, _MAX_SHORTLIST_SIZE),
            )
            candidates = (
                candidates.join(rebuild_ids, expr("old_id = _id"), "anti")
                .drop("is_asked")
                .unionByName(rebuilt)
            )
        else:
            links.append(
                _accept_proposals(candidates.filter("is_asked")).filter("linked")
            )
            candidates = _prune_shortlists(candidates, links[-1])


def _link_profiles(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return each linked legacy profile (``_id``) with its match's ``new_id``, first row ID, row count and score."""
    rows = old_rows.selectExpr(
        "true AS is_old", "_id", "_profile", "_number AS row_id"
    ).union(new_rows.selectExpr("false", "_id", "_profile", "row_id"))
    profiles = _aggregate_profiles(rows)
    exact_links = _accept_proposals(_propose_exact_matches(profiles), ["key"]).filter(
        "linked"
    )

    join_keys = ["is_old", "_id", "row_id"]
    changed = _get_open_profiles(
        profiles.select(*join_keys, "n_rows", "room"), exact_links
    )
    total_amount = (
        "aggregate(_profile.amounts, 0D, (total, amount) -> total + amount) AS money"
    )
    changed = materialize(
        join_on_keys(changed, rows, join_keys, "inner").selectExpr("*", total_amount),
        "row-profiles",
    )
    all_links = [exact_links, *_link_changed_profiles(changed)]
    columns = ("old_id AS _id", "new_id", "row_id", "n_rows AS n_successors", "score")
    return reduce(DataFrame.union, (links.selectExpr(*columns) for links in all_links))


def _pair_rows_by_position(linked: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Where several current rows match equally, pair the nth legacy row with the nth current row in sheet order."""
    tied_old = linked.filter("n_successors > 1").selectExpr(
        "new_id AS _id", "true AS is_old", "_number"
    )
    tied_new = lookup(
        new_rows, tied_old.select("_id").distinct(), "_id", "semi"
    ).selectExpr("_id", "false", "row_id")
    ranked = with_running_total(
        tied_old.union(tied_new).withColumn("one", lit(1)),
        ["_id", "is_old"],
        "_number",
        "one",
    )
    pairs = ranked.groupBy("_id", "running_total").agg(
        expr("min(_number) FILTER (WHERE is_old) AS _number"),
        expr("min(_number) FILTER (WHERE NOT is_old) AS _nth"),
    )
    paired = linked.join(pairs.select("_number", "_nth"), "_number", "left")
    return paired.withColumn("row_id", coalesce("_nth", "row_id")).drop("_nth")


def link_rows(legacy: DataFrame, current: DataFrame, recodes: DataFrame) -> DataFrame:
    """Return every legacy row with the ``row_id`` of its successor, if any, and the link ``score``.

    ``recodes`` has one ``final_district`` per place and is applied to both sheets. ``n_successors`` counts
    the current rows that match equally well. Only excess duplicates of a legacy row share a successor.
    """
    years = common_year_columns(current, legacy)
    recodes = recodes.select(*PLACE_KEYS, col("final_district").alias("_district"))
    start = parse_start_date(col("startdate"))
    numbered = repartition_if_small(
        legacy.withColumn("_number", monotonically_increasing_id())
    )
    old_rows = _with_profile(
        numbered, recodes, years, start["start_year"], start["start_date"]
    )
    projected = repartition_if_small(
        current.select(
            "row_id", "im", *PLACE_KEYS, "sector", "startdate", *map(quoted, years)
        )
    )
    new_rows = _with_profile(
        projected, recodes, years, F.year("startdate"), col("startdate").cast("date")
    )
    sheets = {
        "old-rows": old_rows,
        "new-rows": new_rows.select("row_id", "_id", "_profile"),
    }
    writes = {label: partial(materialize, df, label) for label, df in sheets.items()}
    old_rows, new_rows = run_concurrently(legacy.sparkSession, writes).values()

    linked = lookup(
        old_rows.drop("_profile"), _link_profiles(old_rows, new_rows), "_id"
    )
    return _pair_rows_by_position(materialize(linked, "linked-rows"), new_rows).drop(
        "_id", "_number", "new_id"
    )
