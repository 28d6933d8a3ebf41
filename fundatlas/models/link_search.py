"""Candidate generation: find each legacy profile's best current matches without a full cross join.

A pair is eligible for a link in three cases: same mechanism and a similar place; same mechanism, sector and amounts
in any place; or a similar mechanism name with equal place, sector and amounts. Each case has its own blocking
strategy, which prunes only pairs that cannot be among the top candidates.
"""

import string
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    expr,
    row_number,
    signum,
    struct,
    transform,
    xxhash64,
)

from fundatlas.functions.text import sort_characters
from fundatlas.models import link_scores
from fundatlas.models.link_scores import (
    CHANGED_AMOUNT_SCORE,
    FIELD_WEIGHTS,
    MAX_EDIT_DISTANCE,
    MIN_SCORE,
    NAME_FIELDS,
    name_similarity,
)
from fundatlas.operators.recodes import PLACE_KEYS
from fundatlas.operators.skew import lookup, with_match_flag
from fundatlas.session import get_static_partition_count
from fundatlas.sources.sinks import run_concurrently
from fundatlas.workspace import materialize

# A block (one mechanism and place) with more current profiles than this is searched in tiles.
CROWDED = 32
# Approximate maximum number of legacy and current profiles per tile.
TILE_OLDER = 4_096
TILE_CURRENT = 65_536

_LETTERS = tuple(string.ascii_uppercase)
_CHARACTER_TOKENS = (*_LETTERS, *string.digits, *(letter * 2 for letter in _LETTERS))


def profile_key(*fields: str) -> Column:
    """Hash the given profile fields with their names, so that different field sets produce different keys."""
    return expr(
        f"xxhash64(hash('{' '.join(fields)}'), _profile.{', _profile.'.join(fields)})"
    )


def _spelling_key(fields: Sequence[str]) -> Column:
    names = ("mechanism", *fields)
    return profile_key(*names, *(f"{field} IS NULL" for field in names))


def _content_key() -> Column:
    return profile_key(*PLACE_KEYS, "sector", "amounts")


def _marks(text: str, tokens: Sequence[str]) -> Column:
    """Build a bitmask of the tokens present in ``text``. One edit sets at most one bit and clears at most one."""
    bits = (
        f"if(contains({text}, '{token}'), {1 << bit}L, 0L)"
        for bit, token in enumerate(tokens)
    )
    return expr(" | ".join(bits))


def _passes_name_prefilter(field: str) -> Column:
    """Cheaply compare the ``_marks`` bitmasks of two names. Every pair with a similarity above 0 passes."""
    old = f"old_{field}_marks"
    new = f"new_{field}_marks"
    return expr(
        f"greatest(bit_count({old} & ~{new}), bit_count({new} & ~{old})) <= {MAX_EDIT_DISTANCE} OR {old} = 0 OR {new} = 0"
    )


def _join_on_key(old: DataFrame, new: DataFrame) -> DataFrame:
    # Fix the partition count: Spark coalesces partitions by input size, which understates the cost of pairing.
    return lookup(
        new.repartition(get_static_partition_count(new.sparkSession)),
        old,
        "key",
        "inner",
    )


def _filter_by_matching_key(new: DataFrame, old: DataFrame) -> DataFrame:
    return new.join(old.select("key").distinct(), "key", "semi")


def _find_similar_spellings(
    old: DataFrame, new: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Pair the distinct ``old`` and ``new`` spellings within a mechanism where every field has nonzero similarity."""

    def get_spellings(profiles: DataFrame, side: str) -> DataFrame:
        spelling = struct(*(f"_profile.{field}" for field in fields)).alias(side)
        distinct = profiles.select(
            "key", _spelling_key(fields).alias(f"{side}_spelling"), spelling
        ).distinct()
        return distinct.withColumns(
            {
                f"{side}_{field}_marks": _marks(f"{side}.{field}", _LETTERS)
                for field in fields
            }
        )

    old, new = (side.withColumn("key", profile_key("mechanism")) for side in (old, new))
    conditions = [
        *map(_passes_name_prefilter, fields),
        *(name_similarity(field) > 0 for field in fields),
    ]
    pairs = _join_on_key(
        get_spellings(old, "old"),
        get_spellings(_filter_by_matching_key(new, old), "new"),
    )
    return pairs.filter(reduce(lambda acc, condition: acc & condition, conditions))


def _select_top_candidates(pairs: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("old_id").orderBy(*link_scores.candidate_sort_order())
    )
    return pairs.withColumn("choice", rank).filter(col("choice") <= count)


def _match_in_large_blocks(old: DataFrame, new: DataFrame, count: int) -> DataFrame:
    """Find the top pairs tile by tile in blocks that share a place ``key`` and have sizes ``n_old`` and ``n_new``."""
    sector_match = struct("new.sector", name_similarity("sector").alias("agreement"))
    sector_variants = _find_similar_spellings(old, new, ["sector"]).filter(
        "old.sector <> new.sector"
    )
    similar_sectors = sector_variants.groupBy("old_spelling").agg(
        collect_list(sector_match).alias("alike")
    )
    old = lookup(
        old.withColumn("old_spelling", _spelling_key(["sector"])),
        similar_sectors,
        "old_spelling",
    )

    def group_by_tile(
        profiles: DataFrame, input_side: str, *columns: Column | str
    ) -> DataFrame:
        for side, size in (("old", TILE_OLDER), ("new", TILE_CURRENT)):
            n_slices = f"ceil(n_{side} / {size})"
            slices = (
                f"pmod(_id, {n_slices})"
                if side == input_side
                else f"explode(sequence(0L, {n_slices} - 1))"
            )
            profiles = profiles.withColumn(f"{side}_slice", expr(slices))
        tile_keys = ["key", "old_slice", "new_slice"]
        start = [
            expr("double(_profile.start_year) AS year"),
            expr("double(unix_date(_profile.start_date)) AS day"),
        ]
        projected = profiles.select(
            *tile_keys,
            "_id",
            "_profile.sector",
            "_profile.amounts",
            "money",
            *start,
            *columns,
        )
        return projected.repartition(
            get_static_partition_count(profiles.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    old_tiles = group_by_tile(
        old,
        "old",
        "base",
        "alike",
        link_scores.ceiling(CHANGED_AMOUNT_SCORE).alias("ceiling"),
    )
    match_tile = partial(link_scores.best_in_tile, count=count)
    candidates = old_tiles.cogroup(group_by_tile(new, "new")).applyInArrow(
        lambda old_tile, new_tile: match_tile(old_tile, new_tile),
        "old_id long, new_id long, score double, ceiling double, shares boolean, gap long",
    )
    return _select_top_candidates(candidates, count).select("old_id", "new_id")


def _find_similar_places(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return pairs of similar place spellings with their ``base`` score and the current place's blocking ``key``.

    A null legacy name is equally similar to all names, so current places that differ only in that field share a key.
    """
    base = FIELD_WEIGHTS["mechanism"] + sum(
        name_similarity(field) * FIELD_WEIGHTS[field] for field in PLACE_KEYS
    )
    names = (
        f"nvl2(new.{field}, nvl2(old.{field}, new.{field}, '*'), '')"
        for field in PLACE_KEYS
    )
    key = expr(f"xxhash64(key, {', '.join(names)}) AS key")
    places = _find_similar_spellings(old, new, PLACE_KEYS).select(
        "old_spelling", "new_spelling", key, base.alias("base")
    )
    return materialize(places, "places")


def _match_by_place(old: DataFrame, new: DataFrame, count: int) -> DataFrame:
    """Find pairs with the same mechanism and compatible place names, keeping only the top pairs from large blocks."""
    places = _find_similar_places(old, new)
    old_keys = old.select(
        col("_id").alias("old_id"), _spelling_key(PLACE_KEYS).alias("old_spelling")
    )
    old_keys = old_keys.join(places.drop("new_spelling").distinct(), "old_spelling")
    old_keys = materialize(old_keys.drop("old_spelling"), "link-keys")
    new, keys = (
        new.withColumn("new_spelling", _spelling_key(PLACE_KEYS)),
        places.select("new_spelling", "key").distinct(),
    )
    new_keys = materialize(
        new.join(keys, "new_spelling").selectExpr("key", "_id AS new_id"), "link-keys"
    )

    large_blocks = (
        new_keys.groupBy("key")
        .agg(F.count("*").alias("n_new"))
        .filter(col("n_new") > CROWDED)
    )
    large_blocks = (
        old_keys.join(large_blocks, "key")
        .groupBy("key", "n_new")
        .agg(F.count("*").alias("n_old"))
    )
    large_blocks = materialize(large_blocks, "crowded-places")
    pairs = old_keys.join(new_keys.join(large_blocks, "key", "anti"), "key").select(
        "old_id", "new_id"
    )
    if large_blocks.isEmpty():
        return pairs
    old = (
        old_keys.join(large_blocks, "key")
        .withColumnRenamed("old_id", "_id")
        .join(old, "_id")
    )
    new = lookup(new, keys.join(large_blocks, "key"), "new_spelling", "inner")
    old, new = (materialize(side, "crowded-profiles") for side in (old, new))
    return pairs.union(_match_in_large_blocks(old, new, count))


def _match_by_amounts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find pairs with the same mechanism and sector whose amounts all match within rounding, regardless of place."""

    def with_blocking_keys(
        profiles: DataFrame, side: str, offsets: Sequence[int]
    ) -> DataFrame:
        # Bucket the first and last amounts widely enough that rounding can only move them to an adjacent bucket.
        keys = ", ".join(
            f"xxhash64(block, rint((funded[0] + {x}) / 8), rint((element_at(funded, -1) + {y}) / 8))"
            for x in offsets
            for y in offsets
        )
        block = xxhash64(
            _spelling_key(["sector"]),
            transform("_profile.amounts", lambda amount: signum(amount)),
        )
        funded = profiles.withColumns(
            {"block": block, "funded": array_remove("_profile.amounts", 0.0)}
        )
        return funded.filter("size(funded) > 0").selectExpr(
            f"explode(array_distinct(array({keys}))) AS key",
            f"_id AS {side}_id",
            f"_profile.amounts AS {side}",
        )

    old = with_blocking_keys(old, "old", (-1, 1))
    pairs = _join_on_key(
        old, _filter_by_matching_key(with_blocking_keys(new, "new", (0,)), old)
    )
    return pairs.filter(
        "array_max(zip_with(old, new, (x, y) -> abs(x - y))) <= 1"
    ).select("old_id", "new_id")


def _match_by_similar_mechanism(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find pairs with equal place, sector and amounts whose mechanism names differ but have nonzero similarity."""

    def select_mechanisms(profiles: DataFrame, side: str) -> DataFrame:
        name = struct("_profile.mechanism").alias(side)
        return profiles.select(
            _content_key().alias("key"), col("_id").alias(f"{side}_id"), name
        )

    def with_bitmask(names: DataFrame, side: str) -> DataFrame:
        with_letters = names.withColumn("letters", sort_characters(f"{side}.mechanism"))
        return with_letters.withColumn(
            f"{side}_mechanism_marks", _marks("letters", _CHARACTER_TOKENS)
        ).drop("letters")

    old = select_mechanisms(old, "old")
    new = select_mechanisms(new, "new")
    pairs = _join_on_key(
        with_bitmask(old, "old"), with_bitmask(_filter_by_matching_key(new, old), "new")
    )
    is_candidate = _passes_name_prefilter("mechanism") & expr(
        "NOT old.mechanism <=> new.mechanism"
    )
    return pairs.filter(is_candidate & (name_similarity("mechanism") > 0)).select(
        "old_id", "new_id"
    )


def filter_candidate_profiles(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keep the current profiles that share a mechanism or content key with any of the given legacy profiles."""
    for flag, key in (
        ("_by_mechanism", profile_key("mechanism")),
        ("_by_content", _content_key()),
    ):
        new = with_match_flag(
            new.withColumn("key", key), old.select(key.alias("key")), "key", flag
        )
    return new.filter("_by_mechanism OR _by_content").drop(
        "key", "_by_mechanism", "_by_content"
    )


def shortlists(old: DataFrame, new: DataFrame, count: int) -> DataFrame:
    """Return each legacy profile's top ``count`` eligible candidates, with their rank in ``choice``.

    ``is_last`` flags the final entry of a full shortlist, beyond which more eligible candidates may exist.
    """
    searches = {
        "placed-pairs": partial(_match_by_place, count=count),
        "moved-pairs": _match_by_amounts,
        "respelt-pairs": _match_by_similar_mechanism,
    }

    def run_search(label: str) -> DataFrame:
        return materialize(searches[label](old, new), label)

    results = run_concurrently(
        old.sparkSession, {label: partial(run_search, label) for label in searches}
    )
    legacy = old.withColumn(
        "ceiling", link_scores.ceiling(CHANGED_AMOUNT_SCORE)
    ).selectExpr(
        "_id AS old_id",
        "_profile AS old",
        "n_rows AS n_linked",
        "ceiling",
        "money AS old_money",
    )
    current = new.selectExpr(
        "_id AS new_id", "_profile AS new", "row_id", "n_rows", "room", "money"
    )
    pairs = (
        reduce(DataFrame.union, results.values())
        .distinct()
        .join(current, "new_id")
        .repartition(get_static_partition_count(old.sparkSession), "old_id")
        .join(legacy, "old_id")
        .withColumn("gap", expr("floor(log2(1 + abs(money - old_money)))"))
    )
    shares_amount = expr(
        "array_max(zip_with(old.amounts, new.amounts, (x, y) -> x * y > 0 AND abs(x - y) <= 1))"
    )
    similarities = {field: name_similarity(field) for field in NAME_FIELDS} | {
        "amounts": link_scores.amount_similarity()
    }
    top_pairs = _select_top_candidates(
        link_scores.with_score(pairs.withColumn("shares", shares_amount), similarities),
        count,
    )
    return top_pairs.filter(col("score") >= MIN_SCORE).selectExpr(
        "old_id",
        "new_id",
        "score",
        "n_linked",
        "row_id",
        "n_rows",
        "room",
        "choice",
        f"choice = {count} AS is_last",
    )
