"""Similarity scoring and candidate ranking for pairs of legacy and current profiles.

``with_score`` computes the link score. ``best_in_tile`` applies the same rules to NumPy arrays to select the top
candidates in a large block without materializing every pair as a row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    get,
    least,
    length,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from fundatlas.functions.text import sort_characters
from fundatlas.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Weight of each field's similarity in the link score, and the minimum score required for a link.
FIELD_WEIGHTS = {
    "mechanism": 0.3,
    "amounts": 0.25,
    "district": 0.2,
    "province": 0.1,
    "start": 0.1,
    "sector": 0.05,
}
MIN_SCORE = 0.65

NAME_FIELDS = ("mechanism", "province", "district", "sector")

# Names beyond this edit distance, after allowing for reordered characters, are treated as different.
MAX_EDIT_DISTANCE = 3
# Amount similarity when neither row has any funding.
_BOTH_UNFUNDED_SCORE = 0.8
# Similarity of two amounts for the same year that have the same sign but differ by more than rounding.
CHANGED_AMOUNT_SCORE = 0.4

# A tile's legacy profiles are batched so that even a batch's full cross product fits in memory.
_PAIR_BATCH_SIZE = 1_048_576

ProfileArrays = dict[str, np.ndarray]


def name_similarity(field: str) -> Column:
    """Score two names: 1 if equal, 0.1 less per edit, 0.5 if only one is null, and 0 beyond the edit limit."""
    old = col(f"old.{field}")
    new = col(f"new.{field}")
    edit_distance = least(
        levenshtein(old, new),
        levenshtein(sort_characters(old), sort_characters(new)) + 1,
    )
    score_by_distance = F.array(
        *(lit(1 - distance / 10) for distance in range(MAX_EDIT_DISTANCE + 1))
    )
    return (
        when(old.eqNullSafe(new), 1.0)
        .when(old.isNull() | new.isNull(), 0.5)
        .when(F.abs(length(old) - length(new)) > MAX_EDIT_DISTANCE, 0.0)
        .otherwise(coalesce(get(score_by_distance, edit_distance), lit(0.0)))
    )


def amount_similarity() -> Column:
    """Average the similarity over funded years: 1 if equal, 0.4 if changed, 0 if one-sided or opposite in sign."""
    return expr(f"""coalesce(try_divide(
               aggregate(zip_with(old.amounts, new.amounts,
                                  (x, y) -> int(x * y > 0) * IF(abs(x - y) <= 1, 1D, {CHANGED_AMOUNT_SCORE}D)),
                         0D, (total, agreement) -> total + agreement),
               size(array_remove(zip_with(old.amounts, new.amounts, (x, y) -> x <> 0 OR y <> 0), false))
           ), {_BOTH_UNFUNDED_SCORE}D)""")


def with_score(pairs: DataFrame, agreements: dict[str, Column]) -> DataFrame:
    """Replace the ``old`` and ``new`` profiles with a weighted ``score``, which is 0 if identifying fields conflict."""
    start_similarity = "coalesce(double(old.start_date = new.start_date), double(old.start_year = new.start_year), 0.5)"
    has_conflict = (
        "mechanism = 0 OR least(province, district) = 0 AND least(amounts, sector) < 1"
    )
    weighted_sum = " + ".join(
        f"`{field}` * {weight}D" for field, weight in FIELD_WEIGHTS.items()
    )
    return (
        pairs.withColumns({**agreements, "start": expr(start_similarity)})
        .withColumn("score", expr(f"if({has_conflict}, 0D, round({weighted_sum}, 6))"))
        .drop("old", "new", *FIELD_WEIGHTS)
    )


def max_amount_similarity(if_funded: float) -> Column:
    """Return ``if_funded`` if ``_profile`` has a nonzero amount, otherwise the similarity of two unfunded profiles."""
    return expr(
        f"if(array_size(array_remove(_profile.amounts, 0D)) > 0, {if_funded}D, {_BOTH_UNFUNDED_SCORE}D)"
    )


def ceiling(amounts: float) -> Column:
    """Return a profile's maximum possible score, with amount similarity capped at ``amounts`` if it is funded."""
    start = expr(
        "if(_profile.start_year IS NULL AND _profile.start_date IS NULL, 0.5D, 1D)"
    )
    upper_bounds = dict.fromkeys(NAME_FIELDS, lit(1.0)) | {
        "amounts": max_amount_similarity(amounts),
        "start": start,
    }
    return F.round(
        sum(upper_bounds[field] * weight for field, weight in FIELD_WEIGHTS.items()), 6
    )


def candidate_sort_order() -> list[Column]:
    """Return the sort keys that rank a legacy profile's candidates, best first.

    At or above the ``ceiling`` for changed amounts, a pair that ``shares`` an amount wins a tie. Remaining ties are
    broken by the ``gap`` in total amount and then by a hash, so that profiles do not all propose to the same candidate.
    """
    is_strong_match = expr("shares AND score >= ceiling")
    return [
        desc("score"),
        is_strong_match.desc(),
        asc("gap"),
        xxhash64("old_id", "new_id").desc(),
    ]


def _hash_pairs(old_ids: np.ndarray, new_ids: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hashes that ``candidate_sort_order`` uses as its final tiebreaker."""
    primes = (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
    p1, p2, p3, p4, p5 = map(np.uint64, primes)
    state = np.full(len(old_ids), 42, np.uint64)
    for ids in (old_ids, new_ids):
        lane = ids.view(np.uint64) * p2
        state = (state + p5 + 8) ^ (lane << 31 | lane >> 33) * p1
        state = (state << 27 | state >> 37) * p1 + p4
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        state ^= state >> 32
    return state.view(np.int64)


def _profiles_to_arrays(profiles: pa.Table) -> ProfileArrays:
    """Convert one side of a tile to NumPy arrays. A missing start is NaN, and ``amounts`` has one row per year."""
    arrays = {
        name: profiles[name].to_numpy()
        for name in profiles.column_names
        if name not in ("amounts", "alike")
    }
    amounts = (
        profiles["amounts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(profiles), -1)
    )
    return arrays | {"amounts": np.ascontiguousarray(amounts.T)}


def _sector_similarities(
    older: pa.Table, sector_ids: dict[str | None, int]
) -> np.ndarray:
    """Build the similarity matrix of legacy profiles by sector ID, using the fuzzy matches in ``alike``."""
    similarities = np.zeros((len(older), len(sector_ids)))
    for row, old_sector, matches in zip(
        similarities, older["sector"].to_pylist(), older["alike"].to_pylist()
    ):
        row[:] = 0.5 * (old_sector is None)
        for sector, similarity in [
            (None, 0.5),
            (old_sector, 1.0),
            *(entry.values() for entry in matches or ()),
        ]:
            if sector in sector_ids:
                row[sector_ids[sector]] = similarity
    return similarities


def _score_pairs(
    old: ProfileArrays, new: ProfileArrays, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Score legacy profiles at ``i`` against current profiles at ``j``, and flag the pairs that share an amount."""
    count_dtype = np.min_scalar_type(len(old["amounts"]))
    n_equal, n_same_sign, n_funded = np.zeros(
        (3, *np.broadcast_shapes(i.shape, j.shape)), count_dtype
    )
    for old_amounts, new_amounts in zip(old["amounts"], new["amounts"]):
        x, y = old_amounts[i], new_amounts[j]
        same_sign = (x > 0) & (y > 0) | (x < 0) & (y < 0)
        n_funded += (x != 0) | (y != 0)
        n_same_sign += same_sign
        n_equal += same_sign & (y >= x - 1) & (y <= x + 1)
    amount_scores = (
        n_equal + (n_same_sign - n_equal) * CHANGED_AMOUNT_SCORE
    ) / np.maximum(n_funded, 1)
    np.putmask(amount_scores, n_funded == 0, _BOTH_UNFUNDED_SCORE)
    day_diff = old["day"][i] - new["day"][j]
    year_diff = old["year"][i] - new["year"][j]
    start_scores = (
        (day_diff == 0) | np.isnan(day_diff) & (year_diff == 0)
    ) + 0.5 * np.isnan(year_diff)
    similarities = {
        "amounts": amount_scores,
        "start": start_scores,
        "sector": old["sectors"][i, new["sector"][j]],
    }
    scores = sum(
        (
            similarity * FIELD_WEIGHTS[field]
            for field, similarity in similarities.items()
        ),
        old["base"][i],
    )
    return scores.round(6), n_equal > 0


def _group_profiles(new: ProfileArrays) -> tuple[ProfileArrays, np.ndarray]:
    """Group current profiles by sector, start year and amount signs; return the groups and each profile's group ID.

    A group never matches a profile on exact day or amount, so its score is a lower bound for all of its members.
    """
    signs = np.sign(new["amounts"]).astype(np.int64)
    group_ids = new["sector"]
    for codes in (np.unique(new["year"], return_inverse=True)[1], *(signs + 1)):
        _, first, group_ids = np.unique(
            group_ids * (codes.max() + 1) + codes,
            return_index=True,
            return_inverse=True,
        )
    groups = {
        "sector": new["sector"][first],
        "year": new["year"][first],
        "day": new["day"][first] + np.inf,
        "amounts": np.array([-np.inf, 0, np.inf])[signs[:, first] + 1],
        "size": np.bincount(group_ids),
    }
    return groups, group_ids


def _select_top_groups(
    old: ProfileArrays, groups: ProfileArrays, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each legacy profile's top-``count`` score threshold and the profile and group indices that meet it."""
    rows = np.arange(len(old["_id"]))
    scores, _ = _score_pairs(old, groups, rows[:, None], np.arange(len(groups["size"])))
    top_groups = np.argsort(-scores)[:, :count]
    reaches_count = groups["size"][top_groups].cumsum(axis=1) >= count
    thresholds = scores[rows[:, None], top_groups].max(
        axis=1, where=reaches_count, initial=MIN_SCORE
    )
    return thresholds, *np.nonzero(scores >= thresholds[:, None])


def _index(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    positions = np.argsort(values)
    return values[positions], positions


def _find_pairs_within_margin(
    index: tuple[np.ndarray, np.ndarray],
    rows: np.ndarray,
    targets: np.ndarray,
    margin: int = 0,
) -> np.ndarray:
    """Pair each legacy row with the indexed current rows within ``margin`` of its target, as flat pair indices."""
    values, positions = index
    starts = np.searchsorted(values, targets - margin)
    sizes = np.searchsorted(values, targets + margin, "right") - starts
    matches = positions[
        np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)
    ]
    return np.repeat(rows, sizes) * len(values) + matches


def best_in_tile(older: pa.Table, current: pa.Table, count: int) -> pa.Table:
    """Return each legacy profile's top ``count`` eligible pairs within one place, ranked by ``candidate_sort_order``.

    ``base`` is the score contributed by mechanism and place. A current profile can outscore its group only through
    an equal day or amount, so the candidates are those matches plus the members of the top groups.
    """
    types = {
        "old_id": "int64",
        "new_id": "int64",
        "score": "double",
        "ceiling": "double",
        "shares": "bool",
    }
    schema = pa.schema([*types.items(), ("gap", "int64")])
    results = [schema.empty_table()]
    if not len(older) or not len(current):
        return results[0]
    all_old = _profiles_to_arrays(older)
    new = _profiles_to_arrays(current)
    sector_ids = {}
    new["sector"] = np.array(
        [sector_ids.setdefault(sector, len(sector_ids)) for sector in new["sector"]]
    )
    groups, group_ids = _group_profiles(new)
    by_group, by_day, *by_amount = map(_index, (group_ids, new["day"], *new["amounts"]))
    batch_size = max(1, _PAIR_BATCH_SIZE // len(current))
    for offset in range(0, len(older), batch_size):
        old = {
            name: values[..., offset : offset + batch_size]
            for name, values in all_old.items()
        }
        old["sectors"] = _sector_similarities(
            older.slice(offset, batch_size), sector_ids
        )
        thresholds, *top_groups = _select_top_groups(old, groups, count)
        dated_rows = np.flatnonzero(~np.isnan(old["day"]))
        pairs = [
            _find_pairs_within_margin(by_group, *top_groups),
            _find_pairs_within_margin(by_day, dated_rows, old["day"][dated_rows]),
        ]
        pairs += (
            _find_pairs_within_margin(index, np.flatnonzero(x), x[x != 0], 1)
            for index, x in zip(by_amount, old["amounts"])
        )
        pairs = np.sort(np.concatenate(pairs))
        i, j = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(current))
        score, shares_amount = _score_pairs(old, new, i, j)
        meets_threshold = score >= thresholds[i]
        i, j, score, shares_amount = (
            array[meets_threshold] for array in (i, j, score, shares_amount)
        )

        old_id, new_id, bound = old["_id"][i], new["_id"][j], old["ceiling"][i]
        gap = (
            np.log(1 + np.abs(old["money"][i] - new["money"][j])) / np.log(2)
        ).astype(np.int16)
        order = np.lexsort(
            (
                ~_hash_pairs(old_id, new_id),
                gap,
                ~(shares_amount & (score >= bound)),
                -score,
                i,
            )
        )
        top_pairs = order[np.arange(len(i)) - np.searchsorted(i, i) < count]
        results.append(
            pa.table(
                [
                    array[top_pairs]
                    for array in (old_id, new_id, score, bound, shares_amount, gap)
                ],
                schema=schema,
            )
        )
    return pa.concat_tables(results).combine_chunks()
