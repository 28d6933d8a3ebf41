"""Exact name similarity search that avoids a cross join."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    upper,
    when,
    xxhash64,
)

from fundatlas.operators.graph import connected_components
from fundatlas.operators.skew import lookup, with_group_aggregates
from fundatlas.session import get_static_partition_count
from fundatlas.workspace import materialize

_DELETE_CHAR_SQL = (
    "CASE WHEN place = 0 THEN text ELSE overlay(text PLACING '' FROM place FOR 1) END"
)


def _node_id() -> Column:
    """Build a node ID from scope and text. The scope is self-delimiting JSON, so no separator is needed."""
    return concat("scope", "text")


def _repartition_names(names: DataFrame) -> DataFrame:
    """Repartition names to a fixed count, since Spark's size-based partitioning underestimates their CPU cost."""
    return names.repartition(
        get_static_partition_count(names.sparkSession), *names.columns
    )


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges connecting distinct ``(scope, text)`` rows in the same scope within Levenshtein distance 1.

    Each text is indexed by itself and by each of its single-character deletions. Two texts are one edit
    apart if and only if deleting the same position gives the same entry, or one is a deletion of the other.
    Each text links to one representative per entry rather than to every match. Texts sharing an entry
    differ by one character, so bucket size is bounded by the alphabet and text length, not the table size.
    """
    # Most entries have a single text. Compare hashes first to avoid shuffling those entries as strings.
    entry_hashes_sql = f"transform(sequence(0, length(text)), place -> xxhash64(scope, {_DELETE_CHAR_SQL}))"
    hashed_texts = texts.withColumn("text_hash", xxhash64("scope", "text"))
    candidates = (
        hashed_texts.selectExpr(
            "text_hash", f"explode(array_distinct({entry_hashes_sql})) AS entry_hash"
        )
        .withColumn("n_texts", F.count("*").over(Window.partitionBy("entry_hash")))
        .filter("n_texts > 1")
        .groupBy("text_hash")
        .agg(collect_set("entry_hash").alias("shared"))
    )
    entries = (
        hashed_texts.join(candidates, "text_hash")
        .selectExpr(
            "scope",
            "text",
            "shared",
            f"posexplode({entry_hashes_sql}) AS (place, entry_hash)",
        )
        .filter("array_contains(shared, entry_hash)")
        .select(
            _node_id().alias("node"),
            "entry_hash",
            "scope",
            expr(_DELETE_CHAR_SQL).alias("entry"),
            "place",
        )
    )
    entry_keys = ["entry_hash", "scope", "entry"]
    unedited_node = when(col("place") == 0, col("node"))
    return (
        entries.withColumn(
            "shorter", F.min(unedited_node).over(Window.partitionBy(*entry_keys))
        )
        .withColumn(
            "sibling", F.min("node").over(Window.partitionBy(*entry_keys, "place"))
        )
        .select("node", coalesce("shorter", "sibling").alias("partner"))
        .filter("node <> partner")
    )


def cluster_spellings(
    spellings: DataFrame, name_col: str, scope: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Cluster the spellings in ``name_col`` that are transitively connected by single edits, ignoring case.

    ``spellings`` must have one row per ``scope`` and spelling, with its count in ``n_rows``. Adds the
    per-cluster ``n_spellings``, ``usual_spelling`` (most frequent, lowest value on ties) and ``aggregates``.
    """
    scope_text = to_json(array(*scope)) if scope else lit("")
    spellings = materialize(
        spellings.withColumns({"scope": scope_text, "text": upper(name_col)}),
        "spellings",
    )
    components = connected_components(
        build_single_edit_edges(
            _repartition_names(spellings.select("scope", "text")).distinct()
        )
    )
    clustered = spellings.withColumn("node", _node_id()).join(
        components, "node", "left"
    )
    clustered = clustered.withColumn("component", coalesce("component", "node")).drop(
        "node", "scope", "text"
    )
    with_cluster_stats = with_group_aggregates(
        clustered,
        ["component"],
        usual_spelling=F.min(
            struct((-col("n_rows")).alias("rarity"), col(name_col).alias("spelling"))
        ),
        n_spellings=F.count("*"),
        **aggregates,
    )
    return with_cluster_stats.withColumn(
        "usual_spelling", col("usual_spelling.spelling")
    ).drop("component")


def find_top_candidates(
    queries: DataFrame,
    names: DataFrame,
    cost: Column,
    least_cost: Callable[[Column], Column],
    count: int,
    tie_breakers: Sequence[Column | str],
) -> DataFrame:
    """Return the ``count`` lowest-cost names for each distinct query.

    ``queries`` needs a ``_province`` column; ``names`` needs ``provinces`` and ``length``. The result has
    the columns of both, plus ``cost`` and the rank in ``place``.

    Names in the query's province set an upper bound on the cost. Other names are scored only if the
    lower bound that ``least_cost`` gives for their length does not exceed it, so the result is exact
    even when the best match is poor.
    """
    names = materialize(names, "names")
    lengths = lit(
        sorted(length for (length,) in names.select("length").distinct().collect())
    ).cast("array<int>")
    same_province = lookup(
        queries,
        names.withColumn("_province", explode("provinces")),
        "_province",
        nulls_match=False,
    )
    costs = sort_array(
        collect_list(when(col("length").isNotNull(), cost.cast("double")))
    )
    bounds = same_province.groupBy(*queries.columns).agg(
        coalesce(get(costs, count - 1), lit(math.inf)).alias("_limit")
    )

    candidate_lengths = F.filter(
        lengths, lambda length: least_cost(length) <= col("_limit")
    )
    candidates = lookup(
        _repartition_names(bounds).withColumn("length", explode(candidate_lengths)),
        names,
        "length",
        "inner",
    )
    rank = row_number().over(
        Window.partitionBy(*queries.columns).orderBy("cost", *tie_breakers)
    )
    ranked = (
        candidates.withColumn("cost", cost)
        .filter("cost <= _limit")
        .withColumn("place", rank)
    )
    return ranked.filter(col("place") <= count).drop("_limit")
