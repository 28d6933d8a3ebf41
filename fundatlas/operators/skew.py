"""Skew-resistant group aggregations and joins.

Portfolios are heavily skewed: one umbrella mechanism, the capital district or a null name can account
for a third of a table. Every broadcast in this module has a hard size limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from fundatlas.functions.names import columns_except, quoted
from fundatlas.functions.values import FLOATING_TYPES, NESTED_TYPES
from fundatlas.operators.joins import JoinKeys, normalize_join_keys, join_on_keys
from fundatlas.session import get_static_partition_count
from fundatlas.workspace import materialize

# A key with more rows than this is hot. Only the largest MAX_HOT_KEYS are salted, which bounds their
# broadcast size; any other key accounts for less than 1/MAX_HOT_KEYS of the rows and stays unsalted.
HOT_KEY_ROWS = 512
MAX_HOT_KEYS = 10_000

_MAX_SALT_COLUMNS = 3
_SALTS_PER_PARTITION = 32

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_VALUE = 16
_SKIP_SIZE_CHECK_FACTOR = 32

# Up to this size, shuffling a table costs less than leaving cores idle.
MAX_REPARTITION_BYTES = 256 * 1024 * 1024


def _find_hot_keys(groups: DataFrame) -> DataFrame:
    """Return the largest groups whose ``_rows`` count exceeds the hot key threshold."""
    return (
        groups.filter(f"_rows > {HOT_KEY_ROWS}")
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )


def _salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a salt that varies within a key, even across duplicate rows, but is stable on task retries.

    The salt hashes the input partition ID and a few non-key columns. Floating-point columns are excluded
    because a sum recomputed after an executor loss can differ in its last digit.
    """
    unstable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, FLOATING_TYPES + NESTED_TYPES)
    ]
    hash_args = ", ".join(
        [
            "0",
            *map(
                quoted, columns_except(df, [*keys, *unstable_cols])[:_MAX_SALT_COLUMNS]
            ),
        ]
    )
    return expr(
        f"hash(spark_partition_id(), pmod(hash({hash_args}), {_SALTS_PER_PARTITION}))"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates, such as ``total=F.sum("amount")``, to every row.

    Equivalent to a window partitioned by ``keys``, with null treated as a regular key. A plain window
    would send a hot group to a single task. Instead, hot groups are pre-aggregated with map-side
    combining and their rows are salted; only the remaining groups use the window result.
    """
    key_columns = [quoted(key) for key in keys]
    aggregate_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    groups = df.groupBy(*key_columns).agg(
        count("*").alias("_rows"), aggregate_struct.alias("_hot")
    )
    is_hot = expr("_rows IS NOT NULL")
    # A leading hash column also saves the window sort from comparing long, similar names.
    salted_hash = xxhash64(*key_columns, when(is_hot, _salt(df, keys)))
    window = Window.partitionBy("_slice", *key_columns)
    aggregate_exprs = {
        name: when(is_hot, expr(f"_hot.{quoted(name)}")).otherwise(
            aggregate.over(window)
        )
        for name, aggregate in aggregates.items()
    }
    return (
        join_on_keys(df, broadcast(_find_hot_keys(groups)), keys)
        .withColumn("_slice", salted_hash)
        .withColumns(aggregate_exprs)
        .drop("_rows", "_hot", "_slice")
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is small and has few files. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _estimate_size_bytes(df) <= MAX_REPARTITION_BYTES
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores)
    return df


def _is_auto_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only projects, filters or repartitions a scan, making it cheap to recompute."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter", "Repartition"):
        node = node.children().head()
    return node.children().isEmpty()


def _materialize_unless_scan(df: DataFrame) -> DataFrame:
    return df if _is_plain_scan(df) else materialize(df, "lookup")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast limit.

    Runs a Spark job to measure it, unless ``df`` is a scan whose file size already far exceeds the limit.
    """
    if (
        _is_plain_scan(df)
        and _estimate_size_bytes(df) > _SKIP_SIZE_CHECK_FACTOR * MAX_BROADCAST_BYTES
    ):
        return False
    size_exprs = [f"bigint({_BYTES_PER_VALUE * (len(df.columns) + 1)})"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, NESTED_TYPES):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    (size_bytes,) = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the size limit. Use for joins without hot keys."""
    return df if _is_auto_broadcastable(df) or not fits_broadcast(df) else broadcast(df)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Join a large, skewed ``df`` to a lookup table of any size with ``join_on_keys`` (left, inner, semi or anti).

    If the lookup table fits the size limit, it is broadcast to avoid shuffling ``df``. Otherwise hot keys
    are salted. A stream cannot be scanned for hot keys, but its batches are bounded, so it is joined unsalted.
    Derived inputs that need measuring are materialized first to avoid recomputing them.
    """
    if how in ("right", "full"):
        raise ValueError(
            f"A lookup keeps no unmatched rows of the table, so it cannot be a {how} join"
        )
    if not _is_auto_broadcastable(lookup_df):
        lookup_df = _materialize_unless_scan(lookup_df)
        if fits_broadcast(lookup_df):
            lookup_df = broadcast(lookup_df)
        elif not df.isStreaming:
            return _salted_join(
                _materialize_unless_scan(df),
                lookup_df,
                normalize_join_keys(on),
                how,
                nulls_match,
            )
    return join_on_keys(df, lookup_df, on, how, nulls_match=nulls_match)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: dict[str, str], how: str, nulls_match: bool
) -> DataFrame:
    """Join by salting the hot keys in ``df`` and replicating their lookup rows once per salt bucket."""
    left_keys = [quoted(key) for key in on]
    max_buckets = 4 * get_static_partition_count(df.sparkSession)
    counts = df.groupBy(*left_keys).agg(count("*").alias("_rows"))
    hot_keys = broadcast(materialize(_find_hot_keys(counts), "hot-keys"))
    n_buckets = least(ceil(coalesce("_rows", lit(1)) / HOT_KEY_ROWS), lit(max_buckets))

    salted = join_on_keys(df, hot_keys, list(on)).withColumn(
        "_slice", pmod(_salt(df, list(on)), n_buckets)
    )
    replicated = join_on_keys(
        lookup_df, hot_keys, {right_key: left_key for left_key, right_key in on.items()}
    )
    replicated = replicated.withColumn(
        "_slice", explode(sequence(lit(0), n_buckets - 1))
    )
    salted_keys = {**on, "_slice": "_slice"}
    joined = join_on_keys(
        salted.drop("_rows"),
        replicated.drop("_rows"),
        salted_keys,
        how,
        nulls_match=nulls_match,
    )
    return joined.drop("_slice")


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Flag whether each row's join key exists in ``lookup_df``, without duplicating rows. Null keys never match."""
    keys = (
        lookup_df.select(*map(quoted, normalize_join_keys(on).values()))
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup(df, keys, on, nulls_match=False).withColumn(
        flag_col, col(flag_col).isNotNull()
    )
