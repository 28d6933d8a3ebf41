"""Mix sources to target weights by Poisson sampling, using only DataFrame operations.

A source's sampling rate is its target size divided by its actual size. Each of its documents is replicated
a Poisson-distributed number of times with that mean. Random values are derived from a hash of the
document, so sampling needs no coordination and is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from fundatlas.functions.names import column
from fundatlas.functions.values import evaluate_once
from fundatlas.llm.columns import pack_columns, unpack_columns
from fundatlas.operators.skew import lookup
from fundatlas.workspace import materialize

_MANTISSA_BITS = 53


def poisson_quantile(rate: Column, uniform: Column) -> Column:
    """Return the smallest count at which the CDF of Poisson(``rate``) exceeds ``uniform``.

    Probabilities are computed in log space to avoid underflow at large rates. The summation stops where
    the remaining tail mass is below double precision.
    """
    counts = sequence(lit(1), ceil(rate + 9 * sqrt(rate) + 12))
    initial = struct(
        lit(0).cast("long").alias("passed"),
        (-rate).alias("log_mass"),
        exp(-rate).alias("below"),
    )

    def invert_cdf(probability: Column) -> Column:
        def accumulate_cdf(acc: Column, count: Column) -> Column:
            log_mass = acc.log_mass + log(rate / count)
            return struct(
                when(acc.below <= probability, count)
                .otherwise(acc.passed)
                .alias("passed"),
                log_mass.alias("log_mass"),
                (acc.below + exp(log_mass)).alias("below"),
            )

        return aggregate(counts, initial, accumulate_cdf).passed

    return when(rate > 0, evaluate_once(uniform, invert_cdf)).otherwise(0)


def _target_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        return F.pow("size", 1 / temperature)
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    by_source = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"), lit(list(by_source.values()))
    )
    null_source_weight = when(col("source").isNull(), float(weights.get(None, 0)))
    return coalesce(
        null_source_weight, try_element_at(weight_map, col("source")), lit(0.0)
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    source: str = "source",
    text: str = "text",
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, target ``share`` of the mix and sampling ``rate`` of each ``source``.

    Sizes are in characters, plus one separator per document. The mix is ``epochs`` times the size of the
    corpus. ``weights`` need not sum to 1, and omitted sources get zero weight. Weights default to
    ``size ** (1 / temperature)``: a temperature of 1 preserves the shares and higher values flatten them.
    """
    if temperature <= 0 or epochs < 0:
        raise ValueError(
            "The temperature must be positive and the epochs must not be negative"
        )
    size = coalesce(length(column(text)), lit(0)) + 1
    sources = docs.groupBy(column(source).cast("string").alias("source")).agg(
        F.sum(size).alias("size")
    )
    sources = materialize(
        sources.withColumn("weight", _target_weight(weights, temperature)),
        "source-sizes",
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 0,
    prefix: str = "",
) -> DataFrame:
    """Resample each document at its source's rate and shuffle the result globally.

    Adds a zero-based ``copy_index`` and the ``shuffle_key`` used to partition and sort the rows. Both names are
    prefixed with ``prefix`` and overwrite existing columns of the same name; other columns pass through. A null
    source is treated as its own source, and null or empty texts are sampled normally. Rows with the same id and
    text get the same number of copies. The result is empty if the input is empty or all source weights are zero.
    """
    doc_hash = xxhash64(lit(seed), column(doc_id), column(text))
    packed = pack_columns(docs, source=column(source).cast("string"), identity=doc_hash)
    uniform = shiftrightunsigned("identity", 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )
    n_copies = poisson_quantile(col("rate"), uniform)
    copy_indices = evaluate_once(
        n_copies, lambda count: when(count > 0, sequence(lit(0), count - 1))
    )
    copies = (
        lookup(packed, rates.select("source", "rate"), "source", "inner")
        .withColumn("copy_index", explode(copy_indices))
        .select(
            "row", "copy_index", xxhash64("identity", "copy_index").alias("shuffle_key")
        )
    )
    # The keys are uniform, so hash partitioning balances the rows as well as range partitioning would.
    shuffled = copies.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    return unpack_columns(
        shuffled, {prefix + name: col(name) for name in ("copy_index", "shuffle_key")}
    )
