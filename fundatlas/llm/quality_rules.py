"""Quality rules using only DataFrame operations: two fixed thresholds and outlier detection per language and source.

The texts are scanned once to compute a few counts. All later steps operate on those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from fundatlas.functions.names import column
from fundatlas.functions.values import evaluate_once
from fundatlas.llm.covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from fundatlas.operators.skew import lookup, repartition_if_small
from fundatlas.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each statistic, transformed to be roughly normal, to the smallest meaningful deviation on that scale.
# The constants in the ratios are pseudocounts of typical text, which reduce the variance for short documents.
TRANSFORMED_STATISTICS = {
    "ln(n_words + 1)": 0.5,
    "ln((word_chars + 100) / (n_words + 20))": 0.06,
    "asin(sqrt(n_symbols / (word_chars + 100)))": 0.03,
    "asin(sqrt(n_capitals / (word_chars + 100)))": 0.07,
    "asin(sqrt(n_dup_lines / (n_lines + 2)))": 0.2,
    "asin(sqrt(n_repeat_words / (n_words + 20)))": 0.15,
}


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a window whose hash occurs more than once."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return (window.hash == get(ordered, index - 1).hash) | (
                window.hash == get(ordered, index + 1).hash
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        return struct(
            (acc.words + end - greatest(start, acc.end)).alias("words"),
            end.alias("end"),
        )

    indexed = transform(
        windows, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    n_covered = aggregate(
        evaluate_once(sort_array(indexed), find_duplicate_starts), initial, add_coverage
    ).words
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)


def _word_counts(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    n_repeat_words = when(
        size(words) > WINDOW_WORDS, evaluate_once(windows, _count_repeated_words)
    ).otherwise(0)
    return struct(
        size(words).alias("n_words"),
        length(array_join(words, "")).alias("word_chars"),
        n_repeat_words.alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    n_dup_lines = size(lines) - size(array_distinct(lines))
    return struct(size(lines).alias("n_lines"), n_dup_lines.alias("n_dup_lines"))


def _text_counts(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``group`` and the word, line and character counts of each ``text``."""
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = texts.select(
        "doc_id",
        "group",
        evaluate_once(
            regexp_extract_all("text", lit(WORD_PATTERN), 0), _word_counts
        ).alias("words"),
        evaluate_once(lines, _line_counts).alias("lines"),
        regexp_count("text", lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count("text", lit(r"\p{Lu}")).alias("n_capitals"),
    )
    flattened = (
        materialize(counts, "text-counts")
        .select("*", "words.*", "lines.*")
        .drop("words", "lines")
    )
    return flattened.select(
        "doc_id", "group", *(col(name).cast("long") for name in flattened.columns[2:])
    )


def apply_quality_rules(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    groups: Sequence[str] = ("lang", "source"),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    significance: float = 1e-6,
) -> DataFrame:
    """Return one row per document with counts over its full text and the results of the quality rules.

    ``n_words``         runs of characters other than ASCII whitespace
    ``word_chars``      code points in those words
    ``n_symbols``       characters in ``#*$%&|<>``
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a five-word window that occurs more than once in the text
    ``base_failed``     fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated
    ``kept``            neither ``base_failed`` nor an outlier
    ``distance``        Mahalanobis distance of the transformed statistics from the group's robust mean

    Each group's mean and covariance are the minimum covariance determinant (MCD) estimate over all its
    documents that pass the fixed rules; if none pass, ``distance`` is null. A document is an outlier if
    the tail probability of its distance under a normal distribution is below ``significance``.

    Null text is treated as empty and fails the fixed rules. Null is a valid group key, and the only document
    in a group is never an outlier. Duplicate rows are all counted and returned. Other columns are
    ignored, and empty input returns no rows.
    """
    group_key = to_json(
        array(*(column(name).cast("string") for name in groups)).cast("array<string>")
    )
    full_text = coalesce(column(text).cast("string"), lit(""))
    texts = docs.select(
        column(doc_id).alias("doc_id"),
        group_key.alias("group"),
        full_text.alias("text"),
    )
    features = _text_counts(repartition_if_small(texts)).selectExpr(
        "*",
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS base_failed",
        f"array({', '.join(TRANSFORMED_STATISTICS)}) AS vector",
    )
    resolutions = list(TRANSFORMED_STATISTICS.values())
    estimates = fit_robust_covariance(
        features.filter("NOT base_failed").select("group", "vector"), resolutions
    )

    max_distance = chi_squared_quantile(1 - significance, len(resolutions)) ** 0.5
    passes_rules = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return (
        lookup(features, estimates, "group", nulls_match=False)
        .withColumn("distance", sqrt(squared_mahalanobis_distance(len(resolutions))))
        .select(
            "doc_id", *COUNTS, "base_failed", passes_rules.alias("kept"), "distance"
        )
    )
