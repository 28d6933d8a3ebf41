"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per partition and sums the counts in Spark. The resulting
log-probability matrix has a fixed size per language. It is broadcast and used to score sparse batches
of texts in a single pass without a shuffle.
"""

import unicodedata
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, xxhash64

from fundatlas.functions.names import column
from fundatlas.llm.arrays import (
    RaggedArray,
    to_binary_array,
    sparse_counts,
    iter_text_slices,
)
from fundatlas.llm.batches import with_small_arrow_batches
from fundatlas.llm.columns import pack_columns, unpack_columns
from fundatlas.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Caps the broadcast matrix at 128 MiB.
MAX_LANGUAGES = 256
# Probability mass spread uniformly over all buckets, so that an unseen n-gram favours no language.
SMOOTHING = 0.01

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Naive Bayes parameters: a log-prior and a row of n-gram bucket log-probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _spelling(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words surrounded by single spaces.

    Return the code points, the row index of each, and a mask of the texts that contain a letter.
    """
    padded = [
        f" {text.decode(errors='replace')} "
        for text in to_binary_array(texts).to_pylist()
    ]
    lengths = np.array([len(text) for text in padded])
    starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )

    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet:
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    normalized = char_map[code_points]
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    rows = np.repeat(np.arange(len(padded), dtype=np.uint32), lengths)
    return (
        normalized[keep_mask],
        rows[keep_mask],
        np.logical_or.reduceat(is_letter[code_points], starts),
    )


def count_ngrams(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the sparse n-gram matrix as per-text buckets and counts, plus a mask of the texts that contain a letter."""
    code_points, rows, has_letter = _spelling(texts)
    row_bits = rows << np.uint32(BUCKET_BITS)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    cells = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        within_text = rows[offset:] == rows[: len(hashes)]
        cells.append(
            (row_bits[offset:] | (hashes >> np.uint32(32 - BUCKET_BITS)))[within_text]
        )
    return *sparse_counts(np.concatenate(cells), BUCKET_BITS, texts.n_rows), has_letter


def _count_ngrams_per_language(
    batches: Iterator[pa.RecordBatch], n_languages: int
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(n_languages << BUCKET_BITS, np.int64)
    for batch in batches:
        languages = batch["language"].to_numpy()
        for rows, texts in iter_text_slices(batch["text"]):
            buckets, counts, _ = count_ngrams(texts)
            np.add.at(
                totals,
                np.repeat(languages[rows] << BUCKET_BITS, buckets.lengths)
                + buckets.values,
                counts,
            )
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "n": totals[cells]})


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    doc_id: str = "doc_id",
    examples_per_language: int = 20_000,
) -> LanguageModel:
    """Train a model on the rows whose ``label`` is not null and whose text contains a letter.

    A language with more than ``examples_per_language`` rows is downsampled to roughly that many by hashing
    ``doc_id``. Priors use the row counts before sampling, including duplicates. With no training rows, the
    model has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.select(
        column(label).cast("string").alias("label"),
        column(text).cast("string").alias("text"),
        xxhash64(column(doc_id)).alias("draw"),
    ).filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    label_counts = dict(
        labelled.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column {label} has more than {MAX_LANGUAGES} languages")
    n_languages = len(label_counts)
    if not n_languages:
        return LanguageModel(
            [], np.zeros(0), np.zeros((0, 1 << BUCKET_BITS), np.float32)
        )

    n_docs = np.array(list(label_counts.values()))
    label_lookup = pa.table(
        {
            "label": list(label_counts),
            "language": np.arange(n_languages),
            "n_docs": n_docs,
        }
    )
    cells = (
        with_small_arrow_batches(labelled)
        .join(broadcast(docs.sparkSession.createDataFrame(label_lookup)), "label")
        .filter(pmod("draw", "n_docs") < examples_per_language)
        .select("language", "text")
        .mapInArrow(
            lambda batches: _count_ngrams_per_language(batches, n_languages),
            "cell long, n long",
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((n_languages, 1 << BUCKET_BITS), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - SMOOTHING) * frequencies + SMOOTHING / (1 << BUCKET_BITS)
    )
    return LanguageModel(
        list(label_counts), np.log(n_docs / n_docs.sum()), log_probabilities
    )


def _classify(texts: pa.Array, model: LanguageModel) -> pa.Array:
    n_languages = len(model.languages)
    predicted_indices = np.full(len(texts), n_languages)
    scores = np.zeros(len(texts))
    for rows, text_slice in iter_text_slices(texts) if n_languages else ():
        buckets, counts, has_letter = count_ngrams(text_slice)
        log_likelihoods = np.stack(
            [
                buckets.sums(row[buckets.values] * counts)
                for row in model.log_probabilities
            ],
            1,
        )
        # Each character is counted once per n-gram length, so rescale to avoid an overconfident posterior.
        logits = log_likelihoods / MAX_NGRAM_LENGTH + model.log_priors
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        predicted_indices[rows] = np.where(
            has_letter, logits.argmax(axis=1), n_languages
        )
        scores[rows] = np.where(has_letter, 1 / odds.sum(axis=1), 0)
    predicted_labels = pa.array([*model.languages, UNDETERMINED]).take(
        predicted_indices
    )
    return pa.StructArray.from_arrays(
        [predicted_labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _prediction_column(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return _classify(texts, LanguageModel(*broadcast_model.value))

    # Mark the UDF nondeterministic so Spark does not inline it into filters and score each text twice.
    return predict_language.asNondeterministic()(column(text).cast("string"))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to each row, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the first language by name. Duplicate rows are preserved, empty input returns
    no rows, and other columns pass through unless an output column has the same name.
    """
    scored = pack_columns(
        with_small_arrow_batches(docs), guess=_prediction_column(docs, model, text)
    )
    return unpack_columns(
        scored, {"lang_pred": col("guess.lang_pred"), "score": col("guess.score")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` (default: any except ``und``) with at least ``min_score``."""
    allowed_languages = (
        [name for name in model.languages if name != UNDETERMINED]
        if languages is None
        else list(languages)
    )
    scored = pack_columns(
        with_small_arrow_batches(docs), guess=_prediction_column(docs, model, text)
    )
    return unpack_columns(
        scored.filter(
            col("guess.lang_pred").isin(allowed_languages)
            & (col("guess.score") >= min_score)
        ),
        {},
    )
