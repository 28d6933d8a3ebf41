"""Quality classifier: a factorization machine over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are inner products of those
vectors (Rendle, 2010). The sum over all pairs equals half of (square of the sum - sum of the squares), so
scoring a document is linear in its number of features.

Training uses iterative parameter mixing: each task runs gradient descent on its shard of the examples, and
Spark averages the updates. The model has a fixed size and is broadcast, so scoring needs no shuffle.
"""

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fundatlas.functions.names import column
from fundatlas.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ranges,
    sparse_counts,
    iter_text_slices,
    hash_words,
)
from fundatlas.llm.batches import with_small_arrow_batches
from fundatlas.operators.skew import broadcast_if_small
from fundatlas.session import register_pickle_by_value
from fundatlas.workspace import materialize

register_pickle_by_value(__name__)

WORD_BITS = 16
METADATA_BUCKETS = 1 << 12
STATISTIC_BINS = 12

EXAMPLES_PER_SHARD = 4096
STEPS_PER_PASS = 100
EXAMPLES_PER_STEP = 32
LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.02

# Character classes whose relative frequencies are used as text statistics.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&<>",
    "|",
    "!?",
    ".,;:",
    "\n",
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 5

# Feature layout: word buckets, metadata buckets, binned statistics, continuous statistics and a bias term.
_METADATA_OFFSET = 1 << WORD_BITS
_BIN_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
_STATISTIC_OFFSET = _BIN_OFFSET + _N_STATISTICS * STATISTIC_BINS
N_FEATURES = _STATISTIC_OFFSET + _N_STATISTICS + 1
_INDICATOR_VALUE = 0.3


class QualityModel(NamedTuple):
    """A trained model. Row 0 of ``parameters`` holds the linear weights, and the other rows the latent factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def _compute_text_statistics(
    texts: RaggedArray, words: RaggedArray, n_distinct: np.ndarray
) -> np.ndarray:
    """Compute character and word statistics for each text, scaled to [0, 1]."""
    n_bytes = np.maximum(texts.lengths, 1)
    n_words = np.maximum(words.lengths, 1)
    byte_counts = np.bincount(
        256 * texts.row_numbers() + texts.values, minlength=256 * texts.n_rows
    ).reshape(-1, 256)
    rows = words.row_numbers()
    repeats_previous = np.zeros(len(words.values), bool)
    repeats_previous[1:] = (words.values[1:] == words.values[:-1]) & (
        rows[1:] == rows[:-1]
    )
    statistics = [
        *(
            np.sqrt(2 * byte_counts[:, list(chars.encode())].sum(axis=1) / n_bytes)
            for chars in _CHARACTER_CLASSES
        ),
        np.log(n_words) / 10,
        20 / (20 + words.lengths),
        np.log(n_bytes / n_words) / 3,
        1 - n_distinct / n_words,
        np.sqrt(words.sums(repeats_previous) / n_words),
    ]
    return np.clip(np.stack(statistics, axis=1), 0, 1)


def extract_features(
    texts: RaggedArray, tags: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's sparse feature indices and values. ``tags`` has one row of metadata buckets per text."""
    words = hash_words(texts)
    keys = (words.row_numbers(np.uint32) << WORD_BITS) | (
        words.values >> np.uint64(64 - WORD_BITS)
    ).astype(np.uint32)
    buckets, counts = sparse_counts(keys, WORD_BITS, texts.n_rows)
    statistics = _compute_text_statistics(texts, words, buckets.lengths)

    bins = np.minimum(statistics * STATISTIC_BINS, STATISTIC_BINS - 1).astype(np.int64)
    indicators = np.hstack(
        [
            _METADATA_OFFSET + tags,
            _BIN_OFFSET + STATISTIC_BINS * np.arange(_N_STATISTICS) + bins,
        ]
    )
    extra_features = np.hstack(
        [
            indicators,
            np.tile(np.arange(_STATISTIC_OFFSET, N_FEATURES), (texts.n_rows, 1)),
        ]
    )
    extra_values = np.hstack(
        [
            np.full(indicators.shape, _INDICATOR_VALUE),
            statistics,
            np.ones((texts.n_rows, 1)),
        ]
    )

    insert_positions = np.repeat(buckets.offsets[1:], extra_features.shape[1])
    word_values = np.sqrt(counts / np.repeat(words.lengths, buckets.lengths)).astype(
        np.float32
    )
    features = np.insert(buckets.values, insert_positions, extra_features.ravel())
    offsets = lengths_to_offsets(buckets.lengths + extra_features.shape[1])
    return RaggedArray(features, offsets), np.insert(
        word_values, insert_positions, extra_values.ravel()
    )


def _forward(
    parameters: np.ndarray, features: RaggedArray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each document's probability, its parameters scaled by feature value, and their sums."""
    terms = parameters.take(features.values, axis=1) * values
    sums = np.add.reduceat(terms, features.offsets[:-1], axis=1)
    sum_squares = features.sums(np.einsum("ij,ij->j", terms[1:], terms[1:]))
    logits = sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_squares) / 2
    return (1 + np.tanh(logits / 2)) / 2, terms, sums


def predict_probabilities(
    parameters: np.ndarray, features: RaggedArray, values: np.ndarray
) -> np.ndarray:
    """Return the predicted probability of label 1 for each document."""
    return _forward(parameters, features, values)[0]


def loss_gradient(
    parameters: np.ndarray,
    features: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's active feature indices and the gradient of the summed log loss for those features."""
    predicted, terms, sums = _forward(parameters, features, values)
    gradients = np.repeat(sums, features.lengths, axis=1) - terms
    gradients[0] = 1
    gradients *= np.repeat(predicted - labels, features.lengths) * values
    active, inverse = np.unique(features.values, return_inverse=True)
    return active, np.stack([np.bincount(inverse, row) for row in gradients])


def _run_adagrad_pass(
    shard: pa.Table, initial: np.ndarray, pass_number: int
) -> pa.Table:
    """Run one AdaGrad pass on a shard and return the parameter deltas of the updated features."""
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    features, values = (shard[name].combine_chunks() for name in ("features", "values"))
    lengths = features.value_lengths().to_numpy()
    labels = shard["label"].to_numpy()
    features = features.flatten().to_numpy()
    values = values.flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)

    parameters = initial.copy()
    sum_squares = np.ones_like(initial)
    rng = np.random.default_rng(pass_number)
    for batch_rows in np.resize(
        rng.permutation(len(shard)), (STEPS_PER_PASS, EXAMPLES_PER_STEP)
    ):
        flat_indices = ranges(offsets[batch_rows], lengths[batch_rows])
        batch = RaggedArray(
            features[flat_indices], lengths_to_offsets(lengths[batch_rows])
        )
        active, gradient = loss_gradient(
            parameters, batch, values[flat_indices], labels[batch_rows]
        )
        current = parameters.take(active, axis=1)
        gradient += WEIGHT_DECAY * current
        sum_squares[:, active] = accumulator = sum_squares.take(
            active, axis=1
        ) + np.square(gradient)
        parameters[:, active] = current - LEARNING_RATE / math.sqrt(
            pass_number
        ) * gradient / np.sqrt(accumulator)
    deltas = parameters - initial
    updated = np.flatnonzero(deltas.any(axis=0))
    return pa.table(
        {
            "feature": updated,
            **{f"change_{row}": delta[updated] for row, delta in enumerate(deltas)},
        }
    )


def _compute_mean_update(
    examples: DataFrame, n_shards: int, parameters: np.ndarray, pass_number: int
) -> np.ndarray:
    broadcast_params = examples.sparkSession.sparkContext.broadcast(parameters)
    delta_columns = [f"change_{row}" for row in range(len(parameters))]
    schema = ", ".join(["feature long", *(f"{name} float" for name in delta_columns)])
    totals = (
        examples.withColumn("shard", pmod("draw", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _run_adagrad_pass(shard, broadcast_params.value, pass_number),
            schema,
        )
        .groupBy("feature")
        .agg(*(F.sum(name).cast("float").alias(name) for name in delta_columns))
        .toArrow()
    )
    broadcast_params.unpersist()
    total_delta = np.zeros_like(parameters)
    total_delta[:, totals["feature"].to_numpy()] = [
        totals[name].to_numpy() for name in delta_columns
    ]
    return total_delta / n_shards


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column to a bucket. Numbers are binned on a log scale, and null is its own category."""

    def hash_to_bucket(name: str) -> Column:
        value = column(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = signum(value) * rint(log1p(F.abs(value.cast("double"))))
        return pmod(xxhash64(lit(name), value), lit(METADATA_BUCKETS))

    return array(*map(hash_to_bucket, metadata)).cast("array<long>")


def _iter_feature_slices(
    texts: pa.Array, tags: pa.Array
) -> Iterator[tuple[slice, RaggedArray, np.ndarray]]:
    buckets = tags.flatten().to_numpy()
    for rows, text_slice in iter_text_slices(texts):
        yield rows, *extract_features(text_slice, buckets.reshape(len(texts), -1)[rows])


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, features, values in _iter_feature_slices(
            batch["text"], batch["tags"]
        ):
            yield pa.record_batch(
                {
                    "draw": batch["draw"][rows],
                    "label": batch["label"][rows],
                    "features": pa.ListArray.from_arrays(
                        features.offsets, features.values.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(features.offsets, values),
                }
            )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    passes: int = 3,
    max_examples: int = 32_768,
) -> QualityModel:
    """Train a model to predict the 0/1 ``label`` column of ``labels`` from the text and ``metadata`` of ``docs``.

    At most ``max_examples`` labelled ids are sampled by hash. Null labels, null ids and labels with no
    matching document are ignored, and multiple labels for one id are averaged. With no training
    examples, the model scores every document 0.5.
    """
    corpus = docs.select(
        column(doc_id).alias("doc_id"),
        column(text).cast("string").alias("text"),
        _hash_metadata(docs, metadata).alias("tags"),
    )
    sampled_labels = (
        labels.groupBy(column(doc_id).alias("doc_id"))
        .agg(avg(column(label).cast("double")).alias("label"))
        .filter("label IS NOT NULL")
        .join(corpus, "doc_id", "semi")
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        with_small_arrow_batches(corpus)
        .join(
            broadcast_if_small(materialize(sampled_labels, "chosen-labels")), "doc_id"
        )
        .select(xxhash64("doc_id", "text").alias("draw"), "label", "text", "tags")
        .mapInArrow(
            _featurize_examples,
            "draw long, label double, features array<int>, values array<float>",
        )
    )
    examples = materialize(examples, "examples")
    n_shards = math.ceil(examples.count() / EXAMPLES_PER_SHARD)

    parameters = np.zeros((1 + rank, N_FEATURES), np.float32)
    if n_shards:
        parameters[1:] = np.random.default_rng(0).normal(0, 0.01, (rank, N_FEATURES))
        for pass_number in range(1, passes + 1):
            parameters = parameters + _compute_mean_update(
                examples, n_shards, parameters, pass_number
            )
    return QualityModel(parameters, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 given each row's full text and the model's metadata columns.

    Null text is scored as an empty string. Duplicate rows are preserved and get the same score, and empty
    input returns no rows. An existing ``score`` column is overwritten; other columns pass through.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model.parameters)

    @arrow_udf("double")
    def predict_quality(texts: pa.Array, tags: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows, features, values in _iter_feature_slices(texts, tags):
            scores[rows] = predict_probabilities(
                broadcast_params.value, features, values
            )
        return pa.array(scores)

    # Mark the UDF nondeterministic so Spark does not inline it into filters and score each text twice.
    score = predict_quality.asNondeterministic()(
        column(text).cast("string"), _hash_metadata(docs, model.metadata)
    )
    return with_small_arrow_batches(docs).withColumn("score", score)
