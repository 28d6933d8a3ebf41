"""Tests for the factorisation machine's scores, gradients and accuracy on held-out labels."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from fundatlas.llm.arrays import RaggedArray
from fundatlas.llm.quality_classifier import (
    loss_gradient,
    predict_probabilities,
    score_quality,
    train_quality_model,
)
from fundatlas.llm.queries import predicted_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.results import collect_rows, read_parquet_rows
from tests.support.tables import make_df

LABELS_SCHEMA = "doc_id long, quality int"

PARAMETERS = np.random.default_rng(1).normal(0, 0.5, (4, 6))
FEATURES = RaggedArray(np.array([0, 2, 5, 2, 3]), np.array([0, 3, 5]))
VALUES = np.array([0.5, 1.0, -2.0, 0.3, 0.7])


def test_linear_time_score_matches_pairwise_sum():
    def reference_probability(indices):
        terms = [PARAMETERS[:, FEATURES.values[i]] * VALUES[i] for i in indices]
        return 1 / (
            1
            + math.exp(
                -sum(x[0] for x in terms)
                - sum(x[1:] @ y[1:] for x, y in combinations(terms, 2))
            )
        )

    assert predict_probabilities(PARAMETERS, FEATURES, VALUES) == pytest.approx(
        [reference_probability([0, 1, 2]), reference_probability([3, 4])]
    )


def test_gradient_matches_finite_differences():
    def loss(parameters):
        first, second = predict_probabilities(parameters, FEATURES, VALUES)
        return -math.log(first * (1 - second))

    active_features, gradient = loss_gradient(
        PARAMETERS, FEATURES, VALUES, np.array([1, 0])
    )
    for (row, column), derivative in np.ndenumerate(gradient):
        perturbed = PARAMETERS.copy()
        perturbed[row, active_features[column]] += 1e-6
        assert derivative == pytest.approx(
            (loss(perturbed) - loss(PARAMETERS)) / 1e-6, abs=1e-4
        )


def test_predicts_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(f"{sample_dir}/labels.parquet")
    }
    rows = collect_rows(predicted_quality(spark, sample_dir))
    assert len(rows) == len(read_parquet_rows(f"{sample_dir}/documents.parquet"))
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    cases = [
        ("alpha", "web", 1),
        ("omega", "web", 0),
        ("alpha", None, 0),
        ("omega", None, 1),
    ] * 25
    docs = documents(
        spark,
        [
            (doc_id, word, "en", source)
            for doc_id, (word, source, _) in enumerate(cases)
        ],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        *((doc_id, case[2]) for doc_id, case in enumerate(cases[:80])),
    )
    scored_df = score_quality(
        docs, train_quality_model(docs, labels, metadata=["source"])
    )
    assert all(
        round(score) == cases[doc_id][2]
        for doc_id, score in collect_rows(scored_df.select("doc_id", "score"))
    )


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark):
    rng = random.Random(2)
    training_texts = [
        generate_text(rng, 60).replace(" ", " " if doc_id % 2 else "### ")
        for doc_id in range(40)
    ]
    junk_with_clean_prefix = (
        f"{generate_text(rng, 2000)} {generate_text(rng, 60_000).replace(' ', '### ')}"
    )
    texts = [
        *training_texts,
        *EDGE_CASE_TEXTS,
        (98, generate_text(rng, 62_000)),
        (99, junk_with_clean_prefix),
        *[(None, training_texts[1])] * 2,
    ]
    docs = with_colliding_columns(documents(spark, texts))
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (1, 1),
        (40, None),
        (None, 0),
        (777, 1),
    ]
    model = train_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, *labels), metadata=["n_chars"]
    )
    rows = collect_rows(score_quality(docs, model).select("doc_id", "score"))
    scores = dict(rows)
    assert len(rows) == len(texts) and all(0 <= score <= 1 for score in scores.values())
    assert scores[40] == scores[41] and scores[None] == pytest.approx(scores[1])
    assert scores[99] < 0.3 < scores[98]


def test_handles_empty_input(spark):
    untrained_model = train_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), untrained_model).count() == 0
    assert collect_rows(
        score_quality(documents(spark, ["words"]), untrained_model).select("score")
    ) == [(0.5,)]
