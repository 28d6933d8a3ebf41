"""Test Naive Bayes language identification on held-out texts and against brute-force n-gram counts."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from fundatlas.llm import language_id
from fundatlas.llm.arrays import strings_to_bytes
from fundatlas.llm.language_id import (
    identify_languages,
    filter_by_language,
    count_ngrams,
    train_language_model,
)
from fundatlas.llm.queries import predicted_languages
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.results import assert_same_rows, collect_rows, read_parquet_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "ru"] * 20)
    ]
    ignored_rows = [(90, "zzz qqq", None), (91, None, "xx"), (92, "123", "yy")]
    return train_language_model(
        documents(spark, rows + ignored_rows), examples_per_language=10
    )


def test_counts_ngrams_per_text():
    buckets, counts, has_letter = count_ngrams(
        strings_to_bytes(pa.array(["Ab, ab!", None, "é"]))
    )
    for row, normalized in enumerate([" ab ab ", " ", " é "]):
        expected = Counter(
            normalized[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(
            counts[buckets.offsets[row] : buckets.offsets[row + 1]]
        ) == sorted(expected.values())
    assert has_letter.tolist() == [True, False, True]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(f"{sample_dir}/documents.parquet")
    }
    rows = collect_rows(predicted_languages(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(labels)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2) and 0 <= score <= 1
        for doc_id, held_out, _, score in rows
    )
    correct = [
        prediction == labels[doc_id]
        for doc_id, held_out, prediction, _ in rows
        if held_out
    ]
    assert sum(correct) / len(correct) >= 0.99


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = random.Random(2)
    mostly_german = f"{generate_text(rng, 2000)} {generate_text(rng, 100_000, 'de')}"
    russian = (None, generate_text(rng, 5, "ru").upper())
    docs = with_colliding_columns(
        documents(spark, [None, "", "12 !! 😀 ́", mostly_german, russian, russian])
    )
    scored = identify_languages(docs, model)
    assert model.languages == ["de", "en", "ru"]
    expected = [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "de", 1.0),
        *[(None, "ru", 1.0)] * 2,
    ]
    assert_same_rows(scored.select("doc_id", "lang_pred", "score"), expected)
    assert set(scored.columns) >= set(COLLIDING_COLUMNS) - {"Score"}
    assert_same_rows(
        filter_by_language(docs, model, languages=["ru"]),
        collect_rows(docs.filter("doc_id IS NULL")),
    )
    assert filter_by_language(docs, model).count() == 3


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    tied_model = train_language_model(docs)
    assert_same_rows(
        identify_languages(docs, tied_model).select("lang_pred", "score"),
        [("a", 0.5)] * 2,
    )
    assert filter_by_language(docs, tied_model).count() == 0


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = train_language_model(documents(spark, []))
    assert collect_rows(
        identify_languages(documents(spark, ["words"]), empty_model).select("lang_pred")
    ) == [("und",)]
    assert filter_by_language(documents(spark, ["words"]), empty_model).count() == 0


def test_language_limit_bounds_broadcast_matrix_size(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(documents(spark, [(1, "a", "en"), (2, "b", "de")]))
