"""Synthetic texts and helpers for the corpus tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_df

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "group",
    "lines",
    "hash",
    "digest",
    "rate",
    "guess",
    "count",
    "Score",
    "_slice",
    "a.b `c`",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\xa0b c\x1cd",
    "😀 😀\n😀",
    "12 34 !!",
    "a\0b",
]

_SYLLABLES = {
    "en": "th er on an ing st wh ly",
    "de": "sch ung ei keit ü ch ge ß",
    "ru": "ст но ов ра ли ть ко ен",
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    """Generate a single line of random synthetic words."""
    syllables = _SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or tuples starting with ``(doc_id, text)``."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        *rows
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))
