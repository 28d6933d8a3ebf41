"""Test conversation snapshot deduplication against brute-force pairwise comparison. All chat turns are synthetic."""

import random

import pytest

from fundatlas.llm.chat import ChatTemplate, format_conversations
from fundatlas.llm.queries import maximal_conversations
from tests.llm.corpus import with_colliding_columns
from tests.support.results import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("", ":", ";")


def test_sample_conversations_match_sql(spark, sample_dir):
    assert_matches_sql(
        maximal_conversations, maximal_conversations(spark, sample_dir), sample_dir
    )


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_keeps_only_maximal_conversations(spark, turns_per_part):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    convs = [tuple(rng.choices(turns, k=rng.randint(1, 6))) for _ in range(300)]
    rows = [
        (conv_id, index, *turn)
        for conv_id, conv in enumerate(convs)
        for index, turn in enumerate(conv)
    ]
    rng.shuffle(rows)
    expected = [
        (
            convs.index(conv),
            start // turns_per_part,
            convs.count(conv),
            "".join(f"{role}:{text};" for role, text in part),
        )
        for conv in set(convs)
        if not any(
            len(other) > len(conv) and other[: len(conv)] == conv for other in convs
        )
        for start in range(0, len(conv), turns_per_part)
        for part in [conv[start : start + turns_per_part]]
    ]
    rendered = format_conversations(
        make_df(spark, TURNS_SCHEMA, *rows),
        MINIMAL_TEMPLATE,
        turns_per_part=turns_per_part,
    )
    assert_same_rows(rendered.select("conv_id", "part", "n_copies", "text"), expected)


def test_rendering_marks_assistant_spans(spark):
    df = make_df(
        spark,
        TURNS_SCHEMA,
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (2, 5, "user", "Hi 😀"),
    )
    ((conv_id, _, n_turns, _, text, spans),) = collect_rows(format_conversations(df))
    assert (conv_id, n_turns) == (1, 2)
    assert (
        text
        == "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Hello<|im_end|>\n"
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 7, "user", long_text),
    ]
    rows += [
        (2, 0, "a", "tied"),
        (2, 0, "b", "tied"),
        (3, 0, "b", "tied"),
        (3, 0, "a", "tied"),
    ]
    rows += [(4, 0, "a:", "b"), (5, 0, "a", ":b"), (None, 0, "user", "x")]
    rendered = format_conversations(
        with_colliding_columns(make_df(spark, TURNS_SCHEMA, *rows)), MINIMAL_TEMPLATE
    )
    actual = sorted(
        collect_rows(rendered.select("conv_id", "n_turns", "n_copies", "text"))
    )
    assert [row[:3] for row in actual] == [(1, 3, 1), (2, 2, 2), (4, 1, 1), (5, 1, 1)]
    assert actual[0][3] == f"unknown:;user:{long_text};user:last;"
    assert format_conversations(make_df(spark, TURNS_SCHEMA)).count() == 0
