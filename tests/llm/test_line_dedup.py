"""Tests for patience diff alignment and removal of duplicate blocks across documents."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundatlas.llm.line_dedup import (
    matches_with_moves,
    patience_matches,
    remove_duplicate_blocks,
)
from fundatlas.llm.queries import texts_without_copied_blocks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.results import assert_same_rows, collect_rows, read_parquet_rows

LINES = {
    letter: generate_text(random.Random(letter), 30)[:70].strip()
    for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
}


def build_text(letters: str) -> str:
    """Build one line per character: a long line for a capital, a blank for an underscore, else the character itself."""
    return "\n".join(LINES.get(letter, letter.strip("_")) for letter in letters)


@pytest.mark.parametrize(
    ("left", "right", "aligned"),
    [
        ("xabcy", "cab", "ab"),
        ("a..b..c", "x..b..y", "..b.."),
        ("1...u2", "3u...4", "u"),
        ("", "a", ""),
    ],
)
def test_unique_lines_anchor_the_alignment(left, right, aligned):
    assert "".join(left[i] for i, _ in patience_matches(left, right)) == aligned


@settings(deadline=None)
@given(st.text("abcdefg", max_size=15), st.text("abcdefg", max_size=15))
def test_matches_are_equal_lines_in_order(left, right):
    matches = patience_matches(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))


@settings(deadline=None)
@given(st.text("abcdefg", max_size=15), st.text("abcdefg", max_size=15))
def test_matches_with_moves_covers_common_lines_and_preserves_patience_matches(
    left, right
):
    matches = matches_with_moves(left, right)
    assert [i for i, _ in matches] == [
        i for i, line in enumerate(left) if line in right
    ]
    assert all(left[i] == right[j] for i, j in matches) and set(
        patience_matches(left, right)
    ) <= set(matches)


def test_matches_all_lines_of_long_reversed_document():
    lines = list(range(20_000))
    assert matches_with_moves(lines, lines[::-1]) == list(zip(lines, lines[::-1]))


def test_removes_duplicate_blocks_from_later_documents_only(spark, nothing_is_small):
    cases = [
        ("ABCsD", "ABCsD"),
        ("EF", "EF"),
        ("GB_CHEFI", "GHI"),
        ("ABCsD", ""),
        ("JsK", "JsK"),
        ("LCsM", "LM"),
        ("NN", "NN"),
        ("DOAB", "O"),
        ("PEFQEFR", "PQR"),
        ("SsTA", "SsT"),
    ]
    docs = with_colliding_columns(
        documents(spark, [build_text(before) for before, _ in cases])
    )
    deduped_df = remove_duplicate_blocks(docs)
    assert deduped_df.columns == [*docs.columns, "n_removed_lines", "removed_blocks"]
    rows = sorted(collect_rows(deduped_df))
    assert [row[1] for row in rows] == [build_text(after) for _, after in cases]
    *_, colliding_value, n_removed, blocks = rows[2]
    assert (colliding_value, n_removed) == ("mine", 5)
    assert [tuple(block.values()) for block in blocks] == [(1, 3, 0, 1), (5, 6, 1, 0)]


def test_deduplicates_long_line_and_passage_shared_by_many_documents(spark):
    texts = [
        f"number {doc_id}\n{build_text('PQRS' if doc_id % 2 else 'H')}"
        for doc_id in range(1500)
    ]
    expected = [
        f"number {doc_id}" if doc_id > 1 else text for doc_id, text in enumerate(texts)
    ]
    deduped_df = remove_duplicate_blocks(documents(spark, texts)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df, list(enumerate(expected)))


@pytest.mark.parametrize("n_holders", [50, 5000])
def test_removes_block_and_keeps_short_heading_regardless_of_document_frequency(
    spark, n_holders
):
    retained_texts = [
        f"{LINES['H'][:48]}:\nnumber {doc_id}" for doc_id in range(n_holders)
    ]
    texts = [f"{text}\n{LINES['B'][:49]}." for text in retained_texts]
    deduped_df = remove_duplicate_blocks(documents(spark, texts)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df, list(enumerate([texts[0], *retained_texts[1:]])))


def test_removes_block_whose_lines_first_occur_in_separate_documents(spark):
    a, b, c = (f"{LINES[letter][:29]}." for letter in "ABC")
    originals = [a, b, c, LINES["D"], f"{a}\n{b}", f"{LINES['D']}\n{c}"]
    deduped_df = remove_duplicate_blocks(
        documents(spark, originals + originals[-2:])
    ).select("doc_id", "text")
    assert_same_rows(deduped_df, list(enumerate([*originals[:-1], c, "", ""])))


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(4)
    line_pool = [
        letter * rng.choice([3, 10, 17, 25, 49, 50]) for letter in "abcdefghijkl"
    ]
    texts = [rng.choices(line_pool, k=rng.randint(1, 14)) for _ in range(300)]
    seen_blocks = set()
    expected = []
    for lines in texts:
        blocks = {
            range(i, j): tuple(lines[i:j])
            for i, j in combinations(range(len(lines) + 1), 2)
        }
        removed = {
            i
            for span, block in blocks.items()
            if block in seen_blocks and len("".join(block)) >= 50
            for i in span
        }
        expected.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
        seen_blocks.update(blocks.values())
    rows = list(enumerate(map("\n".join, texts)))
    deduped_df = remove_duplicate_blocks(documents(spark, rows + rows[:100])).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df, [*enumerate(expected), *enumerate(expected[:100])])


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i} of a very long text" for i in range(40_000))
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, build_text("AB")),
        (50, build_text("AB")),
        (None, build_text("AB")),
        (60, long_text),
    ]
    edited = [
        *[((51, build_text("ABC").replace("\n", " \r\n")), build_text("C"))] * 2,
        ((51, build_text("DAB")), build_text("D")),
        ((61, f"first\n{long_text}\nlast"), "first\nlast"),
    ]
    deduped_df = remove_duplicate_blocks(
        documents(spark, [*unchanged, *(row for row, _ in edited)])
    ).select("doc_id", "text")
    assert_same_rows(
        deduped_df, [*unchanged, *((row[0], after) for row, after in edited)]
    )
    assert remove_duplicate_blocks(documents(spark, [])).count() == 0


def test_deduplicates_sample_passages_without_losing_distinct_lines(spark, sample_dir):
    def count_docs_per_line(texts):
        return Counter(line for text in texts for line in set(text.split("\n")) if line)

    before = count_docs_per_line(
        row["text"] for row in read_parquet_rows(f"{sample_dir}/documents.parquet")
    )
    after = count_docs_per_line(
        text
        for (text,) in collect_rows(
            texts_without_copied_blocks(spark, sample_dir).select("text")
        )
    )
    passages = [
        line for line, count in before.items() if count > 1 and len(line.split()) > 50
    ]
    assert (
        set(after) == set(before)
        and passages
        and all(after[line] == 1 for line in passages)
    )
