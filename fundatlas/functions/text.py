"""String normalization and similarity expressions for matching variant spellings of a name."""

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    greatest,
    length,
    levenshtein,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

# No code point at or above this one has a canonical decomposition containing an ASCII letter or digit.
_DECOMPOSABLE_END = 0x2200

_ASCII_NON_ALPHANUMERIC = "".join(
    character for character in map(chr, range(0x80)) if not character.isalnum()
)


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map each lowercase or accented Latin letter to its uppercase ASCII base letter."""
    folding_map = dict(zip(string.ascii_lowercase, string.ascii_uppercase))
    for character in map(chr, range(0x80, _DECOMPOSABLE_END)):
        base = re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", character))
        if base:
            folding_map[character] = base.upper()
    return folding_map


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name and strip accents, whitespace and punctuation. Returns null if the result is empty."""
    folding_map = _build_ascii_folding_map()
    folded = translate(
        name,
        "".join(folding_map) + _ASCII_NON_ALPHANUMERIC,
        "".join(folding_map.values()),
    )
    # translate() handles nearly all names; use the much slower regex only if non-ASCII characters remain.
    is_ascii = octet_length(folded) == length(folded)
    return nullif(
        when(is_ascii, folded).otherwise(regexp_replace(folded, "[^A-Z0-9]+", "")),
        lit(""),
    )


def sort_characters(text: Column | str) -> Column:
    """Sort a string's characters in ascending order, so that comparisons ignore letter and word order."""
    return array_join(sort_array(split(text, "")), "")


def edit_similarity(left: Column, right: Column) -> Column:
    """Return the normalized Levenshtein similarity, from 0 to 1 (identical), or null if either input is null."""
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))
