"""Tokenize full texts using a ``tokenizers`` vocabulary file.

Byte-level BPE never merges across the word boundaries found by its pre-tokenizer regex. Texts are therefore
split at guaranteed boundaries, and each worker caches token ids to avoid re-encoding repeated fragments.
The resulting ids are identical to those from tokenizing each text in a single call.
"""

import ctypes
import json
import os
import string
import sys
from array import array
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundatlas.llm.arrays import (
    RaggedArray,
    to_binary_array,
    strings_to_bytes,
    iter_text_slices,
)
from fundatlas.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-worker fragment cache limits: number of entries and bytes per fragment.
MAX_CACHE_ENTRIES = 250_000
MAX_CACHE_KEY_BYTES = 32

_SLICE_BYTES = 1 << 21
_FRAGMENTS_PER_CALL = 2048
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _byte_mask(include: bytes, exclude: bytes = b"") -> np.ndarray:
    return np.isin(np.arange(256), list(set(include) - set(exclude)))


def _uses_byte_level_split(definition: dict) -> bool:
    """Return whether the tokenizer applies the standard byte-level split regex to unmodified text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )


def _release_free_memory() -> None:
    """Release freed memory to the OS. Arrow and glibc would otherwise retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


class TextEncoder:
    """Encodes batches of texts as token ids without adding special tokens."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._can_cut = _uses_byte_level_split(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._opens_word = _byte_mask(
            bytes(range(33, 256)),
            _UNICODE_SPACE_LEAD_BYTES + bytes(token[0] for token in added_tokens),
        )
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._is_punctuation = _byte_mask(
            string.punctuation.encode(), b"".join(added_tokens)
        )

    def __del__(self) -> None:
        vars(self).clear()
        _release_free_memory()

    def _cuts(self, texts: RaggedArray) -> np.ndarray:
        """Return the split offsets: text boundaries, spaces before a word, and punctuation after a letter."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self._can_cut:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[self._opens_word[data[spaces + 1]]]] = True
            before_punctuation = np.flatnonzero(self._is_punctuation[data[1:]])
            is_boundary[
                before_punctuation[self._is_letter[data[before_punctuation]]] + 1
            ] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, fragments: list[bytes]) -> pa.Array:
        if len(self._known) > MAX_CACHE_ENTRIES:
            # Evict the newest entries, since the earliest fragments tend to be the most frequent.
            self._known = dict(islice(self._known.items(), MAX_CACHE_ENTRIES // 2))
        ids = list(map(self._known.get, fragments))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _FRAGMENTS_PER_CALL):
            indices = cache_misses[start : start + _FRAGMENTS_PER_CALL]
            strings = [fragments[index].decode(errors="replace") for index in indices]
            for index, encoding in zip(
                indices,
                self._tokenizer.encode_batch_fast(strings, add_special_tokens=False),
            ):
                ids[index] = array("I", encoding.ids).tobytes()
                if len(fragments[index]) <= MAX_CACHE_KEY_BYTES:
                    self._known[fragments[index]] = ids[index]
        return pa.array(ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield the row slice and per-text 32-bit token ids for each chunk. Null texts produce no ids."""
        for row_slice, chunk in iter_text_slices(texts, _SLICE_BYTES):
            boundaries = self._cuts(chunk)
            fragments = to_binary_array(
                RaggedArray(chunk.values, boundaries)
            ).dictionary_encode()
            ids = strings_to_bytes(
                self._ids_of(fragments.dictionary.to_pylist()).take(fragments.indices)
            )
            yield row_slice, RaggedArray(
                ids.values.view(np.uint32),
                ids.offsets[np.searchsorted(boundaries, chunk.offsets)] // 4,
            )
        _release_free_memory()


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str | None = None
) -> Callable[[], TextEncoder]:
    """Broadcast a vocabulary file, by default the byte-level one in ``TOKENIZER_DIR``.

    Returns a function that tasks call to get a per-worker encoder, cached for the lifetime of the broadcast.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            # Spark already runs one worker per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
