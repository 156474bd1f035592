"""Tokenization with the ``tokenizers`` library, caching token ids for each distinct word."""

import json
import os
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from careloom.llm.arrays import (
    from_binaries,
    sizes_to_offsets,
    slice_by_size,
    to_binary_array,
)
from careloom.llm.texts import dictionary_encode

# Per-worker token id cache limits: the number of words, and the size of each word in bytes.
MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_WORD_BYTES = 32

# Possible leading bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BroadcastEncoder:
    """Broadcasts a tokenizer file and reuses one ``Encoder`` per worker across tasks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"json": Path(path).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with this worker's cached encoder. See ``Encoder.encode``."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["json"])
        return state["encoder"].encode(texts)


class Encoder:
    """A tokenizer built from a JSON definition, with a bounded cache of encoded words.

    Token ids match ``Tokenizer.encode(text, add_special_tokens=False)``. Only plain byte-level
    BPE is known to encode words independently, so other tokenizers receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._memory: dict[bytes, bytes] = {}
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added = config.get("added_tokens", [])
        self._added = [token["content"] for token in added]
        self._by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                config.get(step) for step in ("normalizer", "padding", "truncation")
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and per-text offsets."""
        data, offsets = from_binaries(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = _find_word_boundaries(data, offsets)
            for row, text in enumerate(texts.to_pylist()):
                if any(token in text for token in self._added):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices, distinct_words = dictionary_encode(
            to_binary_array(data, boundaries)
        )
        packed_ids, byte_offsets = from_binaries(
            self._ids_of(distinct_words).take(word_indices)
        )
        return (
            packed_ids.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The tokenizer, with parallelism off by default because a Spark task gets one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level tokens have one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            sizes[token_id] = len(token.encode() if token in self._added else token)
        return sizes

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._memory.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_ids = dict(zip(cache_misses, self._ask_library(cache_misses)))
        cacheable = (
            entry for entry in new_ids.items() if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        self._memory.update(islice(cacheable, MAX_CACHED_WORDS - len(self._memory)))
        return pa.array(list(map(new_ids.get, words, cached_ids)), pa.large_binary())

    def _ask_library(self, words: list[bytes]) -> list[bytes]:
        """Tokenize words in batches, then split the ids per word using token byte lengths."""
        sizes = np.fromiter(map(len, words), np.int64)
        packed_ids = []
        for batch_slice in slice_by_size(sizes + 1, 1 << 13 if self._by_words else 0):
            texts = list(map(bytes.decode, words[batch_slice]))
            (encoding,) = self._tokenizer.encode_batch_fast(
                [texts], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            offsets = sizes_to_offsets(sizes[batch_slice])[:-1]
            starts = (
                4 * np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            ).tolist()
            packed_ids += map(
                ids.tobytes().__getitem__, map(slice, starts, [*starts[1:], None])
            )
        return packed_ids


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the gaps between bytes where the byte-level regex always starts a new word.

    Boundaries fall at the end of an ASCII word, before the last whitespace character of a run, and
    also after that character if it is a newline. Trailing whitespace in a text is not split.
    """
    alphanumeric = 1
    ascii_non_alnum = 2
    non_whitespace = 4
    flag_table = bytes(
        (alphanumeric if chr(byte).isalnum() else ascii_non_alnum) * (byte < 128)
        + non_whitespace * (byte not in _WHITESPACE_LEAD_BYTES)
        for byte in range(256)
    )
    flags = np.frombuffer(data.tobytes().translate(flag_table), np.uint8)
    is_non_whitespace = np.append(flags >= non_whitespace, False)
    is_non_whitespace[offsets] = False
    precedes_word = is_non_whitespace[1:]
    line_ends = precedes_word & (data == ord("\n"))
    spaces = precedes_word & (data == ord(" "))
    word_ends = (flags[:-1] & alphanumeric > 0) & (flags[1:] & ascii_non_alnum > 0)
    return word_ends | spaces[1:] | line_ends[1:] | line_ends[:-1]
