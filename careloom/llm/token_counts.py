"""Per-prefix token counts, with truncation and token budget reports built on them.

``with_token_counts`` is the only pass that needs the tokenizer. Persist its result: truncation and
budget reports are then native Spark expressions over ``prefix_tokens``, with no re-encoding.
"""

from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from careloom.llm.arrays import from_binaries, to_binary_array, to_list_array
from careloom.llm.columns import unique_column_name
from careloom.llm.prefix_bpe import PrefixCounter, get_special_tokens
from careloom.llm.texts import dictionary_encode, stream_texts, text_or_empty

# A worker clears its token count cache once the cached words exceed this many bytes.
MAX_CACHE_BYTES = 10 << 20

_WHITESPACE = " \t\n\x0b\x0c\r"


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, whose entry k counts the tokens in the first k characters of ``text``.

    The last entry is also added as ``n_tokens``. Each count matches the ``tokenizers`` library on
    that prefix alone, with special tokens counted as one token and none inserted. Counts are not
    monotonic, since a whole word often has fewer tokens than its prefix.

    Null or empty text yields ``[0]``. Time and memory are linear in text length, even for long
    words or runs of combining marks. Duplicate rows are kept and empty input gives empty output.
    Other columns pass through, nulls included, unless they share a name with an output column.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    boundary_table = _build_word_boundary_table(get_special_tokens(definition))

    def count_tokens(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        cache = state.setdefault("memory", _WordCache(state["definition"]))
        return _count_prefix_tokens(texts, boundary_table, cache)

    counts_df = docs.withColumn(
        "prefix_tokens", stream_texts(count_tokens, "array<int>")
    )
    return counts_df.withColumn("n_tokens", _total_tokens())


def tokens_in_prefix(chars: Column | int) -> Column:
    """Look up the token count of the first ``chars`` characters, clamped to the text length."""
    index = least(greatest(lit(chars), lit(0)), size("prefix_tokens") - 1)
    return get("prefix_tokens", index.cast("int"))


def chars_within_budget(budget: Column | int, whole_words: bool = False) -> Column:
    """Return the length of the longest prefix whose ``prefix_tokens`` count is within ``budget``.

    With ``whole_words``, it must end before whitespace or at the text's end. Return 0 if none fits.
    """

    def length_if_within_budget(count: Column, length: Column) -> Column:
        return when(count <= budget, length)

    def length_if_word_boundary(length: Column, next_char: Column) -> Column:
        return when(next_char.isNull() | next_char.isin(*_WHITESPACE), length)

    lengths = transform("prefix_tokens", length_if_within_budget)
    if whole_words:
        lengths = zip_with(lengths, split(text_or_empty(), ""), length_if_word_boundary)
    return coalesce(array_max(lengths), lit(0))


def truncate_to_budget(
    counts_df: DataFrame, budget: Column | int, whole_words: bool = False
) -> DataFrame:
    """Truncate each ``text`` and its token counts to the length given by ``chars_within_budget``.

    Null text stays null. All rows are kept and other columns are unchanged.
    """
    length_col = unique_column_name(counts_df, "kept")
    updates = {
        "text": substring("text", 1, col(length_col)),
        "prefix_tokens": F.slice("prefix_tokens", 1, col(length_col) + 1),
    }
    truncated = counts_df.withColumn(
        length_col, _truncated_length(budget, whole_words)
    ).withColumns(updates)
    return truncated.withColumn("n_tokens", _total_tokens()).drop(length_col)


def build_budget_report(
    counts_df: DataFrame, budgets: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Report the effect of truncation for each document group and ``budget``.

    The metrics are ``documents``, ``truncated``, ``tokens_kept``, ``tokens_lost`` and
    ``chars_lost``. They are partially aggregated in each task, so groups can be any size.
    """

    def build_budget_struct(budget: int) -> Column:
        return struct(
            lit(budget).alias("budget"), _truncated_length(budget).alias("chars")
        )

    tokens_kept = tokens_in_prefix(col("chars"))
    total_chars = size("prefix_tokens") - 1
    return (
        counts_df.select(
            *by, "prefix_tokens", inline(F.array(*map(build_budget_struct, budgets)))
        )
        .groupBy(*by, "budget")
        .agg(
            F.count("*").alias("documents"),
            count_if(col("chars") < total_chars).alias("truncated"),
            F.sum(tokens_kept).alias("tokens_kept"),
            F.sum(_total_tokens() - tokens_kept).alias("tokens_lost"),
            F.sum(total_chars - col("chars")).alias("chars_lost"),
        )
    )


def _total_tokens() -> Column:
    return element_at("prefix_tokens", -1).cast("bigint")


def _truncated_length(budget: Column | int, whole_words: bool = False) -> Column:
    """Like ``chars_within_budget``, but skip the search in the common case that the text fits."""
    full_length = when(_total_tokens() <= budget, size("prefix_tokens") - 1)
    return full_length.otherwise(chars_within_budget(budget, whole_words))


class _WordCache(dict):
    """Cache of each word's per-character token count deltas, packed as 32-bit integers."""

    def __init__(self, definition: str) -> None:
        self._definition, self._n_bytes = definition, 0

    @cached_property
    def _counter(self) -> PrefixCounter:
        return PrefixCounter(self._definition)

    def __missing__(self, word: bytes) -> bytes:
        if self._n_bytes > MAX_CACHE_BYTES:
            self.clear()
            self._n_bytes = 0
        self._n_bytes += len(word)
        counts = self._counter.counts(word.decode(errors="replace"))
        return self.setdefault(word, array("i", map(sub, counts[1:], counts)).tobytes())


def _build_word_boundary_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that can be split without changing the token counts."""
    is_space, is_alphanumeric, is_ascii = (
        np.array([predicate(bytes([byte])) for byte in range(256)])
        for predicate in (bytes.isspace, bytes.isalnum, bytes.isascii)
    )
    boundary_table = is_space | np.outer(is_alphanumeric, is_ascii & ~is_alphanumeric)
    for token in special_tokens:
        for first, second in pairwise(token.encode()):
            boundary_table[first, second] = False
    return boundary_table.ravel()


def _count_prefix_tokens(
    texts: pa.Array, boundary_table: np.ndarray, cache: _WordCache
) -> pa.Array:
    data, offsets = from_binaries(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    word_ids, words = dictionary_encode(to_binary_array(data, word_offsets))
    word_deltas = list(map(cache.__getitem__, words.to_numpy(zero_copy_only=False)))
    deltas, delta_offsets = from_binaries(
        pa.array(word_deltas, pa.large_binary()).take(word_ids)
    )
    row_offsets = delta_offsets[np.searchsorted(word_offsets, offsets)] // 4
    counts = np.insert(deltas.view(np.int32), row_offsets[:-1], 0).cumsum(
        dtype=np.int32
    )
    row_offsets += np.arange(len(row_offsets))
    return to_list_array(
        counts - np.repeat(counts[row_offsets[:-1]], np.diff(row_offsets)), row_offsets
    )
