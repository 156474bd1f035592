"""Quality rules that reject short and repetitive documents using a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array, so each interval of its
longest-common-prefix (LCP) array is a repeated passage. The spans of the maximal repeats are
merged, and thresholds apply to the fraction of the text they cover and to the longest repeat.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from careloom.llm.arrays import (
    from_binaries,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from careloom.llm.columns import with_struct_fields
from careloom.llm.texts import map_texts, dictionary_encode, split_words

SYMBOLS = b"#*$%&|<>"

_METRICS_TYPE = """struct<
    n_words:bigint, word_chars:bigint, n_symbols:bigint, n_dup_lines:bigint,
    n_repeat_words:bigint, n_passage_words:bigint, longest_repeat:bigint,
    repeated_passages:array<struct<start:bigint, end:bigint>>>"""

# Sorting is fastest when a slice's arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``phrase_words`` and ``passage_words`` are minimum repeat lengths."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 5
    max_passage_percent: int = 35
    max_repeat_words: int = 50


def with_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's full ``text``, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``, ``n_passage_words``: words inside repeated phrases and passages. Every
      occurrence counts, including the first, and occurrences may overlap.
    - ``longest_repeat`` in words, and ``repeated_passages``, the merged spans as word indices.
    - ``base_failed``: too short, or too many words in repeated phrases. ``kept``: passes all rules.

    Null or empty text scores 0 on every metric and is not kept. Memory use is O(n log r) for n
    words and a longest repeat of r. Rows are evaluated independently, so duplicates are preserved
    and empty input returns no rows. Other columns pass through unchanged, including nulls, unless
    a new column of the same name replaces them.
    """
    metrics = map_texts(
        partial(_compute_metrics, rules=rules), _METRICS_TYPE, slice_bytes=_SLICE_BYTES
    )
    num_words = col("n_words")
    base_failed = (num_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_phrase_percent * num_words
    )
    within_limits = (
        100 * col("n_passage_words") <= rules.max_passage_percent * num_words
    ) & (col("longest_repeat") <= rules.max_repeat_words)
    flags = {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    return with_struct_fields(docs, metrics).withColumns(flags)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a sequence that ends in a unique sentinel.

    ``lcp[i]`` is the common prefix length of suffixes ``order[i - 1]`` and ``order[i]``. Uses prefix
    doubling, re-sorting only the suffixes that are still tied at each step. The LCP values are then
    recovered from the saved ranks, one bit per step.
    """
    size = len(symbols)
    order = np.argsort(symbols)
    positions, keys = np.arange(size), symbols[order]
    rank, ranks_by_step = np.zeros(size, np.int32), []
    while len(positions):
        is_run_start = run_start_mask(keys)
        rank[order[positions]] = np.maximum.accumulate(positions * is_run_start)
        positions = positions[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = order[positions]
        keys = (
            rank[tied].astype(np.int64) * size + rank[tied + (1 << len(ranks_by_step))]
        )
        key_order = np.argsort(keys)
        order[positions], keys = tied[key_order], keys[key_order]
        ranks_by_step.append(rank.copy())

    match_indices = np.flatnonzero(~run_start_mask(symbols[order]))
    left = order[match_indices - 1]
    right = order[match_indices]
    match_lengths = np.ones(len(match_indices), np.int64)
    for step, rank in reversed(list(enumerate(ranks_by_step[:-1]))):
        match_lengths += (rank[left + match_lengths] == rank[right + match_lengths]) * (
            1 << step
        )
    lcp = np.zeros(size, np.int64)
    lcp[match_indices] = match_lengths
    return order, lcp


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.Array:
    words, offsets = split_words(texts)
    padded_offsets = offsets + np.arange(len(offsets))
    repeat_lengths = _repeat_lengths(words, offsets)
    phrase_mask = _repeat_coverage_mask(repeat_lengths, rules.phrase_words)
    passage_mask = _repeat_coverage_mask(repeat_lengths, rules.passage_words)
    return to_struct_array(
        n_words=np.diff(offsets),
        word_chars=row_sums(pc.utf8_length(words).to_numpy(), offsets),
        n_symbols=_count_symbols(texts),
        n_dup_lines=_count_repeated_lines(texts),
        n_repeat_words=row_sums(phrase_mask, padded_offsets),
        n_passage_words=row_sums(passage_mask, padded_offsets),
        longest_repeat=np.maximum.reduceat(repeat_lengths, padded_offsets[:-1]),
        repeated_passages=_mask_to_spans(passage_mask, padded_offsets),
    )


def _repeat_lengths(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each word, with a 0 after each text.

    This is the depth of the innermost LCP interval containing the word's suffix. Each text gets its
    own alphabet and end sentinel, so all texts can share one suffix array.
    """
    word_codes, distinct_words = dictionary_encode(words)
    alphabet_size = len(distinct_words) + 1
    sentinels = np.arange(1, len(offsets)) * alphabet_size - 1
    symbols = np.insert(
        offsets_to_row_indices(offsets) * alphabet_size + word_codes,
        offsets[1:],
        sentinels,
    )
    order, lcp = build_suffix_array(symbols)
    lengths = np.empty_like(lcp)
    lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths


def _repeat_coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by maximal repeats of at least ``min_length`` words.

    A repeat is not maximal if it is just a suffix of the repeat starting one word earlier.
    """
    maximal_starts = np.flatnonzero(
        (lengths >= min_length) & (lengths >= np.roll(lengths, 1))
    )
    ends = np.zeros_like(lengths)
    ends[maximal_starts] = maximal_starts + lengths[maximal_starts]
    return np.maximum.accumulate(ends) > np.arange(len(lengths))


def _mask_to_spans(mask: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    span_offsets = np.searchsorted(starts, row_offsets)
    row_starts = row_offsets[offsets_to_row_indices(span_offsets)]
    return to_list_array(
        to_struct_array(start=starts - row_starts, end=ends - row_starts), span_offsets
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = from_binaries(texts)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets))


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    line_codes, distinct_lines = dictionary_encode(lines.flatten())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy()[
            line_codes
        ]
        > 0
    )
    keys = np.sort(
        (
            offsets_to_row_indices(lines.offsets.to_numpy()) * len(distinct_lines)
            + line_codes
        )[has_word]
    )
    return np.bincount(
        keys[~run_start_mask(keys)] // len(distinct_lines), minlength=len(texts)
    )
