"""Exact counts of frequent words and phrases per language, with a single shuffle of the corpus.

Each task inserts the n-gram starting at every word position into a HAT-trie as one path, so a
phrase's count is the sum over its subtree. When the trie is full, whole subtrees are spilled as
sorted runs, which Spark shuffles by prefix partition to be merged.

The first word of a path is tagged with its language, so the trie needs no separate language level.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from careloom.llm.arrays import (
    from_binaries,
    sizes_to_offsets,
    slice_by_size,
    to_binary_array,
)
from careloom.llm.hat_trie import Paths, Trie
from careloom.llm.sorted_runs import (
    RUN_SCHEMA,
    Vocabulary,
    merge_runs,
    read_runs,
    write_runs,
)
from careloom.llm.texts import dictionary_encode, text_or_empty, slice_texts

UNKNOWN_LANGUAGE = "und"

# Phrases never span a phrase delimiter. Word delimiters only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

# Separates a first word from its language tag. It is a phrase delimiter, so no word contains it.
_LANGUAGE_MARKER = b"\n"

# A prefix is hot if it would fill a quarter of a partition and accounts for at least this fraction
# of all paths. This bounds the number of hot prefixes per length, as they are sent to every task.
MIN_HOT_SHARE = 2**-14

_PARTITIONS_PER_TASK = 4
_COUNT_COLUMNS = ["lang", "phrase", "count"]


@dataclass(frozen=True)
class CountingLimits:
    """Memory and task size limits. None of them affects the resulting counts.

    Attributes:
        burst_size: Maximum number of paths in one trie container.
        trie_paths: Path count above which a task spills half of its trie.
        trie_bytes: Vocabulary size above which a task spills everything and resets its word IDs.
        partition_bytes: Bytes of input text per prefix partition.
        merge_bytes: Maximum bytes of words merged at once. Larger partitions are merged in chunks,
            and Spark sums the partial counts.
        sample_bytes: Approximate bytes of text sampled to detect hot prefixes.
    """

    burst_size: int = 1 << 15
    trie_paths: int = 1 << 20
    trie_bytes: int = 4 << 20
    partition_bytes: int = 4 << 20
    merge_bytes: int = 12 << 20
    sample_bytes: int = 8 << 20


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases seen at least ``min_count`` times.

    ASCII letters are lowercased. A phrase is one to ``max_words`` consecutive words with no
    ``PHRASE_DELIMITERS`` between them, joined by spaces; overlapping occurrences are all counted.
    The empty phrase holds the total word count of its language, even if below ``min_count``.

    Null text is treated as empty and a null ``lang`` as ``und``. Texts are not truncated and rows
    are not deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    runs = build_prefix_runs(texts, max_words, limits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_partition(batches, max_words, min_count, limits.merge_bytes)

    return (
        runs.groupBy("partition")
        .applyInArrow(merge, "lang binary, phrase binary, count bigint")
        .groupBy(*(col(name).cast("string").alias(name) for name in ("lang", "phrase")))
        .agg(F.sum("count").alias("count"))
        .filter((col("count") >= min_count) | (col("phrase") == ""))
    )


def build_prefix_runs(
    texts: DataFrame, max_words: int, limits: CountingLimits
) -> DataFrame:
    """Build sorted runs from ``lang`` and ``text``, repartitioned by prefix partition."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    min_partitions = (
        _PARTITIONS_PER_TASK * texts.sparkSession.sparkContext.defaultParallelism
    )
    partitions = max(math.ceil(total_bytes / limits.partition_bytes), min_partitions)
    sample = texts.sample(min(limits.sample_bytes / total_bytes, 1.0), seed=0)
    hot_prefixes = _find_hot_prefixes(
        sample, max_words, max(0.25 / partitions, MIN_HOT_SHARE)
    )
    spill = partial(_spill_sorted_runs, max_words, limits, hot_prefixes, partitions)
    num_tasks = math.ceil(partitions / _PARTITIONS_PER_TASK)
    return texts.mapInArrow(spill, RUN_SCHEMA).repartition(num_tasks, "partition")


def _extract_paths(
    batch: pa.RecordBatch, max_words: int, vocabulary: Vocabulary
) -> Paths:
    """Return the n-gram path starting at each word, truncated at the end of its phrase."""
    words, row_indices, segment_ids = _split(batch["text"])
    word_codes, distinct_words = dictionary_encode(words)
    lang_codes, distinct_langs = dictionary_encode(batch["lang"].cast(pa.binary()))
    pair_codes, pairs = dictionary_encode(
        pa.array(lang_codes[row_indices].astype(int) << 32 | word_codes)
    )
    pairs = pairs.to_numpy()
    tagged_words = pc.binary_join_element_wise(
        distinct_words.take(pairs & 0xFFFFFFFF),
        distinct_langs.take(pairs >> 32),
        _LANGUAGE_MARKER,
    )
    vocab_ids = vocabulary.number(pa.concat_arrays([distinct_words, tagged_words]))
    ids = np.zeros((max_words, len(words)), np.int32)
    untagged_ids = vocab_ids[word_codes]
    ids[0] = vocab_ids[len(distinct_words) :][pair_codes]
    for depth in range(1, max_words):
        ids[depth, :-depth] = untagged_ids[depth:] * (
            segment_ids[depth:] == segment_ids[:-depth]
        )
    return Paths(ids, np.ones(len(words), np.int64))


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words with their row indices and the IDs of their phrase-delimited segments."""
    data, offsets = from_binaries(pc.ascii_lower(texts))
    lookup = bytes(
        (byte in WORD_DELIMITERS) + 2 * (byte in PHRASE_DELIMITERS)
        for byte in range(256)
    )
    byte_classes = np.frombuffer(data.tobytes().translate(lookup), np.uint8)
    in_word = byte_classes == 0
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[offsets] = True
    starts = np.flatnonzero(in_word & follows_boundary[:-1])
    precedes_boundary = np.append(~in_word, True)
    precedes_boundary[offsets] = True
    ends = np.flatnonzero(in_word & precedes_boundary[1:]) + 1

    def count_preceding(boundaries: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(starts, boundaries), minlength=len(starts) + 1
        ).cumsum()[:-1]

    row_indices = count_preceding(offsets[1:])
    words = to_binary_array(data[in_word], sizes_to_offsets(ends - starts))
    return (
        words,
        row_indices,
        row_indices + count_preceding(np.flatnonzero(byte_classes == 2)),
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in slice_texts(batch["text"]))


def _find_hot_prefixes(sample: DataFrame, max_words: int, min_share: float) -> pa.Array:
    """Return hashes of prefixes covering ``min_share`` of paths, up to ``1 / min_share`` per length."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            vocabulary = Vocabulary()
            ids, _ = _extract_paths(batch, max_words, vocabulary)
            for hashes in vocabulary.prefix_hashes(ids[:-1]):
                prefixes, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"prefix": prefixes, "count": counts})

    partial_counts = sample.mapInArrow(count_prefixes, "prefix bigint, count bigint")
    prefix_counts = partial_counts.groupBy("prefix").agg(F.sum("count").alias("count"))
    num_paths = prefix_counts.agg(F.sum("count") / max(max_words - 1, 1)).scalar()
    hot_prefixes = (
        prefix_counts.filter(col("count") >= min_share * num_paths)
        .select("prefix")
        .toArrow()
    )
    return hot_prefixes["prefix"].combine_chunks()


def _spill_sorted_runs(
    max_words: int,
    limits: CountingLimits,
    hot: pa.Array,
    partitions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary, trie = Vocabulary(), Trie(max_words, limits.burst_size)

    def spill_to_size(max_size: int) -> Iterator[pa.RecordBatch]:
        while trie.size > max_size:
            evicted = trie.evict(keep=max(trie.size - limits.trie_paths // 2 - 1, 0))
            yield write_runs(evicted, vocabulary, hot, partitions)

    for batch in _slice_batches(batches):
        ids, counts = _extract_paths(batch, max_words, vocabulary)
        for start in range(0, len(counts), limits.trie_paths):
            chunk = slice(start, start + limits.trie_paths)
            trie.add(Paths(ids[:, chunk], counts[chunk]))
            yield from spill_to_size(limits.trie_paths)
        if vocabulary.words.nbytes > limits.trie_bytes:
            yield from spill_to_size(0)
            vocabulary, trie = Vocabulary(), Trie(max_words, limits.burst_size)
    yield from spill_to_size(0)


def _merge_partition(
    batches: Iterator[pa.RecordBatch], max_words: int, min_count: int, merge_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's runs. Rare phrases can only be dropped if it fits in a single merge."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["words"]).to_numpy()
        for chunk in slice_by_size(sizes, merge_bytes):
            if buffered and buffered_bytes + sizes[chunk].sum() > merge_bytes:
                min_count = 1
                yield from _extract_phrase_counts(
                    pa.concat_batches(buffered), max_words, min_count
                )
                buffered, buffered_bytes = [], 0
            buffered.append(batch[chunk])
            buffered_bytes += sizes[chunk].sum()
    yield from _extract_phrase_counts(pa.concat_batches(buffered), max_words, min_count)


def _extract_phrase_counts(
    batch: pa.RecordBatch, max_words: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    runs = read_runs(batch, max_words)

    def decode_prefixes(prefixes: Paths) -> pa.Table:
        tagged_words, *remaining_words = map(runs.spelling.take, prefixes.ids)
        word_and_lang = pc.split_pattern(tagged_words, _LANGUAGE_MARKER, max_splits=1)
        phrase = pc.binary_join_element_wise(
            pc.list_element(word_and_lang, 0), *remaining_words, b" "
        )
        return pa.table(
            [pc.list_element(word_and_lang, 1), phrase, prefixes.counts], _COUNT_COLUMNS
        )

    for prefixes, frequent in merge_runs(runs, min_count):
        yield from decode_prefixes(prefixes.take(frequent)).to_batches()
        if len(prefixes.ids) == 1:
            lang, total = (
                decode_prefixes(prefixes)
                .group_by("lang", False)
                .aggregate([("count", "sum")])
            )
            empty_phrase = pa.repeat(b"", len(lang))
            yield from pa.table(
                [lang, empty_phrase, total], _COUNT_COLUMNS
            ).to_batches()
