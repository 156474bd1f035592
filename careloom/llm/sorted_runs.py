"""Shuffle format for word path (n-gram) counts: sorted runs, partitioned by prefix.

Word ids are local to the task that assigned them, so a run stores the words themselves, and counts
are exact regardless of hash collisions. Paths are sorted by the byte order of their words and
front-coded: each omits the leading words it shares with the previous path. Short paths are padded
with the empty word.

A path is partitioned by its shortest prefix that is not *hot*. All paths under that prefix are
therefore colocated in one partition, while those under a hot prefix are spread across partitions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from careloom.llm.arrays import (
    from_binaries,
    from_varints,
    sizes_to_offsets,
    run_start_mask,
    to_binary_array,
    to_varints,
)
from careloom.llm.hat_trie import Paths, update_hashes
from careloom.llm.texts import dictionary_encode

# ``hot_words`` is the hot prefix length of a run's paths. ``shared`` and ``counts`` hold one varint
# per path, and ``sizes`` holds one per word stored in ``words``.
RUN_SCHEMA = "partition bigint, hot_words bigint, shared binary, counts binary, sizes binary, words binary"


class Runs(NamedTuple):
    """Decoded runs: the paths, each path's hot prefix length, and the id-to-word dictionary."""

    paths: Paths
    hot_words: np.ndarray
    spelling: pa.Array


class Vocabulary:
    """Task-local word ids, assigned in first-seen order. The empty word has id 0."""

    def __init__(self) -> None:
        self.words = pa.array([b""])
        self._hashes = np.zeros(1, np.uint64)

    def number(self, words: pa.Array) -> np.ndarray:
        """Return the ids of ``words``, adding unseen words to the vocabulary."""
        n_known = len(self.words)
        ids, self.words = dictionary_encode(pa.concat_arrays([self.words, words]))
        new_words = self.words[n_known:].to_numpy(zero_copy_only=False)
        self._hashes = np.append(
            self._hashes, np.fromiter(map(xxh3_64_intdigest, new_words), np.uint64)
        )
        return ids[n_known:]

    def prefix_hashes(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every path's prefix hash for each length from 1. Hashes are stable across tasks."""
        hashes = np.zeros(ids.shape[1], np.uint64)
        for row in ids:
            hashes = update_hashes(hashes, self._hashes[row])
            yield hashes.view(np.int64)


def write_runs(
    paths: Paths, vocabulary: Vocabulary, hot_hashes: pa.Array, n_partitions: int
) -> pa.RecordBatch:
    """Serialize distinct paths as sorted runs. ``hot_hashes`` identifies the hot prefixes."""
    width = len(paths.ids)
    dictionary = vocabulary.words.cast(pa.large_binary())
    hot_words = np.zeros(len(paths.counts), np.int64)
    partition_ids = np.zeros_like(hot_words)
    for depth, hashes in enumerate(vocabulary.prefix_hashes(paths.ids)):
        is_pending = hot_words == depth
        partition_ids[is_pending] = hashes[is_pending] % n_partitions
        if depth + 1 < width:
            hot_words[is_pending] += np.asarray(
                pc.is_in(hashes[is_pending], hot_hashes)
            )

    run_ids = partition_ids * width + hot_words
    ranks = _rank_by_bytes(dictionary)
    order = _lexsort_columns([run_ids, *(ranks[row] for row in paths.ids)])
    (ids, counts), run_ids = paths.take(order), run_ids[order]
    is_run_start = run_start_mask(run_ids)
    is_suffix = np.logical_or.accumulate(
        [run_start_mask(row) | is_run_start for row in ids]
    )
    suffix_lengths = is_suffix.sum(axis=0)
    data, word_offsets = from_binaries(dictionary.take(ids.T[is_suffix.T]))
    run_path_offsets = np.append(np.flatnonzero(is_run_start), len(run_ids))
    run_word_offsets = sizes_to_offsets(suffix_lengths)[run_path_offsets]
    return pa.record_batch(
        {
            "partition": run_ids[is_run_start] // width,
            "hot_words": run_ids[is_run_start] % width,
            "shared": _encode_varint_rows(width - suffix_lengths, run_path_offsets),
            "counts": _encode_varint_rows(counts, run_path_offsets),
            "sizes": _encode_varint_rows(np.diff(word_offsets), run_word_offsets),
            "words": to_binary_array(data, word_offsets[run_word_offsets]),
        }
    )


def read_runs(runs: pa.RecordBatch, width: int) -> Runs:
    """Deserialize runs and concatenate their paths, using one dictionary for all their words."""
    shared_lengths, run_path_offsets = from_varints(runs["shared"])
    words = to_binary_array(
        from_binaries(runs["words"])[0],
        sizes_to_offsets(from_varints(runs["sizes"])[0]),
    )
    word_ids, dictionary = dictionary_encode(words)
    starts = sizes_to_offsets(width - shared_lengths)[:-1] - shared_lengths
    ids = []
    for depth in range(width):
        is_suffix = shared_lengths <= depth
        ids.append(word_ids[starts[is_suffix] + depth][np.cumsum(is_suffix) - 1])
    paths = Paths(np.array(ids), from_varints(runs["counts"], np.int64)[0])
    return Runs(
        paths,
        np.repeat(runs["hot_words"].to_numpy(), np.diff(run_path_offsets)),
        dictionary,
    )


def merge_runs(runs: Runs, min_count: int) -> Iterator[tuple[Paths, np.ndarray]]:
    """For each length from 1, yield prefixes with summed counts and the candidate prefix indices.

    A prefix is a frequent candidate if it reaches ``min_count``, or if it is hot and so has partial
    counts in other partitions. Paths under any other prefix are pruned.
    """
    (ids, counts), ranks = runs.paths, _rank_by_bytes(runs.spelling)
    is_word = pc.binary_length(runs.spelling).to_numpy() > 0
    active = np.arange(len(counts))
    parents = np.zeros(len(counts), np.int64)
    for depth, row in enumerate(ids):
        has_word = is_word[row[active]]
        active = active[has_word]
        keys = parents[has_word] * len(ranks) + ranks[row[active]]
        # Each run is already sorted by these keys, so the stable sort only has to merge the runs.
        order = np.argsort(keys, kind="stable")
        active = active[order]
        is_first = run_start_mask(keys[order])
        first_idx = active[is_first]
        nodes = np.cumsum(is_first) - 1
        totals = np.add.reduceat(counts[active], np.flatnonzero(is_first))
        is_candidate = (totals >= min_count) | (depth < runs.hot_words[first_idx])
        yield Paths(ids[: depth + 1].take(first_idx, axis=1), totals), np.flatnonzero(
            is_candidate
        )
        active = active[is_candidate[nodes]]
        parents = nodes[is_candidate[nodes]]


def _rank_by_bytes(words: pa.Array) -> np.ndarray:
    return pc.rank(words).to_numpy().astype(np.int64) - 1


def _lexsort_columns(columns: list[np.ndarray]) -> np.ndarray:
    """Argsort lexicographically, faster than ``np.lexsort``, by packing columns into 62-bit keys."""
    keys = columns[0]
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bits > 62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bits | column
    return np.argsort(keys)


def _encode_varint_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    data, ends = from_binaries(to_varints(values))
    return to_binary_array(data, ends[offsets])
