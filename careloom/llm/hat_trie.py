"""A vectorized HAT-trie for counting short paths of word ids within a single task.

The structure follows Askitis and Sinha. Paths are stored in small hash tables (*containers*), each
covering a range of leading ids. An oversized container splits its range. Once it covers a single
id it *bursts*: a trie node replaces it, and that id is no longer stored per path. The trie is
therefore deep only under frequent prefixes, and every table fits in the CPU cache.

Paths are stored as the columns of a matrix, with one row per depth.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from careloom.llm.arrays import sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ID_UPPER_BOUND = 1 << 31


class Paths(NamedTuple):
    """Paths of ids and their occurrence counts."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, batches: list["Paths"]) -> "Paths":
        """Concatenate batches of equal-length paths."""
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in zip(*batches)))

    def take(self, indices: np.ndarray) -> "Paths":
        """Return the paths at the given indices."""
        return Paths(self.ids.take(indices, axis=1), self.counts[indices])


def update_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each sequence's running hash."""
    product = (hashes ^ values.astype(np.uint64)) * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)


class Container:
    """A linear-probing hash table that maps paths to counts. A count of 0 marks an empty slot."""

    def __init__(self, width: int) -> None:
        self._table = Paths(np.zeros((width, 0), np.int32), np.zeros(0, np.int64))
        self.size = self.total = 0

    def add(self, paths: Paths) -> None:
        """Add a batch of paths, summing the counts of duplicates."""
        self.total += int(paths.counts.sum())
        min_capacity = 2 * self.size + 3 * len(paths.counts) // 2 + 1
        if min_capacity > len(self._table.counts):
            paths = Paths.joined([self.paths(), paths])
            slots = 1 << min_capacity.bit_length()
            self._table = Paths(
                np.zeros((len(paths.ids), slots), np.int32), np.zeros(slots, int)
            )
        self._insert(paths)
        self.size = int(np.count_nonzero(self._table.counts))

    def paths(self) -> Paths:
        """Return the distinct paths and their counts."""
        return self._table.take(np.flatnonzero(self._table.counts))

    def _insert(self, paths: Paths) -> None:
        """Insert paths by vectorized probing. If several hit one empty slot, the last write wins."""
        (stored_ids, counts), hashes = self._table, np.zeros(
            len(paths.counts), np.uint64
        )
        for ids in paths.ids:
            hashes = update_hashes(hashes, ids)
        slots = hashes.view(np.int64) & len(counts) - 1
        while len(slots):
            free = np.flatnonzero(counts[slots] == 0)
            is_match = np.ones(len(slots), bool)
            for row, ids in zip(stored_ids, paths.ids):
                row[slots[free]] = ids[free]
                is_match &= row[slots] == ids
            np.add.at(counts, slots, paths.counts * is_match)
            collisions = np.flatnonzero(~is_match)
            paths = paths.take(collisions)
            slots = slots[collisions] + 1 & len(counts) - 1


class Trie:
    """A trie node. Each child covers the leading ids from its lower bound up to the next child's.

    A container holds at most ``burst_size`` paths; ``burst_size`` must be at least 1.
    """

    def __init__(self, width: int, burst_size: int) -> None:
        self._width, self._burst_size = width, burst_size
        self.bounds = [0]
        self.children: list[Container | Trie] = [Container(width)]

    @property
    def size(self) -> int:
        """The number of distinct paths."""
        return sum(child.size for child in self.children)

    @property
    def total(self) -> int:
        """The sum of all counts."""
        return sum(child.total for child in self.children)

    def add(self, paths: Paths) -> None:
        """Add a batch of paths, summing the counts of duplicates."""
        child_idx = np.searchsorted(self.bounds, paths.ids[0], "right") - 1
        order = np.argsort(
            child_idx.astype(np.min_scalar_type(len(self.bounds))), kind="stable"
        )
        offsets = sizes_to_offsets(np.bincount(child_idx, minlength=len(self.bounds)))
        # Iterate in reverse, because splitting a child shifts the indices of later children.
        for i in np.flatnonzero(np.diff(offsets))[::-1]:
            child = self.children[i]
            child_paths = paths.take(order[offsets[i] : offsets[i + 1]])
            if isinstance(child, Trie):
                child.add(Paths(child_paths.ids[1:], child_paths.counts))
                continue
            child.add(child_paths)
            if child.size > self._burst_size:
                self._split(i)

    def paths(self) -> Paths:
        """Return the distinct paths and their counts."""
        return Paths.joined([self._paths_under(i) for i in range(len(self.children))])

    def evict(self, keep: int) -> Paths:
        """Evict whole subtrees until at most ``keep`` paths remain, and return the evicted paths.

        Subtrees with the lowest mean count per path go first, since retaining them saves the least.
        """
        evicted = [Container(self._width).paths()]
        remaining = self.size
        mean_counts = [child.total / max(child.size, 1) for child in self.children]
        for i in np.argsort(mean_counts, kind="stable"):
            if remaining > keep:
                remaining -= self.children[i].size
                evicted.append(self._paths_under(i))
                self.children[i] = Container(self._width)
        return Paths.joined(evicted)

    def _paths_under(self, index: int) -> Paths:
        ids, counts = self.children[index].paths()
        if isinstance(self.children[index], Trie):
            ids = np.vstack([np.full(len(counts), self.bounds[index], np.int32), ids])
        return Paths(ids, counts)

    def _split(self, index: int) -> None:
        low, high = [*self.bounds, _ID_UPPER_BOUND][index : index + 2]
        partitions = list(self._children_for(self.children[index].paths(), low, high))
        self.bounds[index : index + 1], self.children[index : index + 1] = zip(
            *partitions
        )

    def _children_for(self, paths: Paths, low: int, high: int) -> Iterator[tuple]:
        """Yield (lower bound, child) pairs for distinct paths with leading ids in [low, high)."""
        keys = paths.ids[0]
        if len(keys) <= self._burst_size:
            child = Container(self._width)
            child.add(paths)
            yield low, child
        elif high - low == 1:
            child = Trie(self._width - 1, self._burst_size)
            child.add(Paths(paths.ids[1:], paths.counts))
            yield low, child
        else:
            pivot = max(
                int(np.partition(keys, len(keys) // 2)[len(keys) // 2]), low + 1
            )
            yield from self._children_for(
                paths.take(np.flatnonzero(keys < pivot)), low, pivot
            )
            yield from self._children_for(
                paths.take(np.flatnonzero(keys >= pivot)), pivot, high
            )
