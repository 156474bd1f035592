"""Candidate filters for an exact Jaccard join over word sets, based on Xiao, Wang, Lin and Yu.

With each set sorted rarest word first, two similar sets share a word in their prefixes (*prefix
filter*), that word appears early enough in both (*positional filter*), and their sizes are close
(*length filter*). A parity bitmap per set also gives a lower bound on their symmetric difference.
None of the filters produces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from careloom.llm.arrays import concat_ranges, run_start_mask, slice_by_size
from careloom.llm.tiles import union_components

# Posting for one word of a line's prefix: word hash, position, set size and line identifiers.
POSTING_DTYPE = np.dtype(
    [
        ("word", "<u4"),
        ("place", "<i4"),
        ("size", "<i4"),
        ("line_no", "<i4"),
        ("id", "<i8"),
    ]
)

# Sets are compared within size bands. This is the first upper bound, which doubles with each band.
_FIRST_BAND = 64
_MAX_BITMAP_WORDS = 128

# Once a cluster has this many lines, pairwise comparisons within it are skipped.
_LARGE_CLUSTER_SIZE = 32
_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Jaccard:
    """Integer filter bounds for a Jaccard similarity threshold of ``shared / whole``."""

    shared: int
    whole: int

    @classmethod
    def at_least(cls, similarity: float) -> "Jaccard":
        """Build the bounds for a threshold from 0.5 to 1, with three decimals of precision."""
        if not 0.5 <= similarity <= 1:
            raise ValueError(f"similarity must be from 0.5 to 1, not {similarity}")
        return cls(*Fraction(similarity).limit_denominator(1000).as_integer_ratio())

    def overlap(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the minimum overlap two sets need to meet the threshold."""
        return -(-self.shared * (size + other_size) // (self.shared + self.whole))

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of ``size`` words."""
        return -(-self.shared * size // self.whole)

    def largest_partner(self, size: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that shares at most ``max_overlap`` words."""
        return max_overlap * (self.shared + self.whole) // self.shared - size

    def holds(self, left: frozenset, right: frozenset) -> bool:
        """Return whether two sets meet the similarity threshold."""
        min_overlap = self.overlap(len(left), len(right))
        return min_overlap <= min(len(left), len(right)) and min_overlap <= len(
            left & right
        )

    def prefix_lengths(self, sizes: np.ndarray, band: int) -> np.ndarray:
        """Return each set's prefix length in a band. Pairs are compared in the larger set's band."""
        own_band = get_size_band(sizes)
        max_band = get_size_band(self.largest_partner(sizes, sizes))
        min_overlap = np.where(
            own_band == band, self.smallest_partner(sizes), self.overlap(sizes, sizes)
        )
        return np.where(
            (sizes > 0) & (own_band <= band) & (band <= max_band),
            sizes - min_overlap + 1,
            0,
        )

    def bitmap_words(self, band: int) -> int:
        """Return a bitmap width, in 64-bit words, that clearly separates unrelated and similar sets."""
        max_size = _FIRST_BAND << band
        max_difference = 2 * (max_size - self.overlap(max_size, max_size))
        return min((5 * max_difference // 2 + 28) // 64 + 1, _MAX_BITMAP_WORDS)


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band index for each set size."""
    return np.frexp(np.maximum(sizes - 1, 0) // _FIRST_BAND)[1]


def link_candidates(
    postings: np.ndarray, bitmaps: np.ndarray, band: int, jaccard: Jaccard
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster postings so that any two that share a word and pass all filters get the same label.

    Return the labels and a mask of the postings that belong to large clusters.
    """
    keys = postings["word"].astype(np.int64) << 8 | postings["size"] >> band
    order = np.argsort(keys << 20 | (bitmaps[:, 0] >> np.uint64(44)).astype(np.int64))
    keys, bitmaps = keys[order], bitmaps[order]
    sizes = postings["size"][order].astype(np.int64)
    words = keys >> 8
    n_remaining = sizes - postings["place"][order]
    roots = np.arange(len(order))
    batch_size = _PAIRS_PER_BATCH // bitmaps.shape[1]

    def filter_and_union(left: np.ndarray, right: np.ndarray) -> None:
        distances = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        candidates = np.flatnonzero(distances <= max_distances[left])
        left, right = left[candidates], right[candidates]
        max_overlap = np.minimum(n_remaining[left], n_remaining[right])
        max_overlap = np.minimum(
            max_overlap, (sizes[left] + sizes[right] - distances[candidates]) // 2
        )
        passes = max_overlap >= jaccard.overlap(sizes[left], sizes[right])
        union_components(roots, left[passes], right[passes])

    def iter_pairs(
        probes: np.ndarray, index: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = sizes[probes]
        word = words[probes] << 8
        index_keys = keys[index]
        max_size = np.minimum(jaccard.largest_partner(size, n_remaining[probes]), size)
        starts = np.searchsorted(
            index_keys, word | jaccard.smallest_partner(size) >> band
        )
        counts = (
            np.searchsorted(index_keys, word | max_size >> band, "right") - starts
        ).clip(0)
        for chunk in slice_by_size(counts, batch_size):
            left = probes[chunk].repeat(counts[chunk])
            right = index[concat_ranges(starts[chunk], counts[chunk])]
            yield left[left != right], right[left != right]

    # Compare sorted neighbors to find large near-duplicate clusters and avoid their O(n^2) pairs.
    max_distances = (
        2 * sizes * (jaccard.whole - jaccard.shared) // (jaccard.whole + jaccard.shared)
    )
    for step in (1, 2, 3):
        neighbor_idx = np.flatnonzero(words[step:] == words[:-step]) + step
        filter_and_union(neighbor_idx, neighbor_idx - step)
    in_large_cluster = np.bincount(roots)[roots] >= _LARGE_CLUSTER_SIZE
    cluster_members = np.flatnonzero(in_large_cluster)
    same_word_idx = np.flatnonzero(~run_start_mask(words[cluster_members]))
    union_components(
        roots, cluster_members[same_word_idx], cluster_members[same_word_idx - 1]
    )

    # The smaller set of a pair needs a shorter prefix than the larger.
    is_indexed = n_remaining >= jaccard.overlap(sizes, sizes)
    for probes, index in (
        (~in_large_cluster, is_indexed),
        (in_large_cluster, is_indexed & ~in_large_cluster),
    ):
        for left, right in iter_pairs(np.flatnonzero(probes), np.flatnonzero(index)):
            filter_and_union(left, right)
    labels = np.empty_like(roots)
    labels[order] = roots
    return labels, np.bincount(labels)[labels] >= _LARGE_CLUSTER_SIZE
