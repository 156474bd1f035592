"""Constant-time word rank lookup for large vocabularies.

Arrow's ``index_in`` rehashes the whole vocabulary on every call, which for a large vocabulary costs
more than the lookups themselves. This hash table is built once and can be broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careloom.llm.arrays import from_binaries

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class WordRanks:
    """Open-addressing hash table whose ``slots`` hold an index into ``words``, or 0 if empty."""

    words: pa.Array
    slots: np.ndarray
    slot_bits: int
    longest: int

    @classmethod
    def of(cls, words: pa.Array) -> "WordRanks":
        """Build the table from distinct words, resolving collisions by linear probing."""
        slot_bits = len(words).bit_length() + 2
        max_bytes = pc.max(pc.binary_length(words)).as_py() or 0
        initial_slots = _hash_to_slots(words, slot_bits, max_bytes)
        indices = np.arange(len(words))
        order = np.argsort(initial_slots, kind="stable")
        slots = np.zeros((1 << slot_bits) + len(words), np.int32)
        slots[np.maximum.accumulate(initial_slots[order] - indices) + indices] = (
            order + 1
        )
        return cls(
            pa.concat_arrays([pa.array([""], words.type), words]),
            slots,
            slot_bits,
            max_bytes,
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's 1-based rank, or 0 if absent. Compares full words, not just hashes."""

        def find_collisions(ranks: np.ndarray, queries: pa.Array) -> np.ndarray:
            mismatch = pc.not_equal(self.words.take(ranks), queries).to_numpy(
                zero_copy_only=False
            )
            return np.flatnonzero(mismatch & (ranks > 0))

        probe_slots = _hash_to_slots(words, self.slot_bits, self.longest)
        ranks = self.slots.take(probe_slots)
        pending = find_collisions(ranks, words)
        while len(pending):
            probe_slots[pending] += 1
            ranks[pending] = self.slots.take(probe_slots[pending])
            pending = pending[find_collisions(ranks[pending], words.take(pending))]
        return ranks


def _hash_to_slots(words: pa.Array, bits: int, max_bytes: int) -> np.ndarray:
    """Hash words to ``bits``-bit slot indices, in 8-byte blocks until ``max_bytes`` are covered."""
    data, offsets = from_binaries(words)
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts, sizes = offsets[:-1], np.diff(offsets)
    hashes = (
        blocks[starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip")
    ) * _HASH_MULTIPLIER
    pending, offset = np.flatnonzero(sizes > 8), 8
    while len(pending) and offset < max_bytes:
        remaining = sizes[pending] - offset
        prev_hashes = hashes[pending]
        block = blocks[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = (prev_hashes ^ prev_hashes >> 32 ^ block) * _HASH_MULTIPLIER
        pending = pending[remaining > 8]
        offset = offset + 8
    return (hashes >> 64 - bits).view(np.int64)
