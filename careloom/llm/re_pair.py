"""Re-Pair grammar compression (Larsson and Moffat) for sequences of ids."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careloom.llm.arrays import sizes_to_offsets
from careloom.llm.texts import dictionary_encode

# Storing a rule takes three integers, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 4

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PairGrammar:
    """Symbol ``terminals + r`` expands to ``left[r]``, ``right[r]`` and spans ``lengths[r]`` ids."""

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only rules that overlap the range."""
        lengths = np.concatenate([np.ones(self.terminals, np.int32), self.lengths])
        offsets = sizes_to_offsets(lengths[self.sequence]) - start
        first = np.searchsorted(offsets, 0, "right") - 1
        end = np.searchsorted(offsets, stop - start)
        symbols = self.sequence[first:end]
        offsets = offsets[first:end]
        ids = np.empty(stop - start, np.int32)
        while len(ids) and len(symbols):
            # Each nonterminal is overwritten by its first child until a terminal remains.
            ids[np.maximum(offsets, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_idx] - self.terminals
            offsets = offsets[nonterminal_idx]
            left = self.left[rules]
            right_offsets = offsets + lengths[left]
            has_left = right_offsets > 0
            has_right = right_offsets < len(ids)
            symbols = np.concatenate([left[has_left], self.right[rules[has_right]]])
            offsets = np.concatenate([offsets[has_left], right_offsets[has_right]])
        return ids


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> PairGrammar:
    """Iteratively replace pairs that occur at least ``min_count`` times with new symbols.

    Each pass replaces many pairs at once. When two occurrences overlap, the more frequent pair
    takes priority, as in sequential Re-Pair. An infrequent pair can never become frequent, so
    symbols between two infrequent pairs are pruned from all later passes.
    """
    n_terminals = int(ids.max(initial=0)) + 1
    sequence = ids.astype(np.int32)
    symbols = sequence.copy()
    positions = np.arange(len(ids), dtype=np.int32)
    is_pair_start = positions < len(ids) - 1
    rules = np.empty(0, np.int64)
    lengths = np.ones(n_terminals, np.int32)
    while is_pair_start.any():
        starts = np.flatnonzero(is_pair_start)
        codes = symbols[starts].astype(np.int64) << 32 | symbols[starts + 1]
        pair_ids, pairs = dictionary_encode(pa.array(codes))
        counts = np.bincount(pair_ids)
        is_frequent = counts >= min_count
        is_candidate = is_frequent[pair_ids]
        is_pair_start[starts] = is_candidate
        candidates = np.flatnonzero(is_candidate)
        starts = starts[candidates]
        pair_ids = (np.cumsum(is_frequent) - 1)[pair_ids[candidates]]
        pairs = pairs.to_numpy()[is_frequent]
        counts = counts[is_frequent]

        selected = _resolve_overlaps(starts, pair_ids, pairs, counts)
        rule_ids = pc.index_in(pairs, pa.array(rules)).fill_null(-1).to_numpy().copy()
        is_new = (rule_ids < 0) & (
            np.bincount(pair_ids[selected], minlength=len(pairs)) > 1
        )
        new_rules = pairs[is_new]
        rule_ids[is_new] = len(rules) + np.arange(len(new_rules))
        rules = np.append(rules, new_rules)
        lengths = np.append(
            lengths, lengths[new_rules >> 32] + lengths[new_rules & 0xFFFFFFFF]
        )

        selected = selected[rule_ids[pair_ids[selected]] >= 0]
        if not len(selected):
            break
        first = starts[selected]
        second = starts[selected] + 1
        symbols[first] = sequence[positions[first]] = (
            n_terminals + rule_ids[pair_ids[selected]]
        )
        sequence[positions[second]] = -1
        active = is_pair_start | np.roll(is_pair_start, 1)
        is_pair_start[first], active[second] = is_pair_start[second], False
        active = np.flatnonzero(active)
        symbols = symbols[active]
        positions = positions[active]
        is_pair_start = is_pair_start[active]
    left = (rules >> 32).astype(np.int32)
    right = rules.astype(np.int32)
    return PairGrammar(
        n_terminals, left, right, lengths[n_terminals:], sequence[sequence >= 0]
    )


def _resolve_overlaps(
    starts: np.ndarray, pair_ids: np.ndarray, pairs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the indices of pair occurrences that take priority over all those they overlap.

    Ties in count are broken by a hash of the pair, so a long repeat shrinks along its whole length
    in one pass. Within a run of one symbol, alternating positions are selected.
    """
    pair_hashes = (pairs.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(33)).astype(
        np.int64
    )
    priority = (counts << 32 | pair_hashes << 1)[pair_ids] | starts & 1
    overlaps = np.diff(starts) == 1
    priority_diff = np.diff(priority)
    is_rejected = np.zeros(len(starts), bool)
    is_rejected[:-1] = overlaps & (priority_diff > 0)
    is_rejected[1:] |= overlaps & (priority_diff <= 0)
    return np.flatnonzero(~is_rejected)
