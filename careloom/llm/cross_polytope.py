"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt).

Each vector is randomly rotated and hashed to the nearest signed axis. A bucket id combines several
such hashes, and a vector also *probes* its next-closest buckets (multi-probe LSH). Buckets that
differ only in their trailing hashes form a *cell*.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are zero-padded, since low dimensions allow too few distinct rotations.
MIN_WIDTH = 64

# A bucket id is its cell id followed by this many low bits. These store the trailing hashes,
# which use up to 14 bits in total.
CELL_SHIFT = 16
_CELL_BITS = 14

# Signature length, with one sign bit per random projection.
SIGNATURE_BITS = 128

_ROTATION_ROUNDS = 3
_NUM_CANDIDATE_AXES = 4
_FLOATS_PER_BATCH = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` tables of ``2 ** bits`` buckets, for up to ``width`` dimensions."""

    width: int
    bits: int
    probes: int
    seed: int
    tables: int = 1

    def reaching(
        self, recall: float, cosine: float, trials: int = 512
    ) -> "CrossPolytopeHash":
        """Return a copy with enough tables to achieve ``recall`` for pairs at exactly ``cosine``.

        Collision probability depends only on angle, so synthetic pairs estimate it for any data.
        """
        rng = np.random.default_rng(self.seed)
        base, orthogonal = normalize_rows(rng.normal(size=(2, trials, self.width)))
        orthogonal = normalize_rows(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbor = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        left, right = (
            np.array([self.buckets(v, t) for t in range(8)]) for v in (base, neighbor)
        )
        collision_rate = (
            ((left[..., :1] == right) | (left == right[..., :1])).any(axis=-1).mean()
        )
        miss_rate = 1 - float(np.clip(collision_rate, 0.01, 0.99))
        return replace(
            self, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket ids that each vector probes in a table, with its home bucket first."""
        batch_size = max(1, _FLOATS_PER_BATCH // self.width)
        batches = (
            vectors[i : i + batch_size] for i in range(0, len(vectors), batch_size)
        )
        return np.concatenate([self._buckets(batch, table) for batch in batches]).view(
            np.int64
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's packed sign bits along ``SIGNATURE_BITS`` randomly rotated axes."""
        padded = self._padded(vectors)
        rng = np.random.default_rng(self.seed)
        signs = [
            self._rotated(padded, rng) > 0 for _ in range(0, SIGNATURE_BITS, self.width)
        ]
        return np.packbits(np.vstack(signs)[:SIGNATURE_BITS].T, axis=1)

    def _buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Beam-search the best ``probes`` buckets; an axis costs its squared gap to the nearest."""
        padded = self._padded(vectors)
        hash_bits = self.width.bit_length()
        rng = np.random.default_rng([self.seed, vectors.shape[1], table])
        cells = rng.integers(2**63, size=(1, 1), dtype=np.uint64)
        low_bits = np.zeros_like(cells)
        costs = np.zeros(cells.shape, np.float32)
        for remaining_bits in reversed(range(0, self.bits, hash_bits)):
            axes = self._rotated(padded, rng)[: 2 ** (self.bits - remaining_bits - 1)]
            gaps, vertices = _find_nearest_vertices(axes.T)
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(len(vectors), -1)
            best_idx = np.argsort(costs, kind="stable")[:, : self.probes]
            parent_idx, vertex_idx = np.divmod(best_idx, vertices.shape[1])
            costs = _take_along_last_axis(costs, best_idx)
            vertices = _take_along_last_axis(vertices, vertex_idx)
            cells = _take_along_last_axis(cells, parent_idx)
            low_bits = _take_along_last_axis(low_bits, parent_idx)
            if remaining_bits + hash_bits > _CELL_BITS:
                cells = (cells + vertices) * _HASH_MULTIPLIER
            else:
                low_bits = low_bits << hash_bits | vertices
        return cells >> CELL_SHIFT << CELL_SHIFT | low_bits

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = normalize_rows(vectors).T
        return padded

    def _rotated(self, columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        for _ in range(_ROTATION_ROUNDS):
            columns = hadamard_transform(
                columns * rng.choice(np.float32([-1, 1]), (self.width, 1))
            )
        return columns


def signature_radius(cosine: float, miss_rate: float = 1e-5) -> int:
    """Return a Hamming radius that a pair at ``cosine`` exceeds with probability < ``miss_rate``."""
    p_flip = math.acos(cosine) / math.pi
    bits = SIGNATURE_BITS
    pmf = [
        math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n) for n in range(bits)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate)) + 1


def get_padded_width(dimensions: int) -> int:
    """Return the power of two that vectors of this length are padded to."""
    return max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform along the first axis."""
    result = np.ascontiguousarray(values / math.sqrt(len(values)))
    for step in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << step, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def _take_along_last_axis(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, indices, -1)


def _find_nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gap to the largest projection, and the index, of each nearest signed axis."""
    projections = np.ascontiguousarray(np.hstack([rotated, -rotated]))
    maxima, vertices = [], []
    for _ in range(min(_NUM_CANDIDATE_AXES, projections.shape[-1])):
        vertices.append(projections.argmax(axis=-1, keepdims=True))
        maxima.append(np.take_along_axis(projections, vertices[-1], -1))
        np.put_along_axis(projections, vertices[-1], -np.inf, -1)
    return maxima[0] - np.concatenate(maxima, -1), np.concatenate(vertices, -1).astype(
        np.uint64
    )
