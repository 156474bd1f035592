"""Piece tables as Spark columns: texts represented by references into immutable buffers.

A piece table is an array of *descriptors*, each holding a ``buffer`` index and a ``start`` and
``length`` in UTF-8 bytes. Splitting and reordering only change descriptors. The bytes are read
when a table is rendered or hashed, and hashing streams them without concatenation.
"""

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    concat,
    elt,
    lit,
    size,
    struct,
    substring,
    transform,
)

from careloom.llm.arrays import from_binaries
from careloom.llm.columns import let


def descriptor(
    buffer: Column | int, start: Column | int, length: Column | int
) -> Column:
    """Build a struct that references a byte range of a buffer."""
    fields = {"buffer": buffer, "start": start, "length": length}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def split_piece(pieces: Column, index: int, offset: Column) -> Column:
    """Return the table with the descriptor at zero-based ``index`` split after ``offset`` bytes."""

    def split(table: Column) -> Column:
        buffer, start, length = (
            table[index][name] for name in ("buffer", "start", "length")
        )
        head = descriptor(buffer, start, offset)
        tail = descriptor(buffer, start + offset, length - offset)
        remaining = F.slice(table, index + 2, size(table))
        return concat(F.slice(table, 1, index), array(head, tail), remaining)

    return let(pieces, split)


def permute(pieces: Column, order: Sequence[int]) -> Column:
    """Reorder the descriptors by the zero-based indices in ``order``."""
    return let(pieces, lambda table: array(*(table[index] for index in order)))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of a permutation."""
    return sorted(range(len(order)), key=order.__getitem__)


def render(pieces: Column, buffers: Sequence[Column]) -> Column:
    """Concatenate the byte ranges referenced by a piece table into a string."""

    def read_piece(piece: Column) -> Column:
        buffer = elt(piece["buffer"] + 1, *buffers).cast("binary")
        return substring(buffer, piece["start"] + 1, piece["length"]).cast("string")

    return array_join(transform(pieces, read_piece), "")


def stream_sha256(pieces: Column, buffers: Sequence[Column]) -> Column:
    """Return the SHA-256 hex digest of a piece table's text. All inputs must be non-null."""

    def compute_digests(tables: pa.Array, *texts: pa.Array) -> pa.Array:
        views = [
            (memoryview(data), offsets.tolist())
            for data, offsets in map(from_binaries, texts)
        ]
        hashers = [sha256() for _ in range(len(tables))]
        fields = (field.to_pylist() for field in tables.flatten().flatten())
        for row, buffer, start, length in zip(
            tables.value_parent_indices().to_pylist(), *fields
        ):
            data, row_offsets = views[buffer]
            hashers[row].update(data[row_offsets[row] + start :][:length])
        return pa.array([hasher.hexdigest() for hasher in hashers], pa.string())

    return arrow_udf(compute_digests, "string")(pieces, *buffers)
