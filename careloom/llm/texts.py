"""Helpers for applying vectorised functions to whole texts in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from careloom.llm.arrays import slice_by_size

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_SLICE_BYTES = 2 << 20


def text_or_empty(column: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def slice_texts(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of at most ``max_bytes``. A longer text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str | Column = "text",
    slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one value per text. Nulls are passed as ``""``.

    The UDF is marked nondeterministic only to stop Catalyst from inlining it into every
    filter on its result, which would evaluate it twice.
    """

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_texts(texts, slice_bytes)]
        )

    return arrow_udf(map_slices, return_type).asNondeterministic()(
        text_or_empty(column)
    )


def stream_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str | Column = "text",
) -> Column:
    """Like ``map_texts``, but yield results slice by slice, for output larger than the input."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[chunk]) for chunk in slice_texts(texts))
        free_memory()

    return arrow_udf(map_slices, return_type).asNondeterministic()(
        text_or_empty(column)
    )


def free_memory() -> None:
    """Release unused Arrow memory after a task so idle workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and each text's offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary indices and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary
