"""Near-duplicate document detection using SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from careloom.llm.arrays import (
    from_binaries,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from careloom.llm.columns import id_from_ranking_key, ranking_key, unique_column_name
from careloom.llm.repeats import split_duplicate_keys
from careloom.llm.texts import map_texts, split_words
from careloom.llm.vantage_trees import find_edges_within_radius
from careloom.operators.graph import connected_components
from careloom.operators.reshape import stack
from careloom.operators.skew import salted_join
from careloom.sources.scratch import materialize

HASH_SEED = 42


def simhash(text: str | Column = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text after ASCII lowercasing.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Shingles are all
    space-joined sequences of ``shingle_words`` consecutive words, including duplicates. A shorter
    text forms a single shingle, and a null text or one without words has fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``key``.

    An exact search links all fingerprints within a Hamming distance of ``max_distance``.
    ``component_id`` is the lowest id in the connected component, and ``kept`` flags that document.
    Fingerprints are deduplicated before the search, and ``shard_size`` never affects the result.

    Null and empty texts have fingerprint 0 and are matched like any other text. Null ids sort last,
    and different texts with the same id are ordered by a hash that is part of ``key``. Duplicate
    rows produce duplicate results. Other columns are ignored, and empty input gives empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = docs.select(ranking_key("doc_id", "text").alias("key"), fingerprint)
    fingerprints = materialize(fingerprints, "fingerprints")
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("node")), "points"
    )
    components = connected_components(
        find_edges_within_radius(points, max_distance, shard_size)
    )
    representatives = points.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("first")
    )
    return salted_join(
        fingerprints, representatives, ["fingerprint"], row_id="key"
    ).select(
        id_from_ranking_key(col("key")).alias("doc_id"),
        "fingerprint",
        id_from_ranking_key(col("first")).alias("component_id"),
        (col("key") == col("first")).alias("kept"),
        "key",
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one representative row per group, preserving all columns.

    The keys to drop are materialized. If they are few enough to broadcast, no text is shuffled;
    otherwise each text is shuffled once.
    """
    key_col = unique_column_name(docs, "key")
    keep_flags = materialize(groups.select("key", "kept"), "verdicts")
    keyed = docs.withColumn(key_col, ranking_key("doc_id", "text"))
    dropped_keys = materialize(
        keep_flags.filter("not kept").select("key").distinct().toDF(key_col), "dropped"
    )
    distinct_docs = stack(
        split_duplicate_keys(keyed, key_col, keep_flags.select("key"))
    )
    return distinct_docs.join(dropped_keys, key_col, "left_anti").drop(key_col)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = from_binaries(pc.binary_replace_slice(words, 0, 0, " "))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    doc_idx = offsets_to_row_indices(sizes_to_offsets(n_shingles))
    starts = concat_ranges(offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, offsets[doc_idx + 1])
    spans = map(
        slice, memoryview(word_starts[starts] + 1), memoryview(word_starts[ends])
    )
    hashes = map(
        xxh64_intdigest, map(word_bytes.tobytes().__getitem__, spans), repeat(HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    # A histogram of each hash byte's values gives the votes for eight bits at a time.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    votes = [
        np.bincount(doc_idx << 8 | byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hash_bytes.T
    ]
    is_set = 2 * np.hstack(votes) > n_shingles[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))
