"""Prefilter LSH bucket entries by signature, without shuffling the full vectors.

Nearly all probes hit an empty bucket or only dissimilar vectors. Each vector therefore first emits
one compact row per probed *cell* (group of buckets), holding its probes in that cell and a
signature of its direction. An entry is kept only if it collides with one that has a similar
signature. Oversized cells and buckets bypass the filter: all their entries are kept for tiled
comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from careloom.llm.arrays import (
    from_binaries,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_binary_array,
)
from careloom.llm.cross_polytope import CELL_SHIFT, CrossPolytopeHash, signature_radius
from careloom.llm.tiles import Tiling, map_groups

# ``probes`` holds two bytes per bucket. If ``is_home``, the first is the vector's home bucket.
VISIT_COLUMNS = "point bigint, table int, cell bigint, is_home boolean, probes binary, signature binary"
_ENTRY_COLUMNS = "point bigint, table int, bucket bigint, is_host boolean"

# Skew thresholds above which the filter is bypassed: rows per cell, and vectors per home bucket.
CROWDED_CELL = 1 << 15
CROWDED_BUCKET = 16


def generate_cell_probes(
    point_ids: pa.Array, vectors: np.ndarray, family: CrossPolytopeHash
) -> Iterator[pa.RecordBatch]:
    """Yield a ``VISIT_COLUMNS`` batch per hash table, with one row per vector and probed cell.

    Rows are sorted by cell to improve compression.
    """
    signatures = family.signatures(vectors)
    signatures = to_binary_array(
        signatures.ravel(), np.arange(len(vectors) + 1) * signatures.shape[1]
    )
    for table in range(family.tables):
        buckets = family.buckets(vectors, table)
        sort_order = np.argsort(buckets >> CELL_SHIFT, kind="stable")
        vector_indices = np.arange(buckets.size) // buckets.shape[1]
        buckets = np.take_along_axis(buckets, sort_order, -1).ravel()
        group_starts = np.flatnonzero(
            run_start_mask(buckets >> CELL_SHIFT) | run_start_mask(vector_indices)
        )
        probes = buckets.astype("<u2").view(np.uint8)
        yield pa.record_batch(
            {
                "point": point_ids.take(vector_indices[group_starts]),
                "table": np.full(len(group_starts), table, np.int32),
                "cell": buckets[group_starts] >> CELL_SHIFT,
                "is_home": sort_order.ravel()[group_starts] == 0,
                "probes": to_binary_array(
                    probes, 2 * np.append(group_starts, len(buckets))
                ),
                "signature": signatures.take(vector_indices[group_starts]),
            }
        ).sort_by([("cell", "ascending"), ("is_home", "ascending")])


def filter_candidate_entries(visits: DataFrame, min_cosine: float) -> DataFrame:
    """Filter stored cell probes to candidates: ``point``, ``table``, ``bucket`` and role flags."""
    sliced_df = Tiling(["cell"], ["point"], CROWDED_CELL).in_slices(visits)
    regular_df = sliced_df.filter("slices = 1").select(visits.columns)
    oversized_df = sliced_df.filter("slices > 1")
    signature_filter = partial(_filter_by_signature, signature_radius(min_cosine))
    filtered_df = map_groups(regular_df, ["cell"], signature_filter, _ENTRY_COLUMNS)
    unfiltered_df = oversized_df.mapInArrow(
        lambda batches: (_explode_probes(b)[0] for b in batches), _ENTRY_COLUMNS
    )
    return filtered_df.union(unfiltered_df).withColumn("is_guest", lit(True))


def _explode_probes(visits: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one entry per probe, along with each entry's row index in ``visits``."""
    probes, offsets = from_binaries(visits["probes"])
    row_indices = offsets_to_row_indices(offsets // 2)
    entries = {
        "point": visits["point"].take(row_indices),
        "table": visits["table"].take(row_indices),
        "bucket": visits["cell"].to_numpy()[row_indices] << CELL_SHIFT
        | probes.view("<u2"),
        "is_host": np.asarray(visits["is_home"])[row_indices]
        & run_start_mask(row_indices),
    }
    return pa.record_batch(entries), row_indices


def _filter_by_signature(
    radius: int, visits: pa.RecordBatch, _: list[slice]
) -> Iterator[pa.RecordBatch]:
    entries, row_indices = _explode_probes(visits)
    buckets, home_indices = entries["bucket"].to_numpy(), np.flatnonzero(
        entries["is_host"]
    )
    home_indices = home_indices[np.argsort(buckets[home_indices])]
    starts, ends = (
        np.searchsorted(buckets[home_indices], buckets, side)
        for side in ("left", "right")
    )
    keep_mask = ends - starts > CROWDED_BUCKET
    pair_counts = np.where(keep_mask, 0, ends - starts)
    probe_indices, home_indices = (
        np.repeat(np.arange(len(buckets)), pair_counts),
        home_indices[concat_ranges(starts, pair_counts)],
    )
    signatures = (
        from_binaries(visits["signature"])[0].view(np.uint64).reshape(len(visits), -1)
    )
    hamming_distances = np.bitwise_count(
        signatures[row_indices[probe_indices]] ^ signatures[row_indices[home_indices]]
    ).sum(axis=1)
    is_close = (hamming_distances <= radius) & (probe_indices != home_indices)
    keep_mask[probe_indices[is_close]] = keep_mask[home_indices[is_close]] = True
    yield entries.filter(keep_mask)
