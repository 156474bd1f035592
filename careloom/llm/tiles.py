"""Tiling for task-local pairwise comparison of rows in arbitrarily large groups."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from careloom.llm.arrays import run_start_mask
from careloom.operators.reshape import stack
from careloom.sources.scratch import materialize

TILE_KEYS = ("host_slice", "guest_slice")


def with_roles(df: DataFrame, host: bool = True, guest: bool = True) -> DataFrame:
    """Add ``is_host`` and ``is_guest`` flags. Each guest row is compared with its group's hosts."""
    return df.withColumns({"is_host": lit(host), "is_guest": lit(guest)})


@dataclass(frozen=True)
class Tiling:
    """Hash-partitions each ``keys`` group into slices of about ``limit`` rows or total ``weight``.

    Slices are assigned by hashing the ``row_id`` columns, so task retries are deterministic. The
    methods scan their input twice, so it should be materialized first.
    """

    keys: list[str]
    row_id: list[str]
    limit: int
    weight: str | None = None

    def in_slices(self, df: DataFrame) -> DataFrame:
        """Add each row's ``slice`` index and the number of ``slices`` in its group."""
        slice_counts = df.groupBy(self.keys).agg(
            self._slices(lit(True)).alias("slices")
        )
        large_groups = materialize(slice_counts.filter("slices > 1"), "large-groups")
        joined = (
            df.drop("slices").join(large_groups, self.keys, "left").fillna(1, "slices")
        )
        return joined.withColumn("slice", self._own_slice("slices"))

    def in_tiles(self, df: DataFrame) -> DataFrame:
        """Replicate rows so that each host-guest pair in a group appears in exactly one tile.

        A tile (``TILE_KEYS``) pairs a host slice with a guest slice. A row may have both roles;
        each flag stays set only in tiles for its own slice. Groups with no pairs are dropped.
        """
        is_host = col("is_host")
        is_guest = col("is_guest")
        grids = (
            df.groupBy(self.keys)
            .agg(self._slices(is_host), self._slices(is_guest), F.sum(self._weight()))
            .toDF(*self.keys, "height", "width", "total")
            .filter("height > 0 and width > 0 and total > 1")
            .drop("total")
        )
        row = self._own_slice("height")
        column = self._own_slice("width")
        width = col("width")
        host_cells = when(is_host, sequence(row * width, (row + 1) * width - 1))
        guest_cells = when(is_guest, sequence(column, col("height") * width - 1, width))
        cells = coalesce(array_union(host_cells, guest_cells), host_cells, guest_cells)
        return (
            df.join(materialize(grids, "grids"), self.keys)
            .withColumn("cell", explode(cells))
            .withColumns(
                dict(zip(TILE_KEYS, [floor(col("cell") / width), col("cell") % width]))
            )
            .withColumn("is_host", is_host & (col("host_slice") == row))
            .withColumn("is_guest", is_guest & (col("guest_slice") == column))
            .drop("height", "width", "cell")
        )

    def visits(self, sliced_df: DataFrame, guests: DataFrame) -> DataFrame:
        """Build tiles pairing ``guests`` from ``in_slices`` with their group's other slices."""
        hosts = with_roles(sliced_df.filter("slices > 1"), guest=False)
        tiles = self.in_tiles(stack([hosts, with_roles(guests, host=False)]))
        return tiles.filter("is_host or slice <> host_slice")

    def _weight(self) -> Column:
        return col(self.weight) if self.weight else lit(1)

    def _slices(self, condition: Column) -> Column:
        return ceil(F.sum(when(condition, self._weight())) / self.limit)

    def _own_slice(self, slice_count_col: str) -> Column:
        return pmod(xxhash64(*self.row_id), col(slice_count_col))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each group's row range as a slice.

    Unlike ``applyInArrow``, this has no per-group overhead, so it suits tiny groups. ``keys`` must
    be numeric and non-null. Rows within each group are sorted by ``order``.
    """

    def apply_func(
        batch: pa.RecordBatch, bounds: list[int]
    ) -> Iterator[pa.RecordBatch]:
        return func(batch[: bounds[-1]], list(map(slice, bounds, bounds[1:])))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            buffered.append(batch)
            if any(buffered[0][key][0] != batch[key][-1] for key in keys):
                batch = pa.concat_batches(buffered)
                is_start = np.logical_or.reduce(
                    [run_start_mask(batch[key].to_numpy()) for key in keys]
                )
                group_starts = np.flatnonzero(is_start).tolist()
                yield from apply_func(batch, group_starts)
                buffered = [batch[group_starts[-1] :]]
        if buffered:
            yield from apply_func(
                pa.concat_batches(buffered), [0, sum(map(len, buffered))]
            )

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return partitioned.mapInArrow(map_partition, schema)


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into the union-find array ``roots``. A component's root is its lowest row."""
    while True:
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        if not roots_differ.any():
            return
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
