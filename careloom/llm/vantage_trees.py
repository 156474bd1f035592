"""Exact Hamming radius search over fingerprints using vantage-point trees.

Each node splits its fingerprints by distance to a vantage point. By the triangle inequality, that
distance differs by at most ``radius`` for two fingerprints within ``radius`` of each other.
Extending the inner branch by ``radius`` past the boundary therefore puts every matching pair in a
common branch, so no cross-branch comparison is needed. The top levels partition the table into
overlapping shards, and each task builds the remaining levels for its own shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    col,
    explode,
    flatten,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from careloom.llm.tiles import (
    TILE_KEYS,
    Tiling,
    map_groups,
    union_components,
    with_roles,
)
from careloom.sources.scratch import materialize

# Tree levels fitted to each oversized shard per pass, and the approximate sample size used.
LEVELS_PER_PASS = 8
SAMPLE_SIZE = 8192

_SHARD_SIZE_BOUNDS = (1 << 15, 1 << 22)
_NUM_VANTAGE_CANDIDATES = 16
_LEAF_SIZE = 512
_TREE_SCHEMA = "shard bigint, tree array<struct<vantage:bigint,boundary:int>>"


def find_edges_within_radius(
    points: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return ``node`` edges with the same connected components as all pairs within ``radius``.

    ``points`` must have a distinct ``fingerprint`` per ``node``. Each shard emits at most one edge
    per point. Shards too dense for any vantage point to split are compared in tiles.
    Each tree level replicates about a fifth of its points into both branches, so unless
    ``shard_size`` is set, larger tables use larger shards and fewer levels.
    """
    shard_size = shard_size or int(
        np.clip(16 * points.count() ** 0.5, *_SHARD_SIZE_BOUNDS)
    )
    node_type = points.schema["node"].dataType.simpleString()
    shards = with_roles(_assign_shards(points, radius, shard_size))
    tiles = Tiling(["shard"], ["node"], shard_size).in_tiles(shards)
    schema = f"node {node_type}, other {node_type}"
    return map_groups(
        tiles, ["shard", *TILE_KEYS], partial(_build_shard_edges, radius), schema
    )


def choose_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Return the vantage point and boundary leaving the fewest pairs, or None if few are pruned."""
    candidates = points[
        np.linspace(0, len(points) - 1, _NUM_VANTAGE_CANDIDATES, dtype=int)
    ]
    distances = (np.bitwise_count(points ^ vantage) for vantage in candidates)
    cum_counts = np.cumsum(
        [np.bincount(row, minlength=65 + radius) for row in distances], axis=1
    )
    n_pairs = cum_counts[:, radius:] ** 2 + (len(points) - cum_counts[:, :65]) ** 2
    best, boundary = np.unravel_index(n_pairs.argmin(), n_pairs.shape)
    return (
        (candidates[best], int(boundary))
        if n_pairs.min() < 0.9 * len(points) ** 2
        else None
    )


def _branch_masks(
    points: np.ndarray, split: tuple[np.uint64, int], radius: int
) -> list[np.ndarray]:
    vantage, boundary = split
    distances = np.bitwise_count(points ^ vantage)
    return [distances <= boundary + radius, distances > boundary]


def _assign_shards(points: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Repeatedly split oversized shards, fitting one tree per shard, until none can be split."""
    points = materialize(points.withColumn("shard", lit(0).cast("bigint")), "shards")
    while True:
        large_shards = points.groupBy("shard").count().filter(col("count") > shard_size)
        large_shards = materialize(large_shards, "large-shards")
        if large_shards.isEmpty():
            return points
        trees = (
            points.join(large_shards, "shard")
            .filter(pmod(xxhash64("fingerprint", "shard"), col("count")) < SAMPLE_SIZE)
            .groupBy("shard")
            .applyInArrow(
                lambda sample: _fit_tree(sample, radius, shard_size // 2), _TREE_SCHEMA
            )
        )
        trees = materialize(trees, "trees")
        if trees.isEmpty():
            return points
        resharded = points.join(trees, "shard", "left").withColumn(
            "shard", _explode_leaf_shards(radius)
        )
        points = materialize(resharded.drop("tree"), "shards")


def _fit_tree(sample: pa.Table, radius: int, leaf_size: int) -> pa.Table:
    """Fit a tree of splits in heap order: node n has children 2n and 2n + 1, and null is a leaf."""
    fingerprints = np.sort(sample["fingerprint"].to_numpy().view(np.uint64))
    sample_weight = sample["count"][0].as_py() / len(sample)
    tree = [None] * (2**LEVELS_PER_PASS - 1)
    queue = [(1, fingerprints)]
    for node, points in queue:
        should_split = node <= len(tree) and len(points) * sample_weight > leaf_size
        if should_split and (split := choose_split(points, radius)):
            tree[node - 1] = {
                "vantage": int(split[0].view(np.int64)),
                "boundary": split[1],
            }
            inner, outer = _branch_masks(points, split, radius)
            queue += [(2 * node, points[inner]), (2 * node + 1, points[outer])]
    tree_type = pa.list_(pa.struct({"vantage": pa.int64(), "boundary": pa.int32()}))
    tree_table = pa.table(
        {"shard": sample["shard"][:1], "tree": pa.array([tree], tree_type)}
    )
    return tree_table if tree[0] else tree_table[:0]


def _explode_leaf_shards(radius: int) -> Column:
    """Explode to one shard id for each leaf of ``tree`` that the fingerprint is routed to."""

    def get_next_nodes(node: Column) -> Column:
        split = get("tree", node - 1)
        margin = (
            bit_count(split["vantage"].bitwiseXOR(col("fingerprint")))
            - split["boundary"]
        )
        children = array(
            when(margin <= radius, 2 * node), when(margin > 0, 2 * node + 1)
        )
        return when(split.isNull(), array(node)).otherwise(array_compact(children))

    leaves = aggregate(
        sequence(lit(1), lit(LEVELS_PER_PASS)),
        array(lit(1)),
        lambda nodes, _: flatten(transform(nodes, get_next_nodes)),
    )
    shards = transform(leaves, lambda leaf: xxhash64("shard", leaf))
    return explode(when(isnull("tree"), array("shard")).otherwise(shards))


def _build_shard_edges(
    radius: int, batch: pa.RecordBatch, shards: list[slice]
) -> Iterator[pa.RecordBatch]:
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(batch))
    stack = [np.arange(shard.start, shard.stop) for shard in shards]
    while stack:
        rows = stack.pop()
        points = fingerprints[rows]
        if len(rows) > _LEAF_SIZE and (split := choose_split(points, radius)):
            stack += [rows[mask] for mask in _branch_masks(points, split, radius)]
            continue
        for start in range(0, len(rows), _LEAF_SIZE):
            distances = np.bitwise_count(
                points[start : start + _LEAF_SIZE, None] ^ points[start:]
            )
            src, dst = np.nonzero(distances <= radius)
            union_components(roots, rows[start + src], rows[start + dst])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    nodes = batch["node"]
    yield pa.record_batch(
        {"node": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
    )
