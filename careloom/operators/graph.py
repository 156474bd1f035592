"""Iterative graph algorithms for root finding and connected components.

The number of iterations is logarithmic in the longest path. Each iteration is materialized to
shared storage, so losing an executor recomputes at most one iteration. All joins are between
materialized tables, where adaptive query execution (AQE) handles skew from high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from careloom.operators.reshape import stack
from careloom.operators.skew import salted_join
from careloom.sources.scratch import materialize


def link_by_key(node_keys: DataFrame) -> DataFrame:
    """Build (``low``, ``high``) edges linking each ``node`` to the lowest node with its ``key``.

    This gives the same connectivity as linking all pairs within each key, but the edge count is
    linear in the row count. Null keys are ignored.
    """
    node_keys = materialize(node_keys.filter(col("key").isNotNull()), "keys")
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    return (
        salted_join(node_keys, shared_keys, ["key"], row_id="node")
        .filter(col("node") > col("lowest"))
        .select(col("lowest").alias("low"), col("node").alias("high"))
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` links and return each unique ``node``, its root ``top`` and its ``depth``.

    A root is a node whose parent is null or not a known node. Nodes that never reach a root,
    because they are in a cycle or descend from one, are dropped.

    Uses pointer jumping: each iteration resolves all depths up to the next power of two. Depths
    are contiguous, so once an iteration resolves no nodes, all remaining nodes lead to cycles.
    """
    parents = edges.select(col("node").alias("parent"), lit(1).alias("depth"))
    pointers = edges.join(parents, "parent", "left").select(
        "node",
        when(col("depth").isNull(), col("node")).otherwise(col("parent")).alias("top"),
        coalesce("depth", lit(0)).cast("bigint").alias("depth"),
        col("depth").isNull().alias("settled"),
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = materialize(pointers, "chains")
        lookup = stack([*resolved, pointers]).toDF(
            "top", "next_top", "next_depth", "next_settled"
        )
        resolved.append(pointers.filter("settled"))
        num_resolved, total = pointers.agg(count_if("settled"), count("*")).first()
        if num_resolved in (0, total):
            return stack(resolved).drop("settled")
        pointers = (
            pointers.filter(~col("settled"))
            .join(lookup, "top")
            .select(
                "node",
                col("next_top").alias("top"),
                (col("depth") + col("next_depth")).alias("depth"),
                col("next_settled").alias("settled"),
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its lowest connected node, ``component``.

    Each iteration links every node to its lowest neighbour and contracts the resulting trees into
    their roots. This repeats on the contracted graph until no edges remain. Nodes with only
    self-loops are omitted.
    """
    edges = _distinct_edges(edges)
    components = None
    while not edges.isEmpty():
        nodes = stack(
            [edges.toDF("node", "parent"), edges.select(col("low").alias("node"))]
        )
        parents = materialize(
            nodes.groupBy("node").agg(F.min("parent").alias("parent")), "hooks"
        )
        roots = find_roots(parents).select("node", col("top").alias("component"))
        if components is None:
            components = roots
        else:
            components = materialize(
                _relabel(components, "component", roots), "components"
            )
        edges = _distinct_edges(_relabel(_relabel(edges, "high", roots), "low", roots))
    return edges.toDF("node", "component") if components is None else components


def _distinct_edges(edges: DataFrame) -> DataFrame:
    node_cols = edges.columns
    ordered = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    return materialize(ordered.filter(col("high") != col("low")).distinct(), "edges")


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*rows.columns)
