"""Near-duplicate embedding clustering, using cross-polytope LSH and exact cosine verification."""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    md5,
    monotonically_increasing_id,
    size,
    unhex,
    when,
)

from careloom.llm.arrays import from_list_array, concat_ranges
from careloom.llm.bucket_screen import (
    VISIT_COLUMNS,
    filter_candidate_entries,
    generate_cell_probes,
)
from careloom.llm.columns import RANKING_KEY_TYPE, id_from_ranking_key, ranking_key
from careloom.llm.cross_polytope import (
    CrossPolytopeHash,
    normalize_rows,
    get_padded_width,
)
from careloom.llm.tiles import TILE_KEYS, Tiling, map_groups, union_components
from careloom.operators.graph import connected_components
from careloom.operators.pruning import filter_by_keys
from careloom.operators.skew import salted_join
from careloom.sources.scratch import materialize, temporary_table

# Each table has at least 2 ** SPARE_BITS buckets per vector, so unrelated vectors rarely collide.
SPARE_BITS = 4


class _Tile(NamedTuple):
    """Rows hashed to a bucket (``hosts``), rows probing it (``guests``), and their edge mask."""

    table: int
    hosts: np.ndarray
    guests: np.ndarray
    is_link: np.ndarray


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    probes: int = 8,
    seed: int = 0,
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Every edge has a cosine similarity of at least ``min_cosine`` in double precision. The number
    of tables is chosen so that a pair at that threshold is found with probability ``recall``, and
    closer pairs with higher probability. ``n_links`` counts a row's direct neighbors,
    ``component_id`` is the lowest id in its connected component, and ``kept`` flags that id's row.

    Identical vectors are deduplicated before the search. Pairs are counted locally and never
    shuffled. Buckets with more than ``tile_size`` vectors are compared exhaustively, in tiles.

    Null, empty and zero vectors, and those with null or non-finite elements, have no edges. Vectors
    of different lengths never match. Null ids sort last, and a hash breaks ties between different
    vectors with the same id. Duplicate rows match each other and get identical results. Other
    columns are ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(f"min_cosine {min_cosine} or recall {recall} is out of range")
    keyed = embeddings.select(
        ranking_key("vec_id", "embedding").alias("key"),
        when(_is_valid_embedding(), unhex(md5(col("embedding").cast("string")))).alias(
            "content"
        ),
        "embedding",
    )
    keyed = materialize(keyed, "vectors")
    points = (
        keyed.filter("content is not null")
        .groupBy("content")
        .agg(F.min("key"), count("*"), first("embedding"))
        .toDF("content", "node", "copies", "vector")
    )
    points = materialize(
        points.withColumn("point", monotonically_increasing_id()), "points"
    )

    bits = points.count().bit_length() + SPARE_BITS
    lengths = points.select(size("vector")).distinct().collect()
    hashes = {
        width: CrossPolytopeHash(width, bits, probes, seed).reaching(recall, min_cosine)
        for width in {get_padded_width(length) for (length,) in lengths}
    }
    edges = _find_similarity_edges(points, hashes, min_cosine, tile_size)
    components = connected_components(edges.select("node", "other"))
    results = (
        points.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            "content",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("first"),
        )
    )
    canonical_key = coalesce("first", "key")
    return salted_join(
        keyed.drop("embedding"), results, ["content"], "key", "left"
    ).select(
        id_from_ranking_key(col("key")).alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        id_from_ranking_key(canonical_key).alias("component_id"),
        (col("key") == canonical_key).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return is_finite & exists("embedding", lambda x: x != 0)


def _find_similarity_edges(
    points: DataFrame,
    hashes: Mapping[int, CrossPolytopeHash],
    min_cosine: float,
    tile_size: int,
) -> DataFrame:
    """Return rows of ``node``, a connected node ``other``, and a partial edge count ``links``.

    Vectors are joined in only for entries that pass the signature prefilter.
    """
    probes = points.select("point", "vector").mapInArrow(
        partial(_hash_vectors, hashes), VISIT_COLUMNS
    )
    with temporary_table(probes, "visits") as probes:
        candidates = materialize(
            filter_candidate_entries(probes, min_cosine), "buckets"
        )
    tiled = Tiling(["bucket"], ["point"], tile_size).in_tiles(candidates)
    vectors = filter_by_keys(points.drop("content"), candidates, "point")
    verified = map_groups(
        tiled.join(vectors, "point").withColumn("length", size("vector")),
        ["length", "table", "bucket", *TILE_KEYS],
        partial(_verify_candidates, hashes, min_cosine),
        f"node {RANKING_KEY_TYPE}, other {RANKING_KEY_TYPE}, links bigint",
        order=["node"],
    )
    totals = verified.groupBy("node", "other").agg(F.sum("links").alias("links"))
    return materialize(totals, "links")


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a matrix of their vectors for each distinct vector length."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[concat_ranges(offsets[rows], lengths[rows])].reshape(
            len(rows), length
        )


def _hash_vectors(
    hashes: Mapping[int, CrossPolytopeHash], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in _group_by_dimension(batch["vector"]):
            lsh = hashes[get_padded_width(vectors.shape[1])]
            yield from generate_cell_probes(batch["point"].take(rows), vectors, lsh)


def _verify_candidates(
    hashes: Mapping[int, CrossPolytopeHash],
    min_cosine: float,
    batch: pa.RecordBatch,
    tiles: list[slice],
) -> Iterator[pa.RecordBatch]:
    starts = np.array([tile.start for tile in tiles])
    for rows, vectors in _group_by_dimension(batch["vector"]):
        group = batch.drop_columns("vector").take(rows)
        bounds = np.unique(np.searchsorted(rows, np.append(starts, len(batch))))
        matches = list(
            _find_similar_pairs(group, normalize_rows(vectors), bounds, min_cosine)
        )
        copies = group["copies"].to_numpy()
        degrees = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for tile in _deduplicate_edges(
            matches, vectors, hashes[get_padded_width(vectors.shape[1])]
        ):
            degrees[tile.hosts] += tile.is_link @ copies[tile.guests]
            degrees[tile.guests] += copies[tile.hosts] @ tile.is_link
            member_idx, query_idx = tile.is_link.nonzero()
            union_components(roots, tile.hosts[member_idx], tile.guests[query_idx])
        edges = {
            "node": group["node"],
            "other": group["node"].take(roots),
            "links": degrees,
        }
        yield pa.record_batch(edges).filter(degrees > 0)


def _find_similar_pairs(
    batch: pa.RecordBatch,
    unit_vectors: np.ndarray,
    bounds: np.ndarray,
    min_cosine: float,
) -> Iterator[_Tile]:
    """Yield the tiles that contain a pair with cosine similarity of at least ``min_cosine``."""
    columns = (batch[name] for name in ("table", "is_host", "is_guest"))
    tables, is_member, is_query = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    for tile_rows in np.split(np.arange(len(batch)), bounds[1:-1]):
        members = tile_rows[is_member[tile_rows]]
        queries = tile_rows[is_query[tile_rows]]
        is_edge = (unit_vectors[members] @ unit_vectors[queries].T >= min_cosine) & (
            members[:, None] != queries
        )
        if is_edge.any():
            yield _Tile(tables[tile_rows[0]], members, queries, is_edge)


def _deduplicate_edges(
    tiles: list[_Tile], vectors: np.ndarray, lsh: CrossPolytopeHash
) -> Iterator[_Tile]:
    """Rehash the vectors to keep each edge only in the first table where its endpoints collide.

    If both probe each other's home bucket in that table, the edge is kept in the lower node's.
    """
    table = 0
    while tiles := [
        tile for tile in tiles if tile.table >= table and tile.is_link.any()
    ]:
        rows = np.unique(
            np.concatenate([side for t in tiles for side in (t.hosts, t.guests)])
        )
        buckets = lsh.buckets(vectors[rows], table)
        for tile in tiles:
            members, queries = (
                buckets[rows.searchsorted(side)] for side in (tile.hosts, tile.guests)
            )
            if tile.table > table:
                tile.is_link[
                    _probes_home_bucket(members, queries)
                    | _probes_home_bucket(queries, members).T
                ] = False
            else:
                tile.is_link[
                    _probes_home_bucket(members, queries)
                    & (tile.hosts[:, None] > tile.guests)
                ] = False
                yield tile
        table += 1


def _probes_home_bucket(
    left_buckets: np.ndarray, right_buckets: np.ndarray
) -> np.ndarray:
    """Return a mask of whether each left vector probes each right vector's home bucket."""
    home_buckets, inverse = np.unique(right_buckets[:, 0], return_inverse=True)
    return (left_buckets[:, :, None] == home_buckets).any(axis=1)[:, inverse]
