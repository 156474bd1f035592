"""Test SimHash and embedding near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from careloom.llm import bucket_screen, embedding_dedup
from careloom.llm.cross_polytope import hadamard_transform, normalize_rows
from careloom.llm.embedding_dedup import cluster_embeddings
from careloom.llm.queries import (
    embedding_near_duplicates,
    read_table,
    simhash_near_duplicates,
)
from careloom.llm.simhash import keep_one_per_group, near_duplicate_groups
from careloom.llm.vantage_trees import find_edges_within_radius
from tests.comparing import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    prose,
    with_clashing_columns,
    split_into_words,
)


def min_component_labels(num_nodes, edges):
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_into_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=2):
    hashes = np.array(fingerprints, np.uint64)
    edges = np.argwhere(np.bitwise_count(hashes[:, None] ^ hashes) <= radius)
    return min_component_labels(len(hashes), edges.tolist())


def test_simhash_query_matches_brute_force(spark):
    data_dir = data_folder("sf0.01")
    docs = sorted(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    fingerprints = [plain_fingerprint(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[root].doc_id)
        for doc, fingerprint, root in zip(
            docs, fingerprints, reference_components(fingerprints)
        )
    ]
    assert (
        sorted(row[:3] for row in simhash_near_duplicates(spark, data_dir).collect())
        == expected
    )


@pytest.mark.parametrize(("radius", "shard_size"), [(2, 100_000), (2, 60), (3, 400)])
def test_vp_trees_preserve_connectivity_across_shards_and_in_dense_clusters(
    spark, radius, shard_size
):
    rng = random.Random(13)
    fingerprints = {1 << i | 1 << j for i, j in combinations(range(40), 2)}
    for _ in range(600):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fingerprint)
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    points_df = spark.createDataFrame(
        enumerate(signed), "node bigint, fingerprint bigint"
    )
    edges = find_edges_within_radius(points_df, radius, shard_size).distinct().collect()
    assert min_component_labels(len(fingerprints), edges) == reference_components(
        list(fingerprints), radius
    )


def test_keeps_one_row_per_group_with_edge_case_texts_null_ids_and_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, "ONE", prose(random.Random(14), 50_000)]
    docs_df = documents(
        spark, [*texts, "twice", "twice", "one"], [*range(len(texts)), 50, 50, None]
    )
    docs_df = with_clashing_columns(docs_df)
    groups_df = near_duplicate_groups(docs_df)
    null_id_row, *rows = groups_df.orderBy("doc_id").collect()
    assert [row.fingerprint % 2**64 for row in rows[:-2]] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in rows] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        7,
        8,
        9,
        4,
        11,
        50,
        50,
    ]
    assert (null_id_row.doc_id, null_id_row.component_id, null_id_row.kept) == (
        None,
        4,
        False,
    )
    deduplicated_df = keep_one_per_group(docs_df, groups_df)
    assert_clashing_columns_survive(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        4,
        5,
        6,
        7,
        8,
        9,
        11,
        50,
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def embeddings(spark, vectors, ids=None):
    rows = list(zip(ids or range(len(vectors)), vectors))
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_sylvester_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert np.allclose(hadamard_transform(np.eye(16)), signs / 4)


@pytest.mark.parametrize("dimensions", [64, 100])
def test_finds_pairs_just_above_similarity_threshold_and_none_below(spark, dimensions):
    rng = np.random.default_rng(15)
    originals = normalize_rows(rng.normal(size=(600, dimensions)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(rng, originals[:400], 0.9001),
            rotate_vectors(rng, originals[400:], 0.8999),
        ]
    )
    rows = (
        cluster_embeddings(embeddings(spark, vectors.tolist()))
        .orderBy("vec_id")
        .collect()
    )
    is_matched = [
        row.component_id == row.vec_id - 600 and row.n_links == 1
        for row in rows[600:1000]
    ]
    assert np.mean(is_matched) >= 0.98
    assert all(row.kept and row.n_links == 0 for row in rows[400:600] + rows[1000:])


def test_embedding_query_matches_brute_force_and_prunes_candidates(spark, tmp_path):
    rng = np.random.default_rng(20)
    original_in_tiles = embedding_dedup.Tiling.in_tiles
    dataset_rows = (
        read_table(spark, data_folder("sf0.1"), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    unit_vectors = normalize_rows(np.array([row.embedding for row in dataset_rows]))
    unit_vectors = np.vstack(
        [
            unit_vectors,
            rotate_vectors(rng, unit_vectors[:30], 0.97),
            rotate_vectors(rng, unit_vectors[:10], 0.99),
        ]
    )
    embeddings(spark, unit_vectors.tolist()).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with patch.object(
        embedding_dedup.Tiling, "in_tiles", autospec=True
    ) as in_tiles_spy:
        in_tiles_spy.side_effect = original_in_tiles
        rows = sorted(embedding_near_duplicates(spark, str(tmp_path)).collect())
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    expected = zip(
        adjacency.sum(axis=1) - 1,
        min_component_labels(len(unit_vectors), np.argwhere(adjacency).tolist()),
    )
    assert [(row.n_links, row.component_id) for row in rows] == list(expected)
    assert in_tiles_spy.call_args.args[1].count() < len(unit_vectors) / 2


@pytest.mark.parametrize("crowded_cell", [bucket_screen.CROWDED_CELL, 100])
def test_dense_cluster_is_tiled_and_each_edge_is_counted_once(
    spark, monkeypatch, crowded_cell
):
    monkeypatch.setattr(bucket_screen, "CROWDED_CELL", crowded_cell)
    rng = np.random.default_rng(16)
    centre = normalize_rows(rng.normal(size=(1, 64)))
    cluster = rotate_vectors(rng, centre.repeat(200, axis=0), 0.99)
    vectors = np.vstack(
        [rng.normal(size=(300, 64)), cluster, cluster[:50], 3 * cluster[:9]]
    )
    unit_vectors = normalize_rows(rng.permutation(vectors))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    rows = cluster_embeddings(
        embeddings(spark, unit_vectors.tolist()), tile_size=32
    ).collect()
    expected = zip(
        adjacency.sum(axis=1) - 1,
        min_component_labels(len(unit_vectors), np.argwhere(adjacency).tolist()),
    )
    assert [(row.n_links, row.component_id) for row in sorted(rows)] == list(expected)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_vectors = [
        [1e200, 1e200],
        [1e-200, 1e-200],
        [1.0, 1.0, 0.0],
        [-5.0],
        [-5.0],
        [2.0, 2.0],
    ]
    embeddings_df = embeddings(
        spark, invalid_vectors + valid_vectors, [*range(12), 20, 21, 22, 23, 23, None]
    )
    rows = (
        cluster_embeddings(with_clashing_columns(embeddings_df))
        .orderBy("vec_id")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]


def test_empty_embeddings_table_returns_no_groups(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []
