"""Test source mixing: per-source targets, balanced sampling and determinism."""

import random
from collections import Counter

import numpy as np
import pytest

from careloom.llm import mixing
from careloom.llm.mixing import apply_mix, run_flight_phase, run_landing_phase, plan_mix
from careloom.llm.queries import read_table, source_mix, plan_standard_mix
from tests.comparing import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
    split_into_words,
)


@pytest.mark.parametrize(
    "sizes", [[90, 40, 33, 20, 7, 5, 1], [5] * 7, [1000] + [3] * 6, [0] * 7]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng, sizes = np.random.default_rng(3), np.array(sizes, float)
    probabilities = rng.uniform(0.1, 0.9, len(sizes))
    samples = np.array(
        [
            run_flight_phase(probabilities, sizes, rng.random(len(sizes)))
            for _ in range(2000)
        ]
    )
    assert np.allclose(samples.sum(axis=1), probabilities.sum())
    assert np.allclose(samples @ sizes, probabilities @ sizes)
    assert (samples % 1 > 0).sum(axis=1).max() <= 2
    assert np.allclose(samples.mean(axis=0), probabilities, atol=0.04)


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase(
        np.array([1, 0.5, 0.5, 0]), np.array([9, 10, 6, 1])
    ).tolist() == [1, 0, 1, 0]
    assert run_landing_phase(np.array([0.5, 0.5]), np.array([4, 4])).tolist() == [0, 1]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are B=5, a=2, b=1, é=5 and null=2. The budget is 1500 words.
    sizes = {"a": 170, None: 400, "é": 0, "B": 30, "b": 400}
    docs_df = documents(spark, ["w " * size for size in sizes.values()], sources=sizes)
    targets = {row.source: row.target for row in plan_standard_mix(docs_df).collect()}
    assert targets == pytest.approx(
        {"B": 60, "a": 340, "é": 0, "b": 1100 / 3, None: 2200 / 3}
    )


def test_source_mix_query_meets_reference_targets(spark):
    data_dir = data_folder("sf0.01")
    sizes = Counter()
    sampled_words = Counter()
    docs_by_id = {
        row.doc_id: row for row in read_table(spark, data_dir, "documents").collect()
    }
    for doc in docs_by_id.values():
        sizes[doc.source] += len(split_into_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        shares = {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    for row in source_mix(spark, data_dir).collect():
        doc = docs_by_id.pop(row.doc_id)
        assert (row.size, row.source_size) == (
            len(split_into_words(doc.text)),
            sizes[doc.source],
        )
        assert row.target == pytest.approx(targets[doc.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[doc.source] += row.taken
    assert not docs_by_id and dict(sampled_words) == pytest.approx(targets, rel=0.02)


def test_block_sampling_of_skewed_source_is_balanced_and_deterministic(spark):
    rng = random.Random(4)
    texts = ["w " * int(rng.lognormvariate(3, 1)) for _ in range(900)]
    docs_df = documents(
        spark, texts, sources=rng.choices(["hot", "cold", None], [8, 1, 1], k=900)
    )
    weights_df = spark.createDataFrame(
        [("hot", 6), ("cold", 1), (None, 1)], ["source", "weight"]
    )
    rows = plan_mix(docs_df, weights_df, volume=1.2, block_size=40).collect()
    repartitioned_rows = plan_mix(
        docs_df.repartition(5), weights_df, volume=1.2, block_size=40
    ).collect()
    assert Counter(rows) == Counter(repartitioned_rows) and len(rows) == 900
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
    )
    large_block_rows = plan_mix(docs_df, weights_df, volume=1.2).collect()
    for source in ("hot", "cold", None):
        source_rows = [row for row in rows if row.source == source]
        tolerance = max(row.size for row in source_rows) / 2
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=tolerance
        )
        sampled_words = sum(
            row.taken for row in large_block_rows if row.source == source
        )
        assert sampled_words == pytest.approx(source_rows[0].target, abs=10)
        epochs = source_rows[0].target / source_rows[0].source_size
        assert sum(row.copies for row in source_rows) == pytest.approx(
            epochs * len(source_rows), abs=2
        )


def test_edge_case_and_duplicate_rows_are_planned_and_copied_individually(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, *["same row"] * 6]
    docs_df = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    plan_df = plan_standard_mix(docs_df)
    rows = plan_df.collect()
    mixed_df = apply_mix(docs_df, plan_df)
    assert sorted(row.size for row in rows) == sorted(
        len(split_into_words(text)) for text in texts
    )
    assert mixed_df.columns == docs_df.columns
    assert_clashing_columns_survive(mixed_df)
    sizes = Counter(len(split_into_words(row.text)) for row in mixed_df.collect())
    assert sizes == Counter(row.size for row in rows for _ in range(row.copies))


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert apply_mix(docs_df, plan_standard_mix(docs_df)).collect() == []


def test_heavily_duplicated_row_is_distributed_across_blocks_and_partitions(
    spark, monkeypatch
):
    original_fly_block = mixing._fly_block

    def fly_block_with_size_check(block):
        assert len(block) <= 100
        return original_fly_block(block)

    monkeypatch.setattr(mixing, "_fly_block", fly_block_with_size_check)
    monkeypatch.setattr(mixing, "_REPEATS_AT_ONCE", 100)
    docs_df = documents(spark, ["same row"] * 2000, [None] * 2000)
    plan_df = plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, [1]), volume=1.5, block_size=40
    )
    assert Counter(row.copies for row in plan_df.collect()) == {1: 1000, 2: 1000}
    partition_sizes = Counter(
        apply_mix(docs_df, plan_df).selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) <= 1500
