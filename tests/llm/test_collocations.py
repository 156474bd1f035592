"""Test phrase counts and collocations against Python and SQL reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from careloom.llm import sql
from careloom.llm.collocations import mine_collocations, score_phrases
from careloom.llm.hat_trie import Container, Paths, Trie
from careloom.llm.phrase_counts import CountingLimits, count_phrases, build_prefix_runs
from careloom.llm.queries import phrase_collocations
from tests.building import collect_sorted_rows
from tests.comparing import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_documents_match_sql,
    prose,
    with_clashing_columns,
)

# Small enough to force container bursts, spills and ID reassignment in every task, and chunked
# partition merges.
SMALL_LIMITS = CountingLimits(
    burst_size=32, trie_paths=500, trie_bytes=900, merge_bytes=3000
)


def make_corpus_df(spark, rows):
    rdd = spark.sparkContext.parallelize(rows, 3)
    return spark.createDataFrame(rdd, "lang string, text string")


def generate_rows():
    rng = random.Random(3)
    extras = [
        "New York",
        "new york CITY",
        "É é",
        "a a a a",
        ". ",
        ",",
        "\t",
        "\r\n",
        "?!",
    ]
    texts = [
        " ".join(
            prose(rng, rng.randrange(9), 60) + " " + rng.choice(extras)
            for _ in range(12)
        )
        for _ in range(150)
    ]
    return [
        (rng.choice(["en", "en", None, "und", "", "x\ny z"]), t)
        for t in texts + EDGE_CASE_TEXTS * 9
    ]


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, " ".join(words[start:end])) for end in ends)
    return counts


def paths_to_counter(paths):
    path_counts = Counter()
    for path, count in zip(map(tuple, paths.ids.T.tolist()), paths.counts.tolist()):
        path_counts[path] += count
    return path_counts


def iter_containers(trie, depth=1):
    for child in trie.children:
        is_leaf = isinstance(child, Container)
        yield from [(depth, child)] if is_leaf else iter_containers(child, depth + 1)


def test_trie_bursts_on_frequent_prefixes_and_evicts_whole_subtrees():
    ids = (1000 ** np.random.default_rng(1).random((3, 30_000)) ** 2).astype(np.int32)
    trie = Trie(3, burst_size=50)
    for batch in np.split(ids, 10, axis=1):
        trie.add(Paths(batch, np.ones(batch.shape[1], np.int64)))
    expected = Counter(map(tuple, ids.T.tolist()))
    assert paths_to_counter(trie.paths()) == expected and trie.size == len(expected)
    assert {depth for depth, _ in iter_containers(trie)} == {1, 2, 3}
    assert max(container.size for _, container in iter_containers(trie)) <= 50

    evicted = trie.evict(keep=len(expected) // 2)
    assert paths_to_counter(evicted) + paths_to_counter(trie.paths()) == expected
    assert 0 < trie.size <= len(expected) // 2
    assert (
        not set(evicted.ids[0]) & set(trie.paths().ids[0]) and 1 in trie.paths().ids[0]
    )


@pytest.mark.parametrize(
    ("max_words", "min_count", "limits"),
    [(3, 3, CountingLimits()), (4, 2, SMALL_LIMITS), (1, 1, SMALL_LIMITS)],
)
def test_phrase_counts_match_reference(spark, max_words, min_count, limits):
    rows = generate_rows()
    counts = reference_ngram_counts(rows, max_words).items()
    expected = [
        (*key, count) for key, count in counts if count >= min_count or not key[1]
    ]
    counts_df = count_phrases(make_corpus_df(spark, rows), max_words, min_count, limits)
    assert collect_sorted_rows(counts_df) == sorted(expected)


def test_skewed_bigram_prefix_is_balanced_across_partitions(spark):
    rows = [
        ("en", " ".join(f"of the w{row}x{n}" for n in range(200))) for row in range(60)
    ]
    runs_df = build_prefix_runs(make_corpus_df(spark, rows), 3, CountingLimits())
    sizes = [
        size
        for _, size in runs_df.groupBy("partition")
        .agg(F.sum(length("shared")))
        .collect()
    ]
    assert max(sizes) < 2 * sum(sizes) / len(sizes)


def test_phrase_collocations_query_matches_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_documents_match_sql(
        phrase_collocations(spark, data_dir), sql.PHRASE_COLLOCATIONS, data_dir
    )


def test_score_uses_weakest_split_without_int64_overflow(spark):
    scale = 10**15
    counts = {
        "a": 9 * scale,
        "b": 4 * scale + 1,
        "c": 6 * scale,
        "a b": 3 * scale,
        "b c": 2 * scale,
    }
    rows = [
        ("en", phrase, count) for phrase, count in (counts | {"a b c": scale}).items()
    ]
    scored_df = score_phrases(
        spark.createDataFrame(rows, "lang string, phrase string, count bigint")
    )
    assert collect_sorted_rows(scored_df, "phrase", "a", "l", "r", "score") == [
        ("a b", 3 * scale, 9 * scale, 4 * scale + 1, 249_999),
        ("a b c", scale, 9 * scale, 2 * scale, 55_555),
    ]


def test_handles_ties_duplicate_rows_long_texts_and_clashing_columns(spark):
    rows = [(None, "é x. Z y; k l")] * 10 + [
        ("en", "p q. " * 600_000),
        (None, "k l"),
        ("de", None),
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, rows)).selectExpr(
        "*", "1 as phrase", "2 as a"
    )
    assert collect_sorted_rows(mine_collocations(docs_df, top=2)) == [
        ("en", 1, "p q", 600_000, 600_000, 600_000, 1_200_000, 1_000_000),
        ("und", 1, "k l", 11, 11, 11, 62, 1_000_000),
        ("und", 2, "z y", 10, 10, 10, 62, 1_000_000),
    ]


@pytest.mark.parametrize("rows", [[], [("en", None), (None, ""), ("en", " .")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(make_corpus_df(spark, rows)).isEmpty()
