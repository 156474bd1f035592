"""Test the suffix array and repetition metrics against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import count
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm.quality import build_suffix_array, with_quality
from careloom.llm.queries import read_table, repetition_quality
from tests.comparing import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    prose,
    with_clashing_columns,
    split_into_words,
)


def covered(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def unique_words(start, num_words):
    return " ".join(f"u{i}" for i in range(start, start + num_words))


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 3]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(2)
    lines = [
        prose(rng, rng.randrange(9), 12) + rng.choice(["", " #$", "\r"])
        for _ in range(30)
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(20))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    rows = with_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split_into_words(row.text)
        nonblank_lines = [
            line for line in (row.text or "").split("\n") if split_into_words(line)
        ]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", row.text or ""))
        assert row.n_dup_lines == len(nonblank_lines) - len(set(nonblank_lines))
        assert row.n_repeat_words == len(covered(words, 3))
        assert [i for span in row.repeated_passages for i in range(*span)] == sorted(
            covered(words, 5)
        )
        assert row.n_passage_words == len(covered(words, 5))
        assert row.longest_repeat == next(
            n for n in count() if not covered(words, n + 1)
        )
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )


def test_quality_thresholds_at_boundary_values(spark):
    def repeat_passage(passage_length, gap_length):
        return f"{unique_words(0, passage_length)} {unique_words(1000, gap_length)} {unique_words(0, passage_length)}"

    cases = [
        (unique_words(0, 49), True, False),
        (unique_words(0, 50), False, True),
        (repeat_passage(35, 130), False, True),
        (repeat_passage(35, 129), False, False),
        (repeat_passage(25, 50), False, False),
        (repeat_passage(25, 49), True, False),
        (repeat_passage(50, 900), False, True),
        (repeat_passage(51, 900), False, False),
    ]
    rows = (
        with_quality(documents(spark, [case[0] for case in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.base_failed, row.kept) for row in rows] == cases


def test_quality_query_keeps_documents_labelled_high_quality(spark):
    data_dir = data_folder("sf0.01")
    high_quality_df = read_table(spark, data_dir, "labels").filter("quality = 1")
    scored_df = (
        repetition_quality(spark, data_dir)
        .join(high_quality_df, "doc_id")
        .filter("not base_failed")
    )
    assert scored_df.filter("kept").count() >= 0.99 * scored_df.count() > 0


def test_rejects_long_text_of_one_repeated_word(spark):
    row = with_quality(documents(spark, ["la " * 400_000])).first()
    assert (row.n_repeat_words, row.longest_repeat, row.kept) == (
        400_000,
        399_999,
        False,
    )


def test_handles_empty_input_duplicate_rows_and_clashing_columns(spark):
    assert with_quality(documents(spark, [])).collect() == []
    scored_df = with_quality(
        with_clashing_columns(documents(spark, ["a b"] * 2, [None] * 2))
    )
    assert_clashing_columns_survive(scored_df)
    assert [
        row.n_words for row in with_quality(scored_df).select("n_words").collect()
    ] == [2, 2]
