"""Test prefix token counts on synthetic text against the reference tokenizer run on each prefix."""

import random
import unicodedata
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from careloom.llm.byte_bpe import get_tokenizer_path
from careloom.llm.prefix_bpe import PrefixCounter
from careloom.llm.queries import read_table, token_counts
from careloom.llm.token_counts import (
    build_budget_report,
    tokens_in_prefix,
    truncate_to_budget,
    with_token_counts,
)
from careloom.sources.scratch import materialize
from tests.building import collect_by_key, collect_sorted_rows
from tests.comparing import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)
from tests.planning import explain

TOKENIZER_PATH = get_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)

# Fragments that affect how the preceding text is tokenized: contractions, special tokens,
# combining marks and syllables.
FRAGMENTS = [
    *"'''strevmld aaAB 12!<|>.\n\t  \x85\x1cİΣßJK中😀",
    *"̸̣́̌̈́각োཱི\U0001d160",
    *(
        "'re",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "ing",
        "the",
        "tion",
    ),
]


def tokens(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


def count_tokens_per_prefix(text):
    return [tokens((text or "")[:end]) for end in range(len(text or "") + 1)]


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(Path(TOKENIZER_PATH).read_text("utf-8"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(400)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "An extraordinary misunderstanding, wasn't it?",
        *random_texts,
    ]


@pytest.fixture(scope="module")
def counted(spark, texts):
    return materialize(
        with_token_counts(documents(spark, texts), TOKENIZER_PATH), "counted"
    )


@settings(max_examples=400)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_prefix_counts_match_reference_for_arbitrary_text(counter, text):
    assert counter.counts(text) == count_tokens_per_prefix(text)


def test_prefix_counts_match_reference_for_vocabulary_words_and_repeats(counter):
    rng = random.Random(1)
    vocabulary = sorted(filter(str.isascii, REFERENCE_TOKENIZER.get_vocab()))
    words = [
        "".join(rng.choices(vocabulary, k=3)).replace("</w>", "") for _ in range(1500)
    ]
    for text in [*words, "a" * 70, "ha" * 40, "!" * 70, "😂" * 30, "é" * 20]:
        assert counter.counts(text) == count_tokens_per_prefix(text)


def test_prefix_counts_match_reference_for_long_combining_sequences(counter):
    # Combining marks that compose, decompose, or merge with adjacent characters in the vocabulary.
    edge_case_marks = (
        "\u0301\u0304\u0308\u0313\u0323\u0336\u0338\u0344\u0345\u064e\u0651\u0e39\u0e49"
    )
    edge_case_marks += "\u0f73"
    rng = random.Random(2)
    marks = list(filter(unicodedata.combining, map(chr, range(0x20000))))
    for _ in range(400):
        sampled = [
            *rng.sample(edge_case_marks, rng.randint(1, 4)),
            *rng.sample(marks, rng.randrange(2)),
        ]
        bases = rng.choices(["", "it's", *" alİΑ'<1ผ\u0958"], k=2)
        text = "".join(
            base + "".join(rng.choices(sampled, k=rng.randrange(90))) for base in bases
        )
        assert counter.counts(f"{text}!x") == count_tokens_per_prefix(
            f"{text}!x"
        ), ascii(text)


def test_unicodedata_has_combining_class_for_every_reordered_mark(counter):
    code_points = (code for code in range(0x20000) if not 0xD800 <= code < 0xE000)
    first_chars = {
        REFERENCE_TOKENIZER.normalizer.normalize_str(chr(code))[0]
        for code in code_points
    }
    assert all(map(unicodedata.combining, filter(counter._is_mark, first_chars)))


@pytest.mark.parametrize("marks", ["\u0301", "\u0301\u0308\u0316\u0323\u0336"])
def test_combining_sequences_are_processed_in_linear_time(counter, marks):
    def count_chars_read(length):
        text = "a" + "".join(random.Random(3).choices(marks, k=length))
        with patch.object(counter, "_read", wraps=counter._read) as read_spy:
            assert counter.counts(text)[-1] == tokens(text)
        return sum(len(call.args[1]) for call in read_spy.call_args_list)

    assert count_chars_read(4000) < 4.5 * count_chars_read(1000)


def test_stored_prefix_counts_match_reference(counted, texts):
    expected = {
        n: (count_tokens_per_prefix(text), tokens(text)) for n, text in enumerate(texts)
    }
    assert collect_by_key(counted, "doc_id", "prefix_tokens", "n_tokens") == expected


def test_standard_query_matches_reference_counts(spark):
    folder = data_folder("sf0.01")
    texts = collect_by_key(read_table(spark, folder, "documents"), "doc_id", "text")
    counts = {doc_id: tokens(text) for doc_id, text in texts.items()}
    expected = [
        (n, len(texts[n].encode()), count, count > 2048) for n, count in counts.items()
    ]
    assert collect_sorted_rows(token_counts(spark, folder)) == sorted(expected)


@pytest.mark.parametrize("whole_words", [False, True])
def test_truncation_keeps_longest_prefix_within_budget_without_udfs(
    counted, texts, whole_words
):
    def find_longest_prefix(text, budget):
        ends = [
            end
            for end, count in enumerate(count_tokens_per_prefix(text))
            if count <= budget
        ]
        valid_ends = [
            end
            for end in ends
            if not whole_words or text[end : end + 1] in " \t\n\v\f\r"
        ]
        return text[: max(valid_ends, default=0)]

    truncated_df = truncate_to_budget(counted, col("doc_id") % 7, whole_words)
    prefixes = [
        text and find_longest_prefix(text, doc_id % 7)
        for doc_id, text in enumerate(texts)
    ]
    expected = {
        n: (text, tokens(text), count_tokens_per_prefix(text))
        for n, text in enumerate(prefixes)
    }
    assert (
        collect_by_key(truncated_df, "doc_id", "text", "n_tokens", "prefix_tokens")
        == expected
    )
    assert "Python" not in explain(truncated_df)


def test_tokens_in_prefix_and_budget_report(spark):
    docs = documents(
        spark, ["one two three four", "one", None], sources=["a", "a", None]
    )
    counts_df = with_token_counts(docs, TOKENIZER_PATH)
    assert collect_sorted_rows(
        counts_df.select(*map(tokens_in_prefix, (-1, 7, 99))).toDF(*"abc")
    ) == [
        (0, 0, 0),
        (0, 1, 1),
        (0, 2, 4),
    ]
    assert collect_sorted_rows(
        build_budget_report(counts_df, [2, 4], by=["source"])
    ) == [
        (None, 2, 1, 0, 0, 0, 0),
        (None, 4, 1, 0, 0, 0, 0),
        ("a", 2, 2, 1, 3, 2, len("three four")),
        ("a", 4, 2, 0, 5, 0, 0),
    ]


def test_very_long_texts_and_words(spark):
    texts = ["a" * 300_001, "é" * 50_000, "many words, " * 300_000, " " * 50_000]
    texts.append("z" + "\u0301\u0323" * 25_000)
    counts_df = with_token_counts(documents(spark, texts), TOKENIZER_PATH)
    assert collect_by_key(counts_df, "doc_id", "n_tokens") == dict(
        enumerate(map(tokens, texts))
    )


def test_handles_empty_input_duplicate_rows_and_column_collisions(spark):
    assert with_token_counts(documents(spark, []), TOKENIZER_PATH).collect() == []
    docs = with_clashing_columns(documents(spark, ["a b c"] * 2, ids=[None, None]))
    counts_df = with_token_counts(
        docs.selectExpr("*", "'x' as n_tokens", "1 as kept"), TOKENIZER_PATH
    )
    truncated_df = truncate_to_budget(counts_df, 2)
    assert_clashing_columns_survive(truncated_df)
    assert (
        collect_sorted_rows(truncated_df, "doc_id", "text", "n_tokens", "kept")
        == [(None, "a b ", 2, 1)] * 2
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="prefix counts need"):
        with_token_counts(documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"))
