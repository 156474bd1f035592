"""Test Re-Pair round trips and compare stored token ids with the reference tokenizer."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careloom.llm.byte_bpe import Encoder, get_tokenizer_path
from careloom.llm.queries import compressed_token_ids, read_table
from careloom.llm.re_pair import compress
from careloom.llm.token_files import (
    read_token_documents,
    read_token_range,
    write_token_files,
)
from tests.comparing import data_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

VOCABULARY_FILE = "byte_bpe_50k.json"


def reference_token_ids(texts, name=VOCABULARY_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=200), st.integers(0, 200), st.integers(0, 200)
)
def test_any_grammar_range_expands_to_original_ids(ids, bound_a, bound_b):
    grammar = compress(np.array(ids, np.int32), min_count=2)
    start, stop = sorted([bound_a % (len(ids) + 1), bound_b % (len(ids) + 1)])
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_most_frequent_pair_is_replaced_first_and_rules_nest():
    grammar = compress(np.array([1, 2, 3] * 2 + [2, 3, 4, 2, 3]), min_count=2)
    assert (grammar.left.tolist(), grammar.right.tolist()) == ([2, 1], [3, 5])
    assert (grammar.lengths.tolist(), grammar.sequence.tolist()) == (
        [2, 3],
        [6, 6, 5, 4, 5],
    )


@pytest.mark.parametrize("period", [1, 1000])
def test_periodic_sequence_compresses_to_about_one_period(period):
    grammar = compress(np.arange(200_000) % period)
    assert len(grammar.left) + len(grammar.sequence) < period + 60


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_ids(name):
    rng = random.Random(8)
    parts = [*" \n\t\r  　\x1c\x85'.,-é中😀<", " ", "\n", "s", "ll", "ab", "42", "—"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(3000)]
    texts += [text or "" for text in EDGE_CASE_TEXTS] + [
        "a \n <|endoftext|> b<|endoftext|>"
    ]
    with open(get_tokenizer_path(name), encoding="utf-8") as tokenizer_file:
        ids, offsets = Encoder(tokenizer_file.read()).encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


def test_standard_query_reads_back_reference_ids(spark):
    folder = data_folder("sf0.01")
    docs = sorted(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(docs, reference_token_ids(text for _, text in docs)):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert sorted(map(tuple, compressed_token_ids(spark, folder).collect())) == expected


def test_edge_cases_round_trip_across_shards_with_random_access(spark, tmp_path):
    rng = random.Random(9)
    path = str(tmp_path / "ids")
    texts = ["no id", "twice", "twice", *EDGE_CASE_TEXTS, prose(rng, 100_000)]
    texts += [prose(rng, 100) for _ in range(30)]
    doc_ids = [None, -5, -5, *range(len(texts) - 3)]
    docs = with_clashing_columns(documents(spark, texts, doc_ids)).repartition(4)
    write_token_files(
        docs, path, get_tokenizer_path(VOCABULARY_FILE), end_id=50256, shard_bytes=2000
    )
    encoded = [[*ids, 50256] for ids in reference_token_ids(texts)]
    rows = read_token_documents(spark, path).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in rows] == list(zip(doc_ids, encoded))

    stream = [token_id for ids in encoded for token_id in ids]
    for start, stop in [
        (0, 1),
        (7, 7),
        (50, 5000),
        (len(stream) - 3000, len(stream) + 9),
    ]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert [token_id for chunk in chunks for token_id in chunk.ids] == stream[
            start:stop
        ]


def test_empty_input_writes_files_with_no_documents(spark, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(
        documents(spark, []), path, get_tokenizer_path(VOCABULARY_FILE), end_id=0
    )
    assert read_token_documents(spark, path).collect() == []
