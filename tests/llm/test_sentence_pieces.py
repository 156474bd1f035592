"""Test piece IDs against the SentencePiece library, and Viterbi against brute-force search."""

import random
from itertools import combinations, pairwise, product
from unittest.mock import patch

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from careloom.llm import sentence_pieces
from careloom.llm.byte_bpe import get_tokenizer_path
from careloom.llm.long_words import segment_long_words
from careloom.llm.merge_order import single_pass_pieces
from careloom.llm.piece_lattice import PieceModel, segment_words
from careloom.llm.queries import (
    read_table,
    sentence_piece_round_trip,
    load_standard_piece_model,
)
from careloom.llm.sentence_pieces import WordCutter, decode_pieces, with_piece_ids
from careloom.llm.word_ranks import WordRanks
from tests.comparing import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model():
    return load_standard_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


def round_trips(docs_df, model, **options):
    encoded_df = with_piece_ids(docs_df, model, **options)
    return encoded_df.withColumn("decoded", decode_pieces("piece_ids", model))


def reference_bpe(word, scores):
    symbols = list(word)
    while True:
        pairs = enumerate(map("".join, pairwise(symbols)))
        ranked = sorted(
            (-scores[pair], index, pair) for index, pair in pairs if pair in scores
        )
        if not ranked:
            return symbols
        _, index, pair = ranked[0]
        symbols[index : index + 2] = [pair]


def random_vocabularies(rng, count):
    """Yield random piece scores with many ties; a piece's parts may score lower or be missing."""
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab", repeat=size)
    ]
    for _ in range(count):
        pieces = ["a", "b", *rng.sample(ngrams, rng.randint(4, 16))]
        yield {piece: float(-len(piece) - rng.randrange(4)) for piece in pieces}


def test_single_pass_merge_matches_reference_bpe():
    rng, num_rejected = random.Random(12), 0
    for scores in random_vocabularies(rng, 600):
        if (pieces := single_pass_pieces(scores)) is None:
            num_rejected += 1
            continue
        for word in ("".join(rng.choices("ab", k=12)) for _ in range(30)):
            offsets = list(range(len(word) + 1))
            edges = [
                span
                for span in combinations(offsets, 2)
                if word[slice(*span)] in pieces
            ]
            for _, end, start in sorted((-scores[word[a:b]], b, a) for a, b in edges):
                if start in offsets and end in offsets:
                    offsets = [offset for offset in offsets if not start < offset < end]
            assert [
                word[start:end] for start, end in pairwise(offsets)
            ] == reference_bpe(word, scores)
    assert 50 < num_rejected < 550


@pytest.mark.parametrize("has_order", [True, False])
def test_lattice_matches_reference_bpe_with_and_without_merge_order(spark, has_order):
    rng = random.Random(13)
    vocabularies = random_vocabularies(rng, 100)
    scores = max(
        (v for v in vocabularies if bool(single_pass_pieces(v)) == has_order), key=len
    )
    pieces = {piece: (256 + index, scores[piece]) for index, piece in enumerate(scores)}
    words = {"".join(rng.choices("ab", k=rng.randint(1, 20))) for _ in range(300)}
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    actual = dict(
        segment_words(words_df, PieceModel(pieces, range(256), is_bpe=True)).collect()
    )
    assert actual == {
        word: [pieces[piece][0] for piece in reference_bpe(word, scores)]
        for word in words
    }


def test_standard_model_has_merge_order(model):
    assert model.in_merge_order.pieces.keys() == model.pieces.keys()


def test_viterbi_finds_most_likely_segmentation(spark):
    rng = random.Random(10)
    texts = [
        "".join(chars) for size in (1, 2, 3) for chars in product("ab", repeat=size)
    ]
    pieces = {
        text: (256 + index, -rng.uniform(1, 6)) for index, text in enumerate(texts)
    }

    def get_best_score(word):
        scores = (
            pieces[word[:n]][1] + get_best_score(word[n:])
            for n in range(1, min(len(word), 3) + 1)
        )
        return max(scores, default=0)

    words = {"".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(200)}
    words_df = spark.createDataFrame(
        [(word,) for word in [*words, "aé"]], "word string"
    )
    actual = dict(
        segment_words(words_df, PieceModel(pieces, range(256), is_bpe=False)).collect()
    )
    assert actual.pop("aé") == [256, *"é".encode()] and actual.keys() == words
    for word, ids in actual.items():
        path = [texts[piece_id - 256] for piece_id in ids]
        assert "".join(path) == word
        assert sum(pieces[piece][1] for piece in path) == pytest.approx(
            get_best_score(word)
        )


def test_standard_run_matches_sentencepiece_ids_and_round_trips(spark, library):
    folder = data_folder("sf0.01")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    for row in sentence_piece_round_trip(spark, folder).collect():
        text = texts.pop(row.doc_id)
        assert row.piece_ids == library.encode(text)
        assert (
            row.decoded_text == text
            and row.round_trips
            and row.n_pieces == len(row.piece_ids)
        )
    assert not texts


@pytest.mark.parametrize("common_words", [0, 40])
def test_edge_cases_match_sentencepiece_regardless_of_broadcast_size(
    spark, model, library, common_words
):
    rng = random.Random(11)
    parts = [*" \n\t\r;{.-=é中😀ﬁ▁͸", "  ", "the", "aa", "ing", "19", "<s>", "Привет"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " " * 70 + "x",
        "-" * 200,
        prose(rng, 100_000),
    ]
    texts += [
        "a" * 300_001,
        "x" + " " * 999,
        "1" + "".join(rng.choices("etaonéпрѣ", k=5000)),
    ]
    texts += [f"{number} {'=' * 300}" for number in range(1100)]
    docs_df = with_clashing_columns(documents(spark, texts, [None, 1] * len(texts)))
    result_df = round_trips(docs_df, model, common_words=common_words, decode=True)
    assert_clashing_columns_survive(result_df)
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.piece_ids == library.encode(row.text or ""), row.text
        assert row.decoded == row.decoded_text == (row.text or "").replace("▁", " ")


@pytest.mark.parametrize("listed", [0, 1, 4000])
def test_word_lookup_returns_rank_or_zero_if_unknown(listed):
    rng = random.Random(14)
    sizes = rng.choices(range(1, 30), k=9000)
    words = sorted({"".join(rng.choices("a\0é", [20, 1, 1], k=size)) for size in sizes})
    words += [f"{'_' * 16}{number}{'_' * 16}" for number in range(4000)]
    rng.shuffle(words)
    word_ranks = WordRanks.of(pa.array(words[:listed], pa.string()))
    expected = [*range(1, listed + 1), *[0] * (len(words) - listed)]
    assert word_ranks.find(pa.array(words * 2)).tolist() == expected * 2
    assert word_ranks.find(pa.array([], pa.string())).tolist() == []


def test_duplicate_rows_do_not_repeat_word_splitting(spark, model, library):
    split_count = spark.sparkContext.accumulator(0)

    class CountingCutter(WordCutter):
        def cut(self, texts):
            split_count.add(len(texts))
            return super().cut(texts)

    texts = [f"word{number} and more" for number in range(20)]
    rows = [row for row in enumerate(texts) for _ in range(2)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    with patch.object(sentence_pieces, "WordCutter", CountingCutter):
        actual = (
            with_piece_ids(docs_df, model, common_words=2)
            .select("doc_id", "piece_ids")
            .collect()
        )
    assert sorted(actual) == [(doc_id, library.encode(text)) for doc_id, text in rows]
    assert split_count.value == 3 * len(texts)


def test_rare_words_in_one_document_can_span_arrow_batches(spark, model, library):
    session = spark.newSession()
    rng = random.Random(15)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = list(enumerate(prose(rng, size) for size in (1, 6, 7, 8, 200, 2, 1, 50))) * 3
    docs_df = session.createDataFrame(rows, "doc_id long, text string")
    actual = (
        with_piece_ids(docs_df, model, common_words=0)
        .select("doc_id", "piece_ids")
        .collect()
    )
    assert sorted(actual) == sorted(
        (doc_id, library.encode(text)) for doc_id, text in rows
    )


def test_window_expands_when_suffix_affects_prefix_segmentation(spark):
    # In this synthetic vocabulary later pairs merge first, so merging starts at the end of the word.
    letters = "abcdefghijklm"
    texts = [*letters, *(letters[i : i + 2] for i in range(len(letters) - 1))]
    model = PieceModel(
        {t: (256 + n, float(n)) for n, t in enumerate(texts)}, range(256), True
    )
    words_df = spark.createDataFrame(
        [(letters,), (letters[:-1],), ("ab😀éab😀éa",)], "word string"
    )
    actual = dict(segment_long_words(words_df, model).collect())
    assert actual == dict(segment_words(words_df, model).collect())
    assert [texts[piece_id - 256] for piece_id in actual[letters][:2]] == ["a", "bc"]


def test_decoding_skips_null_control_and_out_of_range_ids(spark, model):
    rows = [(None,), ([],), ([1, 272, None, -4, 99_999, 2],), ([3 + 0xFF],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    texts = [text for (text,) in ids_df.select(decode_pieces("ids", model)).collect()]
    assert texts == ["", "", "the", "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert round_trips(documents(spark, []), model).collect() == []
