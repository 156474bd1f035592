"""Test the output of each corpus pipeline stage on clean and edge-case documents."""

import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from careloom.llm.byte_bpe import get_tokenizer_path
from careloom.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    prose,
    with_clashing_columns,
    split_into_words,
)
from tests.planning import capture_query_plans
from tests.test_executor_loss import losing_shuffle_output


def test_pipeline_chains_stages_and_recovers_from_lost_shuffle_output(spark, tmp_path):
    rng, data_dir = random.Random(17), str(tmp_path)
    clean_texts = [prose(rng, 80) for _ in range(20)]
    near_duplicate = clean_texts[0].replace(" ", "\n", 1).upper()
    texts = [
        *clean_texts,
        "too short",
        "spam " * 99,
        clean_texts[1],
        f"{clean_texts[2]}\n{prose(rng, 60)}",
        near_duplicate,
    ]
    docs_df = documents(spark, texts)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        stage_outputs.append(sorted((docs_df := result_df).collect()))
    filtered, trimmed, deduplicated, mixed = stage_outputs
    assert [row.doc_id for row in filtered] == [*range(20), 22, 23, 24]
    assert [row.doc_id for row in trimmed] == [*range(20), 23, 24]
    assert trimmed[20].text == texts[23].split("\n")[1]
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert deduplicated == trimmed[:-1] == sorted(set(mixed))
    assert sum(len(split_into_words(row.text)) for row in mixed) == pytest.approx(
        1.5 * 1660, abs=40
    )

    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    with losing_shuffle_output(spark, times=25, pause=0.7):
        output_df = corpus_pipeline.run(spark, data_dir)
    encoded = output_df.collect()
    expected = Counter(
        (row.doc_id, *reference_tokenizer.encode(row.text)) for row in mixed
    )
    assert Counter((row.doc_id, *row.piece_ids) for row in encoded) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, name, stage):
    long_text = prose(random.Random(18), 30_000)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text], [None] * 12, [None] * 12
    )
    docs_df = with_clashing_columns(docs_df).selectExpr(
        "*", "'own' kept", "'own' removed_lines"
    )
    result_df = materialize(stage(spark, docs_df, ""), name)
    assert_clashing_columns_survive(result_df)
    assert {(row.kept, row.removed_lines) for row in result_df.collect()} == {
        ("own", "own")
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[2:4])
def test_dedup_and_mixing_stages_shuffle_text_only_once(spark, name, stage):
    session = spark.newSession()
    rng = random.Random(21)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = materialize(
        documents(session, [prose(rng, 60) for _ in range(9)] * 2), "documents"
    )
    plans = capture_query_plans(lambda: stage(session, docs_df, ""))
    assert len(re.findall(r"Exchange .*\n.*\btext#\d+, lang#", plans)) == 1


def test_drops_documents_left_too_short_by_line_deduplication(spark):
    rng = random.Random(22)
    shared_line = prose(rng, 60)
    unique_lines = [prose(rng, num_words) for num_words in (49, 50)]
    docs_df = documents(
        spark,
        [
            shared_line,
            *(f"{shared_line}\n{line}" for line in unique_lines),
            "short but whole",
        ],
    )
    result_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "").orderBy(
        "doc_id"
    )
    assert [row.text for row in result_df.collect()] == [
        shared_line,
        unique_lines[1],
        "short but whole",
    ]


def test_encoding_preserves_duplicate_rows_and_overwrites_output_columns(spark):
    docs_df = documents(spark, ["the"] * 2, [1, 1]).selectExpr(
        "*", "'x' n_pieces", "'y' _salt"
    )
    encoded_df = corpus_pipeline.encode_pieces(spark, docs_df, "")
    assert (
        encoded_df.select("piece_ids", "n_pieces", "_salt").collect()
        == [([272], 1, "y")] * 2
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
