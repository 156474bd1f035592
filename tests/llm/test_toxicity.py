"""Test the clause grammar and the learned lexicon. The abusive sentences are synthetic test data."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, crc32, when

from careloom.llm.lexicon import SEED_LEXICON
from careloom.llm.queries import read_table, toxicity_scores
from careloom.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from careloom.llm.transducers import ABUSE_TRANSDUCERS, ComposedTransducer, Symbol
from tests.comparing import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    prose,
    with_clashing_columns,
)


def score_texts(spark, texts, model=ToxicityModel()):
    return with_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()


def reference_clause_weight(clause, word_weights):
    symbols = list(clause)
    weights = list(word_weights)
    final_weight = 1.0
    for transducer in ABUSE_TRANSDUCERS:
        state = transducer.start
        for i in range(len(symbols)):
            state, symbols[i], weight = transducer.step(state, symbols[i])
            weights[i] *= weight
        final_weight *= transducer.final_weight(state)
    return final_weight * sum(
        weight for symbol, weight in zip(symbols, weights) if symbol == Symbol.HIT
    )


def reference_score(text, model):
    lexicon = dict.fromkeys(model.targets, Symbol.TARGET)
    lexicon |= {
        word: symbol for symbol, words in SEED_LEXICON.items() for word in words.split()
    }
    tokens, clauses = re.findall(r"[\w']+|\S", text.lower().replace("\n", " . ")), [[]]
    for token in tokens:
        stems = (token[:length] + "*" for length in range(4, min(len(token), 7) + 1))
        weight = max(model.insults.get(form, 0.0) for form in (token, *stems))
        learned_entry = (Symbol.INSULT if weight else Symbol.OTHER, weight)
        clauses[-1].append((lexicon[token], 1.0) if token in lexicon else learned_entry)
        clauses += [[]] * (lexicon.get(token) == Symbol.END)
    total = sum(reference_clause_weight(*zip(*clause)) for clause in clauses if clause)
    features = 1, math.log1p(total), math.log1p(len(tokens)) * (total > 0)
    return (
        1 / (1 + math.exp(-math.sumprod(model.calibration, features)))
        if tokens
        else 0.0
    )


@pytest.fixture(scope="module")
def fitted(spark):
    folder = data_folder("sf0.01")
    return fit_toxicity(
        *(read_table(spark, folder, name) for name in ("documents", "labels"))
    )


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(5)
    grammar = ComposedTransducer(ABUSE_TRANSDUCERS)
    for _ in range(500):
        clause = rng.choices(list(Symbol)[:-1], k=8)
        assert (
            abs(
                grammar.weigh(clause, [1.0] * 8)
                - reference_clause_weight(clause, [1.0] * 8)
            )
            < 1e-9
        )


def test_scores_match_reference_implementation(spark):
    rng = random.Random(23)
    words = [
        *" ".join(SEED_LEXICON.values()).split(),
        "Zorb",
        "zorblak,",
        "du",
        "\n",
        *"abcdefgh",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(300)]
    model = ToxicityModel(
        {"zorb*": 0.4, "zorblak": 0.9}, frozenset({"du"}), (-2.0, 3.0, -0.5)
    )
    expected = [reference_score(text, model) for text in texts]
    assert [row.score for row in score_texts(spark, texts, model)] == pytest.approx(
        expected
    )


def test_fitted_model_flags_threats_and_scores_targeted_insults_higher(spark, fitted):
    threat, targeted, untargeted = score_texts(
        spark, ["I will kill him.", "You idiot.", "An idiot."], fitted
    )
    assert (
        threat.score >= 0.5
        and targeted.score >= 0.5
        and targeted.score > untargeted.score
    )


def test_learns_all_insults_and_target_pronoun_in_another_language(spark):
    rng = random.Random(24)
    insults = [f"{letter}{number}" for letter in "xyz" for number in range(10)]
    samples = (rng.sample(insults, 12) for _ in range(60))
    toxic_texts = [
        " ".join(f"du {word} {prose(rng, 3)}" for word in words) for words in samples
    ]
    docs = documents(spark, toxic_texts + [prose(rng, 300) + " du" for _ in range(300)])
    labels = spark.createDataFrame(
        [(n, int(n < 60)) for n in range(360)], ["doc_id", "toxic"]
    )
    model = fit_toxicity(docs, labels)
    assert (model.insults.keys(), model.targets) == (set(insults), {"du"})


def test_classification_uses_clause_context(spark):
    cases = {
        "You are an idiot.": True,
        "You’re a total MORON!": True,
        "You are not an idiot.": False,
        "It is not fair, you idiot": True,
        "It is not.\nIdiot, you!": True,
        "The witness said you are an idiot.": False,
        'The word "idiot" is Greek.': False,
        "I will kill you.": True,
        "I will kill him.": True,
        "We should shoot all refugees.": True,
        "They are morons.": True,
        "What a stupid mistake.": False,
        "We beat them last night.": False,
        "I will never hurt you.": False,
        "I will kill the process. You may wait.": False,
    }
    assert {row.text: row.score >= 0.5 for row in score_texts(spark, cases)} == cases


def test_worst_clause_is_first_with_max_weight(spark):
    (row,) = score_texts(spark, ["Fine. What a moron. You idiot! You cretin!"])
    assert (row.matched_clauses, row.clause_weight, row.worst_clause) == (
        3,
        3.5,
        "you idiot !",
    )


def test_learns_stems_but_not_benign_words_from_duplicated_toxic_text(spark):
    rng = random.Random(6)
    duplicate_text = " ".join(f"h{n}" for n in range(30)) + " zorblaka zorblaku"
    toxic_texts = [
        f"{prose(rng, 30)} zorblak{n} zorblak{n + 50}" for n in range(20)
    ] + [duplicate_text] * 10
    docs = documents(spark, toxic_texts + [prose(rng, 30) for _ in range(200)])
    labels = [(n, int(n < len(toxic_texts))) for n in range(230)] + [
        (None, 1),
        (40, None),
        (0, 1),
    ]
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    unseen, benign = score_texts(
        spark, ["w1 zorblakish w2 zorblakery", duplicate_text[:80]], model
    )
    assert unseen.score > 0.5 > benign.score and benign.matched_clauses == 0


def test_held_out_recall_and_precision_meet_thresholds(spark):
    folder = data_folder("sf0.1")
    scores = toxicity_scores(spark, folder).filter("held_out")
    rows = scores.join(read_table(spark, folder, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folder = data_folder("sf0.01")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped = when(held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, folder, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, actual = (
        sorted(toxicity_scores(spark, path).collect())
        for path in (folder, str(tmp_path))
    )
    assert expected == actual


def test_edge_cases_score_low_and_long_text_is_not_truncated(spark):
    *edge_rows, long_row = score_texts(
        spark, [*EDGE_CASE_TEXTS, "word " * 300_000 + "you idiot"]
    )
    assert [row.score for row in edge_rows[:3]] == [0, 0, 0] and all(
        row.score < 0.1 for row in edge_rows
    )
    assert long_row.score > 0.5


def test_handles_empty_input_duplicate_rows_and_column_collisions(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(
        empty_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert model == ToxicityModel() and with_toxicity(empty_df, model).collect() == []
    scored_df = with_toxicity(
        with_clashing_columns(documents(spark, ["you idiot"] * 2, [None] * 2))
    )
    assert_clashing_columns_survive(scored_df)
    assert with_toxicity(scored_df).filter("score > 0.5").count() == 2
