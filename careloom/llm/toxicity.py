"""Score document toxicity by matching clauses against a weighted pattern grammar.

A lexicon maps tokens to grammar symbols. Labelled documents in any language extend it with insults
and forms of address, and calibrate the mapping from matched clause weight to probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    exp,
    lit,
    log1p,
    when,
    xxhash64,
)

from careloom.llm.arrays import row_sums, to_struct_array
from careloom.llm.columns import with_struct_fields
from careloom.llm.lexicon import learn_insults, learn_targets, classify_tokens, tokenize
from careloom.llm.texts import map_texts, text_or_empty
from careloom.llm.transducers import ABUSE_TRANSDUCERS, ComposedTransducer, Symbol
from careloom.sources.scratch import temporary_table


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult weights, target terms and calibration. The defaults work without training.

    Log-odds are the dot product of ``calibration`` and (1, log1p(clause weight), log1p(tokens)).
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    targets: frozenset[str] = frozenset()
    calibration: tuple[float, float, float] = (-3.0, 4.0, 0.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled by id hash. This single limit bounds everything that
    is broadcast or collected. Rows with a null id or label are skipped. An id with conflicting
    labels counts as toxic, and one with several texts uses the minimum. The default model is
    returned unless both classes are present. Other columns are ignored.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(bool_or(col("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min(text_or_empty()).alias("text"))
        .withColumn("doc_id", col("doc_id").cast("bigint"))
    )
    with temporary_table(labelled_docs, "examples") as examples:
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        insults = learn_insults(examples)
        model = ToxicityModel(insults, learn_targets(examples, insults))
        return replace(
            model, calibration=_fit_calibration(with_toxicity(examples, model), model)
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] based only on each row's full ``text``, without a shuffle.

    Also adds ``n_tokens``, the ``matched_clauses`` count, their total ``clause_weight`` and
    ``worst_clause``: the tokens of the highest-weighted clause (first on ties, null if none
    matched). Clauses end at a line break or sentence-ending punctuation.

    Null or empty text scores 0, and runtime is linear in text length. Duplicate rows get equal
    scores and empty input gives empty output. Other columns pass through, nulls included, unless
    they share a name with an output column.
    """
    match_stats = map_texts(
        partial(
            _match_clauses, grammar=ComposedTransducer(ABUSE_TRANSDUCERS), model=model
        ),
        "struct<n_tokens:bigint,matched_clauses:bigint,clause_weight:double,worst_clause:string>",
    )
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.calibration, _calibration_features())
    )
    score = when(col("n_tokens") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return with_struct_fields(docs, match_stats).withColumn("score", score)


def _calibration_features() -> list[Column]:
    """Build the feature columns. Length only indicates match density, so it is 0 with no match."""
    log_length = when(col("matched_clauses") > 0, log1p("n_tokens")).otherwise(0.0)
    return [lit(1.0), log1p("clause_weight"), log_length]


def _match_clauses(
    texts: pa.Array, grammar: ComposedTransducer, model: ToxicityModel
) -> pa.Array:
    tokens, offsets, vocabulary = tokenize(texts)
    symbols, weights = classify_tokens(vocabulary, model.insults, model.targets)
    token_symbols = symbols[tokens]

    # Skip clauses with no insult or violence token, since they cannot produce a hit.
    bounds = np.union1d(offsets, np.flatnonzero(token_symbols == Symbol.END) + 1)
    n_triggers = row_sums(
        (token_symbols == Symbol.INSULT) | (token_symbols == Symbol.VIOLENCE), bounds
    )
    starts = bounds[:-1][n_triggers > 0]
    ends = bounds[1:][n_triggers > 0]

    n_matches, (total_weights, max_weights) = np.zeros(len(texts), np.int64), np.zeros(
        (2, len(texts))
    )
    worst_clauses: list[str | None] = [None] * len(texts)
    for row, start, end in zip(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends
    ):
        clause = tokens[start:end]
        weight = grammar.weigh(symbols[clause].tolist(), weights[clause].tolist())
        n_matches[row] += weight > 0
        total_weights[row] += weight
        if weight > max_weights[row]:
            max_weights[row], worst_clauses[row] = weight, " ".join(
                vocabulary.take(clause).to_pylist()
            )
    return to_struct_array(
        n_tokens=np.diff(offsets),
        matched_clauses=n_matches,
        clause_weight=total_weights,
        worst_clause=pa.array(worst_clauses, pa.string()),
    )


def _fit_calibration(
    scored_docs: DataFrame, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit a logistic regression by damped Newton steps, using ``model.calibration`` as a prior."""
    columns = [*_calibration_features(), col("toxic").cast("double")]
    training_data = np.array(sorted(scored_docs.select(columns).collect()))
    features = training_data[:, :-1]
    labels = training_data[:, -1]
    weights = prior = np.array(model.calibration)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) + weights - prior
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(features @ step).max() / 2)
    return tuple(weights.tolist())
