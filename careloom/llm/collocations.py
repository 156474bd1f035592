"""Collocation mining from the n-gram counts produced by ``count_phrases``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from careloom.llm.phrase_counts import CountingLimits, count_phrases
from careloom.operators.ordering import with_position_in_group
from careloom.operators.skew import salted_join
from careloom.sources.scratch import materialize, temporary_table

# The score of a phrase whose subphrases only ever occur together.
MAX_SCORE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    contained_percent: int = 50,
    top: int = 2000,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return the ``top`` rows of ``score_phrases`` per ``lang``, with ``rank`` and ``n`` added.

    ``n`` is the language's total word count. Phrases are ranked by score, count and byte order, so
    there are no ties. The sort is range-partitioned, so no task processes an entire language.

    Null text is treated as empty and a null ``lang`` as ``und``. Texts are never truncated, and
    duplicate rows are all counted. Other columns are ignored, and empty input returns no rows.
    """
    order = [desc("score"), desc("a"), "phrase"]
    with temporary_table(
        count_phrases(docs, max_words, min_count, limits), "phrases"
    ) as counts:
        word_totals = counts.filter(col("phrase") == "").select(
            "lang", col("count").alias("n")
        )
        ranked = with_position_in_group(
            score_phrases(counts, contained_percent), ["lang"], order
        )
        top_phrases = ranked.withColumnRenamed("position", "rank").filter(
            col("rank") <= top
        )
        with_totals = salted_join(top_phrases, word_totals, ["lang"], "phrase")
        columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        return materialize(with_totals.select(*columns), "collocations")


def score_phrases(counts: DataFrame, contained_percent: int = 50) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` from materialized counts.

    ``a`` is the count of a multi-word phrase, and ``l`` and ``r`` are the counts of the subphrases
    on either side of a split. A split scores ``MAX_SCORE * a * a / (l * r)``, rounded down, which
    is exact for counts of up to 16 digits. The lowest-scoring split is used, the first on a tie.

    A phrase is dropped as a fragment if one longer phrase accounts for at least
    ``contained_percent`` of its occurrences. The join is salted to avoid skew from common words.
    """
    subphrases = _explode_subphrases(counts)
    containing_counts = (
        subphrases.filter(col("end") - col("start") > 1)
        .groupBy("lang", col("part").alias("phrase"))
        .agg(F.max("a").alias("in_longer"))
    )
    is_fragment = 100 * col("in_longer") >= contained_percent * col("a")
    return (
        _score_splits(subphrases, counts)
        .groupBy(*_PHRASE_KEYS, "a")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
        .join(containing_counts, _PHRASE_KEYS, "left")
        .filter(col("in_longer").isNull() | ~is_fragment)
        .select(*_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _explode_subphrases(counts: DataFrame) -> DataFrame:
    """Emit a row per proper subphrase ``part``, covering words ``start`` to ``end`` (exclusive)."""
    start = col("start")
    end = col("end")
    n_words = col("n_words")
    return (
        counts.filter(col("phrase").contains(" "))
        .select(
            *_PHRASE_KEYS, col("count").alias("a"), split("phrase", " ").alias("words")
        )
        .withColumn("n_words", size("words"))
        .withColumn("start", explode(sequence(lit(0), n_words - 1)))
        .withColumn("end", explode(sequence(start + 1, n_words)))
        .filter(end - start < n_words)
        .withColumn("part", array_join(F.slice("words", start + 1, end - start), " "))
    )


def _score_splits(subphrases: DataFrame, counts: DataFrame) -> DataFrame:
    is_left = col("start") == 0
    is_right = col("end") == col("n_words")
    split_index = when(is_left, col("end")).otherwise(col("start"))
    part_counts = counts.withColumnRenamed("phrase", "part")
    joint, left, right = (col(name).cast("decimal(16,0)") for name in ("a", "l", "r"))
    return (
        salted_join(
            subphrases.filter(is_left | is_right),
            part_counts,
            ["lang", "part"],
            "phrase",
        )
        .groupBy(*_PHRASE_KEYS, "a", split_index.alias("cut"))
        .agg(
            F.max(when(is_left, col("count"))).alias("l"),
            F.max(when(is_right, col("count"))).alias("r"),
        )
        .withColumn(
            "score", call_function("div", joint * joint * MAX_SCORE, left * right)
        )
    )
