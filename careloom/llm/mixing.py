"""Mix sources to target weights by balanced sampling, using the cube method of Deville and Tillé.

A source sampled at a rate of 1.3 contributes each document once, and a second time with
probability 0.3. The *flight phase* updates these inclusion probabilities by a random walk that
preserves the expected word and document counts, until all but two are 0 or 1. The *landing phase*
rounds those two. Large sources are processed in blocks, and the undecided rows of each block are
regrouped for the next flight phase.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from careloom.llm.columns import unique_column_name
from careloom.llm.repeats import split_duplicate_keys
from careloom.llm.texts import WORD_PATTERN, text_or_empty
from careloom.operators.ordering import with_position
from careloom.operators.reshape import stack
from careloom.operators.skew import salted_join
from careloom.sources.scratch import materialize

# Word and document counts are balanced, so a flight phase leaves at most this many rows undecided.
_CONSTRAINTS = 2
_TOLERANCE = 1e-9

_REPEATS_AT_ONCE = 10_000


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("position") - 1) % len(cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_size: int = 512,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs`` (``doc_id``, ``source``, ``text``).

    A budget of ``volume`` times the total word count is allocated to sources by ``weights``
    (``source``, ``weight``; multiple rows are summed and a missing source gets 0). Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed to the others.
    Each output row has its ``doc_id`` and ``source``, its ``size`` in words, the ``source_size``
    and ``target``, its ``copies``, the words ``taken``, and ``row_key``, the join key for
    ``apply_mix``. The result is deterministic given the rows and the ``seed``. A source's sampled
    word count differs from its target by at most half of its largest document. A task holds about
    ``block_size`` rows, however many duplicates a row has, and never their texts.

    A null or empty text has size 0, and a source with no words gets no copies. A null source is
    treated like any other. Rows with null or duplicate ids, and duplicate rows, each get their own
    output row and sampling decision. A tie in the landing phase excludes the larger document, and
    the seed breaks ties between equal sizes. Other columns are ignored, and empty input produces an
    empty plan.
    """
    if block_size < 4 * _CONSTRAINTS:
        raise ValueError(
            f"block_size must be at least {4 * _CONSTRAINTS}, not {block_size}"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    distinct_df = docs.select(_row_key(), _stratum_key(), word_count.alias("size"))
    distinct_df = materialize(distinct_df.groupBy(distinct_df.columns).count(), "sizes")
    sizes_df = _replicate_rows(
        distinct_df.withColumnRenamed("count", "repeat"), "row_key", "repeat"
    )
    sizes_df = sizes_df.withColumn("row_hash", xxhash64("row_key", "repeat")).drop(
        "repeat"
    )
    sources = _with_targets(sizes_df, weights, volume, max_copies)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    undecided_df = salted_join(sizes_df, sources, ["stratum"], "row_hash").withColumn(
        "copies", rate
    )

    decided_dfs = []
    max_undecided = sources.agg(F.max("left")).first()[0] or 0
    is_decided = col("copies") == floor("copies")
    for iteration in itertools.count():
        flight_df = materialize(
            _run_flight_by_block(undecided_df, block_size, seed, iteration), "flight"
        )
        decided_dfs.append(flight_df.filter(is_decided))
        undecided_df = flight_df.filter(~is_decided)
        if max_undecided <= block_size:
            break
        max_undecided = _CONSTRAINTS * math.ceil(max_undecided / block_size)

    copies = col("copies").cast("int")
    return stack(decided_dfs).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "stratum.source",
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop each row of ``docs`` according to ``plan``, keeping its id and all columns.

    Rows with the same ``doc_id``, ``source`` and ``text`` are interchangeable. Only these
    duplicates are grouped; every other text is shuffled at most once.
    """
    key = unique_column_name(docs, "row_key")
    copies = unique_column_name(docs, "copies")
    counts_df = (
        plan.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies"))
        .toDF(key, copies)
    )
    counts_df = materialize(counts_df, "wanted")
    unique_df, duplicates_df = split_duplicate_keys(
        docs.withColumn(key, _row_key()), key, plan.select("row_key")
    )
    exploded_df = unique_df.join(counts_df, key).withColumn(
        copies, explode(sequence(lit(1), copies))
    )
    return exploded_df.unionByName(
        _replicate_rows(duplicates_df.join(counts_df, key), key, copies)
    ).drop(key, copies)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Move all but at most two ``probs`` to 0 or 1, preserving their sum and size-weighted sum.

    Each step consumes one of the uniform ``draws`` and preserves every probability's expected
    value. It pivots on the first undecided document, so sorting by descending size leaves mostly
    small documents for the landing phase.
    """
    probs = probs.copy()
    for draw in draws:
        undecided = np.flatnonzero((probs > _TOLERANCE) & (probs < 1 - _TOLERANCE))
        if len(undecided) <= _CONSTRAINTS:
            break
        current = probs[undecided]
        direction = _null_space_direction(
            sizes[undecided], room=np.minimum(current, 1 - current)
        )
        rate_to_one = direction / (1 - current)
        rate_to_zero = direction / current
        forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        back = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        probs[undecided] = current + direction * (
            forward if draw * (forward + back) < back else -back
        )
    return np.where(
        (probs > _TOLERANCE) & (probs < 1 - _TOLERANCE), probs, probs.round()
    )


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided probabilities, minimizing the error in word count, then document count.

    Ties go to the outcome that excludes the earlier document.
    """
    undecided = np.flatnonzero(probs % 1)

    def rounding_error(outcome: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(outcome) - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(
        itertools.product((0, 1), repeat=len(undecided)), key=rounding_error
    )
    return rounded


def _null_space_direction(sizes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Return an update direction that preserves the expected word and document counts.

    The first probability increases and the others compensate, weighted by their slack (``room``).
    If the others all have the same size they cannot compensate for a different one, so the last two
    move in opposite directions instead.
    """
    direction = np.zeros(len(sizes))
    weights = room[1:] / room[1:].sum()
    if sizes[1:].min() == sizes[1:].max():
        direction[-2:] = 1, -1
        return direction
    centred = sizes - weights @ sizes[1:]
    direction[0] = 1
    direction[1:] = -weights * (
        1 + centred[1:] * (centred[0] / (weights @ centred[1:] ** 2))
    )
    return direction


def _row_key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("digest")).alias("row_key")


def _stratum_key() -> Column:
    """Wrap ``source`` in a struct for a null-safe join key, as null struct fields compare equal."""
    return struct("source").alias("stratum")


def _replicate_rows(rows: DataFrame, key: str, times: str) -> DataFrame:
    """Replicate each row by the count in column ``times``, replacing the count with a copy index.

    Copies beyond the first ``_REPEATS_AT_ONCE`` are generated by other tasks. The partition count
    is explicit because Spark would otherwise coalesce so few rows into a single partition.
    """
    offset_col = unique_column_name(rows, "first")
    batch_size = lit(_REPEATS_AT_ONCE)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extra_batches = (
        rows.filter(col(times) > batch_size)
        .withColumn(
            offset_col, explode(sequence(batch_size, col(times) - 1, batch_size))
        )
        .repartition(num_partitions, key, offset_col)
    )
    batches = rows.withColumn(offset_col, lit(0)).union(extra_batches)
    copy_indices = sequence(offset_col, least(col(offset_col) + batch_size, times) - 1)
    return batches.withColumn(times, explode(copy_indices)).drop(offset_col)


def _with_targets(
    sizes_df: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, its ``target`` and its number of undecided documents (``left``).

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap.
    """
    totals = sizes_df.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), count("*").alias("left")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_stratum_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(totals.join(source_weights, "stratum", "left"), "sources")
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = max_copies * col("source_size")

    level = 0.0
    while True:
        is_capped = level * weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (volume * total_words - capped_words) / uncapped_weight <= level
        ):
            return sources.withColumn("target", least(level * weight, cap)).drop(
                "weight"
            )
        level = (volume * total_words - capped_words) / uncapped_weight


def _run_flight_by_block(
    rows: DataFrame, block_size: int, seed: int, iteration: int
) -> DataFrame:
    def seeded_hash(salt: str) -> Column:
        return xxhash64("row_hash", lit(seed), lit(iteration), lit(salt))

    num_blocks = ceil(col("left") / block_size)
    blocks_df = rows.withColumns(
        {
            "block": pmod(seeded_hash("block"), num_blocks),
            "luck": shiftrightunsigned(seeded_hash("luck"), 1),
            "lands": num_blocks == 1,
            "left": _CONSTRAINTS * num_blocks,
        }
    )
    flight_df = blocks_df.groupBy("stratum", "block").applyInArrow(
        _fly_block, blocks_df.schema
    )
    return flight_df.select(rows.columns)


def _fly_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("luck", "ascending")])
    sizes = block["size"].to_numpy().astype(float)
    probs, base_copies = np.modf(block["copies"].to_numpy())
    draws = np.random.default_rng(block["luck"][0].as_py()).random(len(block))
    probs = run_flight_phase(probs, sizes, draws)
    if block["lands"][0].as_py():
        probs = run_landing_phase(probs, sizes)
    copies_index = block.column_names.index("copies")
    return block.set_column(
        copies_index, block.field(copies_index), pa.array(base_copies + probs)
    )
