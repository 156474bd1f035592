"""Capacity-constrained assignment of members to groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from careloom.operators.ordering import nth_position, with_position
from careloom.operators.picking import earliest_per_key
from careloom.operators.reshape import stack
from careloom.sources.scratch import materialize


def assign_with_capacity(
    options: DataFrame,
    member: str,
    group: str,
    order: Sequence[Column | str],
    capacity: int,
) -> DataFrame:
    """Assign members to groups, returning the options a greedy pass in ``order`` would accept.

    ``options`` has one row per eligible member-group pair. An option is accepted if its member is
    unassigned and its group is below ``capacity``. Adds ``choice``, the option's 1-based rank among
    that member's options.

    The result is computed in parallel using deferred acceptance (Gale-Shapley). In each iteration,
    all members take their best available option, and each over-capacity group rejects the options
    ranked after the last one that fits. Every iteration finalizes the cutoff of at least one more
    group, and in practice the algorithm converges in a few iterations.
    """
    ranked = with_position(options, order)
    block_size = math.isqrt(ranked.count()) + 1
    cutoffs = ranked.select(group, col("position").alias("cutoff")).limit(0)
    while True:
        proposals = _best_available_options(
            ranked.select(member, group, "position"), cutoffs, member, group
        )
        new_cutoffs = (
            nth_position(proposals, group, capacity, block_size)
            .filter(col("group_size") > capacity)
            .select(group, col("position").alias("cutoff"), lit(True).alias("is_new"))
        )
        merged = stack([cutoffs.drop("is_new"), new_cutoffs])
        cutoffs = materialize(earliest_per_key(merged, [group], ["cutoff"]), "cutoffs")
        if cutoffs.filter("is_new").isEmpty():
            break

    choice = row_number().over(Window.partitionBy(member).orderBy("position"))
    return _best_available_options(
        ranked.withColumn("choice", choice), cutoffs, member, group
    ).drop("position")


def _best_available_options(
    ranked: DataFrame, cutoffs: DataFrame, member: str, group: str
) -> DataFrame:
    within_cutoff = col("cutoff").isNull() | (col("position") <= col("cutoff"))
    available = (
        ranked.join(cutoffs, group, "left")
        .filter(within_cutoff)
        .select(*ranked.columns)
    )
    return earliest_per_key(available, [member], ["position"])
