"""Exact row numbering and sampling without moving a whole table or group to one partition."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    substring,
)

from careloom.operators.skew import salted_join
from careloom.sources.scratch import materialize

# Hex digits added to the hash prefix per pass, which limits each histogram to 4,096 buckets.
_HISTOGRAM_DIGITS = 3
_DIGEST_DIGITS = 32


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a 1-based global row number by ``order``, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only one summary row per
    partition is collected to the driver to compute the global offsets.
    """
    temp_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered = materialize(rows.orderBy(*order).withColumns(temp_cols), "sorted")
    partitions = sorted(
        numbered.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    next_position = 1
    for partition_id, first_id, row_count in partitions:
        offsets[partition_id] = next_position - first_id
        next_position += row_count
    position = col("_serial") + get(lit(offsets), col("_range"))
    return numbered.withColumn("position", position).drop(*temp_cols)


def with_position_in_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` within each group of non-null ``keys``. Safe for skewed groups."""
    numbered = with_position(rows, [*keys, *order])
    group_starts = numbered.groupBy(*keys).agg(F.min("position").alias("_first"))
    joined = salted_join(numbered, group_starts, keys, row_id="position")
    return joined.withColumn("position", col("position") - col("_first") + 1).drop(
        "_first"
    )


def flag_percent_sample(
    rows: DataFrame, key: str, percent: Decimal | float, max_sorted: int = 10_000
) -> DataFrame:
    """Materialize the rows and add a ``taken`` flag, true for exactly ``percent``, rounded up.

    Rows are sampled in MD5 hash order of ``key``, a unique, non-null string column. The sample is
    therefore pseudorandom and deterministic, and a higher percentage always gives a superset.

    No rows are shuffled. A histogram of hash prefixes locates the bucket containing the cutoff.
    Longer prefixes narrow it to at most ``max_sorted`` rows, and only those are sorted.
    """
    fraction = Fraction(str(percent)) / 100
    if not 0 <= fraction <= 1:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    candidates = materialize(rows, "candidates")
    digest = md5(key)
    prefix, row_count = "", candidates.count()
    cutoff_rank = math.ceil(row_count * fraction)
    if cutoff_rank in (0, row_count):
        return candidates.withColumn("taken", lit(cutoff_rank > 0))
    while row_count > max_sorted and len(prefix) < _DIGEST_DIGITS:
        bucket = substring(digest, 1, len(prefix) + _HISTOGRAM_DIGITS)
        histogram = (
            candidates.filter(digest.startswith(prefix))
            .groupBy(bucket)
            .count()
            .collect()
        )
        prefix, row_count, cutoff_rank = _find_bucket(cutoff_rank, sorted(histogram))
    sort_key = struct(digest.alias("digest"), col(key).alias("key"))
    cutoff_bucket = candidates.filter(digest.startswith(prefix)).select(
        sort_key.alias("place")
    )
    cutoff = cutoff_bucket.orderBy("place").take(cutoff_rank)[-1].place
    return candidates.withColumn("taken", sort_key <= struct(*map(lit, cutoff)))


def take_percent_sample(
    rows: DataFrame, key: str, percent: Decimal | float
) -> DataFrame:
    """Return the rows sampled by ``flag_percent_sample``, with their ``position`` in hash order."""
    sampled = flag_percent_sample(rows, key, percent).filter("taken").drop("taken")
    return with_position(sampled, [md5(key), key])


def _find_bucket(
    rank: int, histogram: Sequence[tuple[str, int]]
) -> tuple[str, int, int]:
    """Return the prefix and size of the bucket holding 1-based ``rank``, and the rank within it."""
    cumulative_counts = list(accumulate(size for _, size in histogram))
    index = bisect_left(cumulative_counts, rank)
    prefix, size = histogram[index]
    return prefix, size, rank - (cumulative_counts[index] - size)


def nth_position(rows: DataFrame, key: str, n: int, block_size: int) -> DataFrame:
    """Return ``key``, ``position`` and ``group_size`` for the ``n``-th lowest row of each key.

    ``position`` must be unique, as produced by ``with_position``. Rows are first counted in blocks
    of consecutive positions, and only the block containing the target row is sorted. Setting
    ``block_size`` to the square root of the row count limits each task to that many rows of any
    group. Keys with fewer than ``n`` rows are omitted.
    """
    bucketed = rows.select(
        key, "position", floor(col("position") / block_size).alias("block")
    )
    key_window = Window.partitionBy(key)
    rows_before = F.sum("count").over(key_window.orderBy("block")) - col("count")
    target_blocks = (
        bucketed.groupBy(key, "block")
        .count()
        .withColumns(
            {"wanted": n - rows_before, "group_size": F.sum("count").over(key_window)}
        )
        .filter(col("wanted").between(1, col("count")))
    )
    rank_in_block = row_number().over(
        Window.partitionBy(key, "block").orderBy("position")
    )
    return (
        bucketed.join(target_blocks, [key, "block"])
        .withColumn("in_block", rank_in_block)
        .filter(col("in_block") == col("wanted"))
        .select(key, "position", "group_size")
    )
