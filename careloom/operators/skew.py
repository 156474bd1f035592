"""Key salting for skewed joins.

Adaptive query execution (AQE) handles skew automatically when both sides come directly from a
shuffle. It cannot when one side was just aggregated on the join key, and it misses skew from
identical rows, which compress to almost nothing. These operators cover those two cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SALT = "_salt"

# Keys with at least this fraction of the rows are salted, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01

# Salts are hash-partitioned, so with only one per task some tasks would get several and others none.
SALTS_PER_TASK = 4


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    counted_in: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides, to use as a join key along with ``keys``.

    Hot keys are detected in a single pass. Their rows are salted by a hash of ``row_id``, which is
    deterministic across task retries, and their lookup rows are replicated for every salt. All
    other keys use a single salt, so the lookup side barely grows. If ``rows`` is expensive to
    compute, pass its source table as ``counted_in`` to detect hot keys there instead.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = SALTS_PER_TASK * max(
        num_partitions, spark.sparkContext.defaultParallelism
    )
    key_hash = xxhash64(*keys)
    source = rows if counted_in is None else counted_in
    hot_hashes = (
        source.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    row_salt = when(is_hot, pmod(F.hash(row_id), lit(num_salts))).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return rows.withColumn(SALT, row_salt), lookup.withColumn(SALT, lookup_salts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, salting the hot keys of ``rows``. Key types must match on both sides."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    rows, lookup = salt_hot_keys(rows, lookup, keys, row_id)
    return rows.join(lookup, [*keys, SALT], how).drop(SALT)


def pairs_with_shared_key(members: DataFrame, tile_rows: int = 1000) -> DataFrame:
    """Return all pairs ``a_id`` < ``b_id`` sharing a key in a materialized table of IDs and keys.

    Keys with more than ``tile_rows`` members are split into hash buckets, and each pair of buckets
    gets its own join key. The self-join still finds every pair, but is spread across tasks.
    """
    members = members.toDF("id", "key")
    buckets = col("slices")
    bucket_counts = members.groupBy("key").agg(
        ceil(count("*") / tile_rows).alias("slices")
    )
    joined = salted_join(
        members, bucket_counts.filter(buckets > 1), ["key"], "id", "left"
    )
    bucket = pmod(xxhash64("id"), buckets)
    other_bucket = explode(sequence(lit(0), buckets - 1))
    replicated = joined.fillna(1, "slices").select("id", "key", bucket, other_bucket)
    return (
        replicated.toDF("a_id", "key", "a_slice", "b_slice")
        .join(
            replicated.toDF("b_id", "key", "b_slice", "a_slice"),
            ["key", "a_slice", "b_slice"],
        )
        .filter(col("a_id") < col("b_id"))
        .select("a_id", "b_id")
        .distinct()
    )
