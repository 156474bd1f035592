"""Exact co-occurrence counts for item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from careloom.sources.scratch import materialize


def frequent_pairs(
    baskets: DataFrame, min_support: int, strip_width: int = 64
) -> DataFrame:
    """Return the item pairs shared by at least ``min_support`` owners, with counts and lift.

    ``baskets`` has one row per ``owner`` with its distinct ``items`` from a code list. The result
    has ``item_a`` < ``item_b``, the pair count ``owners``, the item counts ``owners_a`` and
    ``owners_b``, and ``lift``, the ratio of the pair count to that expected under independence.

    Three optimizations limit skew from very large baskets while keeping the counts exact:

    - Items below the minimum support are pruned first.
    - The ``min_support - 1`` largest baskets are never exploded into pairs. A frequent pair must
      also occur in another basket, so they are only probed for the candidate pairs found there.
    - Other large baskets are split into chunks of ``strip_width`` and counted in separate tasks.
    """
    baskets = materialize(baskets, "baskets")
    owner_items = baskets.select("owner", explode("items").alias("item"))
    largest = baskets.orderBy(F.size("items").desc(), "owner").limit(min_support - 1)
    is_probed = col("owner").isin(
        [row.owner for row in largest.select("owner").collect()]
    )
    frequent_items = materialize(
        owner_items.groupBy("item")
        .agg(
            count("*").alias("owners"),
            collect_set(when(is_probed, col("owner"))).alias("probed"),
        )
        .filter(col("owners") >= min_support),
        "items",
    )
    pruned_baskets = (
        owner_items.filter(~is_probed)
        .join(frequent_items, "item", "left_semi")
        .groupBy("owner")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    n_ab, n_a, n_b = (
        col(name).cast("double") for name in ("owners", "owners_a", "owners_b")
    )
    return (
        _count_pairs(pruned_baskets, strip_width)
        .join(frequent_items.toDF("item_a", "owners_a", "probed_a"), "item_a")
        .join(frequent_items.toDF("item_b", "owners_b", "probed_b"), "item_b")
        .withColumn(
            "owners", col("count") + F.size(array_intersect("probed_a", "probed_b"))
        )
        .filter(col("owners") >= min_support)
        .select("item_a", "item_b", "owners", "owners_a", "owners_b")
        .withColumn("lift", n_ab * baskets.count() / (n_a * n_b))
    )


def _count_pairs(baskets: DataFrame, strip_width: int) -> DataFrame:
    """Count item pairs, pairing each chunk's first ``strip_width`` items with all later items."""
    size = F.size("items")
    chunks = (
        baskets.filter(size > strip_width)
        .withColumn("first", explode(sequence(lit(1), size, lit(strip_width))))
        .select("owner", "first", F.slice("items", col("first"), size).alias("items"))
        .repartition(
            baskets.sparkSession.sparkContext.defaultParallelism, "owner", "first"
        )
    )
    return (
        baskets.filter(size <= strip_width)
        .select("items")
        .unionByName(chunks.select("items"))
        .select(
            "items",
            posexplode(F.slice("items", 1, strip_width)).alias("offset", "item_a"),
        )
        .select(
            "item_a", explode(F.slice("items", col("offset") + 2, size)).alias("item_b")
        )
        .groupBy("item_a", "item_b")
        .count()
    )
