"""Join and deduplication helpers for heavily duplicated documents that minimize text shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from careloom.llm.columns import unique_column_name
from careloom.operators.skew import SALT, salt_hot_keys
from careloom.sources.scratch import materialize


def partition_salted_join(
    docs: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    frequency_df: DataFrame | None = None,
) -> DataFrame:
    """Join like ``salted_join``, but salt by partition id to spread identical rows."""
    partition_col = unique_column_name(docs, "place")
    saved_salt_col = unique_column_name(docs, "own_salt")
    tagged_docs = docs.withColumnRenamed(SALT, saved_salt_col).withColumn(
        partition_col, spark_partition_id()
    )
    salted, lookup = salt_hot_keys(
        tagged_docs, lookup, [key], partition_col, frequency_df
    )
    return (
        salted.join(lookup, [key, SALT], how)
        .drop(SALT, partition_col)
        .withColumnRenamed(saved_salt_col, SALT)
    )


def split_duplicate_keys(
    docs: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique ``key`` and, separately, one row per duplicated key.

    ``keys`` is a single-column DataFrame with the key of every row. Only rows with a duplicated
    key go through deduplication.
    """
    key_counts = keys.toDF(key).groupBy(key).count()
    duplicate_keys = materialize(
        key_counts.filter("count > 1").select(key), "shared-keys"
    )
    if duplicate_keys.isEmpty():
        return docs, docs.limit(0)
    unique, duplicates = (
        partition_salted_join(docs, duplicate_keys, key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique, duplicates.dropDuplicates([key])
