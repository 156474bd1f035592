"""Materialize intermediate results on shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from careloom.session import session_defaults
from careloom.sources.files import create_session_folder, qualify_path, temporary_folder
from careloom.sources.layout import external_table_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Composite key of an ``anchored_table``: the writing task's partition id and a unique row id.
ANCHOR_COLUMNS = ["stored_by", "stored_as"]

# Shuffle files are never reread once a table is materialized, so delete them eagerly instead of
# letting them use disk space until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return create_session_folder(spark, _get_scratch_root(spark), f"careloom-{purpose}")


def materialize(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in ``spark`` or the original session.

    This truncates lineage in iterative jobs and lets several outputs reuse one computation.
    Unlike ``checkpoint()``, it also preserves column pruning and gives Spark accurate size
    statistics, which determine whether a downstream join can be broadcast.
    """
    spark = spark or rows.sparkSession
    return _materialise_to_parquet(rows, create_scratch_folder(spark, purpose), spark)


@contextmanager
def temporary_table(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits.

    Any results derived from it must be written before then.
    """
    spark = spark or rows.sparkSession
    with temporary_folder(
        spark, _get_scratch_root(spark), f"careloom-{purpose}"
    ) as folder:
        yield _materialise_to_parquet(rows, folder, spark)


@contextmanager
def anchored_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a temporary table that is not shuffled when joined on its added ``ANCHOR_COLUMNS``.

    Use it to join small results back to wide rows. The table is bucketed by the writing task's
    partition id, so the write also avoids a shuffle and produces one file per task.
    """
    spark, (partition_id_col, row_id_col) = rows.sparkSession, ANCHOR_COLUMNS
    keyed_df = rows.withColumn(partition_id_col, spark_partition_id())
    keyed_df = keyed_df.withColumn(row_id_col, monotonically_increasing_id())
    # When both join sides are already partitioned, Spark shuffles the one with fewer partitions.
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    settings = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.sources.bucketing.maxBuckets": str(max(num_buckets, 100_000)),
    }
    with (
        temporary_folder(
            spark, _get_scratch_root(spark), f"careloom-{purpose}"
        ) as folder,
        session_defaults(spark, settings),
    ):
        location = qualify_path(spark, f"{folder}/scratch")
        name = external_table_name(location)
        keyed_df.write.bucketBy(num_buckets, partition_id_col).saveAsTable(
            name, "parquet", path=location
        )
        try:
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


def _materialise_to_parquet(
    rows: DataFrame, folder: str, spark: SparkSession
) -> DataFrame:
    location = f"{folder}/rows"
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
