"""Helpers for reading source streams and committing their micro-batches to a warehouse."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from careloom.session import session_defaults
from careloom.sources.files import read_text
from careloom.sources.schemas import SCHEMAS
from careloom.sources.scratch import temporary_table
from careloom.sources.warehouse import TableChange, Warehouse, append, replace

# Use RocksDB because state can have a row per charge, which is too large for the JVM heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_source_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using a source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    build_changes: Callable[[DataFrame], Sequence[TableChange]],
    output_mode: str = "append",
) -> None:
    """Apply ``build_changes`` to each new micro-batch and commit the result exactly once.

    Spark checkpoints alongside the tables and replays the unfinished batch after a failure. Each
    batch id is committed with its changes, so an already committed batch can be detected. The
    query id is committed too, because a query that loses its checkpoint restarts at batch 0.
    """
    checkpoint_path = f"{warehouse.folder}/_streams/{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_key = f"{stream_name}/{json.loads(read_text(warehouse.spark, f'{checkpoint_path}/metadata'))['id']}"
        other_query_keys = {
            key for key in warehouse.streams() if key.startswith(f"{stream_name}/")
        } - {query_key}
        last_committed_id = max(
            warehouse.last_batch(query_key), warehouse.last_batch(stream_name)
        )
        if other_query_keys or batch_id < last_committed_id:
            raise RuntimeError(
                f"the saved progress of {stream_name} is lost or older than its tables"
            )
        # An already committed batch must still be consumed so that Spark updates the state store.
        with temporary_table(batch_df, "batch", warehouse.spark) as materialized_df:
            if batch_id > last_committed_id:
                warehouse.publish(
                    *build_changes(materialized_df), batches={query_key: batch_id}
                )

    with session_defaults(stream_df.sparkSession, STATE_STORE_DEFAULTS):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .foreachBatch(commit_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_batches_when_due(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    build_changes: Callable[[DataFrame], Sequence[TableChange]],
    is_due: Column,
) -> None:
    """Run ``process_available_batches``, buffering rows in a table until a call finds them due."""
    pending_table = f"{stream_name}_waiting"
    for pending_df in warehouse.read_if_held(pending_table):
        if not (due_df := pending_df.filter(is_due)).isEmpty():
            warehouse.publish(
                *build_changes(due_df),
                replace(pending_table, pending_df.filter(~is_due)),
            )

    def build_changes_with_deferral(batch_df: DataFrame) -> list[TableChange]:
        deferred_df = batch_df.filter(~is_due)
        deferral_changes = (
            [] if deferred_df.isEmpty() else [append(pending_table, deferred_df)]
        )
        return [*build_changes(batch_df.filter(is_due)), *deferral_changes]

    process_available_batches(
        stream_df, warehouse, stream_name, build_changes_with_deferral
    )
