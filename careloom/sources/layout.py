"""Partitioning and bucketing of stored tables, for partition pruning and shuffle-free joins."""

from contextlib import AbstractContextManager
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StringType, StructField, StructType

from careloom.session import session_defaults
from careloom.sources import files

# Each write gets its own folder with a Hive-style partition name, so that Spark's partition
# discovery works across any number of writes.
WRITE_ID = "write_id"

# Spark's partition name for rows with a null partition date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MIN_LISTING_TASKS = 32


class TableLayout(NamedTuple):
    """The physical layout of a table. Defaults to unpartitioned, unbucketed Parquet.

    Attributes:
        partition_by: Date column to partition by. Each value gets a folder that filters can prune.
        bucket_by: Key to bucket and sort each partition by. Tables with matching bucketing join
            without a shuffle. Spark only supports bucketing for catalog tables, so a bucketed
            table is registered in the session's catalog along with its partition locations.
        buckets: Number of buckets.
        format: Spark file format name.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 0
    format: str = "parquet"

    @property
    def has_daily_parts(self) -> bool:
        """Whether partitions can be appended to, overwritten and read independently."""
        return self.partition_by is not None

    def bucket_number(self) -> Column:
        """Return the bucket id that Spark assigns to each row."""
        return pmod(F.hash(self.bucket_by), lit(self.buckets))

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write to a new folder, with one file per partition and bucket unless it is very large."""
        if self.bucket_by is not None:
            folder = files.qualify_path(rows.sparkSession, folder)
            bucketed_df = rows.withColumn("_bucket", self.bucket_number())
            (
                bucketed_df.hint("rebalance", self.partition_by, "_bucket")
                .drop("_bucket")
                .write.partitionBy(self.partition_by)
                .bucketBy(self.buckets, self.bucket_by)
                .sortBy(self.bucket_by)
                .saveAsTable(external_table_name(folder), self.format, path=folder)
            )
            rows.sparkSession.sql(f"DROP TABLE {external_table_name(folder)}")
        elif self.partition_by is not None:
            rebalanced_df = rows.hint("rebalance", self.partition_by)
            rebalanced_df.write.save(folder, self.format, partitionBy=self.partition_by)
        else:
            rows.write.save(folder, self.format)

    def days_in(self, spark: SparkSession, folder: str) -> dict[str, str]:
        """Map each partition value under ``folder`` to its partition folder name."""
        paths = files.matches(spark, f"{folder}/{self.partition_by}=*")
        return {path.rpartition("=")[2]: path.rpartition("/")[2] for path in paths}

    def read(
        self, spark: SparkSession, schema: StructType, folders: list[str]
    ) -> DataFrame:
        """Read a table's write or partition folders. An empty list yields an empty DataFrame.

        Bucketed tables must be read by partition folder; these may span any number of writes.
        """
        if self.bucket_by is not None and folders:
            return self._catalog_table(spark, schema, folders).select(schema.names)
        reader = spark.read.format(self.format).option("mode", "FAILFAST")
        if self.partition_by is None or not folders:
            return reader.load(folders, schema=schema)
        read_schema = StructType([*schema, StructField(WRITE_ID, StringType())])
        table_folder = _table_folder(folders[0])
        return reader.load(folders, schema=read_schema, basePath=table_folder).select(
            schema.names
        )

    def _catalog_table(
        self, spark: SparkSession, schema: StructType, partition_paths: list[str]
    ) -> DataFrame:
        """Return the catalog table, registering it if needed since the catalog may not persist."""
        table_folder = _table_folder(partition_paths[0])
        root = files.qualify_path(spark, table_folder)
        partition_paths = [
            root + path.removeprefix(table_folder) for path in partition_paths
        ]
        name = external_table_name(*partition_paths)
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()})
                USING {self.format} PARTITIONED BY ({self.partition_by})
                CLUSTERED BY ({self.bucket_by}) SORTED BY ({self.bucket_by})
                INTO {self.buckets} BUCKETS LOCATION {_quote_sql_string(root)}""")
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(self._partition, partition_paths))}"
        )
        return spark.table(name)

    def _partition(self, folder: str) -> str:
        partition_value = folder.rpartition("=")[2]
        sql_literal = (
            "NULL"
            if partition_value == NULL_PARTITION
            else _quote_sql_string(partition_value)
        )
        return f"PARTITION ({self.partition_by} = {sql_literal}) LOCATION {_quote_sql_string(folder)}"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to about one task per core instead of per folder."""
    num_tasks = max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_defaults(spark, {conf_key: str(num_tasks)})


def part_name(day: date | None) -> str:
    """Return the name of the table part for a partition date."""
    return NULL_PARTITION if day is None else day.isoformat()


def external_table_name(*folders: str) -> str:
    """Return a deterministic name for the external table over a set of immutable folders."""
    digest = sha256("\n".join(sorted(folders)).encode()).hexdigest()
    return f"{_table_folder(folders[0]).rpartition('/')[2]}_{digest[:16]}"


def _table_folder(folder: str) -> str:
    return folder.rsplit(f"/{WRITE_ID}=", 1)[0]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", r"\\").replace("'", r"\'") + "'"
