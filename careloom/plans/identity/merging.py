"""Merge each patient's duplicate records into a single master record."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from careloom.operators.changes import update_from
from careloom.operators.reshape import stack
from careloom.operators.skew import salted_join
from careloom.operators.tally import RowCounter
from careloom.plans.identity.clusters import duplicate_clusters
from careloom.session import run_concurrently
from careloom.sources.chart import Chart
from careloom.sources.scratch import temporary_table
from careloom.sources.warehouse import Warehouse, replace

RETIRED = "retired_persons"

# Array columns of ``person`` and tables that reference a person, each mapped to its count column.
LISTS = {
    "policies": "policy_entries",
    "family_info": "income_entries",
    "problems": "problem_entries",
}
PATIENT_TABLES = {
    "patient_encounter": "encounters",
    "patient_procedure": "procedures",
    "charges": "charges",
    "patient_medication": "prescriptions",
    "appointments": "appointments",
    "lab_order_tests": "tests",
    "patient_provider": "assignments",
}


class MergeValidationError(ValueError):
    """Raised when a merged table gained or lost rows, or still references a retired record."""


def merge_patient_records(chart: Chart, warehouse: Warehouse) -> dict[str, int]:
    """Publish ``person`` with one master record per cluster and remap the other tables to it.

    The master keeps its own scalar values and receives all members' array entries. The other
    records are stored once each in ``RETIRED`` with their current master id. All tables are
    published atomically, and only if the row counts collected during the write pass validation.
    The merge is idempotent: rerunning it on the same source, or on the result, changes nothing.
    Returns the number of remapped rows per table.
    """
    chart.require("person", *PATIENT_TABLES)
    clusters = (
        duplicate_clusters(chart).filter(col("cluster_size") > 1).drop("cluster_size")
    )
    counters = {table: RowCounter() for table in PATIENT_TABLES}
    with temporary_table(
        chart["person"].join(clusters, "person_id"), "members"
    ) as members:
        retired = members.filter(col("person_id") != col("master_person_id"))
        remap_tasks = [
            partial(_remap_and_count, chart[table], retired, counters[table])
            for table in counters
        ]
        warehouse.publish(
            replace(RETIRED, _merge_retired_mappings(chart, warehouse, retired)),
            replace("person", _build_master_records(chart["person"], members, retired)),
            *map(replace, PATIENT_TABLES, run_concurrently(chart.spark, remap_tasks)),
            check=lambda _: _validate_merge(chart, retired, counters),
        )
    return {table: counter.counts()["moved"] for table, counter in counters.items()}


def chart_sizes(warehouse: Warehouse) -> DataFrame:
    """Count the merged ``records``, array entries and related table rows for each stored person."""
    tables = {
        count_col: warehouse.read(table) for table, count_col in PATIENT_TABLES.items()
    }
    tables["retired"] = warehouse.read(RETIRED).select(
        col("master_person_id").alias("person_id")
    )
    row_counts = (
        _union_person_ids(tables)
        .groupBy("person_id")
        .pivot("table", list(tables))
        .count()
    )
    entry_counts = (
        coalesce(array_size(array_col), lit(0)).cast("bigint").alias(count_col)
        for array_col, count_col in LISTS.items()
    )
    record_count = (col("retired") + 1).alias("records")
    return (
        warehouse.read("person")
        .join(row_counts, "person_id", "left")
        .fillna(0, list(tables))
        .select("person_id", record_count, *entry_counts, *PATIENT_TABLES.values())
    )


def _build_master_records(
    persons: DataFrame, members: DataFrame, retired: DataFrame
) -> DataFrame:
    def concat_arrays(array_col: str) -> Column:
        arrays = collect_list(
            when(isnotnull(array_col), struct("person_id", array_col))
        )
        return flatten(sort_array(arrays)[array_col]).alias(array_col)

    merged_arrays = members.groupBy("master_person_id").agg(*map(concat_arrays, LISTS))
    masters = persons.join(retired, "person_id", "left_anti")
    return update_from(masters, merged_arrays.toDF("person_id", *LISTS), "person_id")


def _merge_retired_mappings(
    chart: Chart, warehouse: Warehouse, retired: DataFrame
) -> DataFrame:
    """Union newly and previously retired records, remapping the latter to their current master.

    Previously retired records that are present in the source are re-evaluated instead.
    """
    tables, master_col = [retired], "master_person_id"
    for existing in warehouse.read_if_held(RETIRED):
        new_masters = retired.select("person_id", master_col).toDF(
            master_col, "successor"
        )
        not_in_source = existing.join(chart["person"], "person_id", "left_anti")
        joined = salted_join(
            not_in_source, new_masters, [master_col], "person_id", "left"
        )
        tables.append(joined.withColumn(master_col, coalesce("successor", master_col)))
    return stack(tables).select(retired.columns)


def _remap_and_count(
    table: DataFrame, retired: DataFrame, tally: RowCounter
) -> DataFrame:
    id_mapping = retired.select("person_id", "master_person_id")
    master = col("master_person_id")
    remapped = _moved(
        salted_join(table, id_mapping, ["person_id"], table.columns[0], "left"), master
    )
    is_remapped = col("person_id") == master
    counted = tally.count(
        remapped, written=lit(True), moved=is_remapped, left_behind=~is_remapped
    )
    return counted.select(table.columns)


def _moved(rows: DataFrame, master: Column) -> DataFrame:
    return rows.withColumn("person_id", coalesce(master, "person_id"))


def _union_person_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_tables = (df.withColumn("table", lit(name)) for name, df in tables.items())
    return stack(df.select("table", "person_id") for df in tagged_tables)


def _validate_merge(
    chart: Chart, retired: DataFrame, counters: Mapping[str, RowCounter]
) -> None:
    """Check that row counts match the source and that no row references a retired record.

    Output tables are not read back, and counting a Parquet source only reads its file footers.
    """
    master_ids = retired.select(col("master_person_id").alias("person_id")).distinct()
    if not master_ids.join(retired, "person_id", "left_semi").isEmpty():
        raise MergeValidationError("the merge would move rows to a retired record")
    source_counts = run_concurrently(
        chart.spark, [chart[table].count for table in counters]
    )
    write_metrics = {table: counter.counts() for table, counter in counters.items()}
    invalid_tables = [
        table
        for table, source_count in zip(counters, source_counts)
        if write_metrics[table]["written"] != source_count
        or write_metrics[table]["left_behind"]
    ]
    if invalid_tables:
        raise MergeValidationError(
            f"the merge would damage {', '.join(sorted(invalid_tables))}"
        )
