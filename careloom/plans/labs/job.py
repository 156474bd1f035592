"""Run lab billing and merge the results back into the source tables.

A run publishes its procedures, charges, flags, processed markers (stamps), quarantine and log
atomically. A test is therefore marked as processed if and only if its lines are stored, which
prevents double billing. The markers are partitioned by service date, so a run's cost depends only
on that day's data, regardless of history size.
"""

import dataclasses
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from careloom.functions.days import day_literal
from careloom.operators.changes import update_from
from careloom.operators.reshape import stack
from careloom.plans.labs import outputs
from careloom.plans.labs.catalog import lab_catalog
from careloom.plans.labs.lines import billing_lines, worklist
from careloom.plans.labs.outputs import BY_SERVICE_DAY
from careloom.plans.labs.runs import BillingRun
from careloom.plans.labs.settings import LabSettings
from careloom.plans.masters import MASTER_TABLES
from careloom.session import run_concurrently
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import TableChange, Warehouse, append, replace


def run_lab_billing(
    chart: Chart, warehouse: Warehouse, settings: LabSettings
) -> DataFrame:
    """Bill one day's pending tests, and return the lines that this run processed.

    Failed tests are quarantined and not marked as processed, so a later run retries them.
    """
    return catch_up(chart, warehouse, settings, first_offset=settings.day_offset)


def catch_up(
    chart: Chart, warehouse: Warehouse, settings: LabSettings, first_offset: int
) -> DataFrame:
    """Backfill billing from ``first_offset`` through ``settings.day_offset`` and return the lines.

    The large tables are read once for all days. Each day is then published as a separate run,
    oldest first, so an interrupted backfill keeps its completed days and can safely be
    restarted.
    """
    offsets = range(first_offset, settings.day_offset + 1)
    if not offsets:
        raise ValueError(f"the first offset lies after the last, {settings.day_offset}")
    chart.require("lab_order_tests", "patient_encounter", "person", *MASTER_TABLES)
    daily_settings = [
        dataclasses.replace(settings, day_offset=offset) for offset in offsets
    ]
    processed_markers = warehouse.read_if_held(
        outputs.STAMPS,
        *(str(run_settings.service_date) for run_settings in daily_settings),
    )
    build_worklist = partial(
        worklist, chart, settings, daily_settings[0].service_date, processed_markers
    )
    pending_tests, catalog = run_concurrently(
        chart.spark, [build_worklist, partial(lab_catalog, chart, settings)]
    )
    lines = materialize(billing_lines(pending_tests, chart, settings, catalog), "lines")
    for run_settings in daily_settings:
        run_lines = lines.filter(
            col("service_date") == day_literal(run_settings.service_date)
        )
        run = BillingRun.next_in(warehouse, run_settings)
        warehouse.publish(
            run.record(chart.spark), *billing_changes(run_lines, warehouse, run)
        )
    return lines


def billing_changes(
    lines: DataFrame, warehouse: Warehouse, run: BillingRun
) -> list[TableChange]:
    """Build the table changes for one day's materialized lines.

    A run with no lines only creates missing tables.
    """
    lines, settings, changes = (
        lines.withColumn("run_nbr", lit(run.number)),
        run.settings,
        [],
    )
    append_partitioned = partial(append, layout=BY_SERVICE_DAY)
    if settings.dry_run or settings.logging:
        changes.append(
            append_partitioned(outputs.AUDIT_LOG, outputs.audit_log(lines, settings))
        )
    if not settings.dry_run:
        changes += [
            append_partitioned(outputs.PROCEDURES, outputs.procedures(lines, settings)),
            append_partitioned(
                outputs.PENDING_CHARGES, outputs.pending_charges(lines, settings)
            ),
            append(outputs.ENCOUNTER_FLAGS, outputs.encounter_flags(lines)),
            append_partitioned(outputs.STAMPS, outputs.processed_test_stamps(lines)),
            _quarantine_change(lines, warehouse, settings),
        ]
    tables_exist = all(warehouse.holds(change.table) for change in changes)
    return [] if tables_exist and lines.isEmpty() else changes


def read_stored_lines(warehouse: Warehouse) -> DataFrame:
    """Return all posted and quarantined lines, each with its ``pending_charges`` count."""
    pending = warehouse.read(outputs.PENDING_CHARGES)
    charge_counts = pending.groupBy("uniq_id").agg(count("*").alias("pending_charges"))
    posted = warehouse.read(outputs.PROCEDURES).join(charge_counts, "uniq_id", "left")
    return (
        stack([posted, warehouse.read(outputs.QUARANTINE)])
        .fillna(0, "pending_charges")
        .withColumn("charged", col("pending_charges") > 0)
    )


def run_ledger(warehouse: Warehouse) -> DataFrame:
    """Return one row per run (``run_nbr``) and line, summarizing what the run stored.

    ``error_code`` is null unless the run logged the line, ``practice_id`` is null unless it posted
    a procedure, and ``charged`` indicates whether it stored a pending charge.
    """
    key_columns = ("run_nbr", *outputs.LINE_KEY, "run_time")
    value_columns = (
        "service_date",
        "service_item_id",
        "amount",
        "error",
        "error_code",
        "practice_id",
    )
    logged = (
        warehouse.read(outputs.AUDIT_LOG)
        .withColumnsRenamed({"sim_code": "service_item_id", "sim_price": "amount"})
        .withColumn("error", when(col("is_error"), col("error_desc")))
    )
    posted = read_stored_lines(warehouse).filter(col("error").isNull())
    return (
        stack([logged, posted.withColumnRenamed("create_timestamp", "run_time")])
        .groupBy(*key_columns)
        .agg(*(F.max(name).alias(name) for name in (*value_columns, "charged")))
        .fillna(False, "charged")
    )


def apply_billing_runs(chart: Chart, warehouse: Warehouse) -> Chart:
    """Return a view of the chart with all billing runs applied.

    The view adds procedures, flags encounters and marks tests as processed. Runs only append their
    results, so their cost scales with the day's tests. This view exposes those results to other
    jobs without rewriting any table. Applying it is idempotent.
    """
    flags = (
        warehouse.read(outputs.ENCOUNTER_FLAGS)
        .select("enc_id", "billable_ind")
        .distinct()
    )
    processed_markers = warehouse.read(outputs.STAMPS).drop("service_date")
    posted = outputs.to_procedure_rows(warehouse.read(outputs.PROCEDURES))

    def load_table(name: str) -> DataFrame:
        df = chart[name]
        match name:
            case "patient_procedure":
                return df.unionByName(posted.join(df, "uniq_id", "left_anti"))
            case "patient_encounter":
                return update_from(df, flags, "enc_id")
            case "lab_order_tests":
                return update_from(
                    df, processed_markers, "order_test_id", key_repeats=True
                )
        return df

    return Chart(chart.spark, load_table)


def merge_billing(chart: Chart, warehouse: Warehouse, *tables: str) -> None:
    """Write full source tables from the ``apply_billing_runs`` view for readers that need files."""
    billed_chart = apply_billing_runs(chart, warehouse)
    warehouse.publish(*(replace(table, billed_chart[table]) for table in tables))


def _quarantine_change(
    lines: DataFrame, warehouse: Warehouse, settings: LabSettings
) -> TableChange:
    """Build the overwrite of the day's quarantine partition.

    Only each test's latest attempt is kept, so a test that now passes is removed.
    """
    partition = settings.service_date.isoformat()
    failed = outputs.quarantine_rows(lines)
    for existing in warehouse.read_if_held(outputs.QUARANTINE, partition):
        failed = failed.unionByName(existing.join(lines, "order_test_id", "left_anti"))
    return replace(outputs.QUARANTINE, failed, partition, BY_SERVICE_DAY)
