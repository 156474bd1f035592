"""Streaming billing for lab tests.

State is partitioned by service date. A run reads the processed stamps and pending tests for its own
date, and overwrites that date's pending tests once, at startup. Its micro-batches only append.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from careloom.functions.codes import holds
from careloom.functions.days import day_literal, timestamp_to_date
from careloom.plans.labs import outputs
from careloom.plans.labs.catalog import lab_catalog
from careloom.plans.labs.job import billing_changes
from careloom.plans.labs.lines import (
    billing_lines,
    is_collected,
    is_unprocessed,
    worklist,
)
from careloom.plans.labs.outputs import BY_SERVICE_DAY
from careloom.plans.labs.runs import BillingRun
from careloom.plans.labs.settings import LabSettings
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import TableChange, Warehouse, append, replace
from careloom.streaming.runner import process_available_batches

WAITING = "lab_waiting_tests"

# Tests that the latest run attempted but did not stamp as processed.
TRIED = "lab_tried_tests"


def bill_arriving_tests(
    tests: DataFrame, chart: Chart, warehouse: Warehouse, settings: LabSettings
) -> None:
    """Bill the pending tests, then the incoming tests, for the configured service date.

    A test stays pending for a later run if it is not stamped as processed: it belongs to another
    date or location, was part of a dry run, or failed. A call with the same settings and run time
    as the previous one resumes that run, which attempts each test once even if it is redelivered.
    """
    catalog = lab_catalog(chart, settings)
    service_date = str(settings.service_date)
    run = BillingRun.next_in(warehouse, settings, streamed=True)

    def bill_tests(
        candidates: DataFrame, *attempted: DataFrame
    ) -> tuple[list[TableChange], DataFrame, DataFrame]:
        """Return the billing changes, attempted but unprocessed test ids, and pending tests."""
        processed_stamps = warehouse.read_if_held(outputs.STAMPS, service_date)
        candidates = materialize(
            _exclude_tests(candidates.distinct(), *processed_stamps, *attempted),
            "queue",
        )
        worklist_df = worklist(chart.with_tables(lab_order_tests=candidates), settings)
        lines = materialize(
            billing_lines(worklist_df, chart, settings, catalog), "lines"
        )
        unprocessed_lines = (
            lines if settings.dry_run else outputs.quarantine_rows(lines)
        )
        unprocessed_ids = unprocessed_lines.filter(col("line_nbr") == 1).select(
            "order_test_id"
        )
        pending = (
            candidates
            if settings.dry_run
            else _exclude_tests(candidates, outputs.processed_test_stamps(lines))
        )
        return billing_changes(lines, warehouse, run), unprocessed_ids, pending

    def build_startup_changes() -> list[TableChange]:
        if not warehouse.holds(WAITING, service_date):
            return [
                replace(TRIED, attempted.limit(0))
                for attempted in warehouse.read_if_held(TRIED)
            ]
        changes, unprocessed_ids, pending = bill_tests(
            warehouse.read(WAITING, service_date)
        )
        return [
            *changes,
            replace(TRIED, unprocessed_ids),
            replace(WAITING, pending, service_date, BY_SERVICE_DAY),
        ]

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        is_due = holds(col("service_date") == day_literal(settings.service_date))
        changes, unprocessed_ids, pending = bill_tests(
            batch_df.filter(is_due), *warehouse.read_if_held(TRIED)
        )
        pending = pending.unionByName(batch_df.filter(~is_due).distinct())
        return [
            *changes,
            append(TRIED, unprocessed_ids),
            append(WAITING, pending, layout=BY_SERVICE_DAY),
        ]

    if not run.is_recorded_in(warehouse):
        warehouse.publish(run.record(chart.spark), *build_startup_changes())
    eligible_tests = tests.filter(is_unprocessed() & is_collected())
    dated_tests = eligible_tests.withColumn(
        "service_date", timestamp_to_date("enc_timestamp")
    )
    process_available_batches(dated_tests, warehouse, "lab_billing", build_changes)


def get_pending_tests(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated tests that have arrived but are not yet stamped as processed.

    The stored table can also contain late duplicates of processed tests until their date is rerun.
    """
    service_dates = warehouse.parts(WAITING)
    processed_stamps = (
        warehouse.read_if_held(outputs.STAMPS, *service_dates) if service_dates else []
    )
    return _exclude_tests(warehouse.read(WAITING).distinct(), *processed_stamps)


def _exclude_tests(tests: DataFrame, *exclusions: DataFrame) -> DataFrame:
    for excluded in exclusions:
        tests = tests.join(excluded, "order_test_id", "left_anti")
    return tests
