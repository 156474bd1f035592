"""Test that lab billing and claim exports access only one daily partition in a year of history."""

import re
from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from careloom import Warehouse
from careloom.plans.labs import job, outputs
from careloom.plans.labs.claims import export_claims
from careloom.plans.labs.outputs import BY_SERVICE_DAY
from careloom.plans.labs.queries import DEFAULT_SETTINGS
from careloom.plans.labs.runs import RUNS
from careloom.sources.layout import TableLayout
from careloom.sources.warehouse import append
from careloom.streaming.labs import (
    TRIED,
    WAITING,
    bill_arriving_tests,
    get_pending_tests,
)
from tests.building import collect_sorted_rows
from tests.lab_fixtures import make_lab_tables
from tests.planning import sum_plan_metric
from tests.test_streaming import FileStreamSource

SERVICE_DATE = str(DEFAULT_SETTINGS.service_date)
PREVIOUS_DAY_OVERRIDES = {"enc_timestamp": datetime(2018, 1, 14, 9)}

# The first lab test was billed earlier today and the second is pending. The others are new.
TABLES = make_lab_tables(
    [{}, {}, {}, {"test_code_id": "EMPTY"}, {"order_type": "R"}, PREVIOUS_DAY_OVERRIDES]
)


def get_scanned_partition_dates(func, *args) -> set[str]:
    """Call `func` and return the service dates of all partitions it asks Spark to read."""
    with patch.object(
        TableLayout, "read", autospec=True, side_effect=TableLayout.read
    ) as read_spy:
        func(*args)
    paths = " ".join(path for call in read_spy.call_args_list for path in call.args[-1])
    return set(re.findall(r"service_date=(\S+)", paths))


@pytest.fixture(scope="module")
def history(spark, chart_of, tmp_path_factory) -> Warehouse:
    """Build a warehouse with one billed and one pending test per day for the year ending today."""
    dates = spark.range(365).selectExpr(
        "id", f"DATE '{SERVICE_DATE}' - int(id) AS service_date"
    )
    stamps = dates.selectExpr(
        "id * 100 AS order_test_id", "'earlier' AS charge_id", "service_date"
    )
    column_overrides = {
        "order_test_id": col("id") * 100 + 1,
        "enc_timestamp": col("service_date").cast("timestamp_ntz"),
    }
    pending_tests = (
        chart_of(**TABLES)["lab_order_tests"]
        .limit(1)
        .join(dates)
        .withColumns(column_overrides)
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    warehouse.publish(
        append(outputs.STAMPS, stamps, layout=BY_SERVICE_DAY),
        append(WAITING, pending_tests.drop("id"), layout=BY_SERVICE_DAY),
    )
    return warehouse


def test_runs_and_exports_read_and_rewrite_only_target_partitions(
    history, chart_of, tmp_path
):
    def get_posted_test_ids() -> list[int]:
        return [
            test_id
            for test_id, in collect_sorted_rows(
                history.read(outputs.PROCEDURES), "order_test_id"
            )
        ]

    chart = chart_of(**TABLES)
    lab_tests = TABLES["lab_order_tests"]
    source = FileStreamSource(history, tmp_path, "lab_order_tests")
    paths_before = set(history.folders(WAITING))
    source.deliver(lab_tests[0], lab_tests[3])
    source.deliver(*lab_tests[3:])
    assert get_scanned_partition_dates(
        bill_arriving_tests, source.stream, chart, history, DEFAULT_SETTINGS
    ) == {SERVICE_DATE}
    assert get_posted_test_ids() == [1]
    assert [
        path[-10:] for path in paths_before.difference(history.folders(WAITING))
    ] == [SERVICE_DATE]
    assert collect_sorted_rows(
        history.read(WAITING, SERVICE_DATE), "order_test_id"
    ) == [(3,), (4,)]
    appended = [
        collect_sorted_rows(history.spark.read.parquet(path))
        for path in history.folders(TRIED)
    ]
    assert appended == [[], [(3,)], [(4,)]]

    assert get_scanned_partition_dates(
        job.run_lab_billing, chart, history, DEFAULT_SETTINGS
    ) == {SERVICE_DATE}
    assert get_posted_test_ids() == [1, 2]
    assert get_scanned_partition_dates(
        job.catch_up, chart, history, DEFAULT_SETTINGS, -1
    ) == {"2018-01-14", SERVICE_DATE}
    assert get_posted_test_ids() == [1, 2, 5]
    assert get_scanned_partition_dates(
        export_claims, history, DEFAULT_SETTINGS.service_date
    ) == {SERVICE_DATE}


def test_filter_on_full_table_prunes_partitions(history):
    stamps = history.read(outputs.STAMPS).filter("service_date = DATE '2017-06-01'")
    assert len(stamps.collect()) == sum_plan_metric(stamps, "Scan", "numFiles") == 1


def test_runs_with_same_timestamp_get_distinct_run_numbers(
    chart_of, warehouse, tmp_path
):
    tables = make_lab_tables([{}, {"test_code_id": "EMPTY"}])
    chart = chart_of(**tables)
    source = FileStreamSource(warehouse, tmp_path, "lab_order_tests")
    source.deliver(*tables["lab_order_tests"])
    dry_run = replace(DEFAULT_SETTINGS, dry_run=True)
    no_logging = replace(DEFAULT_SETTINGS, logging=False)
    for settings in (
        dry_run,
        dry_run,
        no_logging,
        replace(DEFAULT_SETTINGS, day_offset=-9),
        dry_run,
    ):
        bill_arriving_tests(source.stream, chart, warehouse, settings)
    job.run_lab_billing(chart, warehouse, DEFAULT_SETTINGS)

    runs = collect_sorted_rows(warehouse.read(RUNS), "run_nbr", "dry_run", "streamed")
    assert runs == [
        (run_nbr, run_nbr in (1, 4), run_nbr < 5) for run_nbr in range(1, 6)
    ]
    columns = ("run_nbr", "order_test_id", "error_code", "practice_id")
    assert collect_sorted_rows(job.run_ledger(warehouse), *columns) == [
        (1, 0, 1, None),
        (1, 1, 1, None),
        (2, 0, None, "0001"),
        (4, 1, 1, None),
        (5, 1, 1, None),
    ]


def test_late_duplicate_is_not_rebilled_and_undated_test_stays_pending(
    chart_of, warehouse, tmp_path
):
    tables = make_lab_tables([PREVIOUS_DAY_OVERRIDES, {"enc_timestamp": None}])
    source = FileStreamSource(warehouse, tmp_path, "lab_order_tests")
    for offset in (-1, 0, -1):
        source.deliver(*tables["lab_order_tests"])
        settings = replace(DEFAULT_SETTINGS, day_offset=offset)
        bill_arriving_tests(source.stream, chart_of(**tables), warehouse, settings)
        assert collect_sorted_rows(
            get_pending_tests(warehouse), "order_test_id", "service_date"
        ) == [(1, None)]
    assert warehouse.read(outputs.PROCEDURES).count() == 1
