"""Tests for streaming jobs with out-of-order input and mid-batch failures."""

import re
import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from careloom import Warehouse
from careloom.plans.extract import NOW
from careloom.plans.labs import outputs
from careloom.plans.labs.job import run_lab_billing, run_ledger, read_stored_lines
from careloom.plans.labs.queries import DEFAULT_SETTINGS
from careloom.sources.warehouse import append
from careloom.streaming import billing, labs, panels, screenings
from careloom.streaming.labs import bill_arriving_tests
from careloom.streaming.runner import read_source_stream
from tests.building import make_arrow_table, collect_sorted_rows
from tests.failing import Stopped, reopen_warehouse
from tests.lab_fixtures import make_lab_tables
from tests.planning import capture_query_plans, create_large_extract_session

ONE_MICROSECOND = timedelta(microseconds=1)


class FileStreamSource:
    """A streaming source backed by a folder that tests write Parquet files to."""

    def __init__(self, warehouse: Warehouse, tmp_path, table: str):
        self._table = table
        self._folder = tmp_path / table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_source_stream(
            warehouse.spark, str(self._folder), table, files_per_batch=1
        )

    def deliver(self, *rows: dict) -> None:
        filename = f"{next(self._numbers)}.parquet"
        pq.write_table(
            make_arrow_table(self._table, list(rows)), self._folder / filename
        )


class CrashAfterPublish(Warehouse):
    """Fails after a batch is published but before Spark commits it, forcing a replay."""

    def publish(self, *changes, batches=None):
        super().publish(*changes, batches=batches)
        if batches:
            raise Stopped


def run_with_batch_replay(job, warehouse: Warehouse) -> Warehouse:
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(CrashAfterPublish(warehouse.spark, warehouse.folder))
    job(reopen_warehouse(warehouse))
    return reopen_warehouse(warehouse)


def test_daily_totals_include_late_rows_and_ignore_duplicates(warehouse, tmp_path):
    def make_charge(
        charge_id,
        service_date,
        amount,
        created_at=datetime(2017, 3, 8, 23),
        link_id=None,
    ):
        row = {
            "charge_id": charge_id,
            "begin_date_of_service": service_date,
            "amt": amount,
        }
        return row | {"create_timestamp": created_at, "link_id": link_id}

    def run_job(warehouse):
        billing.update_daily_totals(source.stream, warehouse)

    source = FileStreamSource(warehouse, tmp_path, "charges")
    first_charge = make_charge(1, "20170301", 10)
    source.deliver(
        first_charge,
        first_charge,
        make_charge(2, "20180101", None),
        make_charge(3, "junk", 99),
    )
    run_job(warehouse)
    source.deliver(
        first_charge, make_charge(4, "20170301", -4, datetime(2017, 3, 9), link_id=1)
    )
    totals = run_with_batch_replay(run_job, warehouse).read(billing.DAILY_TOTALS_TABLE)
    assert collect_sorted_rows(totals) == [
        (date(2017, 3, 1), 2, 6, 1, 1),
        (date(2018, 1, 1), 1, 0, 0, 0),
    ]


def test_stream_fails_when_checkpoint_is_lost(warehouse, tmp_path):
    warehouse.publish(
        append("any", warehouse.spark.range(1)), batches={billing.DAILY_TOTALS_TABLE: 5}
    )
    source = FileStreamSource(warehouse, tmp_path, "charges")
    source.deliver()
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        billing.update_daily_totals(source.stream, warehouse)


def test_stream_fails_when_checkpoint_is_lost_after_first_batch(warehouse, tmp_path):
    source = FileStreamSource(warehouse, tmp_path, "patient_encounter")
    source.deliver(screening(1, 1, 1, "negative"))
    screenings.update_screening_status(source.stream, warehouse, NOW)
    ignore_checkpoints = shutil.ignore_patterns("_streams")
    copy_path = shutil.copytree(
        warehouse.folder, tmp_path / "copy", ignore=ignore_checkpoints
    )
    source.deliver(screening(2, 2, 1, "negative"))
    with pytest.raises(StreamingQueryException, match="is lost"):
        screenings.update_screening_status(
            source.stream, Warehouse(warehouse.spark, str(copy_path)), NOW
        )


def count_rows_in_latest_write(warehouse: Warehouse, table: str) -> int:
    return warehouse.spark.read.parquet(warehouse.folders(table)[-1]).count()


def screening(enc_id: int, person_id: int, month: int, score: str) -> dict:
    ids = {"enc_id": enc_id, "person_id": person_id}
    return ids | {
        "enc_timestamp": datetime(2017, month, 1, 9),
        "screening": {"txt_score": score},
    }


def test_late_arriving_screening_does_not_overwrite_newer_screening(
    warehouse, tmp_path
):
    def run_job(warehouse):
        screenings.update_screening_status(source.stream, warehouse, NOW)

    source = FileStreamSource(warehouse, tmp_path, "patient_encounter")
    source.deliver(screening(1, 1, 6, "negative"), screening(2, 2, 2, "negative"))
    run_job(warehouse)
    source.deliver(screening(3, 1, 1, "positive"), screening(4, 3, 1, " "))
    status = run_with_batch_replay(run_job, warehouse).read(screenings.STATUS_TABLE)
    assert collect_sorted_rows(status.drop("enc_timestamp")) == [
        (1, 1, date(2017, 6, 1), False, 2, date(2017, 1, 1)),
        (2, 2, date(2017, 2, 1), False, 1, None),
    ]


def test_batch_writes_only_affected_patients_and_defers_future_screenings(
    warehouse, tmp_path
):
    def update_and_get_rescreened_patients(now: datetime) -> list[tuple]:
        screenings.update_screening_status(source.stream, warehouse, now)
        return collect_sorted_rows(
            warehouse.read(screenings.STATUS_TABLE).filter("screenings > 1"),
            "person_id",
        )

    source = FileStreamSource(warehouse, tmp_path, "patient_encounter")
    source.deliver(*(screening(n, n, 1, "negative") for n in range(50)))
    source.deliver(screening(100, 7, 2, "positive"), screening(101, 8, 9, "positive"))
    assert update_and_get_rescreened_patients(
        datetime(2017, 9, 1, 9) - ONE_MICROSECOND
    ) == [(7,)]
    assert count_rows_in_latest_write(warehouse, screenings.STATUS_TABLE) == 1
    assert update_and_get_rescreened_patients(datetime(2017, 9, 1, 9)) == [(7,), (8,)]
    warehouse.compact()
    assert (
        update_and_get_rescreened_patients(NOW) == [(7,), (8,)]
        and count_rows_in_latest_write(warehouse, screenings.STATUS_TABLE) == 50
    )


def test_bookings_match_screenings_regardless_of_arrival_order(
    chart_of, warehouse, tmp_path
):
    def make_booking(appt_id, person_id, event_id="therapy"):
        row = {
            "appt_id": appt_id,
            "person_id": person_id,
            "event_id": event_id,
            "delete_ind": "N",
        }
        return row | {
            "appt_date": "20170304",
            "create_timestamp": datetime(2017, 3, 1, 8),
        }

    def run_job(warehouse):
        screenings.match_follow_up_bookings(
            visits.stream, bookings.stream, chart, warehouse, NOW
        )

    chart = chart_of(mstr_lists=[{"item_id": "therapy", "description": "BH therapy"}])
    visits = FileStreamSource(warehouse, tmp_path, "patient_encounter")
    bookings = FileStreamSource(warehouse, tmp_path, "appointments")
    visits.deliver(screening(1, 1, 3, "positive"), screening(2, 1, 3, "negative"))
    bookings.deliver(make_booking(10, 1), make_booking(20, 2))
    run_job(warehouse)
    visits.deliver(screening(3, 2, 3, "positive"), screening(4, 2, 2, "positive"))
    bookings.deliver(make_booking(11, 1), make_booking(12, 1, event_id="dental"))
    matches = run_with_batch_replay(run_job, warehouse).read(screenings.BOOKINGS_TABLE)
    assert collect_sorted_rows(matches, "enc_id", "appt_id", "wait_days") == [
        (1, 10, 3),
        (1, 11, 3),
        (3, 20, 3),
    ]


def test_higher_priority_assignment_reassigns_patient_and_drops_empty_panel(
    warehouse, tmp_path
):
    def make_assignment(row_id, person_id, provider_id, effective_date):
        row = {
            "pat_provider_id": row_id,
            "person_id": person_id,
            "provider_id": provider_id,
        }
        return row | {"eff_date": effective_date, "exp_date": "", "ud_pat_prov_nbr": 6}

    def run_job(warehouse):
        panels.update_panel_sizes(source.stream, warehouse)

    source = FileStreamSource(warehouse, tmp_path, "patient_provider")
    source.deliver(
        make_assignment("a", 1, "x", "20170601"),
        make_assignment("b", 2, "x", "20150101"),
    )
    source.deliver(make_assignment("c", 3, "emptied", ""))
    run_job(warehouse)
    older_assignment = make_assignment("z", 2, "y", "20140101")
    source.deliver(
        make_assignment("d", 1, "y", "20170601"),
        make_assignment("e", 3, "y", "junk"),
        older_assignment,
    )
    panel_sizes = run_with_batch_replay(run_job, warehouse).read(
        panels.PANEL_SIZES_TABLE
    )
    assert collect_sorted_rows(panel_sizes) == [
        ("x", 1, date(2015, 1, 1)),
        ("y", 2, date(2017, 6, 1)),
    ]
    source.deliver(make_assignment("f", 4, "x", "20160101"))
    run_job(warehouse := reopen_warehouse(warehouse))
    assert {
        count_rows_in_latest_write(warehouse, name)
        for name in (panels.MEMBERS_TABLE, panels.MEMBERS_BY_START_TABLE)
    } == {1}


def procedure(procedure_id: str, created_at: datetime, amount: int = 5) -> dict:
    return {
        "uniq_id": procedure_id,
        "create_timestamp": created_at,
        "amount": amount,
        "delete_ind": "N",
    }


def bill(procedure_id: str, created_at: datetime, link_id: int | None = None) -> dict:
    return {
        "emr_uniq_id": procedure_id,
        "create_timestamp": created_at,
        "link_id": link_id,
    }


def test_deadlines_are_exact_on_every_day_of_the_year(warehouse, tmp_path):
    days = [
        datetime(2017, 1, 1, 2, 30) + timedelta(days=n) for n in (-30_000, *range(365))
    ]
    delays = {"in time": timedelta(days=7), "late": timedelta(days=7) + ONE_MICROSECOND}
    procedures = FileStreamSource(warehouse, tmp_path, "patient_procedure")
    charges = FileStreamSource(warehouse, tmp_path, "charges")
    procedures.deliver(
        *(procedure(f"{kind} {day}", day) for day in days for kind in delays)
    )
    charges.deliver(
        *(bill(f"{kind} {day}", day + delays[kind]) for day in days for kind in delays)
    )
    billing.raise_unbilled_alerts(
        procedures.stream, charges.stream, warehouse, NOW, NOW
    )
    alerts = collect_sorted_rows(
        warehouse.read(billing.UNBILLED_ALERTS_TABLE), "uniq_id"
    )
    assert alerts == [(f"late {day}",) for day in days]


def test_alerts_wait_for_slower_stream_and_flush_when_streams_are_idle(
    warehouse, tmp_path
):
    def run_job(warehouse, complete_until=None):
        streams = procedures.stream, charges.stream
        billing.raise_unbilled_alerts(*streams, warehouse, NOW, complete_until)

    def read_alerts():
        return collect_sorted_rows(
            reopen_warehouse(warehouse).read(billing.UNBILLED_ALERTS_TABLE),
            "uniq_id",
            "deadline",
        )

    procedures = FileStreamSource(warehouse, tmp_path, "patient_procedure")
    charges = FileStreamSource(warehouse, tmp_path, "charges")
    charted_at = datetime(2017, 3, 8, 2, 30)
    deadline = datetime(2017, 3, 15, 2, 30)
    later_time = datetime(2017, 8, 1)
    week = timedelta(days=7)
    procedure_ids = ("at once", "at the deadline", "before", "after", "corrected")
    procedures.deliver(
        *(procedure(procedure_id, charted_at) for procedure_id in procedure_ids),
        procedure("quiet", later_time),
    )
    charges.deliver(
        bill("before", charted_at - ONE_MICROSECOND), bill("at once", charted_at)
    )
    run_job(warehouse)
    assert read_alerts() == []

    later_procedures = [
        procedure("free", later_time, 0),
        procedure("not due", later_time + ONE_MICROSECOND),
    ]
    procedures.deliver(procedure("tied", later_time), *later_procedures)
    on_time_charges = [bill("at the deadline", deadline)] * 2
    charges.deliver(
        *on_time_charges,
        bill("corrected", deadline, 1),
        bill("after", deadline + ONE_MICROSECOND),
    )
    run_with_batch_replay(
        lambda warehouse: run_job(warehouse, later_time + week + ONE_MICROSECOND),
        warehouse,
    )
    assert read_alerts() == [
        ("after", deadline),
        ("before", deadline),
        ("corrected", deadline),
        ("quiet", later_time + week),
        ("tied", later_time + week),
    ]


def test_future_dated_charge_does_not_trigger_early_alert(warehouse, tmp_path):
    procedures = FileStreamSource(warehouse, tmp_path, "patient_procedure")
    charges = FileStreamSource(warehouse, tmp_path, "charges")
    procedures.deliver(procedure("recent", NOW - timedelta(days=7)))
    charges.deliver(bill("other", datetime(2018, 2, 1)))
    for now, expected in ((NOW, []), (NOW + ONE_MICROSECOND, [("recent",)])):
        billing.raise_unbilled_alerts(procedures.stream, charges.stream, warehouse, now)
        assert (
            collect_sorted_rows(
                warehouse.read(billing.UNBILLED_ALERTS_TABLE), "uniq_id"
            )
            == expected
        )


def test_alerts_handle_duplicate_ids_nulls_and_multiple_charges_per_day(
    warehouse, tmp_path
):
    charted_at = datetime(2017, 3, 8, 12)
    week = timedelta(days=7)
    outside_window = [
        charted_at - 2 * ONE_MICROSECOND,
        charted_at - ONE_MICROSECOND,
        charted_at + week + ONE_MICROSECOND,
        charted_at + week + 2 * ONE_MICROSECOND,
    ]
    charge_times = {
        "around": outside_window,
        "first day": [*outside_window, charted_at],
        "last day": [*outside_window, charted_at + week],
        "daily": [charted_at + timedelta(days=n) for n in range(9)],
        "entered again": [charted_at],
        "undated charge": [None],
        None: [charted_at],
    }
    procedures = FileStreamSource(warehouse, tmp_path, "patient_procedure")
    charges = FileStreamSource(warehouse, tmp_path, "charges")
    duplicate_id_rows = [
        procedure("around", charted_at),
        procedure("entered again", charted_at + week),
    ]
    procedures.deliver(
        *(procedure(procedure_id, charted_at) for procedure_id in charge_times),
        *duplicate_id_rows,
        procedure("x", None),
    )
    charges.deliver(
        *(
            bill(procedure_id, time)
            for procedure_id, times in charge_times.items()
            for time in times * 2
        )
    )
    billing.raise_unbilled_alerts(
        procedures.stream, charges.stream, warehouse, NOW, NOW
    )
    alerts = collect_sorted_rows(
        warehouse.read(billing.UNBILLED_ALERTS_TABLE), "uniq_id"
    )
    assert alerts == [("around",), ("around",), ("undated charge",)]


def test_matching_scans_batch_once_per_source(spark, tmp_path):
    def run_job():
        billing.raise_unbilled_alerts(procedures.stream, charges.stream, warehouse, NOW)
        return warehouse.read(billing.UNBILLED_ALERTS_TABLE)

    warehouse = Warehouse(
        create_large_extract_session(spark), str(tmp_path / "warehouse")
    )
    procedures = FileStreamSource(warehouse, tmp_path, "patient_procedure")
    charges = FileStreamSource(warehouse, tmp_path, "charges")
    procedures.deliver(procedure("waiting", datetime(2017, 3, 8)))
    charges.deliver(bill("other", datetime(2017, 3, 7)))
    pushed_filters = re.findall(
        r"careloom-batch.*PushedFilters: \[(.*?)\]", capture_query_plans(run_job)
    )
    assert ["IsNotNull(amount)" in filters for filters in pushed_filters] == [
        True,
        False,
    ]
    assert "IsNull(amount)" in pushed_filters[1]


def test_charge_far_ahead_of_watermark_stays_open_without_rematching(
    warehouse, tmp_path
):
    def run_job():
        billing.raise_unbilled_alerts(procedures.stream, charges.stream, warehouse, NOW)

    procedures = FileStreamSource(warehouse, tmp_path, "patient_procedure")
    charges = FileStreamSource(warehouse, tmp_path, "charges")
    procedures.deliver(procedure("missed", datetime(2017, 3, 1)))
    charges.deliver(
        bill("ahead", datetime(2017, 6, 1)), bill("other", datetime(2017, 7, 1))
    )
    run_job()
    assert len(warehouse.folders(billing.UNBILLED_ALERTS_TABLE)) == 1
    procedures.deliver(procedure("ahead", datetime(2017, 6, 1)))
    run_job()
    assert collect_sorted_rows(
        warehouse.read(billing.UNBILLED_ALERTS_TABLE), "uniq_id"
    ) == [("missed",)]


def test_skipped_dry_run_and_failed_lab_tests_remain_pending(
    chart_of, warehouse, tmp_path
):
    yesterday = {"enc_timestamp": datetime(2018, 1, 14, 9)}
    tables = make_lab_tables([{}, yesterday, {"test_code_id": "EMPTY"}])
    source = FileStreamSource(warehouse, tmp_path, "lab_order_tests")
    for _ in range(2):
        source.deliver(*tables["lab_order_tests"])
    run_overrides = [{"dry_run": True}, {"logging": False}, {"day_offset": -1}, {}]
    with patch.object(labs, "lab_catalog", wraps=labs.lab_catalog) as catalog_spy:
        for minute, overrides in enumerate(run_overrides):
            settings = replace(
                DEFAULT_SETTINGS, run_time=NOW.replace(minute=minute), **overrides
            )
            bill_arriving_tests(source.stream, chart_of(**tables), warehouse, settings)
    assert catalog_spy.call_count == len(run_overrides)

    columns = (
        "minute(run_time)",
        "order_test_id",
        "error",
        "error_code",
        "practice_id",
        "charged",
    )
    assert sorted(run_ledger(warehouse).selectExpr(*columns).collect()) == [
        (0, 0, None, 1, None, False),
        (0, 2, "empty_bundle", 1, None, False),
        (1, 0, None, None, "0001", True),
        (2, 1, None, 1, "0001", True),
        (3, 2, "empty_bundle", 1, None, False),
    ]
    assert set(collect_sorted_rows(warehouse.read(labs.WAITING), "order_test_id")) == {
        (2,)
    }


def test_streaming_lab_billing_matches_batch_run(spark, chart_of, warehouse, tmp_path):
    def run_job(warehouse):
        bill_arriving_tests(source.stream, chart, warehouse, DEFAULT_SETTINGS)

    tables = make_lab_tables(
        [{"test_code_id": code} for code in ("TRIO", "GAPPY", "PLAIN", "EMPTY")]
    )
    chart = chart_of(**tables)
    lab_tests = tables["lab_order_tests"]
    source = FileStreamSource(warehouse, tmp_path, "lab_order_tests")
    source.deliver(*lab_tests[:2], *lab_tests[:2])
    source.deliver(*lab_tests)
    stream_warehouse = run_with_batch_replay(run_job, warehouse)

    batch_warehouse = Warehouse(spark, str(tmp_path / "batch"))
    run_lab_billing(chart, batch_warehouse, DEFAULT_SETTINGS)
    assert collect_sorted_rows(
        read_stored_lines(stream_warehouse)
    ) == collect_sorted_rows(read_stored_lines(batch_warehouse))
    for table in (outputs.PENDING_CHARGES, outputs.STAMPS, outputs.AUDIT_LOG):
        assert collect_sorted_rows(stream_warehouse.read(table)) == collect_sorted_rows(
            batch_warehouse.read(table)
        )
