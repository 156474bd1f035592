"""Test the billing output for each type of lab test, and that nothing is billed twice."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from careloom import Warehouse
from careloom.plans.labs import job, outputs
from careloom.plans.labs.catalog import current_prices
from careloom.plans.labs.lines import DX_SLOTS
from careloom.plans.labs.queries import DEFAULT_SETTINGS
from tests.building import collect_by_key, collect_sorted_rows
from tests.failing import FailingWarehouse, Stopped, reopen_warehouse
from tests.lab_fixtures import (
    COMMERCIAL,
    MEDICARE,
    NO_PAYER,
    NOWHERE,
    make_lab_tables,
    make_price_row,
)

# Case name -> (overrides to the default lab test, expected (procedures, pending charges, error)).
CASES = {
    "ordinary": ({}, (1, 1, None)),
    "bundle of three": ({"test_code_id": "trio"}, (3, 3, None)),
    "bundle of one": ({"test_code_id": "SOLO"}, (1, 1, None)),
    "direct-billing lab": ({"lab_id": "2290", "test_code_id": "WAIVED"}, (1, 0, None)),
    "medicare": ({"lab_id": "3270", "enc_id": MEDICARE}, (1, 0, None)),
    "medicare at another lab": ({"enc_id": MEDICARE}, (1, 1, None)),
    "medicare, two waived": (
        {"lab_id": "3271", "enc_id": MEDICARE, "test_code_id": "TRIO"},
        (3, 2, None),
    ),
    "medicare of another patient": (
        {"lab_id": "3270", "enc_id": MEDICARE, "person_id": 2},
        (1, 1, None),
    ),
    "no payer": ({"lab_id": "3270", "enc_id": NO_PAYER}, (1, 1, None)),
    "stamped": ({"charge_id": "earlier"}, (0, 0, None)),
    "not collected": ({"collection_time": None}, (0, 0, None)),
    "deleted": ({"delete_ind": None}, (0, 0, None)),
    "denied": ({"test_code_id": " ng999125"}, (0, 0, None)),
    "of yesterday": ({"enc_timestamp": datetime(2018, 1, 14, 23, 59)}, (0, 0, None)),
    "unknown patient": ({"person_id": 99}, (0, 0, None)),
    "encounter without a location": ({"enc_id": NOWHERE}, (0, 0, None)),
    "unmapped": ({"order_type": "R"}, (0, 0, "unmapped")),
    "empty bundle": ({"test_code_id": "EMPTY"}, (0, 0, "empty_bundle")),
    "one unpriced member": ({"test_code_id": "GAPPY"}, (0, 0, "unpriced")),
}
TEST_ID_BY_CASE = {case: test_id for test_id, case in enumerate(CASES)}

POSTED_TABLES = (
    outputs.PROCEDURES,
    outputs.PENDING_CHARGES,
    outputs.ENCOUNTER_FLAGS,
    outputs.STAMPS,
)


def snapshot_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    tables = (*POSTED_TABLES, outputs.QUARANTINE)
    return {
        table: collect_sorted_rows(reopen_warehouse(warehouse).read(table))
        for table in tables
    }


@pytest.fixture(scope="module")
def chart(chart_of):
    tables = make_lab_tables([overrides for overrides, _ in CASES.values()])
    tables["lab_order_tests"] *= 2
    return chart_of(**tables)


@pytest.fixture(scope="module")
def billed(spark, chart, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("billed")))
    job.run_lab_billing(chart, warehouse, DEFAULT_SETTINGS)
    return warehouse


@pytest.fixture(scope="module")
def lines(billed) -> list:
    return job.read_stored_lines(billed).collect()


@pytest.mark.parametrize("case", CASES)
def test_stored_lines(lines, case):
    case_lines = [line for line in lines if line.order_test_id == TEST_ID_BY_CASE[case]]
    procedure_count, charge_count, error = CASES[case][1]
    assert sum(line.uniq_id is not None for line in case_lines) == procedure_count
    assert sum(line.pending_charges for line in case_lines) == charge_count
    assert {line.error for line in case_lines} == (
        {error} if procedure_count or error else set()
    )


def test_charge_id_reuses_line_id_only_for_single_line_tests(billed, lines):
    charge_ids = collect_by_key(
        billed.read(outputs.STAMPS), "order_test_id", "charge_id"
    )
    line_counts = Counter(line.order_test_id for line in lines if line.uniq_id)
    test_id_by_line = {
        line.uniq_id: line.order_test_id for line in lines if line.uniq_id
    }
    assert len(test_id_by_line) == line_counts.total() and len(
        set(charge_ids.values())
    ) == len(line_counts)
    assert {
        test_id: test_id_by_line.get(charge_id)
        for test_id, charge_id in charge_ids.items()
    } == {
        test_id: test_id if count == 1 else None
        for test_id, count in line_counts.items()
    }


def test_every_line_is_logged_once(billed, lines):
    logged = collect_sorted_rows(
        billed.read(outputs.AUDIT_LOG), *outputs.LINE_KEY, "is_error"
    )
    assert logged == sorted(
        (x.order_test_id, x.line_nbr, x.error is not None) for x in lines
    )


def test_procedure_uses_highest_numbered_diagnoses_and_location_fallback(
    chart_of, warehouse
):
    diagnoses = [
        {"unique_diag_num": n, "diagnosis_code_id": f"d{n}"} for n in (2, 5, 1, 4, 3)
    ]
    job.run_lab_billing(
        chart_of(**make_lab_tables([{"diagnoses": diagnoses}])),
        warehouse,
        DEFAULT_SETTINGS,
    )
    procedures = warehouse.read(outputs.PROCEDURES)
    assert collect_sorted_rows(procedures, *DX_SLOTS, "dx_library") == [
        ("D5", "D4", "D3", "D2", "ICD10")
    ]
    assert collect_sorted_rows(
        procedures, "cpt4_code_id", "place_of_service", "amount"
    ) == [("PLAIN", "50", 10)]


def test_current_prices_selects_latest_then_cheapest_valid_version(chart_of):
    effective_today = {"eff_date": "20180115"}
    items = [
        make_price_row("A", 1),
        make_price_row("A", 7, **effective_today),
        make_price_row("a ", 6, **effective_today),
        make_price_row("A", 2, **effective_today, delete_ind=None),
        make_price_row("A", 2, **effective_today, service_item_lib_id="LEGACY"),
        make_price_row("A", 2, **effective_today, cpt4_code_id="unlisted"),
        make_price_row("A", 2, **effective_today, exp_date=""),
        make_price_row("A", None, **effective_today),
        make_price_row("A", 2, eff_date="20180116"),
    ]
    chart = chart_of(**make_lab_tables([]) | {"service_item_mstr": items})
    assert collect_by_key(
        current_prices(chart, DEFAULT_SETTINGS), "service_item_id", "amount"
    ) == {"A": Decimal(6)}


def test_rerun_is_idempotent_except_for_log(chart, warehouse):
    job.run_lab_billing(chart, warehouse, DEFAULT_SETTINGS)
    before = snapshot_tables(warehouse)
    retried_lines = job.run_lab_billing(
        chart, reopen_warehouse(warehouse), DEFAULT_SETTINGS
    )
    assert snapshot_tables(warehouse) == before
    assert all(line.error for line in retried_lines.collect())


def test_quarantined_test_is_billed_after_price_is_added(chart_of, warehouse):
    tables = make_lab_tables([{"test_code_id": "GAPPY"}, {"test_code_id": "EMPTY"}])
    job.run_lab_billing(chart_of(**tables), warehouse, DEFAULT_SETTINGS)
    tables["service_item_mstr"].append(make_price_row("UNPRICED", 3))
    job.run_lab_billing(chart_of(**tables), warehouse, DEFAULT_SETTINGS)
    stored_lines = collect_sorted_rows(
        job.read_stored_lines(warehouse), *outputs.LINE_KEY, "error"
    )
    assert stored_lines == [(0, 1, None), (0, 2, None), (1, 1, "empty_bundle")]


def test_dry_run_and_logging_flags_control_which_tables_are_written(chart, warehouse):
    job.run_lab_billing(
        chart, warehouse, replace(DEFAULT_SETTINGS, dry_run=True, logging=False)
    )
    log_count = warehouse.read(outputs.AUDIT_LOG).count()
    assert log_count and not any(
        map(warehouse.holds, (*POSTED_TABLES, outputs.QUARANTINE))
    )
    job.run_lab_billing(chart, warehouse, replace(DEFAULT_SETTINGS, logging=False))
    assert all(map(warehouse.holds, POSTED_TABLES))
    assert warehouse.read(outputs.AUDIT_LOG).count() == log_count


def test_interrupted_backfill_keeps_completed_days_and_resumes(chart_of, warehouse):
    def get_billed_days():
        stored_lines = job.read_stored_lines(reopen_warehouse(warehouse))
        return collect_sorted_rows(stored_lines, "service_date", "pending_charges")

    chart = chart_of(
        **make_lab_tables(
            [{"enc_timestamp": datetime(2018, 1, d)} for d in (12, 13, 14, 15)]
        )
    )
    with pytest.raises(Stopped):
        job.catch_up(
            chart,
            FailingWarehouse(warehouse, outputs.STAMPS, successes=1),
            DEFAULT_SETTINGS,
            -2,
        )
    assert get_billed_days() == [(date(2018, 1, 13), 1)]
    job.catch_up(chart, reopen_warehouse(warehouse), DEFAULT_SETTINGS, -2)
    assert get_billed_days() == [(date(2018, 1, day), 1) for day in (13, 14, 15)]


def test_merge_updates_one_column_per_table_and_prevents_rebilling(
    spark, chart_of, warehouse, tmp_path
):
    tables = make_lab_tables(
        [{"test_code_id": "TRIO"}, {"lab_id": "2290", "enc_id": MEDICARE}]
    )
    tables["lab_order_tests"] *= 2
    chart = chart_of(**tables)
    job.run_lab_billing(chart, warehouse, DEFAULT_SETTINGS)
    job.merge_billing(chart, warehouse, "patient_encounter", "lab_order_tests")
    encounters = warehouse.read("patient_encounter")
    lab_tests = warehouse.read("lab_order_tests")

    expected_flags = {COMMERCIAL: "Y", MEDICARE: "N", NO_PAYER: "N", NOWHERE: None}
    assert collect_by_key(encounters, "enc_id", "billable_ind") == expected_flags
    other_columns = encounters.drop("billable_ind").columns
    assert collect_sorted_rows(encounters, *other_columns) == collect_sorted_rows(
        chart["patient_encounter"], *other_columns
    )
    assert collect_sorted_rows(lab_tests.drop("charge_id")) == collect_sorted_rows(
        chart["lab_order_tests"].drop("charge_id")
    )
    empty_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"))
    assert job.run_lab_billing(
        chart.updated_from(warehouse), empty_warehouse, DEFAULT_SETTINGS
    ).isEmpty()


def test_apply_billing_runs_appends_procedures_only_once(chart_of, warehouse):
    existing_procedure = {
        "uniq_id": "earlier",
        "service_date": "20170101",
        "service_item_id": "99213",
    }
    chart = chart_of(patient_procedure=[existing_procedure], **make_lab_tables([{}]))
    job.run_lab_billing(chart, warehouse, DEFAULT_SETTINGS)
    applied_twice = job.apply_billing_runs(
        job.apply_billing_runs(chart, warehouse), warehouse
    )
    columns = ("service_date", "service_item_id", "delete_ind")
    procedures = collect_sorted_rows(applied_twice["patient_procedure"], *columns)
    assert procedures == [("20170101", "99213", None), ("20180115", "PLAIN", "N")]
