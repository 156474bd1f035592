"""Tests for panel transfers: patient selection, table updates, idempotency and atomicity."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from careloom.plans.extract import NOW
from careloom.plans.panels.job import UnknownProviderError, run_panel_transfer
from careloom.plans.panels.moves import review_candidates
from careloom.plans.panels.queries import panel_capacity_assignment
from careloom.plans.panels.settings import TransferSettings
from careloom.plans.panels.sql import RANKED_PATIENT_PROVIDER_PAIRS
from tests.building import collect_by_key, collect_sorted_rows
from tests.comparing import connect_duckdb, data_folder
from tests.failing import FailingWarehouse, Stopped, reopen_warehouse

NAMED_PROVIDER_SETTINGS = TransferSettings(
    NOW, old_provider_id="old", new_provider_id="new"
)
LAST_SEEN_PROVIDER_SETTINGS = replace(NAMED_PROVIDER_SETTINGS, new_provider_id=None)

ELIGIBLE_PROVIDER_FLAGS = {
    "delete_ind": "N",
    "primary_care_ind": "Y",
    "licensed_ind": "Y",
}
PROVIDERS = [
    ELIGIBLE_PROVIDER_FLAGS | {"item_id": "old", "description": "Old"},
    ELIGIBLE_PROVIDER_FLAGS | {"item_id": "new", "description": "Ñ" * 31},
    ELIGIBLE_PROVIDER_FLAGS | {"item_id": "nameless"},
    ELIGIBLE_PROVIDER_FLAGS | {"item_id": "unlicensed", "licensed_ind": "N"},
]


def patient(*assignments, seen="old", day="20170601", location="east", service="99213"):
    """Return a test patient's provider assignments and last visit details.

    Each assignment is a dict of overrides for a default open assignment to provider "old".
    """
    return assignments or [{}], seen, day, location, service


def build_source_tables(*patients) -> dict[str, list[dict]]:
    tables = {
        name: []
        for name in ("person", "patient_provider", "patient_encounter", "charges")
    }
    for person_id, (
        assignments,
        last_seen_provider,
        day,
        location,
        service,
    ) in enumerate(patients):
        key = {"person_id": person_id}
        base_row = key | {
            "provider_id": "old",
            "ud_pat_prov_nbr": 6,
            "reason_exp_id": "REQUEST",
        }
        base_row |= {"eff_date": "20150101", "exp_date": "", "modified_by": 9}
        tables["patient_provider"] += [
            base_row | {"pat_provider_id": f"{person_id}.{index}"} | overrides
            for index, overrides in enumerate(assignments)
        ]
        visit = {
            "enc_id": person_id,
            "enc_timestamp": datetime(2017, 6, 1),
            "rep_group": "MED",
        }
        visit_details = {
            "location_id": location,
            "rendering_provider_id": last_seen_provider,
        }
        charge = {
            "source_id": person_id,
            "begin_date_of_service": day,
            "service_item_id": service,
        }
        tables["person"].append(
            key | {"primarycare_prov_id": "old", "primarycare_prov_name": "Old"}
        )
        tables["patient_encounter"].append(key | visit | visit_details)
        tables["charges"].append(key | charge)
    return tables | {"mstr_lists": PROVIDERS}


def read_assignment_history(warehouse, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        reopen_warehouse(warehouse).read("patient_provider"),
        "origin_id",
        "action",
        *columns,
    )


def test_review_candidates_reports_first_matching_exclusion_reason(chart_of):
    cases = [
        (patient(), "selected"),
        (patient({"exp_date": "  "}), "selected"),
        (patient({"exp_date": None}), None),
        (patient({"ud_pat_prov_nbr": 3}), None),
        (patient({"provider_id": "nameless"}), None),
        (patient(day="20160114"), "no_visit"),
        (patient(service="9921"), "no_visit"),
        (patient(service="99223"), "no_visit"),
        (patient(location="west", day="20160115"), "other_location"),
        (patient(location=None), "selected"),
        (patient(day="20170115"), "too_early"),
        (patient(day="20170116"), "selected"),
    ]
    chart = chart_of(**build_source_tables(*(case for case, _ in cases)))
    settings = replace(
        NAMED_PROVIDER_SETTINGS, location_id="east", stop_date=date(2017, 1, 15)
    )
    decisions = collect_by_key(
        review_candidates(chart, settings), "person_id", "decision"
    )
    assert [decisions.get(person_id) for person_id in range(len(cases))] == [
        d for _, d in cases
    ]


def test_transfer_closes_old_assignments_opens_one_and_updates_provider_name(
    chart_of, warehouse
):
    tables = build_source_tables(patient({}, {}), patient(day="20100101"), patient())
    del tables["person"][2]
    result = run_panel_transfer(chart_of(**tables), warehouse, NAMED_PROVIDER_SETTINGS)

    columns = (
        "provider_id",
        "eff_date",
        "exp_date",
        "reason_exp_id",
        "modified_by",
        "modify_timestamp",
    )
    closed = ("closed", "old", "20150101", "20180115", "TERMINATION", 1, NOW)
    opened = ("opened", "new", "20180115", "", "TRANSFER", 1, NOW)
    assert read_assignment_history(warehouse, *columns) == [
        ("0.0", *closed),
        ("0.0", *opened),
        ("0.1", *closed),
        ("1.0", "unchanged", "old", "20150101", "", "REQUEST", 9, None),
        ("2.0", *closed),
        ("2.0", *opened),
    ]
    columns = ("primarycare_prov_id", "primarycare_prov_name", "modify_timestamp")
    persons = collect_by_key(warehouse.read("person"), "person_id", *columns)
    assert persons == {0: ("new", "Ñ" * 30, NOW), 1: ("old", "Old", None)}
    expected_counts = {
        "rows_closed": 3,
        "persons_updated": 1,
        "rows_opened": 2,
        "rows_kept": 0,
    }
    assert result.counts.first().asDict() == expected_counts


@pytest.mark.parametrize("keep", [False, True])
def test_transfer_defaults_to_last_seen_provider_if_eligible(chart_of, warehouse, keep):
    tables = build_source_tables(
        patient(seen="nameless"),
        patient(seen="old"),
        patient({}, {"provider_id": None}, seen="unlicensed"),
    )
    run_panel_transfer(
        chart_of(**tables),
        warehouse,
        replace(LAST_SEEN_PROVIDER_SETTINGS, keep_unassigned=keep),
    )
    closed = ("closed", "20180115", "TERMINATION")
    assert read_assignment_history(warehouse, "exp_date", "reason_exp_id") == [
        ("0.0", *closed),
        ("0.0", "opened", "", "TRANSFER"),
        ("1.0", "kept", "", None) if keep else ("1.0", *closed),
        ("2.0", *closed),
        ("2.1", "unchanged", "", "REQUEST"),
    ]
    provider_names = collect_by_key(
        warehouse.read("person"), "person_id", "primarycare_prov_name"
    )
    assert provider_names == {0: None, 1: "Old", 2: "Old"}


def test_later_run_on_updated_tables_is_a_no_op(chart_of, warehouse):
    def snapshot_tables():
        return [
            collect_sorted_rows(chart.updated_from(warehouse)[name])
            for name in ("person", "patient_provider")
        ]

    chart = chart_of(**build_source_tables(patient(), patient(day="20100101")))
    run_panel_transfer(chart, warehouse, NAMED_PROVIDER_SETTINGS)
    before = snapshot_tables()
    next_day_settings = replace(
        NAMED_PROVIDER_SETTINGS, run_time=datetime(2018, 1, 16, 8)
    )
    result = run_panel_transfer(
        chart.updated_from(warehouse), warehouse, next_day_settings
    )
    assert snapshot_tables() == before and collect_sorted_rows(result.counts) == [
        (0, 0, 0, 0)
    ]


def test_partial_transfer_is_idempotent(chart_of, warehouse):
    chart = chart_of(**build_source_tables(*[patient()] * 7))
    for percent in (50, 50.0):
        settings = replace(NAMED_PROVIDER_SETTINGS, percent=percent)
        result = run_panel_transfer(chart.updated_from(warehouse), warehouse, settings)
        assert result.counts.first().rows_opened == 4
    assert warehouse.read("patient_provider").count() == 7 + 4


@pytest.mark.parametrize("table", ["person", "patient_provider"])
def test_failed_run_publishes_neither_table(chart_of, warehouse, table):
    with pytest.raises(Stopped):
        run_panel_transfer(
            chart_of(**build_source_tables(patient())),
            FailingWarehouse(warehouse, table),
            NAMED_PROVIDER_SETTINGS,
        )
    assert not any(
        map(reopen_warehouse(warehouse).holds, ("person", "patient_provider"))
    )


def test_unknown_provider_raises_before_any_write(chart_of, warehouse, tmp_path):
    settings = replace(NAMED_PROVIDER_SETTINGS, new_provider_id="typo")
    with pytest.raises(UnknownProviderError, match="typo"):
        run_panel_transfer(
            chart_of(**build_source_tables(patient())), warehouse, settings
        )
    assert not list(tmp_path.iterdir())


def test_out_of_range_percent_raises():
    with pytest.raises(ValueError, match="percent"):
        replace(NAMED_PROVIDER_SETTINGS, percent=101)


@pytest.mark.parametrize("tables", ["shared", "messy"])
def test_panel_assignment_matches_sequential_greedy_assignment(
    spark, messy_folder, tables
):
    folder = messy_folder if tables == "messy" else data_folder("sf0.01")
    ranked_pairs = connect_duckdb(folder).sql(RANKED_PATIENT_PROVIDER_PAIRS).fetchall()
    expected = {person: (None, None, None) for person, _, _ in ranked_pairs}
    capacity = 2 * len(expected) / len({provider for _, provider, _ in ranked_pairs})
    panel_sizes, attempts = Counter(), Counter()
    for person, provider, visits in ranked_pairs:
        attempts[person] += 1
        if expected[person][0] is None and panel_sizes[provider] < capacity:
            expected[person] = (provider, visits, attempts[person])
            panel_sizes[provider] += 1
    assert max(panel_sizes.values()) >= capacity
    assignments_df = panel_capacity_assignment(spark, folder)
    assert (
        collect_by_key(assignments_df, "person_id", "provider_id", "visits", "choice")
        == expected
    )


def test_same_day_retry_is_a_no_op_unless_run_id_changes(chart_of, warehouse):
    def transfer_and_count_remaining(settings: TransferSettings) -> int:
        run_panel_transfer(chart.updated_from(warehouse), warehouse, settings)
        history_df = warehouse.read("patient_provider")
        return history_df.filter("provider_id = 'old' AND exp_date = ''").count()

    chart = chart_of(**build_source_tables(*[patient()] * 8))
    partial_settings = replace(NAMED_PROVIDER_SETTINGS, percent=50)
    assert (
        transfer_and_count_remaining(partial_settings)
        == transfer_and_count_remaining(
            replace(partial_settings, run_time=NOW.replace(second=1))
        )
        == 4
    )
    assert (
        transfer_and_count_remaining(replace(partial_settings, run_id="second wave"))
        == 2
    )
