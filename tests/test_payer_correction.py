"""Tests for visit payer correction: correction rules, atomicity and idempotency."""

from datetime import datetime

import pytest

from careloom.plans.coverage.correction import (
    REBILLING_QUEUE,
    correct_payers,
    wrong_payers,
)
from careloom.plans.extract import NOW
from tests.building import collect_by_key, collect_sorted_rows
from tests.failing import FailingWarehouse, Stopped, reopen_warehouse

PAYERS = [
    *({"item_id": name, "financial_class": "Commercial"} for name in "abc"),
    {"item_id": "self", "financial_class": " self pay"},
    {"item_id": "classless", "financial_class": " "},
]


def policy(
    payer: str, start: str | None = None, end: str | None = None, active="Y"
) -> dict:
    coverage_dates = {"policy_eff_date": start, "policy_exp_date": end}
    return {"payer_id": payer, "active_ind": active} | coverage_dates


# Each case: (payer on a 1 June 2017 visit, patient policies, expected (new payer, finding) or None).
CASES = {
    "held, though not the newest": ("a", [policy("a"), policy("b", "20170101")], None),
    "uninsured and paying": ("self", [policy("self"), policy("classless"), None], None),
    "no payer and no policy": (None, None, None),
    "lapsed": ("a", [policy("a", end="20170531")], (None, "not_covered")),
    "inactive": ("a", [policy("a", active=None)], (None, "not_covered")),
    "one day": ("a", [policy("b", "20170601", "20170601")], ("b", "wrong_insurer")),
    "junk is open": ("self", [policy("b", "soon", "")], ("b", "coverage_found")),
    "open is earliest": (
        None,
        [policy("a"), policy("b", "19000101")],
        ("b", "coverage_found"),
    ),
    "lowest of a tie": (
        "x",
        [policy("c"), policy("b"), policy("b")],
        ("b", "coverage_found"),
    ),
    "older one resumes": (
        "b",
        [policy("a", "20150101"), policy("b", "20160101", "20161231")],
        ("a", "wrong_insurer"),
    ),
}


def make_visit(
    enc_id: int, person_id: int, payer: str | None, timestamp=datetime(2017, 6, 1, 23)
) -> dict:
    ids = {"enc_id": enc_id, "person_id": person_id}
    return ids | {
        "cob1_payer_id": payer,
        "enc_timestamp": timestamp,
        "uds_type": " as keyed ",
    }


@pytest.fixture
def chart(chart_of):
    amounts = enumerate([9, -2, None])
    charges = [{"charge_id": n, "source_id": 1, "amt": amount} for n, amount in amounts]
    return chart_of(
        mstr_lists=PAYERS,
        person=[{"person_id": 1, "policies": [policy("b")]}, {"person_id": 2}],
        patient_encounter=[
            make_visit(1, 1, "a"),
            make_visit(2, 2, "a"),
            make_visit(3, 1, "b"),
        ],
        charges=charges * 2,
    )


def test_wrong_payers_applies_each_correction_rule(chart_of):
    cases = dict(enumerate(CASES.values()))
    after_cutoff = NOW.replace(second=1)
    excluded_visits = [
        make_visit(90, 99, "a"),
        make_visit(91, 3, "a", after_cutoff),
        make_visit(92, 3, "a", None),
    ]
    chart = chart_of(
        mstr_lists=PAYERS,
        person=[
            {"person_id": n, "policies": policies}
            for n, (_, policies, _) in cases.items()
        ],
        patient_encounter=[
            make_visit(n, n, payer) for n, (payer, _, _) in cases.items()
        ]
        + excluded_visits,
    )
    actual = collect_by_key(
        wrong_payers(chart, NOW), "enc_id", "new_payer_id", "finding"
    )
    assert actual == {
        enc_id: expected for enc_id, (_, _, expected) in cases.items() if expected
    }


def test_correction_updates_only_payers_and_is_atomic_and_idempotent(chart, warehouse):
    def snapshot_tables() -> list[list[tuple]]:
        return [
            collect_sorted_rows(warehouse.read(table))
            for table in ("patient_encounter", REBILLING_QUEUE)
        ]

    with pytest.raises(Stopped):
        correct_payers(chart, FailingWarehouse(warehouse, REBILLING_QUEUE), NOW)
    assert not reopen_warehouse(warehouse).holds("patient_encounter")

    queue_df = correct_payers(chart, warehouse, NOW)
    assert collect_by_key(queue_df, "enc_id", "charges", "net_amount") == {
        1: (3, 7),
        2: (0, 0),
    }
    original_df = chart["patient_encounter"]
    corrected_df = warehouse.read("patient_encounter")
    assert collect_by_key(corrected_df, "enc_id", "cob1_payer_id") == {
        1: "b",
        2: None,
        3: "b",
    }
    assert collect_sorted_rows(
        corrected_df.drop("cob1_payer_id")
    ) == collect_sorted_rows(original_df.drop("cob1_payer_id"))

    before = snapshot_tables()
    for input_chart in (chart, chart.updated_from(warehouse)):
        correct_payers(input_chart, warehouse, NOW)
        assert snapshot_tables() == before


def test_visit_is_requeued_when_insurance_changes(chart, chart_of, warehouse):
    correct_payers(chart, warehouse, NOW)
    person_df = chart_of(person=[{"person_id": 1, "policies": [policy("c")]}])["person"]
    queue_df = correct_payers(
        chart.updated_from(warehouse).with_tables(person=person_df), warehouse, NOW
    )
    assert collect_sorted_rows(
        queue_df.filter("enc_id = 1"), "correction_nbr", "old_payer_id", "new_payer_id"
    ) == [
        (1, "a", "b"),
        (2, "b", "c"),
    ]
