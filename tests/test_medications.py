"""Tests for days supply and the medication adherence metrics derived from it."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from careloom.plans.facts import MOOD_DRUG_SETS
from careloom.plans.medications import adherence
from careloom.plans.medications.supply import with_days_supply
from tests.building import collect_by_key

# Dosage ID -> (doses per interval, interval, interval unit, units per dose).
DOSAGES = {
    "twice a day": (2, 1, "day", 1),
    "every 8 hours": (1, 8, " Hour", 1),
    "every 2 days": (1, 2, "day", 1),
    "every 2 weeks": (1, 2, "WEEKS", 1),
    "without a unit": (1, 3, None, 1),
    "tiny dose": (1, 1, "day", Decimal("0.0001")),
    "never": (0, 1, "day", 1),
    "weekly, no interval": (1, None, "week", 1),
    "7": (1, 1, "day", 1),
}
MASTER_TABLES = {
    "dosage_orders": [
        {"dosage_id": name, "frequency_low": frequency, "interval_low": interval}
        | {"interval_unit_low": unit, "dosage_form_amount_low": amount}
        for name, (frequency, interval, unit, amount) in DOSAGES.items()
    ],
    "code_tables": [
        {"code_type": "drug", "code": "M", "maps_to": "RX"},
        *(
            {"code_type": "value_set", "code": "RX", "maps_to": oid}
            for oid in MOOD_DRUG_SETS
        ),
    ],
}

# (custom dosage, standard dosage, quantity, refills) -> expected days supply or error status.
CASES = {
    ("twice a day", 7, "60", "0"): 30,
    ("twice a day", 0, "60", "1"): 30,
    ("twice a day", 0, "60", " 2"): 60,
    ("twice a day", 0, "60", "2."): 30,
    ("twice a day", 0, "60", "PRN"): 30,
    ("twice a day", 0, "5", "2"): 6,
    ("twice a day", 0, "-5", None): -3,
    ("twice a day", 0, "4.9999999999", None): 2,
    ("every 8 hours", 0, "30", None): 10,
    ("every 2 days", 0, "30", None): 15,
    ("every 2 weeks", 0, "4", None): 28,
    ("without a unit", 0, "30", None): 10,
    ("tiny dose", 0, "9999999999", "9999"): 999_899_999_900_010_000,
    ("tiny dose", 0, "9999999999", "9999999"): None,
    ("00000000-0000-0000-0000-000000000000", 7, "45.", None): 45,
    (None, 7, "0.0", None): 0,
    (None, 7, " 0", None): 0,
    (None, 7, "0 ", None): "RX quantity is zero",
    (None, 7, "1e2", None): "Invalid Value",
    (None, 8, "30", None): "Invalid Value",
    ("missing", 7, "30", None): "Invalid Value",
    ("never", 0, "0", None): "Invalid Value",
    ("weekly, no interval", 0, "30", None): "Invalid Value",
    (None, 0, "ten", None): "Sig Missing",
    (None, None, "30", None): "Sig Missing",
}


@pytest.fixture(scope="module")
def supplies(chart_of) -> dict:
    fields = ("custom_dosage_order_id", "poeostrid", "rx_quanity", "rx_refills")
    rows = [{"uniq_id": n, **dict(zip(fields, case))} for n, case in enumerate(CASES)]
    chart = chart_of(patient_medication=rows, **MASTER_TABLES)
    supply_df = with_days_supply(chart["patient_medication"], chart)
    return collect_by_key(supply_df, "uniq_id", "status", "days_supply")


@pytest.mark.parametrize("case", CASES, ids=str)
def test_days_supply(supplies, case):
    expected = CASES[case]
    expected_row = (expected, None) if isinstance(expected, str) else ("ok", expected)
    assert supplies[list(CASES).index(case)] == expected_row


def build_daily_dose_chart(chart_of, *patients: list[tuple[str | None, int]]):
    base_fill = {
        "medid": "m",
        "poeostrid": 7,
        "create_timestamp": datetime(2017, 12, 22, 9),
    }
    rows = [
        base_fill
        | {"person_id": person_id, "start_date": start, "rx_quanity": str(days)}
        for person_id, fills in enumerate(patients)
        for start, days in fills
    ]
    return chart_of(patient_medication=rows, **MASTER_TABLES)


def test_covered_days_count_overlaps_once(chart_of):
    chart = build_daily_dose_chart(
        chart_of,
        [("20161222", 20), ("20170105", 10), ("20171201", 10)],
        [("", 9_999_999_999)],
        [("20161222", 10), ("20180101", 10), ("junk", 10), ("20170601", -3)],
    )
    columns = ("first_date", "period_days", "covered_days", "longest_gap", "percent")
    assert collect_by_key(
        adherence.compute_days_covered(chart, 2017), "person_id", *columns
    ) == {
        0: (date(2017, 1, 1), 365, 24, 320, Decimal("6.58")),
        1: (date(2017, 12, 22), 10, 10, 0, Decimal("100.00")),
    }


def test_early_renewals_carry_over_and_late_renewals_lapse(chart_of):
    chart = build_daily_dose_chart(
        chart_of,
        [("20180101", 10), ("20180103", 5)],
        [("20180101", 4), ("20180105", 10), ("20180116", 30)],
        [("20170101", 10), ("20180110", 2), ("20180110", 1)],
        [("20170101", 9_999_999_999), (None, 9_999_999_999)],
    )
    columns = ("prescriptions", "run_out_date", "lapses", "lapsed")
    assert collect_by_key(
        adherence.compute_mood_drug_run_out(chart, date(2018, 1, 15)),
        "person_id",
        *columns,
    ) == {
        0: (2, date(2018, 1, 16), 0, False),
        1: (2, date(2018, 1, 15), 0, True),
        2: (3, date(2018, 1, 13), 1, True),
        3: (2, date(9999, 12, 31), 0, False),
    }


def test_median_days_supply_uses_lower_median_and_ignores_invalid_rows(chart_of):
    chart = build_daily_dose_chart(
        chart_of, [(None, days) for days in (0, 0, 0, 10, 20, 30, 30)]
    )
    columns = ("ok", "zero_quantity", "median_days")
    assert collect_by_key(
        adherence.summarise_quality_by_drug(chart), "medid", *columns
    ) == {"M": (4, 3, 20)}
