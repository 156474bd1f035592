"""Tests for the safety-net report. Each case varies one aspect of an eligible baseline patient."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from careloom.plans.eligibility.assessment import assess_eligibility
from careloom.plans.eligibility.income import with_means_test
from careloom.plans.eligibility.queries import DEFAULT_SETTINGS
from careloom.plans.eligibility.reports import outreach_report
from careloom.plans.eligibility.settings import IncomeSchedule
from tests.building import collect_by_key, collect_sorted_rows

MASTER_TABLES = {
    "code_tables": [
        {"code_type": "value_set", "code": "F41", "maps_to": "SAFETY_NET"},
        {"code_type": "value_set", "code": "F40", "maps_to": "SAFETY_NET"},
        {
            "code_type": "diagnosis",
            "code": "F41",
            "description": "Anxiety",
            "delete_ind": "Y",
        },
    ],
    "service_item_mstr": [{"service_item_id": "90834", "department": "bh"}],
    "mstr_lists": [
        {"item_id": "east", "description": "Clinic East", "location_subgroup": "URBAN"},
        {"item_id": "dock", "description": "Dock", "location_subgroup": "RURAL"},
        {"item_id": "school", "description": "School", "location_subgroup": "SCHOOL"},
        {"item_id": "van", "description": "Van"},
        {"item_id": "intake", "description": "Intake"},
        {"item_id": "team a", "description": "Team A"},
        {"item_id": "team b", "description": "Team B"},
        {"item_id": "medicaid", "financial_class": "Medicaid"},
        {"item_id": "part b", "financial_class": "Medicare Part B"},
    ],
}


def income(amount, size=1, interval="Y", **overrides):
    income_fields = {
        "family_income": Decimal(amount),
        "family_income_interval": interval,
    }
    effective_dates = {"eff_date": "20170101", "exp_date": "20180115"}
    return {
        "family_info": [
            {**income_fields, "family_size_nbr": size, **effective_dates, **overrides}
        ]
    }


def policy(expiration_date, payer_id="medicaid", active_ind="Y"):
    return {
        "policies": [
            {
                "payer_id": payer_id,
                "policy_exp_date": expiration_date,
                "active_ind": active_ind,
            }
        ]
    }


def booked(*overrides):
    return {"appointments": overrides}


def diagnosed(**overrides):
    return {"procedure": overrides}


CASES = {
    "no income record": ({}, "eligible"),
    "monthly income at the limit": (income("990.00", interval="m"), "eligible"),
    "monthly income a cent above": (income("990.01", interval="M"), "over_income"),
    "weekly income is not scaled": (income("11880", interval="W"), "eligible"),
    "nine at the limit": (income("45050.00", size=9), "eligible"),
    "nine a cent above": (income("45050.01", size=9), "over_income"),
    "size zero at the limit": (income("7610.00", size=0), "eligible"),
    "size zero a cent above": (income("7610.01", size=0), "over_income"),
    "unknown size counts as eight": (income("40890.01", size=None), "over_income"),
    "income without an interval": (income("99999", interval=None), "eligible"),
    "declaration with a blank end": (income("99999", exp_date=""), "eligible"),
    "refusal": (income("0", refused_to_report_ind="Y"), "refused"),
    "policy ends that day": (policy("20180120"), "insured"),
    "policy ended the day before": (policy("20180119"), "eligible"),
    "policy without an end": (policy(""), "insured"),
    "inactive policy": (policy("", active_ind="N"), "eligible"),
    "unlisted payer class": (policy("", payer_id="part b"), "eligible"),
    "diagnosed eight months ago": (diagnosed(service_date="20170515"), "eligible"),
    "diagnosed a day before that": (diagnosed(service_date="20170514"), "no_diagnosis"),
    "diagnosed in another department": (
        diagnosed(service_item_id="99213"),
        "no_diagnosis",
    ),
    "winning code is not listed": (
        diagnosed(diagnosis_code_id_9="F40"),
        "no_diagnosis",
    ),
    "nineteen today": ({"date_of_birth": "19990115"}, "eligible"),
    "nineteen tomorrow": ({"date_of_birth": "19990116"}, "age"),
    "blank birth date": ({"date_of_birth": ""}, "eligible"),
    "no birth date": ({"date_of_birth": None}, "age"),
    "today, not kept yet": (booked({"appt_date": "20180115"}), "eligible"),
    "kept, then missed": (
        booked(
            {"appt_date": "20180105", "appt_kept_ind": "Y"}, {"appt_date": "20180110"}
        ),
        "not_kept",
    ),
    "cancelled": (booked({"cancel_ind": "Y"}), None),
    "after the range": (booked({"appt_date": "20180131"}), None),
    "kept off reports": ({"report_exclude_ind": "Y"}, None),
    "at a school": (booked({"location_id": "school"}), "other"),
    "location without a subgroup": (booked({"location_id": "van"}), "other"),
    "no resource": (booked({"resource_ids": []}), "other"),
    "no chart": ({"med_rec_nbr": None}, "other"),
}

PERSON = {
    "med_rec_nbr": "0042",
    "first_name": "Ana",
    "last_name": "Li",
    "date_of_birth": "19800101",
}
PROCEDURE = {
    "service_date": "20171201",
    "service_item_id": "90834",
    "diagnosis_code_id_1": "F41",
    "delete_ind": "N",
}
APPOINTMENT = {
    "appt_date": "20180120",
    "begintime": "0930",
    "event_id": "intake",
    "location_id": "east",
    "resource_ids": ["team a"],
    **dict.fromkeys(["delete_ind", "cancel_ind", "resched_ind"], "N"),
}


def build_source_tables(patients: list[dict]) -> dict[str, list[dict]]:
    tables = {
        "person": [],
        "patient_procedure": [],
        "appointments": [],
        **MASTER_TABLES,
    }
    for person_id, overrides in enumerate(map(dict, patients)):
        person_key = {"person_id": person_id}
        tables["patient_procedure"].append(
            person_key | PROCEDURE | overrides.pop("procedure", {})
        )
        for appt_overrides in overrides.pop("appointments", [{}]):
            appt_key = {"appt_id": len(tables["appointments"])}
            tables["appointments"].append(
                person_key | appt_key | APPOINTMENT | appt_overrides
            )
        tables["person"].append(person_key | PERSON | overrides)
    return tables


@pytest.fixture(scope="module")
def outcomes(chart_of) -> dict[int, str]:
    chart = chart_of(
        **build_source_tables([overrides for overrides, _ in CASES.values()])
    )
    return collect_by_key(
        assess_eligibility(chart, DEFAULT_SETTINGS), "person_id", "outcome"
    )


@pytest.mark.parametrize("case", CASES)
def test_eligibility_outcome(outcomes, case):
    assert outcomes.get(list(CASES).index(case)) == CASES[case][1]


def test_outreach_report_is_formatted_and_sorted_by_position(chart_of):
    patients = [
        booked(
            {
                "location_id": "dock",
                "resource_ids": ["team b", "team a", "gone", "team b"],
            }
        ),
        booked({"appt_date": "20180105", "appt_kept_ind": "Y"}),
        {"med_rec_nbr": "T-1", "first_name": None},
        income("1000"),
        income("900", interval="M"),
    ]
    rows = outreach_report(
        chart_of(**build_source_tables(patients)), DEFAULT_SETTINGS
    ).collect()
    assert [
        (row.position, row.appt_id, row.appt_resource, row.status) for row in rows
    ] == [
        (1, 4, "Team A", "Pending"),
        (2, 3, "Team A", "Pending"),
        (3, 2, "Team A", "Pending"),
        (4, 1, "Team A", "Kept"),
        (5, 0, "Team A", "Pending"),
        (6, 0, "Team B", "Pending"),
    ]
    first, third = rows[0], rows[2]
    assert (first.mrn, first.patient, first.appt_time) == (
        42,
        "Li, Ana",
        "Jan 20 2018  9:30AM",
    )
    assert (first.location, first.annual_income, first.dx_description) == (
        "East",
        10800,
        "Anxiety",
    )
    assert (third.mrn, third.patient, third.annual_income) == (None, None, None)


def test_report_can_be_limited_to_one_location(chart_of):
    chart = chart_of(**build_source_tables([{}, booked({"location_id": "dock"})]))
    assessed_df = assess_eligibility(
        chart, replace(DEFAULT_SETTINGS, location_id="dock")
    )
    assert collect_by_key(assessed_df, "person_id", "outcome") == {
        0: "other",
        1: "eligible",
    }


def test_custom_income_schedule_overrides_limits(chart_of):
    persons_df = chart_of(
        **build_source_tables([income("150", size) for size in (1, 2, 4, None)])
    )["person"]
    means_tested_df = with_means_test(
        persons_df, DEFAULT_SETTINGS.run_day, IncomeSchedule((100, 150), 25)
    )
    limits = [
        row[1:]
        for row in collect_sorted_rows(
            means_tested_df, "person_id", "income_limit", "passes"
        )
    ]
    assert limits == [(100, False), (150, True), (200, True), (150, True)]


def test_settings_reject_reversed_date_range():
    with pytest.raises(ValueError, match="ends before it starts"):
        replace(DEFAULT_SETTINGS, last_day=date(2017, 1, 1))
