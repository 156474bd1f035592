"""Test each rule of the screening measure in isolation.

Each case is a patient born in 1980 with a medical visit on 1 February 2017, plus the listed rows.
"""

import re
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from careloom import Chart
from careloom.plans.facts import MOOD_DIAGNOSIS_SETS, MOOD_DRUG_SETS
from careloom.plans.measure import compliance, reports
from careloom.plans.measure.job import DETAIL_TABLE, run_screening_measure
from careloom.plans.measure.queries import DEFAULT_SETTINGS
from careloom.plans.measure.settings import MeasureSettings
from tests.building import collect_by_key, collect_sorted_rows
from tests.failing import FailingWarehouse, Stopped, reopen_warehouse
from tests.planning import capture_query_plans, create_large_extract_session

DAY = "20170301"
DEFAULT_VISIT_TIMESTAMP = datetime(2017, 3, 1, 9)

MASTER_TABLES = {
    "code_tables": [
        {"code_type": "value_set", "code": "F32", "maps_to": MOOD_DIAGNOSIS_SETS[0]},
        {"code_type": "value_set", "code": "rx1", "maps_to": MOOD_DRUG_SETS[1]},
        {"code_type": "drug", "code": "77", "maps_to": "RX1"},
    ],
    "service_item_mstr": [{"service_item_id": code} for code in ("90834", "99213")],
    "mstr_lists": [{"item_id": "therapy", "description": "bh Therapy"}],
}


def make_visit(at=datetime(2017, 2, 1), **fields):
    reporting_fields = {"rep_group": "med ", "uds_type": "FQHC", "uds_year": "2017"}
    return "patient_encounter", {"enc_timestamp": at, **reporting_fields, **fields}


def screening(score, at=DEFAULT_VISIT_TIMESTAMP, **fields):
    return "patient_encounter", {
        "enc_timestamp": at,
        "screening": {"txt_score": score},
        **fields,
    }


def questionnaire(item_1, item_2, score=None, red_flag=()):
    answers = {"opt_item_1": item_1, "opt_item_2": item_2}
    return screening(
        score, phq9=answers, red_flag=None if red_flag is None else {"curr_trmt": 0}
    )


def procedure(service_date, **fields):
    code_fields = {"service_item_id": "90834", "diagnosis_code_id_12": " f32"}
    defaults = {"amount": 0, "delete_ind": "N"}
    return "patient_procedure", {
        "service_date": service_date,
        **defaults,
        **code_fields,
        **fields,
    }


def charge(service_date, **fields):
    code_fields = {"service_item_id": "90834", "icd9cm_code_id_4": "F32"}
    return "charges", {
        "begin_date_of_service": service_date,
        "amt": 0,
        **code_fields,
        **fields,
    }


def referral(ordered_date, at=DEFAULT_VISIT_TIMESTAMP, ordered=1):
    order = {"act_class": "REFR", "act_mood": "ord", "act_text": "Clinical Psychology"}
    orders = [None, {**order, "ordered": ordered, "ordered_date": ordered_date}]
    return "patient_encounter", {"enc_timestamp": at, "chart_orders": orders}


def booking(appt_date, **fields):
    defaults = {
        "event_id": "therapy",
        "delete_ind": "N",
        "create_timestamp": DEFAULT_VISIT_TIMESTAMP,
    }
    return "appointments", {"appt_date": appt_date, **defaults, **fields}


def drug(start):
    return "patient_medication", {
        "medid": "77",
        "start_date": start,
        "create_timestamp": DEFAULT_VISIT_TIMESTAMP,
    }


def person(date_of_birth="19800101", **problem):
    return "person", {"date_of_birth": date_of_birth, "problems": [problem]}


POSITIVE = screening(" Positive")
NEGATIVE = screening("negative")
IN_TREATMENT_FIELDS = {"red_flag": {"curr_trmt": 1}}

CASES = {
    "twelve on the first day": ([person("20050101")], "not_screened"),
    "twelve a day later": ([person("20050102")], None),
    "unknown age": ([person(None)], "not_screened"),
    "negative": ([NEGATIVE], "compliant"),
    "any other word is negative": ([screening("pos")], "compliant"),
    "screened before the period": (
        [screening("negative", datetime(2016, 12, 31))],
        "not_screened",
    ),
    "screened at the run time": (
        [screening("negative", DEFAULT_SETTINGS.run_time)],
        "compliant",
    ),
    "screened after it": (
        [screening("negative", datetime(2018, 1, 15, 20, 1))],
        "not_screened",
    ),
    "positive alone": ([POSITIVE], "no_follow_up"),
    "positive, then negative": (
        [POSITIVE, screening("no", datetime(2017, 4, 1))],
        "compliant",
    ),
    "a tie goes to the later encounter": ([NEGATIVE, POSITIVE], "no_follow_up"),
    "symptom on the questionnaire": ([questionnaire(2, 4)], "no_follow_up"),
    "no symptom": ([questionnaire(4, None)], "compliant"),
    "skipped question": ([questionnaire(0, 4)], "not_screened"),
    "questionnaire without its form": (
        [questionnaire(2, 2, red_flag=None)],
        "compliant",
    ),
    "blank score hides the questionnaire": (
        [questionnaire(2, 2, score=" ")],
        "not_screened",
    ),
    "charge that day": (
        [POSITIVE, charge(DAY, link_id=1), procedure(DAY)],
        "compliant by charge",
    ),
    "deleted procedure": (
        [POSITIVE, procedure(DAY, delete_ind="Y")],
        "compliant by procedure",
    ),
    "medical service": (
        [POSITIVE, charge(DAY, service_item_id="99213")],
        "no_follow_up",
    ),
    "unlisted service": (
        [POSITIVE, charge(DAY, service_item_id="BHC9")],
        "no_follow_up",
    ),
    "other diagnosis": (
        [POSITIVE, charge(DAY, icd9cm_code_id_4="J10")],
        "no_follow_up",
    ),
    "referral": ([POSITIVE, referral(DAY), booking(DAY)], "compliant by referral"),
    "referral a day later": ([POSITIVE, referral("20170302")], "no_follow_up"),
    "referral not ordered": ([POSITIVE, referral(DAY, ordered=0)], "no_follow_up"),
    "cancelled booking": (
        [POSITIVE, booking(DAY, cancel_ind="Y")],
        "compliant by appointment",
    ),
    "booking for the past": ([POSITIVE, booking("20170228")], "no_follow_up"),
    "deleted booking": ([POSITIVE, booking(DAY, delete_ind=None)], "no_follow_up"),
    "drug that day": ([POSITIVE, drug(DAY)], "compliant by medication"),
    "drug with no start": ([POSITIVE, drug(None)], "compliant by medication"),
    "drug with a blank start": ([POSITIVE, drug("")], "excluded"),
    "drug with an unreadable start": ([POSITIVE, drug("soon")], "no_follow_up"),
    "drug before the first visit": ([drug("20170131")], "excluded"),
    "drug on the first visit": ([drug("20170201")], "not_screened"),
    "positive last year": (
        [screening("positive", datetime(2016, 12, 31)), NEGATIVE],
        "excluded",
    ),
    "treated earlier": (
        [screening("no", datetime(2017, 2, 28), **IN_TREATMENT_FIELDS), NEGATIVE],
        "excluded",
    ),
    "treated at the index screening": (
        [screening("no", **IN_TREATMENT_FIELDS)],
        "compliant",
    ),
    "diagnosed earlier": ([procedure("20160101"), NEGATIVE], "excluded"),
    "diagnosed but never screened": ([procedure("20160101")], "not_screened"),
    "diagnosed on a blank day": ([charge(""), NEGATIVE], "excluded"),
    "diagnosis on a reversal": ([charge("20160101", amt=-1), NEGATIVE], "compliant"),
    "diagnosis on a billed procedure": (
        [charge("20160101", emr_uniq_id="p"), NEGATIVE],
        "compliant",
    ),
    "problem entered earlier": (
        [
            person(
                concept_id="F32", onset_date="", create_timestamp=datetime(2016, 1, 1)
            ),
            NEGATIVE,
        ],
        "excluded",
    ),
    "problem without a code": ([person(onset_date="20160101"), NEGATIVE], "compliant"),
}


def build_source_tables(
    patients: list[list[tuple[str, dict]]],
) -> dict[str, list[dict]]:
    tables = defaultdict(list, MASTER_TABLES)
    enc_ids = count()
    for person_id, rows in enumerate(patients):
        for table, row in rows:
            ids = {"enc_id": next(enc_ids)} if table == "patient_encounter" else {}
            tables[table].append({"person_id": person_id, **ids, **row})
    return tables


@pytest.fixture(scope="module")
def verdicts(chart_of) -> dict[str, str]:
    patients = [
        [make_visit(), *rows] + ([] if "person" in dict(rows) else [person()])
        for rows, _ in CASES.values()
    ]
    outcomes = compliance.outcomes(
        chart_of(**build_source_tables(patients)), DEFAULT_SETTINGS
    )
    return {
        list(CASES)[person_id]: (
            f"{outcome} by {route}" if outcome == "compliant" and route else outcome
        )
        for person_id, (outcome, route) in collect_by_key(
            outcomes, "person_id", "outcome", "route"
        ).items()
    }


@pytest.mark.parametrize("case", CASES)
def test_outcome(verdicts, case):
    assert verdicts.get(case) == CASES[case][1]


def test_year_and_type_have_defaults():
    settings = MeasureSettings(date(2016, 7, 1), datetime(2018, 1, 1))
    assert (settings.uds_year, settings.uds_type) == ("2016", "fqhc")
    overridden = replace(settings, report_year=2017, report_type=" Homeless")
    assert (overridden.uds_year, overridden.uds_type) == ("2017", "homeless")


def test_monthly_rates_include_only_encounters_through_month_end(chart_of):
    patient = [
        make_visit(),
        POSITIVE,
        referral(DAY, at=datetime(2017, 5, 31, 23, 59)),
        referral(DAY, at=None),
        screening("negative", datetime(2017, 12, 1)),
        drug("20170601"),
    ]
    monthly_rates = reports.monthly_rates(
        chart_of(**build_source_tables([patient])), DEFAULT_SETTINGS
    )
    counts = collect_sorted_rows(
        monthly_rates,
        "month_end",
        "not_screened",
        "no_follow_up",
        "compliant",
        "excluded",
    )
    outcome_indices = [row[1:].index(1) if any(row[1:]) else None for row in counts]
    assert outcome_indices == [None, 0, 1, 1, *[2] * 7, 3]
    assert collect_by_key(monthly_rates, "month_end", "percent")[
        date(2017, 5, 31)
    ] == Decimal("100.00")


def test_run_overwrites_only_rows_for_its_date_and_report_type(chart_of, warehouse):
    def read_detail_rows():
        return collect_sorted_rows(
            reopen_warehouse(warehouse).read(DETAIL_TABLE),
            "create_timestamp",
            "uds_type",
            "compliant",
        )

    late_screening = screening("negative", datetime(2018, 1, 15, 12))
    chart = chart_of(
        **build_source_tables(
            [[make_visit(), late_screening], [make_visit(uds_type="migrant")]]
        )
    )
    migrant_settings = replace(DEFAULT_SETTINGS, report_type="Migrant")
    last_week = date(2018, 1, 8)
    today = date(2018, 1, 15)
    for run_time in (datetime(2018, 1, 8), datetime(2018, 1, 15, 8)):
        run_screening_measure(
            chart, warehouse, replace(DEFAULT_SETTINGS, run_time=run_time)
        )
    run_screening_measure(chart, warehouse, migrant_settings)
    with pytest.raises(Stopped):
        run_screening_measure(
            chart, FailingWarehouse(warehouse, DETAIL_TABLE), DEFAULT_SETTINGS
        )
    assert read_detail_rows() == [
        (last_week, "fqhc", 0),
        (today, "fqhc", 0),
        (today, "migrant", 0),
    ]

    run_screening_measure(chart, warehouse, DEFAULT_SETTINGS)
    run_screening_measure(chart_of(), warehouse, migrant_settings)
    assert read_detail_rows() == [(last_week, "fqhc", 0), (today, "fqhc", 1)]


def test_shared_evidence_preserves_outcomes_with_duplicates_and_null_keys(chart_of):
    visits = [make_visit(), make_visit(uds_type="migrant")]
    tables = build_source_tables([[*visits, *rows] for rows, _ in CASES.values()])
    for name in tables.keys() - MASTER_TABLES.keys():
        tables[name] += [
            *tables[name],
            *(row | {"person_id": None} for row in tables[name]),
        ]
    chart = chart_of(**tables)
    shared_evidence = compliance.materialize_shared_evidence(chart, DEFAULT_SETTINGS)
    for settings in (
        DEFAULT_SETTINGS,
        replace(
            DEFAULT_SETTINGS, report_type="migrant", run_time=DEFAULT_VISIT_TIMESTAMP
        ),
    ):
        expected, actual = (
            compliance.outcomes(chart, settings, evidence)
            for evidence in (None, shared_evidence)
        )
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected) != []


def test_run_with_shared_evidence_scans_only_encounter_source(
    spark, messy_folder, warehouse
):
    chart = Chart.from_folder(create_large_extract_session(spark), messy_folder)
    shared_evidence = compliance.materialize_shared_evidence(chart, DEFAULT_SETTINGS)
    plan = capture_query_plans(
        lambda: run_screening_measure(
            chart, warehouse, DEFAULT_SETTINGS, shared_evidence
        )
    )
    assert re.findall(r"FileScan .*/(\w+)\.parquet", plan) == ["patient_encounter"]


def test_shared_evidence_may_be_empty_but_must_match_chart_and_period(chart_of):
    chart = chart_of(**build_source_tables([[make_visit(), POSITIVE]]))
    shared_evidence = compliance.materialize_shared_evidence(chart, DEFAULT_SETTINGS)
    assert collect_sorted_rows(
        compliance.outcomes(chart, DEFAULT_SETTINGS, shared_evidence), "outcome"
    ) == [("no_follow_up",)]
    earlier_settings = replace(DEFAULT_SETTINGS, screen_floor=date(2016, 1, 1))
    for input_chart, settings in (
        (chart_of(), DEFAULT_SETTINGS),
        (chart, earlier_settings),
    ):
        with pytest.raises(ValueError, match="another chart or first screening day"):
            compliance.outcomes(input_chart, settings, shared_evidence)
