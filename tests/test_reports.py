"""Boundary tests for the standard reports, using small inputs and hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from careloom.plans.standard import discover_standard_runs
from tests import test_eligibility, test_panels
from tests.building import collect_by_key, collect_sorted_rows, write_tables
from tests.lab_fixtures import NOWHERE, make_lab_tables, make_price_row

STANDARD_RUNS = discover_standard_runs()

ACTIVE_APPOINTMENT_FLAGS = {"delete_ind": "N", "cancel_ind": "N", "resched_ind": "N"}
PAYERS = [
    {"item_id": "state", "financial_class": " medicaid"},
    {"item_id": "cash", "financial_class": "Self Pay"},
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a standard report over the given tables, with all others empty."""
    return lambda name, **tables: STANDARD_RUNS[name](
        spark, write_tables(tmp_path, tables, files=1)
    )


def assign_sequential_ids(key: str, rows: list[dict], **shared) -> list[dict]:
    key_type = str if key in ("uniq_id", "pat_provider_id") else int
    return [{key: key_type(index)} | shared | row for index, row in enumerate(rows)]


def visits(*rows: dict, **shared) -> list[dict]:
    return assign_sequential_ids(
        "enc_id", rows, **{"person_id": 1, "rep_group": "MED"} | shared
    )


def charges(*rows: dict, **shared) -> list[dict]:
    defaults = {"person_id": 1, "begin_date_of_service": "20170301"}
    return assign_sequential_ids("charge_id", rows, **defaults | shared)


def procedures(*rows: dict, **shared) -> list[dict]:
    return assign_sequential_ids(
        "uniq_id", rows, **{"person_id": 1, "delete_ind": "N"} | shared
    )


def assignments(*rows: tuple) -> list[dict]:
    columns = ("person_id", "provider_id", "eff_date", "exp_date")
    return assign_sequential_ids(
        "pat_provider_id", [dict(zip(columns, row)) for row in rows], ud_pat_prov_nbr=6
    )


def therapy(*service_dates: str) -> list[dict]:
    return procedures(
        *({"service_date": day} for day in service_dates), service_item_id="90834"
    )


def policy(
    start: str, end: str, payer_id: str = "state", active_ind: str = "Y"
) -> dict:
    date_fields = {"policy_eff_date": start, "policy_exp_date": end}
    return date_fields | {"payer_id": payer_id, "active_ind": active_ind}


def at(text: str, **fields) -> dict:
    return {"enc_timestamp": datetime.fromisoformat(text)} | fields


def screened(text: str, score: str, **fields) -> dict:
    return at(text, screening={"txt_score": score}, **fields)


def test_measure_rates_by_provider(run):
    encounters = visits(
        screened("2017-03-01", "negative", person_id=0),
        screened("2017-03-01", "positive", person_id=1),
        at("2017-03-01", person_id=2),
        screened("2016-12-31", "positive", person_id=3),
        screened("2017-01-01", "negative", person_id=9),
        uds_year="2017",
        uds_type="fqhc",
    )
    rates_df = run(
        "measure_rates_by_provider",
        patient_encounter=encounters,
        person=assign_sequential_ids("person_id", [{}] * 4, primarycare_prov_id="p"),
        mstr_lists=[{"item_id": "p", "description": "Dr P"}],
    )
    assert collect_sorted_rows(rates_df) == [
        ("(all)", None, 4, 2, 1, 1, 50, "50.00%"),
        ("(none)", None, 1, 1, 0, 0, 100, "100.00%"),
        ("p", "Dr P", 3, 1, 1, 1, Decimal("33.33"), "33.33%"),
    ]


def test_time_to_care_includes_day_90_and_excludes_day_91(run):
    screening_dates = ["2017-01-01", "2017-01-02", "2017-06-01"]
    therapy_sessions = therapy(
        "20161231", "20170101", "20170101", "20170401", "20170402", "20180116"
    )
    time_to_care_df = run(
        "positive_screening_time_to_care",
        patient_encounter=visits(
            *(screened(day, "positive") for day in screening_dates)
        ),
        patient_procedure=therapy_sessions,
    )
    actual = collect_by_key(time_to_care_df, "enc_id", "days_to_care", "care_days_90")
    assert actual == {0: (0, 2), 1: (89, 2), 2: (None, 0)}


def test_screening_gaps(run):
    appointment_dates = [
        "20180115",
        "20180130",
        "20180131",
        "20180114",
        "20180120",
        "20180120",
        "20180120",
    ]
    appointments = [
        {"person_id": n, "appt_date": day} for n, day in enumerate(appointment_dates)
    ]
    appointments.append({"person_id": 0, "appt_date": "20180115", "begintime": "1700"})
    persons = [
        {"date_of_birth": "20060115"},
        {},
        {},
        {},
        {},
        {"date_of_birth": "20060116"},
    ]
    gaps_df = run(
        "screening_gap_worklist",
        appointments=assign_sequential_ids(
            "appt_id", appointments, **ACTIVE_APPOINTMENT_FLAGS
        ),
        person=assign_sequential_ids(
            "person_id", [*persons, {"report_exclude_ind": "Y"}]
        ),
        patient_encounter=visits(
            screened("2017-01-14 23:59", "negative"),
            screened("2017-01-15", "negative", person_id=4),
        ),
    )
    actual = collect_by_key(gaps_df, "person_id", "appt_id", "last_screen_date")
    assert actual == {0: (7, None), 1: (1, date(2017, 1, 14))}


def test_eligibility_funnel_reports_first_failed_rule(run):
    """Patient n fails rule n and all subsequent rules."""
    rules = [
        "no_diagnosis",
        "insured",
        "refused",
        "over_income",
        "age",
        "not_kept",
        "other",
    ]
    persons, appointments = [], []
    for person_id in range(len(rules) + 1):
        failed_rules = rules[person_id:]
        refused_flag = "Y" if "refused" in failed_rules else "N"
        income = "11880.01" if "over_income" in failed_rules else "11880"
        persons.append(
            test_eligibility.income(income, refused_to_report_ind=refused_flag)
            | test_eligibility.policy(
                "20180114" if "insured" in failed_rules else "20180113"
            )
            | {"date_of_birth": "19990116" if "age" in failed_rules else "19990115"}
            | {"med_rec_nbr": None if "other" in failed_rules else "7"}
        )
        appointments.append(
            {
                "person_id": person_id,
                "appt_kept_ind": None if "not_kept" in failed_rules else "Y",
            }
        )
    slot = {"appt_date": "20180114", "event_id": "intake", "resource_ids": ["team a"]}
    procedure_fields = {"service_date": "20171201", "service_item_id": "90834"}
    procedure_fields |= {"diagnosis_code_id_2": "F41"}
    funnel_df = run(
        "eligibility_funnel",
        person=assign_sequential_ids("person_id", persons),
        appointments=assign_sequential_ids(
            "appt_id",
            [*appointments, {"person_id": 8}],
            location_id="east",
            **slot,
            **ACTIVE_APPOINTMENT_FLAGS,
        ),
        patient_procedure=procedures(
            *({"person_id": n} for n in range(1, 9)), **procedure_fields
        ),
        **test_eligibility.MASTER_TABLES,
    )
    outcomes = sorted([*rules, "eligible", "no_person"])
    assert collect_sorted_rows(funnel_df) == [
        ("east", outcome, 1, Decimal("11.11")) for outcome in outcomes
    ]


def test_income_bands_and_age_groups(run):
    incomes = ["11880", "11880.01", "17820", "17820.01", "23760", "23760.01"]
    birth_dates = ["19990116", "19990115", "19530116", "19530115", "19530115", ""]
    persons = [
        test_eligibility.income(income) | {"date_of_birth": dob}
        for income, dob in zip(incomes, birth_dates)
    ]
    encounters = [
        at("2017-12-31 23:59", person_id=n) for n in (0, 0, 1, 2, 3, 4, 5, 6, 7, 99)
    ]
    bands_df = run(
        "patients_by_income_band",
        person=assign_sequential_ids("person_id", [*persons, {}, {}, {}]),
        patient_encounter=visits(*encounters, at("2018-01-01", person_id=8)),
    )
    rows = collect_sorted_rows(bands_df)
    assert [row for row in rows if "(all)" not in row] == [
        ("over_200", "unknown", 1, 12.5),
        ("to_100", "child", 1, 12.5),
        ("to_150", "adult", 2, 25),
        ("to_200", "senior", 2, 25),
        ("unknown", "unknown", 2, 25),
    ]
    assert {("(all)", "(all)", 8, 100), ("(all)", "unknown", 3, 37.5)} < set(rows)


def test_coverage_spans_merge_adjacent_policies_and_split_on_one_day_gap(run):
    policies = [
        policy("", "20160131"),
        policy("20160201", "20160228"),
        policy("20160301", "junk"),
    ]
    policies += [policy("", "", "cash"), policy("", "", active_ind="N")]
    policies += [policy("20160229", "20160228")]
    persons = [{"person_id": 1, "policies": policies}]
    spans_df = run("coverage_spans", person=persons, mstr_lists=PAYERS)
    assert collect_sorted_rows(spans_df) == [
        (1, date(1900, 1, 1), date(2016, 2, 28), 2, None),
        (1, date(2016, 3, 1), date.max, 1, 1),
    ]


def test_members_are_counted_on_the_first_of_the_month(run):
    persons = [
        {"policies": [policy("", "20150201"), policy("20150101", "20150105")]},
        {"policies": [policy("20150201", "20150331")]},
        {"policies": [policy("20150102", "20150131")]},
    ]
    months_df = run(
        "coverage_member_months",
        person=assign_sequential_ids("person_id", persons),
        mstr_lists=PAYERS,
    )
    assert collect_sorted_rows(months_df) == [
        (date(2015, 1, 1), "MEDICAID", 1, 0, 0),
        (date(2015, 2, 1), "MEDICAID", 2, 1, 0),
        (date(2015, 3, 1), "MEDICAID", 1, 0, 1),
        (date(2015, 4, 1), "MEDICAID", 0, 0, 1),
    ]


def test_uninsured_charges(run):
    policies = [policy("20170302", "20170303")] * 2 + [policy("", "", "cash")]
    daily_charges = [
        {"begin_date_of_service": f"2017030{n}", "amt": 10**n} for n in (1, 2, 3, 4)
    ]
    totals_df = run(
        "uninsured_charge_totals",
        charges=charges(*daily_charges, {"person_id": 2, "source_id": 9}, source_id=0)
        * 2,
        person=[{"person_id": 1, "policies": policies}],
        patient_encounter=visits({"location_id": "east"}),
        mstr_lists=PAYERS,
    )
    assert collect_sorted_rows(totals_df) == [
        (date(2017, 3, 1), "(none)", 1, 0, 1, 0, 1),
        (date(2017, 3, 1), "east", 4, 11110, 2, 10010, 1),
    ]


def test_lab_backlog_bands_and_causes(run):
    def make_lab_test(day: str, **overrides) -> dict:
        return (
            at(day, collection_time=datetime.fromisoformat(f"{day} 23:59")) | overrides
        )

    encounter_dates = [
        "2018-01-15",
        "2018-01-13",
        "2018-01-08",
        "2018-01-07",
        "2017-12-16",
        "2017-12-15",
    ]
    late = {"collection_time": datetime(2018, 1, 15)}
    causes = [
        late,
        late | {"enc_id": NOWHERE},
        {"enc_id": NOWHERE, "test_code_id": "ng999125"},
    ]
    causes.append({"test_code_id": None, "collection_time": None})
    lab_tests = [
        *map(make_lab_test, encounter_dates),
        *(make_lab_test("2018-01-14", **cause) for cause in causes),
    ]
    backlog_df = run("lab_backlog_aging", **make_lab_tables(lab_tests))
    one_day_causes = ["collected_late", "denied_code", "no_chart", "not_collected"]
    assert collect_sorted_rows(
        backlog_df, "age_band", "cause", "tests", "oldest_date"
    ) == [
        *(("1", cause, 1, date(2018, 1, 14)) for cause in one_day_causes),
        ("2-7", "waiting", 2, date(2018, 1, 8)),
        ("31+", "waiting", 1, date(2017, 12, 15)),
        ("8-30", "waiting", 2, date(2017, 12, 16)),
    ]


def test_crosswalk_gaps(run):
    lab_tests = [
        {"test_code_id": code}
        for code in ("TRIO", "NG999125", "EMPTY", "gappy ", "GAPPY")
    ]
    gaps_df = run(
        "lab_crosswalk_gaps", **make_lab_tables([*lab_tests, {"lab_id": " "}])
    )
    assert collect_sorted_rows(gaps_df) == [
        ("EMPTY", "L", "1104", "EMPTY", "empty_bundle", None, 1, 1),
        ("GAPPY", "L", "1104", "GAPPY", "unpriced", "UNPRICED", 2, 1),
        ("PLAIN", "L", "(none)", None, "unmapped", None, 1, 1),
    ]


def test_full_panel_reassignment(run):
    seen_patients = [
        test_panels.patient(seen=provider) for provider in ("old", "new", "unlicensed")
    ]
    assigned_twice = test_panels.patient({}, {}, seen="new")
    inactive = test_panels.patient(day="20160114")
    changes_df = run(
        "panel_reassign_all",
        **test_panels.build_source_tables(*seen_patients, assigned_twice, inactive),
    )
    assert collect_sorted_rows(changes_df) == [
        ("new", 0, 0, 2, 2, 0),
        ("old", 6, 5, 1, 2, 1),
    ]


def test_patient_is_active_for_365_days_after_visit(run):
    panel_sizes_df = run(
        "panel_size_by_month",
        patient_provider=assignments(
            *[(person_id, "p", "20170301", "20170401") for person_id in (1, 1, 2, 3)],
            (4, "p", "20170302", "20170331"),
            (5, "p", "20170301", None),
        ),
        patient_encounter=visits(
            at("2016-03-01"),
            at("2016-02-29", person_id=2),
            at("2017-04-01", person_id=3),
        ),
    )
    assert collect_sorted_rows(panel_sizes_df) == [
        ("p", date(2017, 3, 1), 3, 1),
        ("p", date(2017, 4, 1), 3, 0),
    ]


def test_panel_and_person_mismatches(run):
    providers_by_person = {0: "a", 1: "ab", 2: "aa", 4: "a", 5: "b", 9: "ab"}
    mismatches_df = run(
        "panel_person_mismatch",
        patient_provider=assignments(
            *((n, p, "", "") for n, ids in providers_by_person.items() for p in ids)
        ),
        person=assign_sequential_ids(
            "person_id", [{"primarycare_prov_id": p} for p in [*"aaaabb", None]]
        ),
        mstr_lists=[{"item_id": "a", "delete_ind": "N"}, {"item_id": "b"}],
    )
    assert collect_by_key(mismatches_df, "person_id", "finding", "open_rows") == {
        1: ("several_providers", 2),
        2: ("repeated_row", 2),
        3: ("no_open_row", 0),
        4: ("differs", 1),
        5: ("provider_inactive", 1),
        9: ("no_person", 2),
    }


def test_continuity_attributes_transfer_day_to_new_provider(run):
    visit_dates = [
        "2016-12-31",
        "2017-01-31",
        "2017-02-28",
        "2017-03-01",
        "2017-03-31",
        "2017-04-01",
    ]
    continuity_df = run(
        "continuity_of_care",
        patient_provider=assignments(
            (1, "a", "20170201", ""), (1, "b", "20170301", "20170331")
        ),
        patient_encounter=visits(*map(at, visit_dates), rendering_provider_id="a"),
    )
    assert collect_sorted_rows(continuity_df) == [
        ("(none)", 1, 1, 0, 0),
        ("a", 2, 1, 2, 100),
        ("b", 2, 1, 0, 0),
    ]


def test_blood_pressure_is_controlled_below_140_and_90(run):
    readings = [
        (1, "139/89"),
        (2, "140/89"),
        (3, "120/80"),
        (3, "139/90"),
        (1, "high"),
        (4, "9/9"),
    ]
    notes = [
        at("2017-05-01", person_id=n, note_text=f"<BP>{bp}</bp>") for n, bp in readings
    ]
    bp_control_df = run("note_blood_pressure_control", patient_encounter=visits(*notes))
    assert collect_sorted_rows(bp_control_df) == [("(none)", 3, 1, Decimal("33.33"))]


def test_diagnosis_facts(run):
    problem = {
        "concept_id": "c",
        "onset_date": " ",
        "create_timestamp": datetime(2016, 5, 4, 3),
    }
    diagnosis_fields = {
        "diagnosis_code_id_1": " a",
        "diagnosis_code_id_2": "",
        "diagnosis_code_id_12": "A",
    }
    facts_df = run(
        "diagnosis_facts",
        patient_procedure=procedures(diagnosis_fields, delete_ind=None),
        charges=charges({"icd9cm_code_id_4": "b"}) * 2,
        person=[{"person_id": 7, "problems": [None, problem]}],
    )
    assert collect_sorted_rows(facts_df) == [
        ("charge", "0", 4, 1, "B", date(2017, 3, 1), False),
        ("problem", "7", 2, 7, "C", date(2016, 5, 4), False),
        ("procedure", "0", 1, 1, "A", None, True),
        ("procedure", "0", 12, 1, "A", None, True),
    ]


def test_value_set_prevalence(run):
    earlier_charge = {"begin_date_of_service": "20151231"}
    correction = {"person_id": 3, "link_id": 0}
    prevalence_df = run(
        "value_set_prevalence",
        charges=charges({}, earlier_charge, correction, icd9cm_code_id_3="x"),
        patient_medication=[
            {"person_id": 2, "medid": "pill", "start_date": "20170101"}
        ],
        code_tables=[
            {"code_type": "value_set", "code": "X", "maps_to": "set"},
            {"code_type": "drug", "code": "PILL", "maps_to": "X"},
        ],
    )
    assert collect_sorted_rows(prevalence_df) == [
        ("SET", 2015, 1, 1),
        ("SET", 2017, 2, 1),
    ]


def test_top_ten_diagnoses_break_ties_by_visit_count_then_code(run):
    base_charges = [{"icd9cm_code_id": code} for code in "ABCDEFGHIYZ"]
    extra_charges = [
        {"icd9cm_code_id_2": "Z", "person_id": 2},
        {"icd9cm_code_id_4": "Y", "source_id": 1},
    ]
    out_of_period_charge = {
        "icd9cm_code_id": "I",
        "person_id": 2,
        "begin_date_of_service": "20180101",
    }
    top_diagnoses_df = run(
        "top_diagnoses_by_location",
        charges=charges(
            *base_charges, *extra_charges, out_of_period_charge, source_id=0
        ),
        patient_encounter=visits({}, {}, location_id="east"),
    )
    assert collect_sorted_rows(top_diagnoses_df, "rank", "code") == list(
        enumerate("ZYABCDEFGH", start=1)
    )


def test_price_audit(run):
    march_period = {"eff_date": "20170301", "exp_date": "20170331"}
    cases = [
        ("20170228", 10),
        ("20170301", 19),
        ("20170331", 21),
        ("20170401", None),
        ("", 10),
    ]
    audit_df = run(
        "procedure_price_audit",
        service_item_mstr=[
            make_price_row("S", 10),
            make_price_row("S", 20, **march_period),
            make_price_row("S", 30, **march_period),
        ],
        patient_procedure=procedures(
            *({"service_date": day, "amount": amount} for day, amount in cases),
            service_item_id="s",
        ),
    )
    assert collect_sorted_rows(audit_df) == [
        ("0", 10, 0, "match"),
        ("1", 20, -1, "under"),
        ("2", 20, 1, "over"),
        ("3", 10, None, "no_amount"),
        ("4", None, None, "no_price"),
    ]


def test_reconciliation(run):
    billed_charges = [{"emr_uniq_id": procedure_id} for procedure_id in "01339"]
    other_charges = [
        {"emr_uniq_id": "2", "link_id": 0},
        {"emr_uniq_id": "4", "amt": Decimal("5.01")},
    ]
    discrepancies_df = run(
        "procedure_charge_reconciliation",
        patient_procedure=procedures({}, {"delete_ind": None}, {}, {}, {}, amount=5),
        charges=charges(*billed_charges, *other_charges, amt=5) * 2,
    )
    assert collect_sorted_rows(discrepancies_df) == [
        ("1", "billed_deleted", 1, 5, 5),
        ("2", "unbilled", 0, 0, 5),
        ("3", "billed_twice", 2, 10, 5),
        ("4", "amount_differs", 1, Decimal("5.01"), 5),
        ("9", "no_procedure", 1, 5, None),
    ]


def test_payer_class_rollup_separates_nulls_from_subtotals_and_counts_distinct_per_level(
    run,
):
    charge_lines = [
        {"source_id": 0, "service_item_id": code, "amt": 2}
        for code in ("m", "M", "other")
    ]
    totals_df = run(
        "charge_totals_by_payer_class",
        charges=charges(*charge_lines, {"begin_date_of_service": "20161231"}) * 2,
        patient_encounter=visits({"cob1_payer_id": "state"}),
        service_item_mstr=[{"service_item_id": "M", "department": "med"}],
        mstr_lists=PAYERS,
    )
    assert collect_sorted_rows(totals_df) == [
        ("(all)", "(all)", "(all)", 4, 6, 1, 1),
        ("2016", "(all)", "(all)", 1, 0, 0, 1),
        ("2016", "(none)", "(all)", 1, 0, 0, 1),
        ("2016", "(none)", "(none)", 1, 0, 0, 1),
        ("2017", "(all)", "(all)", 3, 6, 1, 1),
        ("2017", "MEDICAID", "(all)", 3, 6, 1, 1),
        ("2017", "MEDICAID", "(none)", 1, 2, 1, 1),
        ("2017", "MEDICAID", "MED", 2, 4, 1, 1),
    ]


def test_frequent_pairs_require_support_above_one_in_a_thousand_charges(run):
    charge_lines = [
        {"icd9cm_code_id": code}
        for code in ["A"] * 1995 + ["B"] * 3 + ["C"] * 2 + [" "] * 9
    ]
    rows = charges(
        *charge_lines, {"icd9cm_code_id": "C", "link_id": 0}, service_item_id="S"
    )
    frequent_pairs_df = run(
        "approx_frequent_service_diagnoses", charges=rows + rows[-20:]
    )
    assert collect_sorted_rows(frequent_pairs_df) == [("S", "A", 1995), ("S", "B", 3)]


def test_blank_date_handling_depends_on_history_type(run):
    histories = {
        "policies": [None, policy(" ", "20170231")],
        "family_info": [
            {"family_income_interval": "m", "eff_date": "", "exp_date": None}
        ],
        "problems": [{"concept_id": "x", "create_timestamp": datetime(2016, 5, 4, 3)}],
    }
    assert collect_sorted_rows(
        run(
            "chart_history_load",
            person=assign_sequential_ids("person_id", [histories, {}]),
        )
    ) == [
        (0, "income", 1, "M", date(1900, 1, 1), None, False),
        (0, "policy", 2, "state", None, None, True),
        (0, "problem", 1, "X", date(2016, 5, 4), None, False),
    ]


def test_raw_value_profile(run):
    birth_dates = [
        None,
        "",
        "  ",
        "19000101",
        " 20000229",
        "18991231",
        "19000229",
        "UNKNOWN",
    ]
    quantities = ["45.", ".5", "+7", "1e2", ".", "12345678901"]
    profile_df = run(
        "raw_value_profile",
        person=[{"date_of_birth": text} for text in birth_dates],
        patient_medication=[{"rx_quanity": text} for text in quantities],
    )
    actual = collect_by_key(profile_df, "column_name", *profile_df.columns[2:])
    assert len(actual) == 11 and actual["appt_date"] == (0, 0, 0, 0, None, None)
    assert actual["date_of_birth"] == (1, 2, 2, 3, date(1900, 1, 1), date(2000, 2, 29))
    assert actual["rx_quanity"] == (0, 0, 3, 3, None, None)


def test_broken_references(run):
    orphan_charge = {"person_id": 5, "link_id": 77, "service_item_id": " gone"}
    valid_charge = {"source_id": 0, "service_item_id": "s ", "link_id": 1}
    audit_df = run(
        "broken_reference_audit",
        charges=charges(valid_charge, orphan_charge, orphan_charge) * 2,
        person=[{"person_id": 1}],
        patient_encounter=visits({"location_id": "lost"}),
        service_item_mstr=[{"service_item_id": " S", "delete_ind": "Y"}],
    )
    assert collect_sorted_rows(audit_df) == [
        ("charges", "link_id", "77", 2),
        ("charges", "person_id", "5", 2),
        ("charges", "service_item_id", "GONE", 2),
        ("patient_encounter", "location_id", "lost", 1),
    ]


def test_appointment_kept_rates_are_computed_from_summed_counts(run):
    east_rows = [
        {"appt_date": "20171231"},
        {"appt_kept_ind": None},
        {},
        {"appt_date": "20180115"},
    ]
    rows = [row | {"location_id": "east"} for row in east_rows] + [{"cancel_ind": None}]
    defaults = ACTIVE_APPOINTMENT_FLAGS | {
        "person_id": 1,
        "appt_date": "20180114",
        "appt_kept_ind": "Y",
    }
    rates_df = run(
        "appointment_kept_rates",
        appointments=assign_sequential_ids("appt_id", rows, **defaults),
    )
    assert collect_sorted_rows(rates_df.drop("percent")) == [
        ("(all)", "(all)", 4, 3, 2, "66.67%"),
        ("(none)", "(all)", 1, 0, 0, None),
        ("(none)", "2018-01", 1, 0, 0, None),
        ("east", "(all)", 3, 3, 2, "66.67%"),
        ("east", "2017-12", 1, 1, 1, "100.00%"),
        ("east", "2018-01", 2, 2, 1, "50.00%"),
    ]


def test_new_episode_starts_only_when_gap_exceeds_90_days(run):
    other_patient_charge = {
        "begin_date_of_service": "20171016",
        "person_id": 2,
        "service_item_id": "bhc1",
    }
    episodes_df = run(
        "behavioural_care_episodes",
        patient_procedure=therapy(
            "20170101", "20170401", "20170401", "20170701", "20171017"
        ),
        charges=charges(other_patient_charge),
    )
    assert collect_sorted_rows(episodes_df.drop("start_date")) == [
        (1, 1, date(2017, 4, 1), 2, False),
        (1, 2, date(2017, 7, 1), 1, False),
        (1, 3, date(2017, 10, 17), 1, True),
        (2, 1, date(2017, 10, 16), 1, False),
    ]


def test_charge_capture_matches_same_day_appointments_and_visits_in_order(run):
    appointments = [
        {},
        {"begintime": "0900"},
        {"appt_date": "20180113"},
        {"appt_date": "20180115"},
    ]
    defaults = ACTIVE_APPOINTMENT_FLAGS | {
        "person_id": 1,
        "appt_date": "20180114",
        "appt_kept_ind": "Y",
    }
    encounters = [
        at("2018-01-14 10:00"),
        *[at("2018-01-14 09:00", billable_ind="Y")] * 3,
    ]
    charge_lines = [
        {"source_id": 1, "amt": 5},
        {"source_id": 2, "amt": 5},
        {"source_id": 2, "amt": -5},
    ]
    charge_capture_df = run(
        "visit_charge_capture",
        appointments=assign_sequential_ids("appt_id", appointments, **defaults),
        patient_encounter=visits(*encounters, at("2018-01-15")),
        charges=charges(*charge_lines) * 2,
    )
    assert collect_sorted_rows(charge_capture_df.drop("person_id", "visit_date")) == [
        (1, 1, 1, 1, 5, "billed"),
        (1, 2, None, 0, 0, "no_encounter"),
        (2, 0, 2, 2, 0, "nothing_due"),
        (3, None, 3, 0, 0, "missing_charge"),
        (4, None, 0, 0, 0, "not_billable"),
    ]
