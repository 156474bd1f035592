"""Tests for the remission measure. Each patient's PHQ-9 scores are keyed by day offset from 2016-01-01."""

from datetime import date, datetime, timedelta

from careloom.plans.extract import NOW
from careloom.plans.facts import MOOD_DIAGNOSIS_SETS
from careloom.plans.measure.job import DETAIL_TABLE, build_detail_change
from careloom.plans.measure.remission import run_remission_measure
from tests.building import collect_by_key, make_df, collect_sorted_rows

MEASUREMENT_PERIOD = date(2015, 11, 1), date(2016, 10, 31)

CASES = [
    ({0: "10", 305: " 4 "}, (10, 4, "remission")),
    ({0: "27", 425: "5"}, (27, 5, "no_remission")),
    ({0: "10", 304: "0", 426: "0"}, (10, None, "not_reassessed")),
    ({0: "11", 1: "20", 310: "0", 400: "06"}, (11, 6, "no_remission")),
    (
        {-62: "15", -61: "12", 300: "28", 301: "+1", 302: "001"},
        (12, None, "not_reassessed"),
    ),
    ({0: "9", 305: "13"}, None),
    ({-1: "20", 0: "14", "onset": "20160101"}, (14, None, "not_reassessed")),
    ({0: "14", "onset": "junk"}, None),
    ({0: "14", "born": "20040102"}, None),
    ({0: "14", "born": "20040101"}, (14, None, "not_reassessed")),
]


def test_outcomes_are_published_without_overwriting_other_measures(
    spark, chart_of, warehouse
):
    persons, encounters = [], []
    for person_id, (patient_data, _) in enumerate(CASES):
        problem = {
            "concept_id": "F32",
            "onset_date": patient_data.get("onset", "20100101"),
        }
        person_key = {"person_id": person_id}
        persons.append(
            person_key
            | {"date_of_birth": patient_data.get("born"), "problems": [problem]}
        )
        for day_offset in patient_data.keys() - {"onset", "born"}:
            timestamp_field = {
                "enc_timestamp": datetime(2016, 1, 1, 9) + timedelta(days=day_offset)
            }
            assessment = {
                "enc_id": len(encounters),
                "phq9": {"txt_total_score": patient_data[day_offset]},
            }
            encounters.append(person_key | timestamp_field | assessment)
    mood_codes = [
        {"code_type": "value_set", "code": "F32", "maps_to": MOOD_DIAGNOSIS_SETS[0]}
    ]
    chart = chart_of(
        person=persons, patient_encounter=encounters, code_tables=mood_codes
    )
    other_measure_df = make_df(
        spark, "person_id long, compliant int, measure_details string", [(1, 1, "fine")]
    )
    warehouse.publish(
        build_detail_change(other_measure_df, "other", NOW, "2017", "all")
    )

    for _ in range(2):
        evidence_df = run_remission_measure(
            chart, warehouse, MEASUREMENT_PERIOD, 2017, NOW
        )
    actual = collect_by_key(
        evidence_df, "person_id", "index_score", "follow_up_score", "measure_details"
    )
    assert actual == {
        index: outcome for index, (_, outcome) in enumerate(CASES) if outcome
    }
    grouped_details = warehouse.read(DETAIL_TABLE).groupBy(
        "measure", "uds_year", "uds_type", "compliant"
    )
    assert collect_sorted_rows(grouped_details.count()) == [
        ("depression_remission", "2017", "all", 0, 6),
        ("depression_remission", "2017", "all", 1, 1),
        ("other", "2017", "all", 1, 1),
    ]
