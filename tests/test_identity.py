"""Test exact-match patient clustering, record merging, and fuzzy matching on injected errors."""

import random
from datetime import date, timedelta
from itertools import combinations
from unittest.mock import patch

import pytest

from careloom.plans.identity import merging
from careloom.plans.identity.clusters import duplicate_clusters
from careloom.plans.identity.fuzzy import probable_duplicates
from tests.building import collect_by_key, collect_sorted_rows
from tests.failing import reopen_warehouse

IDENTITY_COLUMNS = ("first_name", "last_name", "date_of_birth", "med_rec_nbr")


def persons(records: list[tuple]) -> list[dict]:
    return [
        {"person_id": n, **dict(zip(IDENTITY_COLUMNS, record))}
        for n, record in enumerate(records)
    ]


def test_demographic_and_mrn_matches_cluster_transitively(chart_of):
    records = [
        ("Åsa", "Li", "19800101", "7"),
        (" åsa", "LI ", " 19800101", "8"),
        ("Åsa", "Moe", None, "0008"),
        ("Asa", "Li", "19800101", "8 "),
        *[("", "Li", "19800101", "000")] * 2,
        *[("Bo", "Li", "19800231", "TEMP")] * 2,
        *[(None, None, None, None)] * 2,
    ]
    clusters = duplicate_clusters(chart_of(person=persons(records)))
    expected = {n: (0, 3) if n < 3 else (n, 1) for n in range(len(records))}
    assert (
        collect_by_key(clusters, "person_id", "master_person_id", "cluster_size")
        == expected
    )


def test_fuzzy_matching_meets_recall_and_precision_thresholds(chart_of):
    """The synthetic data has few distinct birth dates, so many unrelated patients share one."""
    rng = random.Random(6)

    def make_name() -> str:
        syllables = (
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        )
        return "".join(syllables).title()

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text) - 1)
        replacement = rng.choice(
            [text[pos + 1], "x" + text[pos + 1], text[pos + 1] + text[pos]]
        )
        return text[:pos] + replacement + text[pos + 2 :]

    def add_hyphens_and_accents(text: str) -> str:
        return "-".join(text).replace("a", "á")

    def make_birth_date() -> str:
        return (date(1980, 1, 1) + timedelta(days=rng.randrange(2000))).strftime(
            "%Y%m%d"
        )

    given_names = [make_name() for _ in range(400)]
    surnames = [make_name() for _ in range(1500)]
    originals = [
        (rng.choice(given_names), rng.choice(surnames), make_birth_date(), str(n + 1))
        for n in range(4000)
    ]
    corruptions = [
        lambda first, last, dob, mrn: (add_typo(first), last, dob, None),
        lambda first, last, dob, mrn: (first, add_typo(last), dob, "9" + mrn.zfill(6)),
        lambda first, last, dob, mrn: (last, first, dob, None),
        lambda first, last, dob, mrn: (first, last, "194" + dob[3:], None),
        lambda first, last, dob, mrn: (
            first.upper(),
            add_hyphens_and_accents(last),
            dob,
            None,
        ),
        lambda first, last, dob, mrn: (first, make_name(), dob, mrn.zfill(12)),
    ]
    duplicates = [corruptions[n % len(corruptions)](*originals[n]) for n in range(300)]
    placeholders = [("Unknown", "Unknown", "19000101", "000")] * 2000 + [
        (None, "", "", None)
    ] * 5
    chart = chart_of(person=persons(originals + duplicates + placeholders))

    actual = set(
        collect_sorted_rows(probable_duplicates(chart), "person_id_a", "person_id_b")
    )
    expected = {(n, len(originals) + n) for n in range(len(duplicates))}
    for error_type in range(len(corruptions)):
        expected_for_type = {
            pair for pair in expected if pair[0] % len(corruptions) == error_type
        }
        assert len(actual & expected_for_type) >= 0.9 * len(
            expected_for_type
        ), f"mistake {error_type}"
    assert len(actual - expected) <= 0.02 * len(actual)


def test_shared_clinic_increases_match_weight(chart_of):
    records = [("Ana", "Moreno", "19800101"), ("Ana", "Morena", "19800101")]
    records += [("Bob", "Harlow", "19700101"), ("Bob", "Harlew", "19700101")]
    visits = [
        {"person_id": n, "location_id": site}
        for n, site in enumerate(["a", "a", "b", "c"])
    ]
    pairs = probable_duplicates(
        chart_of(person=persons(records), patient_encounter=visits), 0
    )
    evidence = collect_by_key(
        pairs, "person_id_a", "equal_fields", "slipped_fields", "visits_b"
    )
    assert evidence == {
        0: ("birth|first|site", "last", 1),
        2: ("birth|first", "last", 1),
    }
    weights = collect_by_key(pairs, "person_id_a", "match_weight")
    assert weights[0] > weights[2]


def test_all_pairs_in_block_are_scored_regardless_of_id_order(chart_of):
    def get_match_weights(records: list[tuple]) -> dict:
        pairs = probable_duplicates(chart_of(person=persons(records)), min_score=0)
        rows = collect_sorted_rows(pairs, "name_a", "name_b", "match_weight")
        return {frozenset(names): weight for *names, weight in rows}

    surnames = ["Anderson", "Andersen", "Andersan", "Andersun"]
    records = [("John", surname, "19800101") for surname in [*surnames, "Anderson"]]
    names = [f"{surname}, John" for surname in surnames]
    weights = get_match_weights(records)
    assert weights.keys() == {
        frozenset(names[:1]),
        *map(frozenset, combinations(names, 2)),
    }
    assert weights == get_match_weights(records[3::-1] + records[4:])


def test_placeholders_form_no_candidate_pairs(spark, chart_of):
    placeholder_name_rows = [
        ("Unknown", "Unknown", "19000101", str(n + 1)) for n in range(3000)
    ]
    placeholder_mrn_rows = [
        (None, "abcdefghij"[n % 10] * (n // 10 + 1), None, "99999") for n in range(600)
    ]
    pairs = probable_duplicates(
        chart_of(person=persons(placeholder_name_rows + placeholder_mrn_rows))
    )
    assert spark.read.parquet(*pairs.inputFiles()).isEmpty()


def test_pair_count_is_linear_for_medium_placeholder_group(spark, chart_of):
    def build_name_sql(seed_expr: str) -> str:
        return f"translate(string(pmod(hash({seed_expr}), 99999)), '0123456789', 'abcdefghij')"

    records = [
        ("John", "Doe", "19000101", str(max(number, 2))) for number in range(800)
    ]
    records += [
        ("Jo", surname, "19800101", None) for surname in ("Andersen", "Andersan")
    ]
    records += [("John", "Doe", "19000101", "7"), ("John", "Roe", None, "500")]
    chart = chart_of(person=persons(records))
    unrelated_patients = spark.range(1000, 200_000).selectExpr(
        "id AS person_id",
        f"{build_name_sql('id')} AS first_name",
        f"{build_name_sql('-id')} AS last_name",
        "date_format(DATE '1930-01-01' + int(id % 29000), 'yyyyMMdd') AS date_of_birth",
    )
    all_patients = chart["person"].unionByName(
        unrelated_patients, allowMissingColumns=True
    )
    pairs = probable_duplicates(chart.with_tables(person=all_patients))
    expected = [(0, member) for member in range(1, 800)] + [
        (7, 802),
        (500, 803),
        (800, 801),
    ]
    assert (
        collect_sorted_rows(
            pairs.filter("person_id_a < 1000"), "person_id_a", "person_id_b"
        )
        == expected
    )
    assert spark.read.parquet(*pairs.inputFiles()).count() < 900


@pytest.fixture
def duplicated_chart(chart_of):
    policy = {"payer_id": "same"}
    return chart_of(
        person=[
            {
                "person_id": 3,
                "med_rec_nbr": "07",
                "policies": [{"payer_id": "last"}, policy],
            },
            {"person_id": 1, "med_rec_nbr": "7", "first_name": " own "},
            {
                "person_id": 2,
                "med_rec_nbr": "007",
                "first_name": "x",
                "policies": [policy, None],
            },
            {"person_id": 4},
        ],
        charges=[
            {"charge_id": n % 3, "person_id": n % 3 + 1, "amt": 5} for n in range(5)
        ],
        appointments=[
            {"appt_id": n, "person_id": person_id}
            for n, person_id in enumerate([None, 99, 3, 4])
        ],
    )


def test_merge_reassigns_all_rows_and_is_idempotent(duplicated_chart, warehouse):
    def snapshot_tables() -> dict:
        tables = ("person", "charges", "appointments", merging.RETIRED)
        return {
            table: sorted(map(str, warehouse.read(table).collect())) for table in tables
        }

    merging.merge_patient_records(duplicated_chart, warehouse)
    assert collect_sorted_rows(merging.chart_sizes(warehouse)) == [
        (1, 3, 4, 0, 0, 0, 0, 5, 0, 1, 0, 0),
        (4, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ]
    assert collect_by_key(
        warehouse.read("person"), "person_id", "first_name", "policies.payer_id"
    ) == {
        1: (" own ", ["same", None, "last", "same"]),
        4: (None, None),
    }
    person_id_by_appt = collect_by_key(
        warehouse.read("appointments"), "appt_id", "person_id"
    )
    assert person_id_by_appt == {0: None, 1: 99, 2: 1, 3: 4}
    assert collect_by_key(
        warehouse.read(merging.RETIRED), "person_id", "master_person_id"
    ) == {2: 1, 3: 1}
    before = snapshot_tables()
    merging.merge_patient_records(duplicated_chart.updated_from(warehouse), warehouse)
    assert snapshot_tables() == before


@pytest.mark.parametrize("fault", [lambda df, _: df, lambda df, _: df.limit(0)])
def test_merge_publishes_nothing_when_validation_fails(
    duplicated_chart, warehouse, fault
):
    with patch.object(merging, "_moved", fault):
        with pytest.raises(
            merging.MergeValidationError, match="damage appointments, charges$"
        ):
            merging.merge_patient_records(duplicated_chart, warehouse)
    assert not reopen_warehouse(warehouse).holds("person")


def test_merging_same_source_twice_is_idempotent(duplicated_chart, warehouse):
    def snapshot_tables() -> list[list[str]]:
        tables = ("person", merging.RETIRED, *merging.PATIENT_TABLES)
        return [sorted(map(str, warehouse.read(table).collect())) for table in tables]

    reassigned_counts = merging.merge_patient_records(duplicated_chart, warehouse)
    assert reassigned_counts == dict.fromkeys(merging.PATIENT_TABLES, 0) | {
        "charges": 3,
        "appointments": 1,
    }
    before = snapshot_tables()
    merging.merge_patient_records(duplicated_chart, warehouse)
    assert snapshot_tables() == before


def test_retired_records_are_remapped_when_their_master_is_retired(
    duplicated_chart, chart_of, warehouse
):
    merging.merge_patient_records(duplicated_chart, warehouse)
    merged_chart = duplicated_chart.updated_from(warehouse)
    older_record = chart_of(person=[{"person_id": 0, "med_rec_nbr": "7"}])["person"]
    extended_chart = merged_chart.with_tables(
        person=merged_chart["person"].union(older_record)
    )
    merging.merge_patient_records(extended_chart, warehouse)
    master_ids = collect_by_key(
        warehouse.read(merging.RETIRED), "person_id", "master_person_id"
    )
    assert master_ids == {1: 0, 2: 0, 3: 0}
    assert collect_by_key(merging.chart_sizes(warehouse), "person_id", "records") == {
        0: 4,
        4: 1,
    }
