"""Tests for claim document contents and exactly-once export of pending charges."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from careloom.functions.codes import ZERO_GUID
from careloom.plans.labs import claims, job
from careloom.plans.labs.claims import claim_lines, export_claims, read_claims
from careloom.plans.labs.queries import DEFAULT_SETTINGS
from tests.building import collect_sorted_rows
from tests.failing import FailingWarehouse, Stopped, reopen_warehouse
from tests.lab_fixtures import MEDICARE, NO_PAYER, make_lab_tables

DAY = DEFAULT_SETTINGS.service_date


def diagnosed(*codes: str | None) -> dict:
    indexed_codes = enumerate(codes)
    return {
        "diagnoses": [
            {"unique_diag_num": -n, "diagnosis_code_id": dx} for n, dx in indexed_codes
        ]
    }


def documents(export_dirs: list[str]) -> list[dict]:
    contents = [
        file.read_text()
        for export_dir in export_dirs
        for file in Path(export_dir).glob("*.json")
    ]
    return [json.loads(line) for text in contents for line in text.splitlines()]


def test_encounter_lines_are_grouped_into_one_claim_with_diagnosis_pointers(
    chart_of, warehouse
):
    tables = make_lab_tables(
        [
            diagnosed("b", " ", "a", "B"),
            diagnosed("c", "a") | {"test_code_id": "TRIO"},
            {"person_id": 2},
            {"enc_id": NO_PAYER},
            {"enc_id": MEDICARE, "lab_id": "2290"},
        ]
    )
    tables["patient_encounter"][NO_PAYER]["cob1_payer_id"] = ZERO_GUID
    job.run_lab_billing(chart_of(**tables), warehouse, DEFAULT_SETTINGS)
    export_dirs = export_claims(warehouse, DAY)

    columns = ("claim_line", "payer_id", "pointers", "claim_diagnoses", "claim_amount")
    assert collect_sorted_rows(
        claim_lines(read_claims(warehouse.spark, export_dirs)),
        "order_test_id",
        *columns,
    ) == [
        (0, 1, "private", "1|2", "B|A|C", 33),
        *((1, line, "private", "3|2", "B|A|C", 33) for line in (2, 3, 4)),
        (2, 1, None, "", "", 10),
        (3, 1, None, "", "", 10),
    ]
    exported_claims = documents(export_dirs)
    assert sorted(len(claim["lines"]) for claim in exported_claims) == [1, 1, 4]
    assert {tuple(claim["sender"].values()) for claim in exported_claims} == {
        ("00001", "0001", "EHR")
    }


def test_charges_are_exported_once_across_failures_reruns_and_new_batches(
    chart_of, warehouse
):
    job.run_lab_billing(chart_of(**make_lab_tables([{}])), warehouse, DEFAULT_SETTINGS)
    with pytest.raises(Stopped):
        export_claims(FailingWarehouse(warehouse, claims.EXPORTED), DAY)
    initial_dirs = export_claims(warehouse, DAY)
    assert export_claims(reopen_warehouse(warehouse), DAY) == initial_dirs

    job.run_lab_billing(
        chart_of(**make_lab_tables([{}, {}])), warehouse, DEFAULT_SETTINGS
    )
    all_dirs = export_claims(warehouse, DAY)
    warehouse.compact()
    assert all_dirs[:1] == initial_dirs and export_claims(warehouse, DAY) == all_dirs
    exported_claims = documents(all_dirs)
    assert [
        [line["order_test_id"] for line in claim["lines"]] for claim in exported_claims
    ] == [[0], [1]]
    assert len({claim["claim_id"] for claim in exported_claims}) == 2


def test_claims_failing_reconciliation_are_not_published(chart_of, warehouse):
    def build_inflated_claims(procedures_df):
        return original_claims_of(procedures_df.withColumn("amount", col("amount") + 1))

    original_claims_of = claims.claims_of
    job.run_lab_billing(chart_of(**make_lab_tables([{}])), warehouse, DEFAULT_SETTINGS)
    with (
        patch.object(claims, "claims_of", build_inflated_claims),
        pytest.raises(claims.ClaimValidationError, match="1 lines for 11.00"),
    ):
        export_claims(warehouse, DAY)
    assert not any(
        map(reopen_warehouse(warehouse).holds, (claims.CLAIMS, claims.EXPORTED))
    )


def test_large_claim_is_exported_as_single_document(chart_of, warehouse):
    tables = make_lab_tables([diagnosed(f"d{n % 50}") for n in range(3000)])
    job.run_lab_billing(chart_of(**tables), warehouse, DEFAULT_SETTINGS)
    [claim] = documents(export_claims(warehouse, DAY))
    assert [line["pointers"] for line in claim["lines"]] == [
        [n % 50 + 1] for n in range(3000)
    ]


def test_read_claims_raises_on_malformed_json(spark, tmp_path):
    # Synthetic corruption: a truncated JSON document.
    (tmp_path / "claims.json").write_text('{"claim_id": "x", "lines": [{"amount": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_claims(spark, [str(tmp_path)]).collect()
