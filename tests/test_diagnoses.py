"""Tests for diagnosis registry updates with late-arriving data, duplicates and failed writes."""

from datetime import date, datetime

import pytest

from careloom.plans.diagnoses.tables import (
    REGISTERED_RECORDS,
    REGISTRY,
    update_registry,
)
from tests.building import collect_sorted_rows
from tests.failing import FailingWarehouse, Stopped


def charge(
    charge_id: int,
    service_date: str,
    primary_code: str,
    secondary_code: str | None = None,
    **overrides
) -> dict:
    row = {
        "charge_id": charge_id,
        "person_id": 1,
        "begin_date_of_service": service_date,
        "amt": 0,
    }
    codes = {"icd9cm_code_id": primary_code, "icd9cm_code_id_3": secondary_code}
    return row | codes | {"create_timestamp": datetime(2017, 6, charge_id)} | overrides


def test_registry_counts_each_record_once_regardless_of_arrival_order(
    chart_of, warehouse
):
    march, may = date(2017, 3, 1), date(2017, 5, 1)
    initial_charges = [charge(1, "20170501", "A", "a "), charge(2, "20170501", "B")] * 2
    ignored_charges = [
        charge(4, "20100101", "A", link_id=1),
        charge(5, "", "A"),
        charge(6, "20100101", "A", amt=-1),
    ]
    same_id_procedure = {
        "uniq_id": "1",
        "person_id": 1,
        "service_date": "20170501",
        "amount": 1,
    }
    same_id_procedure |= {
        "diagnosis_code_id_7": "C",
        "delete_ind": "N",
        "create_timestamp": datetime(2017, 6, 1),
    }
    second_batch = chart_of(
        charges=[charge(3, "20170301", "A"), initial_charges[0], *ignored_charges],
        patient_procedure=[same_id_procedure],
    )

    assert collect_sorted_rows(update_registry(chart_of(), warehouse)) == []
    registry_df = update_registry(chart_of(charges=initial_charges), warehouse)
    assert collect_sorted_rows(registry_df) == [
        (1, "A", may, may, 1),
        (1, "B", may, may, 1),
    ]
    with pytest.raises(Stopped):
        update_registry(second_batch, FailingWarehouse(warehouse, REGISTERED_RECORDS))
    for _ in range(2):
        registry_df = update_registry(second_batch, warehouse)
        assert collect_sorted_rows(registry_df) == [
            (1, "A", march, may, 2),
            (1, "B", may, may, 1),
            (1, "C", may, may, 1),
        ]
    last_written_df = warehouse.spark.read.parquet(warehouse.folders(REGISTRY)[-1])
    assert collect_sorted_rows(last_written_df, "code") == [("A",), ("C",)]
