"""Tests that compare sketch-based patient count estimates with exact counts."""

import pytest
from pyspark.sql.functions import year

from careloom import Chart
from careloom.plans.visits.queries import approx_active_patients, approx_patient_counts
from careloom.plans.visits.sketches import (
    estimate_patient_counts,
    store_visit_summaries,
)
from careloom.plans.visits.sql import EXACT_ACTIVE_PATIENTS, EXACT_PATIENT_COUNTS
from tests.building import collect_sorted_rows
from tests.comparing import connect_duckdb, data_folder


@pytest.fixture(params=["shared", "messy"])
def folder(request, messy_folder) -> str:
    return messy_folder if request.param == "messy" else data_folder("sf0.1")


def assert_estimates_close(estimates_df, query: str, folder: str) -> None:
    actual = collect_sorted_rows(estimates_df)
    expected = sorted(connect_duckdb(folder).sql(query).fetchall())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    errors = [
        (abs(approx_row[3] - exact_row[3]), exact_row[3])
        for approx_row, exact_row in zip(actual, expected)
    ]
    assert all(error <= max(3, 0.15 * exact_count) for error, exact_count in errors)
    assert sum(
        error <= max(2, 0.05 * exact_count) for error, exact_count in errors
    ) >= 0.99 * len(errors)


def test_estimates_patients_by_location_and_month(spark, folder):
    assert_estimates_close(
        approx_patient_counts(spark, folder), EXACT_PATIENT_COUNTS, folder
    )


def test_estimates_active_patients_over_trailing_two_years(spark, folder):
    assert_estimates_close(
        approx_active_patients(spark, folder), EXACT_ACTIVE_PATIENTS, folder
    )


def test_summary_loads_are_incremental_and_idempotent(spark, warehouse, messy_folder):
    encounters_df = Chart.from_folder(spark, messy_folder)["patient_encounter"]
    in_first_load = year("create_timestamp") < 2017
    for load_id, condition in (
        ("first", in_first_load),
        ("second", ~in_first_load),
        ("second", ~in_first_load),
    ):
        store_visit_summaries(encounters_df.filter(condition), warehouse, load_id)
    assert_estimates_close(
        estimate_patient_counts(warehouse), EXACT_PATIENT_COUNTS, messy_folder
    )
