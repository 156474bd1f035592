"""Test that every standard run with an exact SQL equivalent matches its reference query."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module, util
from itertools import product

import pytest

from careloom.plans.standard import discover_standard_runs
from tests.comparing import assert_matches_sql, data_folder

STANDARD_RUNS = discover_standard_runs()

# ML, approximate and iterative runs, which are tested separately.
RUNS_WITHOUT_SQL = {
    "annual_charge_model",
    "approx_active_patients",
    "approx_charge_percentiles",
    "approx_patient_counts",
    "contractor_billing_audit",
    "fuzzy_patient_matching",
    "no_show_model",
    "panel_capacity_assignment",
    "patient_use_segments",
    "positive_screening_model",
    "unusual_billing_detection",
}

# Runs that return rows for empty input, or that count, iterate or write in intermediate steps.
EMPTY_INPUT_EDGE_CASES = (
    "appointment_kept_rates",
    "charge_chain_balances",
    "charge_totals_by_payer_class",
    "diagnosis_pairs",
    "duplicate_patient_clusters",
    "lab_charge_generation",
    "lab_claim_export",
    "measure_monthly_backfill",
    "measure_rates_by_provider",
    "panel_change_counts",
    "patient_record_merge",
    "patients_by_income_band",
    "prepared_chart_load",
    "raw_value_profile",
    "safety_net_eligibility",
    "visit_payer_correction",
)


def get_reference_sql(name: str) -> str | None:
    module = STANDARD_RUNS[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_folder, empty_folder):
    """Run all selected comparisons concurrently, since each one leaves most cores idle."""
    folders = {
        "shared": data_folder("sf0.01"),
        "messy": messy_folder,
        "empty": empty_folder,
    }

    def compare_with_sql(name: str, tables: str) -> None:
        assert_matches_sql(
            STANDARD_RUNS[name](spark, folders[tables]),
            get_reference_sql(name),
            folders[tables],
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            item: pool.submit(compare_with_sql, **item.callspec.params)
            for item in request.session.items
            if item.function is test_run_matches_its_sql
        }
        pool.shutdown(cancel_futures=True)


def test_only_inexact_runs_lack_reference_sql():
    assert {
        name for name in STANDARD_RUNS if get_reference_sql(name) is None
    } == RUNS_WITHOUT_SQL


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *product(sorted(STANDARD_RUNS.keys() - RUNS_WITHOUT_SQL), ["shared", "messy"]),
        *product(EMPTY_INPUT_EDGE_CASES, ["empty"]),
    ],
)
def test_run_matches_its_sql(
    request, comparisons: dict[pytest.Item, Future], name, tables
):
    comparisons[request.node].result()
