"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re
from functools import cache

import pytest
from pyspark.sql.functions import broadcast

from careloom.operators.changes import filter_to_changed_days
from careloom.plans.quality.validation import broken_references
from careloom.plans.standard import discover_standard_runs
from careloom.sources.scratch import materialize
from tests.building import collect_sorted_rows
from tests.comparing import data_folder
from tests.planning import capture_query_plans, create_large_extract_session, explain

STANDARD_RUNS = discover_standard_runs()


@pytest.fixture(scope="module")
def plan_of(spark):
    session = create_large_extract_session(spark)
    return cache(
        lambda name: capture_query_plans(
            lambda: STANDARD_RUNS[name](session, data_folder("sf0.1"))
        )
    )


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def find_parent_node(node: str, plan: str) -> str:
    """Return a plan node's parent: the nearest preceding line with less indentation."""

    def get_depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    preceding_lines = reversed(plan.partition(node)[0].splitlines())
    return next(line for line in preceding_lines if get_depth(line) < get_depth(node))


def get_single_table_scan(plan: str, table: str) -> str:
    [scan] = find_table_scans(plan, table)
    return scan


@pytest.mark.parametrize(
    "name",
    [
        "screening_measure",
        "safety_net_eligibility",
        "lab_charge_generation",
        "panel_candidates",
        "depression_remission_measure",
        "visit_charge_capture",
        "visit_payer_correction",
        "lab_claim_export",
        "measure_monthly_backfill",
        "positive_screening_time_to_care",
        "eligibility_funnel",
        "coverage_member_months",
        "uninsured_charge_totals",
        "panel_size_by_month",
        "continuity_of_care",
        "diagnosis_pairs",
        "broken_reference_audit",
    ],
)
def test_plans_avoid_nested_loop_joins_single_partitions_and_python_udfs(plan_of, name):
    """A single partition is allowed only for merging partial Bloom filters, which have a fixed size."""
    single_partition_pattern = r"SinglePartition(?!.*\n.*partial_bloom_filter_agg)"
    assert not re.findall(
        f"Cartesian|NestedLoop|{single_partition_pattern}|Python|Pandas", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "days_supply",
        "rate_report",
        "extract_tagged_fields",
        "household_means_test",
        "procedure_price_audit",
    ],
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "hashpartitioning" not in plan_of(name).rpartition("Physical Plan")[2]


@pytest.mark.parametrize(
    "name", ["measure_exclusions", "screening_results", "panel_last_visit"]
)
def test_rows_are_aggregated_before_every_shuffle_by_patient(plan_of, name):
    shuffle_pattern = (
        r"Exchange hashpartitioning\(person_id.*\n(?:.*- (?:Project|Filter) .*\n)*(.*)"
    )
    shuffle_inputs = re.findall(shuffle_pattern, plan_of(name))
    assert shuffle_inputs and all(
        "Aggregate" in line or "careloom-cohort" in line for line in shuffle_inputs
    )


def test_safety_net_report_scans_person_once_and_has_no_window(plan_of):
    plan = plan_of("safety_net_eligibility")
    assert len(find_table_scans(plan, "person")) == 1 and "Window" not in plan


@pytest.mark.parametrize("name", ["screening_measure", "measure_monthly_backfill"])
def test_measure_scans_encounters_only_twice(plan_of, name):
    assert len(find_table_scans(plan_of(name), "patient_encounter")) == 2


@pytest.mark.parametrize(
    "name",
    [
        "screening_measure",
        "measure_monthly_backfill",
        "depression_remission_measure",
        "safety_net_eligibility",
        "panel_transfer",
        "visit_payer_correction",
    ],
)
def test_service_scans_use_patient_bloom_filter(plan_of, name):
    plan = plan_of(name)
    scans = find_table_scans(plan, "charges") + find_table_scans(
        plan, "patient_procedure"
    )
    assert scans and all(
        "might_contain" in find_parent_node(scan, plan) for scan in scans
    )
    assert "bloom_filter_agg" in plan and not re.findall(
        "LocalTableScan|ExistingRDD", plan
    )


def test_change_counts_do_not_rescan_tables(plan_of):
    plan = plan_of("panel_change_counts")
    assert (
        plan.count("CollectMetrics") == 2 and len(find_table_scans(plan, "person")) == 1
    )


@pytest.mark.parametrize("name", ["lab_charge_generation", "panel_transfer"])
def test_broadcast_semi_join_filters_encounters_before_any_exchange(plan_of, name):
    plan = plan_of(name)
    scan_stage_plan = plan.split(get_single_table_scan(plan, "patient_encounter"))[
        0
    ].rpartition("Exchange")[2]
    assert re.search(r"BroadcastHashJoin \[enc_id.*LeftSemi", scan_stage_plan)


@pytest.mark.parametrize("name", ["lab_worklist", "panel_last_visit"])
def test_encounter_scan_uses_bloom_filter_when_auto_broadcast_is_disabled(spark, name):
    session = create_large_extract_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = explain(STANDARD_RUNS[name](session, data_folder("sf0.001")))
    assert "might_contain" in find_parent_node(
        get_single_table_scan(plan, "patient_encounter"), plan
    )


def test_subtotals_expand_only_preaggregated_rows(plan_of):
    expand_inputs = re.findall(
        r"Expand .*\n(.*)", plan_of("charge_totals_by_payer_class")
    )
    assert all("HashAggregate(keys=[service_year" in line for line in expand_inputs)


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        (
            "latest_appointment",
            "appointments",
            "GreaterThanOrEqual(appt_date,20180101)",
        ),
        (
            "qualifying_diagnosis",
            "charges",
            "GreaterThanOrEqual(begin_date_of_service,20170515)",
        ),
        ("qualifying_diagnosis", "patient_procedure", "Not(EqualTo(delete_ind,Y))"),
        (
            "lab_worklist",
            "lab_order_tests",
            "GreaterThanOrEqual(enc_timestamp,2018-01-15",
        ),
    ],
)
def test_filters_are_pushed_down(plan_of, name, table, pushed):
    assert (
        pushed
        in get_single_table_scan(plan_of(name), table).partition("PushedFilters")[2]
    )


def test_changed_days_filter_is_pushed_down(spark):
    days_df = materialize(
        spark.range(99).selectExpr("DATE '2017-01-01' + int(id) AS day"), "days"
    )
    batch_df = days_df.where("day IN (DATE '2017-01-02', DATE '2017-04-01')")
    history_df = filter_to_changed_days(days_df, batch_df, "day")
    assert "In(day, [2017-01-02,2017-04-01])" in explain(history_df)
    assert history_df.count() == 2
    assert filter_to_changed_days(days_df, batch_df.limit(0), "day").isEmpty()


def test_measure_prunes_unused_columns_and_nested_fields(plan_of):
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan_of("measure_compliance")))
    assert "opt_item_1" in read_schemas
    assert not re.findall("note_text|last_name|policies|txt_total_score", read_schemas)


def test_filters_do_not_recompute_days_supply(plan_of):
    filtered_plan = plan_of("medication_days_covered")
    baseline_plan = plan_of("days_supply")
    assert filtered_plan.count("rx_refills") == baseline_plan.count("rx_refills")


def test_reference_audit_avoids_sorts_broadcasts_and_joins(plan_of):
    assert not re.findall("Sort|Broadcast|Join", plan_of("broken_reference_audit"))


def test_reference_audit_scales_partitions_with_row_count(spark, chart_of):
    small_chart = chart_of(
        person=[{"person_id": 0}], appointments=[{"person_id": n} for n in (-1, 5)]
    )
    ids_df = spark.range(3_000_000).toDF("person_id")
    persons_df = ids_df.crossJoin(broadcast(small_chart["person"].drop("person_id")))

    def run_audit():
        audit_df = broken_references(small_chart.with_tables(person=persons_df))
        assert collect_sorted_rows(audit_df) == [("appointments", "person_id", "-1", 1)]
        return audit_df

    partition_counts = re.findall(
        r"hashpartitioning\(value#\w+, (\d+)\)", capture_query_plans(run_audit)
    )
    assert min(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
