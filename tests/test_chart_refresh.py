"""Tests that an incremental chart refresh matches a full load and rewrites only changed periods."""

import shutil
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from careloom import Chart, Warehouse
from careloom.cli import main
from careloom.functions.digests import checksum, hash_row
from careloom.plans.quality import refreshing
from careloom.plans.quality.preparing import (
    ChartLayout,
    ReconciliationError,
    control_totals,
    prepare_chart,
    compute_source_checksums,
)
from careloom.plans.quality.refreshing import refresh_chart
from careloom.sources.chart import PREPARED_TABLE_NAMES
from tests.building import collect_by_key, make_df, collect_sorted_rows
from tests.failing import FailingWarehouse, Stopped, reopen_warehouse
from tests.planning import capture_query_plans, explain, sum_plan_metric
from tests.test_prepared_chart import collect_prepared_tables

PREPARED_CHARGES_TABLE = PREPARED_TABLE_NAMES["charges"]
VISITS = [
    {"enc_id": n, "enc_timestamp": datetime(2018, 1, 10 + n)} for n in range(1, 8)
]
REPORT = ("event_day", "change", "rows_before", "rows_now")


def charge(record_id: int, service_date: str | None, **overrides) -> dict:
    ids = {"charge_id": record_id, "source_id": record_id}
    return (
        ids
        | {"begin_date_of_service": service_date, "icd9cm_code_id": "F32"}
        | overrides
    )


INITIAL_CHARGES = [
    *(charge(n, f"2018011{n}") for n in range(1, 6)),
    charge(6, ""),
    charge(7, None),
]

# 1 and 7 are unchanged; 2 moves its diagnosis, 3 is deleted, 4 is duplicated, 5 and 6 get new dates.
UPDATED_CHARGES = [
    INITIAL_CHARGES[0],
    charge(2, "20180112", icd9cm_code_id=None, icd9cm_code_id_2="F32"),
    *[INITIAL_CHARGES[3]] * 2,
    charge(5, "20180116"),
    charge(6, "20180116"),
    INITIAL_CHARGES[6],
]


@pytest.fixture(scope="module")
def first_load(spark, chart_of, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first")))
    source = chart_of(charges=INITIAL_CHARGES, patient_encounter=VISITS)
    prepare_chart(source, warehouse, ChartLayout("day", 2))
    return warehouse.folder


@pytest.fixture
def prepared(spark, first_load, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(shutil.copytree(first_load, tmp_path / "it's 100% prepared"))
    )


@pytest.fixture(scope="module")
def changed(chart_of) -> Chart:
    return chart_of(charges=UPDATED_CHARGES, patient_encounter=VISITS)


def test_row_hash_distinguishes_null_positions(spark):
    arrays = (
        None,
        [],
        [None],
        [{"x": None}],
        [{"x": "a"}],
        [None, {"x": "a"}],
        [{"x": "a"}, None],
    )
    string_pairs = (("a", None), (None, "a"), ("", "a"), (None, None))
    rows = [(*pair, array) for pair in string_pairs for array in arrays]
    df = make_df(spark, "a string, b string, c array<struct<x:string>>", rows)
    assert df.select(hash_row(df.schema)).distinct().count() == len(rows)


def test_checksum_includes_duplicates_without_overflow(spark):
    digests_df = make_df(spark, "digest bigint", [(2**63 - 1,)] * 4)
    assert digests_df.agg(checksum("digest")).first()[0] == 4 * (2**63 - 1)


def test_checksum_is_exact_sum_of_signed_digests(spark):
    values = [-(2**63), -(2**63), -1, 0, 2**22, 2**44 - 1, -(3**30), 7**22]
    digests_df = make_df(spark, "digest bigint", [(value,) for value in values])
    assert digests_df.agg(checksum("digest")).first()[0] == sum(values)


def test_dates_are_parsed_after_aggregation(chart_of):
    raw_dates = ["20180111", " 20180111", "", " ", "20180231", "soon", None]
    source = chart_of(
        charges=[charge(n, raw_date) for n, raw_date in enumerate(raw_dates)]
    )
    counts = collect_by_key(
        compute_source_checksums(source), "event_day", "source_rows"
    )
    assert counts == {"2018-01-11": 2, "(blank)": 2, "(invalid)": 2, "(null)": 1}
    plan_nodes = capture_query_plans(
        lambda: compute_source_checksums(source)
    ).splitlines()
    per_row_nodes = [node for node in plan_nodes if "digest" in node]
    assert per_row_nodes and not any("event_day" in node for node in per_row_nodes)


def test_file_listing_does_not_launch_one_task_per_partition(
    spark, chart_of, warehouse
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    days = [
        date(2017, 1, 1) + timedelta(n) for n in range(40 + 6 * sc.defaultParallelism)
    ]
    source = chart_of(
        charges=[charge(n, f"{day:%Y%m%d}") for n, day in enumerate(days)]
    )
    sc.setLocalProperty("spark.jobGroup.id", "many days")
    try:
        prepare_chart(source, warehouse, ChartLayout("day", 2))
        assert control_totals(warehouse).count() == len(days)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many days"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < len(days)


def test_refresh_detects_all_change_types_and_matches_full_load(
    prepared, changed, warehouse
):
    assert collect_sorted_rows(refresh_chart(changed, prepared), *REPORT) == [
        ("(blank)", "emptied", 1, 0),
        ("2018-01-12", "altered", 1, 1),
        ("2018-01-13", "emptied", 1, 0),
        ("2018-01-14", "altered", 1, 2),
        ("2018-01-15", "emptied", 1, 0),
        ("2018-01-16", "added", 0, 2),
    ]
    prepare_chart(changed, warehouse, ChartLayout("day", 2))
    assert collect_prepared_tables(
        reopen_warehouse(prepared)
    ) == collect_prepared_tables(warehouse)

    charge_dirs = prepared.folders(PREPARED_CHARGES_TABLE)
    assert refresh_chart(changed, prepared).isEmpty()
    assert reopen_warehouse(prepared).folders(PREPARED_CHARGES_TABLE) == charge_dirs


def test_refresh_preserves_unchanged_partitions_and_bucketing(spark, prepared, changed):
    snapshot_df = prepared.read(PREPARED_CHARGES_TABLE)
    encounter_dirs = prepared.folders(PREPARED_TABLE_NAMES["patient_encounter"])
    charge_dirs = set(prepared.folders(PREPARED_CHARGES_TABLE))
    refresh_chart(changed, prepared)
    assert charge_dirs & set(prepared.folders(PREPARED_CHARGES_TABLE)) == set(
        prepared.folders(PREPARED_CHARGES_TABLE, "2018-01-11")
    )
    assert prepared.folders(PREPARED_TABLE_NAMES["patient_encounter"]) == encounter_dirs
    assert collect_sorted_rows(snapshot_df, "charge_id") == [(n,) for n in range(1, 8)]

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    chart = changed.prepared_in(Warehouse(session, prepared.folder))
    day = date(2018, 1, 16)
    join_condition = col("source_id") == col("enc_id")
    joined_df = chart.events("charges").join(
        chart.events("patient_encounter"), join_condition
    )
    assert "Exchange" not in explain(joined_df)
    assert collect_sorted_rows(joined_df, "enc_id") == [
        (n,) for n in (1, 2, 4, 5, 6, 7)
    ]
    single_day_df = chart.events("charges", day, day)
    assert (
        len(single_day_df.collect()) == 2
        and sum_plan_metric(single_day_df, "Scan", "numPartitions") == 1
    )


def test_since_filter_defers_earlier_and_undated_rows_to_later_refresh(
    prepared, changed
):
    recent_df = refresh_chart(changed, prepared, since=date(2018, 1, 14))
    assert collect_sorted_rows(recent_df, "event_day") == [
        (f"2018-01-{day}",) for day in (14, 15, 16)
    ]
    assert collect_sorted_rows(prepared.read(PREPARED_CHARGES_TABLE), "charge_id") == [
        (n,) for n in (1, 2, 3, 4, 5, 6, 6, 7)
    ]
    remaining_df = refresh_chart(changed, prepared)
    assert collect_sorted_rows(remaining_df, "event_day") == [
        ("(blank)",),
        ("2018-01-12",),
        ("2018-01-13",),
    ]
    copies = collect_by_key(
        prepared.read(PREPARED_CHARGES_TABLE), "charge_id", "copies"
    )
    assert copies == {1: 1, 2: 1, 4: 2, 5: 1, 6: 1, 7: 1}


def test_since_filter_covers_whole_period_and_is_pushed_down(
    spark, empty_folder, messy_folder, warehouse
):
    prepare_chart(
        Chart.from_folder(spark, empty_folder), warehouse, ChartLayout("year", 2)
    )
    source = Chart.from_folder(spark, messy_folder)
    plans = capture_query_plans(
        lambda: refresh_chart(source, warehouse, since=date(2018, 1, 15))
    )
    expected_df = (
        source.events("charges", date(2018, 1, 1)).select("charge_id").distinct()
    )
    assert (
        collect_sorted_rows(warehouse.read(PREPARED_CHARGES_TABLE), "charge_id")
        == collect_sorted_rows(expected_df)
        != []
    )
    scans = [
        line for line in plans.splitlines() if "FileScan" in line and "link_id" in line
    ]
    assert scans and not any("PushedFilters: []" in scan for scan in scans)


def test_interrupted_or_unreconciled_refresh_leaves_tables_unchanged(prepared, changed):
    def drop_one_charge(*args):
        return original_stored_form(*args).filter("charge_id != 5")

    tables_before = collect_prepared_tables(prepared)
    original_stored_form = refreshing.stored_form
    with pytest.raises(Stopped):
        refresh_chart(changed, FailingWarehouse(prepared, PREPARED_CHARGES_TABLE))
    with (
        patch.object(refreshing, "stored_form", drop_one_charge),
        pytest.raises(ReconciliationError, match="charges on 2018-01-16"),
    ):
        refresh_chart(changed, prepared)
    assert collect_prepared_tables(reopen_warehouse(prepared)) == tables_before
    assert refresh_chart(changed, reopen_warehouse(prepared)).count() == 6


def test_refresh_command_can_empty_tables_but_requires_initial_load(
    prepared, empty_folder, warehouse
):
    main(["refresh", "--source", empty_folder, "--warehouse", prepared.folder])
    assert collect_prepared_tables(reopen_warehouse(prepared)) == [[]] * len(
        PREPARED_TABLE_NAMES
    )
    with pytest.raises(SystemExit, match="prepare it first"):
        main(["refresh", "--source", empty_folder, "--warehouse", warehouse.folder])
