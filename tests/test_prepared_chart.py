"""Tests for the prepared chart: stored data, partitioning, bucketing and job result parity."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from careloom import Chart, Warehouse
from careloom.plans.diagnoses.reports import top_by_location
from careloom.plans.labs.lines import ordered_tests
from careloom.plans.measure.compliance import cohort
from careloom.plans.measure.queries import DEFAULT_SETTINGS
from careloom.plans.quality import preparing
from careloom.plans.quality.preparing import (
    ChartLayout,
    control_totals,
    prepare_chart,
    prepare_with_totals,
)
from careloom.sources import files
from careloom.sources.chart import PREPARED_TABLE_NAMES
from careloom.sources.layout import external_table_name
from tests.building import collect_by_key, collect_sorted_rows
from tests.comparing import assert_matches_sql, data_folder
from tests.failing import FailingWarehouse, Stopped, reopen_warehouse
from tests.planning import (
    capture_query_plans,
    create_large_extract_session,
    explain,
    sum_plan_metric,
)
from tests.test_sql_agreement import STANDARD_RUNS, get_reference_sql

JOBS = (
    "screening_measure",
    "safety_net_eligibility",
    "lab_charge_generation",
    "panel_transfer",
)
REPORTS = (
    "charge_totals_by_payer_class",
    "diagnosis_facts",
    "measure_compliance",
    "medication_run_out",
    "procedure_price_audit",
    "screening_results",
)
DAY = date(2018, 1, 15)


@pytest.fixture(scope="module")
def source(chart_of):
    service_dates = [" 20180115 ", "20180114", "", "20170231", None]
    charges = [
        {
            "charge_id": n,
            "person_id": 1,
            "source_id": n,
            "begin_date_of_service": day,
            "amt": 5,
        }
        | {
            "service_item_id": " bhc1",
            "icd9cm_code_id": "f32 ",
            "icd9cm_code_id_2": " ",
        }
        for n, day in enumerate(service_dates)
    ]
    orders = [
        None,
        {"act_class": "refr ", "ordered_date": " "},
        {"ordered_date": "20180115"},
    ]
    visits = [
        {
            "enc_id": n,
            "person_id": n,
            "enc_timestamp": datetime(2018, 1, 13 + n % 3, 23, 59),
        }
        | {"screening": form, "chart_orders": orders if n == 0 else None}
        for n, form in enumerate(
            [{"txt_score": " Positive"}, {"txt_score": " "}, {}, None] * 6
        )
    ]
    lab_tests = [
        {"order_test_id": v["enc_id"], "enc_timestamp": v["enc_timestamp"]}
        for v in visits
    ]
    return chart_of(
        charges=charges + charges[:1],
        patient_encounter=visits,
        lab_order_tests=lab_tests,
    )


@pytest.fixture(scope="module")
def daily(spark, source, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("it's prepared")))
    prepare_chart(source, warehouse, ChartLayout("day", 8))
    return warehouse


@pytest.fixture(scope="module")
def loaded(spark, messy_folder, tmp_path_factory) -> dict[str, Warehouse]:
    """Prepare the shared and messy datasets and return their warehouses keyed by source folder."""
    warehouses = {}
    for folder in (data_folder("sf0.01"), messy_folder):
        warehouses[folder] = Warehouse(spark, str(tmp_path_factory.mktemp("prepared")))
        prepare_chart(
            Chart.from_folder(spark, folder), warehouses[folder], ChartLayout("year", 2)
        )
    return warehouses


@pytest.fixture(scope="module")
def large(spark, loaded) -> tuple[Chart, Chart]:
    """Return raw and prepared charts for the shared dataset, with auto broadcast joins disabled."""
    session = spark.newSession()
    folder = data_folder("sf0.01")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    raw_chart = Chart.from_folder(session, folder)
    return raw_chart, raw_chart.prepared_in(Warehouse(session, loaded[folder].folder))


def collect_prepared_tables(warehouse: Warehouse) -> list[list[str]]:
    return [
        sorted(map(str, warehouse.read(table).collect()))
        for table in PREPARED_TABLE_NAMES.values()
    ]


def get_catalog_table_name(warehouse: Warehouse, table: str) -> str:
    warehouse.read(table)
    return external_table_name(
        *(
            files.qualify_path(warehouse.spark, path)
            for path in warehouse.folders(table)
        )
    )


def test_normalizes_codes_and_distinguishes_null_blank_and_invalid_dates(daily):
    date_col = "begin_date_of_service"
    charges_df = daily.read(PREPARED_TABLE_NAMES["charges"])
    assert collect_by_key(
        charges_df, "charge_id", date_col, f"{date_col}_unparsed", "copies"
    ) == {
        0: (DAY, None, 2),
        1: (date(2018, 1, 14), None, 1),
        2: (None, "", 1),
        3: (None, "20170231", 1),
        4: (None, None, 1),
    }
    codes = collect_sorted_rows(
        charges_df, "service_item_id", "icd9cm_code_id", "icd9cm_code_id_2"
    )
    assert set(codes) == {("BHC1", "F32", None)}

    encounters_df = daily.read(PREPARED_TABLE_NAMES["patient_encounter"])
    visits = collect_by_key(encounters_df, "enc_id", "screening", "chart_orders")
    assert [visits[n][0] for n in range(4)] == [("POSITIVE",), ("",), (None,), None]
    assert visits[0][1] == [None, ("REFR", *[None] * 4, " "), (*[None] * 4, DAY, None)]


def test_prepared_chart_exposes_declared_schema(source, daily):
    charges_df = source.prepared_in(daily)["charges"]
    assert charges_df.dtypes == source["charges"].dtypes
    service_dates = collect_by_key(charges_df, "charge_id", "begin_date_of_service")
    assert service_dates == dict(
        enumerate(["20180115", "20180114", "", "20170231", None])
    )


def test_control_totals_report_deduplicated_and_source_counts(daily):
    assert collect_sorted_rows(
        control_totals(daily).filter("table_name = 'charges'").drop("table_name")
    ) == [
        *(
            (label, 1, 1, 1, 1, 5)
            for label in ("(blank)", "(invalid)", "(null)", "2018-01-14")
        ),
        ("2018-01-15", 1, 2, 1, 1, 5),
    ]


def test_load_totals_match_control_totals_for_invalid_duplicate_and_missing_data(
    source, daily, warehouse
):
    totals_df = prepare_with_totals(source, warehouse, ChartLayout("day", 2))
    assert totals_df.schema == (published_df := control_totals(daily)).schema
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(published_df)


def test_load_publishes_nothing_when_reconciliation_fails(source, warehouse):
    def build_change_dropping_duplicates(name, typed_df, layout):
        return original_change_for(name, typed_df.distinct(), layout)

    original_change_for = preparing._change_for
    with (
        patch.object(preparing, "_change_for", build_change_dropping_duplicates),
        pytest.raises(
            preparing.ReconciliationError, match="1 days, first charges on 2018-01-15"
        ),
    ):
        prepare_with_totals(source, warehouse)
    assert not any(
        map(reopen_warehouse(warehouse).holds, PREPARED_TABLE_NAMES.values())
    )


def test_reconciliation_and_control_totals_share_scans(spark, empty_folder):
    def record_plan_and_get_first(df):
        fetch_plans.append(explain(df))
        return df.head()

    fetch_plans = []
    session = create_large_extract_session(spark)
    with patch.object(type(spark.range(0)), "first", record_plan_and_get_first):
        write_plans = capture_query_plans(
            lambda: STANDARD_RUNS["prepared_chart_load"](session, empty_folder)
        )
    scans = re.findall("FileScan .*", "".join([write_plans, *fetch_plans]))
    assert sum("appt_date_unparsed" in scan for scan in scans) == 1


def test_single_day_timestamp_filter_prunes_partitions(source, daily):
    chart = source.prepared_in(daily)
    for table, df in {
        "patient_encounter": chart.events("patient_encounter", DAY, DAY),
        "lab_order_tests": ordered_tests(chart, DAY, DAY),
    }.items():
        all_files = daily.read(PREPARED_TABLE_NAMES[table]).inputFiles()
        partition_files = [path for path in all_files if f"event_day={DAY}" in path]
        assert len(df.collect()) == 8
        assert (
            sum_plan_metric(df, "Scan", "numFiles")
            == len(partition_files)
            < len(all_files)
        )


def test_partition_has_one_sorted_file_per_bucket(loaded):
    all_files = (
        loaded[data_folder("sf0.01")].read(PREPARED_TABLE_NAMES["charges"]).inputFiles()
    )
    partition_files = [
        path.removeprefix("file:") for path in all_files if "event_year=2017" in path
    ]
    assert len(partition_files) == 2
    for path in partition_files:
        keys = pq.ParquetFile(path).read(["source_id"])[0].drop_null().to_pylist()
        assert keys == sorted(keys)


def test_table_with_skewed_encounter_key_is_bucketed_by_its_own_id(spark, daily):
    def get_bucket_columns(table: str) -> list[str]:
        name = get_catalog_table_name(daily, PREPARED_TABLE_NAMES[table])
        return [
            column.name for column in spark.catalog.listColumns(name) if column.isBucket
        ]

    assert get_bucket_columns("charges") == ["source_id"]
    assert get_bucket_columns("lab_order_tests") == ["order_test_id"]


def test_table_missing_from_catalog_is_reregistered_with_bucketing(spark, daily):
    table = PREPARED_TABLE_NAMES["charges"]
    rows_before = collect_sorted_rows(daily.read(table))
    spark.sql(f"DROP TABLE {get_catalog_table_name(daily, table)}")
    assert collect_sorted_rows(reopen_warehouse(daily).read(table)) == rows_before
    assert "Exchange" not in explain(daily.read(table).groupBy("source_id").count())


def test_bucketed_charge_encounter_join_avoids_shuffle_and_matches_raw_result(large):
    def join_charges_to_visits(chart: Chart):
        visits_df = chart.events("patient_encounter").select("enc_id", "location_id")
        charges_df = chart.events("charges").select("charge_id", "source_id").distinct()
        return charges_df.join(visits_df, col("source_id") == col("enc_id"))

    raw, prepared = map(join_charges_to_visits, large)
    assert "Exchange" in explain(raw) and "Exchange" not in explain(prepared)
    assert collect_sorted_rows(prepared) == collect_sorted_rows(raw) != []

    raw, prepared = (explain(top_by_location(chart, 2017)) for chart in large)
    assert (
        "hashpartitioning(enc_id" in raw and "hashpartitioning(enc_id" not in prepared
    )


def test_code_filters_are_pushed_down(large):
    raw_filters, prepared_filters = (
        " ".join(
            re.findall(
                r"PushedFilters: \[.*?\]", explain(cohort(chart, DEFAULT_SETTINGS))
            )
        )
        for chart in large
    )
    for predicate in (
        "EqualTo(rep_group,MED)",
        "EqualTo(uds_year,2017)",
        "EqualTo(uds_type,FQHC)",
    ):
        assert predicate in prepared_filters and predicate not in raw_filters


def test_table_override_takes_precedence_over_prepared_table(source, daily):
    chart = source.prepared_in(daily).with_tables(charges=source["charges"].limit(0))
    assert (
        chart.events("charges").isEmpty()
        and "copies" in chart.events("appointments").columns
    )


def test_jobs_match_reference_sql_on_prepared_chart(spark, loaded):
    def assert_job_matches_sql(name: str, folder: str) -> None:
        assert_matches_sql(
            STANDARD_RUNS[name](spark, folder), get_reference_sql(name), folder
        )

    def hide_raw_event_tables(chart: Chart) -> Chart:
        return Chart(
            spark, lambda name: None if name in PREPARED_TABLE_NAMES else chart[name]
        )

    charts = {
        folder: hide_raw_event_tables(Chart.from_folder(spark, folder)).prepared_in(
            warehouse
        )
        for folder, warehouse in loaded.items()
    }
    with (
        patch.object(Chart, "from_folder", lambda _, folder: charts[folder]),
        ThreadPoolExecutor(5) as pool,
    ):
        for future in [
            pool.submit(assert_job_matches_sql, name, path)
            for name in JOBS + REPORTS
            for path in charts
        ]:
            future.result()


def test_repeated_interrupted_and_rejected_loads_leave_tables_unchanged(source, daily):
    def build_change_dropping_charge(name, typed_df, layout):
        df = typed_df.filter("charge_id != 1") if name == "charges" else typed_df
        return original_change_for(name, df, layout)

    tables_before = collect_prepared_tables(daily)
    original_change_for = preparing._change_for
    prepare_chart(source, daily, ChartLayout("day", 8))
    with pytest.raises(Stopped):
        chart_without_charges = source.with_tables(charges=source["charges"].limit(0))
        prepare_chart(
            chart_without_charges,
            FailingWarehouse(daily, PREPARED_TABLE_NAMES["appointments"]),
        )
    with (
        patch.object(preparing, "_change_for", build_change_dropping_charge),
        pytest.raises(preparing.ReconciliationError, match="charges on 2018-01-14"),
    ):
        prepare_chart(source, daily)
    assert collect_prepared_tables(reopen_warehouse(daily)) == tables_before


def test_layout_scales_with_daily_volume():
    layouts = map(ChartLayout.suited_to, (0, 9_999, 10_000, 500_000_000))
    assert [(layout.period, layout.buckets) for layout in layouts] == [
        *[("month", 2)] * 2,
        ("day", 2),
        ("day", 256),
    ]
    with pytest.raises(ValueError, match="no layout"):
        ChartLayout("week", 4)
