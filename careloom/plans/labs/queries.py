"""Standard lab billing runs and reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from careloom.functions.codes import first_matching_label
from careloom.plans.extract import NOW
from careloom.plans.labs import catalog, claims, job, lines, outputs, reports
from careloom.plans.labs.outputs import LINE_KEY
from careloom.plans.labs.settings import LabSettings
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse

DEFAULT_SETTINGS = LabSettings(run_time=NOW)

# A dry run of yesterday's billing at a single location.
DRY_RUN_SETTINGS = LabSettings(
    run_time=NOW,
    day_offset=-1,
    location_id="8fe05b5e-d819-4f21-9141-2c6e491f3049",
    dry_run=True,
    logging=False,
)


def _run_billing_job(
    spark: SparkSession, folder: str, settings: LabSettings
) -> tuple[Chart, Warehouse]:
    chart = Chart.from_folder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    job.run_lab_billing(chart, warehouse, settings)
    return chart, warehouse


def lab_charge_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Bill today's collected tests and return all posted and quarantined lines."""
    _, warehouse = _run_billing_job(spark, folder, DEFAULT_SETTINGS)
    return job.read_stored_lines(warehouse).select(
        *LINE_KEY,
        "person_id",
        "enc_id",
        "service_item_id",
        "amount",
        "error",
        "charged",
        "uniq_id"
    )


def lab_procedure_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Bill today's tests and return the priced and coded procedures added to the chart."""
    _, warehouse = _run_billing_job(spark, folder, DEFAULT_SETTINGS)
    posted = warehouse.read(outputs.PROCEDURES)
    metadata_columns = (
        "service_item_lib_id",
        "created_by",
        "create_timestamp",
        "run_nbr",
    )
    return posted.drop("payer_id", *claims.SENDER, *metadata_columns)


def lab_pending_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Bill today's tests and return the pending charges for the billing system."""
    _, warehouse = _run_billing_job(spark, folder, DEFAULT_SETTINGS)
    return warehouse.read(outputs.PENDING_CHARGES).drop("service_date")


def lab_claim_export(spark: SparkSession, folder: str) -> DataFrame:
    """Bill today's tests, export their charges as claim documents, and read the lines back."""
    _, warehouse = _run_billing_job(spark, folder, DEFAULT_SETTINGS)
    export_path = claims.export_claims(warehouse, DEFAULT_SETTINGS.service_date)
    return claims.claim_lines(claims.read_claims(spark, export_path))


def lab_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Bill today's tests and return the audit log, including each line's generated IDs."""
    _, warehouse = _run_billing_job(spark, folder, DEFAULT_SETTINGS)
    return warehouse.read(outputs.AUDIT_LOG).drop("run_nbr")


def lab_dry_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run yesterday's billing at one location and return its only output, the audit log."""
    _, warehouse = _run_billing_job(spark, folder, DRY_RUN_SETTINGS)
    audit_log = warehouse.read(outputs.AUDIT_LOG)
    return audit_log.drop("uniq_id", "charge_id", "run_time", "error_code", "run_nbr")


def lab_encounter_billable_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Bill today's tests, merge the flags into the encounter table, and report changes per row."""
    chart, warehouse = _run_billing_job(spark, folder, DEFAULT_SETTINGS)
    job.merge_billing(chart, warehouse, "patient_encounter")
    before = chart["patient_encounter"].select(
        "enc_id", col("billable_ind").alias("flag_before")
    )
    changes = (
        warehouse.read(outputs.ENCOUNTER_FLAGS)
        .join(before, "enc_id")
        .withColumn("changed", ~col("billable_ind").eqNullSafe(col("flag_before")))
        .select("enc_id", "changed", "new_charges", "new_amount")
    )
    return (
        warehouse.read("patient_encounter")
        .select("enc_id", "billable_ind")
        .join(changes, "enc_id", "left")
        .fillna({"changed": False, "new_charges": 0, "new_amount": 0})
    )


def lab_test_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Bill today's tests, merge their charge IDs into the queue, and return each test's state."""
    chart, warehouse = _run_billing_job(spark, folder, DEFAULT_SETTINGS)
    job.merge_billing(chart, warehouse, "lab_order_tests")
    attempts = (
        job.read_stored_lines(warehouse)
        .groupBy("order_test_id")
        .agg(
            count("uniq_id").alias("posted_lines"),
            min_by("uniq_id", "line_nbr").alias("first_procedure_id"),
        )
    )
    state_conditions = {
        "failed": col("posted_lines") == 0,
        "single": col("posted_lines") == 1,
        "multiple": col("posted_lines") > 1,
        "already_stamped": col("charge_id").isNotNull(),
    }
    return (
        warehouse.read("lab_order_tests")
        .select("order_test_id", "charge_id")
        .distinct()
        .join(attempts, "order_test_id", "left")
        .select(
            "order_test_id",
            first_matching_label(state_conditions, otherwise="untouched").alias(
                "state"
            ),
            coalesce("posted_lines", lit(0)).alias("posted_lines"),
            "charge_id",
            "first_procedure_id",
        )
    )


def lab_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the tests that today's billing run would process."""
    return lines.worklist(Chart.from_folder(spark, folder), DEFAULT_SETTINGS).select(
        "order_test_id",
        "person_id",
        "enc_id",
        *catalog.TEST_TYPE_KEY,
        "enc_location_id"
    )


def lab_service_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Expand pending tests from all service dates into service lines at today's prices."""
    chart = Chart.from_folder(spark, folder)
    pending = lines.pending_tests(chart, DEFAULT_SETTINGS.rules)
    tests = pending.select(
        "order_test_id", "service_date", *catalog.TEST_TYPE_KEY
    ).distinct()
    return catalog.with_catalog_lines(
        tests, catalog.lab_catalog(chart, DEFAULT_SETTINGS)
    ).select(
        *LINE_KEY, "service_date", "group_name", "service_item_id", "amount", "error"
    )


def lab_billability(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether the clinic can bill each ordered test, based on its lab and payer."""
    chart = Chart.from_folder(spark, folder)
    tests = lines.ordered_tests(chart).select(
        "order_test_id", "person_id", "enc_id", "lab_id"
    )
    enriched_tests = lines.with_encounter(tests.distinct(), chart)
    return lines.with_billability(enriched_tests, chart, DEFAULT_SETTINGS.rules).select(
        "order_test_id",
        "provider_id",
        "location_id",
        "primary_payer_id",
        "medicare_override",
        "is_billable",
    )


def lab_diagnosis_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each test's four highest-numbered diagnoses into the claim's diagnosis columns."""
    chart = Chart.from_folder(spark, folder)
    tests = chart["lab_order_tests"].select("order_test_id", "diagnoses")
    flattened = lines.with_diagnosis_slots(tests, chart)
    return flattened.select("order_test_id", *lines.DX_SLOTS, "dx_library").distinct()


def lab_backlog_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the backlog of unprocessed tests by lab, age band and cause."""
    return reports.backlog_aging(Chart.from_folder(spark, folder), DEFAULT_SETTINGS)


def lab_crosswalk_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the test codes whose missing mapping, bundle contents or price blocks pending tests."""
    return reports.crosswalk_gaps(Chart.from_folder(spark, folder), DEFAULT_SETTINGS)
