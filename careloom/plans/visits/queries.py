"""Standard reports on visits and appointments over a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.extract import TODAY
from careloom.plans.visits import attendance, capture, sketches
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse


def appointment_kept_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report the percentage of past appointments that were kept, by location and month."""
    return attendance.compute_kept_rates(Chart.from_folder(spark, folder), TODAY)


def behavioural_care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each patient's behavioural services into episodes separated by long gaps."""
    return attendance.build_behavioural_episodes(
        Chart.from_folder(spark, folder), TODAY
    )


def visit_charge_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Match kept appointments and encounters to their charges to find unbilled care."""
    return capture.audit_charge_capture(Chart.from_folder(spark, folder), TODAY)


def approx_patient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store mergeable visit sketches and use them to estimate patients by location and month."""
    warehouse = Warehouse.scratch(spark)
    encounters_df = Chart.from_folder(spark, folder)["patient_encounter"]
    sketches.store_visit_summaries(encounters_df, warehouse, load=TODAY.isoformat())
    return sketches.estimate_patient_counts(warehouse)


def approx_active_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patients per provider and month over a trailing 24-month window."""
    chart = Chart.from_folder(spark, folder)
    first_month = date(TODAY.year - 2, TODAY.month, 1)
    return sketches.estimate_trailing_patients(chart, first_month, TODAY, months=24)
