"""Standard insurance reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.coverage import correction, policies, reports
from careloom.plans.extract import HISTORY_START, NOW, TODAY
from careloom.plans.facts import booked_appointments
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse


def coverage_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the coverage types the patient had on each appointment date."""
    chart = Chart.from_folder(spark, folder)
    appointments = booked_appointments(chart).select(
        "appt_id", "person_id", "appt_date"
    )
    return policies.with_coverage_flags(
        appointments, chart, "appt_date", row_id="appt_id"
    )


def coverage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each patient's policies into continuous coverage spans, with the gaps between them."""
    return policies.insured_spans(Chart.from_folder(spark, folder))


def coverage_member_months(spark: SparkSession, folder: str) -> DataFrame:
    """Count each payer class's members by month, with those who joined and left."""
    return reports.member_months(Chart.from_folder(spark, folder), HISTORY_START, TODAY)


def uninsured_charge_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total the charges for uninsured patients by month and location."""
    return reports.uninsured_care(Chart.from_folder(spark, folder))


def visit_payer_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Correct each visit's payer from the coverage in effect, and list the visits to rebill."""
    chart = Chart.from_folder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    return correction.correct_payers(chart, warehouse, NOW).drop(
        "correction_nbr", "queued_at"
    )
