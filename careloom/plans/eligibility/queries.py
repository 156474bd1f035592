"""Standard runs of the safety-net reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.eligibility import assessment, income, reports
from careloom.plans.eligibility.settings import EligibilitySettings
from careloom.plans.extract import (
    OUTREACH_FIRST_DAY,
    OUTREACH_LAST_DAY,
    REPORT_YEAR,
    TODAY,
)
from careloom.sources.chart import Chart

DEFAULT_SETTINGS = EligibilitySettings(
    OUTREACH_FIRST_DAY, OUTREACH_LAST_DAY, run_day=TODAY
)


def safety_net_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Build the outreach report of patients eligible for assistance, sorted by call priority."""
    return reports.outreach_report(Chart.from_folder(spark, folder), DEFAULT_SETTINGS)


def latest_appointment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reportable patient's latest active appointment in the outreach period."""
    return assessment.latest_appointments(
        Chart.from_folder(spark, folder), DEFAULT_SETTINGS
    ).select("person_id", "appt_id", "appt_date", "begintime", "appt_kept_ind")


def qualifying_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Find each patient's latest qualifying diagnosis from a recent behavioural-health service."""
    return assessment.qualifying_diagnoses(
        Chart.from_folder(spark, folder), DEFAULT_SETTINGS
    )


def household_means_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test every person's current household income against the poverty guidelines."""
    persons = Chart.from_folder(spark, folder)["person"]
    return income.with_means_test(
        persons, DEFAULT_SETTINGS.run_day, DEFAULT_SETTINGS.schedule
    ).select(
        "person_id",
        "inc_eff_date",
        "inc_exp_date",
        "family_income",
        "family_size",
        "annual_income",
        "income_limit",
        "refused",
        "passes",
    )


def eligibility_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients by location and outcome (the first failed rule, or ``eligible``)."""
    return reports.funnel_report(Chart.from_folder(spark, folder), DEFAULT_SETTINGS)


def patients_by_income_band(spark: SparkSession, folder: str) -> DataFrame:
    """Count the report year's patients by income band and age group, with totals."""
    return reports.income_bands(
        Chart.from_folder(spark, folder), DEFAULT_SETTINGS, REPORT_YEAR
    )
