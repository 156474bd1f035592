"""Standard screening measure queries over a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.extract import NOW, OUTREACH_LAST_DAY, REPORT_YEAR
from careloom.plans.measure import compliance, history, reports, screenings
from careloom.plans.measure.job import run_screening_measure
from careloom.plans.measure.remission import run_remission_measure
from careloom.plans.measure.settings import MeasureSettings
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse

DEFAULT_SETTINGS = MeasureSettings(period_start=date(REPORT_YEAR, 1, 1), run_time=NOW)


def screening_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each eligible patient's screening and follow-up, and write to the detail table."""
    chart = Chart.from_folder(spark, folder)
    return run_screening_measure(chart, Warehouse.scratch(spark), DEFAULT_SETTINGS)


def depression_remission_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate remission one year after a high score, and write to the detail table."""
    chart = Chart.from_folder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    index_period = date(REPORT_YEAR - 2, 11, 1), date(REPORT_YEAR - 1, 10, 31)
    return run_remission_measure(chart, warehouse, index_period, REPORT_YEAR, NOW)


def measure_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """List the patients in the measure cohort, with their first medical visit and age."""
    return compliance.cohort(Chart.from_folder(spark, folder), DEFAULT_SETTINGS)


def screening_results(spark: SparkSession, folder: str) -> DataFrame:
    """Score every screening and flag each patient's index screening."""
    return screenings.screenings_with_index_flag(
        Chart.from_folder(spark, folder), DEFAULT_SETTINGS
    ).select(
        "enc_id",
        "person_id",
        "screen_date",
        "status",
        "positive",
        "in_treatment",
        "is_index",
    )


def diagnosis_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each patient was first diagnosed with depression or bipolar disorder."""
    return history.mood_onsets(Chart.from_folder(spark, folder))


def measure_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Show which of the four exclusion rules apply to each cohort patient."""
    return compliance.exclusions(
        Chart.from_folder(spark, folder), DEFAULT_SETTINGS
    ).select(
        "person_id",
        "screen_date",
        "anchor_date",
        *compliance.EXCLUSION_RULES,
        "excluded"
    )


def measure_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return each positive index screening with its same-day follow-up route, if any."""
    positives = compliance.positives_with_follow_up(
        Chart.from_folder(spark, folder), DEFAULT_SETTINGS
    )
    return positives.select("person_id", "screen_date", "route", "follow_up_date")


def measure_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort patient's outcome and supporting evidence, for chart audits."""
    return compliance.outcomes(
        Chart.from_folder(spark, folder), DEFAULT_SETTINGS
    ).select(
        "person_id",
        "first_visit",
        "onset_date",
        "screen_date",
        "positive",
        "route",
        "outcome",
    )


def measure_rates_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Report the compliance rate of each primary-care provider and of the network."""
    return reports.rates_by_provider(Chart.from_folder(spark, folder), DEFAULT_SETTINGS)


def measure_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the year-to-date measure as of each month end."""
    return reports.monthly_rates(Chart.from_folder(spark, folder), DEFAULT_SETTINGS)


def positive_screening_time_to_care(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time from each positive screening to the next behavioural service."""
    return reports.time_to_care(Chart.from_folder(spark, folder), NOW)


def screening_gap_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the patients with an upcoming appointment who are due for a screening."""
    return reports.screening_gaps(
        Chart.from_folder(spark, folder), NOW, OUTREACH_LAST_DAY
    )
