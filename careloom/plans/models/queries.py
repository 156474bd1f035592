"""Standard model runs over a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.extract import NOW, REPORT_YEAR, TODAY
from careloom.plans.models.annual_charges import forecast_charges
from careloom.plans.models.no_shows import score_no_shows
from careloom.plans.models.screening_risk import score_screening_risk
from careloom.plans.models.segments import segment_patients
from careloom.sources.chart import Chart

# Classifiers train on records before this date and score records on or after it.
HOLDOUT_START_DATE = date(REPORT_YEAR, 7, 1)


def no_show_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the no-show probability of each recent appointment to prioritise reminders."""
    return score_no_shows(Chart.from_folder(spark, folder), HOLDOUT_START_DATE, TODAY)


def positive_screening_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each recent screening is positive to prioritise outreach."""
    return score_screening_risk(
        Chart.from_folder(spark, folder), HOLDOUT_START_DATE, NOW
    )


def annual_charge_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each patient's charges in the report year from prior years."""
    return forecast_charges(Chart.from_folder(spark, folder), REPORT_YEAR)


def patient_use_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patients by their mix of medical, behavioural, dental and ancillary visits."""
    return segment_patients(Chart.from_folder(spark, folder), REPORT_YEAR)
