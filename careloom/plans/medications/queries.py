"""Standard prescription reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from careloom.functions.numbers import percent_text
from careloom.operators.rates import rate_by_group, with_rate
from careloom.plans.extract import REPORT_YEAR, TODAY
from careloom.plans.medications import adherence
from careloom.plans.medications.supply import with_days_supply
from careloom.sources.chart import Chart


def days_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prescription's days' supply, or the reason it cannot be computed."""
    chart = Chart.from_folder(spark, folder)
    prescriptions = with_days_supply(chart["patient_medication"], chart)
    return prescriptions.select("uniq_id", "person_id", "status", "days_supply")


def rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of doses taken from each prescription's free-text pill count."""
    prescriptions = Chart.from_folder(spark, folder)["patient_medication"]
    label = percent_text("percent", symbol=True).alias("percent_label")
    dose_rates = with_rate(prescriptions, "doses_taken", "doses_due")
    return dose_rates.select("uniq_id", "percent", "percent_text", label)


def dose_rates_by_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patient's percentage of doses taken across all their valid pill counts."""
    prescriptions = Chart.from_folder(spark, folder)["patient_medication"]
    return rate_by_group(
        prescriptions, ["person_id"], "doses_taken", "doses_due", symbol=True
    )


def medication_days_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of days covered (PDC) per patient and drug in the report year."""
    return adherence.compute_days_covered(Chart.from_folder(spark, folder), REPORT_YEAR)


def medication_run_out(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the run-out date per patient and mood drug for refill outreach."""
    return adherence.compute_mood_drug_run_out(Chart.from_folder(spark, folder), TODAY)


def prescription_quality_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise prescription data quality, median days' supply and adherence per drug."""
    return adherence.summarise_quality_by_drug(Chart.from_folder(spark, folder))
