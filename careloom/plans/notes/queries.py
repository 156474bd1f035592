"""Standard visit note reports that run against a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.extract import REPORT_YEAR
from careloom.plans.notes import fields
from careloom.sources.chart import Chart


def extract_tagged_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each visit note into one column per note template field."""
    notes = fields.parse_visit_notes(Chart.from_folder(spark, folder))
    return notes.select("enc_id", *fields.NOTE_FIELDS)


def note_blood_pressure_control(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's blood-pressure control rate from the readings in visit notes."""
    return fields.compute_blood_pressure_control(
        Chart.from_folder(spark, folder), REPORT_YEAR
    )
