"""Parse tagged note text into columns and compute the blood pressure control measure."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, substring_index, when

from careloom.functions.days import is_in_date_range, get_year_bounds
from careloom.functions.numbers import percent_of_count
from careloom.functions.tags import TaggedField, extract_tagged_value
from careloom.operators.picking import latest_per_key
from careloom.operators.reshape import NONE, computed_once
from careloom.sources.chart import Chart

# The fields of the visit note template.
NOTE_FIELDS = {
    "reason": TaggedField("<reason>", "</reason>"),
    "weight": TaggedField("<weight>", "</weight>"),
    "plan": TaggedField("Plan:"),
    "bp": TaggedField("<bp>", "</bp>", remove_spaces=True),
    "bp_recheck": TaggedField("<bp>", "</bp>", remove_spaces=True, occurrence=2),
}

# Blood pressure is controlled when it is below both thresholds (mmHg).
SYSTOLIC_LIMIT = 140
DIASTOLIC_LIMIT = 90


def with_tagged_fields(
    df: DataFrame, text_col: str, fields: Mapping[str, TaggedField]
) -> DataFrame:
    """Add one column per field, each extracted from the full ``text_col``, without a shuffle."""
    columns = {
        name: extract_tagged_value(col(text_col), field)
        for name, field in fields.items()
    }
    return df.withColumns(columns)


def parse_visit_notes(chart: Chart) -> DataFrame:
    """Return encounters that have a note, with the template fields parsed into columns."""
    encounters = chart["patient_encounter"].filter(col("note_text").isNotNull())
    return with_tagged_fields(encounters, "note_text", NOTE_FIELDS)


def compute_blood_pressure_control(chart: Chart, year: int) -> DataFrame:
    """Compute the control rate per location from each patient's latest valid reading in ``year``.

    A valid recheck takes precedence over the first reading from the same visit.
    """
    is_controlled = coalesce(
        _is_controlled(col("bp_recheck")), _is_controlled(col("bp"))
    )
    return (
        parse_visit_notes(chart)
        .filter(is_in_date_range("enc_timestamp", *get_year_bounds(year)))
        .transform(computed_once, controlled=is_controlled)
        .filter(col("controlled").isNotNull())
        .select("person_id", "enc_timestamp", "enc_id", "location_id", "controlled")
        .transform(latest_per_key, ["person_id"], ["enc_timestamp", "enc_id"])
        .fillna(NONE, "location_id")
        .groupBy("location_id")
        .agg(count("*").alias("patients"), count_if("controlled").alias("controlled"))
        .withColumn("percent", percent_of_count("controlled", "patients"))
    )


def _is_controlled(reading: Column) -> Column:
    """Return whether a reading is controlled, or null if it is not formatted like ``120/80``."""
    systolic, diastolic = (
        substring_index(reading, "/", index).try_cast("int") for index in (1, -1)
    )
    is_controlled = (systolic < SYSTOLIC_LIMIT) & (diastolic < DIASTOLIC_LIMIT)
    return when(reading.rlike(r"\A[0-9]{2,3}/[0-9]{2,3}\z"), is_controlled)
