"""Patient mood disorder history from sources other than screenings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from careloom.functions.days import MIN_DATE, parse_date
from careloom.operators.reshape import stack, unpivot_codes
from careloom.plans.facts import (
    MOOD_DIAGNOSIS_SETS,
    filter_mood_prescriptions,
    problems,
    service_records,
)
from careloom.plans.masters import value_set_codes
from careloom.sources.chart import Chart
from careloom.sources.events import day_or_blank_default


def mood_diagnoses(chart: Chart) -> DataFrame:
    """Return ``person_id``, ``dx_date`` and ``code`` for every depression or bipolar diagnosis.

    Excludes reversals and charges for charted procedures, which the procedure record already
    covers. A blank service date defaults to ``MIN_DATE``.
    """
    is_primary_record = (
        col("counts") & (col("amount") >= 0) & col("billed_procedure_id").isNull()
    )
    service_diagnoses = (
        service_records(chart, blank_day=MIN_DATE)
        .filter(is_primary_record)
        .select("person_id", col("service_date").alias("dx_date"), "diagnoses")
    )
    return (
        stack([unpivot_codes(service_diagnoses, "diagnoses"), problems(chart)])
        .join(value_set_codes(chart, MOOD_DIAGNOSIS_SETS), "code", "left_semi")
        .select("person_id", "dx_date", "code")
    )


def mood_onsets(chart: Chart) -> DataFrame:
    """Return each diagnosed patient's earliest diagnosis date and the lowest code on that date.

    Both are null if none of the patient's diagnoses has a date.
    """
    onset_struct = struct(
        col("dx_date").alias("onset_date"), col("code").alias("onset_code")
    )
    return (
        mood_diagnoses(chart)
        .groupBy("person_id")
        .agg(F.min(when(col("dx_date").isNotNull(), onset_struct)).alias("onset"))
        .select("person_id", "onset.*")
    )


def birth_dates(chart: Chart) -> DataFrame:
    """Return each person's ``date_of_birth``, defaulting blank values to ``MIN_DATE``."""
    birth_date = parse_date("date_of_birth", blank=MIN_DATE)
    return chart["person"].select("person_id", birth_date.alias("date_of_birth"))


def patient_background(chart: Chart) -> DataFrame:
    """Compute each patient's birth, onset and first prescription dates in a single shuffle."""
    diagnoses = mood_diagnoses(chart).select(
        "person_id", col("dx_date").alias("onset_date")
    )
    prescriptions = filter_mood_prescriptions(
        chart.events("patient_medication"), chart
    ).select(
        "person_id",
        day_or_blank_default("start_date", MIN_DATE).alias("first_drug_date"),
    )
    date_cols = ("date_of_birth", "onset_date", "first_drug_date")
    return (
        stack([birth_dates(chart), diagnoses, prescriptions])
        .groupBy("person_id")
        .agg(*(F.min(name).alias(name) for name in date_cols))
    )
