"""Predict appointment no-shows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    substring,
    upper,
    weekday,
)

from careloom.functions.codes import holds
from careloom.functions.days import age_on, day_literal, timestamp_to_date, parse_date
from careloom.operators.running import prior_day_running_totals
from careloom.plans.coverage.policies import COVERAGE_CLASSES, with_coverage_flags
from careloom.plans.facts import booked_appointments, is_active_appointment
from careloom.plans.masters import master_list_items
from careloom.plans.measure.follow_up import BEHAVIOURAL_EVENT_PREFIX
from careloom.plans.models.linear import fit_logistic
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize


def score_no_shows(chart: Chart, holdout_start: date, as_of_date: date) -> DataFrame:
    """Train on appointments before ``holdout_start`` and score the rest for no-show risk.

    The actual outcome, ``missed``, is returned alongside ``probability`` for model evaluation.
    """
    features = _feature_columns()
    features_df = materialize(
        _build_appointment_history(chart, as_of_date)
        .withColumns(features)
        .select("appt_id", "day", "missed", *features),
        "examples",
    )
    is_train = col("day") < day_literal(holdout_start)
    model = fit_logistic(features_df.filter(is_train), list(features), "missed")
    probability = model.probability().alias("probability")
    return features_df.filter(~is_train).select("appt_id", "missed", probability)


def _build_appointment_history(chart: Chart, as_of_date: date) -> DataFrame:
    """Join past appointments that have an outcome to the patient's history before that day."""
    has_outcome = is_active_appointment() & col("appt_kept_ind").isin("Y", "N")
    appointments = (
        booked_appointments(chart, last=as_of_date - timedelta(1))
        .filter(has_outcome)
        .withColumnRenamed("appt_date", "day")
        .withColumn("missed", col("appt_kept_ind") == "N")
    )
    outcomes = appointments.select(
        "person_id",
        "day",
        col("missed").cast("int").alias("misses"),
        (~col("missed")).cast("int").alias("attendances"),
    )
    birth_dates = chart["person"].select(
        "person_id", parse_date("date_of_birth").alias("born")
    )
    histories = prior_day_running_totals(outcomes, "person_id").join(
        birth_dates, "person_id", "left"
    )
    patient_days = with_coverage_flags(
        materialize(histories, "histories"), chart, "day", "day"
    )
    events = master_list_items(chart, "event_id", event_name=upper("description"))
    return appointments.join(patient_days, ["person_id", "day"]).join(
        events, "event_id", "left"
    )


def _feature_columns() -> dict[str, Column]:
    lead_days = greatest(datediff("day", timestamp_to_date("create_timestamp")), lit(0))
    age = age_on(col("born"), col("day"))
    hour = substring("begintime", 1, 2).try_cast("int")
    misses = col("misses")
    attendances = col("attendances")
    flags = {
        "child": age < 18,
        "young_adult": age.between(18, 34),
        "senior": age >= 65,
        "uninsured": ~greatest(*COVERAGE_CLASSES),
        "behavioural": col("event_name").startswith(BEHAVIOURAL_EVENT_PREFIX),
        "monday": weekday("day") == 0,
        "early": hour < 9,
        "late": hour.between(16, 23),
    }
    return {
        "log_lead_days": log1p(lead_days),
        "lead_months": least(lead_days / 30, lit(6)),
        "log_misses": log1p(misses),
        "log_attendances": log1p(attendances),
        "miss_rate": (misses + 1) / (misses + attendances + 5),
        **{name: holds(flag).cast("double") for name, flag in flags.items()},
    }
