"""Predict the risk of a positive depression screening."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from careloom.functions.codes import clean_code, holds
from careloom.functions.days import age_on, day_literal, timestamp_to_date, parse_date
from careloom.operators.reshape import stack, unpivot_codes
from careloom.operators.running import prior_day_running_totals
from careloom.plans.facts import (
    MOOD_DIAGNOSIS_SETS,
    filter_mood_prescriptions,
    service_records,
)
from careloom.plans.masters import value_set_codes
from careloom.plans.measure.screenings import score_screenings
from careloom.plans.models.linear import fit_logistic
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

_HISTORY_COLUMNS = (
    "positives",
    "negatives",
    "behavioural_visits",
    "mood_diagnoses",
    "mood_drugs",
)


def score_screening_risk(
    chart: Chart, holdout_start: date, run_time: datetime
) -> DataFrame:
    """Train on screenings before ``holdout_start`` and assign the rest a ``score`` from 0 to 1.

    To avoid data leakage, features use only the patient's age and events both dated and entered
    before the screening date, which is the data available for outreach at the time.
    """
    screenings = score_screenings(chart["patient_encounter"], run_time)
    day = col("screen_date").alias("day")
    labels_df = screenings.select("enc_id", "person_id", "positive", day)
    birth_dates = chart["person"].select(
        "person_id", parse_date("date_of_birth").alias("born")
    )
    events = stack(
        [labels_df.select("person_id", "day"), *_get_history_events(chart, screenings)]
    )
    patient_days = prior_day_running_totals(events, "person_id", F.max).join(
        birth_dates, "person_id", "left"
    )

    features = _feature_columns()
    features_df = materialize(
        labels_df.join(patient_days, ["person_id", "day"])
        .withColumns(features)
        .select(*labels_df.columns, *features),
        "examples",
    )
    is_train = col("day") < day_literal(holdout_start)
    model = fit_logistic(features_df.filter(is_train), list(features), "positive")
    score = model.probability().alias("score")
    return features_df.filter(~is_train).select(
        "enc_id", "person_id", "positive", score
    )


def _get_history_events(chart: Chart, screenings: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per event type, dated by the later of the event and entry dates."""

    def select_events(df: DataFrame, event_date: Column, **flags: Column) -> DataFrame:
        day = greatest(event_date, timestamp_to_date("create_timestamp")).alias("day")
        return df.select(
            "person_id",
            day,
            *(flag.cast("int").alias(name) for name, flag in flags.items()),
        )

    mood_diagnoses = (
        service_records(chart)
        .filter("counts")
        .select("person_id", "service_date", "create_timestamp", "diagnoses")
        .transform(unpivot_codes, "diagnoses")
        .join(value_set_codes(chart, MOOD_DIAGNOSIS_SETS), "code", "left_semi")
    )
    visits = chart["patient_encounter"].filter(clean_code("rep_group") == "BH")
    mood_prescriptions = filter_mood_prescriptions(chart["patient_medication"], chart)
    positive = col("positive")
    occurred = lit(True)
    return [
        select_events(
            screenings, col("screen_date"), positives=positive, negatives=~positive
        ),
        select_events(
            visits, timestamp_to_date("enc_timestamp"), behavioural_visits=occurred
        ),
        select_events(mood_diagnoses, col("service_date"), mood_diagnoses=occurred),
        select_events(
            mood_prescriptions, parse_date("start_date"), mood_drugs=occurred
        ),
    ]


def _feature_columns() -> dict[str, Column]:
    age = age_on(col("born"), col("day"))
    age_flags = {"child": age < 18, "senior": age >= 65}
    positives = col("positives")
    negatives = col("negatives")
    return {
        "positive_rate": (positives + 1) / (positives + negatives + 5),
        **{f"any_{name}": (col(name) > 0).cast("double") for name in _HISTORY_COLUMNS},
        **{f"many_{name}": col(name) / (col(name) + 3) for name in _HISTORY_COLUMNS},
        **{name: holds(flag).cast("double") for name, flag in age_flags.items()},
    }
