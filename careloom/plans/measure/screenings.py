"""Score depression screenings and select the index screening that determines compliance."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from careloom.functions.codes import clean_code
from careloom.functions.days import day_literal, timestamp_to_date, timestamp_literal
from careloom.plans.measure.settings import MeasureSettings
from careloom.sources.chart import Chart

# Response codes for the first two PHQ-9 items.
SYMPTOM_PRESENT = (1, 2, 3)
SYMPTOM_ABSENT = 4


def read_screening_encounters(chart: Chart, since: date | None = None) -> DataFrame:
    """Read typed encounters, pruning the ``phq9`` struct to the two scored items."""
    scored_items = struct("phq9.opt_item_1", "phq9.opt_item_2")
    return chart.events("patient_encounter", since).withColumn("phq9", scored_items)


def score_screenings(encounters: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per screening with a status, up to ``run_time``. Supports streaming input."""
    screening_cols = (
        "screen_date",
        "status",
        "in_treatment",
        "create_timestamp",
        "positive",
    )
    return (
        with_screening_status(encounters.filter(_was_screened(run_time)), run_time)
        .filter(col("status").isNotNull())
        .select("enc_id", "person_id", "enc_timestamp", *screening_cols)
    )


def with_screening_status(encounters: DataFrame, run_time: datetime) -> DataFrame:
    """Add each encounter's screening ``status`` (null if not screened) and related columns.

    The status is the recorded text, and only ``POSITIVE`` counts as positive. Blank text
    invalidates the screening. Null text falls back to the PHQ-9 responses, which are part of the
    red-flag form. If that form is missing, they are treated as unanswered and therefore negative.
    """
    first_answer, second_answer = (
        when(col("red_flag").isNotNull(), col(f"phq9.{item}"))
        for item in ("opt_item_1", "opt_item_2")
    )
    recorded_status = col("screening.txt_score")
    status = (
        when(recorded_status.isNotNull(), clean_code(recorded_status))
        .when(
            first_answer.isin(*SYMPTOM_PRESENT) | second_answer.isin(*SYMPTOM_PRESENT),
            "POSITIVE",
        )
        .when(
            _denies_symptom(first_answer) & _denies_symptom(second_answer), "NEGATIVE"
        )
    )
    screening_cols = {
        "screen_date": timestamp_to_date("enc_timestamp"),
        "status": when(_was_screened(run_time), status),
        "in_treatment": col("red_flag.curr_trmt").eqNullSafe(1),
    }
    return encounters.withColumns(screening_cols).withColumn(
        "positive", col("status") == "POSITIVE"
    )


def screening_recency_struct() -> Column:
    """Build a screening struct ordered by timestamp, then encounter id, so max picks the latest."""
    return struct("enc_timestamp", "enc_id", "screen_date", "positive")


def index_screening_candidate(settings: MeasureSettings) -> Column:
    """Return ``screening_recency_struct`` on or after ``first_screening_day``, otherwise null."""
    return when(_in_period(settings), screening_recency_struct())


def index_screenings(chart: Chart, settings: MeasureSettings) -> DataFrame:
    """Return each patient's index screening: the latest one in the measure period."""
    return (
        read_screening_encounters(chart, settings.first_screening_day)
        .transform(score_screenings, settings.run_time)
        .groupBy("person_id")
        .agg(F.max(screening_recency_struct()).alias("latest"))
        .select("person_id", "latest.*")
    )


def screenings_with_index_flag(chart: Chart, settings: MeasureSettings) -> DataFrame:
    """Return all scored screenings, with ``is_index`` flagging each patient's index screening."""
    index_flags = index_screenings(chart, settings).select(
        "enc_id", lit(True).alias("is_index")
    )
    # Join on the encounter id to avoid data skew from patients with very many screenings.
    return (
        score_screenings(chart["patient_encounter"], settings.run_time)
        .join(index_flags, "enc_id", "left")
        .fillna(False, "is_index")
    )


def _was_screened(run_time: datetime) -> Column:
    return col("screening").isNotNull() & (
        col("enc_timestamp") <= timestamp_literal(run_time)
    )


def _in_period(settings: MeasureSettings) -> Column:
    return col("screen_date") >= day_literal(settings.first_screening_day)


def _denies_symptom(answer: Column) -> Column:
    return answer.isNull() | (answer == SYMPTOM_ABSENT)
