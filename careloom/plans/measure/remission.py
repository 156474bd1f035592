"""Depression remission measure: check for a low PHQ-9 score one year after a high score."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, trim, when

from careloom.functions.codes import first_matching_label, holds
from careloom.functions.days import (
    age_on,
    day_literal,
    timestamp_to_date,
    timestamp_literal,
)
from careloom.operators.pruning import filter_by_keys
from careloom.plans.measure.history import birth_dates, mood_onsets
from careloom.plans.measure.job import build_detail_change
from careloom.plans.measure.settings import MINIMUM_AGE
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize, temporary_table
from careloom.sources.warehouse import Warehouse, replace

MEASURE_NAME = "depression_remission"
REPORT_TYPE = "all"
EVIDENCE_TABLE = "remission_evidence"

# Maximum PHQ-9 total, and the exclusive thresholds for a high score and for remission.
MAX_SCORE, HIGH_ABOVE, REMISSION_BELOW = 27, 9, 5

# Reassessment window in days after the index date: one year +/- 60 days.
FOLLOW_UP_DAYS = (305, 425)


def run_remission_measure(
    chart: Chart,
    warehouse: Warehouse,
    index_period: tuple[date, date],
    report_year: int,
    run_time: datetime,
) -> DataFrame:
    """Write the measure to the detail and evidence tables, and return the stored evidence.

    A run overwrites only the rows for this measure, run date and report year.
    """
    if index_period[0] > index_period[1]:
        raise ValueError("the index period ends before it starts")
    chart.require(
        "patient_encounter", "person", "patient_procedure", "charges", "code_tables"
    )
    with temporary_table(
        remissions(chart, index_period, run_time), "remissions"
    ) as evidence:
        detail_change = build_detail_change(
            evidence, MEASURE_NAME, run_time, str(report_year), REPORT_TYPE
        )
        warehouse.publish(
            detail_change, replace(EVIDENCE_TABLE, evidence, detail_change.part)
        )
    return warehouse.read(EVIDENCE_TABLE, detail_change.part)


def remissions(
    chart: Chart, index_period: tuple[date, date], run_time: datetime
) -> DataFrame:
    """Return each patient's index score, latest follow-up score and outcome.

    The index is the first high score in the period on or after the mood diagnosis. Scores are
    pre-aggregated by day, which limits each window partition to one row per date. Diagnoses are
    read only for patients with a high score.
    """
    day = col("day")
    patient_window = Window.partitionBy("person_id")
    is_index_candidate = day.between(*map(day_literal, index_period)) & (
        day >= col("onset_date")
    )
    is_follow_up = datediff(day, "index.day").between(*FOLLOW_UP_DAYS)
    follow_up_score = col("follow_up.score")
    outcome_rules = {
        "not_reassessed": follow_up_score.isNull(),
        "remission": follow_up_score < REMISSION_BELOW,
    }
    scores = materialize(_daily_scores(chart, index_period[0], run_time), "scores")
    onsets = filter_by_keys(
        mood_onsets(chart), scores.dropna(subset="first_high"), "person_id"
    )
    return (
        scores.join(onsets, "person_id")
        .withColumn(
            "index",
            F.min(when(is_index_candidate, col("first_high"))).over(patient_window),
        )
        .filter(col("index").isNotNull())
        .groupBy("person_id", "index")
        .agg(F.max(when(is_follow_up, col("latest"))).alias("follow_up"))
        .join(birth_dates(chart), "person_id", "left")
        .filter(~holds(age_on(col("date_of_birth"), col("index.day")) < MINIMUM_AGE))
        .select(
            "person_id",
            col("index.day").alias("index_date"),
            col("index.score").alias("index_score"),
            col("follow_up.day").alias("follow_up_date"),
            follow_up_score.alias("follow_up_score"),
            first_matching_label(outcome_rules, otherwise="no_remission").alias(
                "measure_details"
            ),
            holds(outcome_rules["remission"]).cast("int").alias("compliant"),
        )
    )


def _daily_scores(chart: Chart, since: date, run_time: datetime) -> DataFrame:
    score_text = trim("phq9.txt_total_score")
    score_struct = struct("enc_timestamp", "enc_id", "day", "score")
    return (
        chart.events("patient_encounter", since, run_time.date())
        .filter(
            (col("enc_timestamp") <= timestamp_literal(run_time))
            & score_text.rlike(r"\A[0-9]{1,2}\z")
        )
        .withColumns(
            {
                "day": timestamp_to_date("enc_timestamp"),
                "score": score_text.try_cast("int"),
            }
        )
        .filter(col("score") <= MAX_SCORE)
        .groupBy("person_id", "day")
        .agg(
            F.min(when(col("score") > HIGH_ABOVE, score_struct)).alias("first_high"),
            F.max(score_struct).alias("latest"),
        )
    )
