"""Appointment kept rates and episodes of behavioural care."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, when

from careloom.functions.codes import is_not_deleted, is_yes
from careloom.functions.days import day_literal, format_month
from careloom.functions.numbers import percent_of_count, percent_text
from careloom.operators.reshape import with_subtotals
from careloom.plans.facts import (
    behavioural_care,
    booked_appointments,
    is_active_appointment,
)
from careloom.sources.chart import Chart


def compute_kept_rates(chart: Chart, today: date) -> DataFrame:
    """Compute the kept rate of past active appointments by location and month, with subtotals."""
    past_appointments_df = booked_appointments(
        chart, last=today - timedelta(days=1)
    ).filter(is_not_deleted())
    with_month_df = past_appointments_df.withColumn(
        "month", format_month(col("appt_date"))
    )
    agg_exprs = [
        count("*").alias("booked"),
        count_if(is_active_appointment()).alias("standing"),
        count_if(is_active_appointment() & is_yes("appt_kept_ind")).alias("kept"),
    ]
    return (
        with_subtotals(with_month_df, ["location_id", "month"], agg_exprs)
        .withColumn("percent", percent_of_count("kept", "standing"))
        .withColumn("percent_label", percent_text("percent", symbol=True))
    )


def build_behavioural_episodes(
    chart: Chart, today: date, max_gap_days: int = 90
) -> DataFrame:
    """Sessionise each patient's behavioural care days into episodes.

    A gap longer than ``max_gap_days`` starts a new episode. An episode is ``ongoing`` if care
    given ``today`` would still belong to it.
    """
    patient_window = Window.partitionBy("person_id").orderBy("day")
    is_same_episode = datediff("day", lag("day").over(patient_window)) <= max_gap_days
    return (
        behavioural_care(chart)
        .distinct()
        .withColumn("opens", when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_nbr", F.sum("opens").over(patient_window).cast("int"))
        .groupBy("person_id", "episode_nbr")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("care_days"),
        )
        .withColumn("ongoing", datediff(day_literal(today), "end_date") <= max_gap_days)
    )
