"""Rates, trends and worklists built on the screening measure."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    last_day,
    lit,
    make_date,
    unix_date,
)

from careloom.functions.codes import holds
from careloom.functions.days import age_on, day_literal, parse_date
from careloom.functions.numbers import percent_of_count, percent_text
from careloom.operators.picking import earliest_per_key
from careloom.operators.reshape import ALL, NONE, stack
from careloom.plans.facts import (
    behavioural_care,
    booked_appointments,
    is_excluded_from_reports,
    is_active_appointment,
)
from careloom.plans.masters import master_list_items
from careloom.plans.measure.compliance import monthly_outcomes, outcomes
from careloom.plans.measure.screenings import score_screenings
from careloom.plans.measure.settings import MINIMUM_AGE, MeasureSettings
from careloom.sources.chart import Chart

REPORTED_OUTCOMES = ("compliant", "not_screened", "no_follow_up")


def rates_by_provider(chart: Chart, settings: MeasureSettings) -> DataFrame:
    """Compute the compliance rate per primary-care provider and for the whole network."""
    providers = chart["person"].select("person_id", "primarycare_prov_id")
    group_keys = array(coalesce("primarycare_prov_id", lit(NONE)), lit(ALL))
    patients = (
        outcomes(chart, settings)
        .filter(~col("excluded"))
        .join(providers, "person_id", "left")
        .select(explode(group_keys).alias("provider_id"), "outcome")
    )
    total_placeholder = chart.spark.range(1, numPartitions=1).select(
        lit(ALL).alias("provider_id")
    )
    provider_names = master_list_items(
        chart, "provider_id", provider_name=col("description")
    )
    return (
        stack([patients, total_placeholder])
        .groupBy("provider_id")
        .agg(count("outcome").alias("patients"), *_count_outcomes(*REPORTED_OUTCOMES))
        .join(provider_names, "provider_id", "left")
        .select("provider_id", "provider_name", "patients", *REPORTED_OUTCOMES)
        .withColumn("percent", percent_of_count("compliant", "patients"))
        .withColumn("percent_label", percent_text("percent", symbol=True))
    )


def monthly_rates(chart: Chart, settings: MeasureSettings) -> DataFrame:
    """Compute the year-to-date measure as of each month end in the report year."""
    month_end = last_day(make_date(lit(int(settings.uds_year)), "id", lit(1)))
    month_spine = chart.spark.range(1, 13, numPartitions=1).select(
        month_end.alias("month_end")
    )
    return (
        stack([monthly_outcomes(chart, settings), month_spine])
        .groupBy("month_end")
        .agg(
            count("outcome").alias("cohort"),
            *_count_outcomes("excluded", *REPORTED_OUTCOMES),
        )
        .withColumn("measured", col("cohort") - col("excluded"))
        .withColumn("percent", percent_of_count("compliant", "measured"))
        .drop("measured")
    )


def time_to_care(chart: Chart, run_time: datetime, horizon_days: int = 90) -> DataFrame:
    """Compute days to behavioural care and care days within the horizon per positive screening.

    Screening and care dates are unioned into one timeline per patient and evaluated with window
    functions, which avoids a range join between each screening and every later service.
    """
    positives = score_screenings(chart["patient_encounter"], run_time).filter(
        "positive"
    )
    care_events = behavioural_care(chart).filter(
        col("day") <= day_literal(run_time.date())
    )
    timeline = stack(
        [
            positives.select(
                "person_id", col("screen_date").alias("day"), "screen_date"
            ),
            care_events.withColumn("care_date", col("day")),
        ]
    )
    descending_window = Window.partitionBy("person_id").orderBy(desc("day"))
    care_metrics = (
        timeline.groupBy("person_id", unix_date("day").alias("day"))
        .agg(
            F.max("screen_date").alias("screen_date"),
            F.max("care_date").alias("care_date"),
        )
        .select(
            "person_id",
            "screen_date",
            F.min("care_date").over(descending_window).alias("first_care_date"),
            count("care_date")
            .over(descending_window.rangeBetween(-horizon_days, 0))
            .alias("care_days"),
        )
    )
    return positives.join(care_metrics, ["person_id", "screen_date"]).select(
        "enc_id",
        "person_id",
        "screen_date",
        "first_care_date",
        datediff("first_care_date", "screen_date").alias("days_to_care"),
        col("care_days").alias(f"care_days_{horizon_days}"),
    )


def screening_gaps(chart: Chart, run_time: datetime, end_date: date) -> DataFrame:
    """List patients booked from the run date to ``end_date`` with no screening in the past year."""
    run_date = day_literal(run_time.date())
    active_appointments = booked_appointments(chart, run_time.date(), end_date).filter(
        is_active_appointment()
    )
    upcoming = active_appointments.select(
        "person_id", "appt_id", "appt_date", "begintime", "location_id"
    )
    order_cols = ["appt_date", col("begintime").isNull(), "begintime", "appt_id"]
    is_below_min_age = holds(
        age_on(parse_date("date_of_birth"), run_date) < MINIMUM_AGE
    )
    latest_screenings = (
        score_screenings(chart["patient_encounter"], run_time)
        .groupBy("person_id")
        .agg(F.max("screen_date").alias("last_screen_date"))
    )
    return (
        earliest_per_key(upcoming, ["person_id"], order_cols)
        .join(
            chart["person"].filter(~is_excluded_from_reports() & ~is_below_min_age),
            "person_id",
        )
        .join(latest_screenings, "person_id", "left")
        .filter(~holds(col("last_screen_date") >= add_months(run_date, -12)))
        .select("person_id", "appt_id", "appt_date", "location_id", "last_screen_date")
    )


def _count_outcomes(*names: str) -> list[Column]:
    return [count_if(col("outcome") == name).alias(name) for name in names]
