"""Membership counts and the cost of uninsured care."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    sequence,
    trunc,
    when,
)

from careloom.functions.days import day_literal, month_start
from careloom.functions.numbers import MONEY_TOTAL_TYPE, sum_where
from careloom.operators.reshape import NONE
from careloom.operators.spans import END, START, point_in_time_join, month_spans
from careloom.plans.coverage.policies import active_policies, insured_spans
from careloom.plans.facts import billed_charges
from careloom.sources.chart import Chart


def member_months(chart: Chart, start_month: date, end_date: date) -> DataFrame:
    """Count members per payer class on the first of each month, with members gained and lost.

    Memberships are aggregated by start and end month before being exploded into individual
    months, so the work does not grow with the length of the reporting period.
    """
    previous_month = (start_month - timedelta(days=1)).replace(day=1)
    keys = ["person_id", "financial_class"]
    month = col("month")
    return (
        month_spans(active_policies(chart), keys, previous_month, end_date)
        .groupBy("financial_class", START, END)
        .count()
        .withColumn("month", explode(sequence(START, col(END) + 1)))
        .groupBy(month_start(month).alias("month_start"), "financial_class")
        .agg(
            sum_where(month <= col(END), "count").alias("members"),
            sum_where(month == col(START), "count").alias("gained"),
            sum_where(month > col(END), "count").alias("lost"),
        )
        .filter(
            col("month_start").between(day_literal(start_month), day_literal(end_date))
        )
    )


def uninsured_care(chart: Chart) -> DataFrame:
    """Total charges by month and location, overall and for patients uninsured on the service date.

    Charges are pre-aggregated by patient, date and location before the coverage join, so even the
    most skewed account contributes a bounded number of rows, and those are distributed by date.
    """
    locations = chart["patient_encounter"].select("enc_id", "location_id")
    daily_totals = (
        billed_charges(chart)
        .filter(col("service_date").isNotNull())
        .select("charge_id", "enc_id", "person_id", "service_date", "net")
        .distinct()
        .join(locations, "enc_id", "left")
        .groupBy("person_id", "service_date", "location_id")
        .agg(count("*").alias("charges"), F.sum("net").alias("amount"))
    )
    is_uninsured = col(START).isNull()
    spans = insured_spans(chart)
    return (
        point_in_time_join(
            daily_totals, spans, ["person_id"], "service_date", chart["charges"]
        )
        .fillna(NONE, "location_id")
        .groupBy(trunc("service_date", "month").alias("month_start"), "location_id")
        .agg(
            F.sum("charges").alias("charges"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
            sum_where(is_uninsured, "charges").alias("uninsured_charges"),
            sum_where(is_uninsured, "amount")
            .cast(MONEY_TOTAL_TYPE)
            .alias("uninsured_amount"),
            count_distinct(when(is_uninsured, col("person_id"))).alias(
                "uninsured_patients"
            ),
        )
    )
