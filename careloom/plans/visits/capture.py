"""Charge capture: match kept appointments to encounters, and encounters to charges."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from careloom.functions.codes import first_matching_label, is_yes
from careloom.functions.days import timestamp_to_date, timestamp_literal
from careloom.functions.numbers import MONEY_TOTAL_TYPE
from careloom.operators.ordering import with_position_in_group
from careloom.operators.reshape import stack
from careloom.operators.skew import salted_join
from careloom.plans.facts import (
    billed_charges,
    booked_appointments,
    is_active_appointment,
)
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize


def audit_charge_capture(chart: Chart, today: date) -> DataFrame:
    """Return kept appointments and encounters before ``today``, with charges and a ``finding``.

    The finding is ``no_encounter`` for a kept appointment with no matching encounter and
    ``missing_charge`` for a billable visit that was never billed; otherwise ``billed``,
    ``nothing_due`` or ``not_billable``.
    """
    charge_totals_df = (
        billed_charges(chart)
        .select("charge_id", "enc_id", "net")
        .distinct()
        .groupBy("enc_id")
        .agg(
            count("*").alias("charges"),
            F.sum("net").cast(MONEY_TOTAL_TYPE).alias("net_amount"),
        )
    )
    finding_rules = {
        "no_encounter": col("enc_id").isNull(),
        "billed": col("net_amount") > 0,
        "nothing_due": col("charges") > 0,
        "missing_charge": col("is_billable"),
    }
    visits_df = materialize(match_appointments_to_encounters(chart, today), "visits")
    return (
        salted_join(visits_df, charge_totals_df, ["enc_id"], "appt_id", "left")
        .fillna(0, ["charges", "net_amount"])
        .withColumn(
            "finding", first_matching_label(finding_rules, otherwise="not_billable")
        )
        .select(*visits_df.columns, "charges", "net_amount", "finding")
        .drop("is_billable")
    )


def match_appointments_to_encounters(chart: Chart, today: date) -> DataFrame:
    """Match kept appointments to encounters by chronological position per patient and day.

    The source has no join key between the two. Unmatched rows have a null id for the missing side.
    """
    past_appointments_df = booked_appointments(chart, last=today - timedelta(days=1))
    kept_appointments_df = past_appointments_df.filter(
        is_active_appointment() & is_yes("appt_kept_ind")
    ).select("person_id", col("appt_date").alias("visit_date"), "begintime", "appt_id")
    encounters_df = (
        chart["patient_encounter"]
        .filter(
            col("enc_timestamp") < timestamp_literal(datetime.combine(today, time.min))
        )
        .withColumns(
            {
                "visit_date": timestamp_to_date("enc_timestamp"),
                "is_billable": is_yes("billable_ind"),
            }
        )
        .select("person_id", "visit_date", "enc_timestamp", "enc_id", "is_billable")
    )
    combined_df = stack([kept_appointments_df, encounters_df]).withColumn(
        "is_encounter", isnotnull("enc_id")
    )
    sort_cols = [
        col("begintime").asc_nulls_last(),
        "appt_id",
        "enc_timestamp",
        "enc_id",
    ]
    return (
        with_position_in_group(
            combined_df, ["person_id", "visit_date", "is_encounter"], sort_cols
        )
        .groupBy(
            "person_id", "visit_date", col("position").cast("int").alias("visit_nbr")
        )
        .agg(
            *(F.max(name).alias(name) for name in ("appt_id", "enc_id", "is_billable"))
        )
    )
