"""The five routes for same-day follow-up of a positive screening."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    inline,
    lit,
    upper,
    when,
)

from careloom.functions.codes import is_not_deleted
from careloom.functions.days import MIN_DATE, day_literal, timestamp_to_date
from careloom.operators.reshape import stack, unpivot_codes
from careloom.plans.facts import (
    MOOD_DIAGNOSIS_SETS,
    is_behavioural_service,
    filter_mood_prescriptions,
    service_records,
)
from careloom.plans.masters import master_list_items, service_items, value_set_codes
from careloom.sources.chart import Chart
from careloom.sources.events import day_or_entry_date

# In priority order: if several routes apply on one day, the first listed is reported.
ROUTES = ("charge", "procedure", "referral", "appointment", "medication")

# Field values that identify a chart order as a psychology referral.
PSYCHOLOGY_REFERRAL = {
    "act_class": "REFR",
    "act_mood": "ORD",
    "act_text": "CLINICAL PSYCHOLOGY",
}

# Name prefix of behavioural-health appointment types.
BEHAVIOURAL_EVENT_PREFIX = "BH"


def follow_up_days(chart: Chart, since: date) -> DataFrame:
    """Return one row per ``person_id`` and ``screen_date`` with a qualifying follow-up event.

    Sources are aggregated by patient and day before being joined to screenings, so that join is
    one-to-one. ``route`` is the highest-priority route and ``follow_up_date`` is its date of care.
    ``known_from`` is the earliest as-of date at which the follow-up is visible: a referral is
    visible from the date of its encounter, and all other routes are always visible.
    """
    routes = lit(list(ROUTES))
    route = col("route")
    follow_up_events = stack(
        [
            _services(chart, since),
            _referrals(chart),
            _bookings(chart, since),
            _prescriptions(chart),
        ]
    )
    known_from = when(route == "referral", col("visit_date")).otherwise(
        day_literal(MIN_DATE)
    )
    appointment_date = when(route == "appointment", col("appt_date"))
    return (
        follow_up_events.filter(col("screen_date") >= day_literal(since))
        .groupBy("person_id", "screen_date")
        .agg(
            element_at(routes, F.min(array_position(routes, route)).cast("int")).alias(
                "route"
            ),
            F.min("appt_date").alias("appt_date"),
            F.min(known_from).alias("known_from"),
        )
        .withColumn("follow_up_date", coalesce(appointment_date, "screen_date"))
        .drop("appt_date")
    )


def behavioural_bookings(appointments: DataFrame, chart: Chart) -> DataFrame:
    """Return non-deleted behavioural appointments scheduled on or after ``booked_on``.

    Accepts typed appointments as a batch or streaming DataFrame. Cancelled bookings are included
    because the measure only requires that follow-up was arranged.
    """
    event_types = master_list_items(chart, "event_id", name=upper("description"))
    behavioural_types = event_types.filter(
        col("name").startswith(BEHAVIOURAL_EVENT_PREFIX)
    )
    return (
        appointments.filter(is_not_deleted() & col("person_id").isNotNull())
        .join(behavioural_types, "event_id", "left_semi")
        .select(
            "appt_id",
            "person_id",
            timestamp_to_date("create_timestamp").alias("booked_on"),
            "appt_date",
        )
        .filter(col("appt_date") >= col("booked_on"))
    )


def _services(chart: Chart, since: date) -> DataFrame:
    """Return behavioural services with a mood diagnosis.

    Deleted and corrected records are included because the service was still provided.
    """
    services = (
        service_records(chart, since)
        .filter(is_behavioural_service())
        .join(service_items(chart), "service_item_id", "left_semi")
        .select(
            "person_id",
            col("service_date").alias("screen_date"),
            col("source").alias("route"),
            "diagnoses",
        )
    )
    return (
        unpivot_codes(services, "diagnoses")
        .join(value_set_codes(chart, MOOD_DIAGNOSIS_SETS), "code", "left_semi")
        .drop("slot", "code")
    )


def _referrals(chart: Chart) -> DataFrame:
    orders = chart.events("patient_encounter").select(
        "person_id",
        timestamp_to_date("enc_timestamp").alias("visit_date"),
        inline("chart_orders"),
    )
    for field, value in PSYCHOLOGY_REFERRAL.items():
        orders = orders.filter(col(field) == value)
    return orders.filter(col("ordered") == 1).select(
        "person_id",
        col("ordered_date").alias("screen_date"),
        lit("referral").alias("route"),
        "visit_date",
    )


def _bookings(chart: Chart, since: date) -> DataFrame:
    return behavioural_bookings(chart.events("appointments", since), chart).select(
        "person_id",
        col("booked_on").alias("screen_date"),
        lit("appointment").alias("route"),
        "appt_date",
    )


def _prescriptions(chart: Chart) -> DataFrame:
    return filter_mood_prescriptions(chart.events("patient_medication"), chart).select(
        "person_id",
        day_or_entry_date("start_date").alias("screen_date"),
        lit("medication").alias("route"),
    )
