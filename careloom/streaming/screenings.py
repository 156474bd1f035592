"""Incremental screening status and follow-up bookings that tolerate out-of-order encounters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, when

from careloom.functions.codes import holds
from careloom.functions.days import timestamp_literal
from careloom.operators.changes import filter_to_changed_days
from careloom.operators.reshape import stack
from careloom.plans.measure.follow_up import behavioural_bookings
from careloom.plans.measure.screenings import score_screenings
from careloom.sources.chart import Chart
from careloom.sources.events import to_typed
from careloom.sources.warehouse import TableChange, MergeRule, Warehouse, append, merge
from careloom.streaming.runner import process_batches_when_due

STATUS_TABLE = "screening_status"
BOOKINGS_TABLE = "follow_up_bookings"
BOOKING_INPUTS_TABLE = "follow_up_booking_inputs"

_PATIENT_DAY_KEY = ["person_id", "screen_date"]

_LATEST_SCREENING_COLUMNS = ("enc_id", "enc_timestamp", "screen_date", "positive")
_STATUS_MERGE_RULE = MergeRule(
    ["person_id"],
    {
        name: f"max_by({name}, (enc_timestamp, enc_id))"
        for name in _LATEST_SCREENING_COLUMNS
    }
    | {
        "screenings": "sum(screenings)",
        "first_positive_date": "min(first_positive_date)",
    },
)


def update_screening_status(
    encounters: DataFrame, warehouse: Warehouse, now: datetime
) -> None:
    """Upsert each screened patient's latest screening, screening count and first positive date.

    All three aggregates are order-independent, so a batch writes only its own patients, and a
    late-arriving screening is counted without replacing a newer one. Screenings dated after
    ``now`` are deferred to a later call.
    """
    first_positive_date = when(col("positive"), col("screen_date")).alias(
        "first_positive_date"
    )
    scored = score_screenings(encounters, datetime.max).select(
        "person_id",
        *_LATEST_SCREENING_COLUMNS,
        lit(1).alias("screenings"),
        first_positive_date,
    )

    def build_changes(due_df: DataFrame) -> list[TableChange]:
        return [merge(STATUS_TABLE, due_df, _STATUS_MERGE_RULE)]

    process_batches_when_due(
        scored, warehouse, STATUS_TABLE, build_changes, _is_not_future_encounter(now)
    )


def match_follow_up_bookings(
    encounters: DataFrame,
    appointments: DataFrame,
    chart: Chart,
    warehouse: Warehouse,
    now: datetime,
) -> None:
    """Append each match between a positive screening and a behavioural appointment booked that day.

    Either side can arrive arbitrarily late, so both are retained indefinitely; they are a small
    fraction of their streams. They are stored in a table from which each batch reads only its own
    dates. A stream-stream join would shuffle all rows for one patient and date to a single task.
    Screenings dated after ``now`` are deferred to a later call.
    """
    scored = score_screenings(encounters, datetime.max)
    positives = scored.filter("positive").select(
        "enc_id", *_PATIENT_DAY_KEY, "enc_timestamp"
    )
    bookings = behavioural_bookings(to_typed(appointments, "appointments"), chart)
    events = stack([positives, bookings.withColumnRenamed("booked_on", "screen_date")])

    def build_changes(due_df: DataFrame) -> list[TableChange]:
        new_df = due_df.drop("enc_timestamp")
        history = [
            filter_to_changed_days(stored_df, new_df, "screen_date")
            for stored_df in warehouse.read_if_held(BOOKING_INPUTS_TABLE)
        ]
        matches = [
            _join_screenings_to_bookings(new_df, stack([*history, new_df])),
            *(_join_screenings_to_bookings(old_df, new_df) for old_df in history),
        ]
        return [
            append(BOOKINGS_TABLE, stack(matches)),
            append(BOOKING_INPUTS_TABLE, new_df),
        ]

    process_batches_when_due(
        events, warehouse, BOOKINGS_TABLE, build_changes, _is_not_future_encounter(now)
    )


def _is_not_future_encounter(now: datetime) -> Column:
    return ~holds(col("enc_timestamp") > timestamp_literal(now))


def _join_screenings_to_bookings(
    screening_source: DataFrame, booking_source: DataFrame
) -> DataFrame:
    screenings = screening_source.filter(col("enc_id").isNotNull()).select(
        "enc_id", *_PATIENT_DAY_KEY
    )
    bookings = booking_source.filter(col("appt_id").isNotNull()).drop("enc_id")
    return (
        screenings.join(bookings, _PATIENT_DAY_KEY)
        .select("enc_id", "appt_id", *_PATIENT_DAY_KEY, "appt_date")
        .withColumn("wait_days", datediff("appt_date", "screen_date"))
    )
