"""Running charge totals and alerts for unbilled procedures."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    datediff,
    least,
    lit,
    make_interval,
    when,
)

from careloom.functions.codes import is_not_deleted
from careloom.functions.days import timestamp_to_date, timestamp_literal
from careloom.functions.numbers import MONEY_TOTAL_TYPE
from careloom.operators.reshape import stack
from careloom.plans.facts import typed_charges
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import TableChange, Warehouse, append, replace
from careloom.streaming.runner import process_available_batches

DAILY_TOTALS_TABLE = "daily_charge_totals"
UNBILLED_ALERTS_TABLE = "unbilled_procedure_alerts"
OPEN_ENTRIES_TABLE = "unbilled_open_entries"

# A service should be billed within this many days.
BILLING_DEADLINE_DAYS = 7


def update_daily_totals(charges: DataFrame, warehouse: Warehouse) -> None:
    """Update the totals per service date from a stream with late and duplicate rows.

    Duplicates can arrive arbitrarily late, so there is no watermark and every charge stays in the
    state store. Deduplication uses an aggregation, because ``dropDuplicates`` would shuffle all
    copies of a charge to one task.
    """
    delay_days = datediff(timestamp_to_date("create_timestamp"), "service_date")
    measures = {
        "charges": lit(1),
        "net_amount": col("net"),
        "corrections": col("link_id").isNotNull().cast("int"),
        "late_charges": (delay_days > BILLING_DEADLINE_DAYS).cast("int"),
    }
    # In a stream this is the micro-batch timestamp, which Spark checkpoints and reuses on replay.
    batch_time = current_timestamp()
    new_charges = (
        typed_charges(charges)
        .filter(col("service_date").isNotNull())
        .withColumns(measures | {"batch_time": batch_time})
        .groupBy("charge_id")
        .agg(
            *(F.min(name).alias(name) for name in ("service_date", *measures)),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("service_date", *measures)
    )

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        totals = (
            stack([*warehouse.read_if_held(DAILY_TOTALS_TABLE), batch_df])
            .groupBy("service_date")
            .agg(*(F.sum(name).alias(name) for name in measures))
            .withColumn("net_amount", col("net_amount").cast(MONEY_TOTAL_TYPE))
        )
        return [replace(DAILY_TOTALS_TABLE, totals)]

    process_available_batches(
        new_charges, warehouse, DAILY_TOTALS_TABLE, build_changes, output_mode="update"
    )


def raise_unbilled_alerts(
    procedures: DataFrame,
    charges: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    complete_until: datetime | None = None,
) -> None:
    """Append an alert for each billable procedure that has no charge by its ``deadline``.

    Each stream must arrive in creation order, but either may run ahead. An alert is emitted once
    both ``now`` and the charge stream's high-water mark have passed its deadline. An idle stream
    does not advance that mark, so pass ``complete_until`` when all charges created before that
    time are known to have arrived.

    Only open entries persist between batches: procedures awaiting a charge, and charges that are
    ahead of the procedure stream. A stream-stream join would instead put every row of both streams
    through the state store, and shuffle all charges of one procedure to one task.
    """
    billable = procedures.filter(is_not_deleted() & (col("amount") > 0))
    original_charges = charges.filter(col("link_id").isNull())
    created_at = col("create_timestamp")
    entries = stack(
        [
            billable.select(
                "uniq_id", "person_id", "amount", created_at.alias("charted")
            ),
            original_charges.select(
                col("emr_uniq_id").alias("uniq_id"), created_at.alias("billed")
            ),
        ]
    )
    process_available_batches(
        entries,
        warehouse,
        UNBILLED_ALERTS_TABLE,
        lambda batch_df: _reconcile_entries(batch_df, warehouse, now),
    )

    # Deadlines can expire even when no new batch arrives.
    progress_entry = _build_progress_entry(
        warehouse, billed=timestamp_literal(complete_until or datetime.min)
    )
    earliest_deadline = F.min(when(col("uniq_id").isNotNull(), _billing_deadline()))
    for open_entries in warehouse.read_if_held(OPEN_ENTRIES_TABLE):
        has_overdue = earliest_deadline < least(F.max("billed"), timestamp_literal(now))
        if complete_until is not None or open_entries.agg(has_overdue).first()[0]:
            warehouse.publish(*_reconcile_entries(progress_entry, warehouse, now))


def _billing_deadline() -> Column:
    return col("charted") + make_interval(days=lit(BILLING_DEADLINE_DAYS))


def _reconcile_entries(
    new_entries: DataFrame, warehouse: Warehouse, now: datetime
) -> list[TableChange]:
    """Match new and open entries, returning changes for the alerts and open entries tables.

    One open entry with a null id stores the high-water mark of each stream.
    """
    entries = stack([*warehouse.read_if_held(OPEN_ENTRIES_TABLE), new_entries])
    high_water_marks = entries.agg(F.max("charted"), F.max("billed")).first()
    last_charted, last_billed = (
        timestamp or datetime.min for timestamp in high_water_marks
    )
    charted_until = timestamp_literal(last_charted)
    billed_until = timestamp_literal(last_billed)

    deadline = _billing_deadline()
    cutoff = least(billed_until, timestamp_literal(now))
    keyed_entries = entries.filter(col("uniq_id").isNotNull())
    # Only procedures have an amount. Filtering on it lets a scan skip the other stream's files,
    # whereas Spark's Parquet reader does not push down filters on TIMESTAMP_NTZ columns.
    is_procedure = col("amount").isNotNull()
    procedures = keyed_entries.filter(is_procedure & col("charted").isNotNull()).drop(
        "billed"
    )
    charges = keyed_entries.filter(~is_procedure & col("billed").isNotNull()).select(
        "uniq_id", "billed"
    )
    flagged = _with_billed_in_time_flag(procedures, charges, deadline)
    unbilled = materialize(flagged.filter(~col("in_time")).drop("in_time"), "unbilled")

    overdue = unbilled.filter(deadline < cutoff)
    open_entries = [
        unbilled.filter(deadline >= cutoff),
        _build_progress_entry(warehouse, charted=charted_until, billed=billed_until),
    ]
    if last_billed >= last_charted:
        open_entries.append(charges.filter(col("billed") >= charted_until).distinct())
    return [
        append(
            UNBILLED_ALERTS_TABLE,
            overdue.withColumn("deadline", deadline).drop("charted"),
        ),
        replace(OPEN_ENTRIES_TABLE, stack(open_entries)),
    ]


def _build_progress_entry(
    warehouse: Warehouse, **high_water_marks: Column
) -> DataFrame:
    return (
        warehouse.spark.range(1, numPartitions=1)
        .withColumns(high_water_marks)
        .drop("id")
    )


def _with_billed_in_time_flag(
    procedures: DataFrame, charges: DataFrame, deadline: Column
) -> DataFrame:
    """Flag whether each procedure id was billed ``in_time``. Matched rows may be duplicated.

    The billing window is longer than a day, so if it contains any of a day's charges, it contains
    that day's first or last. Joining only those limits a hot key's fan-out to one match per day.
    """
    daily_bounds = charges.groupBy(
        col("uniq_id").alias("billed_id"), timestamp_to_date("billed")
    ).agg(F.min("billed").alias("first"), F.max("billed").alias("last"))
    first_in_time, last_in_time = (
        col(name).between(col("charted"), deadline) for name in ("first", "last")
    )
    joined = procedures.join(
        daily_bounds,
        (col("uniq_id") == col("billed_id")) & (first_in_time | last_in_time),
        "left",
    )
    in_time = count("billed_id").over(Window.partitionBy("uniq_id")) > 0
    return joined.select(*procedures.columns, in_time.alias("in_time"))
