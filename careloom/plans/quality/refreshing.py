"""Incrementally refresh a prepared chart by rewriting only the partitions whose source changed.

The source has no change log: rows arrive months late, are updated in place, move to another date
or are hard-deleted. Every load therefore stores a checksum per table and day. A refresh recomputes
them in one scan that shuffles only the aggregates. It then shuffles, sorts and writes just the
partitions that contain a changed day. Other partitions are untouched, and bucketing is preserved.
"""

from collections import defaultdict
from collections.abc import Set
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from careloom.functions.codes import first_matching_label, holds
from careloom.functions.days import day_literal
from careloom.plans.quality.preparing import (
    SOURCE_DAYS,
    TABLE_DAY,
    reconcile,
    compute_source_checksums,
    stored_form,
)
from careloom.sources.chart import PREPARED_TABLE_NAMES, Chart
from careloom.sources.events import (
    EVENT_DAY,
    EVENT_TABLES,
    PERIOD_COLUMNS,
    period_start,
    to_typed,
)
from careloom.sources.layout import TableLayout, limit_listing_parallelism, part_name
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import TableChange, Warehouse, replace

_PERIODS = {column: period for period, column in PERIOD_COLUMNS.items()}


def refresh_chart(
    chart: Chart, warehouse: Warehouse, since: date | None = None
) -> DataFrame:
    """Update a prepared chart to match a full reload of the source, and return the changed days.

    Each result row has ``table_name``, ``event_day``, the start date of its ``period`` (null for
    undated rows), ``rows_before``, ``rows_now``, and a ``change`` of ``added``, ``emptied`` or
    ``altered``.

    With ``since``, only the period containing that date and later ones are compared, which lets
    scans filtered on string dates skip the rest. Earlier and undated rows stay unchanged until a
    refresh without ``since``, so a row that moved across the cutoff is missing or duplicated until
    then.

    The tables are published atomically, and only if the written files match the daily source row
    counts. If nothing changed, nothing is written. The layout is preserved; use ``prepare_chart``
    to choose a new one.
    """
    if not warehouse.holds(SOURCE_DAYS):
        raise ValueError(
            f"{warehouse.folder} has no checksums to compare; prepare it first"
        )
    chart.require(*EVENT_TABLES)
    layouts = {
        name: warehouse.layout(table) for name, table in PREPARED_TABLE_NAMES.items()
    }
    (period,) = {_PERIODS[layout.partition_by] for layout in layouts.values()}
    start_date = since and _truncate_to_period(period, since)
    event_period = period_start(col(EVENT_DAY).try_cast("date"), period)
    is_in_range = (
        holds(event_period >= day_literal(start_date)) if start_date else lit(True)
    )

    previous_df = warehouse.read(SOURCE_DAYS)
    current_df = compute_source_checksums(chart, start_date)
    changed_days_df = _find_changed_days(
        previous_df.filter(is_in_range), current_df
    ).withColumn("period", event_period)
    changed_days_df = materialize(changed_days_df, "changed-days")
    stale_partitions_df = changed_days_df.select("table_name", "period").distinct()
    changes = [
        _rewrite_partitions(chart, name, layouts[name], partition_dates)
        for name, partition_dates in _collect_partitions_by_table(
            stale_partitions_df
        ).items()
    ]
    if changes:
        keyed_df = current_df.withColumn(
            "slice", struct("table_name", event_period.alias("period"))
        )
        expected_df = keyed_df.join(
            stale_partitions_df.select(struct("*").alias("slice")), "slice", "left_semi"
        )
        checksum_change = replace(
            SOURCE_DAYS, current_df.unionByName(previous_df.filter(~is_in_range))
        )
        with limit_listing_parallelism(chart.spark):
            warehouse.publish(
                *changes, checksum_change, check=partial(reconcile, expected_df)
            )
    return changed_days_df


def _find_changed_days(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    def nest_metrics(checksums_df: DataFrame, alias: str) -> DataFrame:
        return checksums_df.select(
            *TABLE_DAY, struct("source_rows", "checksum").alias(alias)
        )

    old, new = col("before"), col("now")
    change_type = first_matching_label(
        {"added": old.isNull(), "emptied": new.isNull()}, "altered"
    )
    return (
        nest_metrics(previous_df, "before")
        .join(nest_metrics(current_df, "now"), TABLE_DAY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *TABLE_DAY,
            coalesce(old["source_rows"], lit(0)).alias("rows_before"),
            coalesce(new["source_rows"], lit(0)).alias("rows_now"),
            change_type.alias("change"),
        )
    )


def _collect_partitions_by_table(
    stale_partitions_df: DataFrame,
) -> dict[str, set[date | None]]:
    """Collect the stale partition dates of each table to the driver.

    Only one row is collected per partition, so the size is bounded by the date range.
    """
    partitions_by_table = defaultdict(set)
    for name, partition_date in stale_partitions_df.collect():
        partitions_by_table[name].add(partition_date)
    return partitions_by_table


def _rewrite_partitions(
    chart: Chart, name: str, layout: TableLayout, partition_dates: Set[date | None]
) -> TableChange:
    """Build a change that overwrites the given partitions. ``None`` selects the undated rows."""
    start_date = None if None in partition_dates else min(partition_dates)
    df = stored_form(
        name, to_typed(chart[name], name, start_date), _PERIODS[layout.partition_by]
    )
    partition_col = col(layout.partition_by)
    is_stale = partition_col.isin([day_literal(day) for day in partition_dates if day])
    if None in partition_dates:
        is_stale |= partition_col.isNull()
    return replace(
        PREPARED_TABLE_NAMES[name],
        df.filter(is_stale),
        frozenset(map(part_name, partition_dates)),
        layout,
    )


def _truncate_to_period(period: str, day: date) -> date:
    return {
        "day": day,
        "month": day.replace(day=1),
        "year": day.replace(month=1, day=1),
    }[period]
