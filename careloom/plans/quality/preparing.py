"""Clean and cast the event tables once, and store them for downstream jobs.

Each table is partitioned by event period so that jobs can prune partitions by date. Within a
partition, visit-related tables are bucketed and sorted by encounter, so they join without a
shuffle. Use ``Chart.prepared_in`` to run any job on the result, and ``refresh_chart`` to keep it
up to date.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from careloom.functions.codes import first_matching_label, is_blank
from careloom.functions.days import timestamp_to_date
from careloom.functions.digests import checksum, hash_row
from careloom.functions.numbers import MONEY_TOTAL_TYPE
from careloom.operators.reshape import stack
from careloom.session import run_concurrently, tune_shuffle_for_narrow_rows
from careloom.sources.chart import PREPARED_TABLE_NAMES, Chart
from careloom.sources.events import (
    DAY_FIELDS,
    EVENT_DAY,
    EVENT_TABLES,
    PERIOD_COLUMNS,
    period_start,
    to_typed,
    unparsed_field_name,
)
from careloom.sources.layout import TableLayout, limit_listing_parallelism
from careloom.sources.schemas import (
    CHARGE_DIAGNOSIS_COLUMNS,
    PROCEDURE_DIAGNOSIS_COLUMNS,
)
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import TableChange, Warehouse, replace

# Column holding the number of source rows that a stored row represents.
COPIES = "copies"

# Minimum rows per partition of the largest table, and target rows per file.
MIN_PERIOD_ROWS = 10_000
FILE_ROWS = 2_000_000

# Reject a bucketing key if its largest bucket would exceed this multiple of the mean bucket size.
MAX_BUCKET_SKEW = 4

# Source row count and checksum per table and day, as of the last time that day was loaded.
SOURCE_DAYS = "prepared_source_days"
TABLE_DAY = ["table_name", EVENT_DAY]

# TABLE_DAY encoded as an integer and a date, which are much faster to group by than strings.
_DAY_KEY = ["table_number", EVENT_DAY, "undated"]

type _Tables = Mapping[str, DataFrame]


class ReconciliationError(ValueError):
    """Raised when written row counts do not match the source. No table is published."""


@dataclass(frozen=True)
class ChartLayout:
    """Partition ``period`` (``day``, ``month`` or ``year``) and ``buckets`` per partition."""

    period: str
    buckets: int

    def __post_init__(self) -> None:
        if self.period not in PERIOD_COLUMNS or self.buckets < 1:
            raise ValueError(
                f"there is no layout of {self.buckets} buckets by {self.period}"
            )

    @classmethod
    def suited_to(cls, daily_rows: int) -> ChartLayout:
        """Choose a layout from the largest table's daily rows, avoiding small or oversized files."""
        if daily_rows < MIN_PERIOD_ROWS:
            return cls("month", 2)
        return cls("day", 2 ** math.ceil(math.log2(max(daily_rows / FILE_ROWS, 2))))


def prepare_chart(
    chart: Chart,
    warehouse: Warehouse,
    layout: ChartLayout | None = None,
    count: Callable[[_Tables], DataFrame] | None = None,
) -> None:
    """Publish typed versions of all six event tables, by default in a layout sized to the data.

    Charges and lab tests are deduplicated, with the original row count in ``copies``. All other
    rows are kept, even if deleted or undated. The tables are published atomically, and only if
    ``reconcile``, using the given ``count``, confirms that the written files match the daily
    source row counts. The same source always produces the same rows.
    """
    chart.require(*EVENT_TABLES)
    typed_dfs = {name: to_typed(chart[name], name) for name in EVENT_TABLES}
    checksums_df = compute_source_checksums(chart)
    layout = layout or ChartLayout.suited_to(_estimate_peak_daily_rows(checksums_df))
    tasks = [partial(_change_for, name, df, layout) for name, df in typed_dfs.items()]
    changes = run_concurrently(chart.spark, tasks)
    check = partial(reconcile, checksums_df, count=count)
    with limit_listing_parallelism(chart.spark):
        warehouse.publish(*changes, replace(SOURCE_DAYS, checksums_df), check=check)


def prepare_with_totals(
    chart: Chart, warehouse: Warehouse, layout: ChartLayout | None = None
) -> DataFrame:
    """Run ``prepare_chart`` and return the ``control_totals`` of the stored tables.

    The totals are computed before publishing and reused for reconciliation, so the files are read
    back only once.
    """
    totals_df = None

    def capture_totals(written: _Tables) -> DataFrame:
        nonlocal totals_df
        totals_df = control_totals(warehouse, written)
        return totals_df

    prepare_chart(chart, warehouse, layout, capture_totals)
    return totals_df


def compute_source_checksums(chart: Chart, first: date | None = None) -> DataFrame:
    """Compute ``source_rows`` and ``checksum`` per table and day, optionally from ``first`` on.

    Rows are pre-aggregated by raw date value, so each distinct string is parsed only once.
    """

    def aggregate_by_raw_date(name: str) -> DataFrame:
        date_col = EVENT_TABLES[name].dated_by
        raw_date = (
            col(date_col) if date_col in DAY_FIELDS else timestamp_to_date(date_col)
        )
        aggregated_df = (
            chart[name]
            .select(
                raw_date.alias(date_col), hash_row(chart[name].schema).alias("digest")
            )
            .groupBy(date_col)
            .agg(
                F.count("*").alias("source_rows"), checksum("digest").alias("checksum")
            )
        )
        return to_typed(aggregated_df, name, first).select(
            *_day_key_columns(name), "source_rows", "checksum"
        )

    agg_exprs = (F.sum(metric).alias(metric) for metric in ("source_rows", "checksum"))
    checksums_df = (
        stack(map(aggregate_by_raw_date, EVENT_TABLES))
        .groupBy(*_DAY_KEY)
        .agg(*agg_exprs)
    )
    return materialize(_format_day_key(checksums_df), "days")


def stored_form(name: str, typed: DataFrame, period: str) -> DataFrame:
    """Add ``copies`` and the partition column, deduplicating tables that can have duplicates."""
    if EVENT_TABLES[name].has_copies:
        df = typed.groupBy(*typed.columns).agg(F.count("*").alias(COPIES))
    else:
        df = typed.withColumn(COPIES, lit(1).cast("bigint"))
    return df.withColumn(PERIOD_COLUMNS[period], period_start(col(EVENT_DAY), period))


def reconcile(
    expected: DataFrame,
    written: _Tables,
    count: Callable[[_Tables], DataFrame] | None = None,
) -> None:
    """Raise ``ReconciliationError`` unless the written days and ``source_rows`` match ``expected``.

    ``count`` computes ``source_rows`` per written table and day; the default runs a separate scan.
    """
    actual_df = (count or _count_stored_rows_by_day)(written).select(
        *TABLE_DAY, col("source_rows").alias(COPIES)
    )
    counts_match = col(COPIES).eqNullSafe(col("source_rows"))
    mismatched_df = actual_df.join(expected, TABLE_DAY, "full").filter(~counts_match)
    n_days, first_mismatch = mismatched_df.agg(
        F.count("*"), F.min(concat_ws(" on ", *TABLE_DAY))
    ).first()
    if n_days:
        raise ReconciliationError(
            f"the stored rows differ on {n_days} days, first {first_mismatch}"
        )


def control_totals(warehouse: Warehouse, written: _Tables | None = None) -> DataFrame:
    """Compute control totals per stored table and day, for reconciliation against the source.

    ``event_day`` is the date as a string, or ``(null)``, ``(blank)`` or ``(invalid)``.
    ``source_rows`` includes duplicates. ``patients`` and ``diagnosis_codes`` are distinct counts,
    and ``amount`` is summed over the stored rows. The result is materialized. Pass ``written`` to
    use the staged tables of an unpublished load instead of the warehouse tables.
    """
    tables = written or {
        table: warehouse.read(table) for table in PREPARED_TABLE_NAMES.values()
    }
    facts_df = stack(
        _select_control_columns(name, tables[table])
        for name, table in PREPARED_TABLE_NAMES.items()
    )
    totals_df = facts_df.groupBy(*_DAY_KEY).agg(
        F.count("*").alias("stored_rows"),
        F.sum(COPIES).alias("source_rows"),
        count_distinct("person_id").alias("patients"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
    )
    code_counts_df = (
        facts_df.select(*_DAY_KEY, explode("codes").alias("code"))
        .filter(col("code").isNotNull())
        .groupBy(*_DAY_KEY)
        .agg(count_distinct("code").alias("diagnosis_codes"))
    )
    metric_cols = (
        "stored_rows",
        "source_rows",
        "patients",
        "diagnosis_codes",
        "amount",
    )
    joined_df = (
        _format_day_key(totals_df)
        .join(_format_day_key(code_counts_df), TABLE_DAY, "left")
        .fillna(0)
    )
    checksum_dfs = (
        [written[SOURCE_DAYS]] if written else warehouse.read_if_held(SOURCE_DAYS)
    )
    row_count = sum(df.agg(F.sum("source_rows")).first()[0] or 0 for df in checksum_dfs)
    with (
        limit_listing_parallelism(warehouse.spark),
        tune_shuffle_for_narrow_rows(warehouse.spark, row_count),
    ):
        return materialize(joined_df.select(*TABLE_DAY, *metric_cols), "control-totals")


def _count_stored_rows_by_day(written: _Tables) -> DataFrame:
    tables = {
        name: written[table]
        for name, table in PREPARED_TABLE_NAMES.items()
        if table in written
    }
    facts_df = stack(_select_control_columns(name, df) for name, df in tables.items())
    return _format_day_key(
        facts_df.groupBy(*_DAY_KEY).agg(F.sum(COPIES).alias("source_rows"))
    )


def _change_for(name: str, typed: DataFrame, chosen: ChartLayout) -> TableChange:
    table_spec = EVENT_TABLES[name]
    partition_col = PERIOD_COLUMNS[chosen.period]
    layout = TableLayout(partition_col, table_spec.join_key, chosen.buckets)
    if table_spec.join_key != table_spec.row_id and _is_skewed(typed, layout):
        layout = layout._replace(bucket_by=table_spec.row_id)
    return replace(
        PREPARED_TABLE_NAMES[name],
        stored_form(name, typed, chosen.period),
        layout=layout,
    )


def _is_skewed(rows: DataFrame, layout: TableLayout) -> bool:
    """Return whether the largest bucket would exceed ``MAX_BUCKET_SKEW`` times the mean size.

    A bucketed join reads each bucket in one task, whereas a shuffle join can split a hot key.
    """
    if layout.buckets <= MAX_BUCKET_SKEW:
        return False
    bucket_sizes_df = rows.groupBy(layout.bucket_number()).count()
    mean_bucket_size = F.sum("count") / layout.buckets
    return bool(
        bucket_sizes_df.agg(
            F.max("count") > MAX_BUCKET_SKEW * mean_bucket_size
        ).first()[0]
    )


def _day_key_columns(name: str) -> list[Column]:
    date_col = EVENT_TABLES[name].dated_by
    raw_date = (
        col(unparsed_field_name(date_col))
        if date_col in DAY_FIELDS
        else lit(None).cast("string")
    )
    undated_label = first_matching_label(
        {"(null)": raw_date.isNull(), "(blank)": is_blank(raw_date)}, "(invalid)"
    )
    table_number = lit(list(EVENT_TABLES).index(name))
    event_day = col(EVENT_DAY)
    return [
        table_number.alias("table_number"),
        event_day,
        when(event_day.isNull(), undated_label).alias("undated"),
    ]


def _format_day_key(totals_df: DataFrame) -> DataFrame:
    """Replace the ``_DAY_KEY`` columns of aggregated rows with the ``TABLE_DAY`` string columns."""
    table_name = lit(list(EVENT_TABLES))[col("table_number")].alias("table_name")
    day_label = coalesce(col(EVENT_DAY).cast("string"), "undated").alias(EVENT_DAY)
    return totals_df.select(table_name, day_label, *totals_df.drop(*_DAY_KEY).columns)


def _select_control_columns(name: str, rows: DataFrame) -> DataFrame:
    exprs_by_table = {
        "patient_procedure": {
            "codes": array(*PROCEDURE_DIAGNOSIS_COLUMNS),
            "amount": col("amount"),
        },
        "charges": {"codes": array(*CHARGE_DIAGNOSIS_COLUMNS), "amount": col("amt")},
        "lab_order_tests": {"codes": col("diagnoses.diagnosis_code_id")},
    }
    extra_cols = (
        expr.alias(alias) for alias, expr in exprs_by_table.get(name, {}).items()
    )
    return rows.select(*_day_key_columns(name), *extra_cols, "person_id", COPIES)


def _estimate_peak_daily_rows(days: DataFrame) -> int:
    """Return the lowest of the top 31 daily counts, so a few placeholder dates cannot skew it."""
    top_days_df = days.orderBy(desc("source_rows")).limit(31)
    return top_days_df.agg(F.min("source_rows")).first()[0] or 0
