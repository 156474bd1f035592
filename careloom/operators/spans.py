"""Operators on spans: inclusive intervals stored in ``span_start`` and ``span_end``.

Every operator first aggregates each key's rows by day, using map-side aggregation. The size of a
per-key window is therefore bounded by the number of days, not by the key's row count.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from careloom.functions.days import MAX_DATE, day_literal, month_index
from careloom.operators.picking import earliest_per_key
from careloom.operators.skew import SALT, salt_hot_keys

START = "span_start"
END = "span_end"

# Depth of the segment tree over the full date range, with one leaf per day.
_LEVELS = 22


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent date or integer spans for each key.

    Adds ``merged``, the number of input spans combined, and ``previous_end``, the end of the key's
    previous merged span. Spans that end before they start are ignored.
    """
    window = Window.partitionBy(*keys).orderBy(START)
    is_new_span = col("reach").isNull() | (col(START) > col("reach") + 1)
    return (
        _filter_valid_spans(spans)
        .groupBy(*keys, START)
        .agg(F.max(END).alias(END), count("*").alias("merged"))
        .withColumn("reach", F.max(END).over(_preceding_rows(window)))
        .withColumns(
            {
                START: F.max(when(is_new_span, col(START))).over(window),
                "previous_end": when(is_new_span, col("reach")),
            }
        )
        .groupBy(*keys, START)
        .agg(
            F.max(END).alias(END),
            F.sum("merged").alias("merged"),
            F.max("previous_end").alias("previous_end"),
        )
    )


def resolve_overlaps(spans: DataFrame, key: str, value: str) -> DataFrame:
    """Resolve overlapping versions into a single timeline of a non-null ``value`` per key.

    On each day, the active version with the latest start takes precedence, with ties broken by the
    lowest value. An older version resumes if it is still active when a newer one ends. Consecutive
    days with the same value are merged into one span.
    """
    versions = (
        _filter_valid_spans(spans)
        .groupBy(key, col(START).alias("since"), value)
        .agg(F.max(END).alias("until"))
    )
    # Among versions with the same start, each takes effect only after those with lower values end.
    tie_window = Window.partitionBy(key, "since").orderBy(value)
    effective_versions = _filter_valid_spans(
        versions.withColumns(
            {START: _first_uncovered_day("since", tie_window), END: col("until")}
        )
    )

    start_window = Window.partitionBy(key).orderBy(unix_date("since").desc())
    next_start = F.min("since").over(
        start_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    newest_until = coalesce(next_start - 1, day_literal(MAX_DATE))
    versions = effective_versions.withColumn("newest_until", newest_until)
    newest_spans = versions.select(
        key, value, START, least(END, "newest_until").alias(END)
    )

    segments = newest_spans.unionByName(
        _fill_gaps_from_older_versions(versions, key, value)
    )
    return merge_spans(segments, [key, value]).select(key, START, END, value)


def _fill_gaps_from_older_versions(
    versions: DataFrame, key: str, value: str
) -> DataFrame:
    """Use older versions to fill gaps between the end of the newest versions and the next start.

    Dates are indexed as a segment tree with power-of-two block sizes. Each superseded version is
    decomposed into a few whole blocks, and each block keeps its highest-precedence version. A gap
    looks up the block containing its start at each level, so the join is linear in the number of
    versions rather than quadratic.
    """
    precedence = [-unix_date("since"), value]
    block_size = explode(lit([1 << level for level in range(_LEVELS)]))
    left = ceil((_leaf_block_id("newest_until") + 1) / col("size"))
    right = floor((_leaf_block_id("until") + 1) / col("size"))
    boundary_blocks = array(when(left % 2 == 1, left), when(right % 2 == 1, right - 1))
    blocks = (
        versions.filter(col("until") > col("newest_until"))
        .withColumn("size", block_size)
        .filter(left < right)
        .select(key, "since", value, explode(boundary_blocks).alias("block"))
        .filter(col("block").isNotNull())
    )
    candidates = (
        _find_gaps(versions, key)
        .withColumn("size", block_size)
        .select(
            key, START, END, floor(_leaf_block_id(START) / col("size")).alias("block")
        )
        .join(earliest_per_key(blocks, [key, "block"], precedence), [key, "block"])
    )
    return earliest_per_key(candidates, [key, START], precedence).select(
        key, value, START, END
    )


def _find_gaps(versions: DataFrame, key: str) -> DataFrame:
    """Return the spans covered only by older versions, split wherever one of them ends."""
    starts = struct(col("since").alias("day"), "until")
    ends = struct(
        (col("until") + 1).alias("day"), lit(None).cast("date").alias("until")
    )
    window = Window.partitionBy(key).orderBy("day")
    newest_until = last("until", ignorenulls=True).over(window)
    is_gap = (newest_until < col("day")) & (col("day") <= F.max("until").over(window))
    return (
        versions.select(key, inline(array(starts, ends)))
        .groupBy(key, "day")
        .agg(F.max("until").alias("until"))
        .withColumns({END: lead("day").over(window) - 1, "is_hole": is_gap})
        .filter("is_hole")
        .select(key, col("day").alias(START), END)
    )


def _leaf_block_id(date_col: str) -> Column:
    """Return a date's leaf ID in the segment tree. The children of block n are 2n and 2n + 1."""
    return datediff(date_col, day_literal(date.min)) + (1 << _LEVELS)


def flag_timeline(spans: DataFrame, key: str, flags: Mapping[str, Column]) -> DataFrame:
    """Split each key's spans into disjoint ones, with a flag true if any covering span sets it."""
    boundaries = array(
        struct(col(START).alias("day"), lit(1).alias("step")),
        struct((col(END) + 1).alias("day"), lit(-1).alias("step")),
    )
    deltas = [
        F.sum(when(condition, col("step")).otherwise(0)).alias(name)
        for name, condition in flags.items()
    ]
    window = Window.partitionBy(key).orderBy("day")
    daily = (
        _filter_valid_spans(spans)
        .select("*", inline(boundaries))
        .groupBy(key, "day")
        .agg(*deltas)
    )
    return _filter_valid_spans(
        daily.select(
            key,
            col("day").alias(START),
            (lead("day").over(window) - 1).alias(END),
            *((F.sum(name).over(window) > 0).alias(name) for name in flags),
        )
    )


def point_in_time_join(
    rows: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    date_col: str,
    hot_key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the span with the same ``keys`` that contains ``date_col``.

    Each key's spans must be disjoint, as produced by the other operators in this module, so rows
    never fan out. The join runs as an equi-join on the keys. If ``hot_key_source`` is given, keys
    that are frequent in that table are salted by date to spread them across all tasks.
    """
    if hot_key_source is not None:
        rows, spans = salt_hot_keys(
            rows, spans, keys, date_col, counted_in=hot_key_source
        )
        return point_in_time_join(rows, spans, [*keys, SALT], date_col).drop(SALT)
    key_aliases = {name: f"_span_{name}" for name in keys}
    key_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    in_span = col(date_col).between(col(START), col(END))
    joined = rows.join(
        spans.withColumnsRenamed(key_aliases), [*key_conditions, in_span], "left"
    )
    return joined.drop(*key_aliases.values())


def month_spans(
    spans: DataFrame, keys: Sequence[str], min_date: date, max_date: date
) -> DataFrame:
    """Convert date spans to merged month index spans, counting months whose first day is covered.

    Only months starting between ``min_date`` and ``max_date``, inclusive, are considered.
    """
    start = month_index(greatest(col(START), day_literal(min_date)) - 1) + 1
    end = month_index(least(col(END), day_literal(max_date)))
    months = _filter_valid_spans(spans).select(
        *keys, start.alias(START), end.alias(END)
    )
    return merge_spans(months, keys).select(*keys, START, END)


def _filter_valid_spans(spans: DataFrame) -> DataFrame:
    return spans.filter(col(START) <= col(END))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _first_uncovered_day(start_col: str, precedence: WindowSpec) -> Column:
    """Return the first day from ``start_col`` on which all higher-precedence versions have ended."""
    return greatest(
        col(start_col), F.max("until").over(_preceding_rows(precedence)) + 1
    )
