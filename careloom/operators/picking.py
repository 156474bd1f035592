"""Deduplication and top-N selection per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

Order = Sequence[Column | str]


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order``. Nulls sort lowest.

    Uses map-side aggregation, so each task shuffles one row per key regardless of group size.
    ``order`` must break all ties for the result to be deterministic.
    """
    return _pick_per_key(rows, keys, order, max_by)


def earliest_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``; see ``latest_per_key``."""
    return _pick_per_key(rows, keys, order, min_by)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with a 1-based ``rank`` column.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    selected = agg_fn(payload, struct(*order)).alias("chosen")
    return rows.groupBy(*keys).agg(selected).select(*keys, "chosen.*")
