"""Running totals per key over prior days."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def prior_day_running_totals(
    events: DataFrame, key: str, daily_agg: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Return one row per ``key`` and ``day``, with all other columns summed over prior days.

    The current day is excluded to avoid leakage when the totals are used to predict its events.
    ``daily_agg`` aggregates each day's events before the shuffle, so a key's window holds one row
    per day regardless of its event count.
    """
    measures = [name for name in events.columns if name not in (key, "day")]
    window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy(key, "day")
        .agg(*(daily_agg(name).alias(name) for name in measures))
        .withColumns(
            {name: coalesce(F.sum(name).over(window), lit(0)) for name in measures}
        )
    )
