"""Approximate distinct patient counts using HyperLogLog sketches.

Distinct counts are not additive, but sketches are mergeable. Any rollup can be computed from a few
kilobytes per group without shuffling patient ids, and updated incrementally with new encounters.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    sequence,
)

from careloom.functions.days import (
    day_literal,
    timestamp_to_date,
    month_index,
    month_start,
    format_month,
)
from careloom.operators.reshape import with_subtotals
from careloom.plans.facts import medical_visits
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse, replace

SUMMARIES_TABLE = "patient_count_summaries"

# Each sketch has 2**HLL_PRECISION registers, giving a standard error of about 1.1%.
HLL_PRECISION = 13


def store_visit_summaries(
    encounters: DataFrame, warehouse: Warehouse, load: str
) -> None:
    """Write visit counts and patient sketches by location and month for one load of encounters.

    Loads must not overlap. Reusing a load name overwrites that load, so reruns are idempotent.
    """
    dated_df = encounters.filter(col("enc_timestamp").isNotNull())
    summaries = _build_visit_sketches(
        dated_df,
        "location_id",
        format_month(timestamp_to_date("enc_timestamp")).alias("month"),
    )
    warehouse.publish(replace(SUMMARIES_TABLE, summaries, part=load))


def estimate_patient_counts(warehouse: Warehouse) -> DataFrame:
    """Cube the stored summaries by location and month into visit counts and patient estimates."""
    dimensions = ["location_id", "month"]
    return with_subtotals(
        warehouse.read(SUMMARIES_TABLE),
        dimensions,
        _sketch_merge_aggregates(),
        crossed=True,
    )


def estimate_trailing_patients(
    chart: Chart, first_month: date, last_day: date, months: int
) -> DataFrame:
    """Count medical visits and estimate distinct patients per provider over a trailing window.

    The window covers the ``months`` months before each month start.
    """
    first_index, last_index = (
        month_index(day_literal(day)) for day in (first_month, last_day)
    )
    visits = (
        medical_visits(chart)
        .withColumnRenamed("rendering_provider_id", "provider_id")
        .withColumn("month", month_index(timestamp_to_date("enc_timestamp")))
        .filter(
            col("provider_id").isNotNull()
            & col("month").between(first_index - months, last_index - 1)
        )
    )
    month = col("month")
    reporting_months = sequence(
        greatest(month + 1, first_index), least(month + months, last_index)
    )
    return (
        _build_visit_sketches(visits, "provider_id", "month")
        .withColumn("month", explode(reporting_months))
        .groupBy("provider_id", month_start(month).alias("month_start"))
        .agg(*_sketch_merge_aggregates())
    )


def _build_visit_sketches(encounters: DataFrame, *keys: Column | str) -> DataFrame:
    return encounters.groupBy(*keys).agg(
        count("*").alias("visits"),
        hll_sketch_agg("person_id", HLL_PRECISION).alias("sketch"),
    )


def _sketch_merge_aggregates() -> list[Column]:
    patient_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return [F.sum("visits").alias("visits"), patient_estimate.alias("patients")]
