"""Adherence and refill outreach metrics derived from days' supply."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from careloom.functions.codes import clean_code
from careloom.functions.days import (
    MIN_DATE,
    MAX_DATE,
    day_literal,
    parse_date_or_entry_date,
    get_year_bounds,
)
from careloom.functions.numbers import percent_of_count, sum_where
from careloom.operators.rates import rate_by_group
from careloom.operators.reshape import NONE, computed_once
from careloom.operators.spans import END, START, merge_spans
from careloom.plans.facts import filter_mood_prescriptions
from careloom.plans.medications import supply
from careloom.sources.chart import Chart

# Cap days' supply to avoid date overflow. This many days reaches MAX_DATE from any start date.
_MAX_SUPPLY_DAYS = (MAX_DATE - MIN_DATE).days + 1


def compute_days_covered(chart: Chart, year: int) -> DataFrame:
    """Compute the proportion of days covered (PDC) per patient and drug.

    The period runs from the first covered day in ``year`` to the end of that year. Overlapping
    days are counted once, and surplus supply is not carried over.
    """
    year_start, year_end = map(day_literal, get_year_bounds(year))
    keys = ["person_id", "medid"]
    supply_spans = _get_valid_fills(chart["patient_medication"], chart).select(
        *keys,
        greatest("start", year_start).alias(START),
        least(date_add("start", col("days") - 1), year_end).alias(END),
    )
    gap_days = datediff(START, "previous_end") - 1
    return (
        merge_spans(supply_spans, keys)
        .groupBy(*keys)
        .agg(
            F.min(START).alias("first_date"),
            (datediff(year_end, F.min(START)) + 1).alias("period_days"),
            F.sum(datediff(END, START) + 1).cast("int").alias("covered_days"),
            greatest(F.max(gap_days), datediff(year_end, F.max(END))).alias(
                "longest_gap"
            ),
        )
        .withColumn("percent", percent_of_count("covered_days", "period_days"))
    )


def compute_mood_drug_run_out(chart: Chart, as_of_date: date) -> DataFrame:
    """Compute the first day without supply per patient and mood drug, carrying over early refills.

    Each fill extends the supply from its start date or the previous run-out date, whichever is
    later. This recurrence has a closed form. A fill's ``origin`` is its start date minus all prior
    days' supply, i.e. the date continuous coverage would have begun. The run-out date is the
    maximum origin plus the total supply, and each increase in the running maximum is a lapse.
    """
    keys = ["person_id", "medid"]
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_supply = coalesce(F.sum("days").over(prior_window), lit(0))
    run_out = least(F.max("origin") + F.sum("days"), unix_date(day_literal(MAX_DATE)))
    return (
        _get_valid_fills(
            filter_mood_prescriptions(chart["patient_medication"], chart), chart
        )
        .filter(col("start") <= day_literal(as_of_date))
        .groupBy(*keys, "start")
        .agg(count("*").alias("prescriptions"), F.sum("days").alias("days"))
        .withColumn("origin", unix_date("start") - prior_supply)
        .withColumn("after_lapse", col("origin") > F.max("origin").over(prior_window))
        .groupBy(*keys)
        .agg(
            F.sum("prescriptions").alias("prescriptions"),
            date_from_unix_date(run_out.cast("int")).alias("run_out_date"),
            count_if("after_lapse").alias("lapses"),
        )
        .withColumn("lapsed", col("run_out_date") <= day_literal(as_of_date))
    )


def summarise_quality_by_drug(chart: Chart) -> DataFrame:
    """Summarise supply status counts, lower median days' supply and dose adherence per drug.

    The median is exact. It is computed from cumulative counts of distinct ``days_supply`` values,
    which avoids sorting all prescriptions for a high-volume drug in one partition.
    """
    drug_id = coalesce(clean_code("medid"), lit(NONE))
    prescriptions = chart["patient_medication"].withColumn("medid", drug_id)
    drug_window = Window.partitionBy("medid")
    non_null_count = F.sum(when(col("days_supply").isNotNull(), col("count")))
    is_upper_half = non_null_count.over(
        drug_window.orderBy("days_supply")
    ) * 2 >= non_null_count.over(drug_window)
    statuses = {
        "ok": supply.OK,
        "sig_missing": supply.SIG_MISSING,
        "invalid_value": supply.INVALID_VALUE,
        "zero_quantity": supply.ZERO_QUANTITY,
    }
    status = col("status")
    dose_rates = rate_by_group(prescriptions, ["medid"], "doses_taken", "doses_due")
    return (
        supply.with_days_supply(prescriptions, chart)
        .groupBy("medid", "status", "days_supply")
        .count()
        .withColumn("upper_half", is_upper_half)
        .groupBy("medid")
        .agg(
            *(
                sum_where(status == label, "count").alias(name)
                for name, label in statuses.items()
            ),
            F.min(when(col("upper_half"), col("days_supply"))).alias("median_days"),
        )
        .join(dose_rates.select("medid", col("percent").alias("dose_percent")), "medid")
    )


def _get_valid_fills(prescriptions: DataFrame, chart: Chart) -> DataFrame:
    """Return ``person_id``, ``medid``, ``start`` and ``days`` for fills of at least one day."""
    return (
        supply.with_days_supply(prescriptions, chart)
        .filter(col("days_supply") >= 1)
        .transform(computed_once, start=parse_date_or_entry_date("start_date"))
        .select(
            "person_id",
            clean_code("medid").alias("medid"),
            "start",
            least("days_supply", lit(_MAX_SUPPLY_DAYS)).cast("int").alias("days"),
        )
        .filter(col("medid").isNotNull() & col("start").isNotNull())
    )
