"""Reports on primary-care panel size, consistency and balance."""

import math
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from careloom.functions.codes import first_matching_label, holds, is_not_deleted
from careloom.functions.days import timestamp_to_date, month_start, get_year_bounds
from careloom.functions.numbers import percent_of_count, sum_where
from careloom.operators.matching import assign_with_capacity
from careloom.operators.reshape import NONE, stack
from careloom.operators.spans import END, START, point_in_time_join, month_spans
from careloom.plans.facts import medical_visits
from careloom.plans.masters import master_list_items, panel_providers
from careloom.plans.panels.assignments import (
    get_assignment_spans,
    filter_panel_assignments,
    build_provider_timeline,
)
from careloom.plans.panels.job import TransferResult
from careloom.plans.panels.moves import SELECTED
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize


def summarise_panel_changes(chart: Chart, transfer: TransferResult) -> DataFrame:
    """Summarise a transfer's changes per provider; ``chart`` must be the pre-transfer state."""
    row_marker = lit(1)
    open_before = filter_panel_assignments(chart["patient_provider"]).select(
        "provider_id", row_marker.alias("open_before")
    )
    unassigned_id = when(col("outcome") == "closed", col("person_id"))
    closed = (
        transfer.decisions.filter(col("decision") == SELECTED)
        .join(transfer.moves.filter(col("outcome") != "kept"), "person_id")
        .select(
            "provider_id",
            row_marker.alias("closed"),
            unassigned_id.alias("unassigned_id"),
        )
    )
    opened = transfer.moves.filter(col("outcome") == "moved").select(
        col("target_provider_id").alias("provider_id"), row_marker.alias("opened")
    )
    return (
        stack([open_before, closed, opened])
        .groupBy("provider_id")
        .agg(
            *(count(name).alias(name) for name in ("open_before", "closed", "opened")),
            (count("open_before") - count("closed") + count("opened")).alias(
                "open_after"
            ),
            count_distinct("unassigned_id").alias("left_unassigned"),
        )
    )


def compute_monthly_panel_sizes(
    chart: Chart, start_month: date, end_date: date, active_days: int = 365
) -> DataFrame:
    """Count each provider's assigned and active patients on the first of every month.

    A patient is active for ``active_days`` after a visit. Assignment and activity periods are
    intersected and aggregated as month spans, so only the counts are exploded into single months.
    """
    assigned_spans = month_spans(
        get_assignment_spans(chart), ["person_id", "provider_id"], start_month, end_date
    )
    visit_date = timestamp_to_date("enc_timestamp")
    post_visit_spans = medical_visits(
        chart, start_month - timedelta(days=active_days), end_date
    ).select(
        "person_id",
        (visit_date + 1).alias(START),
        (visit_date + active_days).alias(END),
    )
    active_spans = month_spans(post_visit_spans, ["person_id"], start_month, end_date)
    overlap_spans = (
        assigned_spans.join(
            active_spans.toDF("person_id", "active_start", "active_end"), "person_id"
        )
        .withColumns(
            {START: greatest(START, "active_start"), END: least(END, "active_end")}
        )
        .filter(col(START) <= col(END))
    )
    return (
        stack([assigned_spans, overlap_spans])
        .groupBy("provider_id", START, END)
        .agg(
            count_if(col("active_start").isNull()).alias("patients"),
            count("active_start").alias("active_patients"),
        )
        .withColumn("month", explode(sequence(START, END)))
        .groupBy("provider_id", month_start(col("month")).alias("month_start"))
        .agg(*(F.sum(name).alias(name) for name in ("patients", "active_patients")))
    )


def find_provider_mismatches(chart: Chart) -> DataFrame:
    """Reconcile person records with open assignments; report each patient's first failed check."""
    assignment_summary = (
        filter_panel_assignments(chart["patient_provider"])
        .groupBy("person_id")
        .agg(
            count("*").alias("open_rows"),
            F.min("provider_id").alias("history_provider_id"),
            F.max("provider_id").alias("highest_provider_id"),
        )
    )
    persons = chart["person"].select(
        "person_id",
        col("primarycare_prov_id").alias("person_provider_id"),
        lit(True).alias("registered"),
    )
    providers = master_list_items(chart, "history_provider_id", live=is_not_deleted())
    history_provider = col("history_provider_id")
    person_provider = col("person_provider_id")
    mismatch_rules = {
        "no_person": col("registered").isNull(),
        "several_providers": history_provider != col("highest_provider_id"),
        "repeated_row": col("open_rows") > 1,
        "no_open_row": history_provider.isNull() & person_provider.isNotNull(),
        "differs": ~history_provider.eqNullSafe(person_provider),
        "provider_inactive": history_provider.isNotNull() & ~holds(col("live")),
    }
    return (
        assignment_summary.join(persons, "person_id", "full")
        .join(providers, "history_provider_id", "left")
        .withColumn("finding", first_matching_label(mismatch_rules))
        .filter(col("finding").isNotNull())
        .select("person_id", "finding", "open_rows", history_provider, person_provider)
        .fillna(0, "open_rows")
    )


def compute_continuity_of_care(chart: Chart, year: int) -> DataFrame:
    """Compute, per panel, the percentage of a year's medical visits with the assigned provider."""
    visit_counts = (
        medical_visits(chart, *get_year_bounds(year))
        .groupBy(
            "person_id",
            timestamp_to_date("enc_timestamp").alias("day"),
            "rendering_provider_id",
        )
        .count()
    )
    is_assigned_provider = col("rendering_provider_id") == col("provider_id")
    encounters = chart["patient_encounter"]
    return (
        point_in_time_join(
            visit_counts,
            build_provider_timeline(chart),
            ["person_id"],
            "day",
            encounters,
        )
        .groupBy("provider_id")
        .agg(
            F.sum("count").alias("visits"),
            count_distinct("person_id").alias("patients"),
            sum_where(is_assigned_provider, "count").alias("own_visits"),
        )
        .fillna(NONE, "provider_id")
        .withColumn("percent", percent_of_count("own_visits", "visits"))
    )


def propose_balanced_panels(
    chart: Chart, start_date: date, end_date: date, capacity_factor: int = 2
) -> DataFrame:
    """Match each patient to their most visited provider with remaining capacity, if any.

    Panel size is capped at ``capacity_factor`` times the average, rounded up. Patient-provider
    pairs are prioritised by visit count, then by most recent visit.
    """
    candidate_pairs = materialize(
        medical_visits(chart, start_date, end_date)
        .withColumnRenamed("rendering_provider_id", "provider_id")
        .join(panel_providers(chart), "provider_id", "left_semi")
        .groupBy("person_id", "provider_id")
        .agg(count("*").alias("visits"), F.max("enc_timestamp").alias("last_visit")),
        "ties",
    )
    patient_count, provider_count = candidate_pairs.agg(
        *map(count_distinct, ("person_id", "provider_id"))
    ).first()
    capacity = math.ceil(Fraction(capacity_factor * patient_count, provider_count or 1))
    priority_order = [desc("visits"), desc("last_visit"), "person_id", "provider_id"]
    matches = assign_with_capacity(
        candidate_pairs, "person_id", "provider_id", priority_order, capacity
    )
    return (
        candidate_pairs.select("person_id")
        .distinct()
        .join(matches, "person_id", "left")
        .select("person_id", "provider_id", "visits", "choice")
    )
