"""Correct each visit's payer from the coverage in effect and queue the visit for rebilling."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    get,
    lit,
    struct,
)

from careloom.functions.codes import first_matching_label, holds
from careloom.functions.days import timestamp_literal
from careloom.functions.numbers import MONEY_TOTAL_TYPE
from careloom.operators.changes import update_from
from careloom.operators.picking import latest_per_key
from careloom.operators.pruning import as_runtime_filter_source
from careloom.operators.reshape import computed_once, stack
from careloom.operators.skew import salted_join
from careloom.operators.spans import END, START, merge_spans, resolve_overlaps
from careloom.plans.coverage.policies import active_policies, is_insurance
from careloom.plans.facts import billed_charges
from careloom.plans.masters import payer_classes
from careloom.sources.chart import Chart
from careloom.sources.events import EVENT_DAY
from careloom.sources.scratch import materialize, temporary_table
from careloom.sources.warehouse import Warehouse, append, replace

REBILLING_QUEUE = "rebilling_queue"


def correct_payers(chart: Chart, warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Publish the corrected ``patient_encounter`` and queue its changed visits; return the queue.

    Both tables update atomically. Each entry has its visit's ``charges`` and ``net_amount``,
    ``queued_at``, and a ``correction_nbr`` that counts the visit's corrections. A visit whose
    latest entry makes the same change is not queued again, so reruns are idempotent on both the
    original and the corrected tables.
    """
    chart.require("patient_encounter", "person", "mstr_lists", "charges")
    with temporary_table(wrong_payers(chart, run_time), "wrong-payers") as mismatches:
        new_payers = mismatches.select(
            "enc_id", col("new_payer_id").alias("cob1_payer_id")
        )
        encounters = update_from(chart["patient_encounter"], new_payers, "enc_id")
        entries = _exclude_already_queued(_with_charges(mismatches, chart), warehouse)
        warehouse.publish(
            replace("patient_encounter", encounters),
            append(
                REBILLING_QUEUE,
                entries.withColumn("queued_at", timestamp_literal(run_time)),
            ),
        )
    return warehouse.read(REBILLING_QUEUE)


def wrong_payers(chart: Chart, run_time: datetime) -> DataFrame:
    """Return known patients' visits, up to ``run_time``, whose payer does not match their coverage.

    A payer is valid if it is on a policy in effect, or if none is in effect and the payer is not
    an insurer. Otherwise ``new_payer_id`` comes from the policy in effect with the latest start, then
    the lowest payer id. The ``finding`` is ``not_covered``, ``wrong_insurer`` or ``coverage_found``.
    """
    old_payer = col("old_payer_id")
    payers = payer_classes(chart, "old_payer_id")
    visits = (
        chart.events("patient_encounter", last=run_time.date())
        .filter(col("enc_timestamp") <= timestamp_literal(run_time))
        .select(
            "enc_id", "person_id", EVENT_DAY, col("cob1_payer_id").alias("old_payer_id")
        )
    )

    def covers_visit(span: Column) -> Column:
        return col(EVENT_DAY).between(span[START], span[END])

    has_policy = exists(
        "held", lambda span: covers_visit(span) & (span["payer_id"] == old_payer)
    )
    preferred_payer = get(F.filter("preferred", covers_visit), 0)["payer_id"]
    was_insurer = col("financial_class").isNotNull()
    findings = {
        "not_covered": col("new_payer_id").isNull(),
        "wrong_insurer": was_insurer,
    }
    return (
        salted_join(
            visits, _insurer_spans_by_person(chart), ["person_id"], row_id="enc_id"
        )
        .transform(
            computed_once, is_held=holds(has_policy), new_payer_id=preferred_payer
        )
        .filter(~col("is_held"))
        .join(payers.filter(is_insurance()), "old_payer_id", "left")
        .filter(col("new_payer_id").isNotNull() | was_insurer)
        .withColumn(
            "finding", first_matching_label(findings, otherwise="coverage_found")
        )
        .select("enc_id", "person_id", "old_payer_id", "new_payer_id", "finding")
    )


def _insurer_spans_by_person(chart: Chart) -> DataFrame:
    """Return every person with their coverage spans (``held``) and ``preferred`` insurer spans.

    An insurer's spans are disjoint, so the date range bounds their count regardless of policy count.
    """
    policies = active_policies(chart, open_start=date.min).filter(is_insurance())
    policies = materialize(policies, "policies")
    spans = {
        "held": merge_spans(policies, ["person_id", "payer_id"]),
        "preferred": resolve_overlaps(policies, "person_id", "payer_id"),
    }
    span = struct(START, END, "payer_id")
    span_dfs = (df.select("person_id", span.alias(name)) for name, df in spans.items())
    return (
        stack([chart["person"].select("person_id"), *span_dfs])
        .groupBy("person_id")
        .agg(*(collect_list(name).alias(name) for name in spans))
    )


def _with_charges(visits: DataFrame, chart: Chart) -> DataFrame:
    charge_totals = (
        billed_charges(chart)
        .select("charge_id", "enc_id", "net")
        .distinct()
        .groupBy("enc_id")
        .agg(
            count("*").alias("charges"),
            F.sum("net").cast(MONEY_TOTAL_TYPE).alias("net_amount"),
        )
    )
    joined = as_runtime_filter_source(visits, "enc_id").join(
        charge_totals, "enc_id", "left"
    )
    return joined.fillna(0, ["charges", "net_amount"])


def _exclude_already_queued(visits: DataFrame, warehouse: Warehouse) -> DataFrame:
    if not warehouse.holds(REBILLING_QUEUE):
        return visits.withColumn("correction_nbr", lit(1))
    change = struct("old_payer_id", "new_payer_id")
    queue = warehouse.read(REBILLING_QUEUE)
    queued = queue.select("enc_id", "correction_nbr", change.alias("last"))
    return (
        visits.join(
            latest_per_key(queued, ["enc_id"], ["correction_nbr"]), "enc_id", "left"
        )
        .filter(~change.eqNullSafe(col("last")))
        .withColumn("correction_nbr", coalesce(col("correction_nbr") + 1, lit(1)))
        .drop("last")
    )
