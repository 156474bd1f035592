"""Audit billing against the price list, the chart and later corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    struct,
)

from careloom.functions.codes import (
    clean_code,
    first_matching_label,
    holds,
    is_not_deleted,
)
from careloom.functions.days import MIN_DATE, parse_date
from careloom.functions.numbers import MONEY_TOTAL_TYPE
from careloom.operators.graph import find_roots
from careloom.operators.spans import END, START, point_in_time_join, resolve_overlaps
from careloom.plans.facts import billed_charges
from careloom.plans.masters import PRICE_LIBRARY, is_priced_in, service_items
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize


def price_timeline(chart: Chart, library: str = PRICE_LIBRARY) -> DataFrame:
    """Build each service's price history, preferring the latest version, then the lowest price."""
    versions = (
        service_items(chart)
        .filter(is_priced_in(library))
        .select(
            "service_item_id",
            col("current_price").alias("list_price"),
            parse_date("eff_date", blank=MIN_DATE).alias(START),
            parse_date("exp_date", blank=MIN_DATE).alias(END),
        )
    )
    return resolve_overlaps(versions, "service_item_id", "list_price")


def price_audit(chart: Chart) -> DataFrame:
    """Compare each non-deleted procedure's amount with the list price on its service date.

    Overlapping versions are resolved on the small side of the join. Materializing the result gives
    Spark accurate size statistics, so the procedures are normally read once and never shuffled.
    """
    procedures = (
        chart["patient_procedure"]
        .filter(is_not_deleted())
        .withColumns(
            {
                "service_item_id": clean_code("service_item_id"),
                "day": parse_date("service_date"),
            }
        )
    )
    prices = materialize(price_timeline(chart), "prices")
    difference = col("amount") - col("list_price")
    findings = {
        "no_price": col("list_price").isNull(),
        "no_amount": col("amount").isNull(),
        "under": difference < 0,
        "over": difference > 0,
    }
    return point_in_time_join(procedures, prices, ["service_item_id"], "day").select(
        "uniq_id",
        "list_price",
        difference.alias("difference"),
        first_matching_label(findings, otherwise="match").alias("finding"),
    )


def reconcile(chart: Chart) -> DataFrame:
    """Return procedure ids where chart and billing disagree, with the first matching finding."""
    billed = (
        billed_charges(chart)
        .filter(col("link_id").isNull() & col("emr_uniq_id").isNotNull())
        .select("charge_id", col("emr_uniq_id").alias("uniq_id"), "net")
        .distinct()
        .groupBy("uniq_id")
        .agg(
            count("*").alias("charges"),
            F.sum("net").cast(MONEY_TOTAL_TYPE).alias("billed"),
        )
    )
    charted = chart["patient_procedure"].select(
        "uniq_id",
        coalesce("amount", lit(0)).alias("charted"),
        holds(is_not_deleted()).alias("live"),
    )
    findings = {
        "no_procedure": col("charted").isNull(),
        "billed_deleted": ~col("live") & (col("charges") > 0),
        "unbilled": col("live") & (col("charges") == 0),
        "billed_twice": col("charges") > 1,
        "amount_differs": (col("charges") == 1) & (col("billed") != col("charted")),
    }
    return (
        billed.join(charted, "uniq_id", "full")
        .fillna(0, ["charges", "billed"])
        .select(
            "uniq_id",
            first_matching_label(findings).alias("finding"),
            "charges",
            "billed",
            "charted",
        )
        .filter(col("finding").isNotNull())
    )


def chain_balances(chart: Chart) -> DataFrame:
    """Return the size, depth, net amount and latest charge of each correction chain.

    Only the corrections, a small share of all charges, are traversed iteratively. They are
    aggregated per branch before a single join with the original charges. A branch whose link
    matches no charge forms its own chain, flagged ``broken_link``. Cycles are excluded.
    """
    charges = billed_charges(chart).select(
        "charge_id",
        "link_id",
        "net",
        struct("create_timestamp", "charge_id").alias("entry"),
    )
    corrections = materialize(
        charges.filter(col("link_id").isNotNull()).distinct(), "corrections"
    )
    edges = corrections.select(
        col("charge_id").alias("node"), col("link_id").alias("parent")
    )
    branches = (
        corrections.join(find_roots(edges), col("charge_id") == col("node"))
        .groupBy("top")
        .agg(
            min_by("link_id", "depth").alias("link_id"),
            count("*").alias("charges"),
            F.max("depth").alias("depth"),
            F.sum("net").alias("net"),
            F.max("entry").alias("entry"),
        )
    )
    originals = (
        charges.filter(col("link_id").isNull())
        .drop("link_id")
        .distinct()
        .toDF("original_id", "original_net", "original_entry")
    )
    has_original = col("original_id").isNotNull()
    original_net = coalesce(F.max("original_net"), lit(0))
    return (
        branches.join(originals, col("link_id") == col("original_id"), "left")
        .groupBy(coalesce("original_id", "top").alias("root_charge_id"))
        .agg(
            bool_or(~has_original).alias("broken_link"),
            (F.sum("charges") + F.max(has_original.cast("int"))).alias("charges"),
            F.max(col("depth") + has_original.cast("int")).cast("int").alias("depth"),
            (F.sum("net") + original_net).cast(MONEY_TOTAL_TYPE).alias("net_amount"),
            F.max(greatest("entry", "original_entry"))["charge_id"].alias(
                "last_charge_id"
            ),
        )
    )
