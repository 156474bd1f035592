"""Totals and distributions of charges. Duplicate rows of a charge are always counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    flatten,
    get,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from careloom.functions.codes import clean_code
from careloom.functions.days import timestamp_to_date
from careloom.functions.numbers import MONEY_TOTAL_TYPE
from careloom.operators.reshape import ALL, NONE, stack, with_subtotals
from careloom.plans.facts import billed_charges
from careloom.plans.masters import payer_classes, service_departments
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95}

# A quantile sketch with this accuracy has a rank error of at most 0.1% of the group size.
SKETCH_ACCURACY = 1000

# Sketches use doubles, which have enough precision to distinguish all amounts below this limit.
EXACT_AS_DOUBLE = 10**13

_LEVELS = ["service_year", "payer_class", "department"]


def by_payer_class(chart: Chart) -> DataFrame:
    """Roll up net charges and exact visit and patient counts by year, payer class and department.

    Charges are pre-aggregated by group, encounter and patient. Sums, visits and patients are each
    rolled up from that result, so charges are not replicated for rollup levels or distinct counts.
    """
    payers = (
        chart["patient_encounter"]
        .join(payer_classes(chart, "cob1_payer_id"), "cob1_payer_id")
        .select("enc_id", col("financial_class").alias("payer_class"))
    )
    visit_totals = (
        billed_charges(chart)
        .filter(col("service_date").isNotNull())
        .withColumn("service_year", year("service_date"))
        .select(
            "charge_id", "person_id", "enc_id", "service_year", "service_item_id", "net"
        )
        .distinct()
        .join(payers, "enc_id", "left")
        .join(service_departments(chart), "service_item_id", "left")
        .withColumn("service_year", col("service_year").cast("string"))
        .fillna(NONE, _LEVELS)
        .groupBy("enc_id", "person_id", *_LEVELS)
        .agg(count("*").alias("charges"), F.sum("net").alias("net_amount"))
    )
    visit_totals = materialize(visit_totals, "visit-totals")

    def sum_columns(*names: str) -> list[Column]:
        return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]

    charge_aggs = sum_columns("charges", "net_amount")
    rollups = [
        with_subtotals(
            visit_totals.groupBy(*_LEVELS).agg(*charge_aggs), _LEVELS, charge_aggs
        ),
        _distinct_per_rollup_level(visit_totals, "enc_id").withColumn("visits", lit(1)),
        _distinct_per_rollup_level(visit_totals, "person_id").withColumn(
            "patients", lit(1)
        ),
    ]
    totals = (
        stack(rollups)
        .groupBy(*_LEVELS)
        .agg(*charge_aggs, *sum_columns("visits", "patients"))
    )
    return totals.withColumn("net_amount", col("net_amount").cast(MONEY_TOTAL_TYPE))


def _distinct_per_rollup_level(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per distinct ``id_col`` value for each group and subtotal it belongs to."""

    def expand_rollup_levels(group: Column) -> Column:
        groups = [group]
        for level in reversed(_LEVELS):
            groups.append(groups[-1].withField(level, lit(ALL)))
        return array(*groups)

    return (
        df.filter(col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(collect_set(struct(*_LEVELS)).alias("groups"))
        .select(
            inline(array_distinct(flatten(transform("groups", expand_rollup_levels))))
        )
    )


def percentiles_by_service(chart: Chart) -> DataFrame:
    """Estimate the p50 and p95 of amount and of days from service to entry for original charges.

    Mergeable sketches avoid sorting a skewed service in a single partition. Each estimate is an
    actual data value: a second pass recovers the exact amounts that exceed double precision.
    """
    lag = datediff(timestamp_to_date("create_timestamp"), "service_date")
    charges = (
        billed_charges(chart)
        .filter(col("link_id").isNull() & (col("amt") >= 0))
        .filter(col("service_item_id").isNotNull() & col("service_date").isNotNull())
        .select(
            "charge_id", "service_item_id", col("amt").alias("amount"), lag.alias("lag")
        )
        .distinct()
    )
    sketch_inputs = {"amounts": col("amount").cast("double"), "lags": col("lag")}
    sketches = (
        percentile_approx(value, list(QUANTILES.values()), SKETCH_ACCURACY).alias(name)
        for name, value in sketch_inputs.items()
    )
    estimates = charges.groupBy("service_item_id").agg(
        count("*").alias("charges"), *sketches
    )
    large_amounts = charges.filter(col("amount") >= EXACT_AS_DOUBLE)
    amount_counts = large_amounts.groupBy("service_item_id", "amount").count()
    amounts = (
        _resolve_decimal_amount(col("amounts")[index], quantile).alias(
            f"amount_{label}"
        )
        for index, (label, quantile) in enumerate(QUANTILES.items())
    )
    lags = {f"lag_{label}": col("lags")[index] for index, label in enumerate(QUANTILES)}
    return (
        estimates.join(amount_counts, "service_item_id", "left")
        .groupBy(estimates.columns)
        .agg(*amounts)
        .withColumns(lags)
        .drop(*sketch_inputs)
    )


def _resolve_decimal_amount(estimate: Column, quantile: float) -> Column:
    """Return the amount closest in rank to ``quantile`` among those that round to ``estimate``."""
    rounded = col("amount").cast("double")
    matches = sort_array(
        collect_list(when(rounded == estimate, struct("amount", "count")))
    )
    count_at_or_above = F.sum(when(rounded >= estimate, col("count")))
    rank_offset = ceil(col("charges") * quantile) - (col("charges") - count_at_or_above)

    def advance_rank(acc: Column, entry: Column) -> Column:
        selected = when(acc["to_go"] > 0, entry["amount"]).otherwise(acc["amount"])
        return struct(
            (acc["to_go"] - entry["count"]).alias("to_go"), selected.alias("amount")
        )

    initial = struct(
        rank_offset.alias("to_go"), get(matches, 0)["amount"].alias("amount")
    )
    exact_amount = aggregate(matches, initial, advance_rank)["amount"]
    return coalesce(exact_amount, estimate.try_cast("decimal(19,2)"))


def frequent_service_diagnoses(chart: Chart, one_in_n: int = 1000) -> DataFrame:
    """Return the (service, first diagnosis) pairs on over ``1 / one_in_n`` of original charges.

    Deduplication already requires the one large shuffle. After it, counting every pair exactly is
    cheaper than a second pass to verify a sketch's candidates.
    """
    counts = materialize(
        billed_charges(chart)
        .filter(col("link_id").isNull())
        .select(
            "charge_id", "service_item_id", clean_code("icd9cm_code_id").alias("code")
        )
        .dropna()
        .distinct()
        .groupBy("service_item_id", "code")
        .agg(count("*").alias("charges")),
        "pair-counts",
    )
    return counts.filter(
        col("charges") * one_in_n > counts.agg(F.sum("charges")).scalar()
    )
