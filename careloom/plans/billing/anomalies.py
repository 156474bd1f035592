"""Rank providers and charges that deviate from each service's billing baseline.

A charge has three *features*: its diagnoses, its amount band and whether it was corrected later.
The job estimates the probability of each feature value per service, using all four diagnosis slots.
The *surprisal* of a value is its negative log probability, and a charge is scored on its diagnosis
with the highest surprisal. The *excess* is the surprisal minus the mean over the service's charges.
A service billed with many different diagnoses thus flags none of them, while an outlier amount on a
fixed-price service scores high.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    greatest,
    lit,
    log,
    posexplode,
    signum,
    size,
    sqrt,
    struct,
    when,
)

from careloom.functions.codes import clean_code
from careloom.functions.numbers import MONEY_TOTAL_TYPE
from careloom.operators.ordering import with_position
from careloom.operators.reshape import NONE, stack
from careloom.plans.facts import typed_charges
from careloom.plans.masters import service_departments
from careloom.sources.chart import Chart
from careloom.sources.schemas import CHARGE_DIAGNOSIS_COLUMNS
from careloom.sources.scratch import materialize

FEATURES = ("diagnosis", "amount_band", "correction")

# Adjacent amount bands differ by this factor.
BAND_RATIO = 1.25

# Weight, in charges, of the department prior used to smooth each service's distribution.
PRIOR_CHARGES = 20

# Scores are stored as decimals so that their sums do not depend on row order.
_SCORE = "decimal(8,5)"


def rank_billing_anomalies(chart: Chart, min_odds: float = 100) -> DataFrame:
    """Rank all providers, and the charges at least ``min_odds`` times less likely than baseline.

    ``subject`` is ``provider`` or ``charge``, each ranked from 1, and ``reason`` is the feature that
    deviates most. A charge's score is its summed excess. A provider's is a z-score: the excess of
    all their charges for one feature, divided by the standard deviation for their service mix.
    """
    providers = chart["patient_encounter"].select(
        "enc_id", col("rendering_provider_id").alias("provider_id")
    )
    charges = (
        extract_charge_features(chart["charges"], "enc_id")
        .join(providers, "enc_id", "left")
        .join(service_departments(chart), "service_item_id", "left")
    )
    return _rank_anomalies(charges.fillna(NONE, "department"), min_odds)


def rank_contractor_anomalies(chart: Chart, min_odds: float = 100) -> DataFrame:
    """Rank contractor billing like ``rank_billing_anomalies``, with all services in one group."""
    charges = extract_charge_features(chart["contractor_charges"], "contractor_id")
    renamed = charges.withColumnRenamed("contractor_id", "provider_id")
    ranking = _rank_anomalies(renamed.withColumn("department", lit(NONE)), min_odds)
    return ranking.withColumnRenamed("provider_id", "contractor_id")


def _rank_anomalies(features: DataFrame, min_odds: float) -> DataFrame:
    charges = materialize(features, "traits")
    surprisals = materialize(compute_surprisals(charges), "surprises")
    charges = _with_rarest_diagnosis(charges, surprisals)
    scored = _with_scores(
        charges, materialize(compute_baselines(charges, surprisals), "patterns")
    )
    is_anomalous = col("score") >= math.log(min_odds)

    flagged = scored.filter(is_anomalous).select(
        lit("charge").alias("subject"),
        "provider_id",
        "charge_id",
        "service_item_id",
        "diagnosis",
        lit(1).cast("bigint").alias("charges"),
        lit(1).cast("bigint").alias("unusual_charges"),
        col("net").cast(MONEY_TOTAL_TYPE).alias("amount"),
        col("score").cast("double"),
        _top_feature_score({name: col(f"{name}_excess") for name in FEATURES})[
            "trait"
        ].alias("reason"),
    )
    z_scores = {
        name: F.sum(f"{name}_excess") / sqrt(F.sum(f"{name}_variance") + 1)
        for name in FEATURES
    }
    providers = (
        scored.filter(col("provider_id").isNotNull())
        .groupBy(lit("provider").alias("subject"), "provider_id")
        .agg(
            count("*").alias("charges"),
            count_if(is_anomalous).alias("unusual_charges"),
            F.sum("net").cast(MONEY_TOTAL_TYPE).alias("amount"),
            F.round(_top_feature_score(z_scores)["score"], 5).alias("score"),
            _top_feature_score(z_scores)["trait"].alias("reason"),
        )
    )
    ranked = stack(
        [
            with_position(flagged, [desc("score"), "charge_id"]),
            with_position(providers, [desc("score"), "provider_id"]),
        ]
    )
    return ranked.select("subject", col("position").alias("rank"), *flagged.columns[1:])


def extract_charge_features(charges: DataFrame, source_col: str) -> DataFrame:
    """Return each original charge that has a service id, with its features and ``source_col``."""
    corrected = charges.select(
        col("link_id").alias("charge_id"), lit("corrected").alias("correction")
    ).distinct()
    codes = array_distinct(
        array_compact(array(*map(clean_code, CHARGE_DIAGNOSIS_COLUMNS)))
    )
    band = signum("amt") * F.round(log(BAND_RATIO, F.abs("amt") + 1))
    return (
        typed_charges(charges)
        .filter(col("link_id").isNull() & col("service_item_id").isNotNull())
        .select(
            "charge_id",
            source_col,
            "service_item_id",
            "net",
            when(size(codes) > 0, codes).otherwise(array(lit(NONE))).alias("diagnoses"),
            band.cast("int").cast("string").alias("amount_band"),
        )
        .distinct()
        .join(corrected, "charge_id", "left")
        .fillna(NONE, ["amount_band", "correction"])
    )


def compute_surprisals(charges: DataFrame) -> DataFrame:
    """Compute surprisal per service, feature and value. The code lists bound the output size."""
    department_share = F.sum("count").over(
        Window.partitionBy("department", "trait", "value")
    ) / F.sum("count").over(Window.partitionBy("department", "trait"))
    total_count = F.sum("count").over(
        Window.partitionBy("department", "trait", "service_item_id")
    )
    probability = (col("count") + PRIOR_CHARGES * department_share) / (
        total_count + PRIOR_CHARGES
    )
    values = posexplode(concat(array("amount_band", "correction"), "diagnoses"))
    feature = coalesce(
        get(lit(["amount_band", "correction"]), "place"), lit("diagnosis")
    )
    return (
        charges.select("department", "service_item_id", values.alias("place", "value"))
        .groupBy("department", "service_item_id", feature.alias("trait"), "value")
        .count()
        .select(
            "trait", "service_item_id", "value", (-log(probability)).alias("surprise")
        )
    )


def compute_baselines(charges: DataFrame, surprisals: DataFrame) -> DataFrame:
    """Compute the ``excess`` and its ``variance`` for each feature value used to score a charge."""
    service_window = Window.partitionBy("trait", "service_item_id")

    def weighted_mean(value: Column) -> Column:
        total = F.sum(value.cast(_SCORE) * col("count"))
        return total.over(service_window) / F.sum("count").over(service_window)

    return (
        charges.unpivot("service_item_id", list(FEATURES), "trait", "value")
        .groupBy("trait", "service_item_id", "value")
        .count()
        .join(surprisals, ["trait", "service_item_id", "value"])
        .withColumn(
            "excess", (col("surprise") - weighted_mean(col("surprise"))).cast(_SCORE)
        )
        .withColumn("variance", weighted_mean(F.pow("excess", 2)).cast(_SCORE))
        .select("trait", "service_item_id", "value", "excess", "variance")
    )


def _with_rarest_diagnosis(charges: DataFrame, surprisals: DataFrame) -> DataFrame:
    """Add the highest-surprisal ``diagnosis``. Joining once per slot keeps one row per charge."""
    lookup = surprisals.filter(col("trait") == "diagnosis").drop("trait")
    candidates = []
    columns = charges.columns
    for slot in range(len(CHARGE_DIAGNOSIS_COLUMNS)):
        code = f"code_{slot}"
        surprisal = f"surprise_{slot}"
        charges = charges.withColumn(code, get("diagnoses", slot)).join(
            lookup.toDF("service_item_id", code, surprisal),
            ["service_item_id", code],
            "left",
        )
        candidates.append(
            struct(col(surprisal).alias("surprise"), col(code).alias("code"))
        )
    return charges.select(*columns, greatest(*candidates)["code"].alias("diagnosis"))


def _with_scores(charges: DataFrame, baselines: DataFrame) -> DataFrame:
    for feature in FEATURES:
        baseline = baselines.filter(col("trait") == feature).drop("trait")
        renamed = baseline.toDF(
            "service_item_id", feature, f"{feature}_excess", f"{feature}_variance"
        )
        charges = charges.join(renamed, ["service_item_id", feature])
    return charges.withColumn(
        "score", sum(col(f"{feature}_excess") for feature in FEATURES)
    )


def _top_feature_score(scores: dict[str, Column]) -> Column:
    """Return the highest feature score as a struct of ``score`` and ``trait``."""
    structs = (
        struct(s.alias("score"), lit(name).alias("trait")) for name, s in scores.items()
    )
    return greatest(*structs)
