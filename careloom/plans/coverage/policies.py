"""Insurance policy spans and point-in-time coverage lookups."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, exists, greatest, inline

from careloom.functions.codes import holds, is_yes
from careloom.functions.days import MIN_DATE, MAX_DATE, parse_date_bound
from careloom.operators.reshape import computed_once
from careloom.operators.skew import SALT, salt_hot_keys
from careloom.operators.spans import (
    END,
    START,
    flag_timeline,
    point_in_time_join,
    merge_spans,
)
from careloom.plans.masters import payer_classes
from careloom.sources.chart import Chart

# Payer classes for each coverage type that makes a patient ineligible for safety-net assistance.
COVERAGE_CLASSES = {
    "has_medicare": ("MEDICARE FQHC", "MEDICARE HMO"),
    "has_medicaid": ("MD TENNCARE", "MEDICAID", "DD TENNCARE"),
    "has_commercial": ("COMMERCIAL", "SAFETY NET", "SBG SPECIAL BILLING GROUP"),
}

# Payer classes that only record how the patient pays and do not count as insurance.
UNINSURED_CLASSES = ("SELF PAY", "SLIDING FEE")


def is_insurance() -> Column:
    """Check whether a row's ``financial_class`` counts as insurance."""
    return ~col("financial_class").isin(*UNINSURED_CLASSES)


def active_policies(chart: Chart, open_start: date = MIN_DATE) -> DataFrame:
    """Return one span per active policy with a ``financial_class``; invalid dates are open-ended."""
    bounds = {
        START: parse_date_bound("policy_eff_date", open_start),
        END: parse_date_bound("policy_exp_date", MAX_DATE),
    }
    return (
        chart["person"]
        .select("person_id", inline("policies"))
        .filter(is_yes("active_ind"))
        .join(payer_classes(chart, "payer_id"), "payer_id")
        .transform(computed_once, **bounds)
        .select("person_id", "payer_id", "financial_class", START, END)
    )


def insured_spans(chart: Chart) -> DataFrame:
    """Return each person's continuous coverage spans, with the policy count and preceding gap."""
    policies = active_policies(chart).filter(is_insurance())
    return merge_spans(policies, ["person_id"]).select(
        "person_id",
        START,
        END,
        col("merged").alias("policies"),
        (datediff(START, "previous_end") - 1).alias("gap_days"),
    )


def coverage_timeline(chart: Chart) -> DataFrame:
    """Return each person's disjoint spans with one flag per type in ``COVERAGE_CLASSES``."""
    payer_class = col("financial_class")
    conditions = {
        flag: payer_class.isin(*names) for flag, names in COVERAGE_CLASSES.items()
    }
    matching_policies = active_policies(chart).filter(greatest(*conditions.values()))
    return flag_timeline(matching_policies, "person_id", conditions)


def has_coverage_on(as_of_date: Column, chart: Chart) -> Column:
    """Check if a row's ``policies`` give any ``COVERAGE_CLASSES`` coverage on a date; never null.

    Payer ids are collected to the driver from the master list, which does not grow with patients.
    """
    classes = [name for names in COVERAGE_CLASSES.values() for name in names]
    payers = payer_classes(chart, "payer_id").filter(
        col("financial_class").isin(classes)
    )
    insurer_ids = [payer.payer_id for payer in payers.collect()]

    def covers_date(policy: Column) -> Column:
        start = parse_date_bound(policy["policy_eff_date"], MIN_DATE)
        end = parse_date_bound(policy["policy_exp_date"], MAX_DATE)
        is_active_insurance = (policy["active_ind"] == "Y") & policy["payer_id"].isin(
            insurer_ids
        )
        return is_active_insurance & as_of_date.between(start, end)

    return holds(exists("policies", covers_date))


def with_coverage_flags(
    df: DataFrame, chart: Chart, date_col: str, row_id: str
) -> DataFrame:
    """Add the ``COVERAGE_CLASSES`` flags for each row's patient as of ``date_col``.

    Hot patient keys are salted by ``row_id`` to spread their rows across all tasks.
    """
    df, timeline = salt_hot_keys(df, coverage_timeline(chart), ["person_id"], row_id)
    flagged = point_in_time_join(df, timeline, ["person_id", SALT], date_col)
    return flagged.fillna(False, list(COVERAGE_CLASSES)).drop(SALT, START, END)
