"""Household income and the means test.

Income declarations are stored as an array on the person row, so neither step needs a shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
    when,
)

from careloom.functions.codes import clean_code
from careloom.functions.days import MIN_DATE, day_literal, parse_date
from careloom.plans.eligibility.settings import IncomeSchedule


def with_household_income(persons: DataFrame, as_of_date: date) -> DataFrame:
    """Add columns from the income declaration in effect on ``as_of_date``.

    If several apply, use the latest start date, breaking ties by lowest array index. Blank dates
    default to ``MIN_DATE``, so a declaration with a blank end date is treated as expired. Income
    and family size are null when the income interval is null. Only monthly incomes are annualised.
    """

    def to_sort_key_if_effective(entry: Column, index: Column) -> Column:
        start = parse_date(entry["eff_date"], blank=MIN_DATE)
        end = parse_date(entry["exp_date"], blank=MIN_DATE)
        sort_key = struct(
            start.alias("start"), -index, end.alias("end"), entry.alias("entry")
        )
        return when(day_literal(as_of_date).between(start, end), sort_key)

    declaration = col("current.entry")
    interval = declaration["family_income_interval"]
    income = when(interval.isNotNull(), declaration["family_income"])
    periods_per_year = when(clean_code(interval) == "M", 12).otherwise(1)
    return (
        persons.withColumn(
            "current", array_max(transform("family_info", to_sort_key_if_effective))
        )
        .withColumns(
            {
                "inc_eff_date": col("current.start"),
                "inc_exp_date": col("current.end"),
                "family_income": income,
                "family_size": when(
                    interval.isNotNull(), declaration["family_size_nbr"]
                ),
                "annual_income": (income * periods_per_year).cast("decimal(22,2)"),
                "refused": declaration["refused_to_report_ind"].eqNullSafe("Y"),
            }
        )
        .drop("current")
    )


def with_means_test(
    persons: DataFrame, as_of_date: date, schedule: IncomeSchedule
) -> DataFrame:
    """Add the household income columns, ``income_limit`` and the ``passes`` flag.

    Refusing to report income fails the test. Missing income is treated as zero and passes, because
    outreach staff would rather follow up than miss an eligible patient.
    """
    within_limit = coalesce("annual_income", lit(0)) <= col("income_limit")
    return (
        with_household_income(persons, as_of_date)
        .withColumn("income_limit", _income_limit(col("family_size"), schedule))
        .withColumn("passes", ~col("refused") & within_limit)
    )


def _income_limit(size: Column, schedule: IncomeSchedule) -> Column:
    max_size = len(schedule.limits)
    extra_members = coalesce(size, lit(max_size)).cast("bigint") - max_size
    listed_limit = when(
        size.between(1, max_size), get(lit(list(schedule.limits)), size - 1)
    )
    return listed_limit.otherwise(
        extra_members * schedule.per_extra_member + schedule.limits[-1]
    )
