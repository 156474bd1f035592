"""Flatten the array columns of person records into typed tables.

A blank date has a different meaning in each array; those rules are centralised here. ``malformed``
distinguishes a date that is null because it failed to parse from one that was never set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from careloom.functions.codes import clean_code, holds, is_blank, is_yes
from careloom.functions.days import MIN_DATE, parse_date_or_entry_date, parse_date
from careloom.operators.reshape import stack
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse, replace

POLICIES_TABLE = "person_policies"
INCOMES_TABLE = "person_incomes"
PROBLEMS_TABLE = "person_problems"


def build_policy_table(chart: Chart) -> DataFrame:
    """Build the insurance policy table. Blank dates are open-ended and stored as null."""
    return _explode_person_array(chart, "policies").select(
        "person_id",
        "position",
        "payer_id",
        is_yes("active_ind").alias("active"),
        parse_date("policy_eff_date").alias("start_date"),
        parse_date("policy_exp_date").alias("end_date"),
        (
            _is_malformed_date("policy_eff_date")
            | _is_malformed_date("policy_exp_date")
        ).alias("malformed"),
    )


def build_income_table(chart: Chart) -> DataFrame:
    """Build the income declaration table. Blank start and end dates both become ``MIN_DATE``."""
    return _explode_person_array(chart, "family_info").select(
        "person_id",
        "position",
        "family_income",
        clean_code("family_income_interval").alias("income_interval"),
        col("family_size_nbr").alias("family_size"),
        is_yes("refused_to_report_ind").alias("refused"),
        parse_date("eff_date", blank=MIN_DATE).alias("start_date"),
        parse_date("exp_date", blank=MIN_DATE).alias("end_date"),
        (_is_malformed_date("eff_date") | _is_malformed_date("exp_date")).alias(
            "malformed"
        ),
    )


def build_problem_table(chart: Chart) -> DataFrame:
    """Build the problem table. A missing onset date falls back to the entry date."""
    return _explode_person_array(chart, "problems").select(
        "person_id",
        "position",
        clean_code("concept_id").alias("concept_id"),
        parse_date_or_entry_date("onset_date").alias("start_date"),
        _is_malformed_date("onset_date").alias("malformed"),
    )


def load_histories(chart: Chart, warehouse: Warehouse) -> None:
    """Atomically overwrite the policy, income and problem tables."""
    warehouse.publish(
        replace(POLICIES_TABLE, build_policy_table(chart)),
        replace(INCOMES_TABLE, build_income_table(chart)),
        replace(PROBLEMS_TABLE, build_problem_table(chart)),
    )


def read_histories(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three history tables, with each row tagged by ``kind``."""
    sources_by_kind = {
        "policy": (POLICIES_TABLE, "payer_id"),
        "income": (INCOMES_TABLE, "income_interval"),
        "problem": (PROBLEMS_TABLE, "concept_id"),
    }
    return stack(
        warehouse.read(table).withColumns({"kind": lit(kind), "value": col(value_col)})
        for kind, (table, value_col) in sources_by_kind.items()
    ).select(
        "person_id", "kind", "position", "value", "start_date", "end_date", "malformed"
    )


def _explode_person_array(chart: Chart, array_col: str) -> DataFrame:
    return (
        chart["person"]
        .select("person_id", posexplode(array_col).alias("offset", "entry"))
        .filter(col("entry").isNotNull())
        .select("person_id", (col("offset") + 1).alias("position"), "entry.*")
    )


def _is_malformed_date(date_col: str) -> Column:
    return holds(~is_blank(date_col)) & parse_date(date_col).isNull()
