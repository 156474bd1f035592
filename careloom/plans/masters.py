"""Lookups on the master lists and code tables.

No broadcast hints are used. Spark broadcasts these tables automatically while they are below the
broadcast threshold, and falls back to a shuffle join if one exceeds it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from careloom.functions.codes import clean_code, is_not_deleted, is_yes
from careloom.sources.chart import Chart

MASTER_TABLES = ("service_item_mstr", "mstr_lists", "code_tables")

# The enterprise, practice, product and user IDs recorded on automated changes.
ENTERPRISE_ID = "00001"
PRACTICE_ID = "0001"
SOURCE_PRODUCT_ID = "EHR"
SYSTEM_USER = 1

# The price library in use.
PRICE_LIBRARY = "MAIN"


def master_list_items(chart: Chart, id_column: str, **columns: Column) -> DataFrame:
    """Select the ID and given columns for providers, locations, payers, events and resources."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return chart["mstr_lists"].select(col("item_id").alias(id_column), *aliased_columns)


def payer_classes(chart: Chart, id_column: str) -> DataFrame:
    """Return the normalized ``financial_class`` of every payer that has one."""
    return master_list_items(
        chart, id_column, financial_class=clean_code("financial_class")
    ).dropna()


def panel_providers(chart: Chart) -> DataFrame:
    """Return providers eligible for a patient panel: non-deleted, licensed and in primary care."""
    is_eligible = is_not_deleted() & is_yes("primary_care_ind") & is_yes("licensed_ind")
    return (
        chart["mstr_lists"]
        .filter(is_eligible)
        .select(col("item_id").alias("provider_id"))
    )


def code_entries(chart: Chart, code_type: str, live_only: bool = False) -> DataFrame:
    """Return a code list's or crosswalk's entries with normalized codes, including duplicates."""
    entries = chart["code_tables"].filter(col("code_type") == code_type)
    if live_only:
        entries = entries.filter(is_not_deleted())
    code_columns = ("code", "maps_to", "order_type", "system_id")
    return entries.select(
        *(clean_code(name).alias(name) for name in code_columns), "description"
    )


def value_set_members(chart: Chart) -> DataFrame:
    """Return all (``value_set``, ``code``) pairs, including duplicates."""
    entries = code_entries(chart, "value_set")
    return entries.select(col("maps_to").alias("value_set"), "code").dropna()


def value_set_codes(chart: Chart, value_sets: Sequence[str]) -> DataFrame:
    """Return the codes in any of the given sets. May contain duplicates, so use a semi join."""
    return (
        value_set_members(chart)
        .filter(col("value_set").isin(*value_sets))
        .select("code")
    )


def drug_codes(chart: Chart) -> DataFrame:
    """Return the crosswalk from a local ``medid`` to a standard drug ``code``."""
    entries = code_entries(chart, "drug")
    return entries.select(col("code").alias("medid"), col("maps_to").alias("code"))


def diagnosis_entries(chart: Chart, live_only: bool) -> DataFrame:
    """Return one row per diagnosis ``code`` with its minimum ``description`` and ``library``."""
    return (
        code_entries(chart, "diagnosis", live_only)
        .groupBy("code")
        .agg(
            F.min("description").alias("description"), F.min("maps_to").alias("library")
        )
    )


def service_items(chart: Chart) -> DataFrame:
    """Return all service item versions with normalized IDs, regardless of library or status."""
    return chart["service_item_mstr"].withColumn(
        "service_item_id", clean_code("service_item_id")
    )


def service_departments(chart: Chart) -> DataFrame:
    """Return the minimum ``department`` across all versions of each ``service_item_id``."""
    min_department = F.min(clean_code("department")).alias("department")
    return service_items(chart).groupBy("service_item_id").agg(min_department)


def is_priced_in(library: str) -> Column:
    """True for a non-deleted service item version that has a price in the given library."""
    in_library = clean_code("service_item_lib_id") == library
    return in_library & (col("delete_ind") == "N") & col("current_price").isNotNull()
