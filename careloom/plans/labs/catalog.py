"""Map each orderable lab test to its billing lines.

Mapping, bundle expansion, pricing and validation depend only on the master tables. They are
computed once per test type, so that billing any number of tests takes a single join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from careloom.functions.codes import clean_code, first_matching_label
from careloom.functions.days import MIN_DATE, day_literal, parse_date
from careloom.operators.picking import earliest_per_key
from careloom.plans.labs.settings import LabSettings
from careloom.plans.masters import code_entries, is_priced_in
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

# Composite key of cleaned codes that identifies the type of test ordered.
TEST_TYPE_KEY = ["test_code_id", "order_type", "lab_id"]


def current_prices(chart: Chart, settings: LabSettings) -> DataFrame:
    """Return the price version in effect on the run date for each service.

    A version must be non-deleted, in the configured library, priced, and have a listed billing
    code. If several qualify, pick the latest effective date, then the lowest price, then the row
    that sorts first.
    """
    run_date = day_literal(settings.run_time.date())
    start, end = (parse_date(name, blank=MIN_DATE) for name in ("eff_date", "exp_date"))
    code_columns = (
        "service_item_id",
        "cpt4_code_id",
        "place_of_service",
        "modifier_1",
        "modifier_2",
    )
    valid_cpt_codes = code_entries(chart, "cpt4").select(
        col("code").alias("cpt4_code_id")
    )
    versions = (
        chart["service_item_mstr"]
        .filter(
            is_priced_in(settings.rules.price_library) & run_date.between(start, end)
        )
        .select(
            *(clean_code(name).alias(name) for name in code_columns),
            "description",
            col("current_price").alias("amount"),
            struct(datediff(run_date, start), "current_price", struct("*")).alias(
                "precedence"
            ),
        )
        .join(valid_cpt_codes, "cpt4_code_id", "left_semi")
    )
    return earliest_per_key(versions, ["service_item_id"], ["precedence"]).drop(
        "precedence"
    )


def lab_catalog(chart: Chart, settings: LabSettings) -> DataFrame:
    """Return one row per mapped test type and billing line, with the line's price.

    ``sim_code`` is what the test maps to: a service, or a bundle whose members become the lines,
    numbered in code order. ``error`` is set on all lines of a test that cannot be billed in full.
    """
    test_mappings = (
        code_entries(chart, "lab_test", live_only=True)
        .withColumnsRenamed({"code": "test_code_id", "system_id": "lab_id"})
        .groupBy(*TEST_TYPE_KEY)
        .agg(F.min("maps_to").alias("sim_code"))
        .dropna()
    )
    bundles = (
        code_entries(chart, "bundle")
        .groupBy(col("code").alias("group_name"))
        .agg(sort_array(collect_list("maps_to")).alias("members"))
    )
    service_items = coalesce("members", array("sim_code"))
    error_conditions = {
        "empty_bundle": col("service_item_id").isNull(),
        "unpriced": bool_or(col("amount").isNull()).over(
            Window.partitionBy(*TEST_TYPE_KEY)
        ),
    }
    catalog = (
        test_mappings.join(bundles, col("sim_code") == col("group_name"), "left")
        .select(
            *TEST_TYPE_KEY,
            "sim_code",
            "group_name",
            greatest(size(service_items), lit(1)).alias("max_nbr"),
            posexplode_outer(service_items).alias("offset", "service_item_id"),
        )
        .join(current_prices(chart, settings), "service_item_id", "left")
        .withColumns(
            {
                "line_nbr": coalesce("offset", lit(0)) + 1,
                "error": first_matching_label(error_conditions),
            }
        )
        .drop("offset")
    )
    # Materialize so Spark knows the size and can broadcast it without first shuffling the tests.
    return materialize(catalog, "lab-catalog")


def catalog_error() -> Column:
    """Return ``error`` after a left join with the catalog, or ``unmapped`` for unmatched rows."""
    return when(col("sim_code").isNull(), "unmapped").otherwise(col("error"))


def with_catalog_lines(tests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expand tests into billing lines. An unmapped test gets a single error line."""
    lines = tests.join(catalog, TEST_TYPE_KEY, "left")
    return lines.withColumn("error", catalog_error()).fillna(1, ["line_nbr", "max_nbr"])
