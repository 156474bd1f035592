"""Transform the lab order queue into priced billing lines, each flagged as charged or not."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from careloom.functions.codes import (
    clean_code,
    holds,
    is_not_deleted,
    deterministic_guid,
)
from careloom.operators.changes import update_where
from careloom.operators.pruning import as_runtime_filter_source
from careloom.plans.labs.catalog import TEST_TYPE_KEY, with_catalog_lines
from careloom.plans.labs.settings import LabRules, LabSettings
from careloom.plans.masters import diagnosis_entries, master_list_items, payer_classes
from careloom.sources.chart import Chart
from careloom.sources.events import EVENT_DAY
from careloom.sources.scratch import materialize

DX_SLOTS = ("dx_code_1", "dx_code_2", "dx_code_3", "dx_code_4")


def ordered_tests(
    chart: Chart, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the order queue with normalized codes and ``service_date``, including duplicates."""
    return chart.events("lab_order_tests", start, end).withColumnRenamed(
        EVENT_DAY, "service_date"
    )


def is_unprocessed() -> Column:
    """True for a non-deleted test that no billing run has stamped with a ``charge_id``."""
    return is_not_deleted() & col("charge_id").isNull()


def is_collected() -> Column:
    """True for a test whose specimen has been collected."""
    return col("collection_time").isNotNull()


def is_denied(rules: LabRules) -> Column:
    """True for a test whose code is null or on the denylist."""
    return col("test_code_id").isNull() | col("test_code_id").isin(
        *rules.denied_test_codes
    )


def pending_tests(
    chart: Chart, rules: LabRules, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return tests ready for billing, optionally within a date range, including duplicates."""
    is_ready = is_unprocessed() & is_collected() & ~is_denied(rules)
    return ordered_tests(chart, start, end).filter(is_ready)


def with_encounter(tests: DataFrame, chart: Chart) -> DataFrame:
    """Join each test to its encounter, adding ``enc_location_id`` and patient-specific columns.

    Some orders reference another patient's encounter. These still get ``enc_location_id``, but
    ``provider_id``, ``location_id`` and ``primary_payer_id`` are null so that the other patient's
    data never appears on a claim.
    """
    encounters = chart["patient_encounter"].select(
        "enc_id",
        col("person_id").alias("enc_person_id"),
        col("location_id").alias("enc_location_id"),
        "rendering_provider_id",
        "cob1_payer_id",
    )
    is_same_patient = col("person_id") == col("enc_person_id")
    return tests.join(encounters, "enc_id", "left").select(
        *tests.columns,
        "enc_location_id",
        when(is_same_patient, col("rendering_provider_id")).alias("provider_id"),
        when(is_same_patient, col("enc_location_id")).alias("location_id"),
        when(is_same_patient, col("cob1_payer_id")).alias("primary_payer_id"),
    )


def with_billability(tests: DataFrame, chart: Chart, rules: LabRules) -> DataFrame:
    """Add ``is_billable`` and ``medicare_override``, true when the lab bills Medicare directly."""
    lab_id = col("lab_id")
    is_medicare = col("financial_class").startswith(rules.medicare_class_prefix)
    lab_bills_payer = holds(lab_id.isin(*rules.medicare_billing_labs) & is_medicare)
    lab_bills_all = holds(lab_id.isin(*rules.direct_billing_labs))
    return (
        tests.join(payer_classes(chart, "primary_payer_id"), "primary_payer_id", "left")
        .withColumns(
            {
                "medicare_override": lab_bills_payer,
                "is_billable": ~lab_bills_all & ~lab_bills_payer,
            }
        )
        .drop("financial_class")
    )


def with_diagnosis_slots(tests: DataFrame, chart: Chart) -> DataFrame:
    """Replace ``diagnoses`` with its four highest-numbered codes and the first code's library."""

    def sort_key(diagnosis: Column) -> Column:
        number = diagnosis["unique_diag_num"].cast("bigint")
        code = clean_code(diagnosis["diagnosis_code_id"])
        return struct(number.isNull(), -number, code.isNull(), code.alias("code"))

    libraries = diagnosis_entries(chart, live_only=True).select(
        col("code").alias(DX_SLOTS[0]), col("library").alias("dx_library")
    )
    return (
        tests.withColumn(
            "diagnoses", sort_array(transform("diagnoses", sort_key))["code"]
        )
        .withColumns(
            {slot: get("diagnoses", index) for index, slot in enumerate(DX_SLOTS)}
        )
        .drop("diagnoses")
        .join(libraries, DX_SLOTS[0], "left")
    )


def worklist(
    chart: Chart,
    settings: LabSettings,
    since: date | None = None,
    done: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return deduplicated pending tests with a known patient and an in-scope encounter location.

    Covers the run's service date, or the range from ``since`` to that date. Tests present in any
    DataFrame in ``done`` are excluded, even if they have no ``charge_id`` in the queue yet.

    The tests are materialized first to give Spark accurate size statistics. It can then filter the
    encounter and person tables with a broadcast join or runtime filter, avoiding a full shuffle.
    """
    date_range = since or settings.service_date, settings.service_date
    pending = (
        pending_tests(chart, settings.rules, *date_range)
        .select(
            "order_test_id",
            "person_id",
            "enc_id",
            "service_date",
            *TEST_TYPE_KEY,
            "diagnoses",
        )
        .distinct()
    )
    for processed in done:
        pending = pending.join(processed, "order_test_id", "left_anti")
    pending = as_runtime_filter_source(
        materialize(pending, "due-tests"), "order_test_id"
    )
    persons = chart["person"].join(pending, "person_id", "left_semi")
    encounters = chart["patient_encounter"].join(pending, "enc_id", "left_semi")
    loc = col("enc_location_id")
    in_scope = (
        loc.isNotNull() if settings.location_id is None else loc == settings.location_id
    )
    matched_tests = pending.join(persons, "person_id", "left_semi")
    enriched_tests = with_encounter(
        matched_tests, chart.with_tables(patient_encounter=encounters)
    )
    return enriched_tests.filter(in_scope)


def billing_lines(
    worklist_tests: DataFrame, chart: Chart, settings: LabSettings, catalog: DataFrame
) -> DataFrame:
    """Build one row per ``worklist`` test and ``catalog`` line. All outputs derive from these.

    All lines of a test succeed or fail together. Failed lines have an ``error`` and null prices
    and IDs, so a test can never be partially posted.
    """
    rules = settings.rules
    tests = with_billability(worklist_tests, chart, rules)
    places = master_list_items(
        chart, "location_id", location_place=clean_code("place_of_service")
    )
    is_waived = holds(
        col("service_item_id").isin(*rules.waived_services)
        | lit(rules.waived_modifier).isin(col("modifier_1"), col("modifier_2"))
    )
    clinic_bills = col("is_billable") | (col("medicare_override") & is_waived)
    procedure_id = deterministic_guid("lab_procedure", "order_test_id", "line_nbr")
    bundle_id = deterministic_guid("lab_bundle", "order_test_id")
    lines = (
        with_catalog_lines(with_diagnosis_slots(tests, chart), catalog)
        .join(places, "location_id", "left")
        .withColumns(
            {
                "place_of_service": coalesce("place_of_service", "location_place"),
                "charged": col("error").isNull() & clinic_bills,
                "uniq_id": procedure_id,
                "charge_id": when(col("max_nbr") == 1, procedure_id).otherwise(
                    bundle_id
                ),
            }
        )
        .drop("location_place")
    )
    to_clear = (
        "uniq_id",
        "charge_id",
        "amount",
        "description",
        "cpt4_code_id",
        "place_of_service",
    )
    return update_where(
        lines, col("error").isNotNull(), dict.fromkeys(to_clear, lit(None))
    )
