"""Clinical fact DataFrames shared by several jobs.

These are projections and filters only. Spark prunes the columns that a job leaves unused and
pushes its filters down to the scans.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from careloom.functions.codes import clean_code, is_not_deleted, is_yes, starts_with_any
from careloom.functions.days import parse_date_or_entry_date
from careloom.operators.reshape import stack
from careloom.plans.masters import drug_codes, value_set_codes
from careloom.sources.chart import Chart
from careloom.sources.events import day_or_blank_default, to_typed
from careloom.sources.schemas import (
    CHARGE_DIAGNOSIS_COLUMNS,
    PROCEDURE_DIAGNOSIS_COLUMNS,
)

# Value sets for depression and bipolar diagnoses, and for the drugs that treat them.
MOOD_DIAGNOSIS_SETS = ("2.16.840.1.113883.3.600.450", "2.16.840.1.113883.3.600.145")
MOOD_DRUG_SETS = ("2.16.840.1.113883.3.600.470", "2.16.840.1.113883.3.600.469")

# Code prefixes that identify behavioural-health services.
BEHAVIOURAL_SERVICES = (
    "90791",
    "90792",
    "90832",
    "90834",
    "90837",
    "90853",
    "96101",
    "BHC",
)


def service_records(
    chart: Chart,
    first: date | None = None,
    last: date | None = None,
    blank_day: date | None = None,
) -> DataFrame:
    """Union procedures and charges into a common schema, optionally filtered by service date.

    ``counts`` is true for non-deleted procedures and for charges that are not corrections.
    ``diagnoses`` is an array of all diagnosis columns, for ``unpivot_codes``. Charges are not
    deduplicated, since most jobs take a minimum or a distinct count anyway.
    """

    def service_date_from(date_col: str) -> Column:
        return (
            day_or_blank_default(date_col, blank_day) if blank_day else col(date_col)
        ).alias("service_date")

    common_columns = ("person_id", "service_item_id", "create_timestamp")
    procedures = chart.events("patient_procedure", first, last).select(
        lit("procedure").alias("source"),
        col("uniq_id").alias("record_id"),
        *common_columns,
        service_date_from("service_date"),
        array(*PROCEDURE_DIAGNOSIS_COLUMNS).alias("diagnoses"),
        "amount",
        is_not_deleted().alias("counts"),
    )
    charges = chart.events("charges", first, last).select(
        lit("charge").alias("source"),
        col("charge_id").cast("string").alias("record_id"),
        *common_columns,
        service_date_from("begin_date_of_service"),
        array(*CHARGE_DIAGNOSIS_COLUMNS).alias("diagnoses"),
        col("amt").alias("amount"),
        col("link_id").isNull().alias("counts"),
        col("emr_uniq_id").alias("billed_procedure_id"),
    )
    return stack([procedures, charges])


def deduplicate_charges(records: DataFrame) -> DataFrame:
    """Deduplicate the charge rows from ``service_records``.

    Requires the ``source`` and ``record_id`` columns. Only the charges are shuffled.
    """
    is_charge = col("source") == "charge"
    return records.filter(~is_charge).unionByName(records.filter(is_charge).distinct())


def billed_charges(
    chart: Chart, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return typed charges with ``enc_id``, ``service_date`` and a non-null ``net``.

    Duplicate rows are exact copies, so ``distinct`` on any projection that includes ``charge_id``
    removes them.
    """
    return _normalize_charges(chart.events("charges", first, last))


def typed_charges(charges: DataFrame) -> DataFrame:
    """Convert raw charges from a stream or external feed to the ``billed_charges`` schema."""
    return _normalize_charges(to_typed(charges, "charges"))


def _normalize_charges(charges: DataFrame) -> DataFrame:
    renames = {"source_id": "enc_id", "begin_date_of_service": "service_date"}
    return charges.withColumnsRenamed(renames).withColumn(
        "net", coalesce("amt", lit(0))
    )


def problems(chart: Chart) -> DataFrame:
    """Return coded problem list entries with their onset date, falling back to the entry date."""
    return (
        chart["person"]
        .select("person_id", posexplode("problems").alias("offset", "problem"))
        .select("person_id", "offset", "problem.*")
        .select(
            "person_id",
            (col("offset") + 1).alias("slot"),
            clean_code("concept_id").alias("code"),
            parse_date_or_entry_date("onset_date").alias("dx_date"),
        )
        .filter(col("code").isNotNull())
    )


def is_behavioural_service() -> Column:
    """True for a row whose cleaned ``service_item_id`` is a behavioural-health service."""
    return starts_with_any(col("service_item_id"), BEHAVIOURAL_SERVICES)


def behavioural_care(chart: Chart) -> DataFrame:
    """Return ``person_id`` and ``day`` for each valid behavioural service, including duplicates."""
    services = service_records(chart).filter(col("counts") & is_behavioural_service())
    return services.select("person_id", col("service_date").alias("day")).dropna()


def filter_mood_prescriptions(prescriptions: DataFrame, chart: Chart) -> DataFrame:
    """Return prescriptions whose drug maps to a mood drug value set, with ``medid`` cleaned."""
    mood_drugs = drug_codes(chart).join(
        value_set_codes(chart, MOOD_DRUG_SETS), "code", "left_semi"
    )
    return prescriptions.withColumn("medid", clean_code("medid")).join(
        mood_drugs, "medid", "left_semi"
    )


def is_medical_visit() -> Column:
    """True for a typed encounter that is medical, not behavioural, dental or ancillary."""
    return col("rep_group") == "MED"


def medical_visits(
    chart: Chart, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return typed medical encounters, optionally within a date range."""
    return chart.events("patient_encounter", first, last).filter(is_medical_visit())


def booked_appointments(
    chart: Chart, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return typed appointments with a patient and a valid date, optionally within a date range."""
    is_booked = col("person_id").isNotNull() & col("appt_date").isNotNull()
    return chart.events("appointments", first, last).filter(is_booked)


def is_active_appointment() -> Column:
    """True for an appointment known to be neither deleted, cancelled nor rescheduled."""
    return is_not_deleted() & (col("cancel_ind") != "Y") & (col("resched_ind") != "Y")


def is_excluded_from_reports() -> Column:
    """True for a person who must not appear on reports, such as the shared walk-in account."""
    return is_yes("report_exclude_ind")
