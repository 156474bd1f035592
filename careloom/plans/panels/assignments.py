"""Primary-care assignments and each patient's most recent visits."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from careloom.functions.codes import is_blank, starts_with_any
from careloom.functions.days import (
    MIN_DATE,
    MAX_DATE,
    subtract_months,
    parse_date,
    timestamp_literal,
)
from careloom.operators.picking import latest_per_key
from careloom.operators.pruning import as_runtime_filter_source, filter_by_keys
from careloom.operators.reshape import computed_once
from careloom.operators.spans import END, START, resolve_overlaps
from careloom.plans.facts import billed_charges, medical_visits
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

# Role number that identifies a primary-care assignment.
PRIMARY_CARE_ROLE = 6

# Prefixes of the five-character office visit codes.
OFFICE_VISIT_CODE_PREFIXES = ("9920", "9921", "9930", "9931")

# A patient is active for this many months after an office visit.
ACTIVE_MONTHS = 24


def filter_open_assignments(history: DataFrame) -> DataFrame:
    """Filter a batch or stream to primary-care rows with a blank, non-null ``exp_date``."""
    return history.filter(
        (col("ud_pat_prov_nbr") == PRIMARY_CARE_ROLE) & is_blank("exp_date")
    )


def filter_panel_assignments(history: DataFrame) -> DataFrame:
    """Return open assignments with a non-null provider, which define panel membership."""
    return filter_open_assignments(history).filter(col("provider_id").isNotNull())


def get_assignment_spans(chart: Chart) -> DataFrame:
    """Return primary-care rows that have a provider as date spans; blank dates are unbounded."""
    bounds = {
        START: parse_date("eff_date", MIN_DATE),
        END: parse_date("exp_date", MAX_DATE),
    }
    return (
        chart["patient_provider"]
        .filter(
            (col("ud_pat_prov_nbr") == PRIMARY_CARE_ROLE)
            & col("provider_id").isNotNull()
        )
        .transform(computed_once, **bounds)
        .select("person_id", "provider_id", START, END)
    )


def build_provider_timeline(chart: Chart) -> DataFrame:
    """Build each patient's provider timeline as non-overlapping date spans.

    Where assignments overlap, the latest start date takes precedence. The transfer date therefore
    belongs to the new provider, and an assignment that was never closed resumes when a newer one ends.
    """
    return resolve_overlaps(get_assignment_spans(chart), "person_id", "provider_id")


def get_last_office_visits(
    chart: Chart, as_of_date: date, patients: DataFrame | None = None
) -> DataFrame:
    """Return each active patient's latest billed office visit and its location.

    Pass ``patients`` to restrict the result. The visits are materialized first so that, for a
    single panel, Spark can select the matching encounters without shuffling the full table.
    """
    service_code = col("service_item_id")
    office_visits = (
        billed_charges(chart, subtract_months(as_of_date, ACTIVE_MONTHS))
        .filter(col("link_id").isNull())
        .filter(
            starts_with_any(service_code, OFFICE_VISIT_CODE_PREFIXES)
            & (length(service_code) >= 5)
        )
        .select("person_id", "enc_id", "service_date")
        .distinct()
    )
    filtered_visits = (
        office_visits
        if patients is None
        else filter_by_keys(office_visits, patients, "person_id")
    )
    office_visits = as_runtime_filter_source(
        materialize(filtered_visits, "office-visits"), "person_id"
    )
    encounters = chart["patient_encounter"].join(office_visits, "enc_id", "left_semi")
    return (
        office_visits.join(
            encounters.select("enc_id", "enc_timestamp", "location_id"), "enc_id"
        )
        .transform(
            latest_per_key, ["person_id"], ["enc_timestamp", "service_date", "enc_id"]
        )
        .select(
            "person_id",
            "enc_id",
            col("service_date").alias("last_visit_date"),
            col("location_id").alias("last_location_id"),
        )
    )


def get_last_seen_providers(chart: Chart, run_time: datetime) -> DataFrame:
    """Return the provider (nullable) of each patient's latest medical visit as of ``run_time``."""
    return (
        medical_visits(chart, last=run_time.date())
        .filter(col("enc_timestamp") <= timestamp_literal(run_time))
        .select("person_id", "enc_timestamp", "enc_id", "rendering_provider_id")
        .transform(latest_per_key, ["person_id"], ["enc_timestamp", "enc_id"])
        .select("person_id", col("rendering_provider_id").alias("last_provider_id"))
    )
