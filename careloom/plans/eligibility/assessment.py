"""Evaluate patients with appointments against the assistance programme's eligibility rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    datediff,
    explode_outer,
    lit,
)

from careloom.functions.codes import clean_code, first_matching_label, holds, is_yes
from careloom.functions.days import (
    MIN_DATE,
    age_on,
    day_literal,
    subtract_months,
    parse_date,
)
from careloom.operators.picking import earliest_per_key, latest_per_key
from careloom.operators.pruning import as_runtime_filter_source
from careloom.operators.reshape import unpivot_codes
from careloom.plans.coverage.policies import has_coverage_on
from careloom.plans.eligibility.income import with_means_test
from careloom.plans.eligibility.settings import EligibilitySettings
from careloom.plans.facts import (
    booked_appointments,
    is_excluded_from_reports,
    is_active_appointment,
    service_records,
)
from careloom.plans.masters import (
    MASTER_TABLES,
    diagnosis_entries,
    master_list_items,
    service_items,
    value_set_codes,
)
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize


def latest_appointments(chart: Chart, settings: EligibilitySettings) -> DataFrame:
    """Return each reportable patient's latest active appointment in the date range.

    The appointment is selected before any other rule is applied, with no fallback to an earlier
    appointment if it fails a rule.
    """
    excluded_persons = chart["person"].filter(is_excluded_from_reports())
    return _all_latest_appointments(chart, settings).join(
        excluded_persons, "person_id", "left_anti"
    )


def _all_latest_appointments(chart: Chart, settings: EligibilitySettings) -> DataFrame:
    detail_columns = ("event_id", "location_id", "resource_ids", "appt_kept_ind")
    return (
        booked_appointments(chart, settings.first_day, settings.last_day)
        .filter(is_active_appointment())
        .select("person_id", "appt_id", "appt_date", "begintime", *detail_columns)
        .transform(latest_per_key, ["person_id"], ["appt_date", "begintime", "appt_id"])
    )


def qualifying_diagnoses(chart: Chart, settings: EligibilitySettings) -> DataFrame:
    """Return each patient's latest qualifying diagnosis in the lookback window.

    Any non-deleted procedure in the configured department can supply the diagnosis. A charge must
    also be for a service that counts as a visit and must not be a reversal. Ties are broken by the
    lowest code. Patients whose selected code is missing from the diagnosis list are dropped.
    """
    department_services = (
        service_items(chart)
        .filter(clean_code("department") == settings.department)
        .groupBy("service_item_id")
        .agg(bool_or(is_yes("fqhc_enc_ind")).alias("is_visit"))
    )
    run_date = day_literal(settings.run_day)
    lookback_start = subtract_months(settings.run_day, settings.diagnosis_months)
    is_billed_visit = col("is_visit") & (col("amount") >= 0)
    recent_services = (
        service_records(chart, lookback_start, settings.run_day)
        .filter("counts")
        .join(department_services, "service_item_id")
        .filter((col("source") == "procedure") | is_billed_visit)
        .select("person_id", col("service_date").alias("dx_date"), "diagnoses")
    )
    candidates = (
        unpivot_codes(recent_services, "diagnoses")
        .join(
            value_set_codes(chart, [settings.diagnosis_value_set]), "code", "left_semi"
        )
        .drop("slot")
    )
    return (
        earliest_per_key(
            candidates, ["person_id"], [datediff(run_date, "dx_date"), "code"]
        )
        .join(diagnosis_entries(chart, live_only=False), "code")
        .select(
            "person_id",
            col("code").alias("last_qual_dx"),
            "dx_date",
            col("description").alias("dx_description"),
        )
    )


def assess_eligibility(chart: Chart, settings: EligibilitySettings) -> DataFrame:
    """Return the rule inputs and ``outcome`` for each latest appointment and distinct resource.

    The outcome is the first rule that the row fails, or ``eligible``. Services are read only for
    patients with appointments and reduced to one row per patient, which avoids join fan-out and
    key skew. Insurance and income are arrays on the person row, which is joined once.
    """
    chart.require(
        "appointments", "person", "patient_procedure", "charges", *MASTER_TABLES
    )
    appointments = materialize(_all_latest_appointments(chart, settings), "booked")
    persons = with_means_test(chart["person"], settings.run_day, settings.schedule)
    name = col("description")
    locations = master_list_items(
        chart,
        "location_id",
        location_name=name,
        subgroup=clean_code("location_subgroup"),
    )
    events = master_list_items(chart, "event_id", appt_type=name, known_event=lit(True))
    resources = master_list_items(
        chart, "resource_id", appt_resource=name, known_resource=lit(True)
    )
    return (
        as_runtime_filter_source(appointments, "person_id")
        .join(qualifying_diagnoses(chart, settings), "person_id", "left")
        .join(persons, "person_id", "left")
        .filter(~is_excluded_from_reports())
        .withColumn("insured", has_coverage_on(col("appt_date"), chart))
        .join(locations, "location_id", "left")
        .join(events, "event_id", "left")
        .withColumn("resource_id", explode_outer(array_distinct("resource_ids")))
        .join(resources, "resource_id", "left")
        .withColumn(
            "outcome",
            first_matching_label(_failure_conditions(settings), otherwise="eligible"),
        )
    )


def _failure_conditions(settings: EligibilitySettings) -> dict[str, Column]:
    run_date = day_literal(settings.run_day)
    age = age_on(parse_date("date_of_birth", blank=MIN_DATE), run_date)
    is_reportable = (
        col("med_rec_nbr").isNotNull()
        & col("known_event")
        & col("known_resource")
        & (col("subgroup") != settings.excluded_subgroup)
    )
    if settings.location_id is not None:
        is_reportable &= col("location_id") == settings.location_id
    return {
        "no_diagnosis": col("last_qual_dx").isNull(),
        "insured": col("insured"),
        "no_person": col("passes").isNull(),
        "refused": col("refused"),
        "over_income": ~col("passes"),
        "age": ~holds(age >= settings.minimum_age),
        "not_kept": (col("appt_date") < run_date) & ~is_yes("appt_kept_ind"),
        "other": ~holds(is_reportable),
    }
