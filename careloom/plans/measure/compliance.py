"""Cohort selection, exclusions and compliance outcomes for the screening measure.

Every rule needs only the earliest or latest event of a given type. Each source is therefore
aggregated to one row per patient first, and all joins between them are one-to-one. The cohort is
materialized, and the other sources are filtered to the cohort patients they can affect.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    last_day,
    lead,
    sequence,
    when,
)

from careloom.functions.codes import first_matching_label, holds
from careloom.functions.days import (
    age_on,
    day_literal,
    timestamp_to_date,
    month_index,
    month_start,
    get_year_bounds,
)
from careloom.operators.pruning import as_runtime_filter_source, filter_by_keys
from careloom.plans.facts import is_medical_visit
from careloom.plans.measure.follow_up import follow_up_days
from careloom.plans.measure.history import birth_dates, patient_background
from careloom.plans.measure.screenings import (
    read_screening_encounters,
    index_screening_candidate,
    index_screenings,
    with_screening_status,
)
from careloom.plans.measure.settings import MINIMUM_AGE, MeasureSettings
from careloom.session import run_concurrently
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

EXCLUSION_RULES = (
    "prior_positive",
    "prior_diagnosis",
    "prior_treatment",
    "prior_medication",
)

_PATIENT_DAY = ["person_id", "screen_date"]
_CARE_TABLES = ("patient_procedure", "charges", "patient_medication")

# Source tables required for exclusions, plus the additional ones required for follow-up.
_EXCLUSION_TABLES = ("person", "patient_encounter", *_CARE_TABLES, "code_tables")
_OUTCOME_TABLES = (
    *_EXCLUSION_TABLES,
    "appointments",
    "service_item_mstr",
    "mstr_lists",
)

# Columns of the per-patient encounter summary and the aggregate function for each.
_SUMMARY_AGGREGATIONS = {
    "in_cohort": F.max,
    "first_visit": F.min,
    "index_screening": F.max,
    "first_positive_date": F.min,
    "first_treatment_date": F.min,
}


@dataclass(frozen=True)
class SharedEvidence:
    """A chart's materialized ``patient_background``, and its ``follow_up_days`` from ``since``."""

    chart: Chart
    since: date
    background: DataFrame
    follow_ups: DataFrame


def materialize_shared_evidence(
    chart: Chart, settings: MeasureSettings
) -> SharedEvidence:
    """Materialize the inputs that are independent of report year, report type and run time.

    Runs that reuse the result scan only the encounter source. It is a snapshot of the chart for all
    patients, so it suits multiple runs on one extract. A single run is cheaper without it.
    """
    chart.require(*_OUTCOME_TABLES)
    since = settings.first_screening_day
    write_tasks = [
        partial(materialize, patient_background(chart), "background"),
        partial(materialize, follow_up_days(chart, since), "follow-ups"),
    ]
    return SharedEvidence(chart, since, *run_concurrently(chart.spark, write_tasks))


def cohort(chart: Chart, settings: MeasureSettings) -> DataFrame:
    """Return patients with a medical visit of the report year and type, unless known underage."""
    first_visits = (
        chart.events("patient_encounter")
        .filter(_is_cohort_visit(settings))
        .groupBy("person_id")
        .agg(F.min(timestamp_to_date("enc_timestamp")).alias("first_visit"))
    )
    return _filter_by_minimum_age(
        first_visits.join(birth_dates(chart), "person_id", "left"), settings
    )


def exclusions(chart: Chart, settings: MeasureSettings) -> DataFrame:
    """Return cohort patients with their index screening, four exclusion flags and ``excluded``."""
    chart.require(*_EXCLUSION_TABLES)
    patients = _materialize_cohort(_summarise_encounters(chart, settings))
    return _apply_exclusions(patients, chart, settings)


def outcomes(
    chart: Chart, settings: MeasureSettings, shared: SharedEvidence | None = None
) -> DataFrame:
    """Return ``exclusions`` with each patient's ``outcome`` and the ``route`` of any follow-up.

    The outcome is ``excluded``, ``not_screened``, ``no_follow_up`` or ``compliant``.
    """
    if shared and (shared.chart, shared.since) != (chart, settings.first_screening_day):
        raise ValueError(
            "the shared evidence is of another chart or first screening day"
        )
    chart.require(*_OUTCOME_TABLES)
    summaries = _summarise_encounters(chart, settings)
    return _with_evidence(summaries, chart, settings, shared).withColumns(
        {
            "outcome": _outcome(followed_up=col("route").isNotNull()),
            "route": when(col("positive"), col("route")),
        }
    )


def positives_with_follow_up(chart: Chart, settings: MeasureSettings) -> DataFrame:
    """Return all positive index screenings, in the cohort or not, with any same-day follow-up."""
    positives = materialize(
        index_screenings(chart, settings).filter("positive"), "positives"
    )
    return positives.join(
        _get_patient_follow_ups(positives, chart, settings), _PATIENT_DAY, "left"
    )


def monthly_outcomes(chart: Chart, settings: MeasureSettings) -> DataFrame:
    """Return each patient's ``outcome`` as of every ``month_end``, using encounters to that date.

    The tables are scanned once rather than twelve times: encounters are aggregated by patient and
    month (at most twelve rows each), and running aggregates are forward-filled to the next row.
    """
    chart.require(*_OUTCOME_TABLES)
    january, december = (
        month_index(day_literal(d)) for d in get_year_bounds(int(settings.uds_year))
    )
    visit_month = month_index(timestamp_to_date("enc_timestamp"))
    month = when(visit_month <= december, greatest(visit_month, january)).alias("month")
    cumulative_window = Window.partitionBy("person_id").orderBy("month")
    summaries = (
        _summarise_encounters(chart, settings, month)
        .filter(col("month").isNotNull())
        .select(
            "person_id",
            "month",
            coalesce(lead("month").over(cumulative_window) - 1, december).alias(
                "last_month"
            ),
            *(
                agg_fn(name).over(cumulative_window).alias(name)
                for name, agg_fn in _SUMMARY_AGGREGATIONS.items()
            ),
        )
    )
    followed_up = holds(col("known_from") <= col("month_end"))
    return (
        _with_evidence(summaries, chart, settings)
        .withColumn("month", explode(sequence("month", "last_month")))
        .withColumn("month_end", last_day(month_start(col("month"))))
        .select("person_id", "month_end", _outcome(followed_up).alias("outcome"))
    )


def _is_cohort_visit(settings: MeasureSettings) -> Column:
    in_report_year = col("uds_year") == settings.uds_year
    return (
        is_medical_visit()
        & in_report_year
        & (col("uds_type") == settings.uds_type.upper())
    )


def _summarise_encounters(
    chart: Chart, settings: MeasureSettings, *period_cols: Column
) -> DataFrame:
    """Aggregate visits and screenings by patient and ``period_cols`` in a single scan."""
    is_visit = _is_cohort_visit(settings)
    is_screening = col("status").isNotNull()
    encounter_date = timestamp_to_date("enc_timestamp")
    summary_cols = {
        "in_cohort": is_visit,
        "first_visit": when(is_visit, encounter_date),
        "index_screening": when(is_screening, index_screening_candidate(settings)),
        "first_positive_date": when(col("positive"), encounter_date),
        "first_treatment_date": when(
            is_screening & col("in_treatment"), encounter_date
        ),
    }
    encounters = read_screening_encounters(chart).filter(
        col("screening").isNotNull() | is_visit
    )
    return (
        with_screening_status(encounters, settings.run_time)
        .withColumns(summary_cols)
        .groupBy("person_id", *period_cols)
        .agg(
            *(
                agg_fn(name).alias(name)
                for name, agg_fn in _SUMMARY_AGGREGATIONS.items()
            )
        )
    )


def _materialize_cohort(summaries: DataFrame) -> DataFrame:
    return materialize(summaries.filter("in_cohort"), "cohort")


def _filter_by_minimum_age(patients: DataFrame, settings: MeasureSettings) -> DataFrame:
    age = age_on(col("date_of_birth"), day_literal(settings.period_start))
    return patients.withColumn("age", age).filter(~holds(col("age") < MINIMUM_AGE))


def _apply_exclusions(
    patients: DataFrame,
    chart: Chart,
    settings: MeasureSettings,
    shared: SharedEvidence | None = None,
) -> DataFrame:
    """Flag the patients whose depression was known before this period's screening.

    Treatment and medication dates are compared with the first visit if there is no screening. The
    prior diagnosis rule has no such fallback, so it excludes only screened patients.
    """
    rules = {
        "prior_positive": col("first_positive_date")
        < day_literal(settings.period_start),
        "prior_diagnosis": col("onset_date") < col("screen_date"),
        "prior_treatment": col("first_treatment_date") < col("anchor_date"),
        "prior_medication": col("first_drug_date") < col("anchor_date"),
    }
    patients = as_runtime_filter_source(patients, "person_id")
    background = shared.background if shared else patient_background(chart)
    return (
        _filter_by_minimum_age(patients.join(background, "person_id", "left"), settings)
        .select("*", "index_screening.screen_date", "index_screening.positive")
        .withColumn("anchor_date", coalesce("screen_date", "first_visit"))
        .withColumns({rule: holds(condition) for rule, condition in rules.items()})
        .withColumn("excluded", greatest(*EXCLUSION_RULES))
    )


def _with_evidence(
    summaries: DataFrame,
    chart: Chart,
    settings: MeasureSettings,
    shared: SharedEvidence | None = None,
) -> DataFrame:
    """Return the cohort with exclusion flags and any follow-up to a positive index screening."""
    patients = _materialize_cohort(summaries)
    positives = patients.filter("index_screening.positive")
    exclusion_task = partial(_apply_exclusions, patients, chart, settings, shared)
    follow_up_task = partial(
        _get_patient_follow_ups, positives, chart, settings, shared
    )
    flagged_patients, follow_ups = run_concurrently(
        chart.spark, [exclusion_task, follow_up_task]
    )
    return flagged_patients.join(follow_ups, _PATIENT_DAY, "left")


def _get_patient_follow_ups(
    patients: DataFrame,
    chart: Chart,
    settings: MeasureSettings,
    shared: SharedEvidence | None = None,
) -> DataFrame:
    follow_ups = (
        shared.follow_ups
        if shared
        else follow_up_days(chart, settings.first_screening_day)
    )
    return filter_by_keys(follow_ups, patients, "person_id")


def _outcome(followed_up: Column) -> Column:
    rules = {
        "excluded": col("excluded"),
        "not_screened": col("screen_date").isNull(),
        "no_follow_up": col("positive") & ~followed_up,
    }
    return first_matching_label(rules, otherwise="compliant")
