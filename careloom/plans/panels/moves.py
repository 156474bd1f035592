"""Select the assignments a transfer closes and determine each patient's target provider.

Visits are aggregated to one row per patient, then semi-joined with the candidate patients. For a
small panel, Spark broadcasts the patients and pushes the join down to the scans. For a whole
network it aggregates first, so a patient's raw rows are never all shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from careloom.functions.codes import first_matching_label
from careloom.functions.days import day_literal
from careloom.operators.ordering import flag_percent_sample
from careloom.operators.skew import salted_join
from careloom.plans.masters import panel_providers
from careloom.plans.panels.assignments import (
    get_last_office_visits,
    get_last_seen_providers,
    filter_open_assignments,
    filter_panel_assignments,
)
from careloom.plans.panels.settings import TransferSettings
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

SELECTED = "selected"


def review_candidates(chart: Chart, settings: TransferSettings) -> DataFrame:
    """Return each candidate assignment with the patient's last visit and a ``decision``.

    The decision is ``selected`` or the first matching exclusion reason: ``not_taken``,
    ``no_visit``, ``other_location`` or ``too_early``. A null location passes the location filter.
    """
    exclusion_rules = {
        "not_taken": ~col("taken"),
        "no_visit": col("last_visit_date").isNull(),
    }
    if settings.location_id is not None:
        exclusion_rules["other_location"] = (
            col("last_location_id") != settings.location_id
        )
    if settings.stop_date is not None:
        exclusion_rules["too_early"] = col("last_visit_date") <= day_literal(
            settings.stop_date
        )

    candidates = _get_candidate_assignments(chart, settings)
    last_visits = get_last_office_visits(
        chart, settings.run_time.date(), patients=candidates
    )
    return (
        salted_join(candidates, last_visits, ["person_id"], "pat_provider_id", "left")
        .withColumn(
            "decision", first_matching_label(exclusion_rules, otherwise=SELECTED)
        )
        .drop("taken", "enc_id")
    )


def with_target_provider(
    patients: DataFrame, chart: Chart, settings: TransferSettings
) -> DataFrame:
    """Add ``target_provider_id``: the configured new provider, or else the last-seen provider.

    The last-seen provider (``last_provider_id``) must be panel-eligible and differ from the old
    provider. Otherwise the target is null; there is no fallback to earlier visits.
    """
    if settings.new_provider_id is not None:
        return patients.withColumns(
            {
                "last_provider_id": lit(None).cast("string"),
                "target_provider_id": lit(settings.new_provider_id),
            }
        )
    eligible_providers = (
        panel_providers(chart)
        .filter(~col("provider_id").eqNullSafe(settings.old_provider_id))
        .toDF("target_provider_id")
    )
    last_seen = _filter_to_patients(
        get_last_seen_providers(chart, settings.run_time), patients
    )
    is_last_seen = col("target_provider_id") == col("last_provider_id")
    return patients.join(last_seen, "person_id", "left").join(
        eligible_providers, is_last_seen, "left"
    )


def plan_moves(
    selected: DataFrame, chart: Chart, settings: TransferSettings
) -> DataFrame:
    """Return one row with an ``outcome`` for each patient who has selected assignments.

    The outcome is ``moved`` if there is a target provider. Otherwise it is ``closed``, or ``kept``
    if ``keep_unassigned`` is set and the patient would be left with no open assignment.
    """
    patients = selected.groupBy("person_id").agg(
        count("*").alias("candidate_rows"), F.min("pat_provider_id").alias("origin_id")
    )
    moves = with_target_provider(patients, chart, settings)
    outcome_rules = {"moved": col("target_provider_id").isNotNull()}
    if settings.keep_unassigned:
        open_counts = (
            filter_open_assignments(chart["patient_provider"])
            .groupBy("person_id")
            .count()
        )
        moves = moves.join(_filter_to_patients(open_counts, patients), "person_id")
        outcome_rules["kept"] = col("count") == col("candidate_rows")
    return moves.withColumn(
        "outcome", first_matching_label(outcome_rules, otherwise="closed")
    ).drop("count")


def _get_candidate_assignments(chart: Chart, settings: TransferSettings) -> DataFrame:
    """Materialize the open assignments in scope, flagging the sampled rows as ``taken``."""
    candidates = filter_panel_assignments(chart["patient_provider"])
    if settings.old_provider_id is not None:
        candidates = candidates.filter(col("provider_id") == settings.old_provider_id)
    if settings.new_provider_id is not None:
        candidates = candidates.filter(col("provider_id") != settings.new_provider_id)
    candidates = candidates.select("pat_provider_id", "person_id", "provider_id")
    if settings.percent < 100:
        return flag_percent_sample(candidates, "pat_provider_id", settings.percent)
    return materialize(candidates, "panel").withColumn("taken", lit(True))


def _filter_to_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    return df.join(patients.select("person_id").distinct(), "person_id", "left_semi")
