"""Incremental panel sizes from assignment rows that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from careloom.functions.days import parse_date
from careloom.operators.reshape import stack
from careloom.plans.panels.assignments import filter_panel_assignments
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import TableChange, MergeRule, Warehouse, merge, replace
from careloom.streaming.runner import process_available_batches

MEMBERS_TABLE = "panel_members"
MEMBERS_BY_START_TABLE = "panel_members_by_start"
PANEL_SIZES_TABLE = "panel_sizes"

_ASSIGNMENT_COLUMNS = ("provider_id", "eff_date", "pat_provider_id")
_LATEST_ASSIGNMENT_MERGE_RULE = MergeRule(
    ["person_id"],
    {
        name: f"max_by({name}, (eff_date, pat_provider_id))"
        for name in _ASSIGNMENT_COLUMNS
    },
)
_PATIENT_COUNT_MERGE_RULE = MergeRule(
    ["provider_id", "eff_date"], {"patients": "sum(patients)"}
)


def update_panel_sizes(assignments: DataFrame, warehouse: Warehouse) -> None:
    """Update each patient's current provider and each provider's patient count.

    The latest open assignment determines a patient's provider. Each batch looks up only its own
    patients and stores count deltas per provider and effective date. Panel sizes are summed from
    those counts, so a patient is always on exactly one panel and empty panels are dropped.
    """

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        stored_members = warehouse.read_if_held(MEMBERS_TABLE)
        previous = [
            members.join(batch_df, "person_id", "left_semi")
            for members in stored_members
        ]
        additions = _LATEST_ASSIGNMENT_MERGE_RULE.apply(
            stack([*previous, batch_df])
        ).withColumn("patients", lit(1))
        retractions = (members.withColumn("patients", lit(-1)) for members in previous)
        deltas = _PATIENT_COUNT_MERGE_RULE.apply(
            stack([additions, *retractions])
        ).filter("patients <> 0")
        deltas = materialize(deltas, "moves")
        panel_sizes = (
            _PATIENT_COUNT_MERGE_RULE.apply(
                stack([*warehouse.read_if_held(MEMBERS_BY_START_TABLE), deltas])
            )
            .filter("patients > 0")
            .groupBy("provider_id")
            .agg(
                F.sum("patients").alias("patients"),
                F.max("eff_date").alias("newest_eff_date"),
            )
        )
        return [
            merge(MEMBERS_TABLE, batch_df, _LATEST_ASSIGNMENT_MERGE_RULE),
            merge(MEMBERS_BY_START_TABLE, deltas, _PATIENT_COUNT_MERGE_RULE),
            replace(PANEL_SIZES_TABLE, panel_sizes),
        ]

    panel_assignments = filter_panel_assignments(assignments).withColumn(
        "eff_date", parse_date("eff_date")
    )
    process_available_batches(
        panel_assignments.select("person_id", *_ASSIGNMENT_COLUMNS),
        warehouse,
        PANEL_SIZES_TABLE,
        build_changes,
    )
