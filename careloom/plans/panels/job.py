"""Panel transfer job that atomically updates the assignment history and the person table.

Changes are materialized before they are joined so that Spark has size statistics for them. When
the panel is small enough to broadcast, both tables are rewritten without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from careloom.functions.codes import first_matching_label, deterministic_guid
from careloom.functions.days import timestamp_literal
from careloom.operators.changes import UPDATED, update_from, update_where
from careloom.operators.tally import RowCounter
from careloom.plans.masters import PRACTICE_ID, SYSTEM_USER, master_list_items
from careloom.plans.panels.assignments import PRIMARY_CARE_ROLE
from careloom.plans.panels.moves import SELECTED, plan_moves, review_candidates
from careloom.plans.panels.settings import TransferSettings
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import TableChange, Warehouse, replace

# Audit tables. Each run writes its own partition in addition to rewriting the two source tables.
DECISIONS_TABLE = "panel_decisions"
MOVES_TABLE = "panel_moves"
CHANGE_COUNTS_TABLE = "panel_change_counts"

# Reason codes for the assignments that a transfer closes and opens.
CLOSING_REASON = "TERMINATION"
OPENING_REASON = "TRANSFER"

# Maximum length of the provider name on a person record, in characters.
PROVIDER_NAME_LENGTH = 30


class UnknownProviderError(ValueError):
    """Raised when the target provider is not in the master list."""


@dataclass(frozen=True)
class TransferResult:
    """Persisted results of a panel transfer.

    Attributes:
        decisions: One row per candidate assignment; see ``review_candidates``.
        moves: One row per affected patient; see ``plan_moves``.
        counts: A single row with ``rows_closed``, ``persons_updated``, ``rows_opened`` and
            ``rows_kept``, collected while the two tables were written.
    """

    decisions: DataFrame
    moves: DataFrame
    counts: DataFrame


def run_panel_transfer(
    chart: Chart, warehouse: Warehouse, settings: TransferSettings
) -> TransferResult:
    """Transfer patients and atomically publish the ``patient_provider`` and ``person`` tables.

    The job is idempotent: a run already published with the same settings on the same day is
    skipped, so rerunning a partial transfer does not move more patients. To build on earlier
    transfers, pass ``chart.updated_from(warehouse)``.
    """
    run = settings.run_name
    if not warehouse.holds(CHANGE_COUNTS_TABLE, run):
        chart.require(
            "patient_provider", "charges", "patient_encounter", "person", "mstr_lists"
        )
        _require_known_provider(chart, settings.new_provider_id)
        decisions = materialize(review_candidates(chart, settings), "decisions")
        selected = decisions.filter(col("decision") == SELECTED)
        moves = materialize(plan_moves(selected, chart, settings), "moves")
        counter = RowCounter()
        action_conditions = {
            f"rows_{name}": col("action") == name
            for name in ("closed", "opened", "kept")
        }
        history = counter.count(
            apply_moves_to_history(chart, selected, moves, settings),
            **action_conditions,
        )
        persons = counter.count(
            apply_moves_to_persons(chart, moves, settings), persons_updated=col(UPDATED)
        )
        warehouse.publish(
            replace("patient_provider", history),
            replace("person", persons.drop(UPDATED)),
            replace(DECISIONS_TABLE, decisions, run),
            replace(MOVES_TABLE, moves, run),
            summary=partial(_build_counts_change, chart.spark, counter, run),
        )
    return TransferResult(
        *(
            warehouse.read(table, run)
            for table in (DECISIONS_TABLE, MOVES_TABLE, CHANGE_COUNTS_TABLE)
        )
    )


def apply_moves_to_history(
    chart: Chart, selected: DataFrame, moves: DataFrame, settings: TransferSettings
) -> DataFrame:
    """Return the full assignment history with the moves applied and an ``action`` on each row.

    ``action`` is ``closed``, ``kept``, ``opened`` or ``unchanged``. ``origin_id`` is the row's own
    ID or, for an opened row, the lowest ID it replaces. Closed rows end and opened rows start on
    the run date.
    """
    run_date = lit(settings.run_time.strftime("%Y%m%d"))
    outcomes = selected.join(moves, "person_id").select("pat_provider_id", "outcome")
    action_conditions = {
        "unchanged": col("outcome").isNull(),
        "kept": col("outcome") == "kept",
    }
    closed_updates = {"exp_date": run_date, "reason_exp_id": lit(CLOSING_REASON)}
    kept_updates = {"reason_exp_id": lit(None)}
    existing_rows = (
        chart["patient_provider"]
        .join(materialize(outcomes, "fates"), "pat_provider_id", "left")
        .withColumn("origin_id", col("pat_provider_id"))
        .withColumn(
            "action", first_matching_label(action_conditions, otherwise="closed")
        )
        .drop("outcome")
        .transform(
            update_where,
            col("action") == "closed",
            closed_updates | _audit_columns(settings),
        )
        .transform(
            update_where,
            col("action") == "kept",
            kept_updates | _audit_columns(settings),
        )
    )
    new_rows = _moved(moves).withColumns(
        {
            "action": lit("opened"),
            "pat_provider_id": deterministic_guid(
                "assignment", "origin_id", "target_provider_id", run_date
            ),
            "practice_id": lit(PRACTICE_ID),
            "provider_id": col("target_provider_id"),
            "reason_exp_id": lit(OPENING_REASON),
            "eff_date": run_date,
            "exp_date": lit(""),
            "ud_pat_prov_nbr": lit(PRIMARY_CARE_ROLE),
            "created_by": lit(SYSTEM_USER),
            **_audit_columns(settings),
        }
    )
    return existing_rows.unionByName(new_rows.select(*existing_rows.columns))


def apply_moves_to_persons(
    chart: Chart, moves: DataFrame, settings: TransferSettings
) -> DataFrame:
    """Return the full person table, setting the new provider and ``UPDATED`` on moved patients."""
    truncated_name = substring("description", 1, PROVIDER_NAME_LENGTH)
    provider_names = master_list_items(
        chart, "primarycare_prov_id", primarycare_prov_name=truncated_name
    )
    updates = (
        _moved(moves)
        .select("person_id", col("target_provider_id").alias("primarycare_prov_id"))
        .join(provider_names, "primarycare_prov_id", "left")
        .withColumns(_audit_columns(settings))
    )
    materialized_updates = materialize(updates, "person-changes")
    return update_from(chart["person"], materialized_updates, "person_id", marked=True)


def require_listed_as_provider(chart: Chart, item_id: str) -> None:
    """Raise ``UnknownProviderError`` unless the ID is a provider entry in the master list."""
    providers = chart["mstr_lists"].filter(col("list_type") == "provider")
    _require_known_provider(chart.with_tables(mstr_lists=providers), item_id)


def _build_counts_change(
    spark: SparkSession, tally: RowCounter, run: str
) -> TableChange:
    counts = tally.counts()
    metric_names = ("rows_closed", "persons_updated", "rows_opened", "rows_kept")
    columns = (lit(counts[name]).cast("bigint").alias(name) for name in metric_names)
    return replace(
        CHANGE_COUNTS_TABLE, spark.range(0, 1, numPartitions=1).select(*columns), run
    )


def _require_known_provider(chart: Chart, provider_id: str | None) -> None:
    if provider_id is None:
        return
    if chart["mstr_lists"].filter(col("item_id") == provider_id).isEmpty():
        raise UnknownProviderError(f"there is no provider {provider_id}")


def _moved(moves: DataFrame) -> DataFrame:
    return moves.filter(col("outcome") == "moved")


def _audit_columns(settings: TransferSettings) -> dict[str, Column]:
    return {
        "modified_by": lit(SYSTEM_USER),
        "modify_timestamp": timestamp_literal(settings.run_time),
    }
