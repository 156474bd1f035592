"""Standard panel transfers and reports that run against a folder of source tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from careloom.operators.ordering import take_percent_sample
from careloom.operators.spans import END, START
from careloom.plans.extract import HISTORY_START, NOW, REPORT_YEAR, TODAY
from careloom.plans.panels import assignments, moves, reports
from careloom.plans.panels.job import TransferResult, run_panel_transfer
from careloom.plans.panels.settings import TransferSettings
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse

# Transfer a departing provider's patients to a specified successor.
FULL_TRANSFER_SETTINGS = TransferSettings(
    run_time=NOW,
    old_provider_id="3ab92b82-b69e-4bff-8f62-2abc6f2ef594",
    new_provider_id="8da37b02-c0a1-4b5f-970a-45bf6f0beb0b",
)

# Sample half of the panel, then transfer those last seen at one location within the past year.
PARTIAL_TRANSFER_SETTINGS = replace(
    FULL_TRANSFER_SETTINGS,
    percent=50,
    location_id="8fe05b5e-d819-4f21-9141-2c6e491f3049",
    stop_date=TODAY.replace(year=TODAY.year - 1),
)

# Transfer each patient to their last-seen provider if eligible, leaving no patient unassigned.
LAST_SEEN_TRANSFER_SETTINGS = replace(
    FULL_TRANSFER_SETTINGS, new_provider_id=None, keep_unassigned=True
)

# Reassign every active patient in the network to their last-seen provider.
REASSIGN_ALL_SETTINGS = TransferSettings(run_time=NOW)

# Percentage of all assignments included in the first of eight phases.
PHASE_PERCENT = 12.5


def _run_transfer(
    spark: SparkSession, folder: str, settings: TransferSettings
) -> tuple[Warehouse, TransferResult]:
    warehouse = Warehouse.scratch(spark)
    return warehouse, run_panel_transfer(
        Chart.from_folder(spark, folder), warehouse, settings
    )


def panel_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer a departing provider's active patients to a successor and return the new history."""
    warehouse, _ = _run_transfer(spark, folder, FULL_TRANSFER_SETTINGS)
    history = warehouse.read("patient_provider")
    detail_columns = history.drop("origin_id", "action", "modify_timestamp").columns
    return history.select("origin_id", "action", *detail_columns)


def panel_person_update(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer a departing provider's patients and return the provider on every person record."""
    warehouse, result = _run_transfer(spark, folder, FULL_TRANSFER_SETTINGS)
    update_flags = result.moves.select(
        "person_id", (col("outcome") == "moved").alias("updated")
    )
    updated_columns = (
        "primarycare_prov_id",
        "primarycare_prov_name",
        "modified_by",
        "modify_timestamp",
    )
    persons = warehouse.read("person").select("person_id", *updated_columns)
    return persons.join(update_flags, "person_id", "left").fillna(False, "updated")


def panel_transfer_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer part of a panel and label each assignment as moved or with its exclusion reason."""
    _, result = _run_transfer(spark, folder, PARTIAL_TRANSFER_SETTINGS)
    outcome = when(col("decision") == moves.SELECTED, "moved").otherwise(
        col("decision")
    )
    return result.decisions.withColumn("outcome", outcome).select(
        "pat_provider_id", "person_id", "last_visit_date", "last_location_id", "outcome"
    )


def panel_transfer_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer a panel's patients to their last-seen providers, leaving no patient unassigned."""
    warehouse, result = _run_transfer(spark, folder, LAST_SEEN_TRANSFER_SETTINGS)
    open_counts = (
        assignments.filter_open_assignments(warehouse.read("patient_provider"))
        .groupBy("person_id")
        .agg(count("*").alias("open_rows_after"))
    )
    return result.moves.join(open_counts, "person_id").select(
        "person_id",
        "candidate_rows",
        "last_provider_id",
        "target_provider_id",
        "outcome",
        "open_rows_after",
    )


def panel_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the last-seen transfer and count rows closed, opened and kept, and persons updated."""
    _, result = _run_transfer(spark, folder, LAST_SEEN_TRANSFER_SETTINGS)
    return result.counts


def panel_reassign_all(spark: SparkSession, folder: str) -> DataFrame:
    """Reassign every active patient to their last-seen provider and report changes per panel."""
    _, result = _run_transfer(spark, folder, REASSIGN_ALL_SETTINGS)
    return reports.summarise_panel_changes(Chart.from_folder(spark, folder), result)


def panel_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which assignments a network-wide reassignment would close (dry run)."""
    return moves.review_candidates(
        Chart.from_folder(spark, folder), REASSIGN_ALL_SETTINGS
    ).select(
        "pat_provider_id", "person_id", "provider_id", "last_visit_date", "decision"
    )


def panel_target_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's last-seen provider, which is also the transfer target if eligible."""
    chart = Chart.from_folder(spark, folder)
    return moves.with_target_provider(
        chart["person"].select("person_id"), chart, REASSIGN_ALL_SETTINGS
    )


def panel_last_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Find each patient's latest office visit in the last two years and its location."""
    return assignments.get_last_office_visits(Chart.from_folder(spark, folder), TODAY)


def panel_percent_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample an exact percentage of open assignments for a phased transfer."""
    columns = ("pat_provider_id", "person_id", "provider_id")
    candidates = assignments.filter_panel_assignments(
        Chart.from_folder(spark, folder)["patient_provider"]
    )
    return take_percent_sample(
        candidates.select(*columns), "pat_provider_id", PHASE_PERCENT
    )


def panel_size_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count each provider's assigned and active patients on the first of every month."""
    return reports.compute_monthly_panel_sizes(
        Chart.from_folder(spark, folder), HISTORY_START, TODAY
    )


def panel_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve overlapping and duplicate assignments into one provider timeline per patient."""
    timeline = assignments.build_provider_timeline(Chart.from_folder(spark, folder))
    return timeline.withColumnsRenamed({START: "valid_from", END: "valid_to"})


def panel_person_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients whose provider differs between the person record and assignment history."""
    return reports.find_provider_mismatches(Chart.from_folder(spark, folder))


def continuity_of_care(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each panel's patients saw the provider assigned to them at the time."""
    return reports.compute_continuity_of_care(
        Chart.from_folder(spark, folder), REPORT_YEAR
    )


def panel_capacity_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Propose balanced panels from the last two years of visits, subject to provider capacity."""
    two_years_ago = TODAY.replace(year=TODAY.year - 2)
    return reports.propose_balanced_panels(
        Chart.from_folder(spark, folder), two_years_ago, TODAY
    )
