"""Run the screening measure and write the results to the quality report's detail table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from careloom.functions.codes import first_matching_label
from careloom.functions.days import day_literal
from careloom.plans.measure.compliance import SharedEvidence, outcomes
from careloom.plans.measure.settings import MeasureSettings
from careloom.sources.chart import Chart
from careloom.sources.warehouse import TableChange, Warehouse, replace

DETAIL_TABLE = "quality_detail"
MEASURE_NAME = "depression_screening"

# Detail table text for each outcome. The quality report matches on these strings.
OUTCOME_TEXTS = {
    "no_follow_up": "Positive depression screening found with no follow-up",
    "not_screened": "No depression screening found.",
    "compliant": "Member is compliant.",
}


def detail_rows(
    chart: Chart, settings: MeasureSettings, shared: SharedEvidence | None = None
) -> DataFrame:
    """Return each non-excluded cohort patient's outcome, formatted for the detail table."""
    outcome_text = first_matching_label(
        {text: col("outcome") == name for name, text in OUTCOME_TEXTS.items()}
    )
    return (
        outcomes(chart, settings, shared)
        .filter(~col("excluded"))
        .select(
            "person_id",
            (col("outcome") == "compliant").cast("int").alias("compliant"),
            outcome_text.alias("measure_details"),
        )
    )


def build_detail_change(
    df: DataFrame, measure: str, run_time: datetime, report_year: str, report_type: str
) -> TableChange:
    """Build a change that overwrites detail rows for one measure, run date, report year and type."""
    details = df.select(
        "person_id",
        "compliant",
        lit(measure).alias("measure"),
        "measure_details",
        day_literal(run_time.date()).alias("create_timestamp"),
        lit(report_year).alias("uds_year"),
        lit(report_type).alias("uds_type"),
    )
    return replace(
        DETAIL_TABLE,
        details,
        f"{measure}/{run_time.date()}/{report_year}/{report_type}",
    )


def run_screening_measure(
    chart: Chart,
    warehouse: Warehouse,
    settings: MeasureSettings,
    shared: SharedEvidence | None = None,
) -> DataFrame:
    """Compute the measure, write it to the detail table and return the stored rows.

    A run overwrites only the rows for its measure, run date, report year and report type, even if
    the result is empty. It is idempotent and safe to retry after a failure. For multiple runs on
    one chart, pass the result of ``materialize_shared_evidence`` to avoid rescanning every table.
    """
    report_params = settings.run_time, settings.uds_year, settings.uds_type
    detail_change = build_detail_change(
        detail_rows(chart, settings, shared), MEASURE_NAME, *report_params
    )
    warehouse.publish(detail_change)
    return warehouse.read(DETAIL_TABLE, detail_change.part)
