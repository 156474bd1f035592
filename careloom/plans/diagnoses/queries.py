"""Standard diagnosis tables and reports over a folder of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careloom.functions.days import timestamp_literal
from careloom.plans.diagnoses import reports, tables
from careloom.plans.extract import REPORT_YEAR
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse


def diagnosis_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a long-format diagnosis table from procedures, charges and problem lists."""
    return tables.write_diagnosis_facts(
        Chart.from_folder(spark, folder), Warehouse.scratch(spark)
    )


def diagnosis_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the diagnosis registry in batches by creation time, loading the report year twice."""
    chart = Chart.from_folder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    created_at = col("create_timestamp")
    start, end = (
        timestamp_literal(datetime(year, 1, 1))
        for year in (REPORT_YEAR, REPORT_YEAR + 1)
    )
    in_report_year = (created_at >= start) & (created_at < end)
    for period_filter in (
        created_at < start,
        in_report_year,
        in_report_year,
        created_at >= end,
    ):
        batch = {
            name: chart[name].filter(period_filter)
            for name in ("patient_procedure", "charges")
        }
        tables.update_registry(chart.with_tables(**batch), warehouse)
    return warehouse.read(tables.REGISTRY)


def value_set_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and new patients per value set and year."""
    return reports.prevalence(Chart.from_folder(spark, folder))


def top_diagnoses_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten diagnoses with the most patients at each location in the report year."""
    return reports.top_by_location(Chart.from_folder(spark, folder), REPORT_YEAR)


def diagnosis_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find diagnosis pairs that co-occur in patients and compute their lift."""
    return reports.comorbidities(Chart.from_folder(spark, folder))
