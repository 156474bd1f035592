"""Standard loads and data-quality reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.quality import histories, preparing, validation
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse


def chart_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the person records into typed policy, income and problem tables."""
    warehouse = Warehouse.scratch(spark)
    histories.load_histories(Chart.from_folder(spark, folder), warehouse)
    return histories.read_histories(warehouse)


def prepared_chart_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, cast and store the six event tables, and return their daily control totals."""
    return preparing.prepare_with_totals(
        Chart.from_folder(spark, folder), Warehouse.scratch(spark)
    )


def raw_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, blank, valid and malformed values in raw date and numeric string columns."""
    return validation.profile_raw_values(Chart.from_folder(spark, folder))


def broken_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List orphaned foreign key values and the number of rows each affects."""
    return validation.broken_references(Chart.from_folder(spark, folder))
