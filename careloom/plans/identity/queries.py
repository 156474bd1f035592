"""Standard duplicate patient queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.identity.clusters import duplicate_clusters
from careloom.plans.identity.fuzzy import probable_duplicates
from careloom.plans.identity.merging import chart_sizes, merge_patient_records
from careloom.sources.chart import Chart
from careloom.sources.warehouse import Warehouse


def duplicate_patient_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicate person records so that reports can count each patient once."""
    return duplicate_clusters(Chart.from_folder(spark, folder))


def fuzzy_patient_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Score probable duplicate record pairs for staff to confirm and merge."""
    return probable_duplicates(Chart.from_folder(spark, folder))


def patient_record_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each patient's duplicate records and return record, entry and row counts per chart."""
    warehouse = Warehouse.scratch(spark)
    merge_patient_records(Chart.from_folder(spark, folder), warehouse)
    return chart_sizes(warehouse)
