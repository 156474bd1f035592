"""Standard billing reports and audits over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.billing import anomalies, audits, totals
from careloom.sources.chart import Chart


def procedure_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every procedure's amount with the list price in effect on its service date."""
    return audits.price_audit(Chart.from_folder(spark, folder))


def procedure_charge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the services that were not billed, billed twice or billed incorrectly."""
    return audits.reconcile(Chart.from_folder(spark, folder))


def charge_chain_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Trace corrections back to their original charge and compute each chain's net amount."""
    return audits.chain_balances(Chart.from_folder(spark, folder))


def charge_totals_by_payer_class(spark: SparkSession, folder: str) -> DataFrame:
    """Total charges, visits and patients by year, payer class and department, with subtotals."""
    return totals.by_payer_class(Chart.from_folder(spark, folder))


def approx_charge_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and 95th percentile of each service's amounts and billing delays."""
    return totals.percentiles_by_service(Chart.from_folder(spark, folder))


def approx_frequent_service_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the (service, first diagnosis) pairs that occur on more than 0.1% of all charges."""
    return totals.frequent_service_diagnoses(Chart.from_folder(spark, folder))


def unusual_billing_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Rank providers and charges for audit by deviation from their services' billing baselines."""
    return anomalies.rank_billing_anomalies(Chart.from_folder(spark, folder))


def contractor_billing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rank contractors and their charges for audit by deviation from the billing baselines."""
    return anomalies.rank_contractor_anomalies(Chart.from_folder(spark, folder))
