"""Forecast each patient's charges for the next year."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, month

from careloom.functions.days import timestamp_to_date
from careloom.functions.numbers import MONEY_TOTAL_TYPE, sum_where
from careloom.plans.facts import billed_charges, is_excluded_from_reports
from careloom.plans.models.linear import fit_linear
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

FEATURES = ("total", "late_total", "charges", "visits", "behavioural_visits")

# Totals, charges and visits are highly correlated, so regularise to keep their weights similar.
RIDGE_PENALTY = 50


def forecast_charges(chart: Chart, year: int) -> DataFrame:
    """Predict net charges in ``year`` for each reportable patient charged in the previous year.

    The model trains on features from ``year - 2`` and labels from ``year - 1``, so no data from
    ``year`` or later leaks into training. The actual total for ``year`` is for evaluation only.
    """
    patient_years = materialize(
        _build_patient_year_features(chart, year - 2, year), "patient-years"
    )
    model = fit_linear(
        patient_years.filter(col("year") == year - 2),
        FEATURES,
        "next_total",
        RIDGE_PENALTY,
    )
    # Without usable training data, fall back to the previous year's total.
    prediction = model.value() if model.weights else col("total").cast("double")
    return patient_years.filter(col("year") == year - 1).select(
        "person_id",
        col("total").alias(f"total_{year - 1}"),
        col("next_total").alias(f"total_{year}"),
        greatest(prediction, lit(0.0)).alias(f"predicted_{year}"),
    )


def _build_patient_year_features(
    chart: Chart, start_year: int, end_year: int
) -> DataFrame:
    """Build ``FEATURES`` and ``next_total`` for each reportable patient and year with a charge."""
    annual_charges = (
        billed_charges(chart, date(start_year, 1, 1), date(end_year, 12, 31))
        .select("charge_id", "person_id", "service_date", "net")
        .distinct()
        .groupBy("person_id", F.year("service_date").alias("year"))
        .agg(
            F.sum("net").cast(MONEY_TOTAL_TYPE).alias("total"),
            sum_where(month("service_date") > 6, "net").alias("late_total"),
            count("*").alias("charges"),
        )
    )
    annual_visits = (
        chart.events(
            "patient_encounter", date(start_year, 1, 1), date(end_year - 1, 12, 31)
        )
        .groupBy("person_id", F.year(timestamp_to_date("enc_timestamp")).alias("year"))
        .agg(
            count("*").alias("visits"),
            count_if(col("rep_group") == "BH").alias("behavioural_visits"),
        )
    )
    return (
        annual_charges.join(annual_visits, ["person_id", "year"], "left")
        .fillna(0, ["visits", "behavioural_visits"])
        .withColumn("next_total", _next_year_total())
        .join(
            chart["person"].filter(~is_excluded_from_reports()),
            "person_id",
            "left_semi",
        )
    )


def _next_year_total() -> Column:
    next_year_window = (
        Window.partitionBy("person_id").orderBy("year").rangeBetween(1, 1)
    )
    return coalesce(F.max("total").over(next_year_window), lit(0))
