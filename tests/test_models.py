"""Tests for the models: holdout accuracy, reproducibility and absence of temporal leakage."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, translate, when, year

from careloom import Chart
from careloom.functions.days import parse_date
from careloom.plans.extract import NOW, TODAY
from careloom.plans.models import queries
from careloom.plans.models.annual_charges import forecast_charges
from careloom.plans.models.linear import fit_linear, fit_logistic
from careloom.plans.models.no_shows import score_no_shows
from careloom.plans.models.queries import HOLDOUT_START_DATE
from careloom.plans.models.screening_risk import score_screening_risk
from careloom.plans.models.segments import VISIT_TYPES, segment_patients
from tests.building import collect_by_key, make_df, collect_sorted_rows
from tests.comparing import data_folder

CUTOFF_DATE = date(2017, 10, 2)


@pytest.fixture(scope="module")
def chart(spark) -> Chart:
    return Chart.from_folder(spark, data_folder("sf0.01"))


def repartition_chart(chart: Chart) -> Chart:
    return Chart(chart.spark, lambda name: chart[name].repartition(3))


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_no_show_probabilities_meet_auc_and_calibration_thresholds(spark):
    scored_pdf = queries.no_show_model(spark, data_folder("sf0.1")).toPandas()
    assert scored_pdf.appt_id.is_unique and scored_pdf.probability.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.missed, scored_pdf.probability) >= 0.65
    assert abs(scored_pdf.probability.mean() - scored_pdf.missed.mean()) <= 0.05


def test_no_show_scores_ignore_same_day_and_future_outcomes(chart):
    kept_ind = col("appt_kept_ind")
    flipped_ind = when(
        parse_date("appt_date") >= CUTOFF_DATE, translate(kept_ind, "YN", "NY")
    ).otherwise(kept_ind)
    modified_chart = chart.with_tables(
        appointments=chart["appointments"].withColumn("appt_kept_ind", flipped_ind)
    )
    before, after = (
        collect_by_key(
            score_no_shows(input_chart, HOLDOUT_START_DATE, TODAY),
            "appt_id",
            "probability",
        )
        for input_chart in (chart, repartition_chart(modified_chart))
    )
    appt_dates = collect_by_key(
        chart["appointments"].withColumn("day", parse_date("appt_date")),
        "appt_id",
        "day",
    )
    assert CUTOFF_DATE in map(appt_dates.get, before)
    assert (
        min(appt_dates[appt] for appt in before if before[appt] != after[appt])
        > CUTOFF_DATE
    )


def test_screening_scores_meet_auc_threshold(spark):
    scored_pdf = queries.positive_screening_model(
        spark, data_folder("sf0.1")
    ).toPandas()
    assert scored_pdf.enc_id.is_unique and scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.positive, scored_pdf.score) >= 0.62


def test_screening_scores_use_only_records_dated_and_created_earlier(
    spark, chart, chart_of
):
    day_before = datetime(2017, 10, 1, 23)
    visit_day = datetime(2017, 10, 2)
    prior_positives = {
        -1: None,
        -2: (day_before, visit_day),
        -3: (visit_day, day_before),
    }
    prior_positives[-4] = (day_before, day_before)
    visits = []
    for person_id, timestamps in prior_positives.items():
        visit = {"person_id": person_id, "screening": {"txt_score": "positive"}}
        visits.append(
            visit | {"enc_id": person_id, "enc_timestamp": visit_day.replace(hour=9)}
        )
        if timestamps:
            visit |= {"enc_timestamp": timestamps[0], "create_timestamp": timestamps[1]}
            visits.append(visit | {"enc_id": person_id * 10})
    encounters_df = chart["patient_encounter"].union(
        chart_of(patient_encounter=visits)["patient_encounter"]
    )
    scored_df = score_screening_risk(
        chart.with_tables(patient_encounter=encounters_df), HOLDOUT_START_DATE, NOW
    )
    scores = collect_by_key(scored_df, "enc_id", "score")
    assert scores[-1] == scores[-2] == scores[-3] < scores[-4]


def test_charge_forecast_outperforms_mean_baseline(spark):
    forecast = (
        queries.annual_charge_model(spark, data_folder("sf0.1"))
        .toPandas()
        .astype(float)
    )
    model_error, baseline_error = (
        math.dist(forecast.total_2017, predictions)
        for predictions in (
            forecast.predicted_2017,
            [forecast.total_2016.mean()] * len(forecast),
        )
    )
    assert (forecast.predicted_2017 >= 0).all() and model_error <= 0.9 * baseline_error


def test_charge_forecast_has_no_leakage_from_target_year(chart):
    historical_chart = chart.with_tables(
        charges=chart["charges"].where(
            year(parse_date("begin_date_of_service")) < 2017
        ),
        patient_encounter=chart["patient_encounter"].where(
            year("enc_timestamp") < 2017
        ),
    )
    columns = ("person_id", "total_2016", "predicted_2017")
    forecast_df = forecast_charges(repartition_chart(historical_chart), 2017)
    assert collect_sorted_rows(forecast_df, *columns) == collect_sorted_rows(
        forecast_charges(chart, 2017), *columns
    )


def test_yearly_totals_are_exact(chart_of):
    rows = [
        (1, "20160101", 10),
        (1, "20161231", -4),
        (1, "20170101", 7),
        (2, "20160601", None),
    ]
    rows += [(3, "20160601", 5), (4, "20160601", 5), (5, "20170601", 5)]
    charges = [
        {
            "charge_id": n,
            "person_id": person_id,
            "begin_date_of_service": day,
            "amt": amount,
        }
        for n, (person_id, day, amount) in enumerate(rows)
    ]
    persons = [
        {"person_id": n, "report_exclude_ind": "Y" if n == 3 else None}
        for n in (1, 2, 3, 5)
    ]
    forecast_df = forecast_charges(chart_of(charges=charges * 2, person=persons), 2017)
    assert collect_sorted_rows(forecast_df) == [(1, 6, 7, 6.0), (2, 0, 0, 0.0)]


def test_segments_have_low_inertia_and_are_independent_of_partitioning(chart):
    segments_df = segment_patients(chart, 2017)
    assert collect_sorted_rows(segments_df) == collect_sorted_rows(
        segment_patients(repartition_chart(chart), 2017)
    )
    patients_pdf = segments_df.toPandas()
    points = np.log1p(patients_pdf[list(VISIT_TYPES)])
    centroids = points.groupby(patients_pdf.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == patients_pdf.segment).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_each_distinct_visit_mix_gets_own_segment_when_fewer_than_k(chart_of):
    visits = [
        {"person_id": n, "rep_group": group, "enc_timestamp": datetime(2017, 5, 1)}
        for n, group in enumerate(["MED", "med", "BH", "OTHER"])
    ]
    chart = chart_of(
        patient_encounter=visits, person=[{"person_id": n} for n in range(4)]
    )
    assert collect_by_key(segment_patients(chart, 2017), "person_id", "segment") == {
        0: 1,
        1: 1,
        2: 0,
    }


def test_regressions_recover_known_weights_and_drop_constant_features(spark):
    rng = np.random.default_rng(7)
    xs = rng.normal(size=5000)
    labels = rng.random(5000) < 1 / (1 + np.exp(1 - 2 * xs))
    rows = list(zip(xs.tolist(), [1.0] * 5000, labels.tolist(), (3 * xs + 5).tolist()))
    train_df = make_df(spark, "x double, flat double, hit boolean, y double", rows)
    logistic = fit_logistic(train_df, ["x", "flat"], "hit")
    linear = fit_linear(train_df, ["x", "flat"], "y", shrinkage=1)
    assert (logistic.intercept, *logistic.weights.values()) == pytest.approx(
        (-1, 2), abs=0.15
    )
    assert (linear.intercept, *linear.weights.values()) == pytest.approx(
        (5, 3), abs=0.01
    )


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0.5), ([True, True], 0.75), ([False], 1 / 3)]
)
def test_logistic_falls_back_to_base_rate_with_fewer_than_two_classes(
    spark, labels, chance
):
    train_df = make_df(spark, "x int, hit boolean", list(enumerate(labels)))
    probability = fit_logistic(train_df, ["x"], "hit").probability()
    assert spark.range(1).select(probability).first()[0] == pytest.approx(
        chance, abs=1e-5
    )
