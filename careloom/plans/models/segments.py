"""Segment patients by visit mix using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count_if, log1p

from careloom.functions.days import get_year_bounds
from careloom.plans.facts import is_excluded_from_reports
from careloom.session import run_concurrently
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

# Maps each visit count feature to its report group code.
VISIT_TYPES = {"med": "MED", "bh": "BH", "den": "DEN", "anc": "ANC"}


def segment_patients(
    chart: Chart, year: int, num_segments: int = 6, num_restarts: int = 4
) -> DataFrame:
    """Return each reportable patient's annual visit counts and zero-based k-means ``segment``.

    Counts are log-transformed to emphasise visit mix and limit the influence of high utilisers.
    There are far fewer distinct count vectors than patients, so clustering runs on the distinct
    vectors, weighted by patient count.
    """
    visit_counts = materialize(_count_visits_by_type(chart, year), "visit-counts")
    features = [log1p(visit_type) for visit_type in VISIT_TYPES]
    centroids = _fit_best_centroids(
        visit_counts.groupBy(*VISIT_TYPES).count(), num_segments, num_restarts
    )
    squared_distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_index = array_position(squared_distances, array_min(squared_distances)) - 1
    return visit_counts.withColumn("segment", nearest_index.cast("int"))


def _count_visits_by_type(chart: Chart, year: int) -> DataFrame:
    report_group = col("rep_group")
    return (
        chart.events("patient_encounter", *get_year_bounds(year))
        .filter(report_group.isin(*VISIT_TYPES.values()))
        .groupBy("person_id")
        .agg(
            *(
                count_if(report_group == code).alias(name)
                for name, code in VISIT_TYPES.items()
            )
        )
        .join(
            chart["person"].filter(~is_excluded_from_reports()),
            "person_id",
            "left_semi",
        )
    )


def _fit_best_centroids(
    visit_profiles: DataFrame, num_segments: int, num_restarts: int
) -> list[list[float]]:
    """Fit k-means with several seeds concurrently and return the lowest-cost model's centroids."""
    # Random initialisation depends on partitioning and row order, so fix both for reproducibility.
    train_df = (
        visit_profiles.repartition(4, *VISIT_TYPES)
        .sortWithinPartitions(*VISIT_TYPES)
        .select(
            array_to_vector(array(*map(log1p, VISIT_TYPES))).alias("features"), "count"
        )
        .persist()
    )
    try:
        k = min(num_segments, train_df.count())
        if k < 2:
            return [[0.0] * len(VISIT_TYPES)]
        k_means = partial(
            KMeans, k=k, weightCol="count", initMode="random", maxIter=100
        )
        fit_tasks = [
            partial(k_means(seed=seed).fit, train_df) for seed in range(num_restarts)
        ]
        models = run_concurrently(visit_profiles.sparkSession, fit_tasks)
    finally:
        train_df.unpersist()
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return sorted(
        [round(float(coord), 9) for coord in centroid]
        for centroid in best_model.clusterCenters()
    )
