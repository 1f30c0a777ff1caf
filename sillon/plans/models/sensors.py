"""Sensor reading models: fault classification, soil clustering and multivariate outlier detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.functions.numbers import all_of
from sillon.functions.regions import region_key
from sillon.functions.times import as_utc
from sillon.operators.keys import join_per_key_aggregate
from sillon.plans.models.features import Scaler
from sillon.plans.sensors.readings import deduplicate_readings
from sillon.schemas import READING_KEY, SENSOR_MEASURES
from sillon.sources.folders import materialize

SOIL_MEASURES = ("ph_sol", "azote", "phosphore", "potassium", "carbone_organique")
CONDITION_MEASURES = ("temperature_air", "temperature_sol", "humidite_sol", "ph_sol")

# The 99.9th percentile of the squared Mahalanobis distance for four jointly normal measures.
OUTLIER_THRESHOLD = 18.47

_SEED = 7
# K-means converges when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def classify_faults(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Classify each reading at or after ``cutoff`` as ``normal`` or a fault type, using only its measures.

    Faults are rare, so the decision tree is trained with balanced class weights.
    """
    label = F.when(~F.col("is_anomaly"), "normal").when(
        F.col("is_anomaly"), F.get("anomaly_types", 0)
    )
    df = materialize(
        deduplicate_readings(readings, SENSOR_MEASURES, label.alias("actual_label"))
    )
    is_train = F.col("event_ts") < as_utc(cutoff)
    train_df = df.where(is_train).dropna(subset="actual_label")
    test_df = df.where(~is_train)
    class_counts = dict(
        train_df.groupBy("actual_label")
        .count()
        .orderBy(F.desc("count"), "actual_label")
        .collect()
    )
    if not class_counts:
        return test_df.select(
            *READING_KEY, "actual_label", F.lit("").alias("predicted_label")
        ).limit(0)

    scaler = Scaler.fit(train_df, SENSOR_MEASURES)
    indexer = StringIndexerModel.from_labels(
        list(class_counts), "actual_label", "label"
    )
    class_weights = F.lit(
        [scaler.training_rows / count for count in class_counts.values()]
    )
    weighted_df = indexer.transform(train_df).withColumn(
        "weight", F.get(class_weights, F.col("label").cast("int"))
    )
    tree = DecisionTreeClassifier(
        maxDepth=6, maxBins=128, minInstancesPerNode=3, weightCol="weight", seed=_SEED
    )
    predictions = tree.fit(scaler.with_features(weighted_df)).transform(
        scaler.with_features(test_df)
    )
    decoded_df = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=list(class_counts)
    ).transform(predictions)
    return decoded_df.select(*READING_KEY, "actual_label", "predicted_label")


def _merge_closest_clusters(
    centroids: Sequence[np.ndarray], sizes: Sequence[int], num_clusters: int
) -> list[np.ndarray]:
    """Merge clusters by Ward's method until at most ``num_clusters`` remain, and return their centroids."""
    clusters = [(centroid, size) for centroid, size in zip(centroids, sizes) if size]

    def merge_cost(pair: tuple[int, int]) -> float:
        (centroid_a, size_a), (centroid_b, size_b) = (clusters[index] for index in pair)
        return (
            size_a * size_b / (size_a + size_b) * np.sum((centroid_a - centroid_b) ** 2)
        )

    while len(clusters) > num_clusters:
        i, j = min(combinations(range(len(clusters)), 2), key=merge_cost)
        (centroid_b, size_b), (centroid_a, size_a) = clusters.pop(j), clusters[i]
        clusters[i] = (
            (size_a * centroid_a + size_b * centroid_b) / (size_a + size_b),
            size_a + size_b,
        )
    return [centroid for centroid, _ in clusters]


def cluster_soil_profiles(readings: DataFrame, num_profiles: int = 4) -> DataFrame:
    """Cluster readings into soil profiles by standardised pH and nutrients, numbered by ascending mean pH.

    With a small k, k-means often converges to a local optimum with two centroids in one profile. To avoid
    restarts over the full dataset, it is run once with a larger k and the clusters are then merged.
    """
    df = materialize(
        deduplicate_readings(readings, SOIL_MEASURES, "region").dropna(
            subset=list(SOIL_MEASURES)
        )
    )
    scaler = Scaler.fit(df, SOIL_MEASURES)
    if not scaler.has_variation:
        return df.select(*READING_KEY, "region", F.lit(0).alias("soil_profile"))

    model = KMeans(
        k=4 * num_profiles, maxIter=2**31 - 1, tol=_CONVERGENCE_TOLERANCE, seed=_SEED
    ).fit(scaler.with_features(df))
    centroids = _merge_closest_clusters(
        model.clusterCenters(), model.summary.clusterSizes, num_profiles
    )
    distances = F.array(*map(scaler.squared_distance, centroids))
    clustered_df = df.withColumn(
        "cluster", F.array_position(distances, F.array_min(distances))
    )
    clusters_by_ph = sorted(
        clustered_df.groupBy("cluster").avg("ph_sol").take(num_profiles),
        key=lambda row: row[::-1],
    )
    profile = (
        F.array_position(
            F.lit([row.cluster for row in clusters_by_ph]), F.col("cluster")
        )
        - 1
    )
    return clustered_df.select(
        *READING_KEY, "region", profile.cast("int").alias("soil_profile")
    )


def _factorise_covariances(covariances: DataFrame, num_measures: int) -> DataFrame:
    """Apply Gaussian elimination to each row's covariance matrix, stored in columns ``c_i_j`` (``j <= i``).

    In the result, ``c_j_j`` is the residual variance of measure ``j`` after regressing on the preceding
    measures, and ``c_i_j`` is the covariance of measure ``i`` with that residual.
    """
    for pivot in range(num_measures - 1):
        updates = {
            f"c_{i}_{j}": F.expr(
                f"c_{i}_{j} - try_divide(c_{i}_{pivot} * c_{j}_{pivot}, c_{pivot}_{pivot})"
            )
            for i in range(pivot + 1, num_measures)
            for j in range(pivot + 1, i + 1)
        }
        covariances = covariances.withColumns(updates)
    return covariances


def score_multivariate_outliers(
    readings: DataFrame,
    measures: Sequence[str] = CONDITION_MEASURES,
    threshold: float = OUTLIER_THRESHOLD,
    min_readings: int = 30,
) -> DataFrame:
    """Score each reading by its squared Mahalanobis distance from its region's mean.

    The score is null if the region has too few readings or a singular covariance matrix.
    """
    df = materialize(deduplicate_readings(readings, measures, region_key()).dropna())
    indices = range(len(measures))
    moments = df.groupBy("region_key").agg(
        (
            (F.count("*") >= min_readings)
            & all_of(F.min(name) < F.max(name) for name in measures)
        ).alias("enough"),
        *(F.avg(measures[i]).alias(f"mean_{i}") for i in indices),
        *(
            F.covar_samp(measures[i], measures[i]).alias(f"variance_{i}")
            for i in indices
        ),
        *(
            F.covar_samp(measures[i], measures[j]).alias(f"c_{i}_{j}")
            for i in indices
            for j in range(i + 1)
        ),
    )
    is_invertible = all_of(F.expr(f"c_{i}_{i} > 1e-11 * variance_{i}") for i in indices)
    models = _factorise_covariances(moments, len(measures)).withColumn(
        "usable", F.col("enough") & is_invertible
    )

    scored = join_per_key_aggregate(df, models, ["region_key"])
    for i in indices:
        explained = sum(
            F.expr(f"try_divide(c_{i}_{j}, c_{j}_{j}) * surprise_{j}") for j in range(i)
        )
        scored = scored.withColumn(
            f"surprise_{i}", F.col(measures[i]) - F.col(f"mean_{i}") - explained
        )
    score = F.when(
        F.col("usable"),
        sum(
            F.expr(f"try_divide(surprise_{i} * surprise_{i}, c_{i}_{i})")
            for i in indices
        ),
    )
    is_outlier = F.coalesce(score > threshold, F.lit(False))
    return scored.select(
        *READING_KEY,
        "region_key",
        score.alias("outlier_score"),
        is_outlier.alias("is_outlier"),
    )
