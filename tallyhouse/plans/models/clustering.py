"""Cluster municipalities by the monthly distribution of their deaths over a year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.defaults import YEAR
from tallyhouse.functions.constants import constant_array
from tallyhouse.operators.filters import filter_year
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.register.records import CODE
from tallyhouse.plans.reports.counts import get_latest_counts
from tallyhouse.scratch import checkpoint

_MONTHS = 12
# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 6
# Accept a clustering once this fraction of the rows is closest to its own cluster's mean.
_CONVERGENCE_RATIO = 0.99
# Spark requires an iteration limit. Set it high enough that only the tolerance stops a fit.
_MAX_ITERATIONS = 2**31 - 1


def build_monthly_curves(
    reports: DataFrame, year: int = YEAR, min_deaths: int = 20
) -> DataFrame:
    """Build a ``curve`` of monthly death shares per municipality with at least ``min_deaths``."""
    month = F.month("fecha")
    monthly_sums = [
        F.sum(F.when(month == n + 1, F.col("muertes")).otherwise(0))
        for n in range(_MONTHS)
    ]
    totals = (
        get_latest_counts(filter_year(reports, "fecha", year))
        .groupBy(CODE)
        .agg(
            F.sum("muertes").alias("total_deaths"),
            F.array(*monthly_sums).alias("months"),
        )
        .filter(F.col("total_deaths") >= min_deaths)
    )
    shares = F.transform("months", lambda deaths: deaths / F.col("total_deaths"))
    return totals.select(CODE, "total_deaths", shares.alias("curve"))


def cluster_curves(
    curves: DataFrame, n_clusters: int = 4, tolerance: float = 1e-4
) -> DataFrame:
    """Replace each ``curve`` with its ``cluster_no`` and its ``distance`` from the cluster mean.

    k-means runs until no centroid moves more than ``tolerance``. The model is refitted with a
    tighter tolerance while too many rows are closer to another cluster's mean than to their own.
    """
    curves = checkpoint(curves)
    passthrough_columns = [name for name in curves.columns if name != "curve"]
    nearest_cluster = (
        F.array_position("distances", F.array_min("distances")).cast("int") - 1
    )
    mean_curve = F.array(*(F.avg(F.col("curve")[month]) for month in range(_MONTHS)))
    assigned_distance = F.col("distances")[F.col("cluster_no")]
    while True:
        centroids = _fit_centroids(curves, n_clusters, tolerance)
        assignments = _with_distances(curves, centroids).withColumn(
            "cluster_no", nearest_cluster
        )
        means = dict(assignments.groupBy("cluster_no").agg(mean_curve).collect())
        assignments = _with_distances(
            assignments, [means.get(n) for n in range(n_clusters)]
        )
        stable_ratio = assignments.agg(
            F.avg((assigned_distance == F.array_min("distances")).cast("int"))
        ).first()[0]
        if stable_ratio is None or stable_ratio >= _CONVERGENCE_RATIO:
            return assignments.select(
                *passthrough_columns, "cluster_no", assigned_distance.alias("distance")
            )
        tolerance /= 100


def _with_distances(
    curves: DataFrame, centroids: list[list[float] | None]
) -> DataFrame:
    distances = F.transform(
        constant_array(centroids, "array<double>"), _distance_from_curve
    )
    return curves.withColumn("distances", distances)


def _fit_centroids(
    curves: DataFrame, n_clusters: int, tolerance: float
) -> list[list[float]]:
    distinct_curves = checkpoint(curves.groupBy("curve").count())
    if distinct_curves.count() <= n_clusters:
        return sorted(row.curve for row in distinct_curves.collect())
    points = distinct_curves.select(array_to_vector("curve").alias("features"), "count")

    def fit(seed: int):
        kmeans = KMeans(
            k=n_clusters,
            weightCol="count",
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=tolerance,
        )
        return kmeans.fit(points)

    models = run_in_parallel(curves.sparkSession, fit, range(_NUM_INITIALIZATIONS))
    best_model = min(
        models, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost)
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _distance_from_curve(other: Column) -> Column:
    squared_diffs = F.zip_with("curve", other, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
