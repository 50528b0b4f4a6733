"""K-means clustering of each cohort's active policies into model points.

All cohorts are clustered in the same scans. Each scan shuffles and collects one row per cluster, so
the driver loop handles four times ``num_clusters`` rows regardless of portfolio size.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qxbook.numerics.centres import nearest_centroids, seed_centroids
from qxbook.operators.rating import filter_active

# Features are scaled so that ten years of age equal a factor of e in cover or premium.
FEATURE_EXPRS = [
    "holder_age / 10 AS x",
    "ln(sum_assured) AS y",
    "ln(annual_premium) AS z",
]
FEATURE_COLUMNS = ["x", "y", "z"]

# Initial centroids are computed from all policies, aggregated into grid cells. The outer cells of
# each axis are unbounded, so the grid has a fixed size.
_GRID_CELL_WIDTH = 0.2
_GRID_SHAPE = {"x": 50, "y": 110, "z": 90}

# Maps each cohort ID to an array with one row of coordinates per cluster.
Centroids = Mapping[int, np.ndarray]


def cluster_model_points(
    policies: DataFrame,
    num_clusters: int = 12,
    min_stable_fraction: float = 0.97,
    max_passes: int = 300,
) -> DataFrame:
    """Assign each active policy to a cluster within its cohort and attach the cluster's statistics.

    A cohort with fewer than ``num_clusters`` distinct policies gets one cluster for each. Iteration
    stops when, in every cohort, at least ``min_stable_fraction`` of the policies are nearest to the
    mean of their own cluster. Raises ``RuntimeError`` if that takes more than ``max_passes``,
    rather than returning unconverged clusters.
    """
    cohort_expr = "2 * int(holder_gender = 'Male') + int(is_smoker) AS cohort"
    points = filter_active(policies).selectExpr("*", cohort_expr, *FEATURE_EXPRS)
    centroids = _init_centroids(points, num_clusters)
    stats = _compute_cluster_stats(points, centroids)
    for _ in range(max_passes):
        new_centroids = {
            cohort_id: _update_centroids(pdf, num_clusters)
            for cohort_id, pdf in stats.groupby("cohort")
        }
        new_stats = _compute_cluster_stats(points, new_centroids, former=centroids)
        cohort_totals = new_stats.groupby("cohort")[["stayed", "point_policies"]].sum()
        is_stable = (
            cohort_totals["stayed"]
            >= min_stable_fraction * cohort_totals["point_policies"]
        ).all()
        if is_stable and _count_centroids(centroids) == len(stats) == _count_centroids(
            new_centroids
        ):
            break
        centroids, stats = new_centroids, new_stats
    else:
        raise RuntimeError(
            f"the model points have not settled after {max_passes} passes"
        )
    summary_columns = ["model_point", "point_policies", "point_age", "point_cover"]
    summary_table = pa.Table.from_pandas(stats[["cohort", *summary_columns]])
    summary = points.sparkSession.createDataFrame(summary_table)
    return (
        points.withColumn("model_point", _nearest_centroid(centroids)["model_point"])
        .join(F.broadcast(summary), ["cohort", "model_point"], "left")
        .select("policy_id", "holder_gender", "is_smoker", *summary_columns)
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> Centroids:
    def seed_cohort(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values([f"box_{axis}" for axis in FEATURE_COLUMNS])
        centroids = seed_centroids(
            cells[FEATURE_COLUMNS].to_numpy(), cells["weight"].to_numpy(), num_clusters
        )
        return pd.DataFrame(centroids, columns=FEATURE_COLUMNS).assign(
            cohort=cells["cohort"].iloc[0]
        )

    grid_columns = {
        f"box_{axis}": F.width_bucket(
            axis, F.lit(0), F.lit(num_buckets * _GRID_CELL_WIDTH), num_buckets
        )
        for axis, num_buckets in _GRID_SHAPE.items()
    }
    seeds = (
        points.withColumns(grid_columns)
        .groupBy("cohort", *grid_columns)
        .agg(
            F.count("*").alias("weight"),
            *[F.avg(axis).alias(axis) for axis in FEATURE_COLUMNS],
        )
        .groupBy("cohort")
        .applyInPandas(seed_cohort, "cohort int, x double, y double, z double")
    )
    return {
        cohort_id: pdf[FEATURE_COLUMNS].to_numpy()
        for cohort_id, pdf in seeds.toPandas().groupby("cohort")
    }


def _compute_cluster_stats(
    points: DataFrame, centroids: Centroids, former: Centroids | None = None
) -> pd.DataFrame:
    """Compute each cluster's mean, farthest point and count of members unchanged since ``former``."""
    assigned = points.withColumns(
        {
            "now": _nearest_centroid(centroids),
            "was": _nearest_centroid(former)["model_point"] if former else F.lit(0),
        }
    )
    # Clamp the mean, since rounding error can make the average of identical values differ from them.
    mean_exprs = [
        f"least(greatest(avg({axis}), min({axis})), max({axis})) AS {axis}"
        for axis in FEATURE_COLUMNS
    ]
    farthest_exprs = [
        f"max_by({axis}, now.distance) AS outer_{axis}" for axis in FEATURE_COLUMNS
    ]
    stats = assigned.groupBy("cohort", "now.model_point").agg(
        F.expr("count(*) AS point_policies"),
        F.expr("avg(holder_age) AS point_age"),
        F.expr("sum(sum_assured) AS point_cover"),
        F.expr("count_if(now.model_point = was) AS stayed"),
        F.expr(
            " + ".join(f"(max({axis}) - min({axis}))" for axis in FEATURE_COLUMNS)
        ).alias("extent"),
        *map(F.expr, mean_exprs + farthest_exprs),
    )
    return stats.toPandas().sort_values(["cohort", "model_point"], ignore_index=True)


def _update_centroids(stats: pd.DataFrame, num_clusters: int) -> np.ndarray:
    """Return a cohort's cluster means, reseeding missing ones at the widest clusters' farthest points."""
    widest = stats[stats["extent"] > 0].nlargest(num_clusters - len(stats), "extent")
    return np.vstack(
        [stats[FEATURE_COLUMNS], widest[[f"outer_{axis}" for axis in FEATURE_COLUMNS]]]
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    @F.pandas_udf("model_point int, distance double")
    def assign_cluster(cohort: pd.Series, *features: pd.Series) -> pd.DataFrame:
        points = np.column_stack(features)
        labels = np.zeros(len(points), "int32")
        distances = np.zeros(len(points))
        for cohort_id, cohort_centroids in centroids.items():
            indices = np.flatnonzero(cohort == cohort_id)
            labels[indices], distances[indices] = nearest_centroids(
                points[indices], cohort_centroids
            )
        return pd.DataFrame({"model_point": labels + 1, "distance": distances})

    return assign_cluster("cohort", *FEATURE_COLUMNS)


def _count_centroids(centroids: Centroids) -> int:
    return sum(map(len, centroids.values()))
