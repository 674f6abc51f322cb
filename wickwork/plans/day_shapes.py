"""K-means clustering of trading days (e.g. rising, falling) by range-normalized open and close."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
)

from wickwork.kernels.kmeans import fit_kmeans
from wickwork.operators.candles import aggregate_daily_candles
from wickwork.sources.scratch import materialize
from wickwork.sources.store import Store

_POSITIONS = {"open_position": "first_open", "close_position": "last_close"}
_CELLS_PER_AXIS = 100
# Minimum expected relative decrease in total squared distance to run another iteration.
_CONVERGENCE_TOLERANCE = 1e-4


def cluster_days(candles: DataFrame, store: Store, num_clusters: int = 4) -> DataFrame:
    """Return the normalized open, normalized close and cluster of each day with a positive range.

    Overwrites `day_shape_centres`. Centroids are initialized on a grid of about 10,000 weighted
    cells, with restarts to avoid a poor local optimum, then refined by k-means iterations over all
    days. Means use decimal sums, so the result does not depend on partitioning.
    """
    day_high, day_low = col("top"), col("bottom")
    positions = [
        ((col(price) - day_low).cast("double") / (day_high - day_low)).alias(name)
        for name, price in _POSITIONS.items()
    ]
    non_flat_days = aggregate_daily_candles(candles).filter(day_high > day_low)
    days = materialize(non_flat_days.select("symbol", "bar_date", *positions))
    centroids = _refine_centroids(
        days, _init_centroids(days, num_clusters), num_clusters
    )
    clustered = days.withColumn("cluster_id", _nearest_centroid(centroids))
    store.table("day_shape_centres").replace(
        clustered.groupBy("cluster_id").agg(
            count("*").alias("days"), *(avg(name).alias(name) for name in _POSITIONS)
        )
    )
    return clustered


def _init_centroids(days: DataFrame, num_clusters: int) -> np.ndarray:
    extent = days.agg(
        greatest(*(F.max(name) - F.min(name) for name in _POSITIONS))
    ).first()[0]
    cell_keys = [
        floor(col(name) * _CELLS_PER_AXIS / (extent or 1)) for name in _POSITIONS
    ]
    cells = (
        days.groupBy(*cell_keys)
        .agg(array(*_mean_positions(), count("*")).alias("cell"))
        .collect()
    )
    grid = np.array(sorted(row["cell"] for row in cells)).reshape(
        -1, len(_POSITIONS) + 1
    )
    return fit_kmeans(grid[:, :-1], grid[:, -1], num_clusters)


def _refine_centroids(
    days: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run k-means to convergence, seeding a missing cluster at the day farthest from its centroid."""
    while len(centroids):
        squared_distance = array_min(_squared_distances(centroids))
        cluster_stats = (
            days.groupBy(_nearest_centroid(centroids).alias("cluster"))
            .agg(
                count("*").alias("days"),
                array(*_mean_positions()).alias("mean"),
                F.sum(_to_decimal(squared_distance)).cast("double").alias("spread"),
                F.max(array(squared_distance, *_POSITIONS)).alias("farthest"),
            )
            .toArrow()
            .sort_by("cluster")
            .to_pydict()
        )
        means, (max_distance, *outlier) = np.array(cluster_stats["mean"]), max(
            cluster_stats["farthest"]
        )
        improvement = (
            np.square(means - centroids[cluster_stats["cluster"]]).sum(axis=1)
            @ cluster_stats["days"]
        )
        if len(means) < num_clusters and max_distance > 0:
            centroids = np.vstack([centroids[cluster_stats["cluster"]], outlier])
        elif improvement > _CONVERGENCE_TOLERANCE * sum(cluster_stats["spread"]) > 0:
            centroids = means
        else:
            break
    return centroids


def _mean_positions() -> list[Column]:
    return [
        (F.sum(_to_decimal(col(name))).cast("double") / count("*"))
        for name in _POSITIONS
    ]


def _to_decimal(value: Column) -> Column:
    return value.cast("decimal(25,24)")


def _squared_distances(centroids: np.ndarray) -> Column:
    distances = [
        sum(
            (col(name) - coordinate) ** 2
            for name, coordinate in zip(_POSITIONS, centroid)
        )
        for centroid in centroids.tolist()
    ]
    return array(*distances).cast("array<double>")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
