"""K-means that gives the same clusters on every run and under any partitioning.

MLlib's seeding samples per partition, so its result changes with the cluster's size, and it may
return fewer clusters than asked for. Here the seeds come from a coarse grid of the data, and
every sum is a decimal, which does not depend on the order of the rows.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from martwright.functions.numbers import to_double

# The seeding grid, in standard deviations: at most 33 cells per feature, whatever the data.
_CELL_WIDTH = 0.25
_CELLS_FROM_CENTRE = 16

_NUM_INIT_RUNS = 10
_INIT_ITERATIONS = 30
_MAX_PASSES = 500

# The search ends once no centre moves further than this many standard deviations.
_SETTLED = 0.02


def standardize_features(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature scaled to mean 0 and deviation 1, or as 0 if it is constant."""
    summaries = (
        struct(
            _decimal_mean(feature),
            _decimal_mean(feature * feature),
            F.max(feature) - F.min(feature),
        )
        for feature in features.values()
    )
    scaled = dict.fromkeys(features, lit(0.0))
    for name, (mean, mean_square, extent) in zip(
        features, rows.agg(*summaries).first()
    ):
        if extent:
            deviation = max(mean_square - mean**2, 0) ** 0.5 or extent
            scaled[name] = (features[name] - mean) / deviation
    return rows.withColumns(scaled)


def k_means(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add ``cluster``, from 0, to points with standardized features. They should be stored.

    Each pass brings back one row per cluster. All ``k`` are used if there are that many distinct
    points: while one is missing, the point that lies farthest from its centre founds it.
    """
    axes = [col(name) for name in features]
    spot = array(*axes)
    summary = (
        array(*map(_decimal_mean, axes)).alias("centre"),
        (F.min(spot) != F.max(spot)).alias("varied"),
        F.max(struct("_nearest.distance", spot.alias("spot"))).alias("farthest"),
    )
    centres = _init_centroids(points, axes, k)
    for _ in range(_MAX_PASSES):
        assigned = points.withColumn("_nearest", _nearest(axes, centres))
        clusters = sorted(assigned.groupBy("_nearest.cluster").agg(*summary).collect())
        moved = np.array([cluster.centre for cluster in clusters]).reshape(
            -1, len(axes)
        )
        shifts = np.abs(moved - centres[[cluster.cluster for cluster in clusters]])
        strays = [cluster.farthest for cluster in clusters if cluster.varied]
        if len(clusters) < k and strays:
            centres = np.vstack([moved, max(strays).spot])
        elif (shifts < _SETTLED).all():
            return assigned.select(*points.columns, "_nearest.cluster")
        else:
            centres = moved
    raise ArithmeticError(f"The clusters did not settle within {_MAX_PASSES} passes")


def _decimal_mean(value: Column) -> Column:
    return to_double(F.sum(value.cast("decimal(28,16)"))) / count("*")


def _nearest(axes: Sequence[Column], centres: np.ndarray) -> Column:
    """A struct of the squared ``distance`` to the nearest centre and that centre's ``cluster``."""

    def option(cluster: int, centre: list[float]) -> Column:
        gaps = [axis - at for axis, at in zip(axes, centre)]
        distance = sum(gap * gap for gap in gaps)
        return struct(distance.alias("distance"), lit(cluster).alias("cluster"))

    return array_min(
        array(*(option(*numbered) for numbered in enumerate(centres.tolist())))
    )


def _init_centroids(points: DataFrame, axes: Sequence[Column], k: int) -> np.ndarray:
    """The best of several k-means++ fits to the grid cells, weighted by their points."""
    low = lit(-_CELLS_FROM_CENTRE)
    high = lit(_CELLS_FROM_CENTRE)
    grid = (greatest(low, least(high, floor(axis / _CELL_WIDTH))) for axis in axes)
    content = count("*").alias("weight"), array(*map(_decimal_mean, axes)).alias("spot")
    cells = sorted(
        points.groupBy(*grid).agg(*content).select("weight", "spot").collect()
    )
    if not cells:
        return np.zeros((1, len(axes)))
    weights, spots = (np.array(part, dtype=float) for part in zip(*cells))

    def distances(centres: np.ndarray) -> np.ndarray:
        return ((spots[:, None, :] - centres[None]) ** 2).sum(axis=2)

    def fit(random: np.random.Generator) -> np.ndarray:
        centres = spots[[random.choice(len(spots), p=weights / weights.sum())]]
        while (
            len(centres) < k
            and (pull := weights * distances(centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [centres, spots[random.choice(len(spots), p=pull / pull.sum())]]
            )
        for _ in range(_INIT_ITERATIONS):
            shares = (
                np.eye(len(centres))[distances(centres).argmin(axis=1)]
                * weights[:, None]
            )
            shares = shares[:, shares.any(axis=0)]
            centres = shares.T @ spots / shares.sum(axis=0)[:, None]
        return centres

    fits = (fit(np.random.default_rng(seed)) for seed in range(_NUM_INIT_RUNS))
    return min(fits, key=lambda centres: weights @ distances(centres).min(axis=1))
