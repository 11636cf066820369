"""Deterministic k-means whose result does not depend on how the data is partitioned.

MLlib's k-means samples per partition and may return fewer clusters than requested. This version
initialises the centres from a fixed-size histogram of all points, then refines them with Lloyd
iterations over the full table, using exact integer sums. With this initialisation, convergence
takes only a few scans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    struct,
)

from chargelake.errors import DataError

_HISTOGRAM_CELLS = 2**16
_NUM_INITIALISATIONS = 8


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: centres in the original feature units, and the divisor used to scale each feature."""

    features: tuple[str, ...]
    spreads: np.ndarray
    centres: np.ndarray

    def distances(self) -> Column:
        """Return an array column of the squared distances from a row to each centre."""

        def squared_distance_sql(centre: list[float]) -> str:
            terms = zip(self.features, centre, self.spreads.tolist())
            return " + ".join(
                f"pow(({feature} - {value!r}D) / {scale!r}D, 2)"
                for feature, value, scale in terms
            )

        return expr(
            f"array({', '.join(map(squared_distance_sql, self.centres.tolist()))})"
        )

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the zero-based index of the nearest centre, and the squared distance to it as `<output_col>_distance`."""
        min_distance = array_min("_distances")
        assignment_cols = {
            output_col: (array_position("_distances", min_distance) - 1).cast("int"),
            f"{output_col}_distance": min_distance,
        }
        return (
            df.withColumn("_distances", self.distances())
            .withColumns(assignment_cols)
            .drop("_distances")
        )

    def centre(self, cluster_col: str, feature: str) -> Column:
        """Return the `feature` coordinate of the centre indexed by `cluster_col`."""
        return get(
            lit(self.centres[:, self.features.index(feature)].tolist()),
            col(cluster_col),
        )


def fit_kmeans(
    points_df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    tolerance: float,
    standardise: bool = False,
) -> Clustering:
    """Fit `num_clusters` non-empty clusters, or fewer only if there are not enough distinct points.

    Each centre converges to within `tolerance` of the mean of its points. The input is scanned
    several times, so stage it first. With `standardise`, features are scaled to unit variance.

    Raises:
        DataError: if points are so close that rounding makes the iterations cycle without converging.
    """
    features = tuple(features)
    variance_exprs = (
        expr(
            f"{_exact_mean_sql(f'pow({feature}, 2)')} - pow({_exact_mean_sql(feature)}, 2)"
        )
        for feature in features
    )
    stat_exprs = (
        array(*exprs)
        for exprs in (map(F.min, features), map(F.max, features), variance_exprs)
    )
    row_count, *feature_stats = points_df.agg(count("*"), *stat_exprs).first()
    if not row_count:
        return Clustering(
            features, np.ones(len(features)), np.zeros((1, len(features)))
        )
    min_values, max_values, variances = map(np.array, feature_stats)
    cell_means, weights = _histogram(points_df, features, min_values, max_values)
    scales = np.sqrt(
        np.where(
            standardise & (max_values > min_values) & (variances > 0), variances, 1.0
        )
    )

    model = Clustering(
        features,
        scales,
        _select_initial_centres(cell_means / scales, weights, num_clusters) * scales,
    )
    seen_centres = set()
    while model.centres.tobytes() not in seen_centres:
        seen_centres.add(model.centres.tobytes())
        assigned_df = model.assign(points_df, "cluster")
        means = np.array(
            [
                row[1]
                for row in sorted(
                    _means_by(assigned_df, ["cluster"], features).collect()
                )
            ]
        )
        if len(means) < num_clusters and (
            farthest_point := _find_farthest_point(assigned_df, features)
        ):
            means = np.vstack([means, farthest_point])
        elif len(means) == len(model.centres):
            if (
                np.linalg.norm((means - model.centres) / scales, axis=1).max()
                <= tolerance
            ):
                return model
        model = Clustering(features, scales, means)
    raise DataError("the points lie too close together for their centres to settle")


def _exact_mean_sql(value: str) -> str:
    """Build SQL for a mean that is independent of summation order, by summing values as two fixed-point integers."""
    coarse_sql = f"floor({value} * {2**16})"
    fine_sql = f"floor(({value} * {2**16} - {coarse_sql}) * {2**24})"
    return f"(sum({coarse_sql}) + sum({fine_sql}) / {2**24}) / {2**16} / count(*)"


def _means_by(
    points_df: DataFrame, keys: Sequence[Column | str], features: Sequence[str]
) -> DataFrame:
    mean_expr = expr(f"array({', '.join(map(_exact_mean_sql, features))}) AS mean")
    return points_df.groupBy(*keys).agg(mean_expr, count("*").alias("weight"))


def _histogram(
    points_df: DataFrame,
    features: Sequence[str],
    min_values: np.ndarray,
    max_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the points in each non-empty cell of a fixed-size grid."""
    intervals_per_axis = int(_HISTOGRAM_CELLS ** (1 / len(features))) - 1
    widths = np.where(
        max_values > min_values, (max_values - min_values) / intervals_per_axis, 1.0
    )
    axes = zip(features, min_values.tolist(), widths.tolist())
    cell_keys = [
        expr(f"floor(({feature} - {start!r}D) / {width!r}D)")
        for feature, start, width in axes
    ]
    means, weights = zip(
        *sorted(
            _means_by(points_df, cell_keys, features).select("mean", "weight").collect()
        )
    )
    return np.array(means), np.array(weights, dtype=float)


def _find_farthest_point(
    assigned_df: DataFrame, features: Sequence[str]
) -> list[float] | None:
    """Return the point farthest from its centre among clusters with more than one distinct point, if any."""
    point = array(*features)
    clusters_df = assigned_df.groupBy("cluster").agg(
        F.max(struct("cluster_distance", point.alias("point"))).alias("farthest"),
        (F.min(point) != F.max(point)).alias("divisible"),
    )
    farthest = clusters_df.filter("divisible").agg(F.max("farthest")).first()[0]
    return farthest and farthest.point


def _select_initial_centres(
    cell_means: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centres from several seeded k-means++ runs on the histogram."""
    rng = np.random.default_rng(0)
    runs = [
        _run_lloyd_iterations(
            cell_means,
            weights,
            _init_kmeans_plus_plus(cell_means, weights, num_clusters, rng),
        )
        for _ in range(_NUM_INITIALISATIONS)
    ]
    return np.array(sorted(min(runs, key=lambda run: run[0])[1].tolist()))


def _init_kmeans_plus_plus(
    cell_means: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
) -> np.ndarray:
    centres = []
    min_sq_distances = np.full(len(cell_means), np.inf)
    sampling_weights = weights
    while len(centres) < num_clusters and sampling_weights.any():
        centres.append(
            cell_means[
                rng.choice(len(cell_means), p=sampling_weights / sampling_weights.sum())
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((cell_means - centres[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centres)


def _run_lloyd_iterations(
    cell_means: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    cost = np.inf
    while True:
        sq_distances = sum(
            (cell_means[:, [axis]] - centres[:, axis]) ** 2
            for axis in range(cell_means.shape[1])
        )
        labels, previous_cost, cost = (
            sq_distances.argmin(axis=1),
            cost,
            float((weights * sq_distances.min(axis=1)).sum()),
        )
        if cost >= previous_cost:
            return cost, centres
        cluster_sizes = np.bincount(labels, weights)
        weighted_sums = np.column_stack(
            [np.bincount(labels, weights * values) for values in cell_means.T]
        )
        centres = (
            weighted_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
