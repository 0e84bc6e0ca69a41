"""Seeded k-means for multiple values of k at once.

A single k-means run often converges to a poor local optimum, and restarting MLlib for every k of an
elbow curve would scan the data a thousand times. Instead, the rows are reduced once to a coreset of
a few hundred weighted points, on which restarts are cheap. The best initial centres for each k are
then refined on the full data, with all k sharing the same passes. Rows are sampled by hashing their
keys, so the results do not depend on partitioning.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import double_sql, quoted
from tallyhouse.models.training import MAX_ITERATIONS, ConvergenceError, TrainingSet
from tallyhouse.operators.sampling import uniform_draw

TOLERANCE = 1e-5

_DRAWS, _POINTS_PER_DRAW_AND_CLUSTER = 4, 3
_NUM_RESTARTS = 20

# Partial aggregates per task and cluster. ``sums`` holds the row count, summed squared distances
# and summed offsets; ``farthest`` holds the largest squared distance for that k, then its point.
_PARTIAL_SUMS_SCHEMA = (
    "k long, cluster long, sums array<double>, farthest array<double>"
)


class Clustering(NamedTuple):
    """The result of assigning every row to the nearest of the ``centres``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost_to_centres: float
    farthest_point: np.ndarray

    @property
    def gain(self) -> float:
        """The reduction in total squared distance from moving the centres to the cluster means."""
        return float(self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1))

    @property
    def cost(self) -> float:
        """The within-cluster sum of squared distances to the cluster means."""
        return max(self.cost_to_centres - self.gain, 0.0)

    def in_order(self) -> Self:
        """Sort the clusters by their means, so that equal clusterings get the same cluster ids."""
        order = np.lexsort(self.means.round(9).T[::-1])
        return self._replace(
            centres=self.centres[order],
            means=self.means[order],
            sizes=self.sizes[order],
        )


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre, and the point's offset from it."""
    cluster_ids = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return cluster_ids, points - centres[cluster_ids]


def _cluster_sums(
    cluster_ids: np.ndarray, values: np.ndarray, num_clusters: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(cluster_ids, column, num_clusters) for column in values.T]
    )


def _assign_clusters(
    points: DataFrame, centres_by_k: Mapping[int, np.ndarray]
) -> dict[int, Clustering]:
    """Assign rows to clusters for every set of centres in one pass, shuffling only partial sums."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, farthest = {}, {}
        for batch in batches:
            matrix = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for k, centres in centres_by_k.items():
                cluster_ids, offsets = _find_nearest_centres(matrix, centres)
                costs = (offsets**2).sum(axis=1)
                terms = np.column_stack([np.ones(len(matrix)), costs, offsets])
                sums[k] = sums.get(k, 0) + _cluster_sums(
                    cluster_ids, terms, len(centres)
                )
                farthest[k] = max(
                    farthest.get(k, []), [costs.max(), *matrix[costs.argmax()]]
                )
        if sums:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "k": k,
                        "cluster": cluster,
                        "sums": cluster_sums,
                        "farthest": farthest[k],
                    }
                    for k in sums
                    for cluster, cluster_sums in enumerate(sums[k])
                ]
            )

    width = 2 + next(iter(centres_by_k.values())).shape[1]
    sums_sql = ", ".join(f"sum(sums[{i}])" for i in range(width))
    cluster_stats = sorted(
        points.select("point")
        .mapInArrow(aggregate_partition, _PARTIAL_SUMS_SCHEMA)
        .groupBy("k", "cluster")
        .agg(F.expr(f"array({sums_sql}) AS sums"), F.expr("max(farthest) AS farthest"))
        .collect()
    )

    def build_clustering(k: int) -> Clustering:
        non_empty = [row for row in cluster_stats if row.k == k and row.sums[0] > 0]
        centres = centres_by_k[k][[row.cluster for row in non_empty]]
        sizes, costs, offsets = np.hsplit(
            np.array([row.sums for row in non_empty]), [1, 2]
        )
        means = centres + offsets / sizes
        farthest_point = np.array(non_empty[0].farthest[1:])
        return Clustering(
            centres, means, sizes[:, 0].astype(int), costs.sum(), farthest_point
        )

    return {k: build_clustering(k) for k in centres_by_k}


def _build_coreset(
    points: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> Clustering:
    """Cluster the rows around points sampled by squared distance from the points chosen so far.

    This is k-means|| (Bahmani et al., 2012), with a fixed-size weighted sample in each round.
    """
    sampled: set[tuple[float, ...]] = set()
    for round_idx in range(_DRAWS):
        cost = _cost_to_centres(np.array(sorted(sampled))) if sampled else F.lit(1.0)
        priority = cost / (
            F.lit(1e-300) - F.log1p(-uniform_draw(keys, seed, f"centres {round_idx}"))
        )
        ranked = points.withColumn("priority", priority).orderBy(
            F.desc("priority"), *keys
        )
        sampled.update(tuple(row.point) for row in ranked.head(sample_size))
    return _assign_clusters(points, {0: np.array(sorted(sampled))})[0]


def _cost_to_centres(centres: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def min_squared_distance(points: pa.Array) -> pa.Array:
        matrix = points.flatten().to_numpy().reshape(-1, centres.shape[1])
        return pa.array((_find_nearest_centres(matrix, centres)[1] ** 2).sum(axis=1))

    return min_squared_distance("point")


def _select_initial_centres(coreset: Clustering, k: int, seed: int) -> np.ndarray:
    """Cluster the coreset from several k-means++ initialisations and return the best centres."""
    points, weights = coreset.means, coreset.sizes
    if len(points) <= k:
        return points
    rng = np.random.default_rng([abs(seed), k])
    weighted = np.column_stack([weights, points * weights[:, np.newaxis]])

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights * (_find_nearest_centres(points, centres)[1] ** 2).sum(axis=1)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        for _ in range(k):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = compute_costs(centres)
        for _ in range(10):
            sums = _cluster_sums(_find_nearest_centres(points, centres)[0], weighted, k)
            np.divide(sums[:, 1:], sums[:, :1], out=centres, where=sums[:, :1] > 0)
        return centres

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centres: compute_costs(centres).sum(),
    )


def fit_kmeans(
    train: TrainingSet,
    k_values: Sequence[int],
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> dict[int, Clustering]:
    """Fit k-means for each k in ``k_values``, with at most one cluster per distinct point.

    A clustering has converged when the relative cost reduction of a pass is within ``tolerance``.
    """
    if not train.size:
        empty = np.empty((0, 0))
        return dict.fromkeys(
            k_values, Clustering(empty, empty, np.empty(0, int), 0.0, np.empty(0))
        )
    points = train.rows.select(*train.keys, vector_to_array("features").alias("point"))
    coreset = _build_coreset(
        points, train.keys, _POINTS_PER_DRAW_AND_CLUSTER * max(k_values), seed
    )

    unconverged, results = {
        k: _select_initial_centres(coreset, k, seed) for k in k_values
    }, {}
    for _ in range(MAX_ITERATIONS):
        latest = _assign_clusters(points, unconverged)
        unconverged = {}
        for k, clustering in latest.items():
            if clustering.gain > tolerance * clustering.cost_to_centres:
                unconverged[k] = clustering.means
            elif len(clustering.centres) < k and clustering.cost > 0:
                unconverged[k] = np.vstack(
                    [clustering.means, clustering.farthest_point]
                )
        results |= latest
        if not unconverged:
            return {k: clustering.in_order() for k, clustering in results.items()}
    raise ConvergenceError(
        f"k-means needs over {MAX_ITERATIONS} passes for k in {list(unconverged)}."
    )


def squared_distances(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array of squared distances from the point in ``columns`` to each centre."""

    def build_distance_sql(centre: np.ndarray) -> str:
        diffs = (
            f"{quoted(name)} - {double_sql(value)}"
            for name, value in zip(columns, centre)
        )
        return " + ".join(f"pow({diff}, 2)" for diff in diffs)

    return F.expr(
        f"CAST(array({', '.join(map(build_distance_sql, centres))}) AS array<double>)"
    )


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the zero-based index of the centre nearest to the point in ``columns``."""
    distances = squared_distances(columns, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
