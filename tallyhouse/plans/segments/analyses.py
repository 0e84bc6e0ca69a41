"""Customer segmentation using k-means on standardized spend features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.clustering import (
    Clustering,
    fit_kmeans,
    nearest_centre,
    squared_distances,
)
from tallyhouse.models.training import training_set
from tallyhouse.operators.cleaning import all_finite
from tallyhouse.operators.scaling import Scaler
from tallyhouse.sources.tables import create_literal_df

KEY_COLUMN = "customer_id"
PROFILE_SCHEMA = (
    "segment int, feature string, mean_z double, member_count bigint, share double"
)


class Segmentation(NamedTuple):
    """Per-member segment and squared distance to its mean; per-segment size, share and means."""

    members: DataFrame
    profiles: DataFrame


def standardize_members(members: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop members with a null or non-finite feature, then z-score over the remaining rows."""
    valid_df = members.filter(all_finite(features)).select(KEY_COLUMN, *features)
    return Scaler.learn(valid_df, features).apply(valid_df)


def _fit_clusters(
    scaled_df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    **options: float
) -> dict[int, Clustering]:
    vectors_df = scaled_df.select(
        KEY_COLUMN, array_to_vector(F.array(*features)).alias("features")
    )
    with training_set(vectors_df, [KEY_COLUMN]) as train:
        return fit_kmeans(train, k_values, **options)


def segment(
    members: DataFrame, features: Sequence[str], k: int, seed: int, tolerance: float
) -> Segmentation:
    """Cluster the members whose features are all finite into ``k`` segments."""
    scaled_df = standardize_members(members, features)
    clustering = _fit_clusters(
        scaled_df, features, [k], seed=seed, tolerance=tolerance
    )[k]
    assigned_df = scaled_df.withColumn(
        "segment", nearest_centre(features, clustering.centres)
    )
    distance = F.get(squared_distances(features, clustering.means), "segment").alias(
        "squared_distance"
    )
    profiles = create_literal_df(
        members.sparkSession,
        [
            (segment_id, feature, mean, size, size / clustering.sizes.sum())
            for segment_id, size in enumerate(clustering.sizes)
            for feature, mean in zip(features, clustering.means[segment_id])
        ],
        PROFILE_SCHEMA,
    )
    return Segmentation(assigned_df.select(KEY_COLUMN, "segment", distance), profiles)


def compute_elbow_curve(
    members: DataFrame, features: Sequence[str], max_k: int, seed: int, tolerance: float
) -> DataFrame:
    """Compute the within-cluster sum of squares for 1 to ``max_k`` clusters."""
    scaled_df = standardize_members(members, features)
    clusterings = _fit_clusters(
        scaled_df, features, range(1, max_k + 1), seed=seed, tolerance=tolerance
    )
    return create_literal_df(
        members.sparkSession,
        [
            (k, clustering.sizes.sum(), clustering.cost)
            for k, clustering in clusterings.items()
        ],
        "k int, member_count bigint, wcss double",
    )
