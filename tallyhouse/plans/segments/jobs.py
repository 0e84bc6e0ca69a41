"""Entry points for wholesale customer jobs. Input table: loyalty_members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.clustering import TOLERANCE
from tallyhouse.operators import profiling
from tallyhouse.operators.scaling import Scaler
from tallyhouse.plans.segments import analyses
from tallyhouse.sources.storage import OutputDirectory
from tallyhouse.sources.tables import read_table

# A customer's sales channel and region, and their yearly spend in each product group.
FEATURE_COLUMNS = (
    "channel_code",
    "region_code",
    "fresh",
    "milk",
    "grocery",
    "frozen",
    "detergents_paper",
    "delicassen",
)
SEGMENT_COUNT = 5


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loyalty_members")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = SEGMENT_COUNT,
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Segment customers using k-means on their standardized spend features.

    Fitting stops when an iteration's relative decrease in the sum of squares is below
    ``tolerance``. Writes ``customer_segments``, ``segment_profiles`` and ``segment_missing_cells``.
    """
    members = _read_members(spark, data_dir)
    segmentation = analyses.segment(members, features, k, seed, tolerance)
    segments, *_ = OutputDirectory(spark, output_dir).replace_all(
        {
            "customer_segments": segmentation.members,
            "segment_profiles": segmentation.profiles,
            "segment_missing_cells": profiling.summarize_missing_cells(
                {"loyalty_members": members}
            ),
        }
    )
    return segments


def segment_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SEGMENT_COUNT,
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = 0,
    tolerance: float = TOLERANCE,
    segments_dir: str | None = None,
) -> DataFrame:
    """Return each segment's size, share of customers and mean z-score per feature.

    Pass the ``output_dir`` of a ``customer_segments`` run as ``segments_dir`` to read its saved
    profiles instead of refitting.
    """
    if segments_dir is not None:
        profiles_path = OutputDirectory(spark, segments_dir).path("segment_profiles")
        return spark.read.schema(analyses.PROFILE_SCHEMA).parquet(profiles_path)
    return analyses.segment(
        _read_members(spark, data_dir), features, k, seed, tolerance
    ).profiles


def segment_elbow_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 19,
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the within-cluster sum of squares for each k, to choose the number of segments."""
    return analyses.compute_elbow_curve(
        _read_members(spark, data_dir), features, max_k, seed, tolerance
    )


def spend_standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the feature columns to z-scores and write the scaler to ``spend_scaler``."""
    members = _read_members(spark, data_dir).select(
        analyses.KEY_COLUMN, *FEATURE_COLUMNS
    )
    scaler = Scaler.learn(members, FEATURE_COLUMNS)
    OutputDirectory(spark, output_dir).replace("spend_scaler", scaler.to_table(spark))
    return scaler.apply(members)


def spend_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the feature columns."""
    return profiling.compute_correlations(
        _read_members(spark, data_dir), FEATURE_COLUMNS
    )


def spend_scatter_matrix(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each pair of feature columns, for a scatter matrix."""
    return profiling.compute_scatter_matrix(
        _read_members(spark, data_dir), FEATURE_COLUMNS, bins
    )


def spend_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles per feature."""
    return profiling.describe(_read_members(spark, data_dir), FEATURE_COLUMNS)


def spend_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram for each feature column."""
    return profiling.compute_histograms(
        _read_members(spark, data_dir), FEATURE_COLUMNS, bins
    )
