"""Validate customer segmentation against the best of many single-node k-means runs."""

from pathlib import Path

import numpy as np
import pytest

from tallyhouse.models import clustering, training
from tallyhouse.plans.segments import jobs
from tallyhouse.sources.tables import read_table
from tests import exact_solvers
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables


def load_standardized_points(data_dir):
    members_pdf = run_sql(
        data_dir, "FROM loyalty_members ORDER BY customer_id"
    ).to_pandas()
    points = members_pdf[list(jobs.FEATURE_COLUMNS)].dropna().to_numpy(float)
    return exact_solvers.z_scores(points, points)


def write_loyalty_members(data_dir, amounts):
    rows = [
        (customer_id, None, 1, 1, amount, 0, 0, 0, 0, 0)
        for customer_id, amount in enumerate(amounts)
    ]
    return write_tables(data_dir, loyalty_members=rows)


def test_segments_and_profiles_match_reference(spark, small_dir, tmp_path):
    points = load_standardized_points(small_dir)
    segments_df = jobs.customer_segments(spark, small_dir, str(tmp_path))
    _, segments, distances = map(np.array, zip(*sorted(collect_rows(segments_df))))
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    centroid_distances = exact_solvers.squared_distances(points, centroids)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.99
    assert distances.sum() <= 1.3 * exact_solvers.min_kmeans_cost(points, 5)

    segment_sizes = np.bincount(segments).tolist()
    expected_profiles = [
        (segment_id, feature, mean, size, size / len(points))
        for segment_id, size in enumerate(segment_sizes)
        for feature, mean in zip(jobs.FEATURE_COLUMNS, centroids[segment_id].tolist())
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "segment_profiles")), expected_profiles
    )
    assert_same_rows(
        jobs.segment_profiles(spark, "unused", segments_dir=str(tmp_path)),
        expected_profiles,
    )
    members_df = read_table(spark, small_dir, "loyalty_members")
    members_df.repartition(5).write.parquet(str(tmp_path / "loyalty_members.parquet"))
    assert_same_rows(jobs.segment_profiles(spark, str(tmp_path)), expected_profiles)


@pytest.mark.parametrize("distinct", [1, 3, 5, 6, 9])
def test_no_segment_is_empty_given_enough_distinct_points(spark, tmp_path, distinct):
    amounts = [1] * 200 + [10**power for power in range(distinct)] + [None]
    assignments = collect_rows(
        jobs.customer_segments(spark, write_loyalty_members(tmp_path, amounts))
    )
    assert len(assignments) == len(amounts) - 1
    assert {segment for _, segment, _ in assignments} == set(range(min(distinct, 5)))


@pytest.mark.slow
def test_elbow_curve_is_close_to_reference_cost(spark, tiny_dir):
    points = load_standardized_points(tiny_dir)
    curve = collect_rows(jobs.segment_elbow_curve(spark, tiny_dir))
    assert [(k, count) for k, count, _ in curve] == [
        (k, len(points)) for k in range(1, 20)
    ]
    assert curve[0][2] == pytest.approx(points.size)
    for k, _, cost in curve:
        assert 0.9 <= cost / exact_solvers.min_kmeans_cost(points, k) <= 1.3


def test_elbow_cost_is_zero_once_k_reaches_distinct_point_count(spark, tmp_path):
    curve_df = jobs.segment_elbow_curve(
        spark, write_loyalty_members(tmp_path, [0, 0, 1, 1, 10, 10])
    )
    variance = np.var([0, 1, 10])
    costs = [cost for _, _, cost in collect_rows(curve_df)]
    assert costs[:2] == pytest.approx([6, 1 / variance])
    assert costs[2:] == [0] * 17


@pytest.mark.slow
def test_segments_profiles_and_elbow_curve_are_independent_of_parallelism(
    spark, small_dir, monkeypatch
):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    results = []
    for num_tasks in (2, 8):
        monkeypatch.setattr(
            training, "_task_count", lambda _, num_tasks=num_tasks: num_tasks
        )
        output_dfs = [
            job(spark, data_dir)
            for job in (jobs.customer_segments, jobs.segment_profiles)
        ]
        results.append(
            [*output_dfs, jobs.segment_elbow_curve(spark, data_dir, max_k=6)]
        )
    for two_task_df, eight_task_df in zip(*results):
        assert_same_rows(two_task_df, eight_task_df)


def test_raises_when_clustering_does_not_converge(spark, small_dir, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    with pytest.raises(training.ConvergenceError):
        jobs.customer_segments(spark, small_dir)
