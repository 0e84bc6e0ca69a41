"""Tests that pruned top-k inner product search matches a brute-force search."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import vector_search
from tallyhouse.llm.vector_search import quantize, top_k_inner_products
from tallyhouse.sources.tables import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_random_vectors(num_vectors, dim, sigma):
    rng = random.Random(dim)
    scales = (rng.lognormvariate(5, sigma) for _ in range(num_vectors))
    return list(
        enumerate([round(rng.gauss(0, scale)) for _ in range(dim)] for scale in scales)
    )


@pytest.mark.parametrize(
    ("width", "spread", "tile_rows"), [(2, 0.05, 4000), (3, 2, 90), (32, 0, 700)]
)
def test_search_is_exact_across_shards_and_blocks(spark, width, spread, tile_rows):
    vectors = make_random_vectors(3000, width, spread)
    input_dfs = (
        create_literal_df(spark, rows, VECTOR_SCHEMA)
        for rows in (vectors[::25], vectors)
    )
    result_df = top_k_inner_products(*input_dfs, max_tile_components=width * tile_rows)
    assert_same_rows(result_df, brute_force_top_k(vectors[::25], vectors, 5))


def test_both_pruning_strategies_skip_most_inner_products(monkeypatch):
    angles = np.random.default_rng(0).uniform(0, 2 * math.pi, 8000)
    norms = np.repeat([100_000, 100], 4000)
    points = (np.stack([np.cos(angles), np.sin(angles)]) * norms).T.astype(np.int64)
    item_table = pa.table(
        {"id": range(8000), "vector": points.tolist(), "norm": np.hypot(*points.T)}
    )
    query_table = item_table[:50].append_column("threshold", pa.array([-(2**63)] * 50))
    product_counts = {np.vecdot: 0, np.matmul: 0}
    original_multiply = vector_search._multiply

    def multiply_spy(operation, *operands):
        product_counts[operation] += (
            scores := original_multiply(operation, *operands)
        ).size
        return scores

    monkeypatch.setattr(vector_search, "_multiply", multiply_spy)
    queries, items = (
        vector_search._TileVectors(table, 2) for table in (query_table, item_table)
    )
    search = vector_search._TopKSearch(queries, items, 5, True)
    for bucket in vector_search._bucket_by_norm(items.norms):
        search.probe(bucket)
    assert all(product_counts.values())
    assert sum(product_counts.values()) < 50 * 8000 / 5
    rows = list(enumerate(points.tolist()))
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(rows[:50], rows, 5)
    }
    assert set(zip(queries.ids[search.best[0]], search.best[1])) == expected


@pytest.mark.parametrize("components", [10**6, 12])
def test_handles_ties_negative_scores_and_edge_case_vectors(spark, components):
    grid = [list(point) for point in itertools.product((1, 2), repeat=2)] * 4
    edge_cases = [
        [0, 0],
        [],
        [-3, -1],
        [5],
        [1, 1, 7],
        [2**30 + 1, 2**30 + 3],
        [2**30 + 2, 2**30 + 2],
    ]
    vectors = list(enumerate(grid + edge_cases, -2))
    ignored_rows = [
        (None, [9, 9]),
        (70, None),
        (71, [9, None]),
        vectors[0],
        (vectors[1][0], [8, 8]),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, vectors + ignored_rows, VECTOR_SCHEMA)
    )
    result_df = top_k_inner_products(
        vectors_df, vectors_df, max_tile_components=components
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, vectors, 5))


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    pair_df, empty_df = (
        create_literal_df(spark, rows, VECTOR_SCHEMA)
        for rows in ([(1, [2]), (2, [-3])], [])
    )
    assert_same_rows(
        top_k_inner_products(pair_df, pair_df), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert top_k_inner_products(pair_df, empty_df).count() == 0
    assert top_k_inner_products(empty_df, pair_df).count() == 0


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([1.0, math.nan],),
        ([math.inf],),
        ([None],),
        (None,),
        ([1e30],),
    ]
    result_df = create_literal_df(spark, rows, "x array<float>").select(
        quantize(F.col("x"))
    )
    assert collect_rows(result_df) == [
        ([128, -1],),
        (None,),
        (None,),
        (None,),
        (None,),
        ([2**63 - 1],),
    ]
