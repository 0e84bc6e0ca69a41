"""Tests SimHash grouping against a brute-force pairwise comparison of reference fingerprints."""

import itertools
import random

import numpy as np
import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.gray_index import gray_rank, find_near_pairs
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tallyhouse.sources.tables import create_literal_df
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.llm.plain import distance, partition, signed
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_settings,
)


def make_clustered_fingerprints(rng, count):
    fingerprints = [rng.getrandbits(64) for _ in range(count // 10)] + [0, 2**64 - 1]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize("limit", [0, 4, 12])
def test_find_near_pairs_matches_brute_force_within_buckets(limit):
    rng = random.Random(limit)
    fingerprints = make_clustered_fingerprints(rng, 900)
    buckets = rng.choices(range(6), [200, 20, 5, 2, 1, 0.3], k=len(fingerprints))
    actual = [
        tuple(sorted(pair))
        for left, right in find_near_pairs(
            np.array(fingerprints, np.uint64), np.array(buckets), limit
        )
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in itertools.combinations(range(len(fingerprints)), 2)
        if buckets[a] == buckets[b]
        and distance(fingerprints[a], fingerprints[b]) <= limit
    ]


@pytest.mark.parametrize("max_bucket", [2048, 30])
def test_edge_components_match_brute_force_with_dense_cluster(spark, max_bucket):
    rng = random.Random(1)
    dense_cluster = {rng.getrandbits(22) << 20 for _ in range(300)}
    fingerprints = [
        signed(fingerprint)
        for fingerprint in {*make_clustered_fingerprints(rng, 500), *dense_cluster}
    ]
    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    near_pairs = [
        pair for pair in itertools.combinations(fingerprints, 2) if distance(*pair) <= 4
    ]
    assert partition(
        fingerprints,
        collect_rows(find_near_duplicate_edges(fingerprints_df, 4, max_bucket)),
    ) == partition(fingerprints, near_pairs)


def test_connected_components_on_long_path_star_and_single_edge(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-1, -2)]
    )
    labels = collect_rows(
        connected_components(create_literal_df(spark, edges, "a long, b long"))
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert len({label for _, label in labels}) == 3
    assert partition(nodes, labels) == partition(nodes, edges)


def test_grouping_and_deduplication_match_reference_with_edge_cases(spark):
    rng = random.Random(2)
    originals = [prose(rng, 600, "bb") for _ in range(6)]
    variants = [f"{text} {prose(rng, n)}" for text in originals for n in (1, 3, 9, 30)]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        *originals,
        *variants,
        *[originals[0]] * 20,
        prose(rng, 20_000),
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (None, originals[1]),
        (None, "alone"),
        (4, "other"),
    ]
    expected_groups = list(plain.near_duplicate_groups(rows))
    assert any(
        len({fingerprint for _, fingerprint, _ in group}) > 1
        for group in expected_groups
    )

    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        find_near_duplicate_groups(docs_df), itertools.chain(*expected_groups)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [group[0][2:] for group in expected_groups]
    )


def test_drop_near_duplicates_shuffles_each_join_side_once(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            documents(spark, [(1, "a b"), (2, "a b"), (3, "c")])
        )
        assert physical_plan(deduplicated_df).count("Exchange") == 2


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
