"""Tests for frequent itemsets and association rules, including a brute-force comparison."""

import itertools
import math
import random
from collections import Counter

import pytest

from tallyhouse.operators import itemsets
from tallyhouse.plans.baskets import jobs
from tallyhouse.sources.tables import create_literal_df
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_settings,
)


def create_baskets_df(spark, baskets):
    return create_literal_df(
        spark, [(sorted(basket),) for basket in baskets], "items array<string>"
    )


@pytest.mark.parametrize("limit", [itemsets.CHUNK_ROWS, 20, 2])
def test_itemsets_match_brute_force_counts(spark, monkeypatch, limit):
    monkeypatch.setattr(itemsets, "CHUNK_ROWS", limit)
    rng = random.Random(0)
    baskets = [set(rng.choices("aAbcdefgé", range(9, 0, -1), k=5)) for _ in range(900)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in itertools.combinations(sorted(basket), size)
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        itemsets_df = itemsets.frequent_itemsets(
            create_baskets_df(spark, baskets), 0.02
        )
    assert_same_rows(
        itemsets_df,
        [(list(items), n, n / 900) for items, n in counts.items() if n >= 18],
    )


def test_min_support_is_inclusive(spark):
    baskets = ["ab"] * 7 + ["c"] * 6 + ["d"] * 87
    itemsets_df = itemsets.frequent_itemsets(create_baskets_df(spark, baskets), 0.07)
    assert sorted(items for items, _, _ in collect_rows(itemsets_df)) == [
        ["a"],
        ["a", "b"],
        ["b"],
        ["d"],
    ]


def test_large_basket_is_not_truncated(spark):
    all_items = [f"item {i}" for i in range(5000)]
    baskets = [all_items, all_items[-2:], ["other"], ["another"]]
    itemsets_df = itemsets.frequent_itemsets(create_baskets_df(spark, baskets), 0.5)
    assert (all_items[-2:], 2, 0.5) in collect_rows(itemsets_df)


def test_rules_cover_every_antecedent_consequent_split(spark):
    itemsets_df = itemsets.frequent_itemsets(
        create_baskets_df(spark, ["abc"] * 3), 0.03
    )
    rules = itemsets.association_rules(itemsets_df, 0.3).collect()
    assert (itemsets_df.count(), len(rules)) == (7, 12)
    assert {rule.conviction for rule in rules} == {math.inf}


def test_min_confidence_is_inclusive(spark):
    itemsets_df = itemsets.frequent_itemsets(
        create_baskets_df(spark, ["ab"] * 3 + ["a"] * 7 + ["c"]), 0.1
    )
    assert itemsets.association_rules(itemsets_df, 0.3).count() == 2
    assert itemsets.association_rules(itemsets_df, 1 / 3).count() == 1


def test_basket_key_can_group_by_visit(spark, awkward_dir):
    itemsets_df = jobs.frequent_itemsets(
        spark, awkward_dir, basket_key=["customer_id", "order_date"]
    )
    pairs_df = itemsets_df.filter("item_count = 2").select("itemset", "basket_count")
    assert_same_rows(pairs_df, [("ramen|sushi", 1), ("\uff21 tea|😀 cake", 1)])


@pytest.mark.parametrize("limit", [itemsets.CHUNK_ROWS, 3])
def test_suggests_missing_items_using_best_rule(spark, monkeypatch, limit):
    monkeypatch.setattr(itemsets, "CHUNK_ROWS", limit)
    baskets = ["abc", "abc", "ab", "a", "b", "z"]
    baskets_df = create_literal_df(
        spark, enumerate(map(list, baskets)), "id int, items array<string>"
    )
    suggestions_df = itemsets.suggest_items(
        baskets_df, itemsets.frequent_itemsets(baskets_df, 0.3), 0.5
    )
    assert_same_rows(
        suggestions_df,
        [
            (2, "c", 1, "a|b", 2 / 3, 2.0),
            (3, "b", 1, "a", 0.75, 1.125),
            (3, "c", 2, "a", 0.5, 1.5),
            (4, "a", 1, "b", 0.75, 1.125),
            (4, "c", 2, "b", 0.5, 1.5),
        ],
    )


def test_suggestions_are_ranked_in_batches_without_shuffle_or_sort(spark, monkeypatch):
    rng = random.Random(1)
    baskets = [sorted(set(rng.choices("aAbé\uff21😀", k=n % 6))) for n in range(60)]
    baskets_df = create_literal_df(
        spark, enumerate(baskets), "id int, items array<string>"
    )
    itemsets_df = itemsets.frequent_itemsets(baskets_df, 0.05)
    monkeypatch.setattr(itemsets, "_MATCHES_PER_STEP", 12)
    single_chunk_df = itemsets.suggest_items(baskets_df, itemsets_df, 0.3)
    assert not any(
        node in physical_plan(single_chunk_df) for node in ("Exchange", "Sort")
    )
    assert single_chunk_df.count() > 100
    monkeypatch.setattr(itemsets, "CHUNK_ROWS", 20)
    multi_chunk_df = itemsets.suggest_items(baskets_df, itemsets_df, 0.3)
    assert "Window" in physical_plan(multi_chunk_df)
    assert_same_rows(single_chunk_df, multi_chunk_df)
