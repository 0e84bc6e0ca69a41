"""Tests that raked probabilities satisfy all marginal targets and that sampling follows them."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import (
    Margin,
    calibrate_mixture,
    mixture_report,
    sample_mixture,
)
from tallyhouse.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic string, n long"
TARGET_WEIGHTS = {
    "source": {"a": 2, "b": 1, "c": 1},
    "lang": {"x": 0.6, "y": 0.4},
    "topic": {"p": 1, "q": 1},
}


def build_margins(targets):
    return [Margin(name, F.col(name), weights) for name, weights in targets.items()]


def expected_tokens(calibrated_df, margins):
    report = mixture_report(calibrated_df, margins, F.col("n")).collect()
    return {(row.margin, row.level): row.expected_tokens for row in report}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices("abc", [6, 3, 1], k=20_000)
    langs = [rng.choice("xxxy" if source == "a" else "xy") for source in sources]
    indexed_pairs = enumerate(zip(sources, langs))
    return [
        (doc_id, *source_lang, rng.choice("ppq"), rng.randint(1, 99))
        for doc_id, source_lang in indexed_pairs
    ]


@pytest.mark.parametrize("local_bytes", [mixing.MAX_LOCAL_CELL_BYTES, 0])
def test_probabilities_match_reference_raking(spark, rows, monkeypatch, local_bytes):
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELL_BYTES", local_bytes)
    token_counts = np.zeros((3, 2, 2))
    for _, source, lang, topic, count in rows:
        token_counts["abc".index(source), "xy".index(lang), "pq".index(topic)] += count
    raked = token_counts.copy()
    for axis, weights in list(enumerate(TARGET_WEIGHTS.values())) * 50:
        totals = raked.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        shares = np.reshape(list(weights.values()), totals.shape) / sum(
            weights.values()
        )
        raked *= 0.2 * token_counts.sum() * shares / totals

    calibrated_df = calibrate_mixture(
        create_literal_df(spark, rows, PROFILE_SCHEMA),
        build_margins(TARGET_WEIGHTS),
        F.col("n"),
        0.2,
    )
    rates = sorted(
        collect_rows(calibrated_df.select(*TARGET_WEIGHTS, "probability").distinct())
    )
    assert [rate for *_, rate in rates] == pytest.approx(
        (raked / token_counts).ravel(), rel=2e-3
    )
    for row in mixture_report(
        calibrated_df, build_margins(TARGET_WEIGHTS), F.col("n")
    ).collect():
        assert row.selected_tokens == pytest.approx(row.expected_tokens, rel=0.1)


def test_scarce_level_is_fully_sampled_and_unlisted_level_is_excluded(spark):
    rows = [
        (1, "a", None, None, 900),
        (2, "b", None, None, 10),
        (3, "c", None, None, 50),
    ]
    rows += [
        (4, None, None, None, 40),
        (5, "a", None, None, None),
        (6, "d", None, None, -5),
    ]
    margins = build_margins({"source": {"a": 1, "b": 1, "d": 1, "absent": 5}})
    calibrated_df = calibrate_mixture(
        create_literal_df(spark, rows, PROFILE_SCHEMA), margins, F.col("n"), 0.1
    )
    assert_same_rows(
        calibrated_df.select("doc_id", "probability"),
        [(1, 0.1), (2, 1.0), (3, 0.0), (4, 0.0), (5, 0.1), (6, 0.0)],
    )


def test_targets_are_met_when_some_cells_are_saturated(spark, rows):
    margins = build_margins(TARGET_WEIGHTS)
    calibrated_df = calibrate_mixture(
        create_literal_df(spark, rows, PROFILE_SCHEMA), margins, F.col("n"), 0.35
    )
    assert calibrated_df.agg(F.max("probability")).first()[0] == 1
    token_budget = 0.35 * sum(count for *_, count in rows)
    assert expected_tokens(calibrated_df, margins) == pytest.approx(
        {
            (name, level): token_budget * weight / sum(weights.values())
            for name, weights in TARGET_WEIGHTS.items()
            for level, weight in weights.items()
        },
        rel=5e-3,
    )


def test_warns_on_conflicting_margins(spark):
    profile_df = create_literal_df(
        spark, [(1, "a", "x", "p", 100), (2, "b", "y", "p", 100)], PROFILE_SCHEMA
    )
    margins = build_margins({"source": {"a": 9, "b": 1}, "lang": {"x": 1, "y": 1}})
    with pytest.warns(UserWarning, match="conflict"):
        calibrate_mixture(profile_df, margins, F.col("n"))


def test_sampling_edge_cases_is_deterministic_and_uses_no_python_udfs(spark):
    rng, text_col = random.Random(1), F.col("text")
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, 30) for _ in range(300)), prose(rng, 2000)]
    langs, sources = ["x", None], ["a", "a", None]
    rows = [(*row, rng.choice(langs), rng.choice(sources)) for row in enumerate(texts)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[20], (None, "no id here", "x", "a")])
    )
    margins = mixing.build_corpus_margins(mixing.minhash_topic(text_col, 2))
    sample_df = sample_mixture(docs_df, margins, mixing.word_count(text_col))
    assert sample_df.columns == docs_df.columns
    assert 100 < sample_df.count() < 220
    assert not re.search("Python|Pandas|Arrow", physical_plan(sample_df))
    assert_same_rows(
        sample_mixture(docs_df.repartition(5), margins, mixing.word_count(text_col)),
        sample_df,
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_literal_df(spark, [], PROFILE_SCHEMA)
    assert (
        calibrate_mixture(empty_df, build_margins(TARGET_WEIGHTS), F.col("n")).count()
        == 0
    )
