"""Tests for exact quality metrics and for classifier accuracy and calibration on unseen text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.labelled import sample_labelled
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.quality import assess_quality, drop_low_quality, train_quality_model
from tallyhouse.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labelled_corpus(seed, num_docs):
    """Generate synthetic documents, corrupting every fifth in a way that passes the base rules."""
    rng = random.Random(seed)
    corruptions = [
        lambda t: t.replace(" ", " | "),
        lambda t: t.upper().replace(" ", "!! "),
    ]
    texts = [
        prose(rng, rng.randint(20, 120), rng.choice(["aa", "bb"]))
        for _ in range(num_docs)
    ]
    return [
        (doc_id, text if doc_id % 5 else rng.choice(corruptions)(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return train_quality_model(
        documents(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )


def test_metrics_match_reference_on_edge_case_repetitive_and_long_texts(
    spark, untrained
):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n"], k=n)) for n in range(0, 120, 3)
    ]
    boundary_texts = [
        f"a b c d e {' '.join(map(str, range(n)))} a b c d e" for n in (39, 40)
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, *boundary_texts, prose(rng, 400_000)]
    rows = [*enumerate(texts), (3, "one"), (None, boundary_texts[1])]
    result_df = assess_quality(
        with_conflicting_columns(documents(spark, rows)), untrained
    )
    expected = [
        (doc_id, *(metrics := compute_reference_metrics(text or "")), not metrics[-1])
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", *METRIC_COLUMNS, "kept"), expected)
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "x")]])
def test_empty_or_minimal_input_keeps_no_documents(spark, untrained, rows):
    assert collect_rows(
        assess_quality(documents(spark, rows), untrained).select("kept")
    ) == [(False,)] * len(rows)


def test_classifier_is_accurate_and_calibrated_to_label_noise(spark):
    rng = random.Random(1)
    rows = make_labelled_corpus(1, 2000)
    noisy_labels = [
        (doc_id, int(bool(doc_id % 5) != (rng.random() < 0.1))) for doc_id, _ in rows
    ]
    model = train_quality_model(
        documents(spark, rows),
        create_literal_df(spark, noisy_labels, LABEL_SCHEMA),
        600,
    )

    held_out_df = with_conflicting_columns(
        documents(spark, make_labelled_corpus(2, 500))
    )
    scores = dict(
        collect_rows(
            assess_quality(held_out_df, model).select("doc_id", "quality_score")
        )
    )
    assert np.mean(
        [score for doc_id, score in scores.items() if doc_id % 5]
    ) == pytest.approx(0.9, abs=0.06)
    assert np.mean([score for doc_id, score in scores.items() if not doc_id % 5]) < 0.25
    filtered_df = drop_low_quality(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns
    assert (
        len(
            {doc_id for (doc_id,) in collect_rows(filtered_df.select("doc_id"))}
            ^ {doc_id for doc_id in scores if doc_id % 5}
        )
        <= 5
    )


def test_training_on_null_texts_produces_finite_weights(spark):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(6)])
    model = train_quality_model(
        docs_df,
        create_literal_df(
            spark, [(doc_id, doc_id % 2) for doc_id in range(6)], LABEL_SCHEMA
        ),
    )
    assert np.isfinite(model.weights).all()


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, f"{doc_id:03d}" * (400 if doc_id % 10 == 0 else 4))
        for doc_id in range(200)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[1], (None, "no id")])
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (4, 7),
    ]
    labels_df = create_literal_df(spark, label_rows, LABEL_SCHEMA)
    sample = sample_labelled(docs_df, labels_df, "quality", 50, 1000, seed=0)
    assert sample.populations == (100, 100)
    assert len(sample.texts[1]) == len(sample.texts[1].unique()) == 50
    assert {len(text) for text in sample.texts[0].to_pylist()} == {12}
    assert (
        sample_labelled(docs_df.repartition(7), labels_df, "quality", 50, 1000, seed=0)
        == sample
    )


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 8))
    targets = (rng.random(500) < sigmoid(features[:, 0])).astype(float)
    weights = fit_logistic(features.dot, features.T.dot, targets, np.ones(500), 0.01)
    assert (
        np.abs(
            features.T @ (sigmoid(features @ weights) - targets) / 500 + 0.01 * weights
        ).max()
        < 1e-3
    )
