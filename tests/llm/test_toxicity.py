"""Tests for RNN gradient correctness and toxic passage detection on unseen documents."""

import random

import numpy as np
import pytest

from tallyhouse.llm.recurrent import ForwardPass, init_parameters
from tallyhouse.llm.toxicity import WINDOW_WORDS, score_toxicity, train_toxicity_model
from tallyhouse.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for real insults.
INSULTS = ["grumblax", "grumblox", "snivelk", "wozzock", "blyxxer"]


def insulting(rng, words):
    tokens = prose(rng, words).split()
    for _ in range(2):
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_labelled_corpus(seed, num_docs):
    rng = random.Random(seed)
    return [
        (n, (prose if n % 4 else insulting)(rng, rng.randint(5, 150)))
        for n in range(num_docs)
    ]


def train(spark, rows, **options):
    labels_df = create_literal_df(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], LABEL_SCHEMA
    )
    return train_toxicity_model(documents(spark, rows), labels_df, **options)


def score_documents(spark, model, rows):
    scored_df = score_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    return collect_rows(
        scored_df.orderBy("doc_id").select("predicted", "score", "worst_word")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, [*make_labelled_corpus(0, 400), (401, None), (402, "")])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: v.astype(float) for name, v in init_parameters(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 6))
    weights = rng.normal(size=6)
    param_grads, input_grads = ForwardPass(parameters, inputs, training=True).gradients(
        weights
    )
    for values, gradient in [
        (inputs, input_grads),
        *zip(parameters.values(), param_grads.values()),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        baseline = ForwardPass(parameters, inputs).logits @ weights
        values += perturbation
        delta = ForwardPass(parameters, inputs).logits @ weights - baseline
        values -= perturbation
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_classifies_unseen_documents(spark, model):
    rows = make_labelled_corpus(1, 400)
    num_errors = sum(
        result[0] != (n % 4 == 0)
        for (n, _), result in zip(rows, score_documents(spark, model, rows))
    )
    assert num_errors <= 4


def test_detects_toxic_passage_at_any_offset_in_long_document(spark, model):
    words = prose(random.Random(2), 60_000).split()
    offsets = [0, 23, 24, 31_111, 60_000]
    texts = [
        " ".join([*words[:offset], "Wozzock, snivelk!", *words[offset:]])
        for offset in offsets
    ]
    *toxic_results, clean_result = score_documents(
        spark, model, enumerate([*texts, " ".join(words)])
    )
    assert clean_result[0] == 0
    for offset, (predicted, _, start) in zip(offsets, toxic_results):
        assert predicted == 1 and start - 1 <= offset < start + WINDOW_WORDS


def test_detects_unseen_spellings_from_character_features(spark, model):
    text = f"{prose(random.Random(3), 40)} grumblaxes and wozzocks"
    assert score_documents(spark, model, [(1, text)])[0][0] == 1


def test_model_learns_word_order(spark):
    def make_corpus(seed):
        rng = random.Random(seed)
        phrases = ["bite you", "you bite", "you bite", "you bite"]
        texts = (
            f"{prose(rng, n % 9)} {phrases[n % 4]} {prose(rng, n % 7)}"
            for n in range(400)
        )
        return list(enumerate(texts))

    results = score_documents(spark, train(spark, make_corpus(0)), make_corpus(1))
    assert (
        sum(predicted != (n % 4 == 0) for n, (predicted, *_) in enumerate(results))
        <= 20
    )


def test_scores_edge_case_and_duplicate_texts_consistently(spark, model):
    results = score_documents(
        spark, model, [*enumerate(EDGE_CASE_TEXTS), (50, "one"), (50, "one")]
    )
    assert all(predicted == 0 and 0 <= score < 0.7 for predicted, score, _ in results)
    assert results[0] == results[1] == results[2]
    assert results[3] == results[-1] == results[-2]
    assert score_documents(spark, model, [(None, None)])[0][0] == 0
    assert score_documents(spark, model, []) == []


def test_single_class_training_yields_no_model_and_non_toxic_scores(spark):
    assert train(spark, [(1, "only clean")]) is None
    assert score_documents(spark, None, [(1, "wozzock")]) == [(0, 0.0, 0)]
