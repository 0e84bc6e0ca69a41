"""Tests for predicting languages and their proportions on unseen text."""

import random

import pytest

from tallyhouse.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES, "aa"] * 20)
    ]
    rows += [
        (None, None, "aa"),
        (200, "12 34", "digits"),
        (201, prose(rng, 50), None),
        rows[0],
    ]
    return train_language_model(with_conflicting_columns(documents(spark, rows)))


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    return collect_rows(
        predictions_df.orderBy("doc_id").select("lang_pred", "score", "languages")
    )


def test_training_ignores_languages_without_letters(model):
    assert model.languages == list(SYLLABLES)


def test_monolingual_text_returns_single_language(spark, model):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 40
    predictions = predict_languages(
        spark, model, [prose(rng, rng.randint(5, 300), lang) for lang in langs]
    )
    assert [shares for *_, shares in predictions] == [
        [{"lang": lang, "share": 1.0}] for lang in langs
    ]
    assert min(score for _, score, _ in predictions) > 0.99


@pytest.mark.parametrize(
    "words", [{"aa": 300, "bb": 60}, {"cc": 40, "aa": 200, "bb": 90}]
)
def test_multilingual_text_returns_language_proportions(spark, model, words):
    rng = random.Random(2)
    text_by_lang = {lang: prose(rng, count, lang) for lang, count in words.items()}
    letter_counts = {
        lang: len(text.replace(" ", "")) for lang, text in text_by_lang.items()
    }
    ((top_lang, score, shares),) = predict_languages(
        spark, model, [" ".join(text_by_lang.values())]
    )
    expected = {
        lang: count / sum(letter_counts.values())
        for lang, count in letter_counts.items()
    }
    assert {entry["lang"]: entry["share"] for entry in shares} == pytest.approx(
        expected, abs=0.03
    )
    assert (top_lang, score) == ("aa", pytest.approx(shares[0]["share"]))


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = f"{prose(rng, 100_000)} {prose(rng, 200_000, 'bb')}"
    assert predict_languages(spark, model, [text])[0][0] == "bb"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 34 = 46 😀", "one"]
    for text, (lang, score, shares) in zip(
        texts, predict_languages(spark, model, texts)
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score, shares) == ("und", 0.0, [])
    assert predict_languages(spark, model, [None]) == [("und", 0.0, [])]
    assert predict_languages(spark, model, []) == []


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same", "yy"), (2, "same", "xx")])
    )
    assert predict_languages(spark, tied_model, ["same"])[0][:2] == ("xx", 0.5)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    assert predict_languages(
        spark, train_language_model(documents(spark, [])), ["a"]
    ) == [("und", 0.0, [])]
