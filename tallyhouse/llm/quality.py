"""Quality filtering with two heuristic rules and a calibrated classifier on hashed n-grams.

The classifier is a logistic regression on the relative frequencies of word unigrams, word bigrams,
word-shape bigrams and character n-grams. It is trained on a bounded sample of labelled rows and
scores full texts in Arrow batches, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.frames import with_struct_fields
from tallyhouse.llm.labelled import sample_labelled
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.texts import (
    VocabularyChars,
    Words,
    hash_to_buckets,
    combine_hashes,
    apply_text_udf,
    split_words,
    text_or_empty,
)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
QUALITY_THRESHOLD = 0.5

_HASH_BITS = 18
_CHAR_NGRAM_ORDERS = (2, 3, 4)
_MAX_WORD_SHAPE_LENGTH = 15

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, quality_score double"
)


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in their text."""
    ids, text_ids = words.ids, words.owners
    end_text_ids = text_ids[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
    hashes = end_text_ids.astype(np.uint64)
    for shift in range(REPEAT_WINDOW):
        hashes = combine_hashes(
            hashes, ids[shift : shift + len(end_text_ids)].view(np.uint32)
        )
    starts = starts[np.argsort(hashes[starts])]
    hash_matches = np.flatnonzero(np.diff(hashes[starts]) == 0)
    left = starts[hash_matches]
    right = starts[hash_matches + 1]
    is_duplicate = text_ids[left] == text_ids[right]
    for shift in range(REPEAT_WINDOW):
        is_duplicate &= ids[left + shift] == ids[right + shift]

    mask = np.zeros(len(ids), bool)
    for shift in range(REPEAT_WINDOW):
        mask[left[is_duplicate] + shift] = mask[right[is_duplicate] + shift] = True
    return mask


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


class _HashedFeatures:
    """Hashed n-gram frequencies for a batch of texts, with an intercept as the last feature."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = split_words(texts)
        vocab_chars = VocabularyChars(words.vocabulary)
        self.lengths = vocab_chars.sizes[words.ids] - 2
        self.repeated = _in_repeated_window(words)
        self.character_grams = [
            (word_ids, hash_to_buckets(hashes, _HASH_BITS))
            for word_ids, hashes in vocab_chars.grams(_CHAR_NGRAM_ORDERS)
        ]

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[words.bounds[:-1][words.counts > 0]] = 0
            return shifted

        hashes = vocab_chars.word_hashes()[words.ids]
        equals_previous = hashes == lag(hashes)
        shapes = (
            np.minimum(self.lengths, _MAX_WORD_SHAPE_LENGTH) * 4
            + self.repeated * 2
            + equals_previous
        )
        shapes = shapes.astype(np.uint64)
        ngrams = (
            hashes,
            combine_hashes(lag(hashes), hashes),
            combine_hashes(lag(shapes), shapes),
        )
        self.word_grams = [hash_to_buckets(ngram, _HASH_BITS) for ngram in ngrams]
        self.per_word = 1 / np.maximum(words.counts, 1)
        self.per_character = 1 / np.maximum(words.totals(self.lengths), 1)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix by ``weights`` and return the margin of each text."""
        words = self.words
        vocab_size = len(self.words.vocabulary)
        char_scores = sum(
            np.bincount(ids, weights[buckets], vocab_size)
            for ids, buckets in self.character_grams
        )
        word_scores = sum(weights[buckets] for buckets in self.word_grams)
        return (
            words.totals(char_scores[words.ids]) * self.per_character
            + words.totals(word_scores) * self.per_word
            + weights[-1]
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transposed feature matrix by ``values``, which has one entry per text."""
        words, n_buckets = self.words, 1 << _HASH_BITS
        word_weights = np.repeat(values * self.per_word, words.counts)
        vocab_weights = np.bincount(
            words.ids, np.repeat(values * self.per_character, words.counts)
        )
        sums = sum(
            np.bincount(buckets, word_weights, n_buckets) for buckets in self.word_grams
        )
        sums += sum(
            np.bincount(buckets, vocab_weights[ids], n_buckets)
            for ids, buckets in self.character_grams
        )
        return np.append(sums, values.sum())


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size linear model whose margin is the calibrated log-odds of good quality."""

    weights: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 2_000,
    max_bytes: int = 4 << 20,
    penalty: float = 1e-5,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels.quality``, sampling at most ``max_rows`` and ``max_bytes`` per class.

    The sample is split into two folds and one model is fitted to each. The out-of-fold margins are
    used to calibrate the averaged model to the true class proportions (Platt scaling; Platt, 1999).
    If either class has fewer than two texts, training is skipped and every text scores 0.5.
    """
    sample = sample_labelled(documents, labels, "quality", max_rows, max_bytes, seed)
    class_counts = np.array([len(texts) for texts in sample.texts])
    if class_counts.min() < 2:
        return QualityModel(np.zeros((1 << _HASH_BITS) + 1))

    folds = [[texts[fold::2] for texts in sample.texts] for fold in (0, 1)]
    fold_features = [_HashedFeatures(pa.concat_arrays(fold)) for fold in folds]
    fold_targets = [np.repeat([0, 1], [len(texts) for texts in fold]) for fold in folds]
    fold_models = [
        fit_logistic(
            fold.times,
            fold.transposed_times,
            targets,
            1 / class_counts[targets],
            penalty,
        )
        for fold, targets in zip(fold_features, fold_targets)
    ]

    margins = np.concatenate(
        [fold.times(model) for fold, model in zip(fold_features, reversed(fold_models))]
    )
    design = np.stack([margins, np.ones_like(margins)])
    targets = np.concatenate(fold_targets)
    smoothed_targets = np.array([1, class_counts[1] + 1]) / (class_counts + 2)
    class_weights = np.array(sample.populations) / class_counts
    slope, intercept = fit_logistic(
        design.T.dot,
        design.dot,
        smoothed_targets[targets],
        class_weights[targets],
        penalty,
    )
    weights = slope * np.mean(fold_models, axis=0)
    weights[-1] += intercept
    return QualityModel(weights)


def _build_quality_column(
    documents: DataFrame, model: QualityModel, threshold: float
) -> Column:
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _HashedFeatures(texts)
        words = features.words
        encoded_texts = pc.cast(texts, pa.binary()).to_pylist()
        repeat_counts = words.totals(features.repeated)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
        )
        scores = sigmoid(features.times(broadcast_weights.value))
        fields = {
            "n_words": words.counts,
            "word_chars": words.totals(features.lengths),
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (scores >= threshold),
            "quality_score": scores,
        }
        return pa.record_batch(fields).to_struct_array()

    return apply_text_udf(score_batch, _RESULT_SCHEMA, text_or_empty())


def assess_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add quality metrics, a calibrated ``quality_score`` and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. The metrics are n_words, word_chars, n_symbols, n_dup_lines
    (non-blank lines that duplicate an earlier line) and n_repeat_words (words in five-word windows
    that occur more than once in the text). ``base_failed`` flags texts with fewer than 10 words or
    more than 20% repeated words. Any other text is kept if its score is at least ``threshold``.

    Null text is treated as empty and fails. Each row is scored independently on its text, regardless
    of its id or any duplicates. Existing columns with the same names as the outputs are overwritten.
    """
    return with_struct_fields(
        documents, _build_quality_column(documents, model, threshold)
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``assess_quality`` would flag as ``kept``, with the schema unchanged."""
    return documents.filter(_build_quality_column(documents, model, threshold)["kept"])
