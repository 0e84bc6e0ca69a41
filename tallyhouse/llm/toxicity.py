"""Toxicity scoring with a recurrent network over overlapping sliding windows of each text.

Each word is represented by a learned word embedding, the mean of its character trigram embeddings,
and label-derived evidence scores for the word and its most predictive character n-gram.
A text's score is the maximum over its windows. Labels are per text, so training uses
multiple-instance learning: it alternates between selecting each text's highest-scoring window and
fitting the network to those windows (Andrews et al., 2002).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import with_struct_fields
from tallyhouse.llm.labelled import sample_labelled
from tallyhouse.llm.logistic import sigmoid
from tallyhouse.llm.recurrent import Adam, Parameters, ForwardPass, init_parameters
from tallyhouse.llm.texts import (
    VocabularyChars,
    Words,
    sizes_to_offsets,
    hash_to_buckets,
    apply_text_udf,
    concat_ranges,
    find_run_starts,
    split_words,
    text_or_empty,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
TOXICITY_THRESHOLD = 0.7

_HASH_BITS, _EMBEDDING, _HIDDEN = 16, 6, 12
_WORD_INPUT_INDICES = [*range(_EMBEDDING), 2 * _EMBEDDING]
_NGRAM_ORDERS = (4, 5, 6, 8)
_EVIDENCE_DEVIATIONS, _EVIDENCE_SCALE = 3.0, 4.0
_WINDOWS_PER_PASS, _WINDOWS_PER_LABEL = 512, 32
_RATE, _EMBEDDING_RATE = 0.01, 1.0
# Words below this document frequency in both classes share one embedding, to avoid overfitting.
_MIN_DOCUMENT_FREQUENCY = 5
# Gaussian input noise in training teaches the network to ignore weak signals from benign words.
_INPUT_NOISE = 0.1
# Fraction of words reduced to character features in training, to simulate unseen spellings.
_WORD_DROPOUT = 0.3
# Label noise rates (clean, toxic) assumed by the loss, so the network need not memorise mislabelled
# texts. Toxic texts are rare, so few of the texts labelled clean are actually toxic.
_LABEL_NOISE = (0.005, 0.1)
# Hard negative mining: clean texts are sampled in proportion to their score plus this base weight.
_EASY_TEXT_WEIGHT = 0.03


@dataclass(frozen=True)
class ToxicTermCounts:
    """Per-class document counts for the words and n-grams associated with toxic texts."""

    hashes: np.ndarray
    counts: np.ndarray
    toxic_share: float

    def strength(self, counts: np.ndarray) -> np.ndarray:
        """Return how far the toxic rate's Wilson lower bound exceeds the base rate, from 0 to 1."""
        clean, toxic = np.maximum(counts, 0)
        total = np.maximum(clean + toxic, 1)
        z = _EVIDENCE_DEVIATIONS
        lower = (
            toxic + z**2 / 2 - z * np.sqrt(toxic * clean / total + z**2 / 4)
        ) / (total + z**2)
        return np.maximum(lower - self.toxic_share, 0) / (1 - self.toxic_share)


def _document_frequencies(words: Words) -> np.ndarray:
    vocab_size = len(words.vocabulary)
    pairs = np.sort(words.owners * vocab_size + words.ids)
    return np.bincount(
        pairs[find_run_starts(pairs)] % max(vocab_size, 1), minlength=vocab_size
    )


def _find_common_words(*samples: Words) -> pa.Array:
    common = (
        words.vocabulary.filter(_document_frequencies(words) >= _MIN_DOCUMENT_FREQUENCY)
        for words in samples
    )
    return pa.concat_arrays(list(common)).unique()


def _count_toxic_terms(clean: Words, toxic: Words) -> ToxicTermCounts:
    def iter_terms(words: Words, doc_freqs: np.ndarray):
        chars = VocabularyChars(words.vocabulary)
        yield chars.word_hashes(), doc_freqs
        yield from (
            (hashes, doc_freqs[ids]) for ids, hashes in chars.grams(_NGRAM_ORDERS)
        )

    doc_freqs = [_document_frequencies(words) for words in (clean, toxic)]
    base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs[0].sum() + doc_freqs[1].sum() + 2)
    terms = ToxicTermCounts(np.empty(0, np.uint64), np.empty((2, 0)), float(base_rate))
    for by_class in zip(
        iter_terms(clean, doc_freqs[0]), iter_terms(toxic, doc_freqs[1])
    ):
        hashes, inverse = np.unique(
            np.concatenate([h for h, _ in by_class]), return_inverse=True
        )
        parts = zip(
            np.split(inverse, [len(by_class[0][0])]),
            (weights for _, weights in by_class),
        )
        counts = np.stack(
            [np.bincount(idx, weights, len(hashes)) for idx, weights in parts]
        )
        is_predictive = terms.strength(counts - [[1], [0]]) > 0
        terms = ToxicTermCounts(
            np.append(terms.hashes, hashes[is_predictive]),
            np.hstack([terms.counts, counts[:, is_predictive]]),
            terms.toxic_share,
        )
    return terms


@dataclass(frozen=True)
class ToxicityModel:
    """Term counts, embeddings and network weights. The labelled sample bounds the model size."""

    evidence: ToxicTermCounts
    common_words: pa.Array
    word_embeddings: np.ndarray
    trigram_embeddings: np.ndarray
    network: Parameters


class _SlidingWindows:
    """Overlapping windows over a batch of texts, as vocabulary ids padded with the ``blank`` id.

    For training, pass the texts' class as ``train_label``. Evidence scores are then computed
    leave-one-out, so that the network sees them as weak as they will be on unseen texts.
    """

    def __init__(
        self, words: Words, model: ToxicityModel, train_label: int | None = None
    ) -> None:
        chars = VocabularyChars(words.vocabulary)
        self.blank = len(words.vocabulary)
        evidence = model.evidence
        common_words = model.common_words.cast(words.vocabulary.type)
        self.word_numbers = (
            pc.index_in(words.vocabulary, common_words).fill_null(-1).to_numpy()
        )
        ((_, trigrams),) = chars.grams([3])
        self.trigram_buckets = hash_to_buckets(trigrams, _HASH_BITS)
        self.trigram_bounds = sizes_to_offsets(chars.sizes - 2)

        held_out = np.array([[train_label == 0], [train_label == 1]])
        scores = _EVIDENCE_SCALE * evidence.strength(evidence.counts - held_out).astype(
            np.float32
        )
        self.evidence = np.zeros((2, self.blank), np.float32)
        term_keys = pa.array(evidence.hashes)

        def update_evidence(row: int, word_ids: np.ndarray, hashes: np.ndarray) -> None:
            idx = pc.index_in(pa.array(hashes), term_keys).fill_null(-1).to_numpy()
            np.maximum.at(self.evidence[row], word_ids[idx >= 0], scores[idx[idx >= 0]])

        update_evidence(0, np.arange(self.blank), chars.word_hashes())
        for word_ids, hashes in chars.grams(_NGRAM_ORDERS):
            update_evidence(1, word_ids, hashes)

        window_counts = 1 + -(
            -np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE_WORDS
        )
        self.bounds = sizes_to_offsets(window_counts)
        starts = np.repeat(words.bounds[:-1], window_counts)
        starts += (
            concat_ranges(np.zeros_like(window_counts), window_counts) * STRIDE_WORDS
        )
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        positions[positions >= np.repeat(words.bounds[1:], window_counts)] = len(
            words.ids
        )
        self.ids = np.append(words.ids, np.int32(self.blank))[positions]

    def _trigrams(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each trigram's index into ``word_ids`` and hash bucket, and per-word weights."""
        sizes = self.trigram_bounds[word_ids + 1] - self.trigram_bounds[word_ids]
        word_idx = np.repeat(np.arange(len(word_ids)), sizes)
        buckets = self.trigram_buckets[
            concat_ranges(self.trigram_bounds[word_ids], sizes)
        ]
        return word_idx, buckets.astype(np.intp), 1 / np.maximum(sizes, 1)

    def embed(self, model: ToxicityModel, word_ids: np.ndarray) -> np.ndarray:
        """Return one input column per word, followed by a zero column for padding."""
        word_idx, buckets, weights = self._trigrams(word_ids)
        trigram_sums = [
            np.bincount(word_idx, row[buckets], len(word_ids))
            for row in model.trigram_embeddings
        ]
        word_vectors = model.word_embeddings[:, self.word_numbers[word_ids]]
        inputs = np.vstack(
            [word_vectors, trigram_sums * weights, self.evidence[:, word_ids]],
            dtype=np.float32,
        )
        return np.pad(inputs, [(0, 0), (0, 1)])

    def move_embeddings(
        self, model: ToxicityModel, word_ids: np.ndarray, updates: np.ndarray
    ) -> None:
        """Apply per-word input updates to the underlying word and trigram embeddings in place."""
        word_idx, buckets, weights = self._trigrams(word_ids)
        for row, update in zip(model.word_embeddings, updates):
            np.add.at(row, self.word_numbers[word_ids], update.astype(np.float32))
        for row, update in zip(model.trigram_embeddings, updates[_EMBEDDING:]):
            np.add.at(row, buckets, (update * weights).astype(np.float32)[word_idx])

    def logits(self, model: ToxicityModel) -> np.ndarray:
        """Return the network's logit for every window."""
        lookup = np.ascontiguousarray(self.embed(model, np.arange(self.blank)).T)
        id_batches = np.array_split(
            self.ids, -(-self.ids.shape[1] // _WINDOWS_PER_PASS), axis=1
        )
        inputs = (lookup.take(ids, axis=0).swapaxes(1, 2) for ids in id_batches)
        return np.concatenate(
            [ForwardPass(model.network, batch).logits for batch in inputs]
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        text_idx = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        return np.lexsort((-scores, text_idx))[self.bounds[:-1]]


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    batch: list[tuple[_SlidingWindows, np.ndarray]],
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Run one gradient step on a balanced batch of clean and toxic windows."""
    encoded, inputs = [], []
    for windows, window_idx in batch:
        ids = windows.ids[:, window_idx]
        word_ids = np.unique(ids[ids != windows.blank])
        idx = np.searchsorted(word_ids, ids)
        lookup = windows.embed(model, word_ids)
        mask = np.ones_like(lookup)
        mask[_WORD_INPUT_INDICES] = rng.random(len(word_ids) + 1) >= _WORD_DROPOUT
        encoded.append((windows, word_ids, idx.ravel(), mask[:, :-1]))
        inputs.append((lookup * mask)[:, idx].swapaxes(0, 1))

    batch_inputs = np.concatenate(inputs, axis=2)
    noisy_inputs = batch_inputs + _INPUT_NOISE * rng.standard_normal(
        batch_inputs.shape, np.float32
    )
    forward = ForwardPass(model.network, noisy_inputs, training=True)
    targets = np.repeat(np.float32([0, 1]), len(forward.logits) // 2)
    errors = sigmoid(forward.logits) - targets
    noise_rates = np.repeat(np.float32(_LABEL_NOISE), len(forward.logits) // 2)
    likelihoods = (1 - 2 * noise_rates) * (1 - np.abs(errors))
    sample_weights = likelihoods / (likelihoods + noise_rates)
    param_grads, input_grads = forward.gradients(sample_weights * errors / len(targets))
    optimizer.step(param_grads, lr_scale * _RATE)
    for (windows, word_ids, idx, mask), grads in zip(
        encoded, np.split(input_grads, 2, axis=2)
    ):
        word_grads = [
            np.bincount(idx, row.ravel())[: len(word_ids)]
            for row in grads.swapaxes(0, 1)
        ]
        windows.move_embeddings(
            model, word_ids, -lr_scale * _EMBEDDING_RATE * mask * word_grads
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3_000,
    max_bytes: int = 8 << 20,
    num_rounds: int = 3,
    steps_per_round: int = 150,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train on ``labels.toxic``, sampling at most ``max_rows`` and ``max_bytes`` per class.

    Each of the ``num_rounds`` rounds selects every text's highest-scoring window, then runs
    ``steps_per_round`` gradient steps. Both classes are weighted equally. Returns ``None`` if
    either class has no texts.
    """
    sample = sample_labelled(documents, labels, "toxic", max_rows, max_bytes, seed)
    if not all(map(len, sample.texts)):
        return None
    class_words = [split_words(texts).folded() for texts in sample.texts]
    common_words = _find_common_words(*class_words)
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        _count_toxic_terms(*class_words),
        common_words,
        rng.normal(0, 2 * _INPUT_NOISE, (_EMBEDDING, len(common_words) + 1)).astype(
            np.float32
        ),
        np.zeros((_EMBEDDING, 1 << _HASH_BITS), np.float32),
        init_parameters(2 * _EMBEDDING + 2, _HIDDEN, rng),
    )
    class_windows = [
        _SlidingWindows(words, model, label) for label, words in enumerate(class_words)
    ]
    optimizer = Adam(model.network)
    for round_idx in range(num_rounds):
        if round_idx:
            class_scores = [windows.logits(model) for windows in class_windows]
        else:
            class_scores = [
                np.append(w.evidence.sum(axis=0), 0)[w.ids].max(axis=0)
                for w in class_windows
            ]
        top_windows = [
            windows.worst(scores)
            for windows, scores in zip(class_windows, class_scores)
        ]
        clean_weights = (
            sigmoid(class_scores[0][top_windows[0]].astype(np.float64))
            * bool(round_idx)
            + _EASY_TEXT_WEIGHT
        )
        probs = clean_weights / clean_weights.sum(), None
        for step in range(
            round_idx * steps_per_round, (round_idx + 1) * steps_per_round
        ):
            sampled = (
                rng.choice(idx, _WINDOWS_PER_LABEL, p=p)
                for idx, p in zip(top_windows, probs)
            )
            lr_scale = 1 - step / (num_rounds * steps_per_round)
            _train_step(
                model, optimizer, list(zip(class_windows, sampled)), lr_scale, rng
            )
    return model


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel | None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if at least ``threshold``) and ``worst_word``.

    The score is the maximum over all windows of the text, and ``worst_word`` is the word offset of
    that window; ties go to the earliest. A null or empty text is scored as one all-padding window.
    Only ``text`` is read, so duplicate rows get identical results. If ``model`` is ``None``, every
    text scores 0. Existing columns with the same names as the outputs are replaced.
    """
    schema = "score double, predicted int, worst_word long"
    if model is None:
        return with_struct_fields(
            documents, F.expr("(0, 0, 0)").cast(f"struct<{schema}>")
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        windows = _SlidingWindows(split_words(texts).folded(), broadcast_model.value)
        logits = windows.logits(broadcast_model.value)
        top_windows = windows.worst(logits)
        scores = sigmoid(logits[top_windows].astype(np.float64))
        fields = {
            "score": scores,
            "predicted": (scores >= threshold).astype(np.int32),
            "worst_word": (top_windows - windows.bounds[:-1]) * STRIDE_WORDS,
        }
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(
        documents, apply_text_udf(score_batch, schema, text_or_empty())
    )
