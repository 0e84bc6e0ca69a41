"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed character n-grams, counted across all
training documents. A text is a mixture in which each word comes from one language.
Expectation-maximisation (EM) estimates the proportions, and a language is added to the text's
language set only if it improves the log likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import with_struct_fields
from tallyhouse.llm.texts import (
    CHUNK_BYTES,
    VocabularyChars,
    Words,
    sizes_to_offsets,
    hash_to_buckets,
    iter_chunks,
    apply_text_udf,
    split_words,
    text_or_empty,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

# Caps the total number of model entries, so more languages means fewer hash buckets per language.
_MODEL_SIZE_BITS = 23
_MAX_HASH_BITS = 18
_NGRAM_ORDERS = (1, 2, 3, 4)
# Interpolation weight of the n-gram distribution pooled across all languages.
_SMOOTHING = 0.01
# Floor on a word's likelihood ratio, since proper names and noise match no language.
_MIN_LIKELIHOOD_RATIO = 1e-4
_CHARACTERS_PER_WORD = 5
_TOLERANCE = 1e-3

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each hash bucket (columns) in each language (rows)."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language model from the character n-gram counts of ``text``, grouped by ``lang``.

    Counts are pre-aggregated per partition, so shuffle and model size do not grow with the amount
    of text. Rows with a null language or no letters are ignored. Duplicate rows are all counted.
    """
    lang_rows = (
        documents.select("lang")
        .dropna()
        .distinct()
        .orderBy("lang")
        .head(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values.")
    languages = [lang for (lang,) in lang_rows]
    bits = min(_MAX_HASH_BITS, _MODEL_SIZE_BITS - (len(languages) - 1).bit_length())

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << bits))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in iter_chunks(texts):
                    words = split_words(texts[chunk]).folded()
                    word_counts = np.bincount(words.ids) * _has_letter(words.vocabulary)
                    for word_ids, hashes in VocabularyChars(words.vocabulary).grams(
                        _NGRAM_ORDERS
                    ):
                        counts[lang] += np.bincount(
                            hash_to_buckets(hashes, bits),
                            word_counts[word_ids],
                            1 << bits,
                        )
        for lang, bucket_counts in counts.items():
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "entry": (languages.index(lang) << bits) + buckets,
                    "n": bucket_counts[buckets],
                }
            )

    labelled_df = documents.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(count_ngrams, "entry long, n double")
    totals = partial_counts_df.groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 1 << bits), np.float32)
    counts.flat[totals["entry"].to_numpy()] = totals["n"].to_numpy()

    trained_indices = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[trained_indices] / counts[trained_indices].sum(
        axis=1, keepdims=True
    )
    pooled = (frequencies.sum(axis=0) + 0.5**bits) / (len(trained_indices) + 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * pooled
    return LanguageModel(
        [languages[index] for index in trained_indices], np.log(smoothed)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


class _LanguageMixtures:
    """Per-language word likelihoods for a batch of texts, used to fit mixture proportions."""

    def __init__(self, texts: pa.Array, model: LanguageModel) -> None:
        self.words = split_words(texts).folded()
        vocab_chars = VocabularyChars(self.words.vocabulary)
        vocab_size = len(self.words.vocabulary)
        bits = model.log_probabilities.shape[1].bit_length() - 1
        log_likelihoods = np.zeros((len(model.languages), vocab_size))
        for word_ids, hashes in vocab_chars.grams(_NGRAM_ORDERS):
            word_ids = word_ids.astype(np.intp)
            buckets = hash_to_buckets(hashes, bits).astype(np.intp)
            for total, log_probs in zip(log_likelihoods, model.log_probabilities):
                total += np.bincount(word_ids, log_probs[buckets], vocab_size)
        # Each character is counted once per n-gram order, so average over orders to avoid overcounting.
        ratios = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)) / len(_NGRAM_ORDERS)
        )
        self.likelihoods = np.maximum(ratios, _MIN_LIKELIHOOD_RATIO).astype(np.float32)
        word_lengths = (vocab_chars.sizes - 2) * _has_letter(self.words.vocabulary)
        self.weights = (word_lengths / _CHARACTERS_PER_WORD).astype(np.float32)
        self.sizes = self.words.totals(self.weights[self.words.ids])

    def _words_of(self, text_mask: np.ndarray) -> Words:
        words = self.words
        ids = words.ids[np.repeat(text_mask, words.counts)].astype(np.intp)
        return Words(words.vocabulary, ids, sizes_to_offsets(words.counts[text_mask]))

    def alone(self) -> np.ndarray:
        """Return the monolingual log likelihood of each text (columns) in each language (rows)."""
        weighted_log_likelihoods = np.log(self.likelihoods) * self.weights
        return self.words.totals(weighted_log_likelihoods.take(self.words.ids, axis=1))

    def fit(
        self, initial_shares: np.ndarray, text_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM until each selected text converges, and return the shares and log likelihoods.

        A language with an initial share of zero stays at zero.
        """
        shares = initial_shares / initial_shares.sum(axis=0)
        log_likelihoods = np.zeros(len(text_mask))
        active = text_mask.copy()
        while active.any():
            words = self._words_of(active)
            old_shares = shares[:, active]
            joint = np.repeat(old_shares.astype(np.float32), words.counts, axis=1)
            joint *= self.likelihoods.take(words.ids, axis=1)
            evidence = joint.sum(axis=0)
            weights = self.weights[words.ids]
            log_likelihoods[active] = words.totals(weights * np.log(evidence))
            joint *= weights / evidence
            new_shares = words.totals(joint)
            shares[:, active] = new_shares = new_shares / new_shares.sum(axis=0)
            active[active] = np.abs(new_shares - old_shares).max(axis=0) > _TOLERANCE
        return shares, log_likelihoods


def _select_languages(
    mixtures: _LanguageMixtures, monolingual_scores: np.ndarray, penalty_per_word: float
) -> np.ndarray:
    """Greedily add languages to each text, most likely first, while its penalised likelihood improves."""
    text_indices = np.arange(monolingual_scores.shape[1])
    active = mixtures.sizes > 0
    unrestricted_shares, _ = mixtures.fit(np.ones_like(monolingual_scores), active)
    top_lang, *candidates = np.argsort(-unrestricted_shares, axis=0, kind="stable")
    penalty = 2 * np.log1p(mixtures.sizes) + penalty_per_word * mixtures.sizes

    shares = np.zeros_like(monolingual_scores)
    best_scores = monolingual_scores[top_lang, text_indices]
    shares[top_lang, text_indices] = 1
    allowed = shares > 0
    for candidate in candidates:
        allowed[candidate, text_indices] = True
        trial_shares, trial_scores = mixtures.fit(unrestricted_shares * allowed, active)
        active &= trial_scores - best_scores > penalty
        if not active.any():
            break
        shares[:, active], best_scores[active] = (
            trial_shares[:, active],
            trial_scores[active],
        )
    return shares


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty_per_word: float = 0.05
) -> DataFrame:
    """Add ``languages`` (each with its share, largest first), ``lang_pred`` and ``score``.

    The prediction is the language with the largest share, with ties broken by sort order. The score
    is that share times the language's probability relative to the unselected languages. For a text
    of n words, each additional language must improve the log likelihood by more than
    2 log(1 + n) + n * ``penalty_per_word``.

    Only ``text`` is read, so duplicate rows get identical results. If the text is null or has no
    letters, or the model has no languages, the result is 'und' with score 0 and no languages.
    Existing columns with the output names are overwritten.
    """
    if not model.languages:
        default_result = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
        return with_struct_fields(documents, default_result)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def identify_batch(texts: pa.Array) -> pa.Array:
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        mixtures = _LanguageMixtures(texts, broadcast_model.value)
        text_indices = np.arange(len(texts))
        monolingual_scores = mixtures.alone()
        has_letters = mixtures.sizes > 0
        shares = (
            _select_languages(mixtures, monolingual_scores, penalty_per_word)
            * has_letters
        )
        order = np.argsort(-shares, axis=0, kind="stable")
        top_lang = order[0]
        unselected_odds = np.exp(
            np.minimum(
                monolingual_scores - monolingual_scores[top_lang, text_indices], 0
            )
        ).sum(axis=0, where=shares == 0)

        sorted_shares = np.take_along_axis(shares, order, axis=0).T
        is_present = sorted_shares > 0
        entries = pa.record_batch(
            {
                "lang": labels.take(order.T[is_present]),
                "share": sorted_shares[is_present],
            }
        )
        offsets = sizes_to_offsets(is_present.sum(axis=1)).astype(np.int32)
        fields = {
            "lang_pred": labels.take(np.where(has_letters, top_lang, len(labels) - 1)),
            "score": shares[top_lang, text_indices] / (1 + unselected_odds),
            "languages": pa.ListArray.from_arrays(offsets, entries.to_struct_array()),
        }
        return pa.record_batch(fields).to_struct_array()

    chunk_bytes = CHUNK_BYTES * 8 // max(len(model.languages), 8)
    return with_struct_fields(
        documents,
        apply_text_udf(identify_batch, _RESULT_SCHEMA, text_or_empty(), chunk_bytes),
    )
