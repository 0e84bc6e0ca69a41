"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import itertools
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.texts import (
    Words,
    sizes_to_offsets,
    iter_chunks,
    concat_ranges,
    split_words,
    text_or_empty,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 8 << 20
_MAX_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 2_000

# Pipeline of a tokenizer that lowercases, drops whitespace and encodes each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Letters that this pipeline only lowercases, and punctuation that it splits off after a letter.
_PLAIN_WORD_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿА-я]+"
_PLAIN_PUNCTUATION = ".,"


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _split_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array of token IDs at ``offsets`` into an Arrow binary array."""
    byte_offsets = (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_word_token_ids(words: Words, vocab_token_ids: pa.Array) -> pa.Array:
    """Build each text's token IDs by concatenating the token IDs of its words."""
    return pc.binary_join(
        pa.ListArray.from_arrays(words.bounds, vocab_token_ids.take(words.ids)), b""
    )


class _TextEncoder:
    """Generic encoder that supports any tokenizer and loads it once per worker."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text as bytes."""
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )


class _CachedWordEncoder(_TextEncoder):
    """Encoder with a per-word cache, for tokenizers that encode each word independently.

    Normalization and pre-tokenization dominate tokenizer runtime. For plain words, those steps are
    vectorized here and the result is passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self.ages = np.zeros(0, np.int64)

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether per-word encoding produces the same token IDs as encoding whole texts."""
        added_tokens = [token["content"] for token in definition["added_tokens"]]
        return (
            (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (definition["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and definition["model"].get("end_of_word_suffix") == "</w>"
            and all(re.fullmatch(r"<\S+>", token) for token in added_tokens)
        )

    @cached_property
    def _bare_model(self) -> Tokenizer:
        tokenizer = Tokenizer(self.tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        return tokenizer

    @cached_property
    def _word_ends(self) -> np.ndarray:
        vocabulary = self.tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith("</w>")
            ]
        ] = True
        return is_word_end

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts.cast(pa.string()))
        is_plain = pc.match_substring_regex(
            words.vocabulary, f"^{_PLAIN_WORD_PATTERN}[{_PLAIN_PUNCTUATION}]?$"
        )
        normalized = pc.utf8_lower(words.vocabulary)
        for punctuation in _PLAIN_PUNCTUATION:
            normalized = pc.replace_substring(
                normalized, punctuation, f" {punctuation}"
            )
        parts = split_words(pc.if_else(is_plain, normalized, words.vocabulary))
        return _concat_word_token_ids(
            words, _concat_word_token_ids(parts, self._look_up(parts.vocabulary))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, using a least recently used (LRU) cache."""
        matches = pc.index_in(self.known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(words.take(misses), f"^{_PLAIN_WORD_PATTERN}$"),
            bool,
        )
        for word_indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            if len(word_indices):
                cache_indices[word_indices] = len(self.known) + np.arange(
                    len(word_indices)
                )
                self._learn(words.take(word_indices), encode)

        ids = self.known["ids"].take(cache_indices).combine_chunks()
        self.ages = np.pad(self.ages + 1, (0, len(self.known) - len(self.ages)))
        self.ages[cache_indices] = 0
        if len(self.known) > _MAX_REMEMBERED_WORDS:
            most_recent = np.argsort(self.ages, kind="stable")[
                : _MAX_REMEMBERED_WORDS * 3 // 4
            ]
            self.known, self.ages = self.known.take(most_recent), self.ages[most_recent]
        return ids

    def _learn(self, words: pa.Array, encode: Callable[[list[str]], pa.Array]) -> None:
        batches = itertools.batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids = pa.chunked_array(
            [encode(list(batch)) for batch in batches], pa.binary()
        ).combine_chunks()
        self.known = pa.concat_tables(
            [self.known, pa.table({"word": words, "ids": ids})]
        )

    def _encode_plain(self, words: list[str]) -> pa.Array:
        (encoding,) = self._bare_model.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        offsets = np.append(0, np.flatnonzero(self._word_ends[ids]) + 1)
        # A word whose last letter is out of vocabulary has no end-of-word marker, so fall back.
        return (
            _split_token_ids(ids, offsets)
            if len(offsets) > len(words)
            else self._encode_any(words)
        )

    def _encode_any(self, words: list[str]) -> pa.Array:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, range(len(words) + 1))
        return _split_token_ids(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of up to ``max_length``.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ids as
    little-endian unsigned 32-bit integers. ``tokenizer_path`` is a ``tokenizers`` JSON file that
    only needs to exist on the driver. Null or empty text produces one piece containing only
    ``eos_token_id``. Every row is encoded, including duplicates and rows with a null doc_id. Other
    columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _CachedWordEncoder
        if _CachedWordEncoder.suits(json.loads(definition))
        else _TextEncoder
    )
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        encoder_cls(definition)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES)
        ):
            encoded = broadcast_encoder.value.encode(rows["text"])
            ids = np.frombuffer(
                eos_bytes.join([*encoded.to_pylist(), b""]), TOKEN_ID_DTYPE
            )
            token_counts = (
                pc.binary_length(encoded).to_numpy().astype(np.int64)
                // TOKEN_ID_DTYPE.itemsize
                + 1
            )
            piece_counts = -(-token_counts // max_length)
            row_indices = np.repeat(np.arange(len(rows)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "ids": _split_token_ids(ids, sizes_to_offsets(lengths)),
                }
            )

    texts_df = documents.select(
        documents["doc_id"].cast("long"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
