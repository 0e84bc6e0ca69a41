"""Word splitting and n-gram hashing for Arrow batches of text.

Character-level work runs once per distinct word in a chunk and is looked up for each occurrence.
"""

import itertools
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks process batches in chunks of about this size. Longer texts are processed one at a time.
CHUNK_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name)), F.lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name), F.lit("")).cast("binary")


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly equal byte size to bound a task's memory usage.

    Unused Arrow memory is released after the last slice because workers are reused across tasks.
    """
    offsets = sizes_to_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    chunk_count = max(round(offsets[-1] / chunk_bytes), 1)
    chunk_starts = find_run_starts(
        offsets[:-1] * chunk_count // max(offsets[-1], 1)
    ).tolist()
    yield from itertools.starmap(slice, itertools.pairwise([*chunk_starts, len(texts)]))
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    texts: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to each chunk of ``texts``, which must not contain nulls."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[chunk]) for chunk in iter_chunks(batch, chunk_bytes)]
        )

    return F.arrow_udf(process_batch, result_type)(texts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert range sizes to cumulative offsets, starting at 0 and ending at their sum."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix one additional value into each 64-bit hash."""
    mixed = (hashes * _HASH_MULTIPLIER + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to bucket indices using their top ``bits`` bits."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text along the last axis."""
        dtype = np.float64 if values.dtype.kind == "f" else np.int64
        has_words = self.counts > 0
        sums = np.zeros((*values.shape[:-1], len(has_words)), dtype)
        sums[..., has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], axis=-1, dtype=dtype
        )
        return sums

    def folded(self) -> "Words":
        """Merge words that differ only in case or surrounding punctuation."""
        normalized = pc.utf8_lower(pc.ascii_trim(self.vocabulary, string.punctuation))
        encoded = normalized.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.bounds
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_non_empty).dictionary_encode()
    bounds = sizes_to_offsets(is_non_empty)[parts.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


class VocabularyChars:
    """The code points of a vocabulary, with each word padded by a space on both sides."""

    def __init__(self, vocabulary: pa.Array) -> None:
        self.sizes = pc.utf8_length(vocabulary).to_numpy() + 2
        joined = f" {'  '.join(vocabulary.to_numpy(zero_copy_only=False))} "
        self.owners = np.repeat(np.arange(len(vocabulary), dtype=np.int32), self.sizes)
        self.points = np.frombuffer(
            joined.encode("utf-32-le"), np.uint32, len(self.owners)
        )

    def word_hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        positions = concat_ranges(np.ones_like(self.sizes), self.sizes).view(np.uint64)
        return np.add.reduceat(
            combine_hashes(combine_hashes(positions, self.points), 0),
            sizes_to_offsets(self.sizes)[:-1],
        )

    def grams(self, orders: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order n, yield (word indices, hashes) of all character n-grams in word order."""
        hashes = np.ones(len(self.points) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + self.points[order - 1 :]
            if order in orders:
                word_indices = self.owners[order - 1 :]
                is_within_word = word_indices == self.owners[: len(word_indices)]
                yield word_indices[is_within_word], combine_hashes(
                    hashes[is_within_word], order
                )
