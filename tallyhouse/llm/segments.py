"""Partition the suffixes of a corpus into small buckets, keeping matching suffixes together.

A window is the ``min_length`` bytes starting at a position. Its anchor (minimizer) is the substring
with the lowest hash, so equal windows have equal anchors (winnowing; Schleimer et al., 2003).
Consecutive windows with the same anchor form one segment, whose bucket key is the anchor's hash.
Anchor hashes are used only for partitioning; repeats are confirmed by comparing bytes.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tallyhouse.llm.frames import document_key, materialize
from tallyhouse.llm.texts import iter_chunks, find_run_starts, text_bytes
from tallyhouse.operators.joins import join_lookup

_WINDOWS_PER_BLOCK = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Windows per segment in each round of splitting oversized buckets. At 1, a bucket holds one string.
_SPLIT_WIDTHS = (32, 4, 1)

_LOCATION_FIELDS = ("bucket", "start", "windows", "lead", "repeats")


class TextUnit(NamedTuple):
    """The unit of text comparison. ``spell`` encodes a text as ``width`` bytes per unit."""

    width: int
    spell: Callable[[bytes], bytes]


def _hash_words(text: bytes) -> bytes:
    return b"".join(map(xxh3_64_digest, text.split()))


BYTE_UNIT = TextUnit(1, bytes)
WORD_UNIT = TextUnit(8, _hash_words)


class SegmentLevel(NamedTuple):
    """The segments at one split level.

    ``places`` holds segment locations: ``digest`` occurs in ``key`` at offset ``start``,
    ``repeats`` times at intervals of ``stride`` bytes. ``distinct`` holds the deduplicated
    segments: ``bucket``, ``digest``, ``content``, ``lead`` (the number of bytes before the anchor)
    and ``copies`` (the number of occurrences in the corpus).
    """

    places: DataFrame
    distinct: DataFrame


class _AnchorScanner:
    """Splits texts into segments with a rolling hash, reusing precomputed tables across texts."""

    def __init__(self, min_length: int) -> None:
        self.min_length = min_length
        self.anchor_length = max(min_length // 4, 1)
        size = _WINDOWS_PER_BLOCK + min_length
        self.powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(size + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self.places = np.arange(size, dtype=np.uint64)

    def segments(self, text: bytes) -> np.ndarray:
        """Return an array with one row per ``_LOCATION_FIELDS`` entry and one column per segment.

        Texts shorter than ``min_length`` have no segments. Consecutive identical segments, as found
        in periodic text, are run-length encoded into a single column.
        """
        starts = range(0, len(text) - self.min_length + 1, _WINDOWS_PER_BLOCK)
        blocks = [self._block(text, start) for start in starts]
        return (
            np.hstack(blocks)
            if blocks
            else np.empty((len(_LOCATION_FIELDS), 0), np.int64)
        )

    def _block(self, text: bytes, offset: int) -> np.ndarray:
        block = text[offset : offset + _WINDOWS_PER_BLOCK + self.min_length - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(block, np.uint8) * self.powers[: len(block)],
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        hashes *= self.inverse_powers[1 : len(hashes) + 1]

        minimizers = (hashes & ~_POSITION_MASK) | self.places[: len(hashes)]
        n_covered = 1
        n_candidates = self.min_length - self.anchor_length + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step

        starts = find_run_starts(minimizers)
        anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        ends = [*starts[1:].tolist(), len(minimizers)]
        buckets = hashes[anchors].view(np.int64).tolist()
        locations, prev_content = [], None
        for bucket, start, end, anchor in zip(
            buckets, starts.tolist(), ends, anchors.tolist()
        ):
            content = block[start : end + self.min_length - 1]
            if content == prev_content:
                locations[-1][-1] += 1
            else:
                locations.append(
                    [bucket, offset + start, end - start, anchor - start, 1]
                )
            prev_content = content
        return np.array(locations, np.int64).T


def _locate_segments(texts: DataFrame, min_length: int, unit: TextUnit) -> DataFrame:
    """Return the location of every segment, without its content."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _AnchorScanner(min_length)
        for chunk in (
            batch[part] for batch in batches for part in iter_chunks(batch["text"])
        ):
            locations = [
                scanner.segments(unit.spell(text)) for text in chunk["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(locations)), [array.shape[1] for array in locations]
            )
            bucket, *int_columns = np.hstack(locations)
            columns = [
                chunk["key"].take(row_indices),
                bucket,
                *(c.astype(np.int32) for c in int_columns),
            ]
            yield pa.record_batch(columns, ["key", *_LOCATION_FIELDS])

    int_fields_ddl = ", ".join(f"{name} int" for name in _LOCATION_FIELDS[1:])
    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        find_anchors, f"key {key_type}, bucket long, {int_fields_ddl}"
    )


def _materialize_segments(segments: DataFrame) -> DataFrame:
    return materialize(segments.withColumn("digest", F.unhex(F.sha2("content", 224))))


def _fetch_shared_segments(
    documents: DataFrame, min_length: int, unit: TextUnit
) -> DataFrame:
    """Extract the segments whose anchor occurs more than once, shuffling the texts only once."""
    texts = documents.select(document_key().alias("key"), text_bytes().alias("text"))
    texts = texts.filter(F.length("text") >= min_length // unit.width)
    locations = materialize(_locate_segments(texts, min_length, unit))
    bucket_counts = locations.groupBy("bucket").agg(F.sum("repeats").alias("copies"))
    shared_buckets = materialize(bucket_counts.filter("copies > 1").select("bucket"))
    candidates = materialize(
        join_lookup(locations, shared_buckets, ["bucket"], "inner")
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "bucket", *_LOCATION_FIELDS[2:])).alias(
                "places"
            )
        )
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part] for batch in batches for part in iter_chunks(batch["text"])
        ):
            encoded_texts = list(map(unit.spell, chunk["text"].to_pylist()))
            row_indices = chunk["places"].value_parent_indices()
            start, bucket, windows, lead, repeats = chunk["places"].flatten().flatten()
            spans = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (row_indices, start, windows)
                )
            )
            content = [
                encoded_texts[row][offset : offset + count + min_length - 1]
                for row, offset, count in spans
            ]
            yield pa.record_batch(
                [
                    bucket,
                    chunk["key"].take(row_indices),
                    start,
                    windows,
                    repeats,
                    lead,
                    content,
                ],
                ["bucket", "key", "start", "stride", "repeats", "lead", "content"],
            )

    segments = texts.join(
        candidates.withColumn("places", F.sort_array("places")), "key"
    ).mapInArrow(
        extract_segments,
        f"bucket long, key {texts.schema['key'].dataType.simpleString()},"
        " start int, stride int, repeats int, lead int, content binary",
    )
    return _materialize_segments(segments.withColumn("copies", F.col("repeats")))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    copies = F.sum("copies").alias("copies")
    return segments.groupBy("bucket", "digest", "content", "lead").agg(copies)


def _split_segments(distinct: DataFrame, width: int, min_length: int) -> DataFrame:
    """Split segments into anchor-aligned cells of ``width`` windows and assign finer buckets.

    A cell's bucket key includes the bytes common to all its windows, so equal windows still end up
    in the same bucket.
    """
    min_lead_expr = f"(lead - length(content) + {min_length})"
    cells = distinct.withColumn(
        "cell",
        F.expr(
            f"explode(sequence(int({min_lead_expr} div {width}), int(lead div {width})))"
        ),
    ).withColumns(
        {
            "far": F.expr(f"least(lead, (cell + 1) * {width} - 1)"),
            "near": F.expr(f"greatest({min_lead_expr}, cell * {width})"),
        }
    )
    common_bytes_expr = f"substring(content, lead - cell * {width} + 1, {max(min_length - width + 1, 0)})"
    return _materialize_segments(
        cells.selectExpr(
            f"xxhash64(bucket, cell, {common_bytes_expr}) AS bucket",
            "digest AS key",
            "lead - far AS start",
            "1 AS stride",
            "1 AS repeats",
            "copies",
            "far AS lead",
            f"substring(content, lead - far + 1, far - near + {min_length}) AS content",
        )
    )


def bucket_candidate_segments(
    documents: DataFrame, min_length: int, max_bucket: int, unit: TextUnit = BYTE_UNIT
) -> list[SegmentLevel]:
    """Partition the segments that may contain a repeat into buckets with few distinct segments.

    Locations in the first level refer to documents. Each later level holds the cells split from
    the previous level's oversized buckets; a segment is split once regardless of its number of
    copies. Lengths and offsets are in bytes of the text as encoded by ``unit``.
    """
    segments = _fetch_shared_segments(documents, min_length, unit)
    levels = []
    for width in _SPLIT_WIDTHS:
        bucket_sizes = segments.groupBy("bucket").agg(
            F.count_distinct("digest").alias("size")
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("size") > max_bucket).select("bucket")
        )
        if oversized.isEmpty():
            break
        distinct = materialize(_deduplicate_segments(segments))
        levels.append(
            SegmentLevel(segments, distinct.join(oversized, "bucket", "left_anti"))
        )
        segments = _split_segments(
            distinct.join(oversized, "bucket", "left_semi"), width, min_length
        )
    return [*levels, SegmentLevel(segments, _deduplicate_segments(segments))]
