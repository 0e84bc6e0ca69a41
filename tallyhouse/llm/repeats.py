"""Exact substring deduplication (Lee et al., 2022) using one suffix array per bucket.

``segments`` co-locates all suffixes that may share a prefix of ``min_length`` bytes. Identical
segments are counted and deduplicated, so even a passage that appears in a third of the corpus does
not skew its bucket. ``suffix_intervals`` finds the maximal repeats in each bucket, and the results
are joined back to every occurrence.

Word-level repeats use the same scan, with each word replaced by its 64-bit hash, so matching is
independent of word length and of the whitespace between words.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_hexdigest

from tallyhouse.llm.frames import (
    document_key,
    materialize,
    stores_only_its_result,
    unwrap_row,
    wrap_row,
)
from tallyhouse.llm.segments import (
    BYTE_UNIT,
    WORD_UNIT,
    TextUnit,
    bucket_candidate_segments,
)
from tallyhouse.llm.suffix_intervals import (
    Segment,
    find_maximal_repeats,
    build_suffix_array,
)
from tallyhouse.llm.texts import text_bytes
from tallyhouse.operators.joins import join_lookup

MAX_BUCKET_SEGMENTS = 1024

_ROWS_PER_BATCH = 10_000
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_WORD_PATTERN = re.compile(rb"(\S+)")


def _scan_buckets(
    documents: DataFrame,
    min_length: int,
    max_bucket: int,
    scan_fn: Callable[[Sequence[Segment], int], Iterable[tuple]],
    fields_ddl: str,
    unit: TextUnit = BYTE_UNIT,
) -> DataFrame:
    """Apply ``scan_fn`` to each bucket and join its matches to every occurrence of their segment.

    ``scan_fn`` yields (segment index, offset in the segment, *fields). The result has the columns
    key and start, followed by those in ``fields_ddl``.
    """
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    schema = StructType.fromDDL(f"digest binary, offset long, {fields_ddl}")
    record_type = pa.struct(to_arrow_schema(schema))

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        columns = (
            [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns]
            for b in batches
        )
        rows = itertools.chain.from_iterable(itertools.starmap(zip, columns))
        for _, bucket_rows in itertools.groupby(rows, itemgetter(0)):
            _, digests, *segment_columns = zip(*bucket_rows)
            for index, *values in scan_fn(
                list(map(Segment, *segment_columns)), min_length
            ):
                yield digests[index], *values

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(iter_matches(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))

    start_expr = "explode(sequence(start + offset, start + offset + (repeats - 1) * stride, stride))"
    occurrences = None
    for locations, distinct in reversed(
        bucket_candidate_segments(documents, min_length, max_bucket, unit)
    ):
        partitioned = distinct.repartition("bucket").sortWithinPartitions("bucket")
        matches = partitioned.mapInArrow(scan_partition, schema)
        matches = materialize(
            matches if occurrences is None else matches.union(occurrences)
        )
        occurrences = join_lookup(locations, matches, ["digest"], "inner").select(
            "key", F.expr(start_expr).alias("start"), *schema.names[2:]
        )
    return occurrences


def _find_occurrences(segments: Sequence[Segment], min_length: int) -> Iterator[tuple]:
    suffixes = build_suffix_array(segments, min_length)
    for length, first, end in find_maximal_repeats(suffixes, min_length):
        locations = {(suffix.segment, suffix.offset) for suffix in suffixes[first:end]}
        count = sum(segments[index].copies for index, _ in locations)
        group_id = xxh3_128_hexdigest(suffixes[first].content[:length])
        yield from (
            (index, offset, length, group_id, count) for index, offset in locations
        )


def _find_outermost_occurrences(
    segments: Sequence[Segment], min_length: int
) -> Iterator[tuple]:
    """Yield the occurrences that are not contained in another occurrence in the same segment."""
    suffixes = build_suffix_array(segments, min_length)
    max_lengths = [0] * len(suffixes)
    for length, first, end in reversed(
        list(find_maximal_repeats(suffixes, min_length))
    ):
        max_lengths[first:end] = [length] * (end - first)
    spans_by_segment = defaultdict(list)
    for suffix, length in zip(suffixes, max_lengths):
        if length:
            spans_by_segment[suffix.segment].append((suffix.offset, length))
    for index, spans in spans_by_segment.items():
        max_end = 0
        for offset, length in sorted(spans):
            if offset + length > max_end:
                max_end = offset + length
                yield index, offset, length


def find_repeat_groups(
    documents: DataFrame, min_length: int = 400, max_bucket: int = MAX_BUCKET_SEGMENTS
) -> DataFrame:
    """List the occurrences of each maximal repeat: group_id, length, n_occurrences, doc_id, start.

    Offsets are in UTF-8 bytes. Repeats are maximal only within their segments, which are shorter
    than twice ``min_length``, so a longer repeat is returned as a chain of overlapping groups.
    Nulls and duplicate rows are handled as in ``remove_repeats``.
    """
    fields_ddl = "length long, group_id string, n_occurrences long"
    return _scan_buckets(
        documents, min_length, max_bucket, _find_occurrences, fields_ddl
    ).select("group_id", "length", "n_occurrences", "key.doc_id", "start")


@stores_only_its_result
def _find_repeated_spans(
    documents: DataFrame, min_units: int, max_bucket: int, unit: TextUnit
) -> DataFrame:
    """Return sorted, merged spans with offsets in ``unit`` for each document that has repeats."""
    width = unit.width
    matches = _scan_buckets(
        documents,
        min_units * width,
        max_bucket,
        _find_outermost_occurrences,
        "length long",
        unit,
    )
    unit_bounds = (
        f"(start + {width - 1}) div {width} AS start",
        f"(start + length) div {width} AS end",
    )
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.selectExpr("key", *unit_bounds)
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("runs"))
    )


def _iter_remaining_parts(
    content: bytes, byte_runs: list[dict], word_runs: list[dict]
) -> Iterator[bytes]:
    """Yield the slices of ``content`` outside the byte and word runs, which may overlap."""
    spans = [(run["start"], run["end"]) for run in byte_runs]
    if word_runs:
        word_bounds = list(itertools.accumulate(map(len, _WORD_PATTERN.split(content))))
        spans += [
            (word_bounds[2 * run["start"]], word_bounds[2 * run["end"] - 1])
            for run in word_runs
        ]
    position = 0
    for start, end in sorted(spans):
        yield content[position:start]
        position = max(position, end)
    yield content[position:]


def _remove_spans(texts: pa.Array, spans: pa.Array, word_spans: pa.Array) -> pa.Array:
    results = []
    for text, byte_runs, word_runs in zip(
        texts, spans.to_pylist(), word_spans.to_pylist()
    ):
        if not text.is_valid:
            results.append(None)
            continue
        parts = list(
            _iter_remaining_parts(text.as_py(), byte_runs or [], word_runs or [])
        )
        results.append(
            (b"".join(parts), "".join(part.decode(errors="ignore") for part in parts))
        )
    return pa.array(
        results, pa.struct([("exact", pa.binary()), ("readable", pa.string())])
    )


def _with_repeated_spans(
    documents: DataFrame, min_length: int, max_bucket: int, min_words: int | None
) -> DataFrame:
    """Wrap each row in a struct and add ``removed_spans`` and ``repeated_words`` (null if none)."""
    byte_spans = _find_repeated_spans(
        documents, min_length, max_bucket, BYTE_UNIT
    ).toDF("key", "removed_spans")
    annotated = wrap_row(documents, key=document_key()).join(byte_spans, "key", "left")
    if min_words is None:
        return annotated.withColumn("repeated_words", F.lit(None).cast(_SPANS_SCHEMA))
    word_spans = _find_repeated_spans(documents, min_words, max_bucket, WORD_UNIT).toDF(
        "key", "repeated_words"
    )
    return annotated.join(word_spans, "key", "left")


def _with_deduplicated_text(annotated: DataFrame, cut_words: bool) -> DataFrame:
    """Add the deduplicated text as ``cut``. Only texts with spans to remove are sent to Python."""
    word_spans = (
        F.col("repeated_words") if cut_words else F.lit(None).cast(_SPANS_SCHEMA)
    )
    affected_text = F.when(
        F.coalesce("removed_spans", word_spans).isNotNull(), text_bytes("row.text")
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "exact binary, readable string")
    return annotated.withColumn(
        "cut", remove_spans_udf(affected_text, "removed_spans", word_spans)
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = 400,
    max_bucket: int = MAX_BUCKET_SEGMENTS,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross document boundaries. Adds ``removed_spans`` (start and end of each merged span, in
    UTF-8 bytes), ``kept_bytes`` (the exact remaining bytes) and ``kept_text`` (those bytes decoded,
    dropping any partially removed character). Existing columns with these names are overwritten.

    If ``min_words`` is set, also adds ``repeated_words``: the zero-based start and end word offsets
    of each merged span covered by duplicated sequences of that many words. These spans are reported
    regardless of their byte length and do not affect what is removed.

    Null text has no bytes and stays null. A duplicate row counts as another occurrence of its text,
    and rows with null or duplicate ids are processed normally. Empty input returns no rows.
    ``max_bucket`` limits the size of each suffix array and does not affect the result.
    """
    output_columns = {
        "removed_spans": F.coalesce("removed_spans", F.array()),
        "kept_bytes": F.coalesce("cut.exact", text_bytes("row.text")),
        "kept_text": F.coalesce("cut.readable", "row.text"),
    }
    if min_words is not None:
        output_columns["repeated_words"] = F.coalesce("repeated_words", F.array())
    deduped = _with_deduplicated_text(
        _with_repeated_spans(documents, min_length, max_bucket, min_words),
        cut_words=False,
    )
    return unwrap_row(deduped.withColumns(output_columns), *output_columns)


def strip_repeats(
    documents: DataFrame,
    min_length: int = 400,
    max_bucket: int = MAX_BUCKET_SEGMENTS,
    min_words: int | None = None,
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from ``remove_repeats``, preserving the schema.

    If ``min_words`` is set, duplicated sequences of that many words are also removed, regardless of
    byte length. Words are split on ASCII whitespace, and both rules apply to the original text.

    Modified documents have ``n_chars`` recomputed if that column exists, and are dropped if only
    whitespace remains. All other documents are returned unchanged.
    """
    kept_text = F.col("cut.readable")
    updated_row = F.col("row").withField("text", kept_text)
    if "n_chars" in documents.columns:
        n_chars = F.length(kept_text).cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    output_rows = F.when(kept_text.isNull(), F.array("row")).when(
        kept_text.rlike(r"\S"), F.array(updated_row)
    )
    deduped = _with_deduplicated_text(
        _with_repeated_spans(documents, min_length, max_bucket, min_words),
        cut_words=True,
    )
    return unwrap_row(deduped.select(F.explode(output_rows).alias("row")))
