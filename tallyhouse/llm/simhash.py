"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

Only distinct fingerprints are compared. They are assigned to size-bounded buckets so that every
near-duplicate pair shares at least one. Each bucket is self-joined using a Gray-order index, and
tasks emit a spanning forest instead of all pairs. No matches are missed, regardless of input size.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import connected_components, merge_roots
from tallyhouse.llm.frames import (
    document_key,
    materialize,
    stores_only_its_result,
    unwrap_row,
    wrap_row,
)
from tallyhouse.llm.gray_index import find_near_pairs
from tallyhouse.llm.texts import apply_text_udf, find_run_starts, text_bytes
from tallyhouse.operators.joins import join_lookup

HASH_SEED = 42
MAX_BUCKET_FINGERPRINTS = 2048


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a long: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
    ``shingle_words`` forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_text_udf(compute_fingerprints, "long", text_bytes())


def _block_masks(mask_col: str, block_count: int) -> Column:
    """Distribute the set bits of a mask round-robin across ``block_count`` disjoint masks."""
    set_bits_sql = f"filter(sequence(0, 63), place -> bit_get({mask_col}, place) = 1)"
    block_bits_sql = (
        f"filter({set_bits_sql}, (place, turn) -> turn % {block_count} = block)"
    )
    mask_sql = (
        f"aggregate({block_bits_sql}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    return F.expr(f"transform(sequence(0, {block_count - 1}), block -> {mask_sql})")


def _assign_buckets(
    distinct: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return (bucket, fingerprint) rows where each near-duplicate pair shares a bounded bucket.

    By the pigeonhole principle, such a pair matches on at least one of ``max_distance + 1``
    disjoint bit blocks. Oversized buckets are split recursively by the same rule, using only the
    bits that still vary within the bucket.
    """
    block_count = max_distance + 1

    def split_buckets(df: DataFrame) -> DataFrame:
        bucket = F.expr("xxhash64(bucket, mask, fingerprint & mask)").alias("bucket")
        return df.withColumn("mask", F.explode("masks")).select(bucket, "fingerprint")

    masks = [
        sum(1 << bit for bit in range(block, 64, block_count))
        for block in range(block_count)
    ]
    initial_cols = {
        "bucket": F.lit(0),
        "masks": F.lit(np.array(masks, np.uint64).view(np.int64)),
    }
    bucketed_df = split_buckets(distinct.withColumns(initial_cols))
    finalized_dfs = []
    while True:
        oversized_df = materialize(
            bucketed_df.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
            )
            .filter(f"size > {max_bucket} AND bit_count(varying) >= {block_count}")
            .select("bucket", _block_masks("varying", block_count).alias("masks"))
        )
        if oversized_df.isEmpty():
            return functools.reduce(DataFrame.union, finalized_dfs, bucketed_df)
        finalized_dfs.append(bucketed_df.join(oversized_df, "bucket", "left_anti"))
        bucketed_df = materialize(
            split_buckets(bucketed_df.join(oversized_df, "bucket"))
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by their first column (the bucket) so no bucket spans two batches."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [remainder, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete_buckets, remainder = np.hsplit(
            rows, [find_run_starts(rows[0]).max(initial=0)]
        )
        yield complete_buckets
    yield remainder


def find_near_duplicate_edges(
    distinct: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return fingerprint edges (a, b) that form the same components as all near-duplicate pairs."""

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, fingerprints in (
            rows for rows in _align_batches_to_buckets(batches) if rows.size
        ):
            roots = np.arange(len(fingerprints))
            for left, right in find_near_pairs(
                fingerprints.view(np.uint64), buckets, max_distance
            ):
                roots = merge_roots(roots, left, right)
            is_non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )

    bucketed_df = _assign_buckets(distinct, max_distance, max_bucket)
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return sorted_df.mapInArrow(find_bucket_edges, "a long, b long")


@stores_only_its_result
def _label_components(
    distinct: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    labels_df = connected_components(
        find_near_duplicate_edges(distinct, max_distance, max_bucket)
    )
    labeled_df = distinct.join(
        labels_df.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    return labeled_df.withColumn("label", F.coalesce("label", "fingerprint"))


def _group_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document fingerprints, their component labels, and each label's canonical key."""
    if not 0 <= max_distance < 64 or shingle_words < 1:
        raise ValueError(
            "The distance must be from 0 to 63 bits, and a shingle at least one word."
        )
    fingerprints_df = materialize(
        documents.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    null_ids_last = F.struct(F.isnull("key.doc_id").alias("no_id"), "key")
    distinct = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(null_ids_last).alias("first"))
    )
    labeled_df = _label_components(distinct, max_distance, max_bucket)
    canonical_df = materialize(
        labeled_df.groupBy("label").agg(F.min("first")["key"].alias("leader"))
    )
    return fingerprints_df, labeled_df.drop("first"), canonical_df


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = MAX_BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (the smallest ID in its component).

    Fingerprints match if their Hamming distance is at most ``max_distance``, and matches are
    grouped transitively. Texts with no words form one group. Duplicate rows are preserved. The
    component_id is null only if every ID in the component is null. Empty input returns no rows,
    and other columns are ignored. ``max_bucket`` limits the size of each index and does not affect
    the result.
    """
    fingerprints_df, labeled_df, canonical_df = _group_documents(
        documents, shingle_words, max_distance, max_bucket
    )
    components_df = join_lookup(labeled_df, canonical_df, ["label"], "inner").select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return join_lookup(fingerprints_df, components_df, ["fingerprint"], "inner").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = MAX_BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ID is kept, exactly once even if the input contains duplicates of it.
    """
    *_, canonical_df = _group_documents(
        documents, shingle_words, max_distance, max_bucket
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy(tiebreaker))
    # Match the key types exactly so the window and the join share a single shuffle of the texts.
    join_key = document_key().cast(canonical_df.schema["leader"].dataType)
    deduplicated_df = (
        wrap_row(documents, leader=join_key)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unwrap_row(deduplicated_df.join(canonical_df, "leader", "left_semi"))
