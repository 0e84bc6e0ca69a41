"""Size-limited samples of labelled texts for training classifiers."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import materialize
from tallyhouse.llm.texts import text_or_empty
from tallyhouse.operators.sampling import uniform_draw
from tallyhouse.sources.tables import create_literal_df


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated sampled texts in random order, and population sizes, for labels 0 and 1."""

    texts: tuple[pa.Array, pa.Array]
    populations: tuple[int, int]


def sample_labelled(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> LabelledSample:
    """Sample up to ``max_rows`` texts, totaling at most ``max_bytes``, for each of labels 0 and 1.

    Sampling uses a hash of ``doc_id``, so it is independent of partitioning and row order. Texts
    that exceed the remaining byte budget are skipped, never truncated. Other labels and null ids
    are ignored, duplicate rows count once, and a document with both labels gets label 1. The text
    column is never shuffled.
    """
    labelled_ids = materialize(
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", uniform_draw(["doc_id"], seed, "labelled"))
    )
    populations = labelled_ids.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    negatives, positives = (
        labelled_ids.filter(F.col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(max_rows)
        for label in (0, 1)
    )
    candidates = (
        documents.select("doc_id", "text")
        .join(F.broadcast(materialize(negatives.union(positives))), "doc_id")
        .select("label", "draw", text_or_empty().alias("text"))
        .withColumn("key", F.xxhash64("draw", "text"))
    )

    candidate_sizes = candidates.groupBy("label", "draw", "key").agg(
        F.sum(F.octet_length("text"))
    )
    remaining_bytes, keys = [max_bytes, max_bytes], []
    for label, _, key, size in candidate_sizes.orderBy("draw", "key").head(
        2 * max_rows
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            keys.append((key,))

    selected_keys_df = F.broadcast(
        create_literal_df(documents.sparkSession, keys, "key long")
    )
    sample_table = candidates.join(selected_keys_df, "key").toArrow()
    sample_table = sample_table.take(
        pc.index_in(pa.array([key for (key,) in keys], pa.int64()), sample_table["key"])
    )
    texts_by_label = (
        sample_table["text"].filter(pc.equal(sample_table["label"], label))
        for label in (0, 1)
    )
    return LabelledSample(
        tuple(texts.combine_chunks() for texts in texts_by_label), tuple(populations)
    )
