"""Shared streaming utilities: a file source, deduplication and two exactly-once sinks."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.csv_files import get_reader_options
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.storage import (
    OutputDirectory,
    fingerprint_files,
    is_write_complete,
    is_directory,
)
from tallyhouse.sources.tables import read_table, resolve_table_path

# Process a backlog in several bounded micro-batches so an interruption loses only part of the work.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000


def _split_into_files(df: DataFrame, path: str) -> None:
    """Write a DataFrame as enough files for several micro-batches, unless already written."""
    if not is_write_complete(df.sparkSession, path):
        num_files = MIN_BATCHES * max(df.rdd.getNumPartitions(), 1)
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files))
        writer.parquet(path, mode="overwrite")


def read_table_stream(data_dir: str, name: str, output: OutputDirectory) -> DataFrame:
    """Stream the Parquet or CSV files in a table's directory, using its declared schema.

    Spark's file source only streams whole files from a directory, so a single-file table is first
    copied to ``<name>_inbox`` in the output directory, where new files can be added later. Raises
    an error if the original file has changed since it was copied.
    """
    spark = output.spark
    source_path = resolve_table_path(spark, data_dir, name)
    if not is_directory(spark, source_path):
        output.pin(name, fingerprint_files(spark, [source_path]))
        source_path = output.path(f"{name}_inbox")
        _split_into_files(read_table(spark, data_dir, name), source_path)
    options = (
        {"format": "csv", **get_reader_options()}
        if source_path.endswith(".csv")
        else {}
    )
    options = {"format": "parquet", "schema": SCHEMAS[name], **options}
    num_files = len(spark.read.load(source_path, **options).inputFiles())
    return spark.readStream.load(
        source_path,
        maxFilesPerTrigger=min(math.ceil(num_files / MIN_BATCHES), MAX_FILES_PER_BATCH)
        or 1,
        # By default Spark ignores files more than a week older than the newest one it has seen.
        maxFileAge="36500d",
        **options,
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key and drop duplicates, however late they arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a key would be shuffled
    to one task. To limit skew, each task first runs a stateless deduplication of its own Arrow
    batches. The state store holds one entry per key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def _run_available_now(
    writer: DataStreamWriter, output: OutputDirectory, name: str
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    checkpointed_writer = writer.option(
        "checkpointLocation", output.path(f"{name}_progress")
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame, output: OutputDirectory, name: str
) -> DataFrame:
    """Append the stream's new rows to a Parquet table exactly once and return the table."""
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", output.path(name)),
        output,
        name,
    )
    return output.spark.read.schema(stream_df.schema).parquet(output.path(name))


def upsert_aggregates(
    agg_df: DataFrame, keys: Sequence[str], output: OutputDirectory, name: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a stored table and return the table.

    The rows are totals, not increments, so replaying a micro-batch after a crash is idempotent.
    """
    table = KeyedTable(output.spark, output.path(name), agg_df.schema.toDDL(), keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, f"batch-{batch_id}")

    _run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch), output, name
    )
    return table.read()
