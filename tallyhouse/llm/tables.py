"""Readers for corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), all stored as Parquet in one
data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.layout import ensure_min_partitions

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition stored texts so Python UDFs use every core, and limit the Arrow batch size.

    Each task and its Python worker hold several off-heap copies of a batch. Unless the session
    already configures a batch size, it is therefore set well below Spark's 64 MB default.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, "4m"))
    return ensure_min_partitions(df, key)
