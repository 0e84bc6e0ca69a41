"""Readers for the input tables in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.layout import ensure_min_partitions
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.storage import exists


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet`` (file or directory), falling back to ``<name>.csv``."""
    stem = f"{data_dir}/{name}"
    for path in (f"{stem}.parquet", f"{stem}.csv"):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"Found neither {stem}.parquet nor {stem}.csv")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read a table with its declared schema. For CSV, ``line_breaks`` is passed to ``read_csv``."""
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[name], line_breaks=line_breaks)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read web pages partitioned across all cores, as HTML is small on disk but slow to parse."""
    return ensure_min_partitions(read_table(spark, data_dir, name), "page_id")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with exact size statistics for the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(map(tuple, rows), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), spark_schema)
