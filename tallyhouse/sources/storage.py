"""Table storage utilities for any Hadoop-compatible file system.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, never to
executor-local disks, so they survive executor loss.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted file and directory paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the names, sizes and modification times of data files without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    hash_expr = "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    return str(
        files_df.selectExpr(f"sum(CAST({hash_expr} AS decimal(20, 0)))").first()[0]
    )


def list_completed_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the direct subdirectories that have a ``_SUCCESS`` marker."""
    return sorted(
        marker.split("/")[-2] for marker in glob_paths(spark, f"{path}/*/_SUCCESS")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local mode falls back to a temporary directory that is deleted on exit.
    On a cluster it must be set explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(fs.delete, hadoop_path, True)
    return scratch_dir


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage."""
    return overwrite_table(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_dir(spark))
    return rows.checkpoint()


class OutputDirectory:
    """A job's output directory, with one subdirectory per table.

    Other contents of the directory are left untouched. If no path is given, tables are written to
    a scratch directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = path or create_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def pin(self, name: str, value: str) -> None:
        """Record the hash of a job input, and raise if a previous run used a different value."""
        prefix = self.path(f"_pinned_{name}")
        digest = hashlib.sha256(value.encode()).hexdigest()
        if any(
            not path.endswith(digest) for path in glob_paths(self.spark, f"{prefix}-*")
        ):
            raise ValueError(
                f"{self.root} was begun with different {name}; use a new folder."
            )
        fs, marker_path = _resolve_hadoop_path(self.spark, f"{prefix}-{digest}")
        fs.createNewFile(marker_path)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads it back."""
        return overwrite_table(rows, self.path(name), partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return them in input order."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return run_concurrently(self.spark, writes)
