"""Upserts on plain Parquet directories, for jobs that update a table incrementally."""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.storage import list_completed_subdirs

_CHANGES, _SNAPSHOT = "changes", "snapshot"


class _Version(NamedTuple):
    number: str
    kind: str
    label: str


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Null keys compare equal.

    Each version is a separate directory containing only the changed rows, so the cost of an upsert
    scales with the batch rather than the table. Every ``snapshot_interval`` versions a full
    snapshot is written instead, which bounds the number of versions a reader has to merge. A
    version becomes visible only once its write completes and is immutable after that, so a job
    that fails mid-write leaves the previous version readable.

    The latest row per key is kept unless ``combine`` provides a custom merge function. Merging
    happens on read or when taking a snapshot, so writing changes never scans the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_interval: int = 20,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.snapshot_interval = snapshot_interval
        self.combine = combine

    def _versions(self) -> list[_Version]:
        dir_names = list_completed_subdirs(self.spark, self.path)
        return [_Version(*name.split("-", 2)) for name in dir_names]

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{'-'.join(version)}"

    @cached_property
    def _live(self) -> list[_Version]:
        """The latest snapshot and all later versions. Listed once, then updated by ``upsert``."""
        versions = self._versions()
        snapshot_indices = [
            index for index, version in enumerate(versions) if version.kind == _SNAPSHOT
        ]
        return versions[max(snapshot_indices, default=0) :]

    def _stored_rows(self) -> DataFrame:
        paths = map(self._folder, self._live)
        return self.spark.read.schema(f"{self.schema}, _version int").parquet(*paths)

    def _current(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "_version"]
        if self.combine is not None:
            return self.combine(df).select(*columns)
        value_columns = [name for name in columns if name not in self.keys]
        latest_values = [
            F.max_by(name, "_version").alias(name) for name in value_columns
        ]
        return (
            df.groupBy(*self.keys)
            .agg(F.max("_version"), *latest_values)
            .select(*columns)
        )

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {version.label for version in self._versions()}

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self._current(self._stored_rows())

    def rows_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        join_key = F.struct(*self.keys).alias("_key")
        stored_df = self._stored_rows().select("*", join_key)
        return self._current(
            stored_df.join(keys_df.select(join_key), "_key", "left_semi").drop("_key")
        )

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Upsert rows, one per key, as a new version with the given label."""
        next_number = int(self._live[-1].number) + 1 if self._live else 0
        version_column = {"_version": F.lit(next_number)}
        kind = _CHANGES
        retained_versions = self._live
        if len(self._live) >= self.snapshot_interval:
            changes = self._current(
                self._stored_rows().unionByName(changes.withColumns(version_column))
            )
            kind, retained_versions = _SNAPSHOT, []
        version = _Version(f"{next_number:09d}", kind, label)
        changes.withColumns(version_column).write.parquet(
            self._folder(version), "overwrite"
        )
        self._live = [*retained_versions, version]
