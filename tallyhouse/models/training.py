"""Helpers to partition and cache training data and to fit iterative models to convergence."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

# Rows per task. Scheduling overhead dominates below the minimum; tasks get slow above the maximum.
MIN_TASK_ROWS = 8_000
MAX_TASK_ROWS = 500_000

# Number of tasks to use within those limits, regardless of cluster size.
DEFAULT_TASK_COUNT = 64

# Guards against a fit that never converges. Reaching this limit raises an error.
MAX_ITERATIONS = 10_000


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches the iteration limit before converging."""


def fit_until_converged(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit an iterative MLlib estimator, raising ``ConvergenceError`` if it does not converge."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(rows)
    summary = model.summary() if callable(model.summary) else model.summary
    if summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"{type(estimator).__name__} needs over {MAX_ITERATIONS} iterations."
        )
    return model


class TrainingSet(NamedTuple):
    """Cached training data with unique ``keys``, a ``features`` vector and an optional ``label``."""

    rows: DataFrame
    keys: Sequence[str]
    size: int


def _task_count(size: int) -> int:
    """Return the number of tasks to use for a training set of ``size`` rows."""
    preferred_count = min(math.ceil(size / MIN_TASK_ROWS), DEFAULT_TASK_COUNT)
    return max(1, preferred_count, math.ceil(size / MAX_TASK_ROWS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def training_set(rows: DataFrame, keys: Sequence[str]) -> Iterator[TrainingSet]:
    """Repartition and sort rows by their unique keys, and cache them within a ``with`` block.

    Partitioning and row order depend only on the keys, so a seeded fit is reproducible across
    clusters, input file orderings and splits, and task retries.
    """
    size = rows.count()
    num_partitions = _task_count(size)
    with cached(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    ) as train_df:
        yield TrainingSet(train_df, keys, size)
