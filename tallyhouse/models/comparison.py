"""Fit multiple models on the same training set and compare their predictions."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import TrainingSet, training_set
from tallyhouse.session import run_concurrently


class Model(Protocol):
    """An MLlib-style model that adds a ``prediction`` column to a DataFrame with ``features``."""

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""


def fit_models(
    df: DataFrame,
    keys: Sequence[str],
    fitters: Mapping[str, Callable[[TrainingSet], Model]],
) -> dict[str, Model | None]:
    """Fit the models concurrently on one cached copy of ``df``; each is ``None`` if it is empty."""
    with training_set(df.select(*keys, "features", "label"), keys) as train:
        if not train.size:
            return dict.fromkeys(fitters)
        tasks = [partial(fit, train) for fit in fitters.values()]
        return dict(zip(fitters, run_concurrently(df.sparkSession, tasks)))


def with_predictions(
    df: DataFrame, models: Mapping[str, Model | None], data_type: str = "double"
) -> DataFrame:
    """Add one prediction column per model, named after the model."""
    for name, model in models.items():
        scored = (
            model.transform(df) if model else df.withColumn("prediction", F.lit(None))
        )
        df = scored.select(
            *df.columns, scored["prediction"].cast(data_type).alias(name)
        )
    return df
