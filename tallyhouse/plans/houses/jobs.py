"""House sales job entry points. Source table: houses."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.comparison import fit_models, with_predictions
from tallyhouse.models.metrics import regression_metrics
from tallyhouse.models.regression import fit_boosted_trees, fit_least_squares
from tallyhouse.operators import cleaning, profiling
from tallyhouse.operators.encoding import Vocabulary, encode_ordinals
from tallyhouse.operators.sampling import TEST, TRAIN, train_test_split_label
from tallyhouse.plans.houses import features
from tallyhouse.plans.houses.features import KEY_COLUMN, PRICE_COLUMN
from tallyhouse.sources.storage import OutputDirectory
from tallyhouse.sources.tables import read_table


def _read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


def house_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Compare least squares and boosted trees on a test set, and predict prices for unsold houses.

    Writes ``house_predictions``, ``house_model_scores`` (test set metrics) and
    ``house_missing_values`` (before imputation). Metrics are computed against the capped price.
    """
    houses = _read_houses(spark, data_dir)
    split = F.when(F.isnull(PRICE_COLUMN), "unlabelled").otherwise(
        train_test_split_label([KEY_COLUMN], seed=seed)
    )
    dataset = features.build_model_input(houses).withColumns(
        {"split": split, "label": F.col(PRICE_COLUMN)}
    )
    fit_functions = {
        "linear_prediction": fit_least_squares,
        "boosted_prediction": partial(fit_boosted_trees, seed=seed),
    }
    models = fit_models(
        dataset.filter(dataset["split"] == TRAIN), [KEY_COLUMN], fit_functions
    )

    output = OutputDirectory(spark, output_dir)
    predictions = output.replace(
        "house_predictions",
        with_predictions(dataset, models).select(
            KEY_COLUMN, "split", PRICE_COLUMN, *models
        ),
    )
    test_predictions = predictions.filter(predictions["split"] == TEST)
    output.replace_all(
        {
            "house_model_scores": regression_metrics(
                test_predictions, PRICE_COLUMN, list(models)
            ),
            "house_missing_values": profiling.summarize_columns(houses),
        }
    )
    return predictions


def house_column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column with its type (text or numeric) and missing value count."""
    return profiling.summarize_columns(_read_houses(spark, data_dir))


def house_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    houses = _read_houses(spark, data_dir).drop(KEY_COLUMN)
    return profiling.describe(houses, cleaning.numeric_columns(houses))


def house_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the columns to be clipped and the capped basement size."""
    capped_column = "total_bsmt_sf_capped"
    houses = _read_houses(spark, data_dir).withColumn(
        capped_column, F.col("total_bsmt_sf")
    )
    houses = cleaning.clip(
        houses, {capped_column: features.CLIP_BOUNDS["total_bsmt_sf"]}
    )
    return profiling.compute_box_plot_stats(
        houses, [PRICE_COLUMN, *features.CLIP_BOUNDS, capped_column]
    )


def house_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the per-column constants in ``features.FILL_VALUES``."""
    return features.filled(
        _read_houses(spark, data_dir).select(KEY_COLUMN, *features.FILL_VALUES)
    )


def house_cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap prices at the 90th percentile and clip sizes and year built to fixed bounds."""
    return features.clip_outliers(
        _read_houses(spark, data_dir).select(
            KEY_COLUMN, PRICE_COLUMN, *features.CLIP_BOUNDS
        )
    )


def house_ordinal_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    grades: Mapping[str, Mapping[str, int]] = features.ORDINAL_MAPPINGS,
) -> DataFrame:
    """Encode the ordinal columns as integers using the per-column mappings in ``grades``."""
    return encode_ordinals(
        features.filled(_read_houses(spark, data_dir)).select(KEY_COLUMN, *grades),
        grades,
    )


def house_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the nominal categorical columns and write ``house_vocabulary``."""
    houses = features.filled(_read_houses(spark, data_dir))
    vocabulary = Vocabulary.learn(houses, features.CATEGORICAL_COLUMNS)
    OutputDirectory(spark, output_dir).replace("house_vocabulary", vocabulary.table)
    vector_size = F.lit(vocabulary.width).alias("width")
    return vocabulary.with_hot_slots(houses).select(
        KEY_COLUMN, vector_size, "hot_slots"
    )


def house_train_test_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Split the sales deterministically into training and test sets."""
    split = train_test_split_label([KEY_COLUMN], test_share, seed).alias("split")
    return _read_houses(spark, data_dir).select(KEY_COLUMN, PRICE_COLUMN, split)


def house_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the neighbourhood price-per-square-foot baseline."""
    predictions = features.with_baseline_price(_read_houses(spark, data_dir))
    metrics = regression_metrics(predictions, PRICE_COLUMN, ["baseline"])
    return metrics.drop("model").withColumnRenamed("row_count", "house_count")
