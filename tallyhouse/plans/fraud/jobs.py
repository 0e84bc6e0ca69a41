"""Card transaction job entry points. Source table: card_transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.metrics import confusion_matrices
from tallyhouse.operators import profiling
from tallyhouse.operators.sampling import TEST, balance_classes, sample_exact_size
from tallyhouse.plans.fraud import classifiers
from tallyhouse.plans.fraud.classifiers import FEATURE_COLUMNS, KEY_COLUMN, LABEL_COLUMN
from tallyhouse.sources.storage import OutputDirectory
from tallyhouse.sources.tables import read_table

PROFILED_COLUMNS = (*FEATURE_COLUMNS, LABEL_COLUMN)

# Row counts for the preview and the default random sample.
PREVIEW_ROWS = 5
DEFAULT_SAMPLE_SIZE = 492


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def fraud_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    max_train_rows: int = classifiers.MAX_TRAIN_ROWS,
) -> DataFrame:
    """Compare logistic regression, a decision tree and a kernel SVM on balanced classes.

    Writes ``fraud_predictions``, ``fraud_missing_cells``, ``fraud_class_counts`` and
    ``fraud_confusion_matrices``. The test set is also balanced, as noted in the ``test_rows``
    column of the matrices, so error rates do not generalise to real traffic, where fraud is rare.

    Training uses at most ``max_train_rows`` transactions, which bounds the size of the tree.
    Excess training rows are assigned to the 'unused' split and still receive predictions.
    """
    transactions = _read_transactions(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    predictions = output.replace(
        "fraud_predictions",
        classifiers.compare_models_on_balanced_classes(
            transactions, seed, max_train_rows
        ),
    )
    test_predictions = predictions.filter(predictions["split"] == TEST)
    matrices = confusion_matrices(test_predictions, LABEL_COLUMN, classifiers.MODELS)
    output.replace_all(
        {
            "fraud_missing_cells": profiling.summarize_missing_cells(
                {"card_transactions": transactions}
            ),
            "fraud_class_counts": predictions.groupBy(LABEL_COLUMN).count(),
            "fraud_confusion_matrices": matrices.withColumn(
                "test_rows", F.lit("balanced")
            ),
        }
    )
    return predictions


def fraud_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's fraud probability by logistic regression, without rebalancing."""
    return classifiers.predict_fraud_probabilities(_read_transactions(spark, data_dir))


def fraud_confusion_matrix(
    spark: SparkSession, data_dir: str, *, score: str = "v14", threshold: float = -2.0
) -> DataFrame:
    """Compute the confusion matrix for a rule that predicts fraud when ``score < threshold``."""
    predicted_class = F.when(F.col(score) < threshold, 1).otherwise(0)
    predictions = _read_transactions(spark, data_dir).withColumn(
        "flagged", predicted_class
    )
    matrix = confusion_matrices(predictions, LABEL_COLUMN, ["flagged"])
    return matrix.drop("model").withColumnRenamed("row_count", "transactions")


def card_describe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each column.

    Also writes the first few transactions to ``card_preview``.
    """
    transactions = _read_transactions(spark, data_dir)
    preview = transactions.orderBy(KEY_COLUMN).limit(PREVIEW_ROWS)
    OutputDirectory(spark, output_dir).replace("card_preview", preview)
    return profiling.describe(transactions, PROFILED_COLUMNS)


def card_quartiles_approx(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Approximate each column's percentiles in a single pass, when exact ones are too expensive."""
    return profiling.approximate_percentiles(
        _read_transactions(spark, data_dir), PROFILED_COLUMNS, percents
    )


def card_histograms(spark: SparkSession, data_dir: str, *, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram for each column."""
    return profiling.compute_histograms(
        _read_transactions(spark, data_dir), PROFILED_COLUMNS, bins
    )


def card_random_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of an exact size, without replacement."""
    transactions = _read_transactions(spark, data_dir).select(
        KEY_COLUMN, "amount", LABEL_COLUMN
    )
    return sample_exact_size(transactions, [KEY_COLUMN], size, seed)


def card_balance_classes(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Balance fraudulent and legitimate transactions by undersampling the majority class."""
    return balance_classes(
        _read_transactions(spark, data_dir).select(KEY_COLUMN, LABEL_COLUMN),
        [KEY_COLUMN],
        LABEL_COLUMN,
        seed,
    )
