"""Fraud classifiers. ``is_fraud`` is 1 (fraud), 0 (legitimate) or null (unlabelled)."""

from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.classification import fit_kernel_svm, fit_logistic, fit_tree
from tallyhouse.models.comparison import fit_models, with_predictions
from tallyhouse.operators.cleaning import all_finite
from tallyhouse.operators.sampling import (
    TRAIN,
    balance_classes,
    sample_exact_size,
    train_test_split_label,
)
from tallyhouse.operators.scaling import Scaler
from tallyhouse.sources.schemas import CARD_SCORE_COLUMNS
from tallyhouse.sources.storage import materialize

KEY_COLUMN = "transaction_id"
LABEL_COLUMN = "is_fraud"
FEATURE_COLUMNS = ("elapsed_s", *CARD_SCORE_COLUMNS, "amount")
MODELS = LOGISTIC, TREE, SVM = ("logistic_class", "tree_class", "svm_class")

# An unpruned tree has up to two nodes per training row, and every task needs the whole tree.
MAX_TRAIN_ROWS = 500_000
UNUSED_SPLIT = "unused"


def _build_model_input(transactions: DataFrame, scaler: Scaler) -> DataFrame:
    return transactions.withColumns(
        {
            "features": array_to_vector(scaler.z_scores()),
            "label": F.col(LABEL_COLUMN).cast("double"),
        }
    ).drop(*FEATURE_COLUMNS)


def compare_models_on_balanced_classes(
    transactions: DataFrame, seed: int = 0, max_train_rows: int = MAX_TRAIN_ROWS
) -> DataFrame:
    """Train each model on a class-balanced train/test split and return its predicted classes.

    Transactions with null or non-finite features are dropped. The scaler and models are fitted on
    the training set only, which is randomly downsampled to at most ``max_train_rows``. Training
    rows that are not sampled are assigned to the 'unused' split.
    """
    balanced = balance_classes(
        transactions.filter(all_finite(FEATURE_COLUMNS)),
        [KEY_COLUMN],
        LABEL_COLUMN,
        seed,
    )
    dataset = materialize(
        balanced.withColumn("split", train_test_split_label([KEY_COLUMN], seed=seed))
    )
    is_training = F.col("split") == TRAIN
    if dataset.filter(is_training).count() > max_train_rows:
        train_keys = dataset.filter(is_training).select(
            KEY_COLUMN, F.lit(True).alias("drawn")
        )
        with_sample_flag = dataset.join(
            sample_exact_size(train_keys, [KEY_COLUMN], max_train_rows, f"fit {seed}"),
            KEY_COLUMN,
            "left",
        )
        split = F.when(is_training & F.isnull("drawn"), UNUSED_SPLIT).otherwise(
            F.col("split")
        )
        dataset = materialize(with_sample_flag.withColumn("split", split).drop("drawn"))
    dataset = _build_model_input(
        dataset, Scaler.learn(dataset.filter(is_training), FEATURE_COLUMNS)
    )
    fit_functions = {
        LOGISTIC: fit_logistic,
        TREE: partial(fit_tree, seed=seed),
        SVM: partial(fit_kernel_svm, gamma=1 / len(FEATURE_COLUMNS), seed=seed),
    }
    models = fit_models(dataset.filter(is_training), [KEY_COLUMN], fit_functions)
    return with_predictions(dataset, models, "int").select(
        KEY_COLUMN, "split", LABEL_COLUMN, *MODELS
    )


def predict_fraud_probabilities(transactions: DataFrame) -> DataFrame:
    """Predict fraud probabilities with a logistic regression fitted on labelled transactions.

    The probability is null for transactions with null or non-finite features, and for every
    transaction if either class is absent from the training data.
    """
    is_complete = all_finite(FEATURE_COLUMNS)
    is_labelled = F.col(LABEL_COLUMN).isin(0, 1)
    unscored_columns = [
        KEY_COLUMN,
        LABEL_COLUMN,
        F.lit(None).cast("double").alias("fraud_probability"),
    ]
    complete_rows = transactions.filter(is_complete)
    if complete_rows.filter(is_labelled).select(LABEL_COLUMN).distinct().count() < 2:
        return transactions.select(*unscored_columns)

    dataset = _build_model_input(
        complete_rows, Scaler.learn(complete_rows.filter(is_labelled), FEATURE_COLUMNS)
    )
    model = fit_models(
        dataset.filter(is_labelled), [KEY_COLUMN], {LOGISTIC: fit_logistic}
    )[LOGISTIC]
    scored = model.transform(dataset).select(
        KEY_COLUMN, LABEL_COLUMN, vector_to_array("probability")[1]
    )
    return transactions.filter(~is_complete).select(*unscored_columns).union(scored)
