"""Tests for the fraud classifiers against exact reference solvers and held-out data."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tallyhouse.models import training
from tallyhouse.models.classification import fit_kernel_svm, fit_logistic, fit_tree
from tallyhouse.models.comparison import fit_models, with_predictions
from tallyhouse.plans.fraud import jobs
from tallyhouse.plans.fraud.classifiers import FEATURE_COLUMNS, MODELS
from tallyhouse.sources.tables import create_literal_df
from tests import exact_solvers
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables

FITTERS = {
    "logistic": fit_logistic,
    "tree": fit_tree,
    "svm": partial(fit_kernel_svm, gamma=0.5),
}


def create_labelled_points_df(spark, points, labels):
    rows = zip(range(len(points)), points.tolist(), labels.astype(float))
    df = create_literal_df(spark, rows, "id int, point array<double>, label double")
    return df.withColumn("features", array_to_vector("point"))


def join_features(result_df, data_dir):
    transactions_pdf = run_sql(
        data_dir, "SELECT * EXCLUDE (is_fraud) FROM card_transactions"
    ).to_pandas()
    joined_pdf = result_df.toArrow().to_pandas().merge(transactions_pdf)
    return joined_pdf, joined_pdf[list(FEATURE_COLUMNS)].to_numpy()


def test_tree_and_svm_learn_nonlinear_boundary_but_logistic_does_not(spark):
    points = np.random.default_rng(0).normal(size=(1500, 2))
    df = create_labelled_points_df(spark, points, np.hypot(*points.T) < 1.18)
    models = fit_models(df.where("id < 1000"), ["id"], FITTERS)
    holdout_df = with_predictions(df.where("id >= 1000"), models)
    accuracy = holdout_df.selectExpr(
        *(f"avg(int({name} = label)) {name}" for name in models)
    ).first()
    assert accuracy.svm > 0.97
    assert accuracy.tree > 0.93
    assert accuracy.logistic < 0.7


def test_tree_grows_past_tier_depth_until_leaves_are_pure(spark):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(400, 3)), np.zeros((2, 3))])
    df = create_labelled_points_df(
        spark, points, np.append(rng.random(400) < 0.3, [0, 1])
    )
    models = fit_models(df, ["id"], {"tree": partial(fit_tree, tier_depth=8)})
    assert len(models["tree"].tiers) > 1
    # Two rows have identical features but opposite labels, so exactly one is misclassified.
    assert with_predictions(df, models).where("NOT tree <=> label").count() == 1


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(spark, label):
    df = create_labelled_points_df(spark, np.zeros((1, 2)), np.array([label]))
    scored_df = with_predictions(df, fit_models(df, ["id"], FITTERS))
    assert collect_rows(scored_df.select(*FITTERS)) == [(label,) * 3]


def test_fraud_probabilities_match_exact_solver(spark, small_dir):
    pdf, features = join_features(
        jobs.fraud_logistic_scores(spark, small_dir), small_dir
    )
    assert len(pdf) == run_sql(small_dir, "FROM card_transactions").num_rows
    finite_mask = np.isfinite(features).all(axis=1)
    assert (pdf.fraud_probability.notna() == finite_mask).all()
    train_mask = finite_mask & pdf.is_fraud.isin([0, 1]).to_numpy()
    scaled = exact_solvers.z_scores(features, features[train_mask])
    expected = exact_solvers.logistic_probabilities(
        scaled[train_mask], pdf.is_fraud[train_mask].to_numpy(), scaled[finite_mask]
    )
    assert pdf.fraud_probability[finite_mask].to_numpy() == pytest.approx(
        expected, abs=1e-3
    )


def test_probability_is_null_without_both_training_classes(spark, tmp_path):
    transactions = [(i, *[float(i)] * 30, 0) for i in range(5)]
    transactions.append({"transaction_id": 5, "is_fraud": 1})
    scores_df = jobs.fraud_logistic_scores(
        spark, write_tables(tmp_path, card_transactions=transactions)
    )
    assert_same_rows(scores_df, [(i, int(i == 5), None) for i in range(6)])


def test_fraud_model_comparison(spark, small_dir, tmp_path):
    predictions_df = jobs.fraud_model_comparison(spark, small_dir, str(tmp_path))
    pdf, features = join_features(predictions_df, small_dir)
    train_mask = (pdf.split == "train").to_numpy()
    assert pdf.is_fraud.mean() == 0.5
    assert abs(train_mask.mean() - 0.8) <= 4 * math.sqrt(0.16 / len(pdf))

    scaled = exact_solvers.z_scores(features, features[train_mask])
    labels = pdf.is_fraud.to_numpy()
    probabilities = exact_solvers.logistic_probabilities(
        scaled[train_mask], labels[train_mask], scaled
    )
    assert (pdf.logistic_class == (probabilities > 0.5))[
        abs(probabilities - 0.5) > 0.01
    ].all()
    expected_svm = exact_solvers.predict_kernel_svm(
        scaled[train_mask], labels[train_mask], scaled, 1 / 30
    )
    assert (pdf.svm_class == expected_svm).mean() >= 0.98
    is_correct = pdf[list(MODELS)].eq(pdf.is_fraud, axis=0)
    assert is_correct.tree_class[train_mask].mean() >= 0.98
    holdout_accuracy = is_correct[~train_mask].mean()
    assert (
        holdout_accuracy.min()
        >= holdout_accuracy.logistic_class - 0.1 - 1.5 / math.sqrt((~train_mask).sum())
    )

    class_counts_df = spark.read.parquet(str(tmp_path / "fraud_class_counts"))
    assert_same_rows(class_counts_df, [(0, len(pdf) // 2), (1, len(pdf) // 2)])
    confusion_cells = spark.read.parquet(
        str(tmp_path / "fraud_confusion_matrices")
    ).collect()
    assert len(confusion_cells) == 12
    for cell in confusion_cells:
        cell_mask = (
            ~train_mask
            & (pdf.is_fraud == cell.actual)
            & (pdf[cell.model] == cell.predicted)
        )
        assert (cell.row_count, cell.test_rows) == (cell_mask.sum(), "balanced")
    assert_same_rows(jobs.fraud_model_comparison(spark, small_dir), predictions_df)


def test_max_train_rows_caps_training_set_and_is_reflected_in_split(spark, small_dir):
    predictions_df = jobs.fraud_model_comparison(spark, small_dir, max_train_rows=100)
    pdf, features = join_features(predictions_df, small_dir)
    train_mask = (pdf.split == "train").to_numpy()
    labels = pdf.is_fraud.to_numpy()
    assert (train_mask.sum(), set(pdf.split), labels.mean()) == (
        100,
        {"train", "test", "unused"},
        0.5,
    )
    assert (pdf.tree_class == labels)[train_mask].all()
    scaled = exact_solvers.z_scores(features, features[train_mask])
    probabilities = exact_solvers.logistic_probabilities(
        scaled[train_mask], labels[train_mask], scaled
    )
    assert (pdf.logistic_class == (probabilities > 0.5))[
        abs(probabilities - 0.5) > 0.01
    ].all()


@pytest.mark.parametrize("name", ["logistic", "svm"])
def test_fit_raises_convergence_error_at_max_iterations(spark, monkeypatch, name):
    monkeypatch.setattr(training, "MAX_ITERATIONS", 2)
    points = np.random.default_rng(0).normal(size=(200, 2))
    with pytest.raises(training.ConvergenceError):
        fit_models(
            create_labelled_points_df(spark, points, points[:, 0] > 0),
            ["id"],
            {name: FITTERS[name]},
        )
