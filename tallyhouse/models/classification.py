"""Binary classifiers (labels 0 and 1): logistic regression, a decision tree and a kernel SVM."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import TrainingSet, fit_until_converged
from tallyhouse.operators.sampling import sample_exact_size
from tallyhouse.sources.storage import checkpoint

# Maximum tree depth supported by MLlib.
_MAX_TREE_DEPTH = 30

# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit_logistic(train: TrainingSet, c: float = 1.0) -> LogisticRegressionModel:
    """Fit logistic regression, minimising ``c`` * total log loss + half the squared L2 norm."""
    estimator = LogisticRegression(
        family="binomial",
        regParam=1 / (c * train.size),
        standardization=False,
        tol=1e-8,
    )
    return fit_until_converged(estimator, train.rows)


def _in_pure_leaf() -> Column:
    return F.array_max(vector_to_array("probability")) == 1


@dataclass(frozen=True)
class TieredDecisionTree:
    """A cascade of decision trees: rows that reach an impure leaf pass to the next tier."""

    tiers: Sequence[DecisionTreeClassificationModel]

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add the predicted class as ``prediction``."""
        df = dataset.withColumn("_class", F.lit(None))
        for tier in self.tiers:
            is_final = F.lit(True) if tier is self.tiers[-1] else _in_pure_leaf()
            prediction = F.coalesce("_class", F.when(is_final, F.col("prediction")))
            df = tier.transform(df).select(*dataset.columns, prediction.alias("_class"))
        return df.withColumnRenamed("_class", "prediction")


def fit_tree(
    train: TrainingSet, seed: int = 0, tier_depth: int = _MAX_TREE_DEPTH
) -> TieredDecisionTree:
    """Fit an unpruned decision tree of unlimited depth using Gini impurity.

    MLlib caps depth at 30, which leaves impure leaves on large or noisy data. Another tier is
    fitted to the rows in those leaves, until none remain or they cannot be separated further.
    The tree is held in one process and grows with the training set, so callers must limit its size.
    """
    estimator = DecisionTreeClassifier(maxDepth=tier_depth, seed=seed)
    df, row_count, tiers = train.rows, train.size, []
    while True:
        tiers.append(estimator.fit(df))
        impure_df = tiers[-1].transform(df).filter(~_in_pure_leaf()).select(*df.columns)
        df = checkpoint(impure_df)
        previous_count = row_count
        row_count = df.count()
        if row_count in (0, previous_count):
            return TieredDecisionTree(tiers)


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1, keepdims=True) + (landmarks**2).sum(axis=1)
    return np.exp(-gamma * np.maximum(squared_norms - 2 * points @ landmarks.T, 0))


def _kernel_matmul(landmarks: np.ndarray, gamma: float, matrix: np.ndarray) -> Column:
    """Multiply each row's RBF similarities to the landmarks by ``matrix``, per Arrow batch."""

    @F.arrow_udf("array<double>")
    def project(features: pa.Array) -> pa.Array:
        points = features.flatten().to_numpy().reshape(-1, landmarks.shape[1])
        projected = _rbf_kernel(points, landmarks, gamma) @ matrix
        offsets = np.arange(len(points) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, projected.ravel())

    return project(vector_to_array("features"))


@dataclass(frozen=True)
class KernelClassifier:
    """Predicts 1 when the weighted sum of landmark similarities plus the intercept is positive."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add the predicted class as ``prediction``."""
        score = _kernel_matmul(self.landmarks, self.gamma, self.weights[:, np.newaxis])[
            0
        ]
        return dataset.withColumn(
            "prediction", (score + self.intercept > 0).cast("double")
        )


def fit_kernel_svm(
    train: TrainingSet,
    gamma: float,
    c: float = 1.0,
    seed: int = 0,
    landmark_count: int = 256,
) -> KernelClassifier:
    """Fit a support vector classifier with an approximate RBF kernel.

    The exact kernel compares all pairs of rows. The Nystroem method (Williams and Seeger, 2001)
    instead compares each row with a fixed number of randomly sampled landmarks, which reduces the
    problem to a linear SVM that MLlib fits on the full training set.
    """
    sample_df = sample_exact_size(
        train.rows, train.keys, landmark_count, f"landmarks {seed}"
    )
    landmarks = np.array(
        sorted(row.features.toArray().tolist() for row in sample_df.collect())
    )
    eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks, gamma))
    is_significant = eigenvalues > 1e-10 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])

    kernel_features = array_to_vector(_kernel_matmul(landmarks, gamma, whitening))
    estimator = LinearSVC(regParam=1 / (c * train.size), standardization=False)
    label = train.rows["label"].alias("label", metadata=_BINARY_LABEL_METADATA)
    # Checkpoint to truncate the lineage, or hundreds of iterations would each ship the kernel map.
    linear_model = fit_until_converged(
        estimator,
        checkpoint(train.rows.select(label, kernel_features.alias("features"))),
    )
    weights = whitening @ linear_model.coefficients.toArray()
    return KernelClassifier(landmarks, gamma, weights, linear_model.intercept)
