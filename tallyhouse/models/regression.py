"""OLS, lasso and gradient-boosted tree regression, and a linear model stored as a table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.literals import double_sql, literal_array, quoted
from tallyhouse.models.training import TrainingSet, fit_until_converged
from tallyhouse.operators.encoding import Vocabulary, look_up_levels
from tallyhouse.sources.storage import checkpoint, overwrite_table
from tallyhouse.sources.tables import create_literal_df


def _fit_linear(train: TrainingSet, **reg_params: float) -> LinearRegressionModel:
    """Fit a linear regression to floating-point precision, regardless of the feature count."""
    return fit_until_converged(LinearRegression(tol=1e-15, **reg_params), train.rows)


def fit_least_squares(train: TrainingSet) -> LinearRegressionModel:
    """Fit ordinary least squares with an intercept.

    One-hot features with no dropped level are collinear. A tiny ridge penalty selects the
    small-weight solution among equally good fits, which keeps predictions on new data stable.
    """
    (label_stddev,) = train.rows.agg(F.stddev_pop("label")).first()
    return _fit_linear(train, regParam=1e-9 * label_stddev)


def fit_lasso(train: TrainingSet, alpha: float = 1.0) -> LinearRegressionModel:
    """Fit a lasso, minimising MSE / 2 + ``alpha`` * the L1 norm of the unstandardised weights."""
    return _fit_linear(
        train, regParam=alpha, elasticNetParam=1.0, standardization=False
    )


def fit_boosted_trees(
    train: TrainingSet,
    seed: int = 0,
    trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> GBTRegressionModel:
    """Fit gradient-boosted trees, shrinking each tree after the first by ``learning_rate``."""
    # MLlib fits each tree to twice the residuals, so halve the step size to compensate.
    gbt = GBTRegressor(
        maxIter=trees, maxDepth=depth, stepSize=learning_rate / 2, seed=seed
    )
    # Checkpoint to truncate the lineage, which each of the hundreds of passes would serialise.
    return gbt.fit(checkpoint(train.rows))


@dataclass(frozen=True)
class WeightTable:
    """A linear model and its categorical encoding, stored as a portable table of weights.

    ``terms`` has one ``weight`` per ``column_name`` and ``level``. The level is null for a numeric
    column, and both are null for the intercept. Scoring uses a plain SQL expression, so it works
    on both batch and streaming DataFrames.
    """

    terms: DataFrame

    SCHEMA = "column_name string, level string, weight double"

    @classmethod
    def of(
        cls,
        model: LinearRegressionModel | None,
        vocabulary: Vocabulary,
        numeric_cols: Sequence[str],
    ) -> Self:
        """Build the table from a model trained on one-hot features followed by numeric columns.

        If ``model`` is ``None``, the table is empty and all predictions are null.
        """
        spark = vocabulary.table.sparkSession
        if model is None:
            return cls(create_literal_df(spark, [], cls.SCHEMA))
        weights = model.coefficients.toArray().tolist()
        level_weight = F.get(literal_array(weights, "double"), "slot").alias("weight")
        numeric_weights = zip(numeric_cols, weights[vocabulary.width :], strict=True)
        numeric_terms = [(name, None, weight) for name, weight in numeric_weights]
        return cls(
            vocabulary.table.select("column_name", "level", level_weight).union(
                create_literal_df(
                    spark, [*numeric_terms, (None, None, model.intercept)], cls.SCHEMA
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        return cls(spark.read.schema(cls.SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing one."""
        overwrite_table(self.terms.hint("rebalance"), path)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column.

        Null and unseen levels contribute zero. A null numeric feature gives a null prediction.
        """
        has_level = F.isnotnull("level")
        columns_df = self.terms.select(
            "column_name", F.when(~has_level, F.col("weight"))
        ).distinct()
        weights = dict(columns_df.collect())
        if None not in weights:
            return df.withColumn(output_col, F.lit(None).cast("double"))

        score_sql = double_sql(weights.pop(None))
        categorical_cols = sorted(
            column for column, weight in weights.items() if weight is None
        )
        if categorical_cols:
            df = look_up_levels(
                df, categorical_cols, self.terms.filter(has_level), "weight", output_col
            )
            score_sql = f"aggregate({quoted(output_col)}, {score_sql}, (total, weight) -> total + weight)"
        for column in sorted(weights.keys() - categorical_cols):
            score_sql += f" + {quoted(column)} * {double_sql(weights[column])}"
        return df.withColumn(output_col, F.expr(score_sql))
