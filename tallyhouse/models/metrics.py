"""Evaluation metrics, each computed in a single pass over any label and prediction columns."""

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import literal_array, quoted


def regression_metrics(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Return one row of metrics per ``model`` (prediction column name).

    Rows with a null label or prediction are ignored. ``mse`` is the mean squared error and ``rmse``
    its square root. ``r2`` is 1 minus ``mse`` divided by the label's variance. ``slope`` and
    ``intercept`` describe the least-squares regression of the prediction on the label. These last
    three are null if the label is constant.
    """

    def build_metrics_sql(prediction_col: str) -> str:
        predicted = f"double({quoted(prediction_col)})"
        actual = f"if({predicted} IS NULL, null, double({quoted(label_col)}))"
        mse = f"avg(pow({predicted} - {actual}, 2))"
        has_variance = f"min({actual}) < max({actual})"
        return f"""struct(
            count({actual}) AS row_count,
            {mse} AS mse,
            sqrt({mse}) AS rmse,
            if({has_variance}, 1 - try_divide({mse}, var_pop({actual})), null) AS r2,
            if({has_variance}, regr_slope({predicted}, {actual}), null) AS slope,
            if({has_variance}, regr_intercept({predicted}, {actual}), null) AS intercept
        )"""

    return _aggregate_per_model(
        df, prediction_cols, map(build_metrics_sql, prediction_cols)
    ).select("model", "result.*")


def confusion_matrices(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Count rows per ``model``, ``actual`` and ``predicted`` class (0 or 1), including zeros."""

    def build_matrix_sql(prediction_col: str) -> str:
        counts = (
            f"""struct({actual} AS actual, {predicted} AS predicted, count_if(
                {quoted(label_col)} = {actual} AND {quoted(prediction_col)} = {predicted}
            ) AS row_count)"""
            for actual, predicted in itertools.product((0, 1), repeat=2)
        )
        return f"array({', '.join(counts)})"

    matrices = _aggregate_per_model(
        df, prediction_cols, map(build_matrix_sql, prediction_cols)
    )
    return matrices.select("model", F.inline("result"))


def _aggregate_per_model(
    df: DataFrame, models: Sequence[str], aggregates: Iterable[str]
) -> DataFrame:
    """Compute one SQL aggregate per model in a single pass, as ``model`` and ``result`` columns."""
    aggregated = df.selectExpr(f"array({', '.join(aggregates)}) AS measured")
    by_model = F.map_from_arrays(literal_array(models, "string"), "measured")
    return aggregated.select(F.explode(by_model).alias("model", "result"))
