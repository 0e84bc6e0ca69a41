"""Validate the rent and house price models against exact solvers and held-out data."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallyhouse.models.comparison import fit_models, with_predictions
from tallyhouse.models.metrics import regression_metrics
from tallyhouse.models.regression import (
    WeightTable,
    fit_boosted_trees,
    fit_lasso,
    fit_least_squares,
)
from tallyhouse.plans.houses.jobs import house_price_model
from tallyhouse.plans.rentals import jobs as rentals
from tallyhouse.plans.rentals import rents
from tallyhouse.sources.tables import read_table, create_literal_df
from tests import exact_solvers
from tests.exact_solvers import r_squared
from tests.support import assert_same_rows, run_reference_query, collect_rows


def fitted(spark, points, fit):
    data = [(row_id, *point) for row_id, point in enumerate(points)]
    df = create_literal_df(spark, data, "id int, x double, label double")
    df = df.withColumn("features", array_to_vector(F.array("x")))
    scored_df = with_predictions(df, fit_models(df, ["id"], {"fitted": fit}))
    return [value for (value,) in collect_rows(scored_df.select("fitted"))]


def join_rent_features(predictions_df, data_dir):
    features_pdf = run_reference_query(data_dir, "rent_feature_table").to_pandas()
    joined_pdf = predictions_df.toArrow().to_pandas().merge(features_pdf, how="outer")
    assert len(joined_pdf) == len(features_pdf)
    return (
        joined_pdf,
        np.stack(joined_pdf.features).astype(float),
        joined_pdf.monthly_price_euro.to_numpy(float),
    )


def assert_linear_and_boosted_fit(scored_pdf, features, labels):
    is_train = (scored_pdf.split == "train").to_numpy()
    is_test = (scored_pdf.split == "test").to_numpy()
    labelled_count = is_train.sum() + is_test.sum()
    assert abs(is_test.sum() / labelled_count - 0.2) <= 4 * math.sqrt(
        0.16 / labelled_count
    )
    linear_preds = scored_pdf.linear_prediction.to_numpy()
    boosted_preds = scored_pdf.boosted_prediction.to_numpy()
    assert np.isfinite([linear_preds, boosted_preds]).all()
    min_sse = exact_solvers.min_squared_error(features[is_train], labels[is_train])
    assert np.sum((linear_preds - labels)[is_train] ** 2) == pytest.approx(
        min_sse, rel=1e-6
    )
    for mask, tolerance in ((is_train, 0.05), (is_test, 0.2)):
        r2_gap = r_squared(labels[mask], linear_preds[mask]) - r_squared(
            labels[mask], boosted_preds[mask]
        )
        assert r2_gap <= tolerance


@pytest.mark.parametrize("fit", [fit_least_squares, fit_lasso])
@pytest.mark.parametrize(
    "points", [[(1, 7)], [(1, 7), (2, 7)], [(1, 0), (2, 0)], [(3, 6), (3, 8)]]
)
def test_predicts_mean_for_constant_label_or_feature(spark, fit, points):
    mean = np.mean([label for _, label in points])
    assert fitted(spark, points, fit) == pytest.approx([mean] * len(points))


def test_boosting_scales_subsequent_trees_by_learning_rate(spark):
    # The first stump isolates the outlier and leaves a residual of -5 on the first point.
    points = [(0, 0), (1, 10), (2, 1000)]
    predictions = fitted(
        spark, points, lambda train_df: fit_boosted_trees(train_df, trees=2, depth=1)
    )
    assert predictions[0] == pytest.approx(5 - 0.3 * 5)


def test_regression_metrics(spark):
    data = [(1, 2, 1), (3, 4, None), (5, 12, None), (None, 1, 1)]
    df = create_literal_df(spark, data, "actual int, bad int, sparse int")
    assert_same_rows(
        regression_metrics(df, "actual", ["bad", "sparse"]),
        [
            ("bad", 3, 17.0, math.sqrt(17), 1 - 17 / (8 / 3), 2.5, -1.5),
            ("sparse", 1, 0.0, 0.0, None, None, None),
        ],
    )


def test_requests_are_scored_with_saved_weights(spark, tmp_path):
    terms = [(None, None, 100.5), ("room", None, 1.0), ("interior", "Bare", -50.0)]
    WeightTable(create_literal_df(spark, terms, WeightTable.SCHEMA)).save(
        str(tmp_path / "model")
    )
    requests = [
        (1, "Bare", 2),
        (1, "Bare", 2),
        (2, "bare", 3),
        (3, None, 900),
        (4, "Bare", None),
    ]
    scored_df = rents.answers(
        create_literal_df(spark, requests, "request_id int, interior string, room int"),
        WeightTable.load(spark, str(tmp_path / "model")),
    )
    expected = [
        (request_id, rent, f"{rent} Euro per month")
        for request_id, rent in enumerate([52, 104, 1000], 1)
    ]
    assert_same_rows(scored_df, [*expected, (4, None, None)])


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_served_lasso_matches_exact_solver(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_pdf, features, labels = join_rent_features(
        rentals.rent_lasso_fit(spark, data_dir), data_dir
    )
    weights, intercept = exact_solvers.lasso(features, labels)
    assert scored_pdf.fitted_rent.to_numpy() == pytest.approx(
        features @ weights + intercept, rel=1e-6
    )


@pytest.mark.parametrize("level_count", [1_100, 4_200])
def test_lasso_handles_high_cardinality_features(spark, tmp_path, level_count):
    property_types = [f"rare {i}" for i in range(level_count)] + ["Palace"] * 500
    data = [
        (
            i,
            1,
            property_type,
            "Bare",
            None,
            i % 5,
            50,
            900 + 1000 * (property_type == "Palace"),
        )
        for i, property_type in enumerate(property_types)
    ]
    schema = """page_id long, card_no int, property_type string, interior string,
        neighborhood string, room long, area_square_meter long, monthly_price_euro long"""
    feature_table = rents.feature_table(create_literal_df(spark, data, schema))
    rents.train(feature_table, test_share=0).lasso.save(str(tmp_path / "model"))
    scored_df = WeightTable.load(spark, str(tmp_path / "model")).predict(
        feature_table.rows
    )
    assert scored_df.where("abs(prediction - monthly_price_euro) < 15").count() == len(
        data
    )

    # KKT conditions: |gradient| <= L1 penalty for every weight, with equality for nonzero weights.
    neg_gradient = F.sum(F.expr(f"(monthly_price_euro - prediction) / {len(data)}"))
    neg_gradients = dict(
        collect_rows(scored_df.groupBy("property_type").agg(neg_gradient))
    )
    assert sum(neg_gradients.values()) == pytest.approx(0, abs=1e-4)
    assert neg_gradients.pop("Palace") == pytest.approx(1, abs=1e-4)
    assert max(map(abs, neg_gradients.values())) < 1
    nonzero_terms_df = WeightTable.load(spark, str(tmp_path / "model")).terms.where(
        "abs(weight) > 1e-6"
    )
    assert {level for _, level, _ in collect_rows(nonzero_terms_df)} == {None, "Palace"}


def test_request_prediction_matches_listing_with_same_features(spark, small_dir):
    listings_pdf, _, _ = join_rent_features(
        rentals.rent_lasso_fit(spark, small_dir), small_dir
    )
    requests_df = read_table(spark, small_dir, "rent_requests").distinct()
    scored_df = rentals.rent_request_scoring(spark, small_dir)
    assert scored_df.count() == requests_df.count()
    matched_pdf = (
        scored_df.join(requests_df, "request_id")
        .dropna()
        .toArrow()
        .to_pandas()
        .merge(listings_pdf)
    )
    assert len(matched_pdf) > 100
    assert (matched_pdf.predicted_rent == matched_pdf.fitted_rent.round()).all()


@pytest.mark.slow
def test_rent_models(spark, small_dir, tmp_path):
    predictions_df = rentals.rent_model_training(spark, small_dir, str(tmp_path))
    scored_pdf, features, labels = join_rent_features(predictions_df, small_dir)
    assert_linear_and_boosted_fit(scored_pdf, features, labels)
    is_train = (scored_pdf.split == "train").to_numpy()
    lasso_preds = scored_pdf.lasso_prediction.to_numpy()
    weights, intercept = exact_solvers.lasso(features[is_train], labels[is_train])
    assert lasso_preds[is_train] == pytest.approx(
        features[is_train] @ weights + intercept, rel=1e-6
    )

    saved_model = WeightTable.load(spark, str(tmp_path / "rent_model"))
    rescored_df = saved_model.predict(
        rentals.rent_feature_table(spark, small_dir), rents.LASSO
    )
    columns = ["page_id", "card_no", rents.LASSO]
    assert_same_rows(rescored_df.select(columns), predictions_df.select(columns))

    metrics_df = spark.read.parquet(str(tmp_path / "rent_model_scores"))
    lasso_metrics = metrics_df.where(metrics_df["model"] == rents.LASSO).first()
    assert metrics_df.count() == 3
    assert lasso_metrics.r2 == pytest.approx(
        r_squared(labels[~is_train], lasso_preds[~is_train])
    )
    line_coefficients = np.polyfit(labels[~is_train], lasso_preds[~is_train], 1)
    assert [lasso_metrics.slope, lasso_metrics.intercept] == pytest.approx(
        line_coefficients
    )


@pytest.mark.slow
def test_house_price_models(spark, small_dir, tmp_path):
    scored_pdf = (
        house_price_model(spark, small_dir, str(tmp_path)).toArrow().to_pandas()
    )
    houses_pdf = (
        read_table(spark, small_dir, "houses")
        .toArrow()
        .to_pandas()
        .set_index("house_id")
    )
    for step in ("house_cap_outliers", "house_fill_missing", "house_ordinal_encode"):
        houses_pdf = houses_pdf.assign(
            **run_reference_query(small_dir, step).to_pandas().set_index("house_id")
        )
    houses_pdf["lot_frontage"] = houses_pdf.lot_frontage.clip(upper=125)
    numeric_pdf = houses_pdf.select_dtypes("number").drop(columns="sale_price").dropna()
    assert sorted(scored_pdf.house_id) == sorted(numeric_pdf.index)

    one_hot_pdf = (
        run_reference_query(small_dir, "house_one_hot")
        .to_pandas()
        .set_index("house_id")
    )
    vector_size = one_hot_pdf.width.max()
    one_hot_vectors = [
        np.bincount(indices, minlength=vector_size)
        for indices in one_hot_pdf.hot_slots[scored_pdf.house_id]
    ]
    features = np.hstack([one_hot_vectors, numeric_pdf.loc[scored_pdf.house_id]])
    labels = houses_pdf.sale_price[scored_pdf.house_id].to_numpy()
    assert scored_pdf.sale_price.to_numpy() == pytest.approx(labels, nan_ok=True)
    assert ((scored_pdf.split == "unlabelled") == np.isnan(labels)).all()
    assert_linear_and_boosted_fit(scored_pdf, features, labels)

    metrics_df = spark.read.parquet(str(tmp_path / "house_model_scores"))
    assert [row.row_count for row in metrics_df.collect()] == [
        (scored_pdf.split == "test").sum()
    ] * 2
    missing_values_df = spark.read.parquet(str(tmp_path / "house_missing_values"))
    assert_same_rows(
        missing_values_df, run_reference_query(small_dir, "house_column_overview")
    )
