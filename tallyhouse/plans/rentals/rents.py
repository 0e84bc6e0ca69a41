"""Rent model: feature engineering, training, request validation and scoring."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.comparison import fit_models, with_predictions
from tallyhouse.models.regression import (
    WeightTable,
    fit_boosted_trees,
    fit_lasso,
    fit_least_squares,
)
from tallyhouse.operators.encoding import Vocabulary
from tallyhouse.operators.sampling import TRAIN, train_test_split_label
from tallyhouse.plans.rentals.listings import CARD_KEY
from tallyhouse.sources.storage import materialize

RENT_COLUMN = "monthly_price_euro"
CATEGORICAL_COLUMNS = ("property_type", "interior", "neighborhood")
NUMERIC_COLUMNS = ("room", "area_square_meter")
POSTCODE_PREFIX_LENGTH = 4

# Interior values normalized to the unfurnished label, whose spelling matches the request form.
UNFURNISHED_INTERIORS = ["Not Mentioned", "Shell"]
UNFURNISHED = "Unfernished"

# Listings at or above either threshold are outliers and are excluded from the model.
OUTLIER_AREA_THRESHOLD = 200
OUTLIER_RENT_THRESHOLD = 4500

# Allowed values and ranges for the request form.
VALID_PROPERTY_TYPES = ("House", "Apartment", "Studio")
VALID_INTERIORS = ("Upholstered or furnished", "Furnished", "Upholstered", UNFURNISHED)
VALID_ROOM_RANGE = (1, 5)
VALID_AREA_RANGE = (20, 200)

LINEAR = "linear_prediction"
LASSO = "lasso_prediction"
BOOSTED = "boosted_prediction"


class FeatureTable(NamedTuple):
    """Listings with a ``features`` column, and the vocabulary used for one-hot encoding."""

    rows: DataFrame
    vocabulary: Vocabulary


class TrainingResult(NamedTuple):
    """Per-listing ``split`` labels and model predictions, and the lasso weights for serving."""

    predictions: DataFrame
    lasso: WeightTable


def with_neighborhood(listings: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Add the postcode prefix as ``zipcode_num`` and left join its ``neighborhood``."""
    prefixed_df = listings.withColumn(
        "zipcode_num", F.substring("zipcode", 1, POSTCODE_PREFIX_LENGTH)
    )
    return prefixed_df.join(neighborhoods, "zipcode_num", "left")


def prepare_priced_listings(listings: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Filter to listings with a rent, add the neighbourhood and normalize interior labels."""
    priced_df = with_neighborhood(
        listings.filter(f"{RENT_COLUMN} IS NOT NULL"), neighborhoods
    )
    return priced_df.replace(UNFURNISHED_INTERIORS, UNFURNISHED, subset="interior")


def remove_outliers(priced_df: DataFrame) -> DataFrame:
    """Keep listings that are below the area and rent thresholds and have a room count."""
    return priced_df.filter(
        f"area_square_meter < {OUTLIER_AREA_THRESHOLD} AND {RENT_COLUMN} < {OUTLIER_RENT_THRESHOLD} AND room IS NOT NULL"
    )


def feature_table(priced_df: DataFrame) -> FeatureTable:
    """Drop outliers and build features: one-hot encoded categories, then room count and area.

    The vocabulary is fitted before outliers are removed, so a category that occurs only in
    outliers still gets an indicator.
    """
    listings = materialize(
        priced_df.select(*CARD_KEY, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, RENT_COLUMN)
    )
    vocabulary = Vocabulary.learn(listings, CATEGORICAL_COLUMNS)
    features = F.concat("flags", F.array(*NUMERIC_COLUMNS)).alias("features")
    encoded_df = vocabulary.with_flags(remove_outliers(listings))
    return FeatureTable(encoded_df.select(*listings.columns, features), vocabulary)


def summarize_rent_by_feature_level(
    priced_df: DataFrame, area_step: int = 10
) -> DataFrame:
    """Compute the listing count and the mean, min and max rent for each feature level.

    Area is binned by ``area_step`` and also grouped by property type, returned as ``hue``.
    """
    discrete_columns = (
        "property_type",
        "interior",
        "room",
        "zipcode_num",
        "neighborhood",
    )
    level_exprs = [f"'{name}', string({name}), null" for name in discrete_columns]
    level_exprs.append(
        f"'area', string(area_square_meter div {area_step} * {area_step}), property_type"
    )
    stack_expr = (
        f"stack({len(level_exprs)}, {', '.join(level_exprs)}) AS (feature, level, hue)"
    )
    return (
        priced_df.selectExpr(RENT_COLUMN, stack_expr)
        .filter("level IS NOT NULL")
        .groupBy("feature", "level", "hue")
        .agg(
            F.count("*").alias("listings"),
            F.avg(RENT_COLUMN).alias("mean_rent"),
            F.min(RENT_COLUMN).alias("min_rent"),
            F.max(RENT_COLUMN).alias("max_rent"),
        )
    )


def train(
    table: FeatureTable,
    rivals: Sequence[str] = (),
    test_share: float = 0.2,
    seed: int = 0,
) -> TrainingResult:
    """Fit the lasso and any ``rivals`` (``LINEAR``, ``BOOSTED``) on the training split."""
    labeled_df = table.vocabulary.with_vector(
        table.rows.drop("features"), NUMERIC_COLUMNS
    ).withColumns(
        {
            "split": train_test_split_label(CARD_KEY, test_share, seed),
            "label": F.col(RENT_COLUMN).cast("double"),
        }
    )
    fitters = {
        LINEAR: fit_least_squares,
        LASSO: fit_lasso,
        BOOSTED: lambda train_df: fit_boosted_trees(train_df, seed),
    }
    selected_fitters = {
        name: fit for name, fit in fitters.items() if name in (LASSO, *rivals)
    }
    models = fit_models(
        labeled_df.filter(labeled_df["split"] == TRAIN), CARD_KEY, selected_fitters
    )
    predictions = with_predictions(labeled_df, models).select(
        *CARD_KEY, "split", RENT_COLUMN, *models
    )
    return TrainingResult(
        predictions, WeightTable.of(models[LASSO], table.vocabulary, NUMERIC_COLUMNS)
    )


def with_violations(requests: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Add ``violations``, the names of the fields that fail validation, and ``is_valid``."""
    known_neighborhoods = neighborhoods.selectExpr(
        "neighborhood", "true AS is_known"
    ).distinct()
    rules = {
        "property_type": F.col("property_type").isin(*VALID_PROPERTY_TYPES),
        "interior": F.col("interior").isin(*VALID_INTERIORS),
        "neighborhood": F.col("is_known"),
        "room": F.col("room").between(*VALID_ROOM_RANGE),
        "area_square_meter": F.col("area_square_meter").between(*VALID_AREA_RANGE),
    }
    violation_exprs = [
        F.when(condition, None).otherwise(field) for field, condition in rules.items()
    ]
    return (
        requests.join(known_neighborhoods, "neighborhood", "left")
        .select(
            *requests.columns,
            F.array_compact(F.array(*violation_exprs)).alias("violations"),
        )
        .selectExpr("*", "size(violations) = 0 AS is_valid")
    )


def with_predicted_rent(requests: DataFrame, model: WeightTable) -> DataFrame:
    """Add ``predicted_rent``, rounded half to even to whole euros. Supports streaming input."""
    rounded_rent = F.rint("predicted_rent").try_cast("bigint")
    return model.predict(requests, "predicted_rent").withColumn(
        "predicted_rent", rounded_rent
    )


def answers(requests: DataFrame, model: WeightTable) -> DataFrame:
    """Return each request's predicted rent as a number and as text, deduplicating redeliveries."""
    predictions = (
        with_predicted_rent(requests, model)
        .select("request_id", "predicted_rent")
        .distinct()
    )
    return predictions.selectExpr(
        "*", "concat(predicted_rent, ' Euro per month') AS prediction_text"
    )
