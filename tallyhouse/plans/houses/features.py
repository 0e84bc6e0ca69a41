"""Feature engineering for house prices: imputation, outlier clipping and categorical encoding."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning
from tallyhouse.operators.encoding import Vocabulary, encode_ordinals
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quantiles import winsorize

KEY_COLUMN = "house_id"
PRICE_COLUMN = "sale_price"

# Imputation value per column. Most labels indicate an absent amenity, e.g. "NG" for no garage.
FILL_VALUES = {
    "lot_frontage": 70.0,
    "mas_vnr_area": 0.0,
    "garage_yr_blt": 2030.0,
    "alley": "No Alley",
    "mas_vnr_type": "None",
    "bsmt_qual": "NB",
    "bsmt_cond": "NB",
    "bsmt_exposure": "NB",
    "bsmt_fin_type1": "NB",
    "bsmt_fin_type2": "NB",
    "electrical": "SBrkr",
    "fireplace_qu": "NF",
    "garage_type": "NG",
    "garage_finish": "NG",
    "garage_qual": "NG",
    "garage_cond": "NG",
    "pool_qc": "NP",
    "fence": "NFE",
    "misc_feature": "NM",
}

# Prices are capped at this quantile; sizes and year built are clipped to (lower, upper) bounds.
PRICE_CAP_QUANTILE = 0.9
CLIP_BOUNDS = {
    "year_built": (1924, None),
    "lot_frontage": (None, 125),
    "lot_area": (None, 17000),
    "total_bsmt_sf": (None, 2500),
}


def _build_ordinal_mapping(*levels: str) -> dict[str, int]:
    return {level: rank for rank, level in enumerate(levels)}


# The levels of each ordinal column, from worst to best.
ORDINAL_MAPPINGS = {
    "exter_qual": _build_ordinal_mapping("Po", "FA", "TA", "Gd", "Ex"),
    "exter_cond": _build_ordinal_mapping("Po", "FA", "TA", "Gd", "Ex"),
    "heating_qc": _build_ordinal_mapping("Po", "FA", "TA", "Gd", "Ex"),
    "kitchen_qual": _build_ordinal_mapping("Po", "FA", "TA", "Gd", "Ex"),
    "pool_qc": _build_ordinal_mapping("NP", "FA", "TA", "Gd", "Ex"),
    "bsmt_qual": _build_ordinal_mapping("NB", "Po", "FA", "TA", "Gd", "Ex"),
    "bsmt_cond": _build_ordinal_mapping("NB", "Po", "FA", "TA", "Gd", "Ex"),
    "fireplace_qu": _build_ordinal_mapping("NF", "Po", "FA", "TA", "Gd", "Ex"),
    "garage_qual": _build_ordinal_mapping("NG", "Po", "FA", "TA", "Gd", "Ex"),
    "garage_cond": _build_ordinal_mapping("NG", "Po", "FA", "TA", "Gd", "Ex"),
    "bsmt_exposure": _build_ordinal_mapping("NB", "No", "Mn", "Av", "Gd"),
}

# Nominal (unordered) categorical columns.
CATEGORICAL_COLUMNS = (
    "alley",
    "bldg_type",
    "bsmt_fin_type1",
    "bsmt_fin_type2",
    "electrical",
    "fence",
    "garage_finish",
    "garage_type",
    "mas_vnr_type",
    "misc_feature",
    "neighborhood",
)


def filled(houses: DataFrame) -> DataFrame:
    """Impute missing values in the columns listed in ``FILL_VALUES``."""
    return cleaning.fill_missing(houses, FILL_VALUES)


def clip_outliers(houses: DataFrame) -> DataFrame:
    """Winsorize the price and clip sizes and year built. Non-finite values become null."""
    clipped = cleaning.clip(cleaning.nullify_non_finite(houses), CLIP_BOUNDS)
    return winsorize(clipped, PRICE_COLUMN, upper=PRICE_CAP_QUANTILE)


def with_baseline_price(houses: DataFrame) -> DataFrame:
    """Predict a baseline price from living area and the neighbourhood's price per square foot.

    Only sales with a finite price and a positive living area are included.
    """
    sales = houses.filter(cleaning.all_finite([PRICE_COLUMN])).filter("living_area > 0")
    # Wrap the join key in a struct to make the join null-safe.
    sales = sales.select(
        KEY_COLUMN, PRICE_COLUMN, "living_area", F.struct("neighborhood").alias("area")
    )
    neighborhood_totals = sales.groupBy("area").agg(
        F.sum(PRICE_COLUMN).alias("area_price"), F.sum("living_area").alias("area_size")
    )
    return join_lookup(sales, neighborhood_totals, ["area"]).selectExpr(
        KEY_COLUMN, PRICE_COLUMN, "living_area * area_price / area_size AS baseline"
    )


def build_model_input(
    houses: DataFrame,
    ordinal_mappings: Mapping[str, Mapping[str, int]] = ORDINAL_MAPPINGS,
) -> DataFrame:
    """Return the key, capped price and ``features`` vector for each house.

    Houses that still have null numeric features after imputation are dropped.
    """
    cleaned = clip_outliers(filled(houses))
    vocabulary = Vocabulary.learn(cleaned, CATEGORICAL_COLUMNS)
    numeric_columns = cleaning.numeric_columns(cleaned.drop(KEY_COLUMN, PRICE_COLUMN))
    encoded = encode_ordinals(cleaned.dropna(subset=numeric_columns), ordinal_mappings)
    return vocabulary.with_vector(
        encoded, [*ordinal_mappings, *numeric_columns]
    ).select(KEY_COLUMN, PRICE_COLUMN, "features")
