"""End-to-end rental pipeline with resumable, checkpointed stages.

Each stage writes one table, and downstream stages read only persisted tables. Completed stages are
skipped and interrupted ones are overwritten, so reruns are idempotent. The output directory records
the seed and an input fingerprint, so a checkpoint is never reused with a different seed or inputs.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.regression import WeightTable
from tallyhouse.plans.rentals import listings, locations, rents
from tallyhouse.session import run_concurrently
from tallyhouse.sources.code_lists import read_neighborhoods
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.storage import (
    OutputDirectory,
    fingerprint_files,
    is_write_complete,
)
from tallyhouse.sources.tables import read_pages, read_table, resolve_table_path

_INPUT_TABLES = ("listing_pages", "geocoder_replies", "rent_requests", "code_lists")
_VALIDATED_REQUEST_SCHEMA = (
    f"{SCHEMAS['rent_requests']}, violations array<string>, is_valid boolean"
)
_PREDICTION_SCHEMA = "request_id bigint, neighborhood string, predicted_rent bigint"


def _load_or_build_stage(
    output: OutputDirectory,
    name: str,
    schema: str,
    build_fn: Callable[[], DataFrame],
    *partition_cols: str,
) -> DataFrame:
    """Read a stage's table, building it first unless a previous run completed the write."""
    if not is_write_complete(output.spark, output.path(name)):
        output.replace(name, build_fn(), partition_cols)
    return output.spark.read.schema(schema).parquet(output.path(name))


def _run_refine_stage(output: OutputDirectory, pages: DataFrame) -> DataFrame:
    raw = _load_or_build_stage(
        output, "raw", listings.RAW_SCHEMA, lambda: listings.extract_cards(pages)
    )
    return _load_or_build_stage(
        output,
        "refined",
        listings.REFINED_SCHEMA,
        lambda: listings.refine_listings(raw),
    )


def _run_map_stage(
    output: OutputDirectory, refined: DataFrame, responses: DataFrame
) -> DataFrame:
    geocoded = _load_or_build_stage(
        output,
        "located",
        locations.GEOCODED_SCHEMA,
        lambda: locations.geocode_listings(refined, responses),
    )
    _load_or_build_stage(
        output, "markers", locations.MARKER_SCHEMA, lambda: locations.markers(geocoded)
    )
    return geocoded


def _run_training_stage(
    output: OutputDirectory, priced_listings: DataFrame, seed: int
) -> WeightTable:
    def fit() -> DataFrame:
        return rents.train(rents.feature_table(priced_listings), seed=seed).lasso.terms

    return WeightTable(
        _load_or_build_stage(output, "rent_model", WeightTable.SCHEMA, fit)
    )


def _run_validation_stage(
    output: OutputDirectory, requests: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    def validate() -> DataFrame:
        return rents.with_violations(requests.distinct(), neighborhoods)

    return _load_or_build_stage(
        output, "checked_requests", _VALIDATED_REQUEST_SCHEMA, validate, "is_valid"
    )


def _run_scoring_stage(
    output: OutputDirectory, validated_requests: DataFrame, model: WeightTable
) -> DataFrame:
    def score() -> DataFrame:
        scored = rents.with_predicted_rent(validated_requests.filter("is_valid"), model)
        return scored.select("request_id", "neighborhood", "predicted_rent")

    return _load_or_build_stage(output, "answers", _PREDICTION_SCHEMA, score)


def _summarize_by_neighborhood(
    neighborhoods: DataFrame,
    geocoded: DataFrame,
    inliers: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Union the stage outputs and summarise them by neighbourhood in a single aggregation."""
    dfs = [
        neighborhoods.select("neighborhood"),
        rents.with_neighborhood(geocoded, neighborhoods).selectExpr(
            "neighborhood", f"{locations.HAS_LOCATION_SQL} AS has_marker"
        ),
        inliers.selectExpr("neighborhood", f"{rents.RENT_COLUMN} AS rent"),
        predictions.select("neighborhood", "request_id", "predicted_rent"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy("neighborhood").agg(
        F.count("has_marker").alias("listings"),
        F.count_if("has_marker").alias("located"),
        F.count("rent").alias("modelled"),
        F.avg("rent").alias("mean_rent"),
        F.count("request_id").alias("requests"),
        F.avg("predicted_rent").alias("mean_predicted_rent"),
    )


def run(
    spark: SparkSession, data_dir: str, output: OutputDirectory, seed: int
) -> DataFrame:
    """Run any incomplete stages and return a summary by neighbourhood."""
    input_fingerprint = fingerprint_files(
        spark, [resolve_table_path(spark, data_dir, name) for name in _INPUT_TABLES]
    )
    output.pin("inputs", input_fingerprint)
    output.pin("seed", str(seed))
    pages = read_pages(spark, data_dir, "listing_pages").select("page_id", "html")
    responses = read_table(spark, data_dir, "geocoder_replies")
    requests = read_table(spark, data_dir, "rent_requests")
    neighborhoods = read_neighborhoods(spark, data_dir)

    refined = _run_refine_stage(output, pages)
    priced_listings = rents.prepare_priced_listings(refined, neighborhoods)
    geocoded, model, validated_requests = run_concurrently(
        spark,
        [
            lambda: _run_map_stage(output, refined, responses),
            lambda: _run_training_stage(output, priced_listings, seed),
            lambda: _run_validation_stage(output, requests, neighborhoods),
        ],
    )
    predictions = _run_scoring_stage(output, validated_requests, model)
    return _summarize_by_neighborhood(
        neighborhoods, geocoded, rents.remove_outliers(priced_listings), predictions
    )
