"""Entry points for rental jobs.

Input tables: listing_pages, geocoder_replies, rent_requests, code_lists. HTML parsing is by far the
most expensive step. Jobs that consume listings skip it when ``refined_path`` points to the output
of ``listings_refine``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.metrics import regression_metrics
from tallyhouse.models.regression import WeightTable
from tallyhouse.operators import profiling
from tallyhouse.operators.enrichment import enrich
from tallyhouse.operators.sampling import TEST
from tallyhouse.plans.rentals import chain, daily_merge, listings, locations, rents
from tallyhouse.plans.rentals.listings import CARD_KEY, HOME_KEY
from tallyhouse.plans.rentals.rents import BOOSTED, LASSO, LINEAR, RENT_COLUMN
from tallyhouse.sources.code_lists import read_neighborhoods
from tallyhouse.sources.csv_files import read_csv, overwrite_csv, write_csv
from tallyhouse.sources.storage import OutputDirectory, glob_paths, materialize
from tallyhouse.sources.tables import read_pages, read_table

MODEL_TABLE = "rent_model"

_NUMERIC_COLUMNS = (*rents.NUMERIC_COLUMNS, RENT_COLUMN)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir, "listing_pages").select("page_id", "html")


def _refined(spark: SparkSession, data_dir: str, refined_path: str | None) -> DataFrame:
    if refined_path is not None:
        return read_csv(spark, refined_path, listings.REFINED_SCHEMA)
    return listings.refine_listings(listings.extract_cards(_pages(spark, data_dir)))


def _load_geocoded_listings(
    spark: SparkSession, data_dir: str, refined_path: str | None
) -> DataFrame:
    responses = read_table(spark, data_dir, "geocoder_replies")
    return locations.geocode_listings(
        materialize(_refined(spark, data_dir, refined_path)), responses
    )


def _load_priced_listings(
    spark: SparkSession, data_dir: str, refined_path: str | None
) -> DataFrame:
    refined = _refined(spark, data_dir, refined_path)
    return rents.prepare_priced_listings(refined, read_neighborhoods(spark, data_dir))


def _fit_and_save_serving_model(priced_listings: DataFrame, path: str) -> DataFrame:
    """Fit the lasso model on all usable listings, save it and return the training data."""
    features = rents.feature_table(priced_listings)
    rents.train(features, test_share=0).lasso.save(path)
    return features.rows


def listings_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    card: str = listings.CARD_SELECTOR,
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract raw listing records from stored search pages.

    Appends to the headerless CSV directory ``raw_listings`` and returns the rows added by this run.
    Use ``card`` and ``fields`` to override the CSS selectors if the site's markup changes.
    """
    cards = listings.extract_cards(_pages(spark, data_dir), card, fields)
    path = OutputDirectory(spark, output_dir).path("raw_listings")
    existing_files = set(glob_paths(spark, f"{path}/part-*"))
    write_csv(cards, path, header=False, append=True)
    new_files = [
        file
        for file in glob_paths(spark, f"{path}/part-*")
        if file not in existing_files
    ]
    return read_csv(spark, new_files, cards.schema, header=False)


def listings_refine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    raw_path: str | None = None,
) -> DataFrame:
    """Parse raw listings into typed columns and deduplicate, keeping the first record per home.

    Reads a previous CSV extract from ``raw_path`` if given; otherwise runs the extraction first.
    Writes ``refined_listings`` as CSV.
    """
    if raw_path is None:
        cards = listings_extract(spark, data_dir)
    else:
        cards = read_csv(spark, raw_path, listings.RAW_SCHEMA, header=False)
    path = OutputDirectory(spark, output_dir).path("refined_listings")
    return overwrite_csv(listings.refine_listings(cards), path)


def listings_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge unprocessed daily crawls into ``current_listings``."""
    path = OutputDirectory(spark, output_dir).path("current_listings")
    return daily_merge.merge_new_days(
        read_pages(spark, data_dir, "listing_pages"), path
    )


def enrich_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    look_up: Callable[[str], Sequence] = listings.parse_search_url,
    result_schema: str = listings.SEARCH_SCHEMA,
) -> DataFrame:
    """Enrich stored pages with the result of ``look_up``, called once per distinct URL.

    The default lookup adds the search's town and page number. Failed lookups yield nulls.
    """
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "url")
    return enrich(pages, "url", look_up, result_schema)


def geocoder_reply_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top match's coordinates from each geocoder response, tolerating bad JSON."""
    return locations.parse_reply_coordinates(
        read_table(spark, data_dir, "geocoder_replies")
    )


def listings_geocode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refined_path: str | None = None,
) -> DataFrame:
    """Geocode listings by postcode and write ``located_listings`` as CSV."""
    path = OutputDirectory(spark, output_dir).path("located_listings")
    geocoded = overwrite_csv(
        _load_geocoded_listings(spark, data_dir, refined_path), path
    )
    return geocoded.select(*CARD_KEY, *HOME_KEY, "lat", "lng")


def listings_map_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refined_path: str | None = None,
) -> DataFrame:
    """Build one labelled marker per listing with coordinates and write ``map_markers``."""
    markers = locations.markers(_load_geocoded_listings(spark, data_dir, refined_path))
    return OutputDirectory(spark, output_dir).replace("map_markers", markers)


def listings_map_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    min_zoom: int = 5,
    max_zoom: int = 18,
    refined_path: str | None = None,
) -> DataFrame:
    """Cluster markers by map tile at each zoom level, with a count and centroid per tile."""
    return locations.cluster_markers(
        _load_geocoded_listings(spark, data_dir, refined_path), min_zoom, max_zoom
    )


def listings_column_overview(
    spark: SparkSession, data_dir: str, *, refined_path: str | None = None
) -> DataFrame:
    """Count missing values per listing column to help detect changes in the site's markup."""
    neighborhoods = read_neighborhoods(spark, data_dir)
    refined = _refined(spark, data_dir, refined_path)
    enriched = rents.with_neighborhood(refined, neighborhoods)
    return profiling.summarize_columns(
        enriched.select(*refined.columns, "neighborhood")
    )


def listings_describe(
    spark: SparkSession, data_dir: str, *, refined_path: str | None = None
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for area, rooms and rent."""
    numeric_df = materialize(
        _refined(spark, data_dir, refined_path).select(*_NUMERIC_COLUMNS)
    )
    return profiling.describe(numeric_df, _NUMERIC_COLUMNS)


def rent_by_feature(
    spark: SparkSession, data_dir: str, *, refined_path: str | None = None
) -> DataFrame:
    """Compute the frequency and rent statistics for each level of each listing feature."""
    return rents.summarize_rent_by_feature_level(
        _load_priced_listings(spark, data_dir, refined_path)
    )


def rent_letter_values(
    spark: SparkSession, data_dir: str, *, refined_path: str | None = None
) -> DataFrame:
    """Compute letter values (increasingly extreme quantile pairs) for area, rent and rooms."""
    inliers = rents.remove_outliers(
        _load_priced_listings(spark, data_dir, refined_path)
    )
    return profiling.compute_letter_values(
        materialize(inliers.select(*_NUMERIC_COLUMNS)), _NUMERIC_COLUMNS
    )


def rent_feature_table(
    spark: SparkSession, data_dir: str, *, refined_path: str | None = None
) -> DataFrame:
    """Build rent features (neighbourhood, merged interior levels, flags), excluding outliers."""
    return rents.feature_table(
        _load_priced_listings(spark, data_dir, refined_path)
    ).rows


def rent_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    refined_path: str | None = None,
) -> DataFrame:
    """Compare least squares, lasso and boosted tree models on a held-out test set.

    Writes ``rent_predictions``, the lasso model as ``rent_model``, and ``rent_model_scores`` with
    each model's error metrics and predicted-vs-actual regression line on the test set.
    """
    output = OutputDirectory(spark, output_dir)
    features = rents.feature_table(_load_priced_listings(spark, data_dir, refined_path))
    training_result = rents.train(features, rivals=(LINEAR, BOOSTED), seed=seed)
    training_result.lasso.save(output.path(MODEL_TABLE))
    predictions = output.replace("rent_predictions", training_result.predictions)
    test_predictions = predictions.filter(predictions["split"] == TEST)
    metrics = regression_metrics(
        test_predictions, RENT_COLUMN, (LINEAR, LASSO, BOOSTED)
    )
    output.replace("rent_model_scores", metrics)
    return predictions


def rent_lasso_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refined_path: str | None = None,
) -> DataFrame:
    """Fit the serving lasso on all usable listings, save ``rent_model`` and return fitted rents."""
    path = OutputDirectory(spark, output_dir).path(MODEL_TABLE)
    training_df = _fit_and_save_serving_model(
        _load_priced_listings(spark, data_dir, refined_path), path
    )
    fitted = WeightTable.load(spark, path).predict(training_df, "fitted_rent")
    return fitted.select(*CARD_KEY, RENT_COLUMN, "fitted_rent")


def rent_request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate rent requests against the request form's constraints and list all violations.

    Writes ``checked_requests`` with all columns, partitioned by ``is_valid``.
    """
    requests = read_table(spark, data_dir, "rent_requests").distinct()
    validated_requests = rents.with_violations(
        requests, read_neighborhoods(spark, data_dir)
    )
    saved_requests = OutputDirectory(spark, output_dir).replace(
        "checked_requests", validated_requests, ["is_valid"]
    )
    return saved_requests.select("request_id", "is_valid", "violations")


def rent_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    refined_path: str | None = None,
) -> DataFrame:
    """Predict rent in whole euros for each request with a saved model and write ``rent_answers``.

    If ``model_path`` is not given, first fit and save the same model as ``rent_lasso_fit``.
    """
    if model_path is None:
        model_path = OutputDirectory(spark).path(MODEL_TABLE)
        _fit_and_save_serving_model(
            _load_priced_listings(spark, data_dir, refined_path), model_path
        )
    requests = read_table(spark, data_dir, "rent_requests")
    predictions = rents.answers(requests, WeightTable.load(spark, model_path))
    return OutputDirectory(spark, output_dir).replace("rent_answers", predictions)


def rentals_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Run extract, refine, geocode, map, train and score, then summarise by neighbourhood.

    Each ``output_dir`` belongs to a single run. Reusing it resumes that run from its completed
    stages, and raises an error if the seed or input files have changed.
    """
    return chain.run(spark, data_dir, OutputDirectory(spark, output_dir), seed)
