"""Tests for incremental rental jobs: appending, merging and resuming from previous runs."""

import re

import pytest

from tallyhouse.plans.rentals import daily_merge, jobs, listings, rents
from tallyhouse.sources.csv_files import read_csv
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    run_reference_query,
    physical_plan,
    collect_rows,
    write_tables,
)

LISTING_PAGES = EDGE_CASE_TABLES["listing_pages"]


def stop(*_):
    raise InterruptedError


def test_extract_appends_and_refine_deduplicates(spark, awkward_dir, tmp_path):
    card_count = jobs.listings_extract(spark, awkward_dir, str(tmp_path)).count()
    rerun_df = jobs.listings_extract(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_reference_query(awkward_dir, "listings_extract"))
    raw_df = read_csv(
        spark, str(tmp_path / "raw_listings"), listings.RAW_SCHEMA, header=False
    )
    assert raw_df.count() == 2 * card_count
    refined_df = jobs.listings_refine(
        spark, "unused", raw_path=str(tmp_path / "raw_listings")
    )
    assert_same_rows(refined_df, run_reference_query(awkward_dir, "listings_refine"))


@pytest.mark.parametrize("job", [jobs.listings_geocode, jobs.rent_feature_table])
def test_downstream_jobs_use_saved_listings_without_source_pages(
    spark, awkward_dir, tmp_path, job
):
    jobs.listings_refine(spark, awkward_dir, str(tmp_path))
    lookup_tables = {
        name: EDGE_CASE_TABLES[name] for name in ("code_lists", "geocoder_replies")
    }
    refined_path = str(tmp_path / "refined_listings")
    result_df = job(
        spark, write_tables(tmp_path, **lookup_tables), refined_path=refined_path
    )
    assert_same_rows(result_df, run_reference_query(awkward_dir, job.__name__))


def test_extract_accepts_custom_selectors(spark, tmp_path):
    pages = [{"page_id": 1, "html": "<article class='ad'><h2>Loft</h2></article>"}]
    data_dir = write_tables(tmp_path, listing_pages=pages)
    cards_df = jobs.listings_extract(
        spark, data_dir, card="article.ad", fields={"title": "h2"}
    )
    assert collect_rows(cards_df) == [
        (1, 1, "Loft", None, None, None, None, "Not Mentioned")
    ]


def test_merge_handles_out_of_order_days_and_late_arriving_pages(spark, tmp_path):
    late_page = (0, *LISTING_PAGES[0][1:3], LISTING_PAGES[1][3])
    for pages in (LISTING_PAGES[:1], LISTING_PAGES, [*LISTING_PAGES, late_page]):
        data_dir = write_tables(tmp_path / str(len(pages)), listing_pages=pages)
        merged_df = jobs.listings_incremental_merge(spark, data_dir, str(tmp_path))
        assert_same_rows(
            merged_df, run_reference_query(data_dir, "listings_incremental_merge")
        )


def test_interrupted_merge_resumes_from_failed_day(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_merge_batch = daily_merge.merge_batch
    attempted_days = []

    def fail_on_second_day(table, batch_df, batch_label):
        attempted_days.append(batch_label[:10])
        (stop if len(attempted_days) == 2 else original_merge_batch)(
            table, batch_df, batch_label
        )

    monkeypatch.setattr(daily_merge, "merge_batch", fail_on_second_day)
    with pytest.raises(InterruptedError):
        jobs.listings_incremental_merge(spark, awkward_dir, str(tmp_path))
    jobs.listings_incremental_merge(spark, awkward_dir, str(tmp_path))
    assert attempted_days == ["2022-07-18", "2022-07-19", "2022-07-19", "2022-07-20"]

    monkeypatch.setattr(listings, "extract_cards", stop)
    merged_df = jobs.listings_incremental_merge(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        merged_df, run_reference_query(awkward_dir, "listings_incremental_merge")
    )


def test_pending_days_filter_is_pushed_down_to_page_scan(
    spark, awkward_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        listings, "extract_cards", lambda pages_df: stop(captured_dfs.append(pages_df))
    )
    with pytest.raises(InterruptedError):
        jobs.listings_incremental_merge(spark, awkward_dir)
    assert re.search(
        r"PushedFilters: \[Or\(Or\(.*\(fetched_at,2022-07-18",
        physical_plan(captured_dfs[0]),
    )


def test_pipeline_rejects_resume_with_different_seed_or_inputs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **EDGE_CASE_TABLES)
    output_dir = str(tmp_path / "output")
    jobs.rentals_end_to_end(spark, data_dir, output_dir)
    with pytest.raises(ValueError, match="different seed"):
        jobs.rentals_end_to_end(spark, data_dir, output_dir, seed=1)
    write_tables(tmp_path / "data", listing_pages=LISTING_PAGES[:1])
    with pytest.raises(ValueError, match="different inputs"):
        jobs.rentals_end_to_end(spark, data_dir, output_dir)


def test_pipeline_summary_matches_stage_outputs(spark, small_dir):
    summary_df = jobs.rentals_end_to_end(spark, small_dir)
    expected_counts = run_reference_query(small_dir, "neighborhood_counts")
    assert_same_rows(summary_df.drop("mean_predicted_rent"), expected_counts)

    requests_df = spark.read.parquet(f"{small_dir}/rent_requests.parquet").distinct()
    valid_df = jobs.rent_request_validation(spark, small_dir).filter("is_valid")
    scored_df = jobs.rent_request_scoring(spark, small_dir).join(valid_df, "request_id")
    mean_rent_df = (
        scored_df.join(requests_df, "request_id")
        .groupBy("neighborhood")
        .avg("predicted_rent")
    )
    comparison_rows = (
        summary_df.filter("modelled >= 100")
        .join(mean_rent_df, "neighborhood")
        .collect()
    )
    assert comparison_rows
    for row in comparison_rows:
        assert row.mean_predicted_rent == pytest.approx(
            row["avg(predicted_rent)"], rel=0.05
        )


def test_interrupted_pipeline_resumes_from_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    baseline_df = jobs.rentals_end_to_end(spark, awkward_dir)
    expected_counts = run_reference_query(awkward_dir, "neighborhood_counts")
    assert_same_rows(baseline_df.drop("mean_predicted_rent"), expected_counts)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rents, "feature_table", stop)
        jobs.rentals_end_to_end(spark, awkward_dir, str(tmp_path))
    (tmp_path / "located" / "_SUCCESS").unlink()
    monkeypatch.setattr(listings, "extract_cards", stop)
    assert_same_rows(
        jobs.rentals_end_to_end(spark, awkward_dir, str(tmp_path)), baseline_df
    )

    rejected_df = spark.read.parquet(
        str(tmp_path / "checked_requests" / "is_valid=false")
    )
    assert (4, ["area_square_meter"]) in collect_rows(
        rejected_df.select("request_id", "violations")
    )
