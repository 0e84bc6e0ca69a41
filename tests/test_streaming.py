"""Tests that streaming jobs match batch results across restarts and mid-batch crashes."""

import os
from pathlib import Path

import pytest

from tallyhouse.plans.rentals import jobs as rentals
from tallyhouse.plans.rentals.listings import HOME_COLUMNS, HOME_KEY
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import jobs
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_rows,
    run_sql,
    write_rows,
)

OLD_MTIME = 1_000_000_000


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def list_commit_files(output_dir: Path) -> list[Path]:
    return sorted(
        output_dir.glob("*_progress/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    last_commit = list_commit_files(output_dir)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(spark, data_dir, table, work_dir, job):
    """Stream two files, simulate a crash, then restart with a third file backdated by years."""
    for table_path in Path(data_dir).glob("*.parquet"):
        if table_path.stem != table:
            (work_dir / table_path.name).symlink_to(table_path)
    rows = run_sql(data_dir, f"FROM {table}").to_pylist()
    input_dir = work_dir / f"{table}.parquet"
    output_dir = work_dir / "output"
    split = len(rows) // 3

    write_rows(input_dir / "a.parquet", table, rows[split::2])
    write_rows(input_dir / "b.parquet", table, rows[split + 1 :: 2])
    pre_crash_rows = collect_rows(job(spark, str(work_dir), str(output_dir)))
    delete_last_commit(output_dir)
    write_rows(input_dir / "late.parquet", table, rows[:split])
    os.utime(input_dir / "late.parquet", (OLD_MTIME, OLD_MTIME))
    return pre_crash_rows, job(spark, str(work_dir), str(output_dir))


def test_listings_stream_appends_each_home_exactly_once(spark, data_dir, tmp_path):
    pre_crash_rows, homes_df = run_with_restart(
        spark, data_dir, "listing_pages", tmp_path, jobs.listings_stream
    )
    refined = run_reference_query(data_dir, "listings_refine")
    assert_same_rows(homes_df.select(HOME_KEY), refined.select(HOME_KEY))
    card_rows = collect_rows(
        run_reference_query(data_dir, "parsed_cards").select(HOME_COLUMNS)
    )
    assert set(pre_crash_rows) < set(collect_rows(homes_df)) <= set(card_rows)


def test_rent_scoring_stream_matches_batch_and_reuses_model(spark, data_dir, tmp_path):
    model_files = []

    def run_scoring(*args):
        predictions_df = jobs.rent_scoring_stream(*args)
        model_files.append(sorted(tmp_path.glob("output/rent_model/*")))
        return predictions_df

    _, predictions_df = run_with_restart(
        spark, data_dir, "rent_requests", tmp_path, run_scoring
    )
    batch_df = rentals.rent_request_scoring(spark, data_dir)
    assert_same_rows(
        predictions_df.drop("requested_at"), batch_df.drop("prediction_text")
    )
    assert model_files[0] == model_files[1] != []


def test_loyalty_balances_count_each_purchase_exactly_once(spark, data_dir, tmp_path):
    _, df = run_with_restart(
        spark, data_dir, "purchases", tmp_path, jobs.loyalty_points_stream
    )
    assert_same_rows(df, run_reference_query(data_dir, "loyalty_points_stream"))


def test_late_order_lines_update_hourly_volume(spark, data_dir, tmp_path):
    _, volume_df = run_with_restart(
        spark, data_dir, "customer_orders", tmp_path, jobs.order_volume_stream
    )
    assert_same_rows(volume_df, run_reference_query(data_dir, "order_volume_stream"))


def test_single_file_is_streamed_in_micro_batches_exactly_once(
    spark, tiny_dir, tmp_path
):
    for _ in range(2):
        volume_df = jobs.order_volume_stream(spark, tiny_dir, str(tmp_path))
        assert len(list_commit_files(tmp_path)) == 3
        assert_same_rows(
            volume_df, run_reference_query(tiny_dir, "order_volume_stream")
        )


@pytest.mark.parametrize(
    ("job", "table", "compared"),
    [
        (jobs.listings_stream, "listing_pages", HOME_KEY),
        (jobs.rent_scoring_stream, "rent_requests", "*"),
        (jobs.loyalty_points_stream, "purchases", "*"),
        (jobs.order_volume_stream, "customer_orders", "*"),
    ],
)
def test_incremental_csv_is_processed_once_and_state_store_has_one_row_per_key(
    spark, tiny_dir, tmp_path, job, table, compared
):
    for table_path in Path(tiny_dir).glob("*.parquet"):
        if table_path.stem != table:
            (tmp_path / table_path.name).symlink_to(table_path)
    source_df = read_table(spark, tiny_dir, table)
    for bucket in (0, 1):
        batch_df = source_df.filter(f"pmod(hash(*), 2) = {bucket}")
        write_csv(batch_df, str(tmp_path / f"{table}.csv"), append=True)
        result_df = job(spark, str(tmp_path), str(tmp_path / "output"))
    assert_same_rows(result_df.select(compared), job(spark, tiny_dir).select(compared))

    (checkpoint_dir,) = (tmp_path / "output").glob("*_progress")
    assert [operator.name for operator in (checkpoint_dir / "state").iterdir()] == ["0"]
    assert (
        spark.read.format("statestore").load(str(checkpoint_dir)).count()
        == result_df.count()
    )


def test_rejects_single_file_source_modified_after_staging(spark, tmp_path):
    rows = EDGE_CASE_TABLES["customer_orders"]
    path = tmp_path / "customer_orders.parquet"
    write_rows(path, "customer_orders", rows[:1])
    jobs.order_volume_stream(spark, str(tmp_path), str(tmp_path / "output"))
    write_rows(path, "customer_orders", rows)
    with pytest.raises(ValueError, match="different customer_orders"):
        jobs.order_volume_stream(spark, str(tmp_path), str(tmp_path / "output"))
