"""Tests for loading and profiling tables that have no declared schema."""

import pytest

from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.plans.ingest import jobs
from tallyhouse.sources.tables import read_table
from tests.support import assert_same_rows, run_reference_query, collect_rows

# Synthetic CSV export.
SAMPLE_CSV = """id,zip.code,amount,note,serial
1,0935,1,None,99999999999999999999
2,1017,3e0," a, ""b""
c\\ ",1
3,,,"",
4,0001,8.0,é,2
"""


@pytest.fixture
def export_dir(tmp_path):
    (tmp_path / "export.csv").write_text(SAMPLE_CSV, encoding="utf-8")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("folder", "numeric_texts"),
    [("small_dir", {}), ("awkward_dir", {"fence": "double", "electrical": "bigint"})],
)
def test_houses_round_trip_through_csv(spark, request, folder, numeric_texts):
    data_dir = request.getfixturevalue(folder)
    houses_df = nullify_non_finite(read_table(spark, data_dir, "houses")).replace(
        "", None
    )
    expected_df = houses_df.withColumns(
        {name: houses_df[name].cast(dtype) for name, dtype in numeric_texts.items()}
    )
    assert_same_rows(jobs.csv_inferred_load(spark, data_dir), expected_df)


def test_csv_load_is_lossless_and_rejects_invalid_type_overrides(spark, export_dir):
    path = f"{export_dir}/export.csv"
    assert_same_rows(
        jobs.csv_inferred_load(
            spark, "unused", csv_path=path, types={"zip.code": "string"}
        ),
        [
            (1, "0935", 1.0, "None", "9" * 20),
            (2, "1017", 3.0, ' a, "b"\nc\\ ', "1"),
            (3, None, None, None, None),
            (4, "0001", 8.0, "é", "2"),
        ],
    )
    with pytest.raises(Exception, match="note is no int: None"):
        jobs.csv_inferred_load(
            spark, "unused", csv_path=path, types={"note": "int"}
        ).collect()
    with pytest.raises(ValueError, match="no column zip"):
        jobs.csv_inferred_load(spark, "unused", csv_path=path, types={"zip": "string"})


def test_profiles_and_previews_csv_file(spark, export_dir):
    options = {"tables": ["export"], "preview_order": {"export": ["-amount"]}}
    profile_df = jobs.table_first_look(spark, export_dir, export_dir, **options)
    assert_same_rows(
        profile_df.filter("column_name IN ('amount', 'note')"),
        [
            (
                "export",
                "amount",
                3,
                "double",
                4,
                5,
                1,
                3,
                4.0,
                13**0.5,
                1.0,
                2.0,
                3.0,
                5.5,
                8.0,
            ),
            ("export", "note", 4, "string", 4, 5, 1, *[None] * 8),
        ],
    )
    preview_df = spark.read.parquet(f"{export_dir}/export_preview")
    assert collect_rows(preview_df.select("id")) == [(4,), (2,), (1,), (3,)]


def test_profile_matches_individual_summary_queries(spark, small_dir, tmp_path):
    profile_df = jobs.table_first_look(spark, small_dir, str(tmp_path))
    expected_stats = run_reference_query(small_dir, "card_describe")
    card_profile_df = profile_df.filter(
        "table_name = 'card_transactions' AND column_position > 1"
    )
    assert_same_rows(
        card_profile_df.select(expected_stats.column_names), expected_stats
    )
    group_columns = ["table_name", "row_count", "column_count"]
    expected_nulls = run_reference_query(small_dir, "missing_cell_summary").select(
        [*group_columns, "null_cells"]
    )
    assert_same_rows(
        profile_df.groupBy(group_columns).sum("null_count"),
        collect_rows(expected_nulls),
    )
    assert spark.read.parquet(str(tmp_path / "houses_preview")).count() == 5
