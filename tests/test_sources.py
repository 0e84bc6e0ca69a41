"""Tests for table readers, writers and storage utilities."""

import datetime as dt
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import storage
from tallyhouse.sources.csv_files import read_csv, overwrite_csv, write_csv
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.sharded_table import read_by_key, replace_sharded
from tallyhouse.sources.tables import read_table, create_literal_df
from tests.support import assert_same_rows, collect_rows, session_settings


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, header):
    rng = random.Random(0)
    tokens = [*'a,"\\\n\r \t#é😀\x00\ufeff', "\r\n", '""', "null"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(6000)]
    texts += [None, "x" * 200_000]
    # Readers treat U+FEFF at the very start of a file as a byte order mark rather than data.
    first_values = (
        texts if header else [text and text.lstrip("\ufeff") for text in texts]
    )
    rows = list(zip(first_values, range(len(texts)), reversed(texts)))
    df = create_literal_df(spark, rows, "first string, number int, last string")
    write_csv(df, str(tmp_path / "csv"), header=header)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema, header=header), rows
    )


def test_csv_escapes_quotes_and_supports_overwrite_and_append(spark, tmp_path):
    path = str(tmp_path / "csv")
    df = create_literal_df(
        spark, [("0935", 'say "hi"')], "code string, text string"
    ).coalesce(1)
    overwrite_csv(df, path)
    assert overwrite_csv(df, path).count() == 1
    (csv_file,) = Path(path).glob("*.csv")
    assert csv_file.read_text() == 'code,text\n0935,"say ""hi"""\n'
    write_csv(df, path, append=True)
    assert read_csv(spark, path).count() == 2


@pytest.mark.parametrize("table", SCHEMAS)
def test_read_table_supports_csv(spark, tiny_dir, tmp_path, table):
    source_df = read_table(spark, tiny_dir, table)
    write_csv(source_df, str(tmp_path / f"{table}.csv"))
    assert_same_rows(read_table(spark, str(tmp_path), table), source_df)


@pytest.mark.parametrize("table", SCHEMAS)
def test_string_columns_support_line_breaks_commas_and_quotes(
    spark, awkward_dir, tmp_path, table
):
    df = read_table(spark, awkward_dir, table)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    multiline_df = df.withColumns(
        {name: F.concat(name, F.lit(',\n"a"\r\nb')) for name in string_cols}
    )
    write_csv(multiline_df, str(tmp_path / f"{table}.csv"))
    assert_same_rows(read_table(spark, str(tmp_path), table), multiline_df)
    if string_cols:
        with pytest.raises(ValueError, match="spans lines"):
            read_table(spark, str(tmp_path), table, line_breaks=False)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_accepts_crlf_but_rejects_header_mismatch(
    spark, tmp_path, line_breaks
):
    path = tmp_path / "export.csv"
    path.write_bytes('\ufeffcode,price\r\n"0,1",2\r\n007,NA\r\n'.encode())
    df = read_csv(spark, str(path), "code string, price int", line_breaks=line_breaks)
    assert collect_rows(df) == [("0,1", 2), ("007", None)]
    assert (df.count(), collect_rows(df.select("price"))) == (2, [(2,), (None,)])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(path), "price int, code string", line_breaks=line_breaks
        ).collect()


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="houses.parquet"):
        read_table(spark, str(tmp_path), "houses")


def test_create_literal_df_handles_nulls_and_empty_input(spark):
    schema = "day date, amount double, tags array<string>"
    row = (dt.date(2021, 1, 1), None, ["a"])
    assert collect_rows(create_literal_df(spark, [row], schema)) == [row]
    assert create_literal_df(spark, [], schema).count() == 0


def test_output_directory_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    output_dir = storage.OutputDirectory(spark, str(tmp_path))
    output_dir.replace("numbers", spark.range(5))
    assert output_dir.replace("numbers", spark.range(2)).count() == 2
    assert (tmp_path / "notes.txt").exists()


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = storage.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in storage.materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_read_by_key_scans_single_shard(spark, tmp_path):
    path = str(tmp_path / "sharded")
    df = spark.range(400).selectExpr("lpad(id % 40, 3, '0') AS home", "id")
    replace_sharded(df, path, "home", shards=3)
    assert_same_rows(replace_sharded(df, path, "home", shards=5), df)

    lookup_df = read_by_key(spark, path, "home", "007")
    (shard_file,) = {
        name for (name,) in collect_rows(lookup_df.select(F.input_file_name()))
    }
    for data_file in Path(path).rglob("*.parquet"):
        if not shard_file.endswith(str(data_file)):
            data_file.write_bytes(b"unreadable on purpose")
    assert_same_rows(lookup_df, df.filter("home = '007'"))


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 8000, 1, 16).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS home"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = replace_sharded(df, str(tmp_path / "sharded"), "home")
    rows_per_file_df = sharded_df.groupBy(F.input_file_name()).count()
    assert max(count for _, count in rows_per_file_df.collect()) <= 8000 / 4


def test_short_lived_scratch_deletes_only_dirs_created_in_scope(spark):
    existing_dir = storage.create_scratch_dir(spark)
    with pytest.raises(InterruptedError), storage.short_lived_scratch():
        outer_dir = storage.create_scratch_dir(spark)
        with storage.short_lived_scratch():
            inner_dir = storage.create_scratch_dir(spark)
        assert storage.exists(spark, outer_dir) and not storage.exists(spark, inner_dir)
        raise InterruptedError
    scratch_dirs = existing_dir, outer_dir, storage.create_scratch_dir(spark)
    assert [storage.exists(spark, path) for path in scratch_dirs] == [True, False, True]


def _create_keyed_table(spark, tmp_path, **options):
    return KeyedTable(
        spark, str(tmp_path / "table"), "name string, total int", ["name"], **options
    )


def test_keyed_table_upserts_across_snapshots(spark, tmp_path):
    table = _create_keyed_table(spark, tmp_path, snapshot_interval=2)
    expected = {}
    assert table.read().count() == 0
    for batch_id, updates in enumerate(
        [{"a": 1, None: 2}, {None: 3}, {"b": None}, {"a": 4}, {}]
    ):
        table.upsert(
            create_literal_df(spark, updates.items(), table.schema), str(batch_id)
        )
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 2
    keys_df = create_literal_df(spark, [(None,), ("x",)], "name string")
    assert collect_rows(table.rows_matching(keys_df)) == [(None, 3)]


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    table = _create_keyed_table(spark, tmp_path)
    table.upsert(create_literal_df(spark, [("a", 1)], table.schema), "first")
    failing_df = spark.range(8).selectExpr(
        "'a' name", "if(id = 7, raise_error('lost'), 3) total"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, "second")
    assert (collect_rows(table.read()), table.labels()) == ([("a", 1)], {"first"})
    table.upsert(create_literal_df(spark, [("a", 4)], table.schema), "second")
    assert collect_rows(table.read()) == [("a", 4)]
