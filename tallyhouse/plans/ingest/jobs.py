"""Job entry points for importing, exporting and profiling tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.literals import quoted
from tallyhouse.operators import profiling
from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.operators.records import extract_records_leniently
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.storage import OutputDirectory, materialize
from tallyhouse.sources.tables import read_pages, read_table, resolve_table_path

MODELLING_TABLES = ("purchases", "loyalty_members", "houses", "card_transactions")
PREVIEW_ROWS = 5

# Default selectors, which extract the outline of a page.
PAGE_BODY_SELECTOR = "body"
PAGE_OUTLINE_SELECTORS = {
    "heading": "h1",
    "lead_paragraph": "p",
    "first_menu_entry": "li",
    "advert": "div.ad",
    "footer": "footer",
}


def extract_records_any_markup(
    spark: SparkSession,
    data_dir: str,
    *,
    container: str = PAGE_BODY_SELECTOR,
    fields: Mapping[str, str] = PAGE_OUTLINE_SELECTORS,
) -> DataFrame:
    """Extract records from stored web pages by the given selectors, tolerating malformed HTML."""
    return extract_records_leniently(
        read_pages(spark, data_dir, "pages"), container, fields
    )


def csv_typed_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the geocoder responses as CSV and read them back with an explicit schema.

    Preserves leading zeros, quotes and line breaks. Writes the CSV directory ``reply_export``.
    """
    responses = read_table(spark, data_dir, "geocoder_replies").selectExpr(
        "reply_id", "left(zipcode, 4) AS zipcode_num", "reply"
    )
    path = OutputDirectory(spark, output_dir).path("reply_export")
    write_csv(responses, path)
    return read_csv(spark, path, responses.schema, keep_empty_text=False)


def _export_houses(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    path = OutputDirectory(spark, output_dir).path("house_export")
    write_csv(nullify_non_finite(read_table(spark, data_dir, "houses")), path)
    return path


def csv_type_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Infer the column types of schemaless CSV files by scanning all values.

    If ``csv_path`` is omitted, exports the house sales to ``house_export`` and uses that as input.
    """
    csv_path = csv_path or _export_houses(spark, data_dir, output_dir)
    return profiling.infer_column_types(read_csv(spark, csv_path))


def _load_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None
) -> DataFrame:
    return profiling.with_inferred_types(
        read_csv(spark, path, keep_empty_text=False), types
    )


def csv_inferred_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV files, inferring the schema by scanning all values.

    Empty fields are read as null. ``types`` overrides inferred column types, e.g.
    ``{"zipcode": "string"}`` to preserve leading zeros. If ``csv_path`` is omitted, exports the
    house sales to ``house_export`` and uses that as input.
    """
    return _load_csv(
        spark, csv_path or _export_houses(spark, data_dir, output_dir), types
    )


def table_first_look(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = MODELLING_TABLES,
    preview_order: Mapping[str, Sequence[str]] | None = None,
    types: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Profile the given tables: shape, column types, missing values and summary statistics.

    Each table is read from ``<name>.parquet``, or from ``<name>.csv`` as in ``csv_inferred_load``
    with ``types[name]`` as overrides. Its first five rows are written to ``<name>_preview``, sorted
    by the columns in ``preview_order[name]`` (prefix with '-' for descending) or, by default, by
    all primitive-typed columns.
    """
    output = OutputDirectory(spark, output_dir)

    def profile_table(table_name: str) -> DataFrame:
        path = resolve_table_path(spark, data_dir, table_name)
        if path.endswith(".csv"):
            df = materialize(_load_csv(spark, path, (types or {}).get(table_name)))
        else:
            df = spark.read.parquet(path)
        primitive_columns = [
            column for column, data_type in df.dtypes if "<" not in data_type
        ]
        sort_exprs = [
            (
                F.asc_nulls_last(quoted(key))
                if key in primitive_columns
                else F.desc(quoted(key.removeprefix("-")))
            )
            for key in (preview_order or {}).get(table_name, primitive_columns)
        ]
        sorted_df = df.orderBy(sort_exprs) if sort_exprs else df
        output.replace(f"{table_name}_preview", sorted_df.limit(PREVIEW_ROWS))
        return profiling.profile_columns(df).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(profile_table, name) for name in tables]),
    )


def missing_cell_summary(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = MODELLING_TABLES
) -> DataFrame:
    """Summarise missing values in the model input tables."""
    return profiling.summarize_missing_cells(
        {name: read_table(spark, data_dir, name) for name in tables}
    )
