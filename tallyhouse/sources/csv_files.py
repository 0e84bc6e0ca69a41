"""Round-trip-safe CSV I/O: UTF-8, embedded quotes doubled, whitespace and newlines preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_DIALECT_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the writer would then drop from fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark always reads an unquoted empty field as null. Setting nullValue to a sentinel that never
# occurs in the data prevents quoted empty fields from being read as null too.
_UNUSED_NULL_MARKER = "\uffff\x00\uffff"


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, append: bool = False
) -> None:
    """Write a directory of CSV files, overwriting existing data unless ``append`` is set.

    Nulls are written as unquoted empty fields and empty strings as quoted ones. Without a header,
    the first column should not be free text: a leading U+FEFF is read as a byte order mark.
    """
    writer = df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **_DIALECT_OPTIONS
    )
    writer.csv(
        path, mode="append" if append else "overwrite", header=header, lineSep="\n"
    )


def get_reader_options(
    *, header: bool = True, line_breaks: bool = True, keep_empty_text: bool = True
) -> dict[str, str | bool]:
    """Return batch or streaming reader options for this CSV dialect. See ``read_csv``."""
    return {
        **_DIALECT_OPTIONS,
        "header": header,
        "enforceSchema": False,
        "multiLine": line_breaks,
        # The line separator is inferred from the first line break in a file. Without a header that
        # may be inside a field, so headerless files must use the same separator as ``write_csv``.
        **({} if header else {"lineSep": "\n"}),
        "nullValue": _UNUSED_NULL_MARKER if keep_empty_text else "",
    }


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    line_breaks: bool = True,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read CSV files with the given schema, or with all columns as strings if there is none.

    A header that does not match the schema is an error. Multiline string fields are supported, but
    limit parallelism to one task per file. With ``line_breaks=False`` files are splittable, and an
    upfront check raises if any field is multiline. With ``keep_empty_text=False`` quoted empty
    fields are read as null, like unquoted ones.
    """
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_strings = parsed_schema is None or any(
        field.dataType == StringType() for field in parsed_schema
    )
    if has_strings and not line_breaks:
        has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
        if not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty():
            raise ValueError(
                f"A field of {path} spans lines, so its files cannot be split."
            )
    options = get_reader_options(
        header=header,
        line_breaks=line_breaks and has_strings,
        keep_empty_text=keep_empty_text,
    )
    return spark.read.options(**options).csv(
        path, schema=parsed_schema, enforceSchema=parsed_schema is None
    )


def overwrite_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files that include a header, and read the result back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
