"""Ordinal and one-hot encoding of categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.literals import literal_array, literal_map, quoted
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.sources.storage import create_scratch_dir
from tallyhouse.sources.tables import create_literal_df

UNKNOWN_ORDINAL = -1

# Maximum number of levels to inline in the query plan as literals. Larger lookups use a join.
MAX_INLINE_LEVELS = 1_000


def encode_ordinals(
    df: DataFrame, mappings: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Ordinal-encode each column using its mapping. Null and unknown levels become -1."""

    def encode_column(name: str) -> Column:
        ordinal = F.try_element_at(literal_map(mappings[name], "int"), df[quoted(name)])
        return F.coalesce(ordinal, F.lit(UNKNOWN_ORDINAL))

    return df.withColumns({name: encode_column(name) for name in mappings})


def look_up_levels(
    df: DataFrame,
    columns: Sequence[str],
    levels_df: DataFrame,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Look up ``value_col`` for each column's level and add the results as an array column.

    ``levels_df`` has one row per ``column_name`` and ``level``. Null and unknown levels are omitted.
    """
    levels_df = levels_df.select("column_name", "level", value_col)
    inline_levels = levels_df.head(MAX_INLINE_LEVELS + 1)
    if len(inline_levels) <= MAX_INLINE_LEVELS:
        value_type = levels_df.schema[value_col].dataType.simpleString()
        lookup_exprs = []
        for column in columns:
            lookup = {
                row.level: row[value_col]
                for row in inline_levels
                if row.column_name == column
            }
            lookup_exprs.append(
                F.try_element_at(literal_map(lookup, value_type), df[quoted(column)])
            )
        return df.withColumn(output_col, F.array_compact(F.array(*lookup_exprs)))

    temp_cols = [f"_{value_col}_{i}" for i in range(len(columns))]
    original_cols = list(map(quoted, df.columns))
    for column, temp_col in zip(columns, temp_cols):
        lookup = levels_df.filter(F.col("column_name") == column).drop("column_name")
        df = df.join(lookup.toDF(column, temp_col), column, "left")
    return df.select(
        *original_cols, F.array_compact(F.array(*temp_cols)).alias(output_col)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from the levels of categorical columns to their one-hot vector indices.

    ``table`` has ``column_name``, ``level`` and ``slot``. The slot is the zero-based vector index,
    assigned by column and then by level in code-point order.
    """

    columns: Sequence[str]
    table: DataFrame
    width: int

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Index all columns' non-null levels in the same pass, with no minimum frequency."""
        columns_sql = ", ".join(map(quoted, columns))
        unpivoted_df = df.selectExpr(
            f"posexplode(array({columns_sql})) AS (column, level)"
        )
        levels_df = unpivoted_df.dropna().distinct()
        inline_levels = sorted(levels_df.head(MAX_INLINE_LEVELS + 1))
        if len(inline_levels) <= MAX_INLINE_LEVELS:
            slots = [
                (columns[i], level, slot)
                for slot, (i, level) in enumerate(inline_levels)
            ]
            schema = "column_name string, level string, slot int"
            return cls(
                columns, create_literal_df(df.sparkSession, slots, schema), len(slots)
            )

        table = with_row_number(levels_df, ["column", "level"], "number").select(
            F.get(literal_array(columns, "string"), "column").alias("column_name"),
            "level",
            F.expr("int(number - 1) AS slot"),
        )
        return cls(columns, table, table.count())

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Restore a vocabulary from its saved ``table``."""
        ranges_df = table.groupBy("column_name").agg(
            F.min("slot").alias("start"), F.count("*")
        )
        ranges = sorted(ranges_df.collect(), key=lambda row: row.start)
        return cls(
            [name for name, _, _ in ranges], table, sum(size for _, _, size in ranges)
        )

    def with_hot_slots(self, df: DataFrame, output_col: str = "hot_slots") -> DataFrame:
        """Add a sorted array of the active one-hot indices, omitting null and unseen levels."""
        return look_up_levels(df, self.columns, self.table, "slot", output_col)

    def flag_text(self, hot_slots: Column | str) -> Column:
        """Convert sorted one-hot indices to a bit string with one '0' or '1' per slot."""
        prefix = F.aggregate(
            hot_slots,
            F.lit(""),
            lambda acc, slot: F.concat(F.rpad(acc, slot, "0"), F.lit("1")),
        )
        return F.rpad(prefix, self.width, "0")

    def with_flags(self, df: DataFrame, output_col: str = "flags") -> DataFrame:
        """Add the one-hot encoding as a dense array of 0s and 1s."""
        digits = F.slice(F.split(self.flag_text(output_col), ""), 1, self.width)
        return self.with_hot_slots(df, output_col).withColumn(
            output_col, digits.cast("array<int>")
        )

    def with_vector(
        self, df: DataFrame, numeric_cols: Sequence[str], output_col: str = "features"
    ) -> DataFrame:
        """Add a sparse vector of the one-hot features followed by the non-null ``numeric_cols``.

        The cost is independent of the number of levels. Spark has no SQL function that builds a
        sparse vector, so the underlying struct is written to Parquet and read back as ``VectorUDT``.
        Materializing the rows also avoids computing them separately for training and scoring.
        """
        indices_sql = ", ".join(str(self.width + i) for i in range(len(numeric_cols)))
        values_sql = ", ".join(f"double({quoted(column)})" for column in numeric_cols)
        vector_sql = f"""struct(
            0Y AS type,
            {self.width + len(numeric_cols)} AS size,
            concat({quoted(output_col)}, array({indices_sql})) AS indices,
            concat(array_repeat(1D, size({quoted(output_col)})), array({values_sql})) AS values
        )"""
        encoded_df = self.with_hot_slots(df, output_col).withColumn(
            output_col, F.expr(vector_sql)
        )
        path = f"{create_scratch_dir(df.sparkSession)}/vectors"
        encoded_df.write.parquet(path)
        fields = [
            StructField(output_col, VectorUDT()) if f.name == output_col else f
            for f in encoded_df.schema
        ]
        return df.sparkSession.read.schema(StructType(fields)).parquet(path)
