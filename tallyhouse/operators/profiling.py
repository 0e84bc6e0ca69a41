"""Data profiling, and the aggregates behind histograms, box plots and scatter plots.

Each operator processes all requested columns together rather than scanning once per column.
"""

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import double_sql, literal_array, quoted
from tallyhouse.functions.numbers import finite_or_null_sql
from tallyhouse.operators.cleaning import (
    floating_columns,
    numeric_columns,
    text_columns,
)
from tallyhouse.operators.quantiles import (
    ColumnSummary,
    exact_quantiles,
    unpivot_finite_values,
    summarize,
)
from tallyhouse.sources.tables import create_literal_df

QUARTILES = (0.25, 0.5, 0.75)

# Box plot fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

_NUMBER_TYPES = {1: "bigint", 2: "double"}
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def _count_missing(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``missing``, an array of null/NaN counts per column."""
    float_cols = floating_columns(df)
    conditions = [
        f"{quoted(name)} IS NULL"
        + (f" OR isnan({quoted(name)})" if name in float_cols else "")
        for name in df.columns
    ]
    counts_sql = ", ".join(f"count_if({condition})" for condition in conditions)
    return df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS missing")


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, kind (text or numeric) and missing value count."""
    text_cols = text_columns(df)
    kinds = ["text" if name in text_cols else "numeric" for name in df.columns]
    counts_df = _count_missing(df).selectExpr(
        "row_count", "posexplode(missing) AS (column, null_count)"
    )
    return counts_df.select(
        F.get(literal_array(df.columns, "string"), "column").alias("column_name"),
        F.expr("column + 1 AS column_position"),
        F.get(literal_array(kinds, "string"), "column").alias("kind"),
        "row_count",
        "null_count",
        F.expr("row_count - null_count AS non_null_count"),
    )


def summarize_missing_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's shape and the count and percentage of its null and NaN cells."""
    count_dfs = [
        _count_missing(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    ]
    totals_df = reduce(DataFrame.union, count_dfs).selectExpr(
        "table_name",
        "row_count",
        "size(missing) AS column_count",
        "row_count * size(missing) AS total_cells",
        "aggregate(missing, 0L, (total, cells) -> total + cells) AS null_cells",
    )
    return totals_df.selectExpr(
        "*", "try_divide(100 * null_cells, total_cells) AS null_percent"
    )


def _with_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join column names to stats keyed by ``column`` index; columns without stats get nulls."""
    names_df = create_literal_df(
        stats_df.sparkSession, enumerate(columns), "column int, column_name string"
    )
    return names_df.join(stats_df, "column", "left")


def _compute_type_stats(raw_df: DataFrame) -> DataFrame:
    """Return each non-empty column's value count, widest type and whether it casts to a number.

    ``generality`` encodes the widest type: 1 for integer, 2 for floating point and 3 for text.
    """
    columns_sql = ", ".join(map(quoted, raw_df.columns))
    values_df = raw_df.selectExpr(
        f"posexplode(array({columns_sql})) AS (column, field)"
    ).filter("field != ''")
    value = values_df["field"]
    type_rank = (
        F.when(value.rlike(_INTEGER_PATTERN), 1)
        .when(value.rlike(_NUMBER_PATTERN), 2)
        .otherwise(3)
    )
    is_castable_sql = """decode(
        generality,
        1, try_cast(field AS bigint) IS NOT NULL,
        2, abs(try_cast(field AS double)) < double('inf'),
        false
    )"""
    return (
        values_df.withColumn("generality", type_rank)
        .groupBy("column")
        .agg(
            F.max("generality").alias("generality"),
            F.count("*").alias("fields"),
            F.bool_and(F.expr(is_castable_sql)).alias("all_fit"),
        )
    )


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer each string column's type ('integer', 'floating' or 'text') from all its values."""
    return _with_column_names(_compute_type_stats(raw_df), raw_df.columns).selectExpr(
        "column_name",
        "column + 1 AS column_position",
        "decode(generality, 1, 'integer', 2, 'floating', 'text') AS inferred_kind",
        "coalesce(fields, 0) AS non_null_count",
    )


def with_inferred_types(
    raw_df: DataFrame, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast the string columns that ``infer_column_types`` finds numeric, applying any overrides.

    Casts never silently null a value: a column stays a string if any of its numbers would overflow,
    and a value that cannot be cast to its type in ``type_overrides`` raises an error.
    """
    if unknown_cols := (type_overrides or {}).keys() - set(raw_df.columns):
        raise ValueError(f"There is no column {', '.join(sorted(unknown_cols))}.")
    castable_stats = _compute_type_stats(raw_df).filter("all_fit").collect()
    target_types = {
        raw_df.columns[row.column]: _NUMBER_TYPES[row.generality]
        for row in castable_stats
    }

    def cast_or_raise(name: str, data_type: str) -> Column:
        value = F.nullif(raw_df[quoted(name)], F.lit(""))
        cast_error = F.raise_error(
            F.concat(F.lit(f"{name} is no {data_type}: "), value)
        )
        return F.when(
            value.isNotNull(), F.coalesce(value.try_cast(data_type), cast_error)
        )

    target_types.update(type_overrides or {})
    return raw_df.withColumns(
        {name: cast_or_raise(name, dtype) for name, dtype in target_types.items()}
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of finite values."""
    summaries = summarize(df, columns)
    quartiles = exact_quantiles(df, summaries, QUARTILES)
    return create_literal_df(
        df.sparkSession,
        [
            (
                name,
                stats.size,
                stats.mean,
                stats.sample_deviation,
                stats.low,
                *quartiles[name],
                stats.high,
            )
            for name, stats in summaries.items()
        ],
        """column_name string, value_count bigint, mean double, std double, min_value double,
           q25 double, q50 double, q75 double, max_value double""",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and missing value count, plus summary statistics if numeric."""
    column_types = literal_array([data_type for _, data_type in df.dtypes], "string")
    overview_df = summarize_columns(df).select(
        "column_name",
        "column_position",
        F.element_at(column_types, F.col("column_position")).alias("column_type"),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "null_count",
    )
    return overview_df.join(describe(df, numeric_columns(df)), "column_name", "left")


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles in one pass, with a relative rank error of at most ``relative_error``."""
    estimates_df = (
        unpivot_finite_values(df, columns)
        .groupBy("column")
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx(
                "value",
                [percentile / 100 for percentile in percentiles],
                round(1 / relative_error),
            ).alias("estimates"),
        )
    )
    return (
        _with_column_names(estimates_df, columns)
        .select(
            "*",
            F.posexplode(literal_array(percentiles, "int")).alias("place", "percent"),
        )
        .selectExpr(
            "column_name",
            "percent",
            "coalesce(size, 0) AS value_count",
            "estimates[place] AS estimate",
        )
    )


def _get_bin_range(summary: ColumnSummary) -> tuple[float, float]:
    """Return the range that a column's bins cover; a constant column gets a range of width 1."""
    margin = 0.5 if summary.low == summary.high else 0.0
    return summary.low - margin, summary.high + margin


def _bin_index_sql(value: str, low: str, high: str, num_bins: int) -> str:
    """Build the SQL for a value's zero-based bin index. The last bin includes its upper edge."""
    position_sql = f"try_divide(({value} - {low}) * {num_bins}, {high} - {low})"
    return (
        f"if({value} IS NULL, null, int(least(floor({position_sql}), {num_bins - 1})))"
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins."""
    summaries = enumerate(summarize(df, columns).items())
    ranges_df = create_literal_df(
        df.sparkSession,
        [
            (col_idx, name, *_get_bin_range(stats))
            for col_idx, (name, stats) in summaries
            if stats.size
        ],
        "column int, column_name string, low double, high double",
    )
    counts_df = (
        unpivot_finite_values(df, columns)
        .join(ranges_df, "column")
        .groupBy(
            "column",
            F.expr(_bin_index_sql("value", "low", "high", num_bins)).alias("bin"),
        )
        .count()
    )
    return (
        ranges_df.selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin")
        .join(counts_df, ["column", "bin"], "left")
        .selectExpr(
            "column_name", "bin", "low", "high", "coalesce(count, 0) AS value_count"
        )
    )


def compute_box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact quartiles, whiskers (min and max within the fences) and outlier counts."""
    quartiles = exact_quantiles(df, summarize(df, columns), QUARTILES)
    quartiles_df = create_literal_df(
        df.sparkSession,
        [(col_idx, name, *quartiles[name]) for col_idx, name in enumerate(columns)],
        "column int, column_name string, q1 double, median double, q3 double",
    )
    fence_offset_sql = f"{double_sql(IQR_MULTIPLIER)} * (q3 - q1)"
    inlier_sql = f"if(value BETWEEN q1 - {fence_offset_sql} AND q3 + {fence_offset_sql}, value, null) AS kept"
    whiskers_df = (
        unpivot_finite_values(df, columns)
        .join(quartiles_df, "column")
        .selectExpr("column", inlier_sql)
        .groupBy("column")
        .agg(
            F.expr("min(kept) AS whisker_low"),
            F.expr("max(kept) AS whisker_high"),
            F.expr("count_if(kept IS NULL) AS outliers"),
        )
    )
    return (
        quartiles_df.join(whiskers_df, "column", "left")
        .fillna({"outliers": 0})
        .drop("column")
    )


def compute_letter_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact quantile pairs for tails of 1/4, 1/8, 1/16, ..., as far as sample size allows."""
    summaries = summarize(df, columns)
    # Tukey's rule: stop three levels before the tail shrinks to a single value.
    max_depths = {
        name: max(summary.size.bit_length() - 4, 1)
        for name, summary in summaries.items()
        if summary.size
    }
    tail_probs = [
        0.5 ** (depth + 1)
        for depth in range(1, max(max_depths.values(), default=0) + 1)
    ]
    quantiles = exact_quantiles(df, summaries, tail_probs + [1 - p for p in tail_probs])
    return create_literal_df(
        df.sparkSession,
        [
            (
                name,
                index + 1,
                quantiles[name][index],
                quantiles[name][len(tail_probs) + index],
            )
            for name, depth in max_depths.items()
            for index in range(depth)
        ],
        "column_name string, depth int, lower_value double, upper_value double",
    )


def _aggregate_column_pairs(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    group_keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate each pair of named SQL expressions as ``a`` and ``b``, where both are non-null."""
    names = list(column_exprs)
    pairs = list(itertools.combinations(range(len(names)), 2))
    labels_df = create_literal_df(
        df.sparkSession,
        [(pair_id, names[a], names[b]) for pair_id, (a, b) in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    stack_args = ", ".join(
        f"{pair_id}, cell_{a}, cell_{b}" for pair_id, (a, b) in enumerate(pairs)
    )
    aggregated_df = (
        df.selectExpr(
            *(f"{expr} AS cell_{idx}" for idx, expr in enumerate(column_exprs.values()))
        )
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair", *group_keys)
        .agg(*agg_exprs)
    )
    return labels_df.join(aggregated_df, "pair", "left").drop("pair")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over rows where both values are finite.

    The correlation is null if either column is constant across those rows.
    """
    correlation_sql = """if(
        min(a) < max(a) AND min(b) < max(b),
        try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)),
        null
    ) AS correlation"""
    column_exprs = {name: f"double({finite_or_null_sql(name)})" for name in columns}
    agg_exprs = [F.expr("count(*) AS pair_count"), F.expr(correlation_sql)]
    return _aggregate_column_pairs(df, column_exprs, [], agg_exprs).fillna(
        {"pair_count": 0}
    )


def compute_scatter_matrix(
    df: DataFrame, columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Count rows per non-empty 2D bin for each column pair, using the same bins as histograms."""
    bin_exprs = dict.fromkeys(columns, "int(null)")
    for name, summary in summarize(df, columns).items():
        if summary.size:
            bin_exprs[name] = _bin_index_sql(
                finite_or_null_sql(name),
                *map(double_sql, _get_bin_range(summary)),
                num_bins,
            )
    counts_df = _aggregate_column_pairs(
        df, bin_exprs, ["a", "b"], [F.expr("count(*) AS row_count")]
    )
    return counts_df.dropna().withColumnsRenamed({"a": "bin_a", "b": "bin_b"})
