"""Import dependency from stacked input-output tables, for all economies in one query plan.

Each row of ``supply`` holds what sector ``sector_code`` of ``country`` supplies to the economy
``home``. Every non-label column is a using sector. Rows are selected by code, never by position.
Values are aggregated in wide format, and only the aggregates are unpivoted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import literal_array, quoted
from tallyhouse.functions.numbers import finite_or_null_sql
from tallyhouse.operators.numbering import with_group_row_number

LABEL_COLUMNS = ("home", "sector_code", "sector_name", "country")

# Accounting rows have country 'TOT'; the one with sector code 'GO' (gross output) holds production.
_IS_IMPORT_SQL = "country NOT IN (home, 'TOT')"
_IS_PRODUCTION_SQL = "country = 'TOT' AND sector_code = 'GO'"

TOTAL_LABEL = "import"
AMOUNT_UNIT = "millions of US$"


def get_sector_columns(supply: DataFrame) -> list[str]:
    """Return the names of the sector amount columns, i.e. all non-label columns."""
    return [name for name in supply.columns if name not in LABEL_COLUMNS]


def _unpivot_sectors(
    wide_df: DataFrame, keys: list[str], value_column: str
) -> DataFrame:
    return wide_df.unpivot(
        keys,
        list(map(quoted, get_sector_columns(wide_df))),
        "using_sector",
        value_column,
    )


def _sum_imports_sql(sector: str) -> str:
    return f"coalesce(sum({finite_or_null_sql(sector)}) FILTER (WHERE is_import), 0)"


def _aggregate_imports(supply: DataFrame, *keys: str) -> DataFrame:
    """Sum each sector's finite import values per group, in wide format."""
    sum_exprs = [
        F.expr(f"{_sum_imports_sql(name)} AS {quoted(name)}")
        for name in get_sector_columns(supply)
    ]
    return (
        supply.selectExpr("*", f"{_IS_IMPORT_SQL} AS is_import")
        .groupBy(*keys)
        .agg(*sum_exprs)
    )


def flows(supply: DataFrame) -> DataFrame:
    """Unpivot the sector columns into ``using_sector`` and ``amount``, leaving values unchanged."""
    return _unpivot_sectors(supply, ["home", "country", "sector_code"], "amount")


def import_table(supply: DataFrame) -> DataFrame:
    """Filter to import rows and append a row of column totals for each economy."""
    total_labels = {
        name: F.lit(TOTAL_LABEL) for name in LABEL_COLUMNS if name != "home"
    }
    return supply.filter(_IS_IMPORT_SQL).unionByName(
        _aggregate_imports(supply, "home").withColumns(total_labels)
    )


def compute_economy_totals(supply: DataFrame) -> DataFrame:
    """Aggregate to one row per economy, the input for all dependency metrics.

    ``sectors`` lists each ``sector_code`` with its ``imports`` and ``production``. ``total_import``
    and ``total_production`` are rounded half to even; the latter is null without a production row.
    """
    sectors = get_sector_columns(supply)
    production_exprs = (
        f"max({finite_or_null_sql(name)}) FILTER (WHERE is_production)"
        for name in sectors
    )
    aggregated_df = (
        supply.selectExpr(
            "*",
            f"{_IS_IMPORT_SQL} AS is_import",
            f"{_IS_PRODUCTION_SQL} AS is_production",
        )
        .groupBy("home")
        .agg(
            F.expr(f"array({', '.join(map(_sum_imports_sql, sectors))}) AS imports"),
            F.expr(
                f"if(any(is_production), array({', '.join(production_exprs)}), null) AS production"
            ),
        )
    )
    sum_lambda_sql = "(total, cell) -> total + coalesce(cell, 0)"
    return aggregated_df.withColumn(
        "sector_code", literal_array(sectors, "string")
    ).selectExpr(
        "home",
        f"rint(aggregate(imports, 0D, {sum_lambda_sql})) AS total_import",
        f"rint(aggregate(production, 0D, {sum_lambda_sql})) AS total_production",
        "arrays_zip(sector_code, imports, production) AS sectors",
    )


def economy_dependency(totals: DataFrame) -> DataFrame:
    """Compute imports as a percentage of production per economy, from ``compute_economy_totals``."""
    percent_sql = "try_divide(100 * total_import, total_production)"
    production_sql = "try_cast(total_production AS bigint)"
    return totals.selectExpr(
        "home",
        "try_cast(total_import AS bigint) AS total_import",
        f"{production_sql} AS total_production",
        f"try_cast(rint({percent_sql}) AS bigint) AS total_country_dependency",
        f"bround({percent_sql}, 1) AS map_dependency",
        f"concat(format_number({production_sql}, 0), ' {AMOUNT_UNIT}') AS production_text",
    )


def sector_dependency(totals: DataFrame, sector_lookup: DataFrame) -> DataFrame:
    """Compute production, imports, dependency and production share for each sector in the lookup."""
    return (
        totals.filter("total_production IS NOT NULL")
        .selectExpr("home", "total_production", "inline(sectors)")
        .join(sector_lookup, "sector_code")
        .selectExpr(
            "home",
            *sector_lookup.columns,
            "production",
            "imports",
            "bround(try_divide(100 * imports, production), 2) AS import_dependency",
            "try_divide(production, total_production) AS sector_share",
        )
    )


def sector_hierarchy(
    dependency_df: DataFrame, excluded_sectors: Sequence[str]
) -> DataFrame:
    """Roll up production and production-weighted dependency from sector to group to economy."""
    levels = ["home", "aggregate_sector_name", "sector_name"]
    return (
        dependency_df.filter(
            (F.col("production") > 0)
            & ~F.col("sector_code").isin(list(excluded_sectors))
        )
        .groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(
            F.expr(
                "2 - grouping(aggregate_sector_name) - grouping(sector_name) AS depth"
            ),
            F.expr(
                "sum(production * import_dependency) / sum(production) AS import_dependency"
            ),
            F.expr("sum(production) AS production"),
        )
        .select("home", "depth", *levels[1:], "production", "import_dependency")
    )


def import_origins(supply: DataFrame) -> DataFrame:
    """Rank supplier countries by descending import value within each economy and using sector."""
    foreign_df = supply.filter(_IS_IMPORT_SQL)
    imports_df = _unpivot_sectors(
        _aggregate_imports(foreign_df, "home", "country"),
        ["home", "country"],
        "imports",
    )
    (max_group_size,) = foreign_df.groupBy("home").count().agg(F.max("count")).first()
    ranked_df = with_group_row_number(
        imports_df,
        ["home", "using_sector"],
        [F.desc("imports"), "country"],
        "origin_rank",
        largest_group=max_group_size or 0,
    )
    return ranked_df.selectExpr(
        "home", "using_sector", "country", "imports", "int(origin_rank) AS origin_rank"
    )
