"""Entry points for trade dependency jobs. Input tables: supply_rows and code_lists."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.trade import analyses
from tallyhouse.session import run_concurrently
from tallyhouse.sources.code_lists import read_sectors
from tallyhouse.sources.schemas import SECTOR_COLUMNS
from tallyhouse.sources.sharded_table import replace_sharded
from tallyhouse.sources.storage import OutputDirectory, materialize
from tallyhouse.sources.tables import read_table

# Exclude international organizations from the treemap, as that sector has no real production.
EXCLUDED_SECTORS = ("s20",)


def _read_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supply_rows")


def trade_dependency_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    excluded_sectors: Sequence[str] = EXCLUDED_SECTORS,
) -> DataFrame:
    """Build the import dependency report for each economy.

    Writes the result to ``economy_dependency``, along with the detail tables ``import_table``,
    ``sector_dependency``, ``sector_hierarchy`` and ``import_origins``. All are sharded by ``home``,
    so ``sharded_table.read_by_key`` can read a single economy's report without a full scan.
    """
    supply = _read_supply(spark, data_dir)
    totals = materialize(analyses.compute_economy_totals(supply))
    sector_dependency_df = analyses.sector_dependency(
        totals, read_sectors(spark, data_dir)
    )
    tables = {
        "economy_dependency": analyses.economy_dependency(totals),
        "import_table": analyses.import_table(supply),
        "sector_dependency": sector_dependency_df,
        "sector_hierarchy": analyses.sector_hierarchy(
            sector_dependency_df, excluded_sectors
        ),
        "import_origins": analyses.import_origins(supply),
    }
    output = OutputDirectory(spark, output_dir)
    write_actions = [
        partial(replace_sharded, tables[name], output.path(name), "home")
        for name in tables
    ]
    report, *_ = run_concurrently(spark, write_actions)
    return report


def supply_to_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the supply table to one row per flow and write ``flows``, sharded by economy."""
    path = OutputDirectory(spark, output_dir).path("flows")
    return replace_sharded(
        _read_supply(spark, data_dir), path, "home", expand=analyses.flows
    )


def import_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's import rows plus a labelled row of column totals."""
    return analyses.import_table(_read_supply(spark, data_dir))


def sector_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's production, share of the economy and import dependency."""
    totals = analyses.compute_economy_totals(_read_supply(spark, data_dir))
    return analyses.sector_dependency(totals, read_sectors(spark, data_dir))


def sector_hierarchy(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded_sectors: Sequence[str] = EXCLUDED_SECTORS,
) -> DataFrame:
    """Roll up production and import dependency from sector to group to economy, for a treemap."""
    return analyses.sector_hierarchy(
        sector_dependency(spark, data_dir), excluded_sectors
    )


def import_origins(
    spark: SparkSession, data_dir: str, *, sectors: Sequence[str] = SECTOR_COLUMNS
) -> DataFrame:
    """Rank supplier countries by import value within each economy and sector."""
    supply = _read_supply(spark, data_dir).select(*analyses.LABEL_COLUMNS, *sectors)
    return analyses.import_origins(supply)
