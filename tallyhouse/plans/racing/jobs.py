"""Entry points for racing jobs. Input table: race_results."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.racing import analyses
from tallyhouse.sources.tables import read_table

RESULTS_VIEW = "race_results_keyed"


def race_results_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every result a race key, and offer the rows to SQL as ``race_results_keyed``."""
    results = analyses.with_race_id(read_table(spark, data_dir, "race_results"))
    results.createOrReplaceTempView(RESULTS_VIEW)
    return results


def race_poles_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pole positions by driver and circuit, in descending order."""
    return analyses.count_poles_by_circuit(race_results_keyed(spark, data_dir))


def race_wins_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins by season and driver, in descending order."""
    return analyses.count_wins_by_season(race_results_keyed(spark, data_dir))


def race_best_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's best finishing position per season, latest season first."""
    return analyses.get_best_finishes(race_results_keyed(spark, data_dir))
