"""Aggregations over race results (one row per driver and race). Strings are compared exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_race_id(results: DataFrame) -> DataFrame:
    """Cast ``season`` and ``race_round`` to strings and concatenate as ``race_id`` ('2014_2')."""
    string_cols = {
        name: results[name].cast("string") for name in ("season", "race_round")
    }
    return results.withColumns(string_cols).withColumn(
        "race_id", F.concat("season", F.lit("_"), "race_round")
    )


def _count_first_places(
    results: DataFrame, position_col: str, keys: list[str], output_col: str
) -> DataFrame:
    counts = (
        results.filter(results[position_col] == 1)
        .groupBy(*keys)
        .agg(F.count("driver").alias(output_col))
    )
    return counts.orderBy(F.desc(output_col), *keys)


def count_poles_by_circuit(results: DataFrame) -> DataFrame:
    """Count pole positions by driver and circuit, in descending order."""
    return _count_first_places(
        results, "grid", ["driver", "circuit_id"], "first_grid_count"
    )


def count_wins_by_season(results: DataFrame) -> DataFrame:
    """Count wins by season and driver, in descending order."""
    return _count_first_places(
        results, "podium", ["season", "driver"], "first_podium_count"
    )


def get_best_finishes(results: DataFrame) -> DataFrame:
    """Return each driver's best finishing position per season, latest season first."""
    best_finishes = results.groupBy("season", "driver").agg(
        F.min("podium").alias("best_podium")
    )
    return best_finishes.orderBy(best_finishes["season"].cast("int").desc(), "driver")
