"""Helpers for quoting identifiers and building literal expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that names such as ``C10-C12`` work."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(number: float) -> str:
    """Format a number as a SQL double expression without losing precision."""
    return f"double('{float(number)!r}')"


def literal_map(mapping: Mapping[str, float], value_type: str) -> Column:
    """Build a map literal from a single JSON string, avoiding a JVM call per entry."""
    return F.from_json(F.lit(json.dumps(dict(mapping))), f"map<string, {value_type}>")


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
