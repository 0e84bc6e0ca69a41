"""DataFrame enrichment with the results of an expensive lookup function, such as a geocoder."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.storage import materialize


def enrich(
    df: DataFrame, key: str, lookup_fn: Callable[[Any], Sequence], result_schema: str
) -> DataFrame:
    """Call ``lookup_fn`` once per distinct non-null key and left-join the results to ``df``.

    The function must return one value per column of ``result_schema``. If it raises or its result
    does not match the schema, the affected rows are kept with nulls in those columns. Results are
    materialized, so reusing the returned DataFrame does not repeat the calls.
    """
    lookup_schema = StructType([df.schema[key], *StructType.fromDDL(result_schema)])
    arrow_type = pa.struct(to_arrow_schema(lookup_schema))

    def try_lookup(value: Any) -> pa.Scalar | None:
        try:
            return pa.scalar((value, *lookup_fn(value)), arrow_type)
        except Exception:
            return None

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(map(try_lookup, batch[0].to_pylist()), arrow_type)
            yield pa.RecordBatch.from_struct_array(results.drop_null())

    # Keys are small but lookups are slow, so size-based partitioning would give too few tasks.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    keys_df = df.select(key).dropna().distinct().repartition(num_partitions, key)
    lookup_df = materialize(keys_df.mapInArrow(look_up_batches, lookup_schema))
    return join_lookup(df, lookup_df, [key]).select(
        *df.columns, *lookup_schema.names[1:]
    )
