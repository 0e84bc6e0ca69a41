"""Deterministic sampling and train/test splits.

Each random value is a seeded hash of the row's key. Unlike with ``sample`` and ``randomSplit``,
results do not depend on row order, file layout or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.quantiles import ValueRange, find_values_at_ranks

TRAIN, TEST = "train", "test"

# A top-N query merges the top N rows of every partition in one task. This caps that task's input.
MAX_MERGED_ROWS = 200_000

_RANDOM_BITS = 53


def uniform_draw(key_cols: Sequence[str], seed: int | str, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts produce independent values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(key_hash, 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)


def train_test_split_label(
    key_cols: Sequence[str], test_share: float = 0.2, seed: int = 0
) -> Column:
    """Label each row 'test' with probability ``test_share``, otherwise 'train'."""
    return F.when(uniform_draw(key_cols, seed, "split") < test_share, TEST).otherwise(
        TRAIN
    )


def sample_exact_size(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int | str = 0
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest random values; ``key_cols`` must uniquely identify each row.
    For a large sample or table, searches for the cutoff value and filters on it to avoid a sort.
    """
    random_value = uniform_draw(key_cols, seed, "sample")
    if size * max(df.rdd.getNumPartitions(), 1) <= MAX_MERGED_ROWS:
        return df.orderBy(random_value, *key_cols).limit(size)

    row_count = df.count()
    if row_count <= size:
        return df
    values_df = df.select(F.lit(0).alias("column"), random_value.alias("value"))
    (cutoff,) = find_values_at_ranks(
        values_df, {ValueRange(0, 0.0, 1.0, row_count): [size - 1]}
    ).values()
    if cutoff.values_below + cutoff.size == size:
        return df.filter(random_value <= cutoff.low)
    tied_df = (
        df.filter(random_value == cutoff.low)
        .orderBy(*key_cols)
        .limit(size - cutoff.values_below)
    )
    return df.filter(random_value < cutoff.low).union(tied_df)


def balance_classes(
    df: DataFrame, key_cols: Sequence[str], label: str, seed: int = 0
) -> DataFrame:
    """Balance classes 0 and 1 by downsampling the majority class to the minority class size."""
    label_col = df[label]
    class_counts = dict(
        df.filter(label_col.isin(0, 1)).groupBy(label).count().collect()
    )
    minority, majority = sorted((0, 1), key=lambda value: class_counts.get(value, 0))
    downsampled_df = sample_exact_size(
        df.filter(label_col == majority), key_cols, class_counts.get(minority, 0), seed
    )
    return df.filter(label_col == minority).union(downsampled_df)
