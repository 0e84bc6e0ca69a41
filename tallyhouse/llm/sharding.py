"""Size-balanced sharding using a fixed number of virtual slots.

Records are hashed to stable slots. A small versioned map assigns each slot to a shard, so
rebalancing or adding a shard updates a few entries and moves only the records in those slots.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import rank_in_groups, unwrap_row, wrap_row
from tallyhouse.llm.texts import text_bytes
from tallyhouse.sources.storage import list_completed_subdirs, create_scratch_dir
from tallyhouse.sources.tables import create_literal_df

_SLOT_MAP_SCHEMA = (
    "version int, shard_count int, shards array<int>, split_groups array<long>"
)
# Identical texts stay colocated unless a shard would exceed the mean size by this fraction.
_MAX_IMBALANCE = 0.05


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with the skewed groups that are salted across slots."""

    version: int
    shard_count: int
    shards: list[int]
    split_groups: list[int]


def with_size_and_hash(documents: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 byte length plus a separator) and ``group_hash`` (hash of the text).

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    size = F.length(text_bytes()).cast("long") + 1
    return documents.withColumns({"size": size, "group_hash": F.xxhash64(text_bytes())})


def _virtual_slot(slot_count: int, split_groups: list[int]) -> Column:
    group_hash = F.col("group_hash")
    slot_hash = F.when(
        group_hash.isin(split_groups), F.xxhash64(group_hash, "doc_id")
    ).otherwise(group_hash)
    return F.pmod(slot_hash, F.lit(slot_count)).cast("int")


def _compute_slot_sizes(
    records: DataFrame, slot_count: int, split_groups: list[int]
) -> np.ndarray:
    slot_sizes = np.zeros(slot_count, np.int64)
    slot_sizes_df = records.groupBy(_virtual_slot(slot_count, split_groups)).sum("size")
    for slot, size in slot_sizes_df.collect():
        slot_sizes[slot] = size
    return slot_sizes


def _find_skewed_groups(
    records: DataFrame,
    slot_sizes: np.ndarray,
    split_groups: list[int],
    max_bytes: float,
) -> set[int]:
    """Return hashes of multi-record groups over ``max_bytes``, checking only oversized slots."""
    oversized_slots = np.flatnonzero(slot_sizes > max_bytes).tolist()
    candidates_df = records.filter(
        _virtual_slot(len(slot_sizes), split_groups).isin(oversized_slots)
    )
    is_skewed = F.expr(f"sum(size) > {int(max_bytes)} AND count(*) > 1").alias("heavy")
    groups_df = candidates_df.groupBy("group_hash").agg(is_skewed)
    return {group_hash for group_hash, _ in groups_df.filter("heavy").collect()}


def rebalance(
    shards: np.ndarray, slot_sizes: np.ndarray, shard_count: int, tolerance: float
) -> np.ndarray:
    """Reassign slots until shard loads are within ``tolerance`` of the mean or no move helps.

    Slots without a valid shard are assigned to the least loaded shard, largest first. Each
    iteration then moves one slot to the least loaded shard from the most loaded shard that can
    reduce the gap between the two.
    """
    shards = shards.copy()
    is_assigned = (shards >= 0) & (shards < shard_count)
    loads = np.zeros(shard_count, np.int64)
    np.add.at(loads, shards[is_assigned], slot_sizes[is_assigned])
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_sizes[slot]
    ):
        shards[slot] = loads.argmin() if slot_sizes[slot] else slot % shard_count
        loads[shards[slot]] += slot_sizes[slot]

    mean_load = loads.mean()
    while np.abs(loads - mean_load).max() > tolerance * mean_load:
        target_shard = loads.argmin()
        movable_slots = np.flatnonzero(
            (slot_sizes > 0) & (slot_sizes < loads[shards] - loads[target_shard])
        )
        if not len(movable_slots):
            break
        source_loads = loads[shards[movable_slots]]
        ideal_sizes = np.minimum(
            source_loads - mean_load, mean_load - loads[target_shard]
        )
        slot = movable_slots[
            np.lexsort(
                (np.abs(slot_sizes[movable_slots] - ideal_sizes), -source_loads)
            )[0]
        ]
        loads[shards[slot]] -= slot_sizes[slot]
        loads[target_shard] += slot_sizes[slot]
        shards[slot] = target_shard
    return shards


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (the latest by default), or return None if it does not exist."""
    version_dirs = [
        name for name in list_completed_subdirs(spark, map_dir) if name.isdigit()
    ]
    matches = [name for name in version_dirs if version in (None, int(name))]
    if not matches:
        return None
    return SlotMap(
        *spark.read.schema(_SLOT_MAP_SCHEMA).parquet(f"{map_dir}/{matches[-1]}").first()
    )


def plan_shards(
    records: DataFrame,
    shard_count: int,
    map_dir: str | None = None,
    slot_count: int = 4096,
    tolerance: float = 0.005,
) -> SlotMap:
    """Balance records across shards and save the slot map as the next version in ``map_dir``.

    ``records`` must have the columns added by ``with_size_and_hash``. The latest saved map keeps
    its slot count and is changed only as much as balancing requires; if nothing changes, no new
    version is written. Identical texts share a slot unless that leaves a shard more than 5% above
    the mean size, in which case the largest groups are salted by ``doc_id``. Ties resolve to the
    lowest slot and shard. For empty input, slots are assigned round-robin.
    """
    spark = records.sparkSession
    map_dir = map_dir or create_scratch_dir(spark)
    old_map = load_slot_map(spark, map_dir) or SlotMap(0, 0, [-1] * slot_count, [])
    slot_count = len(old_map.shards)
    split_groups = old_map.split_groups
    if not 1 <= shard_count <= slot_count:
        raise ValueError(f"There must be from 1 to {slot_count} shards.")

    slot_sizes = _compute_slot_sizes(records, slot_count, split_groups)
    mean_load = int(slot_sizes.sum()) / shard_count
    for max_bytes in (mean_load, _MAX_IMBALANCE * mean_load):
        if skewed_groups := _find_skewed_groups(
            records, slot_sizes, split_groups, max_bytes
        ):
            split_groups = sorted(skewed_groups.union(split_groups))
            slot_sizes = _compute_slot_sizes(records, slot_count, split_groups)
        shards = rebalance(
            np.array(old_map.shards), slot_sizes, shard_count, tolerance
        ).tolist()
        if np.bincount(shards, slot_sizes).max() <= (1 + _MAX_IMBALANCE) * mean_load:
            break

    if old_map == SlotMap(old_map.version, shard_count, shards, split_groups):
        return old_map
    fields = (old_map.version + 1, shard_count, shards, split_groups)
    create_literal_df(spark, [fields], _SLOT_MAP_SCHEMA).write.parquet(
        f"{map_dir}/{old_map.version + 1:08d}", mode="append"
    )
    return SlotMap(*fields)


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to the output of ``with_size_and_hash`` without a shuffle.

    Every row is assigned, including duplicates, null IDs and rows added after the map was built.
    """
    slot_map_df = create_literal_df(
        records.sparkSession, enumerate(slot_map.shards), "virtual_slot int, shard int"
    )
    slotted_df = wrap_row(
        records, virtual_slot=_virtual_slot(len(slot_map.shards), slot_map.split_groups)
    )
    return unwrap_row(
        slotted_df.join(F.broadcast(slot_map_df), "virtual_slot"),
        "virtual_slot",
        "shard",
    )


def with_shard_positions(sharded_df: DataFrame) -> DataFrame:
    """Add ``position``, a gapless zero-based index per shard that keeps each slot contiguous.

    Avoids processing a whole shard in a single task. The input is scanned three times, so
    materialize it first if it is expensive to compute.
    """
    slot_row_counts = sorted(
        sharded_df.groupBy("virtual_slot", "shard").count().collect()
    )
    shard_row_counts: dict[int, int] = {}
    slot_offsets = []
    for slot, shard, count in slot_row_counts:
        slot_offsets.append((slot, shard_row_counts.get(shard, 0)))
        shard_row_counts[shard] = shard_row_counts.get(shard, 0) + count

    ranked_df = rank_in_groups(
        wrap_row(sharded_df, slot=F.col("virtual_slot").cast("long")),
        "slot",
        {slot: count for slot, _, count in slot_row_counts},
        [F.col("row.doc_id"), F.col("row.group_hash")],
    )
    offsets_df = F.broadcast(
        create_literal_df(
            sharded_df.sparkSession, slot_offsets, "slot long, start long"
        )
    )
    numbered_df = ranked_df.join(offsets_df, "slot").withColumn(
        "position", F.expr("start + rank")
    )
    return unwrap_row(numbered_df, "position")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file covering only a few slots."""
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(path, partitionBy="shard")


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records whose shard differs between two slot maps, with their ``old_shard``.

    ``records`` must have the columns added by ``with_size_and_hash``.
    """
    old_assignments_df = assign_shards(records, old_map).withColumn(
        "old_shard", F.col("shard")
    )
    return assign_shards(old_assignments_df, new_map).filter("shard != old_shard")
