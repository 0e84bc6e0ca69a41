"""Best-fit packing of token pieces into training sequences, planned from their length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts (Krell et al.,
2021; Ding et al., 2024). The plan size is bounded by the capacity, regardless of corpus size.
"""

import bisect
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import rank_in_groups, materialize, unwrap_row, wrap_row
from tallyhouse.sources.tables import create_literal_df


class SlotRun(NamedTuple):
    """Maps a rank range of equal-length pieces to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on a histogram of piece lengths.

    Identically filled sequences are handled as one block. Each length splits at most two blocks,
    and filling a block at least halves its free space, so there are O(capacity log capacity) runs.
    """
    runs: list[SlotRun] = []
    blocks = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_sequences = blocks.pop(
                bisect.bisect_left(blocks, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_sequences, (count - rank) // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + num_used * per_sequence - 1,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            bisect.insort(
                blocks, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                bisect.insort(
                    blocks,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return runs


def pack_best_fit(
    pieces: DataFrame, capacity: int = 2048, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece using best-fit packing.

    Each piece gets the slot planned for its rank among pieces of the same length. Ranks are ordered
    by a hash of ``keys``, so tie-breaking is deterministic across clusters. Duplicate rows and rows
    with null keys get their own slots, and empty input returns no rows. Other columns pass through
    a single shuffle; existing columns with the output names are overwritten.

    Raises ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    wrapped_df = materialize(wrap_row(pieces, length=F.col("length").cast("long")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(wrapped_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    plan_df = create_literal_df(
        pieces.sparkSession,
        plan_slots(histogram, capacity),
        ", ".join(f"{name} long" for name in SlotRun._fields),
    )
    ranked_df = rank_in_groups(
        wrapped_df, "length", histogram, [F.col("row")[key] for key in keys]
    )
    slot_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    assigned_df = ranked_df.join(F.broadcast(plan_df), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    return unwrap_row(assigned_df.withColumns(slot_columns), *slot_columns)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    The output has ``sequence_id``, ``length``, ``ids``, and the pieces' ``doc_ids`` and ``offsets``.
    The offsets let a trainer mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
