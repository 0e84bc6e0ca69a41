"""Corpus mixing to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Tokens are aggregated per cell, where a cell is a combination of levels such as source, language and
topic. Cell sampling rates are raked until every margin meets its target, and documents are sampled
at their cell's rate. Everything runs in Spark SQL, and document text is not shuffled as long as the
cell table is small enough to broadcast.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import materialize, unwrap_row, wrap_row
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.sampling import uniform_draw

# Cell tables up to this size are raked in a single partition, without shuffles, and then broadcast.
MAX_LOCAL_CELL_BYTES = 32 << 20

_CELL_OVERHEAD_BYTES = 128
_SWEEPS_PER_JOB = 6
# Rates can diverge when a target is unreachable. Values above this cap do not affect the result.
_MAX_SAMPLING_RATE = 1e12


@dataclass(frozen=True)
class Margin:
    """A stratification dimension of the corpus, with a target weight for each of its levels.

    If ``weights`` is set, unlisted levels and nulls are excluded. Otherwise a level's weight is its
    token count raised to ``exponent``: 1 keeps the original distribution and 0 makes it uniform.
    In that case null is treated as a regular level.
    """

    name: str
    level: Column
    weights: Mapping[str, float] | None = None
    exponent: float = 0.5


def word_count(text: Column) -> Column:
    """Count words split on ASCII whitespace, as a tokenizer-free size measure. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def minhash_topic(text: Column, num_topics: int = 8) -> Column:
    """Derive a lexical topic ID in [0, ``num_topics``) for texts that have no topic label.

    The ID is based on the MinHash of words with five or more letters, so texts with more vocabulary
    overlap are more likely to share a topic. Returns null if the text has no such word.
    """
    words = F.regexp_extract_all(text, F.lit(r"\p{L}{5,}"), F.lit(0))
    min_hash = F.array_min(F.transform(words, lambda word: F.xxhash64(word)))
    return F.pmod(min_hash, F.lit(num_topics)).cast("int")


def build_corpus_margins(topic: Column) -> list[Margin]:
    """Build ``source``, ``lang`` and topic margins, weighted by the square root of token counts."""
    levels = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    return [Margin(name, level, exponent=0.5) for name, level in levels.items()]


def _level_weight(margin: Margin, level: Column, tokens: Column) -> Column:
    if margin.weights is None:
        return F.pow(tokens, margin.exponent)
    if not margin.weights or min(margin.weights.values()) < 0:
        raise ValueError(
            f"The margin {margin.name} needs weights, and none may be negative."
        )
    map_args = (
        F.lit(item)
        for name, weight in margin.weights.items()
        for item in (name, weight)
    )
    return F.try_element_at(F.create_map(*map_args), level).cast("double")


def _with_level_sum(
    cells: DataFrame, margin: Margin, value: Column, name: str, is_local: bool
) -> DataFrame:
    """Add the sum of ``value`` per level. Large tables use an aggregate and join, not a window."""
    level = F.col("cell")[margin.name]
    if is_local:
        return cells.withColumn(name, F.sum(value).over(Window.partitionBy(level)))
    keyed_df = materialize(
        cells.drop(name).withColumn("level", F.struct(level.alias("value")))
    )
    level_sums_df = keyed_df.groupBy("level").agg(F.sum(value).alias(name))
    return join_lookup(keyed_df, level_sums_df, ["level"], "inner").drop("level")


def _truncate_lineage(cells: DataFrame, is_local: bool) -> DataFrame:
    return materialize(cells).coalesce(1) if is_local else materialize(cells)


def _with_token_targets(
    cells: DataFrame, margins: Sequence[Margin], is_local: bool, token_budget: float
) -> DataFrame:
    """Filter to cells with positive weights, and add the target token count for each margin.

    A level's target is capped at its available tokens. The shortfall is redistributed across the
    other levels by weight, repeating until no additional level reaches its cap.
    """
    tokens = F.col("tokens")
    margin_indices = range(len(margins))
    for index, margin in enumerate(margins):
        cells = _with_level_sum(cells, margin, tokens, "natural", is_local)
        weight = _level_weight(margin, F.col("cell")[margin.name], F.col("natural"))
        cells = cells.withColumn(f"weight_{index}", weight)
    cells = cells.filter(
        " AND ".join(f"weight_{index} > 0" for index in margin_indices)
    )
    for index, margin in enumerate(margins):
        cells = _with_level_sum(cells, margin, tokens, f"available_{index}", is_local)
    cells = _truncate_lineage(cells, is_local)

    def compute_next_scale(index: int, scale: float) -> Column:
        weight = F.col(f"weight_{index}")
        available = F.col(f"available_{index}")
        is_below_cap = weight * scale < available
        remaining_budget = token_budget - F.sum(
            F.when(is_below_cap, 0).otherwise(tokens)
        )
        return F.greatest(
            remaining_budget / F.sum(F.when(is_below_cap, weight * tokens / available)),
            F.lit(scale),
        )

    scales, previous_scales = [0.0] * len(margins), None
    while scales != previous_scales:
        previous_scales, scales = scales, list(
            cells.agg(*map(compute_next_scale, margin_indices, scales)).first()
        )
    targets = (
        F.least(f"available_{index}", F.col(f"weight_{index}") * scale).alias(
            f"target_{index}"
        )
        for index, scale in enumerate(scales)
    )
    return cells.select("cell", "tokens", *targets)


def _rake_sampling_rates(
    cells: DataFrame,
    margins: Sequence[Margin],
    is_local: bool,
    token_budget: float,
    tolerance: float,
) -> DataFrame:
    """Rescale rates one margin at a time until all targets are met or the error stops improving."""
    expected_tokens = F.col("tokens") * F.least("rate", F.lit(1.0))
    cells = cells.withColumn("rate", F.lit(1.0))
    previous_error = float("inf")
    while True:
        for index, margin in [*enumerate(margins)] * _SWEEPS_PER_JOB:
            ratio = F.coalesce(F.try_divide(f"target_{index}", "reached"), F.lit(1.0))
            cells = _with_level_sum(
                cells, margin, expected_tokens, "reached", is_local
            ).withColumns(
                {
                    "rate": F.least(F.col("rate") * ratio, F.lit(_MAX_SAMPLING_RATE)),
                    "miss": expected_tokens * F.abs(ratio - 1)
                    + (F.col("miss") if index else 0),
                }
            )
        cells = _truncate_lineage(cells, is_local)
        error = cells.agg(F.sum("miss")).first()[0] or 0.0
        if error <= tolerance * token_budget:
            return cells
        if previous_error - error <= tolerance * token_budget / 10:
            warnings.warn(
                f"The margins conflict; the mixture misses them by {error / token_budget:.1%}."
            )
            return cells
        previous_error = error


def _draw_sample(
    documents: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    token_share: float,
    seed: int,
    tolerance: float,
) -> DataFrame:
    """Return the wrapped document rows with a sampling ``probability`` and a ``selected`` flag."""
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "Give at least one margin, and a token share above 0 and at most 1."
        )
    cell = F.struct(*(margin.level.alias(margin.name) for margin in margins))
    token_counts_df = documents.select(
        cell.alias("cell"), F.greatest(tokens, F.lit(0)).alias("tokens")
    )
    cells = materialize(
        token_counts_df.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    cell_bytes = F.octet_length(F.to_json("cell")) + _CELL_OVERHEAD_BYTES
    total_tokens, total_bytes = (
        value or 0 for value in cells.agg(F.sum("tokens"), F.sum(cell_bytes)).first()
    )
    is_local = total_bytes <= MAX_LOCAL_CELL_BYTES
    token_budget = token_share * total_tokens

    cells = _with_token_targets(
        cells.coalesce(1) if is_local else cells, margins, is_local, token_budget
    )
    rates_df = _rake_sampling_rates(
        cells, margins, is_local, token_budget, tolerance
    ).select("cell", "rate")

    joined_df = wrap_row(
        documents, cell=cell, draw=uniform_draw(["doc_id"], seed, "mixture")
    ).join(F.broadcast(rates_df) if is_local else rates_df, "cell", "left")
    probability = F.least(F.coalesce("rate", F.lit(0.0)), F.lit(1.0))
    return joined_df.withColumns(
        {"probability": probability, "selected": F.col("draw") < probability}
    )


def calibrate_mixture(
    documents: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``selected`` flag.

    In expectation, the mixture contains ``token_share`` of all ``tokens`` and deviates from the
    margin targets by at most a ``tolerance`` fraction of its tokens. Sampling is without
    replacement, so a level too small for its target is included in full. Conflicting margins emit
    a warning and produce the closest fit.

    Sampling is based on a hash of ``doc_id``, so rows with the same ID, or a null ID, share one
    random value. Null or negative token counts are treated as 0, and a cell with no tokens has
    probability 0. Empty input returns no rows. Existing columns with the output names are
    overwritten.
    """
    calibrated_df = _draw_sample(
        documents, margins, tokens, token_share, seed, tolerance
    )
    return unwrap_row(calibrated_df, "probability", "selected")


def sample_mixture(
    documents: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return the rows that ``calibrate_mixture`` would select, with the input schema unchanged."""
    return unwrap_row(
        _draw_sample(documents, margins, tokens, token_share, seed, tolerance).filter(
            "selected"
        )
    )


def mixture_report(
    calibrated_df: DataFrame, margins: Sequence[Margin], tokens: Column
) -> DataFrame:
    """Return the available, expected and selected token counts per margin and level."""
    levels = [
        F.struct(
            F.lit(margin.name).alias("margin"),
            margin.level.cast("string").alias("level"),
        )
        for margin in margins
    ]
    token_counts_df = calibrated_df.select(
        tokens.alias("tokens"),
        "probability",
        "selected",
        F.array(*levels).alias("levels"),
    )
    return (
        token_counts_df.select("*", F.inline("levels"))
        .groupBy("margin", "level")
        .agg(
            F.sum("tokens").alias("available_tokens"),
            F.sum(F.expr("tokens * probability")).alias("expected_tokens"),
            F.sum(F.expr("if(selected, tokens, 0)")).alias("selected_tokens"),
        )
    )
