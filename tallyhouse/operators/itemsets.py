"""Frequent itemset mining, association rules and rule-based item suggestions.

Itemsets are mined level by level using Count Distribution (Agrawal and Shafer, 1996): each task
counts the same candidates in its own partition of baskets and only the counts are shuffled, so
popular items do not cause skew. Candidates, itemsets and rules are kept in DataFrames and matched
against the baskets in bounded-size chunks, regardless of how many there are.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.encoding import Vocabulary
from tallyhouse.operators.joins import first_per_key
from tallyhouse.sources.layout import estimate_partition_count
from tallyhouse.sources.storage import materialize, create_scratch_dir

# Approximate number of candidates or rules sent to the tasks per pass over the baskets.
CHUNK_ROWS = 200_000

_ITEMSETS_PER_BATCH = 1024
_MATCHES_PER_STEP = 1_000_000
_WORD_BITS = 64
_RULE_ORDER = ("doubt", "fine_doubt", "antecedents")
_SUGGESTION_ORDER = ("doubt", "fine_doubt", "item")


def build_baskets(df: DataFrame, keys: Sequence[str], item_col: str) -> DataFrame:
    """Collect each basket's sorted, distinct ``items``, ignoring rows with a null key or item.

    Sets are partially aggregated before the shuffle, and their size is bounded by the item catalogue.
    """
    items = F.sort_array(F.collect_set(item_col)).alias("items")
    return df.dropna(subset=[*keys, item_col]).groupBy(*keys).agg(items)


def basket_flags(
    df: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Return each basket's sorted ``items`` and a ``flags`` bit string over the vocabulary."""
    (item_col,) = vocabulary.columns
    slots_df = vocabulary.table.select(F.col("level").alias(item_col), "slot")
    items = F.sort_array(F.collect_set(item_col)).alias("items")
    flags = vocabulary.flag_text(F.sort_array(F.collect_set("slot"))).alias("flags")
    return df.join(slots_df, item_col).groupBy(*keys).agg(items, flags)


def _iter_hash_chunks(materialized_df: DataFrame, key: str) -> Iterator[pa.Table]:
    """Yield bounded-size Arrow tables, hash-partitioned on a high-cardinality ``key``."""
    num_chunks = math.ceil(materialized_df.count() / CHUNK_ROWS)
    for i in range(num_chunks):
        if chunk := materialized_df.filter(
            F.pmod(F.xxhash64(key), F.lit(num_chunks)) == i
        ).toArrow():
            yield chunk.combine_chunks()


def _encode_itemsets(itemsets: pa.ListArray, items: pa.Array) -> np.ndarray:
    """Encode each itemset as a row of indices into ``items``, padded by repeating its last item."""
    indices = pc.index_in(itemsets.values, items).to_numpy()
    offsets = itemsets.offsets.to_numpy()
    positions = np.arange(np.diff(offsets).max())
    return indices[np.minimum(offsets[:-1, None] + positions, offsets[1:, None] - 1)]


def _build_item_bitmaps(baskets: pa.ListArray, items: pa.Array) -> np.ndarray:
    """Build a bitmap for each item, with one bit per basket."""
    item_indices = (
        pc.index_in(baskets.flatten(), items).fill_null(len(items)).to_numpy()
    )
    basket_indices = pc.list_parent_indices(baskets).to_numpy().astype(np.uint64)
    word_indices, bit_offsets = np.divmod(basket_indices, np.uint64(_WORD_BITS))
    bitmaps = np.zeros((len(items) + 1, len(baskets) // _WORD_BITS + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (item_indices, word_indices), np.uint64(1) << bit_offsets)
    return bitmaps


def _count_support(baskets: DataFrame, candidates: pa.ListArray) -> DataFrame:
    """Count the baskets containing each candidate in one pass, by intersecting item bitmaps."""
    items = candidates.values.unique()
    encoded = _encode_itemsets(candidates, items)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(encoded), np.int64)
        for batch in batches:
            bitmaps = _build_item_bitmaps(batch["items"], items)
            for start in range(0, len(encoded), _ITEMSETS_PER_BATCH):
                block = slice(start, start + _ITEMSETS_PER_BATCH)
                intersection = np.bitwise_and.reduce(bitmaps[encoded[block].T])
                counts[block] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
        yield pa.record_batch({"items": candidates, "baskets": counts}).filter(
            counts > 0
        )

    partial_counts_df = baskets.mapInArrow(
        count_partition, "items array<string>, baskets long"
    )
    return partial_counts_df.groupBy("items").agg(
        F.sum("baskets").alias("basket_count")
    )


def _generate_candidates(level_df: DataFrame) -> DataFrame:
    """Generate next-level candidates by joining itemsets that differ only in their last item."""
    split_df = level_df.selectExpr(
        "slice(items, 1, size(items) - 1)", "element_at(items, -1)"
    )
    pairs_df = split_df.toDF("prefix", "first").join(
        split_df.toDF("prefix", "second"), "prefix"
    )
    return pairs_df.filter("first < second").selectExpr(
        "concat(prefix, array(first, second)) AS items"
    )


def frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Find all itemsets, of any size, whose support is at least ``min_support``.

    The result has the sorted ``items``, their ``basket_count`` and their ``support``. The threshold
    is applied as an exact fraction.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    spark = baskets.sparkSession
    baskets = materialize(baskets.select("items"))
    num_baskets = baskets.count()
    is_frequent = (
        f"basket_count >= {math.ceil(Fraction(str(min_support)) * num_baskets)}"
    )

    singletons_df = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    singletons_df = singletons_df.selectExpr(
        "array(item) AS items", "count AS basket_count"
    )
    frequent_df = level_df = materialize(singletons_df.filter(is_frequent))
    while True:
        scratch_dir = None
        for chunk in _iter_hash_chunks(
            materialize(_generate_candidates(level_df)), "items"
        ):
            scratch_dir = scratch_dir or create_scratch_dir(spark)
            counts_df = _count_support(baskets, chunk["items"].chunk(0))
            counts_df.filter(is_frequent).write.parquet(scratch_dir, mode="append")
        if scratch_dir is None:
            return frequent_df.withColumn(
                "support", F.col("basket_count") / num_baskets
            )
        level_df = spark.read.schema(frequent_df.schema).parquet(scratch_dir)
        frequent_df = frequent_df.union(level_df)


def _generate_confident_rules(
    itemsets_df: DataFrame, min_confidence: float
) -> DataFrame:
    splits_df = itemsets_df.selectExpr(
        "*", "explode(sequence(1L, shiftleft(1L, size(items)) - 1)) AS left_side"
    ).selectExpr(
        "filter(items, (item, place) -> getbit(left_side, place) = 1) AS antecedents",
        "filter(items, (item, place) -> getbit(left_side, place) = 0) AS consequents",
        "basket_count",
        "support",
    )
    antecedents_df = itemsets_df.selectExpr(
        "items AS antecedents",
        "basket_count AS antecedent_count",
        "support AS antecedent_support",
    )
    # Itemsets are never empty, so the inner join on consequents also drops splits that have none.
    consequents_df = itemsets_df.selectExpr(
        "items AS consequents", "support AS consequent_support"
    )
    threshold = Fraction(str(min_confidence))
    return (
        splits_df.join(antecedents_df, "antecedents")
        .filter(
            f"basket_count * {threshold.denominator}BD >= antecedent_count * {threshold.numerator}BD"
        )
        .join(consequents_df, "consequents")
        .withColumn("confidence", F.expr("basket_count / antecedent_count"))
        .withColumn("lift", F.expr("confidence / consequent_support"))
    )


def association_rules(itemsets_df: DataFrame, min_confidence: float) -> DataFrame:
    """Generate all rules that meet ``min_confidence`` from the output of ``frequent_itemsets``.

    Both sides of a rule may have multiple items, whereas MLlib's rules have a single consequent.
    """
    return _generate_confident_rules(itemsets_df, min_confidence).selectExpr(
        "antecedents",
        "consequents",
        "antecedent_support",
        "consequent_support",
        "support",
        "confidence",
        "lift",
        "support - antecedent_support * consequent_support AS leverage",
        "nvl(try_divide(1 - consequent_support, 1 - confidence), double('inf')) AS conviction",
    )


def _match_best_rules(baskets: DataFrame, rules: pa.Table, schema: str) -> DataFrame:
    """Return the best matching rule for each basket and each item not already in that basket.

    ``suggestion_rank`` is computed within each task, on a bounded number of matches at a time.
    """
    (rules,) = rules.sort_by(
        [(name, "ascending") for name in ("item", *_RULE_ORDER)]
    ).to_batches()
    items = pa.concat_arrays([rules["needed"].values, rules["item"]]).unique()
    consequents = pc.index_in(rules["item"], items).to_numpy()
    antecedents, rules = _encode_itemsets(rules["needed"], items), rules.drop_columns(
        "needed"
    )
    rule_order = pc.sort_indices(
        rules, [(name, "ascending") for name in _SUGGESTION_ORDER]
    )
    rule_ranks = np.argsort(rule_order.to_numpy())

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_boundaries = np.flatnonzero(np.diff(consequents)) + 1
        offsets = sorted(
            {*item_boundaries, *range(0, len(rules), _ITEMSETS_PER_BATCH), len(rules)}
        )
        batch_size = math.ceil(_MATCHES_PER_STEP / (len(item_boundaries) + 1))
        for batch in (
            b.slice(i, batch_size)
            for b in batches
            for i in range(0, len(b), batch_size)
        ):
            bitmaps = _build_item_bitmaps(batch["items"], items)
            keys = batch.drop_columns("items")
            covered, matches = bitmaps.copy(), []
            for start, stop in itertools.pairwise(offsets):
                satisfied = np.bitwise_and.reduce(bitmaps[antecedents[start:stop].T])
                cumulative = np.bitwise_or.accumulate(
                    np.vstack([covered[consequents[start]], satisfied])
                )
                covered[consequents[start]], first_match = (
                    cumulative[-1],
                    satisfied & ~cumulative[:-1],
                )
                rule_idx, basket_idx = np.unpackbits(
                    first_match.view(np.uint8), 1, bitorder="little"
                ).nonzero()
                matches.append((start + rule_idx, basket_idx))
            rule_idx, basket_idx = np.hstack(matches)
            order = np.argsort(basket_idx * len(rules) + rule_ranks[rule_idx])
            rule_idx = rule_idx[order]
            basket_idx = basket_idx[order]
            rank = (
                np.arange(len(basket_idx)) - np.searchsorted(basket_idx, basket_idx) + 1
            ).astype(np.int32)
            yield pa.record_batch(
                [*keys.take(basket_idx).columns, *rules.take(rule_idx).columns, rank],
                [*keys.column_names, *rules.column_names, "suggestion_rank"],
            )

    return baskets.mapInArrow(match_partition, f"{schema}, suggestion_rank int")


def _match_best_rules_chunked(
    baskets: DataFrame, rules_df: DataFrame, schema: str
) -> DataFrame:
    """Run ``_match_best_rules`` on each chunk of rules, then deduplicate and re-rank the matches."""
    keys = baskets.drop("items").columns
    scratch_dir = create_scratch_dir(baskets.sparkSession)
    for chunk in _iter_hash_chunks(rules_df, "needed"):
        chunk_matches_df = _match_best_rules(baskets, chunk, schema).drop(
            "suggestion_rank"
        )
        chunk_matches_df.write.parquet(scratch_dir, mode="append")

    matches_df = baskets.sparkSession.read.schema(schema).parquet(scratch_dir)
    matches_df = matches_df.repartition(estimate_partition_count(matches_df), *keys)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*_SUGGESTION_ORDER))
    return first_per_key(matches_df, [*keys, "item"], _RULE_ORDER).withColumn(
        "suggestion_rank", rank
    )


def suggest_items(
    baskets: DataFrame,
    itemsets_df: DataFrame,
    min_confidence: float,
    separator: str = "|",
) -> DataFrame:
    """Suggest items missing from each basket, using the rules whose antecedents it contains.

    Each row has the basket's key columns, the ``item``, its ``suggestion_rank`` (by confidence,
    then item name), and the ``antecedents`` (joined by ``separator``), ``confidence`` and ``lift``
    of its highest-confidence rule. Ties go to the rule whose antecedents sort first.

    ``baskets`` should be materialized, with one row per basket as in ``build_baskets``. If the
    rules fit in one chunk, the suggestions are neither materialized nor shuffled.
    """
    keys = baskets.drop("items").columns
    # Two long-division steps give confidence to 36 digits, enough to order any count ratios exactly.
    scaled_count_sql = f"basket_count * {10**18}BD"
    scaled_remainder_sql = f"{scaled_count_sql} % antecedent_count * {10**18}BD"
    rules_df = materialize(
        _generate_confident_rules(itemsets_df, min_confidence)
        .filter("size(consequents) = 1")
        .select(
            F.expr("antecedents AS needed"),
            F.expr("consequents[0] AS item"),
            F.array_join("antecedents", separator).alias("antecedents"),
            "confidence",
            "lift",
            F.expr(f"-({scaled_count_sql} div antecedent_count) AS doubt"),
            F.expr(f"-({scaled_remainder_sql} div antecedent_count) AS fine_doubt"),
        )
    )
    schema = f"{baskets.select(keys).schema.toDDL()}, {rules_df.drop('needed').schema.toDDL()}"
    if 0 < rules_df.count() <= CHUNK_ROWS:
        ranked_df = _match_best_rules(
            baskets, rules_df.toArrow().combine_chunks(), schema
        )
    else:
        ranked_df = _match_best_rules_chunked(baskets, rules_df, schema)
    return ranked_df.select(
        *keys, "item", "suggestion_rank", "antecedents", "confidence", "lift"
    )
