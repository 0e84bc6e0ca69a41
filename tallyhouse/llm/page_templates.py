"""Per-host page template inference from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often on each page, so they have the
same occurrence vector and form an equivalence class. A class is valid if its tokens always appear
in the same order and it is always nested within one gap between its parent class's tokens. The
hierarchy of valid classes is the template, and all other page content fills its slots.

Occurrence vectors are aggregated as sums of hashes and validity is checked per page, so a host's
pages never need to be collected into one partition.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.frames import (
    materialize,
    stores_only_its_result,
    with_struct_fields,
)
from tallyhouse.llm.page_tokens import ROOT_ROLE, TokenizedPage
from tallyhouse.llm.texts import apply_text_udf, text_or_empty
from tallyhouse.operators.joins import join_lookup

# Per-host tables up to this size are broadcast. Larger ones use a join that salts skewed hosts.
MAX_BROADCAST_BYTES = 32 << 20

# Minimum fraction of a host's pages a token must appear on to be part of its template.
MIN_PAGE_SHARE = 0.2

# Fraction of pages on which a class may be out of order or misnested, to tolerate truncated pages.
_MAX_INVALID_SHARE = 0.1

_TOKENS_SCHEMA = (
    "sequence array<long>, tokens array<struct<"
    "token: long, count: int, place: int, role: long, chars: long, linked: long>>"
)
_PLACEMENTS_SCHEMA = (
    "host string, id long, parent long, gap int, broken boolean, pages long"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    pattern = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.coalesce(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(""))


def join_by_host(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join to a lookup table with one row per ``host``, broadcasting it if small enough."""
    lookup_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), "host", "left")
    return join_lookup(df, lookup_df, ["host"])


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    arrow_type = to_arrow_type(StructType.fromDDL(_TOKENS_SCHEMA))

    def tokenize_page(markup: str) -> tuple:
        page = TokenizedPage(markup)
        text_stats = {
            text.token: (text.role, len(text.content), text.linked)
            for text in page.texts
        }
        counts = enumerate(Counter(page.tokens).items())
        token_stats = [
            (t, count, position, *text_stats.get(t, (ROOT_ROLE, 0, 0)))
            for position, (t, count) in counts
        ]
        return page.tokens, token_stats

    def tokenize_batch(markups: pa.Array) -> pa.Array:
        return pa.array(
            [tokenize_page(markup) for markup in markups.to_pylist()], arrow_type
        )

    with_host_df = pages.select(extract_host(F.col("url")).alias("host"), "html")
    valid_df = with_host_df.where("host != '' AND html != ''")
    return with_struct_fields(
        valid_df, apply_text_udf(tokenize_batch, _TOKENS_SCHEMA, text_or_empty("html"))
    ).drop("html")


def locate_classes(
    sequence: Sequence[int], class_by_token: Mapping[int, tuple[int, int, int]]
) -> Iterator[tuple[int, int | None, int | None, bool]]:
    """Yield (class ID, parent class ID, gap, is invalid) for each class on a page.

    ``class_by_token`` maps a token to its class ID, its position in the class, and the class size.
    """
    stack, placements, invalid_ids = {}, {}, set()
    for class_id, position, size in filter(None, map(class_by_token.get, sequence)):
        if position == 0 and class_id not in stack:
            placements.setdefault(class_id, next(reversed(stack.items()), (None, None)))
        elif stack.get(class_id) != position:
            invalid_ids.add(class_id)
            continue
        else:
            while (inner_id := stack.popitem()[0]) != class_id:
                invalid_ids.add(inner_id)
        if position + 1 < size:
            stack[class_id] = position + 1
    for class_id in placements.keys() | invalid_ids:
        yield class_id, *placements.get(
            class_id, (None, None)
        ), class_id in invalid_ids or class_id in stack


def _build_class_hierarchy(tokenized_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Filter to valid classes, and add each one's most frequent parent class and gap."""
    arrow_type = to_arrow_type(StructType.fromDDL(_PLACEMENTS_SCHEMA))

    def count_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, last_host, class_by_token = Counter(), None, {}
            batch = batch.sort_by("host")
            for host, sequence, host_classes in zip(
                batch["host"].to_pylist(), *batch.columns[1:]
            ):
                if host != last_host:
                    last_host = host
                    class_by_token = {
                        token: (tokens[0], position, len(tokens))
                        for tokens in host_classes.as_py()
                        for position, token in enumerate(tokens)
                    }
                placements = locate_classes(
                    sequence.values.to_numpy().tolist(), class_by_token
                )
                counts.update((host, *placement) for placement in placements)
            rows = [
                (*placement, page_count) for placement, page_count in counts.items()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    host_classes_df = materialize(
        classes_df.groupBy("host").agg(F.collect_list("tokens").alias("known"))
    )
    sequences_df = join_by_host(
        tokenized_df.select("host", "sequence"), host_classes_df
    ).dropna(subset="known")
    validation_df = (
        sequences_df.mapInArrow(count_placements, _PLACEMENTS_SCHEMA)
        .groupBy("host", "id", "parent", "gap")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum(F.expr("if(broken, pages, 0)")).alias("broken"),
        )
        .groupBy("host", "id")
        .agg(
            F.max(F.struct("pages", "parent", "gap")).alias("usual"),
            F.expr(f"sum(broken) <= {_MAX_INVALID_SHARE} * sum(pages)").alias("valid"),
        )
    )
    valid_df = validation_df.where("valid").select(
        "host", "id", "usual.parent", "usual.gap"
    )
    return classes_df.join(valid_df, ["host", "id"])


@stores_only_its_result
def deduce_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = MIN_PAGE_SHARE
) -> DataFrame:
    """Infer each host's template (``classes`` and ``slots``) from its pages (``url``, ``html``).

    A class has its ordered ``tokens``, the static text tokens among them (``fixed``), its ``parent``
    and ``gap``, its page count (``pages``), and whether it ``repeats`` within a page. A slot is a
    role with its page count and mean character counts per page: total (``chars``), inside links
    (``linked``), and after deduplicating texts (``fresh``).

    A class must contain a tag and appear on at least ``min_pages`` pages and ``min_share`` of its
    host's pages, which limits a template to the size of 1 / ``min_share`` average pages. Pages
    with no host or no HTML are ignored. Duplicate rows are all counted.
    """
    tokenized_df = materialize(_tokenize_pages(pages))
    vector_hash = F.sum(F.xxhash64("page", "count").cast("decimal(20, 0)"))
    token_stats_df = materialize(
        tokenized_df.withColumn("page", F.xxhash64("sequence"))
        .select("host", "page", F.inline("tokens"))
        .groupBy("host", "token")
        .agg(
            vector_hash.alias("vector"),
            F.count("*").alias("support"),
            *(F.sum(name).alias(name) for name in ("count", "place")),
            *(F.max(name).alias(name) for name in ("role", "chars", "linked")),
        )
    )
    supported_df = token_stats_df.where(F.col("support") >= min_pages)
    page_counts_df = supported_df.where(F.col("token") == ROOT_ROLE).selectExpr(
        "host", "support AS pages"
    )
    frequent_df = materialize(
        supported_df.join(page_counts_df, "host").where(
            f"support >= {min_share} * pages"
        )
    )

    classes_df = materialize(
        frequent_df.groupBy("host", "vector", "support", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "chars"))).alias(
                "members"
            )
        )
        .where("array_contains(members.chars, 0)")
        .selectExpr(
            "host",
            "members[0].token AS id",
            "members.token AS tokens",
            "filter(members, member -> member.chars > 0).token AS fixed",
            "support AS pages",
            "count > support AS repeats",
        )
    )
    class_struct = F.struct(
        "id", "parent", "gap", "pages", "repeats", "tokens", "fixed"
    )
    hierarchy_df = (
        _build_class_hierarchy(tokenized_df, classes_df)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(class_struct)).alias("classes"))
    )

    sum_exprs = {"chars": "chars * count", "linked": "linked * count", "fresh": "chars"}
    slot_struct = F.struct(
        "role", "pages", *(F.expr(f"{name} / pages").alias(name) for name in sum_exprs)
    )
    slots_df = (
        token_stats_df.where("chars > 0")
        .groupBy("host", "role")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()))
        .join(
            frequent_df.selectExpr("host", "token AS role", "support AS pages"),
            ["host", "role"],
        )
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(slot_struct)).alias("slots"))
    )
    return hierarchy_df.join(slots_df, "host")
