"""Jobs that run the corpus operators on the tables in a data directory and summarize the output.

The SQL constants are DuckDB reference queries for the results that SQL can express. They are not
optimized for scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import language, mixing, quality, sharding, toxicity
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.packing import pack_best_fit
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.tables import read_corpus_table, repartition_texts
from tallyhouse.llm.texts import text_bytes
from tallyhouse.llm.tokens import get_default_tokenizer_path, tokenize_documents
from tallyhouse.llm.vector_search import quantize, top_k_inner_products


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_texts(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (sum, span) -> sum + span.end - span.start)"
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Pack tokenized document pieces into sequences of at most 2,048 tokens by default."""
    documents = _read_documents(spark, data_dir)
    pieces = tokenize_documents(
        documents, tokenizer_path or get_default_tokenizer_path(), capacity
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    pages = repartition_texts(read_corpus_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_length: int = 400, min_words: int = 50
) -> DataFrame:
    """Report how much of each document is duplicated, with a hash of the remaining text.

    Only repeats of at least ``min_length`` bytes are removed. A passage of ``min_words`` words can
    be shorter than that, so ``n_repeated_words`` counts the words in repeated passages whether or
    not they were removed.
    """
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(documents, min_length, min_words=min_words).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        _total_span_length("repeated_words").alias("n_repeated_words"),
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""


def exact_top_k_search(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k neighbors by inner product for each query vector.

    The queries are the vectors whose id is divisible by ``query_every``. All rows are searched.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, words[start:start + 4] AS content
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(list_sum(list_transform(words, lambda word: length(word))), 0)::BIGINT AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and apply the base rules and a trained classifier."""
    model = quality.train_quality_model(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return quality.assess_quality(documents, model).drop("text")


def source_mixing(
    spark: SparkSession, data_dir: str, token_share: float = 0.5
) -> DataFrame:
    """Compute each document's inclusion probability and random draw for a balanced sample.

    The sample targets ``token_share`` of the corpus, half by default.
    """
    profiles = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            "lang",
            mixing.minhash_topic(F.col("text")).alias("topic"),
            mixing.word_count(F.col("text")).alias("n_tokens"),
        )
    )
    margins = mixing.build_corpus_margins(F.col("topic"))
    return mixing.calibrate_mixture(profiles, margins, F.col("n_tokens"), token_share)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict on all of them."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = language.train_language_model(documents.filter(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def virtual_slot_sharding(
    spark: SparkSession, data_dir: str, shard_count: int = 8, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, eight by default.

    ``slot`` is the document's position within its shard. If ``map_dir`` is set, slot map versions
    are persisted there so that later runs move little data between shards.
    """
    hashed_df = sharding.with_size_and_hash(
        read_corpus_table(spark, data_dir, "documents")
    )
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    records = materialize(hashed_df.select("doc_id", "size", checksum, "group_hash"))
    slot_map = sharding.plan_shards(records, shard_count, map_dir)
    return sharding.with_shard_positions(
        sharding.assign_shards(records, slot_map)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels and score every document."""
    held_out = _is_held_out(3, 1)
    model = toxicity.train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels").filter(~held_out),
    )
    return toxicity.score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
