"""End-to-end tests for the LLM jobs and the corpus pipeline on the sample tables."""

import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.catalog import collect_jobs
from tallyhouse.cli import main
from tallyhouse.llm import jobs
from tallyhouse.llm.tables import read_corpus_table as table
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return collect_rows(table(spark, tiny_dir, "documents").select("doc_id", "text"))


def test_best_fit_packing_matches_reference(spark, tiny_dir, texts):
    actual = collect_rows(jobs.best_fit_packing(spark, tiny_dir))
    chunks = plain.tokenize_into_chunks(texts, TOKENIZER_PATH, 2048)
    assert sorted(row[:5] for row in actual) == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in chunks
    )
    remaining_capacity = plain.validate_placements(
        [(*row[5:], row[3]) for row in actual], 2048
    )
    assert remaining_capacity == plain.best_fit_remaining_capacity(
        [row[3] for row in actual], 2048
    )


def test_suffix_array_dedup_matches_reference(spark, tiny_dir, texts):
    expected = []
    reference = zip(
        plain.remove_repeated_spans(texts, 400), plain.repeated_words(texts, 50)
    )
    for (doc_id, spans, kept_bytes), repeated_words in reference:
        n_removed = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                digest,
                len(repeated_words),
            )
        )
    assert_same_rows(jobs.suffix_array_dedup(spark, tiny_dir), expected)


def test_suffix_array_dedup_counts_word_repeats_but_removes_only_byte_repeats(
    spark, tmp_path
):
    at_threshold, below_threshold = (
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in (("é", 50), ("b", 49))
    )
    assert len(at_threshold.encode()) < 400
    tab_separated = at_threshold.replace(" ", "\t")
    long_repeat = "".join(map(str, range(1000, 1100)))
    cases = [
        (f"one {at_threshold} two", 0, 50),
        (f"{tab_separated} three\n{at_threshold}", 0, 100),
        (f"x {below_threshold}", 0, 0),
        (f"y {below_threshold}", 0, 0),
        (f"<{long_repeat}>", 400, 0),
        (f"({long_repeat})", 400, 0),
        ("", 0, 0),
        (None, 0, 0),
    ]
    rows = enumerate(text for text, *_ in cases)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.suffix_array_dedup(spark, str(tmp_path))
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_repeated_words"),
        [(doc_id, *counts) for doc_id, (_, *counts) in enumerate(cases)],
    )


def test_simhash_near_dedup_matches_brute_force(spark, tiny_dir, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", canonical_id)
        for group in plain.near_duplicate_groups(texts)
        for doc_id, fingerprint, canonical_id in group
    ]
    assert_same_rows(jobs.simhash_near_dedup(spark, tiny_dir), expected)


def test_source_mixing_weights_levels_by_sqrt_of_token_share(spark, small_dir):
    result_pdf = jobs.source_mixing(spark, small_dir, token_share=0.2).toPandas()
    result_pdf["expected"] = result_pdf.n_tokens * result_pdf.probability
    for margin in ("source", "lang"):
        totals = result_pdf.groupby(margin)[["n_tokens", "expected"]].sum()
        targets = (
            0.2
            * result_pdf.n_tokens.sum()
            * totals.n_tokens**0.5
            / sum(totals.n_tokens**0.5)
        )
        assert totals.expected.tolist() == pytest.approx(targets.tolist(), rel=0.01)


def test_cli_writes_balanced_shards(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda master: spark)
    main(
        ["run", "virtual_slot_sharding", small_dir, "--save", f"{tmp_path}/out"],
        collect_jobs(jobs),
    )
    shards = spark.read.parquet(f"{tmp_path}/out").toPandas().groupby("shard")
    assert all(
        sorted(shard_pdf.slot) == list(range(len(shard_pdf))) for _, shard_pdf in shards
    )
    shard_sizes = shards["size"].sum()
    assert shard_sizes.tolist() == pytest.approx([shard_sizes.mean()] * 8, rel=0.005)


@pytest.mark.parametrize("job", collect_jobs(jobs).values())
def test_jobs_handle_empty_tables(spark, tiny_dir, tmp_path, job):
    for table_name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{tiny_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table_name}.parquet")
    assert collect_rows(job(spark, str(tmp_path))) == []


def test_exact_top_k_search_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, jobs.TOP_INNER_PRODUCTS_SQL)
    assert_same_rows(jobs.exact_top_k_search(spark, small_dir), expected)


def test_quality_rules_match_reference_sql_and_labels(spark, small_dir):
    result_df = jobs.quality_rules(spark, small_dir)
    expected = run_sql(small_dir, jobs.QUALITY_MEASURES_SQL)
    assert_same_rows(result_df.select(expected.column_names), expected)
    labeled_df = result_df.where("NOT base_failed").join(
        table(spark, small_dir, "labels"), "doc_id"
    )
    assert labeled_df.agg(F.avg(F.expr("int(kept = (quality = 1))"))).first()[0] > 0.95


def test_html_extraction_returns_article_text(spark, small_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_rows(table(spark, small_dir, "pages"))
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert_same_rows(jobs.html_extraction(spark, small_dir), expected)


def test_language_id_accuracy_on_held_out_documents(spark, small_dir):
    held_out_df = jobs.language_id(spark, small_dir).where(
        "held_out AND lang_pred != 'und'"
    )
    labeled_df = held_out_df.join(table(spark, small_dir, "documents"), "doc_id")
    assert labeled_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.95


def test_toxicity_false_positive_rate_and_recall_on_held_out_documents(
    spark, small_dir
):
    held_out_df = jobs.toxicity_scores(spark, small_dir).where("held_out")
    labeled_df = held_out_df.join(table(spark, small_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        collect_rows(labeled_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[0] < 0.03
    assert positive_rate_by_label[1] > 0.4


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    source_df = table(spark, small_dir, "documents")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    char_counts = [
        df.agg(F.sum(F.length("text"))).first()[0] for df in (source_df, *stage_dfs)
    ]
    assert char_counts == sorted(set(char_counts), reverse=True)
    assert stage_dfs[1].count() == stage_dfs[1].select("text").distinct().count()
    assert stage_dfs[2].where("n_chars != length(text)").isEmpty()
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"), stage_dfs[-1].select("doc_id")
    )
    assert (
        packed_df.agg(F.expr("sum(length) / count(DISTINCT sequence_id)")).first()[0]
        > 2000
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, tiny_dir, name, stage
):
    edge_case_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS, 9000), (None, "no id")]
    )
    source_df = table(spark, tiny_dir, "documents")
    docs_df = with_conflicting_columns(
        source_df.union(edge_case_df).union(edge_case_df)
    )
    result_df = stage(spark, docs_df, tiny_dir)
    empty_result_df = stage(spark, documents(spark, []), tiny_dir)
    assert len(collect_rows(result_df)) > 50
    assert collect_rows(empty_result_df) == []
    if name != "best_fit_packing":
        assert (result_df.dtypes, empty_result_df.dtypes) == (
            docs_df.dtypes,
            source_df.dtypes,
        )
        assert collect_rows(result_df.select("score", "`a.b`").distinct()) == [
            ("extra", "extra")
        ]
