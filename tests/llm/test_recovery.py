"""Tests that operators return the same rows after partial shuffle loss and clean up temp data."""

import random

import pytest

from tallyhouse.llm import jobs, repeats, simhash
from tallyhouse.llm.packing import assemble_sequences, pack_best_fit
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokens import tokenize_documents
from tallyhouse.sources.storage import glob_paths, get_shared_dir
from tests.llm.corpus import TOKENIZER_PATH, documents, prose
from tests.support import collect_rows, session_settings
from tests.test_lost_executors import compute_checksums_before_and_after_loss

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_documents_job(transform):
    return lambda spark, data_dir: transform(
        read_corpus_table(spark, data_dir, "documents")
    )


def sequences(docs):
    return assemble_sequences(pack_best_fit(tokenize_documents(docs, TOKENIZER_PATH)))


JOBS = {
    "sequences": make_documents_job(sequences),
    "repeats": make_documents_job(repeats.strip_repeats),
    "near copies": make_documents_job(simhash.drop_near_duplicates),
    "search": jobs.exact_top_k_search,
    "shards": jobs.virtual_slot_sharding,
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unchanged_after_shuffle_loss(spark, tiny_dir, name):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        before, after = compute_checksums_before_and_after_loss(
            JOBS[name](spark, tiny_dir)
        )
    assert before == after


def test_remove_repeats_cleans_up_intermediate_data_except_spans(spark):
    text = prose(random.Random(0), 100)
    paths_before = glob_paths(spark, f"{get_shared_dir(spark)}/*")
    result_df = repeats.remove_repeats(documents(spark, [(1, text), (2, f"{text}!")]))
    assert len(glob_paths(spark, f"{get_shared_dir(spark)}/*")) == len(paths_before) + 1
    assert collect_rows(result_df.orderBy("doc_id").select("kept_text")) == [
        ("",),
        ("!",),
    ]
