"""Tests that token chunks match the tokenizer and that packing matches per-chunk best-fit."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.packing import assemble_sequences, pack_best_fit, plan_slots
from tallyhouse.llm.tokens import tokenize_documents
from tallyhouse.sources.tables import create_literal_df
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import best_fit_remaining_capacity, validate_placements
from tests.support import assert_same_rows, collect_rows


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            run.first_sequence + step // run.per_sequence,
            run.first_offset + step % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 20)
        for step in range(run.last_rank - run.first_rank + 1)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert validate_placements(placements, 20) == best_fit_remaining_capacity(
        lengths, 20
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**9, 10**11) // length for length in range(1, 2049)
    }
    assert len(plan_slots(histogram, 2048)) < 20_000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(prose(rng, n, "cc") for n in (5, 90, 20_000)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    expected = plain.tokenize_into_chunks(rows, tokenizer_path, 64)
    assert_same_rows(
        tokenize_documents(
            with_conflicting_columns(documents(spark, rows)), tokenizer_path, 64
        ),
        expected,
    )


def test_token_ids_match_tokenizer_with_word_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 500)
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 2_000)
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    fragments = [*"abAB.,  'sÉßЯİ1\n", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = [f"{c} x{c} {c}x. {c}{c}," for c in map(chr, range(0x500))] + [""] * 100
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    result_df = tokenize_documents(
        documents(spark, enumerate(texts)), TOKENIZER_PATH
    ).select("doc_id", "ids")
    encodings = enumerate(tokenizer.encode_batch(texts, add_special_tokens=False))
    assert_same_rows(
        result_df,
        [
            (doc_id, np.array([*encoding.ids, 0], "<u4").tobytes())
            for doc_id, encoding in encodings
        ],
    )


def test_packing_matches_best_fit_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, 7 if doc_id % 3 == 0 else rng.randint(1, 32))
        for doc_id in range(1500)
    ]
    rows += [rows[0], (None, 0, 32), (None, None, 1)]
    chunks_df = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, piece int, length long")
    )
    packed_df = pack_best_fit(chunks_df, 32)
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    assert validate_placements(placements, 32) == best_fit_remaining_capacity(
        [length for *_, length in rows], 32
    )
    assert packed_df.first()["rank"] == "extra"
    assert_same_rows(pack_best_fit(chunks_df.repartition(5), 32), packed_df)


def test_assembled_sequences_round_trip_to_chunks(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark, [(doc_id, prose(rng, rng.randint(0, 60))) for doc_id in range(40)]
    )
    packed_df = pack_best_fit(tokenize_documents(docs_df, TOKENIZER_PATH, 64), 64)
    unpacked = [
        (doc_id, ids[4 * start : 4 * end])
        for _, length, ids, doc_ids, offsets in collect_rows(
            assemble_sequences(packed_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
    ]
    assert_same_rows(packed_df.select("doc_id", "ids"), unpacked)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_best_fit(tokenize_documents(documents(spark, []), TOKENIZER_PATH)).count()
        == 0
    )


def test_raises_on_oversized_or_null_chunk_length(spark):
    chunks_df = create_literal_df(
        spark, [(1, 0, 33), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_best_fit(chunks_df, 32)
