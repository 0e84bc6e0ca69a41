"""Tests suffix-array deduplication against a brute-force sliding-window reference."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.repeats import remove_repeats, find_repeat_groups, strip_repeats
from tallyhouse.llm.segments import bucket_candidate_segments
from tallyhouse.llm.suffix_intervals import LEFT_DIVERSE, Suffix, find_maximal_repeats
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def assert_matches_reference(spark, rows, min_length, **options):
    result_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), min_length, **options
    )
    expected = plain.remove_repeated_spans(rows, min_length)
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"), expected
    )


@settings(max_examples=300)
@given(st.text("ab", min_size=1, max_size=24), st.integers(1, 4))
def test_find_maximal_repeats_returns_all_repeats_and_occurrences(text, min_length):
    data = text.encode()
    occurrences = defaultdict(list)
    for start in range(len(data)):
        for end in range(start + min_length, len(data) + 1):
            occurrences[data[start:end]].append(start)
    expected = {
        (len(repeat), tuple(starts))
        for repeat, starts in occurrences.items()
        if len({data[offset - 1] if offset else None for offset in starts}) > 1
        and len({data[offset + len(repeat) :][:1] for offset in starts}) > 1
    }
    suffixes = sorted(
        Suffix(data[offset:], 0, offset, data[offset - 1] if offset else LEFT_DIVERSE)
        for offset in range(len(data))
    )
    actual = [
        (length, tuple(sorted(suffix.offset for suffix in suffixes[first:end])))
        for length, first, end in find_maximal_repeats(suffixes, min_length)
    ]
    assert sorted(actual) == sorted(expected)


def test_duplicates_shared_passages_and_edge_cases_at_production_min_length(spark):
    rng = random.Random(0)
    passage = prose(rng, 90, "cc")
    duplicate_text = prose(rng, 200, "bb")
    long_text = prose(rng, 30_000)
    boundary_text = prose(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            prose(rng, n % 40, "bb") + passage + prose(rng, n % 7, "cc")
            for n in range(30)
        ),
        *(
            duplicate_text,
            duplicate_text,
            duplicate_text[:700] + "X" + duplicate_text[701:],
        ),
        *(
            f"1{boundary_text[:399]}1",
            f"2{boundary_text[:399]}2",
            f"3{boundary_text[-400:]}3",
            f"4{boundary_text[-400:]}4",
        ),
        *(long_text, long_text[65_300:66_200], "abc" * 50_000, prose(rng, 100) * 2),
        *(
            boundary_text[450:650],
            boundary_text[650:850] + "!",
            "?" + boundary_text[450:850],
        ),
    ]
    duplicate_row = (900, prose(rng, 100))
    rows = [*enumerate(texts), duplicate_row, duplicate_row, (9, prose(rng, 100))]
    assert_matches_reference(
        spark, [*rows, (None, passage), (None, boundary_text[1:])], 400
    )


@pytest.mark.parametrize(
    ("size", "max_bucket"), [(1, 1024), (12, 1024), (12, 2), (60, 1)]
)
def test_binary_alphabet_matches_reference_across_bucket_sizes(spark, size, max_bucket):
    rng = random.Random(size)
    fragments = [
        "".join(rng.choices("aé", k=rng.randint(1, size + 5))) for _ in range(12)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for doc_id in range(50)
    ]
    assert_matches_reference(spark, [*rows, (50, "xyz")], size, max_bucket=max_bucket)


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    rng = random.Random(1)
    passage = prose(rng, 100)
    rows = [
        (doc_id, f"{prose(rng, 70)} {passage} {prose(rng, 70)}")
        for doc_id in range(300)
    ]
    rows += [(doc_id, rows[0][1]) for doc_id in range(300, 1300)]
    levels = bucket_candidate_segments(documents(spark, rows), 400, 20)
    for level in levels:
        assert (
            level.distinct.groupBy("bucket").count().agg(F.max("count")).first()[0]
            <= 20
        )
    assert (
        levels[1].places.groupBy("digest").count().agg(F.max("count")).first()[0] <= 300
    )
    assert_matches_reference(spark, rows, 400, max_bucket=20)


def test_repeat_groups_list_all_occurrences(spark):
    rng = random.Random(2)
    passage = prose(rng, 12)
    texts = [f"{prose(rng, 20)}<{n % 2}{passage}>{prose(rng, 20)}" for n in range(6)]
    texts.append(texts[0])
    groups = defaultdict(list)
    for group_id, length, count, doc_id, start in collect_rows(
        find_repeat_groups(documents(spark, enumerate(texts)), 40)
    ):
        groups[group_id, texts[doc_id][start : start + length], count].append(
            (doc_id, start)
        )
    assert len({group_id for group_id, *_ in groups}) == len(groups)
    assert {count for *_, count in groups} >= {2, 3, 4, 7}
    for (_, repeat, count), occurrences in groups.items():
        expected = [
            (n, text.index(repeat)) for n, text in enumerate(texts) if repeat in text
        ]
        assert sorted(occurrences) == expected
        assert count == len(expected)


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    shared_text = "0123456789abcdef"
    rows = enumerate(
        [f"xé{shared_text}è", f"y©{shared_text}ê!", shared_text, None, "", "clean"], 1
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    stripped_df = strip_repeats(docs_df, 16)
    assert stripped_df.columns == docs_df.columns
    assert_same_rows(
        stripped_df.select("doc_id", "text", "n_chars"),
        [(1, "x", 1), (2, "y!", 2), (4, None, 0), (5, "", 0), (6, "clean", 5)],
    )


def test_pipeline_removes_fifty_word_repeats_below_byte_threshold(spark):
    at_threshold, below_threshold = (
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in (("é", 50), ("b", 49))
    )
    assert len(at_threshold.encode()) < 400
    texts = [
        f"one {at_threshold} two",
        "three\n" + at_threshold.replace(" ", "\t"),
        f"x {below_threshold}",
        f"y {below_threshold}",
    ]
    stripped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, enumerate(texts)), ""
    )
    assert_same_rows(
        stripped_df.select("doc_id", "text"),
        enumerate(["one  two", "three\n", *texts[2:]]),
    )


@pytest.mark.parametrize("max_bucket", [1024, 2])
def test_strip_repeats_removes_both_word_and_byte_repeats(spark, max_bucket):
    rng = random.Random(3)
    words = [*"abcdefg", "long" * 5]
    separators = [" ", " ", " ", "\n", " \t"]
    texts = [
        "".join(rng.choice(separators) + rng.choice(words) for _ in range(n))
        for n in range(70)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "z " * 6]),
        (None, texts[9]),
        (30, texts[30]),
    ]
    stripped_df = strip_repeats(documents(spark, rows), 30, max_bucket, min_words=5)
    assert_same_rows(
        stripped_df.select("doc_id", "text"),
        plain.remove_repeated_passages(rows, 30, 5),
    )


def test_remove_repeats_reports_word_repeats_without_changing_removed_spans(spark):
    rng = random.Random(4)
    words = [*"abcdefg", "long" * 5]
    separators = [" ", " ", " ", "\n", " \t"]
    texts = [
        "".join(rng.choice(separators) + rng.choice(words) for _ in range(n))
        for n in range(70)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "z " * 6]),
        (None, texts[9]),
        (30, texts[30]),
    ]
    result_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), 30, min_words=5
    )
    word_indices_expr = (
        "flatten(transform(repeated_words, run -> sequence(run.start, run.end - 1)))"
    )
    expected = zip(plain.remove_repeated_spans(rows, 30), plain.repeated_words(rows, 5))
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "removed_spans", "kept_bytes", word_indices_expr
        ),
        [(*removal, sorted(word_indices)) for removal, word_indices in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
