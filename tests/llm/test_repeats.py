"""Test suffix array construction and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buslake.llm import queries, repeats
from buslake.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    make_documents_df,
    prose,
    assert_same_rows,
    load_sample_texts,
)
from tests.support import get_data_dir


def brute_force_remove_repeats(rows, length=50):
    """Yield the expected `(doc_id, n_bytes, n_removed, n_spans, kept_bytes)` for each row."""
    rows, min_doc_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1) if doc_id is not None else ():
            if min_doc_id_by_window[data[offset : offset + length]] < doc_id:
                removal_mask[offset : offset + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield doc_id, len(data), sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        ), kept_bytes


def collect_removal_results(docs, *args, **kwargs):
    result = repeats.remove_repeated_substrings(docs, *args, **kwargs)
    return result.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept_bytes"
    ).collect()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 2**40]), max_size=70))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_sample_documents_match_brute_force(spark):
    rows = brute_force_remove_repeats(load_sample_texts())
    expected = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in rows
    ]
    assert_same_rows(
        queries.suffix_array_dedup(spark, get_data_dir("sf0.001")).collect(), expected
    )
    assert any(row[2] for row in expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS),
        "data",
        "version",
        "runs",
        "spans",
        "N_BYTES",
    )
    assert_same_rows(
        collect_removal_results(docs), brute_force_remove_repeats(EDGE_CASE_DOCS)
    )


@pytest.mark.parametrize("length", [1, 7, 20])
def test_dense_repeats_with_small_shards_match_brute_force(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab\0é", k=rng.randint(1, 15))) for _ in range(9)]
    rows = [
        (rng.randrange(90), "".join(rng.choices(parts, k=n % 14))) for n in range(120)
    ]
    assert_same_rows(
        collect_removal_results(make_documents_df(spark, rows), length, shard_bytes=64),
        brute_force_remove_repeats(rows, length),
    )


def test_match_requires_fifty_bytes_within_one_document(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    rows = [
        (1, f"é{passage}é"),
        (2, passage[:49]),
        (3, passage[49:]),
        (4, f"x©{passage}èy"),
    ]
    result = (
        repeats.remove_repeated_substrings(make_documents_df(spark, rows, 1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in result] == [0, 0, 0, 52]
    assert result[3].kept_text == "xy"


def test_common_phrase_does_not_skew_shards(spark):
    texts = [
        (n, f"{prose(3, n)} all share this same phrase {prose(3, -n)}")
        for n in range(600)
    ]
    segments_df = make_documents_df(spark, texts).select(
        *repeats._text_columns(),
        *(F.lit(0).alias(name) for name in ("start", "anchor", "apart")),
    )
    shards = repeats._assign_shards(segments_df, 50, 2_000).groupBy("shard")
    assert max(row[1] for row in shards.agg(F.sum(F.length("data"))).collect()) < 10_000


def test_empty_table(spark):
    assert collect_removal_results(make_documents_df(spark, [])) == []
