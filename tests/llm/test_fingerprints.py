"""Test quartile digests and their distance against pure-Python reference implementations."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from buslake.llm import fingerprints
from buslake.llm.fingerprints import add_fingerprints, bucket_counts, quartile_digest
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    make_documents_df,
    prose,
    assert_same_rows,
)


def decode_bucket_codes(digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[4:]
        for shift in (6, 4, 2, 0)
    ]


def reference_distance(left, right):
    checksum_diff, *header_diffs = [
        abs(a - b) for a, b in zip(bytes.fromhex(left[:8]), bytes.fromhex(right))
    ]
    header_distance = bool(checksum_diff) + sum(
        diff if diff < 2 else 12 * (diff - 1) for diff in header_diffs
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_bucket_codes(left), decode_bucket_codes(right))
    )
    return min(300, header_distance + body_distance)


def measure_pairs(spark, pairs, metric_fn):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0] for row in pairs_df.select(metric_fn(F.col("a"), F.col("b"))).collect()
    ]


@pytest.mark.parametrize("text", ["", "a", prose(3_000, 1)])
def test_bucket_counts_include_every_triplet(text):
    data = bytes(4) + text.encode()
    expected = [0] * 128
    for i in range(4, len(data)):
        for salt, (first, second) in enumerate(combinations(data[i - 4 : i], 2), 1):
            hashed = (
                int.from_bytes([salt, first, second, data[i]], "big")
                * 0x9E3779B1
                % 2**32
            )
            expected[(hashed ^ hashed >> 15) * 0x85EBCA6B % 2**32 >> 25] += 1
    assert bucket_counts(text.encode()).tolist() == expected


def test_bucket_code_is_number_of_quartiles_exceeded():
    text = prose(500, 2)
    counts = bucket_counts(text.encode()).tolist()
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    assert decode_bucket_codes(quartile_digest(text)) == [
        sum(n > q for q in quartiles) for n in counts
    ]


def test_distance_matches_reference_and_propagates_null(spark):
    digests = [quartile_digest(text or "") for _, text in EDGE_CASE_DOCS]
    pairs = [(left, right) for left in digests for right in digests]
    expected = [*(reference_distance(*pair) for pair in pairs), None]
    assert (
        measure_pairs(spark, [*pairs, (None, digests[0])], fingerprints.difference)
        == expected
    )


def test_similarity_decreases_with_edit_size(spark):
    text = prose(1_000, 3)
    other_text = prose(1_000, 4)
    edited_texts = [
        text[: len(text) - size] + other_text[:size]
        for size in (0, 100, 3_000, len(text))
    ]
    pairs = [
        (quartile_digest(text), quartile_digest(edited)) for edited in edited_texts
    ]
    identical, small_edit, large_edit, unrelated = measure_pairs(
        spark, pairs, fingerprints.likeness
    )
    assert 1 == identical > small_edit > large_edit > unrelated >= 0


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = add_fingerprints(
        add_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCS), "fingerprint")
    )
    expected = [
        (doc_id, quartile_digest(text or "")) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(result_df.select("doc_id", "fingerprint").collect(), expected)
    assert {len(digest) for _, digest in expected} == {72}


def test_empty_table(spark):
    assert add_fingerprints(make_documents_df(spark, [])).collect() == []
