"""Quartile digests: locality-sensitive fingerprints that are similar for similar texts.

Based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013), with a multiplicative
hash in place of its lookup table, so the digests are not compatible with TLSH. A digest is 72 hex
digits: a byte each for a checksum, the length and two quartile ratios, then two bits per bucket.
"""

import math
import zlib
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.llm.texts import apply_text_udf

_BUCKET_BITS = 7
_NUM_BUCKETS = 1 << _BUCKET_BITS
_WINDOW_SIZE = 5
# Each byte forms a triplet with every pair of the four preceding bytes.
_EARLIER, _LATER = np.array(list(combinations(range(_WINDOW_SIZE - 1), 2))).T
_SALTS = np.arange(1, len(_EARLIER) + 1, dtype=np.uint32)[:, None] << 24
_CHUNK_BYTES = 1 << 14
_HEADER_BYTES = 4
_DISTANCE_PENALTY = 12

MAX_DISTANCE = 300


def bucket_counts(data: bytes) -> np.ndarray:
    """Count byte triplets per hash bucket, left-padding with zeros so every byte contributes."""
    padded = np.frombuffer(bytes(_WINDOW_SIZE - 1) + data, np.uint8)
    counts = np.zeros(_NUM_BUCKETS, int)
    for start in range(0, len(data), _CHUNK_BYTES):
        size = min(_CHUNK_BYTES, len(data) - start)
        window = np.array(
            [padded[start + offset :][:size] for offset in range(_WINDOW_SIZE)],
            np.uint32,
        )
        hashes = (window << 16)[_EARLIER] | (window << 8)[_LATER] | window[-1] | _SALTS
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        hashes *= np.uint32(0x85EBCA6B)
        counts += np.bincount(
            (hashes >> (32 - _BUCKET_BITS)).ravel(), minlength=_NUM_BUCKETS
        )
    return counts


def quartile_digest(text: str) -> str:
    """Return the hex digest of a text's UTF-8 bytes."""
    data = text.encode()
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[_NUM_BUCKETS // 4 - 1 : -1 : _NUM_BUCKETS // 4]
    q1, q2, q3 = quartiles.tolist()
    log_length = int(math.log(len(data) + 1, 1.3))
    header = [
        zlib.crc32(data) & 255,
        log_length,
        16 * q1 // max(q3, 1),
        16 * q2 // max(q3, 1),
    ]
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    return bytes(header + body.tolist()).hex()


def fingerprint(text: Column) -> Column:
    """Return the digest of the full text. There is no minimum length; null is treated as empty."""
    return apply_text_udf(
        text, lambda: lambda value: (quartile_digest(value),), "digest string"
    )["digest"]


def add_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Add a `fingerprint` column without a shuffle, replacing any existing column of that name.

    Each row's full text is hashed independently, so equal texts and duplicate rows get the same
    fingerprint. Null text is treated as empty, and an empty input returns no rows.
    """
    return docs_df.withColumn("fingerprint", fingerprint(F.col("text")))


def _parse_hex_field(digest: Column, byte_offset: int, num_bytes: int = 1) -> Column:
    return F.conv(F.substring(digest, 2 * byte_offset + 1, 2 * num_bytes), 16, 10).cast(
        "bigint"
    )


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances of sixteen packed two-bit codes; opposite quartiles cost 6 instead of 3."""

    def mask_low_bits(codes: Column) -> Column:
        return codes.bitwiseAND(0x55555555)

    diff_bits = left.bitwiseXOR(right)
    low_diff = mask_low_bits(diff_bits)
    high_diff = mask_low_bits(F.shiftright(diff_bits, 1))
    both_diff = low_diff.bitwiseAND(high_diff)
    # Both bits differ between the outer quartiles, but also between the adjacent inner ones.
    inner_diff = both_diff.bitwiseAND(left.bitwiseXOR(F.shiftright(left, 1)))
    counts = [
        F.bit_count(bits) for bits in (low_diff, high_diff, both_diff, inner_diff)
    ]
    return counts[0] + 2 * counts[1] + 3 * counts[2] - 5 * counts[3]


def difference(left: Column, right: Column) -> Column:
    """Return the digest distance, from 0 (equal) to `MAX_DISTANCE` (unrelated); null if either is null."""
    checksum_diff, *field_diffs = [
        F.abs(_parse_hex_field(left, i) - _parse_hex_field(right, i))
        for i in range(_HEADER_BYTES)
    ]
    header_distances = [
        F.when(diff <= 1, diff).otherwise((diff - 1) * _DISTANCE_PENALTY)
        for diff in field_diffs
    ]
    offsets = range(_HEADER_BYTES, _HEADER_BYTES + _NUM_BUCKETS // 4, 4)
    codes = [
        F.array(*(_parse_hex_field(digest, offset, 4) for offset in offsets))
        for digest in (left, right)
    ]
    body_distance = F.aggregate(
        F.zip_with(*codes, _bucket_distance), F.lit(0), lambda acc, x: acc + x
    )
    total = reduce(
        add, header_distances, (checksum_diff > 0).cast("int") + body_distance
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(total, F.lit(MAX_DISTANCE))
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (equal)."""
    return 1 - difference(left, right) / MAX_DISTANCE
