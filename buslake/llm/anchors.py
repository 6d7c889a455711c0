"""Partition a corpus's suffixes by content to co-locate those with a long common prefix.

A suffix's *window* is its first `length` bytes. The window's *anchor* is its minimizer: the half-
length substring with the lowest hash (Roberts et al., "Reducing storage requirements for biological
sequence comparison", 2004). Equal windows have equal anchors, and adjacent windows usually do too,
so they are shuffled together as a *run*. A window whose anchor occurs in no other document cannot
occur there either, which prunes most of a corpus without shuffling any text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.llm.steps import get_shuffle_partitions
from buslake.llm.texts import iter_batch_slices

_RUN_FIELDS = {
    "doc_id": "bigint",
    "version": "int",
    "start": "int",
    "windows": "int",
    "anchor": "int",
}
_CHUNK_BYTES = 1 << 16
_SHUFFLE_BATCH_BYTES = 8 << 20
_RUNS_PER_BUCKET = 500_000
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes, reading the data as overlapping machine words."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    hashes = np.ones(len(data) - length + 1, np.uint64)
    for offset in [*range(0, length - width, width), length - width]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _select_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor hash of every window, breaking ties by the leftmost substring."""
    hashes = _hash_substrings(data, (length + 1) // 2)
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span, num_candidates = 1, length // 2 + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return hashes[(min_keys & _POSITION_MASK).view(np.int64)]


def _split_into_runs(docs: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Split each document's windows into runs of consecutive windows with the same anchor."""
    texts = docs["data"].to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    doc_offsets = np.cumsum([0, *map(len, texts)])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[doc_offsets] = is_run_start[doc_offsets[1:] - length + 1] = (
        is_run_start[::_CHUNK_BYTES]
    ) = True
    num_windows, anchors = len(data) - length + 1, []
    for offset in range(0, num_windows, _CHUNK_BYTES):
        chunk_anchors = _select_anchors(
            data[offset : offset + _CHUNK_BYTES + length - 1], length
        )
        is_run_start[offset + 1 : offset + len(chunk_anchors)] |= (
            chunk_anchors[1:] != chunk_anchors[:-1]
        )
        anchors.append(
            chunk_anchors[is_run_start[offset : offset + len(chunk_anchors)]]
        )
    starts = np.flatnonzero(is_run_start[:num_windows])
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    runs = {
        "doc_id": docs["doc_id"].to_numpy()[doc_idx],
        "version": docs["version"].to_numpy()[doc_idx],
        "start": (starts - doc_offsets[doc_idx]).astype(np.int32),
        "windows": np.diff(starts, append=num_windows).astype(np.int32),
        "anchor": np.concatenate(anchors) * _HASH_MULTIPLIER,
    }
    within_document = starts + length <= doc_offsets[doc_idx + 1]
    return {name: column[within_document] for name, column in runs.items()}


def _find_shared_anchors(
    anchor: np.ndarray, doc_id: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the runs with a shared anchor, and the index of one run per anchor.

    An anchor is shared if it occurs in multiple documents or any of its runs is `known_shared`.
    """
    order = np.argsort(anchor)
    anchor, doc_id = anchor[order], doc_id[order]
    is_group_start = np.append(True, anchor[1:] != anchor[:-1])
    group_id = np.cumsum(is_group_start) - 1
    is_shared_group = np.zeros(group_id[-1] + 1, bool)
    is_shared_group[
        group_id[known_shared[order] | ~is_group_start & (doc_id != np.roll(doc_id, 1))]
    ] = True
    is_shared = np.empty_like(is_group_start)
    is_shared[order] = is_shared_group[group_id]
    return is_shared, order[is_group_start]


def _pack_runs_by_bucket(
    runs: dict[str, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack the runs into one row per anchor hash bucket.

    If an anchor is already shared within this batch, one representative run goes to its bucket and
    the rest are flagged as shared and salted across buckets. This avoids skew even when a passage
    appears in a third of the corpus.
    """
    anchor, doc_id = runs["anchor"], runs["doc_id"]
    is_shared, representatives = _find_shared_anchors(
        anchor, doc_id, np.zeros(len(anchor), bool)
    )
    salt = (doc_id.view(np.uint64) * _HASH_MULTIPLIER >> 32) * is_shared
    salt[representatives] = 0
    bucket = (((anchor >> 32) + salt) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket_ids, bucket_starts = np.unique(bucket[order], return_index=True)
    offsets = np.append(bucket_starts, len(order)).astype(np.int32)
    columns = {
        **runs,
        "anchor": (anchor ^ anchor >> 32).astype(np.int32),
        "shared": is_shared,
    }
    packed = {
        name: pa.ListArray.from_arrays(offsets, c[order]) for name, c in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids.astype(np.int64), **packed})


def _filter_shared_runs(parcels: pa.Table) -> pa.Table:
    runs = pa.table(
        {
            name: parcels[name].combine_chunks().flatten()
            for name in (*_RUN_FIELDS, "shared")
        }
    )
    columns = (runs[name].to_numpy() for name in ("anchor", "doc_id", "shared"))
    return runs.drop_columns("shared").filter(_find_shared_anchors(*columns)[0])


def find_shared_runs(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the runs of `(doc_id, version, data)` rows whose anchor may occur in another document.

    There are no false negatives; a hash collision only adds a false positive. The output columns
    are `doc_id`, `version`, `start`, `windows` and `anchor`.
    """
    texts_df = texts_df.filter(
        F.col("doc_id").isNotNull() & (F.length("data") >= length)
    )
    corpus_bytes = texts_df.agg(F.sum(F.length("data"))).first()[0] or 0
    expected_runs = 4 * corpus_bytes // (length + 4)
    num_buckets = max(
        4 * get_shuffle_partitions(texts_df), expected_runs // _RUNS_PER_BUCKET
    )

    def bucket_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["data"], _SHUFFLE_BATCH_BYTES):
                yield _pack_runs_by_bucket(
                    _split_into_runs(batch[batch_slice], length), num_buckets
                )

    packed_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _RUN_FIELDS.items()
    )
    packed_df = texts_df.mapInArrow(
        bucket_runs, f"bucket bigint, {packed_fields}, shared array<boolean>"
    )
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RUN_FIELDS.items()
    )
    return packed_df.groupBy("bucket").applyInArrow(_filter_shared_runs, output_schema)
