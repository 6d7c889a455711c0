"""Exact substring deduplication across documents using a sharded suffix array.

Only suffixes that share their first `min_bytes` bytes need to be adjacent, so the corpus suffix
array is built in shards that co-locate those suffixes (see `anchors`). Each shard is sorted with
the difference-cover algorithm. Comparing adjacent prefixes then groups identical windows, and the
smallest `doc_id` in each group owns (retains) the window. Hashes are used only for partitioning;
matches are determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from buslake.llm.anchors import find_shared_runs
from buslake.llm.steps import (
    materialize_step,
    interim_steps,
    materialize_lookup_table,
    get_shuffle_partitions,
)
from buslake.llm.suffix_array import build_suffix_array
from buslake.llm.texts import null_to_empty, iter_batch_slices, with_struct_fields
from buslake.operators.skew import broadcast_if_small

SHARD_BYTES = 1 << 17
_SKEW_FACTOR = 4
_NUM_PASSES = 2
_DOCUMENT_KEYS = ["doc_id", "version"]
_OWNED_SCHEMA = "doc_id bigint, version int, start int, windows int"
_RESULT_SCHEMA = """n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>,
    kept_bytes binary, kept_text string"""


def _text_columns() -> list[Column]:
    """Return the document id, a version hash to distinguish texts sharing an id, and the bytes."""
    data = null_to_empty("text").cast("binary")
    return [
        F.col("doc_id").cast("bigint"),
        F.hash(data).alias("version"),
        data.alias("data"),
    ]


def _deduplicate_substrings(substrings: DataFrame) -> DataFrame:
    """Deduplicate substrings, keeping the smallest `doc_id`. Aggregates map-side before shuffling."""
    packed_position = F.shiftleft(F.col("version").cast("bigint"), 32) + F.col("start")
    first_occurrences = substrings.groupBy("anchor", "data", "apart").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by(packed_position, "doc_id").alias("place"),
    )
    return first_occurrences.select(
        *("anchor", "data", "apart", "doc_id"),
        F.shiftright("place", 32).cast("int").alias("version"),
        F.pmod("place", 1 << 32).cast("int").alias("start"),
    )


def _extract_run_substrings(
    texts: DataFrame, runs: DataFrame, window_size: int
) -> DataFrame:
    """Extract the substring covered by each run of windows.

    Different texts that share an id can own the same bytes, so the `apart` column prevents their
    substrings from being deduplicated against each other.
    """
    duplicate_ids = materialize_lookup_table(
        runs.groupBy("doc_id").count().where("count > 1")
    )
    version_key = F.when(F.isnotnull("count"), F.col("version")).alias("apart")
    texts_with_runs = texts.join(
        runs.join(duplicate_ids, "doc_id", "left"), _DOCUMENT_KEYS
    )
    exploded = texts_with_runs.select(
        *_DOCUMENT_KEYS, "data", version_key, F.inline("runs")
    )
    substring = F.substring(
        "data", F.col("start") + 1, F.col("windows") + window_size - 1
    )
    return exploded.select(
        *_DOCUMENT_KEYS, "start", "anchor", "apart", substring.alias("data")
    )


def _assign_shards(
    substrings: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Assign each substring to a shard by hashing its anchor.

    A phrase that occurs in many different contexts would skew its shard. Skewed shards are
    exploded into individual windows, which are redistributed by a hash of their full content.
    """
    byte_sum = F.sum(F.length("data"))
    total_bytes = substrings.agg(byte_sum).first()[0] or 0
    num_shards = max(total_bytes // shard_bytes, 4 * get_shuffle_partitions(substrings))
    sharded = substrings.withColumn("shard", F.pmod(F.xxhash64("anchor"), num_shards))
    shard_sizes = sharded.groupBy("shard").agg(byte_sum.alias("bytes"))
    skewed_shards = materialize_step(
        shard_sizes.where(F.col("bytes") > _SKEW_FACTOR * shard_bytes)
    )
    skewed_count, skewed_bytes = skewed_shards.agg(F.count("*"), F.sum("bytes")).first()
    if not skewed_count:
        return sharded
    skewed_shards = broadcast_if_small(skewed_shards, skewed_count)
    offset = F.explode(F.sequence(F.lit(0), F.length("data") - window_size))
    window = F.substring("data", F.col("offset") + 1, window_size)
    windows = (
        sharded.join(skewed_shards, "shard", "left_semi")
        .withColumn("offset", offset)
        .withColumns({"start": F.col("start") + F.col("offset"), "data": window})
    )
    extra_shards = 1 + skewed_bytes * window_size // (_SKEW_FACTOR * shard_bytes)
    resharded = _deduplicate_substrings(windows).withColumn(
        "shard", num_shards + F.pmod(F.xxhash64("data"), extra_shards)
    )
    return sharded.join(skewed_shards, "shard", "left_anti").unionByName(resharded)


def _find_owned_windows(shard: pa.Table, window_size: int) -> pa.Table:
    """Sort a shard's suffixes and return the runs of windows not found in any smaller `doc_id`."""
    substrings = shard["data"].to_pylist()
    data = b"".join(substrings)
    sizes = np.array([len(substring) for substring in substrings])
    byte_to_row = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8))
    suffixes = suffixes[
        (np.arange(len(data)) + window_size <= ends[byte_to_row])[suffixes]
    ]

    prefixes = np.ndarray(
        len(data) - window_size + 1, f"S{window_size}", data, strides=1
    )[suffixes]
    is_group_start = np.append(True, prefixes[1:] != prefixes[:-1])
    doc_ids = shard["doc_id"].to_numpy()[byte_to_row[suffixes]]
    owners = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]

    owned = np.sort(suffixes[doc_ids == owners])
    run_indices = np.flatnonzero(
        np.append(True, np.diff(owned + byte_to_row[owned]) > 1)
    )
    rows = byte_to_row[owned[run_indices]]
    starts = shard["start"].to_numpy()[rows] + owned[run_indices] - (ends - sizes)[rows]
    result = (
        shard.select(_DOCUMENT_KEYS)
        .take(rows)
        .append_column("start", pa.array(starts, pa.int32()))
    )
    return result.append_column(
        "windows", pa.array(np.diff(run_indices, append=len(owned)), pa.int32())
    )


def _resolve_window_owners(
    texts: DataFrame, runs: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Materialize each document's `owned` windows: those in its runs that no earlier one contains."""

    def process_shard(shard: pa.Table) -> pa.Table:
        return _find_owned_windows(shard, window_size)

    with interim_steps(texts.sparkSession) as materialize_temp:
        # Substrings overlap, so this is the largest shuffle. Run it in passes to limit disk usage.
        substrings = materialize_temp(_extract_run_substrings(texts, runs, window_size))
        parts = (
            substrings.where(F.pmod("anchor", _NUM_PASSES) == part)
            for part in range(_NUM_PASSES)
        )
        deduplicated = reduce(
            DataFrame.union,
            [materialize_temp(_deduplicate_substrings(part)) for part in parts],
        )
        shards = _assign_shards(deduplicated, window_size, shard_bytes).drop(
            "anchor", "apart"
        )
        windows = shards.groupBy("shard").applyInArrow(process_shard, _OWNED_SCHEMA)
        owned = F.collect_list(F.struct("start", "windows")).alias("owned")
        return materialize_step(windows.groupBy(_DOCUMENT_KEYS).agg(owned))


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, starts + lengths, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _mask_to_spans(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _mark_duplicates_as_owned(
    data: bytes, runs: np.ndarray, owned_mask: np.ndarray
) -> None:
    """Add duplicates of owned windows to `owned_mask` in place, since only one copy was sorted.

    Identical windows share an anchor, so only anchors with both owned and unowned windows are
    checked.
    """
    starts = runs[:, 0]
    ends = runs[:, 0] + runs[:, 1]
    anchors = runs[:, 2]
    prefix_sums = np.append(0, np.cumsum(owned_mask))
    owned_counts = prefix_sums[ends] - prefix_sums[starts]
    is_mixed = np.isin(
        anchors,
        np.intersect1d(
            anchors[owned_counts > 0], anchors[owned_counts < ends - starts]
        ),
    )
    offsets = np.flatnonzero(
        _coverage_mask(starts[is_mixed], runs[is_mixed, 1], len(data))
    )
    window_size = len(data) - len(owned_mask) + 1
    windows = [data[offset : offset + window_size] for offset in offsets.tolist()]
    owned_windows = set(compress(windows, owned_mask[offsets].tolist()))
    owned_mask[offsets] = [window in owned_windows for window in windows]


def _find_repeated_spans(
    data: bytes, runs: np.ndarray, owned: np.ndarray, window_size: int
) -> list:
    """Return the maximal byte spans covered by windows in `runs` that another document owns."""
    num_windows = len(data) - window_size + 1
    owned_mask = _coverage_mask(owned[:, 0], owned[:, 1], num_windows)
    if len(owned):
        _mark_duplicates_as_owned(data, runs, owned_mask)
    starts, ends = _mask_to_spans(
        _coverage_mask(runs[:, 0], runs[:, 1], num_windows) & ~owned_mask
    ).T
    return _mask_to_spans(
        _coverage_mask(starts, ends - starts + window_size - 1, len(data))
    ).tolist()


def _to_matrices(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each row's array of integer structs to a matrix. Nulls become empty matrices."""
    values = np.column_stack([field.to_numpy() for field in lists.flatten().flatten()])
    return np.split(
        values, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())[:-1]
    )


def _remove_repeated_spans(window_size: int) -> Column:
    """Compute a `_RESULT_SCHEMA` struct from each row's `data`, `runs` and `owned` columns."""
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    def process_document(data: bytes, runs: np.ndarray, owned: np.ndarray) -> tuple:
        spans = (
            _find_repeated_spans(data, runs, owned, window_size) if len(runs) else []
        )
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        kept_bytes = b"".join(parts)
        kept_text = "".join(part.decode(errors="ignore") for part in parts)
        return (
            len(data),
            len(data) - len(kept_bytes),
            list(map(tuple, spans)),
            kept_bytes,
            kept_text,
        )

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for data, runs, owned in batches:
            for batch_slice in iter_batch_slices(data):
                columns = (
                    data[batch_slice].to_pylist(),
                    _to_matrices(runs[batch_slice]),
                    _to_matrices(owned[batch_slice]),
                )
                yield pa.array(list(map(process_document, *columns)), arrow_type)

    return F.arrow_udf(process_batches, result_schema)("data", "runs", "owned")


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs in a smaller `doc_id`.

    Adds `n_bytes`, `n_removed`, the removed `spans` (byte offsets, end exclusive), `kept_bytes`,
    and `kept_text`, which also drops partial characters left at span boundaries. Substrings are
    matched against the original input and never cross document boundaries. `shard_bytes` does not
    affect the result.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other,
    whether or not their texts match, and rows with a null id are excluded from matching. Empty
    input returns no rows. The added columns replace existing columns with the same name.
    """
    texts = docs.select(*_text_columns())
    run = F.struct("start", "windows", "anchor")
    by_document = find_shared_runs(texts, min_bytes).groupBy(_DOCUMENT_KEYS)
    runs = materialize_step(
        by_document.agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )
    owned = _resolve_window_owners(texts, runs, min_bytes, shard_bytes)

    keyed_docs = docs.select(F.struct("*").alias("row"), *_text_columns()[:2])
    joined = keyed_docs.join(runs, _DOCUMENT_KEYS, "left").join(
        owned, _DOCUMENT_KEYS, "left"
    )
    with_data = joined.withColumn("data", null_to_empty("row.text").cast("binary"))
    return with_struct_fields(
        with_data, _remove_repeated_spans(min_bytes), within="row"
    )
