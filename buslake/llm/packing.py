"""Pack tokenised documents into fixed-size training sequences with best-two-fit bin packing.

The heuristic (Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991) depends
only on lengths, of which there are at most `capacity` distinct values. It therefore runs once over
the corpus's length histogram, and each piece is assigned a slot by its rank among pieces of the
same length. The result matches packing the whole corpus at once, regardless of partitioning.
"""

import json
import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslake.llm.byte_pairs import load_encoder
from buslake.llm.steps import get_shuffle_partitions
from buslake.llm.texts import apply_text_udf
from buslake.operators.skew import broadcast_if_small
from buslake.session import materialize

_PIECE_FIELDS = (
    "piece: int, start: bigint, length: bigint, ids_crc32: bigint, ids: array<int>"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
# Keeps a salt bucket under a gigabyte, even for full-length pieces that include their token ids.
_ROWS_PER_SALT = 100_000
_SALTS_PER_TASK = 32


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (0-based), `start`, `length`, `ids_crc32` (of the ids as little-endian
    32-bit integers) and, if `with_ids` is set, `ids`. The first piece holds the remainder; the
    others are full. A null or empty text produces one piece containing only `end_id`.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def make_splitter() -> Callable[[str], tuple]:
        encode = load_encoder(tokenizer_broadcast.value)

        def iter_pieces(text: str) -> Iterator[tuple]:
            ids = np.array([*encode(text), end_id], "<i4")
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for index, (start, end) in enumerate(zip([0, *ends], ends)):
                piece_ids = ids[start:end]
                yield index, start, len(piece_ids), zlib.crc32(piece_ids), (
                    piece_ids if with_ids else None
                )

        return lambda text: (list(iter_pieces(text)),)

    tokenized = apply_text_udf(
        F.col("text"), make_splitter, f"pieces array<struct<{_PIECE_FIELDS}>>"
    )
    pieces = docs.select("doc_id", F.inline_outer(tokenized["pieces"]))
    return pieces if with_ids else pieces.drop("ids")


def _fill_greedily(remaining: np.ndarray) -> Counter:
    """Select the longest pieces that fit, decrementing `remaining` (counts by length) in place."""
    selected = Counter()
    free_space = len(remaining) - 1
    while (fitting_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
        length = int(fitting_lengths[-1])
        selected[length] = min(int(remaining[length]), free_space // length)
        remaining[length] -= selected[length]
        free_space -= length * selected[length]
    return selected


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two unpacked lengths with the largest sum that fits; ties go to the most even."""
    lengths = np.flatnonzero(remaining[: free_space + 1])
    small = lengths[2 * lengths <= free_space][::-1]
    large = lengths[np.searchsorted(lengths, free_space - small, side="right") - 1]
    sums = np.where((small < large) | (remaining[small] > 1), small + large, 0)
    return (int(small[sums.argmax()]), int(large[sums.argmax()])) if sums.any() else ()


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and how many consecutive sequences use it.

    A sequence is filled greedily. Its smallest piece is then replaced by two unpacked pieces if
    they leave less free space. A pattern repeats until too few pieces of one of its lengths remain,
    so the number of iterations depends on the capacity rather than the size of the corpus.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        remaining = unpacked.copy()
        pattern, replaced_length = _fill_greedily(remaining), None
        smallest = min(pattern)
        pair = _find_best_fit_pair(
            remaining, capacity - sum(pattern.elements()) + smallest
        )
        if sum(pair) > smallest:
            pattern, replaced_length = (
                pattern - Counter([smallest]) + Counter(pair),
                smallest,
            )
        repeats = min(
            (int(unpacked[length]) - (length == replaced_length)) // count
            for length, count in pattern.items()
        )
        for length, count in pattern.items():
            unpacked[length] -= count * repeats
        yield pattern, repeats


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the lookup table that maps each length's rank ranges to sequences and offsets."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * repeats,
            )
            rows.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def compute_salt_counts(histogram: Mapping[int, int], num_tasks: int) -> list[int]:
    """Return the number of salt buckets, indexed by length, that balances tokens across tasks."""
    total_tokens = sum(length * count for length, count in histogram.items())
    salt_counts = [0] * (max(histogram, default=0) + 1)
    for length, count in histogram.items():
        salts_by_tokens = length * count / total_tokens * num_tasks * _SALTS_PER_TASK
        salt_counts[length] = math.ceil(max(salts_by_tokens, count / _ROWS_PER_SALT))
    return salt_counts


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window to avoid skew on common lengths."""
    salt_counts = compute_salt_counts(histogram, get_shuffle_partitions(pieces))
    num_salts = F.from_json(F.lit(json.dumps(salt_counts)), "array<bigint>")[
        F.col("length")
    ]
    key_columns = ["row.doc_id", "row.piece", "row.ids_crc32"]
    salted = pieces.select("length", F.struct("*").alias("row")).withColumn(
        "lane", F.pmod(F.xxhash64(*key_columns), num_salts)
    )
    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", base_rank.alias("base"))
    )
    rank_in_salt = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy(*key_columns))
        - 1
    )
    return (
        salted.withColumn("in_lane", rank_in_salt)
        .join(broadcast_if_small(salt_offsets, sum(salt_counts)), ["length", "lane"])
        .select("row", "length", (F.col("base") + F.col("in_lane")).alias("rank"))
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Return the rows of `tokenize_and_split`, each with its `sequence_id` and `offset` within it.

    Sequences are numbered from 0, hold at most `capacity` tokens, and have no gaps. Pieces of equal
    length are ordered deterministically by id and content. Duplicate rows and rows with a null id
    are packed like any other, other columns are ignored, and empty input returns no rows.
    """
    pieces = materialize(
        tokenize_and_split(docs, tokenizer_path, capacity, end_id, with_ids)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slot_table = _build_slot_table(histogram, capacity)
    slots = broadcast_if_small(
        docs.sparkSession.createDataFrame(slot_table), slot_table.num_rows
    )
    joined = _rank_within_length(pieces, histogram).join(slots, "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of `pack_documents` (run `with_ids`) into one row per `sequence_id`.

    `ids` holds the sequence's tokens, unpadded. `doc_ids` and `offsets` give each piece's document
    and start, so a trainer can mask attention between documents. Each group holds at most one
    sequence's tokens. A null id stays null in `doc_ids`, and empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
