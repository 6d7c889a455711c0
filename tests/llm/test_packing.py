"""Test chunking against the `tokenizers` library and packing against item-by-item best-two-fit."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buslake.llm import queries
from buslake.llm.byte_pairs import load_encoder
from buslake.llm.packing import (
    assemble_sequences,
    best_two_fit,
    compute_salt_counts,
    pack_documents,
)
from buslake.llm.tables import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    make_documents_df,
    assert_same_rows,
    load_sample_texts,
)
from tests.support import get_data_dir

VOCABULARY_PATH = get_tokenizer_path(queries.PACKING_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        free_space = capacity - sum(packed[:-1])
        candidate_pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= free_space
        ]
        if candidate_pairs:
            best_pair = max(candidate_pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            packed += best_pair
        yield sorted(packed)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes())


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 20) | st.integers(3, 7), max_size=50))
def test_histogram_packing_matches_item_by_item_reference(lengths):
    plan = best_two_fit(Counter(lengths), 20)
    sequences = [
        sorted(pattern.elements()) for pattern, count in plan for _ in range(count)
    ]
    assert sequences == list(reference_packing(lengths, 20))


def test_replaces_smallest_chunk_with_better_fitting_pair():
    assert next(best_two_fit({5: 1, 4: 1, 3: 1, 2: 1}, 10)) == (Counter([5, 3, 2]), 1)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    assert (
        sum(1 for _ in best_two_fit({n: 10**12 // n for n in range(1, 2049)}, 2048))
        < 10_000
    )


@pytest.mark.parametrize("tasks", [8, 3_000])
def test_salting_prevents_task_skew_from_frequent_lengths(tasks):
    histogram = {**dict.fromkeys(range(1, 2048), 2_000), 2048: 2_000_000}
    token_counts = {length: length * count for length, count in histogram.items()}
    salt_counts = compute_salt_counts(histogram, tasks)
    assert (
        max(token_counts[n] / salt_counts[n] for n in token_counts)
        < sum(token_counts.values()) / tasks / 10
    )


@pytest.fixture(scope="module")
def encode():
    return load_encoder(REFERENCE_TOKENIZER.to_str())


@settings(max_examples=1_000, deadline=None)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x2100))
    | st.text(" \n\t\x1c\x85's1a.")
)
def test_token_ids_match_reference_tokenizer(encode, text):
    assert (
        encode(text) == REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    )


def test_unsupported_vocabulary_falls_back_to_tokenizers_library():
    word_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = word_tokenizer.encode("Two  Words", add_special_tokens=False).ids
    assert load_encoder(word_tokenizer.to_str())("Two  Words") == expected


def test_sample_documents_pack_near_optimally(spark):
    rows = queries.best_fit_packing(spark, get_data_dir("sf0.01")).collect()
    assert_same_rows(
        (row[:5] for row in rows), expected_pieces(load_sample_texts("sf0.01"), 2048)
    )
    assert (
        count_valid_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    input_rows = [*EDGE_CASE_DOCS, (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, input_rows), "length", "offset", "piece"
    )
    rows = pack_documents(
        docs_df, VOCABULARY_PATH, capacity=64, with_ids=True
    ).collect()
    assert_same_rows((row[:5] for row in rows), expected_pieces(input_rows, 64))
    assert all(zlib.crc32(np.array(row.ids, "<u4")) == row.ids_crc32 for row in rows)
    assert count_valid_sequences(rows, 64)


def test_assembled_sequences_contain_every_chunk_at_its_offset(spark):
    chunks_df = pack_documents(
        make_documents_df(spark, EDGE_CASE_DOCS), VOCABULARY_PATH, with_ids=True
    )
    sequences = assemble_sequences(
        add_conflicting_columns(chunks_df, "pieces", "doc_ids")
    ).collect()
    actual = [
        (
            row.sequence_id,
            start,
            doc_id,
            zlib.crc32(np.array(row.ids[start:end], "<u4")),
        )
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], len(row.ids)]
        )
    ]
    assert_same_rows(
        actual,
        chunks_df.select("sequence_id", "offset", "doc_id", "ids_crc32").collect(),
    )


def test_empty_table(spark):
    assert pack_documents(make_documents_df(spark, []), VOCABULARY_PATH).collect() == []
    chunks_df = pack_documents(
        make_documents_df(spark, []), VOCABULARY_PATH, with_ids=True
    )
    assert assemble_sequences(chunks_df).collect() == []
