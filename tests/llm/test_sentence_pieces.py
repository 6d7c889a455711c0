"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from buslake.llm import queries, sentence_pieces
from buslake.llm.tables import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    make_documents_df,
    assert_same_rows,
    load_sample_texts,
)
from tests.support import get_data_dir

MODEL_PATH = get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
PIECE_STRATEGY = st.integers(259, 31_999).map(REFERENCE_TOKENIZER.id_to_piece)


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.SentencePieceModel(
        REFERENCE_TOKENIZER.serialized_model_proto()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        PIECE_STRATEGY | st.text(max_size=4) | st.text(" ▁\r\n=-ae", max_size=40),
        max_size=10,
    )
)
def test_encode_matches_reference(model, parts):
    text = "".join(parts)
    assert model.encode(text).tolist() == REFERENCE_TOKENIZER.encode(text, add_eos=True)


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab", "\r"])
def test_tie_breaking_on_repeated_characters_matches_reference(model, unit):
    for text in (
        f"x{unit * count}{suffix}"
        for count in range(100)
        for suffix in ("", "the", "\n")
    ):
        assert model.encode(text, add_end=False).tolist() == REFERENCE_TOKENIZER.encode(
            text
        )


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.integers(0, 280) | st.sampled_from([1, 2, 35, 28_705, 198, 172]), max_size=8
    )
)
def test_decode_matches_reference(model, ids):
    assert model.decode(ids) == REFERENCE_TOKENIZER.decode(ids)


def test_sample_documents_match_reference(spark):
    encoded = [
        (doc_id, REFERENCE_TOKENIZER.encode(text, add_eos=True))
        for doc_id, text in load_sample_texts()
    ]
    assert_same_rows(
        queries.sentence_piece_round_trip(spark, get_data_dir("sf0.001")).collect(),
        [
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(REFERENCE_TOKENIZER.decode(ids)),
            )
            for doc_id, ids in encoded
        ],
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    encoded_df = sentence_pieces.encode(
        add_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_DOCS), "ids", "decoded"
        ),
        MODEL_PATH,
    )
    rows = sentence_pieces.decode(encoded_df, MODEL_PATH).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        assert row.ids == REFERENCE_TOKENIZER.encode(row.text or "", add_eos=True)
        assert row.decoded == REFERENCE_TOKENIZER.decode(row.ids)


def test_null_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame([(None,), ([None, 264],)], "ids array<int>")
    assert [
        row.decoded for row in sentence_pieces.decode(df, MODEL_PATH).collect()
    ] == ["", "a"]


def test_empty_table(spark):
    assert (
        sentence_pieces.encode(make_documents_df(spark, []), MODEL_PATH).collect() == []
    )
