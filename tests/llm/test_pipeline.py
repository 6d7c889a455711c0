"""End-to-end tests of the corpus pipeline on synthetic cases, edge cases and empty input.

The insult and the email address are synthetic test data.
"""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from buslake.llm.queries import PACKING_VOCABULARY
from buslake.llm.tables import SCHEMAS, get_tokenizer_path
from buslake.session import materialize
from tests.llm.corpora import add_conflicting_columns, prose, assert_same_rows


def run_all_stages(spark, docs, data_dir):
    """Return each stage's output rows, adding input columns that conflict with operator outputs."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        input_df = add_conflicting_columns(docs, "kept", "score", "spans", "length")
        docs = materialize(stage(spark, input_df, data_dir))
        results[name] = docs.collect()
    return results


def test_each_stage_applies_its_transformation(spark, tmp_path):
    passage = prose(60, 1)
    texts = {
        n: prose(100, n) + " nitwit nitwit" * (n % 4 == 0) for n in range(100, 220)
    }
    labels = [(n, 1, int(n % 4 == 0)) for n in texts]
    texts |= {
        1: f"{prose(200, 2)}\n{passage}",
        2: f"{passage}\t{prose(200, 3)}",
        3: f"{prose(200, 2)}\n{passage} more",
        4: f"{prose(20, 4)} write to a@b.example",
        5: f"you nitwit {prose(50, 5)} nitwit",
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    for name, table_rows in (("documents", rows), ("labels", labels)):
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    *filtered, packed = run_all_stages(spark, docs, str(tmp_path)).values()
    non_toxic, deduplicated, trimmed, redacted = (
        {r.doc_id: r.text for r in rows} for rows in filtered
    )

    assert non_toxic == {n: text for n, text in texts.items() if "nitwit" not in text}
    assert deduplicated == {n: text for n, text in non_toxic.items() if n != 3}
    assert trimmed == deduplicated | {2: f"\t{prose(200, 3)}"}
    assert redacted == trimmed | {4: f"{prose(20, 4)} write to [EMAIL]"}
    assert all(row.n_chars == len(row.text) for row in filtered[-1])
    assert {row.doc_id for row in packed} == set(redacted)
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(packed)


def test_output_sequences_decode_to_cleaned_texts(spark, tmp_path):
    texts = {
        1: prose(80, 1),
        2: prose(80, 1),
        3: f"{prose(20, 2)} write to a@b.example",
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    for name, table_rows in (("documents", rows), ("labels", [(1, 1, 0)])):
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"], spark)

    [sequence] = spark.read.parquet(f"{tmp_path}/sequences").collect()
    decode = Tokenizer.from_file(get_tokenizer_path(PACKING_VOCABULARY)).decode
    ends = [*sequence.offsets[1:], len(sequence.ids)]
    decoded = [
        decode(sequence.ids[start : end - 1])
        for start, end in zip(sequence.offsets, ends)
    ]
    cleaned = {1: texts[1], 3: f"{prose(20, 2)} write to [EMAIL]"}
    assert dict(zip(sequence.doc_ids, decoded)) == cleaned


@pytest.mark.parametrize("empty", [False, True])
def test_handles_edge_cases_and_empty_input(spark, awkward_corpus, empty):
    docs = spark.read.parquet(f"{awkward_corpus}/documents.parquet").drop("kept")
    results = run_all_stages(spark, docs.filter(F.lit(not empty)), awkward_corpus)
    # These two documents are duplicates of documents with lower IDs.
    expected = (
        [] if empty else [r for r in docs.collect() if r.doc_id not in (7, 2**63 - 1)]
    )
    assert_same_rows(
        ((r.doc_id, r.text is None, r.lang, r.source) for r in results["pii"]),
        ((r.doc_id, r.text is None, r.lang, r.source) for r in expected),
    )
    assert_same_rows(
        ((r.doc_id,) for r in results["packing"] if not r.piece),
        (r[:1] for r in expected),
    )
