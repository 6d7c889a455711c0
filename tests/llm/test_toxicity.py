"""Test fuzzy matching against an edit distance reference, context rules, and holdout accuracy.

The insults and their misspellings are synthetic test data.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buslake.llm import queries, toxicity
from buslake.llm.lexicon import FuzzyLexicon, max_edit_distance
from buslake.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    make_documents_df,
    prose,
    assert_same_rows,
)
from tests.support import get_data_dir

MODEL = toxicity.ToxicityModel(
    {"nitwit": 1.0, "blockhead": 1.0}, frozenset({"outwit", "nitwik"})
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc", max_size=12)),
)
def test_automaton_finds_closest_term_within_max_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms, max_states=30)
    for word in (*words, *(term[1:] + "a" for term in terms)):
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (edits, term)
            for edits, term in distances
            if edits <= max_edit_distance(term)
        ]
        assert lexicon.closest(word) == min(candidates, default=None)


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("What a NITWIT.", True),
        ("you n1twit", True),
        ("that n*twit and that blokhed", True),
        ('He said "hello". What a nitwit, "sir"', True),
        ("I said you nitwit", True),
        ("it's that nitwit's fault", True),
        ('The sign read "you nitwit" in red.', False),
        ("« quel blockhead » lisait-on", False),
        ("The word nitwit is old.", False),
        ("a reply\n> what a nitwit\nPlease be kind.", False),
        ("you outwit nitwik", False),
        ("", False),
    ],
)
def test_flags_misspelled_abuse_but_not_quotations(text, toxic):
    assert (MODEL.scorer()(text)[0] >= 0.5) == toxic


@pytest.mark.parametrize(
    ("word", "term"),
    [
        ("d0lt", "dolt"),
        ("doooolt", "dolt"),
        ("f0000l", "fool"),
        ("n!7w17s", "nitwit"),
        ("doll", None),
        ("54p", "sap"),
        ("507", None),
    ],
)
def test_leetspeak_and_repeated_letters_do_not_count_as_edits(word, term):
    assert (
        FuzzyLexicon(["dolt", "fool", "nitwit", "sap", "sot"]).recognise(word) == term
    )


def test_obfuscated_term_is_classified_as_misspelled():
    score, [hit], _ = MODEL.scorer()("you n17w1ttttt")
    assert score >= 0.5 and (hit.term, hit.kind) == ("nitwit", "misspelled")


def test_holdout_recall_and_precision(spark):
    data_dir = get_data_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = (
        scores_df.filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    flipped_label = F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, path).collect()
            for path in (data_dir, str(tmp_path))
        )
    )


def test_trained_model_handles_edge_cases_and_conflicting_columns(spark):
    examples = [(n, prose(30, n) + " nitwit" * (n % 4 == 0)) for n in range(100, 260)]
    labels = [
        *((n, int(n % 4 == 0)) for n, _ in examples),
        (1, 0),
        (2, None),
        (None, 1),
        (100, 0),
    ]
    unlabelled = [
        *EDGE_CASE_DOCS,
        (90, prose(5_000, 0) + " nitwit nitwit"),
        (91, "you nitw1t, you nitwt"),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, examples + unlabelled), "toxic", "score", "calibrates"
    )
    model = toxicity.train_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert list(model.terms) == ["nitwit"]
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == len(examples + unlabelled) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.predicted} == {
        90,
        91,
        *range(100, 260, 4),
    }


@pytest.mark.parametrize("insults", [["nitwit", "nitwits", "blockhead"], ["nitwit"]])
def test_oversized_lexicon_matches_in_memory_scoring(spark, insults):
    # The insults and the similarly spelled benign words are synthetic test data.
    benign_text = " ".join(f"nitwi{letter}" for letter in "abcdefghijklmnopqrsuvwxyz")
    labels = [(n, int(n % 4 == 0)) for n in range(100, 340)]
    examples = [
        (n, f"{prose(30, n)} {insults[n % len(insults)] if toxic else benign_text}")
        for n, toxic in labels
    ]
    rows = [
        *examples,
        *EDGE_CASE_DOCS[:5],
        (90, benign_text),
        *[(91, "you n17w1t,\nyou nitwt")] * 2,
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "head", "score")
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    joined = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels_df, max_terms=1)
    ).collect()
    assert {row.doc_id for row in joined if row.hits} == {91, *range(100, 340, 4)}
    in_memory = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels_df)
    ).collect()
    assert sorted(map(repr, joined)) == sorted(map(repr, in_memory))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS[:5]])
def test_predicts_non_toxic_without_labels(spark, rows):
    docs = make_documents_df(spark, rows)
    model = toxicity.train_toxicity_model(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    scored = toxicity.score_toxicity(docs, model).collect()
    assert [row.predicted for row in scored] == [0] * len(rows)
