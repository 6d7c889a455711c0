"""Test the license scanner's inverted index against SQL and brute-force template matching."""

import random

import pytest

from buslake.llm import expected_sql, queries
from buslake.llm.licenses import (
    NoticeTemplate,
    compute_idf,
    build_inverted_index,
    scan_licenses,
)
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents_df,
    run_sql,
    assert_same_rows,
)
from tests.support import get_physical_plan


def test_common_notices_match_sql(spark, corpus):
    result_df = queries.license_scan(spark, corpus)
    rows = result_df.collect()
    assert_same_rows(
        (row[:6] for row in rows),
        run_sql(expected_sql.COMMON_NOTICE_MATCHES_SQL, corpus),
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_indexed_scan_matches_brute_force(spark):
    templates = [
        NoticeTemplate("x", "a [b c] d [a]"),
        NoticeTemplate("y", "[c]"),
        NoticeTemplate("z", "d d [b b b]"),
    ]
    words_by_doc = {n: random.Random(n).choices("abbcd", k=n) for n in range(80)}
    docs_df = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in words_by_doc.items()]
    )
    for row in scan_licenses(
        add_conflicting_columns(docs_df, "notices", "n_words"), templates
    ).collect():
        words_by_position = dict(enumerate(words_by_doc[row.doc_id]))
        expected = [
            (template_start + template.phrases[0][0], template.label)
            for template in templates
            for template_start in range(-5, len(words_by_position))
            if all(
                words_by_position.get(template_start + offset) == word
                for phrase_start, phrase in template.phrases
                for offset, word in enumerate(phrase, phrase_start)
            )
        ]
        assert [(notice.word, notice.label) for notice in row.notices] == sorted(
            expected
        )


def test_templates_are_indexed_by_rarest_required_words(spark):
    template = NoticeTemplate("x", "unheard [the scarce rare licence]")
    docs_df = make_documents_df(
        spark, [(1, "the rare licence"), (2, "the licence"), (3, None)]
    )
    postings = build_inverted_index([template], compute_idf(docs_df, [template]))
    assert list(postings) == ["scarce", "rare"]
    with pytest.raises(ValueError, match="key phrase"):
        build_inverted_index([NoticeTemplate("x", "all optional")], {})


def test_key_phrases_are_required_and_optional_words_increase_score(spark):
    texts = [
        "under the GNU General Public License, version 3",
        "GNU General Public License, version 3",
        "under the GNU General Public License, edition 3",
    ]
    full_match, partial_match, no_match = (
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    assert (
        full_match.notices[0].label == partial_match.notices[0].label == "gpl-3"
        and not no_match.notices
    )
    assert 1 == full_match.notices[0].score > partial_match.notices[0].score


def test_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
