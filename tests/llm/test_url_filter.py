"""Test site rules against reference SQL, and vocabulary matching against per-term regexes.

All URLs are synthetic test data.
"""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buslake.llm import expected_sql, queries
from buslake.llm.url_filter import (
    DEFAULT_BLOCKLIST,
    SiteRule,
    Vocabulary,
    classify_urls,
)
from tests.llm.corpora import add_conflicting_columns, run_sql, assert_same_rows
from tests.support import get_physical_plan


def test_hosts_paths_and_rules_match_sql(spark, corpus):
    result = queries.url_filter(spark, corpus)
    actual = [(*row[:4], row.rule and row.verdict) for row in result.collect()]
    assert_same_rows(actual, run_sql(expected_sql.URL_PARTS_AND_RULES_SQL, corpus))
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(
    ("url", "blocked"),
    [
        ("http://a.example/WAREZ2", True),
        ("http://a.example/w%61rez", True),
        ("http://casino.example/poker", True),
        ("http://casino.example/bonus", True),
        ("http://casino.example/casino/casino", False),
        ("http://free.example/cheap", False),
        ("http://essex.example/alphabets/roads", False),
    ],
)
def test_blocks_on_one_strict_term_or_multiple_high_weight_soft_terms(url, blocked):
    assert DEFAULT_BLOCKLIST.matcher()(url)[-1] == blocked


@given(st.text("ab-1", max_size=20))
def test_term_counts_match_regex_search(url):
    def count_matches(term):
        return len(re.findall(f"(?<![a-z])(?={term}(?![a-z]))", url))

    matcher = Vocabulary(frozenset({"aba"}), {"a": 1, "ab": 1, "b-a": 1}).matcher()
    assert matcher(url)[:2] == (
        count_matches("aba"),
        count_matches("a") + count_matches("ab") + count_matches("b-a"),
    )


def test_site_rules_override_vocabulary_with_duplicate_rows_and_conflicting_columns(
    spark,
):
    urls = [("http://a.example/warez",), ("http://b.example/warez",), (None,)] * 2
    pages_df = add_conflicting_columns(
        spark.createDataFrame(urls, "url string"), "host", "PATH", "verdict"
    )
    classified_df = classify_urls(pages_df, [SiteRule("allow", "a.example")]).select(
        "rule", "verdict"
    )
    assert_same_rows(
        classified_df.collect(),
        [("a.example/", "allow"), (None, "block"), (None, "allow")] * 2,
    )


def test_empty_table_and_empty_vocabulary(spark):
    assert classify_urls(spark.createDataFrame([], "url string")).collect() == []
    assert not Vocabulary(frozenset(), {}).matcher()("http://a.example/warez")[-1]
