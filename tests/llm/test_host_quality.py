"""Test text metrics against SQL, prior fitting on simulated hosts, and host-level filtering."""

import numpy as np
import pytest

from buslake.llm import expected_sql, queries
from buslake.llm.host_quality import apply_rules, fit_prior, evaluate_quality_by_host
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents_df,
    prose,
    run_sql,
    assert_same_rows,
)
from tests.support import get_physical_plan


def fit_prior_from_counts(spark, counts):
    return fit_prior(
        spark.createDataFrame(counts, "host_docs bigint, host_failures bigint")
    )


def test_text_metrics_match_sql(spark, corpus):
    rows = queries.quality_rules(spark, corpus).collect()
    assert_same_rows(
        (row[:7] for row in rows), run_sql(expected_sql.TEXT_METRICS_SQL, corpus)
    )
    assert all(
        row.kept == (not row.base_failed and not row.host_rejected) for row in rows
    )


def test_apply_rules_uses_no_python_udfs(spark):
    assert "Python" not in get_physical_plan(
        apply_rules(make_documents_df(spark, [(1, "a")]))
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 9, len(doc_counts)))
    prior = fit_prior_from_counts(
        spark, list(zip(doc_counts.tolist(), failure_counts.tolist()))
    )
    assert prior == pytest.approx((3, 9), rel=0.1)


@pytest.mark.parametrize(
    "counts", [[(9, 3)], [(1, 1), (1, 0)], [(5, 0), (7, 0)], [(4, 4), (4, 0)]]
)
def test_degenerate_counts_fall_back_to_weak_prior(spark, counts):
    assert sum(fit_prior_from_counts(spark, counts)) == pytest.approx(2)


def test_rejects_passing_docs_from_low_quality_host_unless_sample_is_small(spark):
    host_counts = {f"site{n}": (40, 2 + n % 7) for n in range(30)}
    host_counts |= {"spam": (40, 36), "tiny": (3, 2), None: (40, 36)}
    rows = [
        (n, host, "short" if n < num_failures else prose(60, n))
        for host, (num_docs, num_failures) in host_counts.items()
        for n in range(num_docs)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, domain string, text string")
    results = evaluate_quality_by_host(
        add_conflicting_columns(docs_df, "host", "kept", "n_words"), "domain"
    ).collect()
    assert len(results) == len(rows)
    assert {row.host for row in results if not row.kept and not row.base_failed} == {
        "spam"
    }


def test_empty_table(spark):
    assert (
        evaluate_quality_by_host(make_documents_df(spark, []), "text").collect() == []
    )
