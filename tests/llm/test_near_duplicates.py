"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from buslake.llm import near_duplicates, queries
from buslake.llm.components import find_connected_components
from buslake.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from buslake.llm.sketches import Similarity
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    make_documents_df,
    assert_same_rows,
    load_sample_texts,
    words,
)
from tests.support import get_data_dir


def shingles(text, shingle_size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def brute_force_clusters(rows, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(doc_shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def apply_random_edits(base_words, num_edits, rng):
    edited_words = list(base_words)
    for i in rng.sample(range(len(base_words)), num_edits):
        edited_words[i] = f"x{rng.randrange(3)}"
    return edited_words


def test_sample_documents_match_brute_force(spark):
    expected = brute_force_clusters(load_sample_texts(), 2)
    assert_same_rows(
        queries.near_dedup(spark, get_data_dir("sf0.001")).collect(), expected
    )
    assert not all(is_kept for *_, is_kept in expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS), "version", "kept", "bands", "label"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df).collect(),
        brute_force_clusters(EDGE_CASE_DOCS, 5),
    )


def test_no_missed_matches_near_threshold_or_across_small_tiles(spark):
    rng, base_words = random.Random(1), words(120, 1)
    word_lists = [
        apply_random_edits(base_words, rng.randint(1, 9), rng) for _ in range(150)
    ]
    word_lists += [
        apply_random_edits(words(120, 2), rng.randint(4, 5), rng) for _ in range(100)
    ]
    word_lists += [words(600, 3)[start : start + 100] for start in range(0, 500, 10)]
    rows = list(
        zip(rng.sample(range(10_000), len(word_lists)), map(" ".join, word_lists))
    )
    clusters_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), Similarity(shingle_words=2), block=16
    )
    assert_same_rows(clusters_df.collect(), brute_force_clusters(rows, 2))


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    base_words = words(104, 4)
    original, at_threshold, below_threshold = map(
        " ".join, (base_words, base_words[:84], base_words[21:])
    )
    rows = [(1, original), (2, at_threshold.replace("a", "A")), (3, below_threshold)]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows), "kept")
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept").collect(), [(1, "extra"), (3, "extra")]
    )


@pytest.mark.parametrize("shared", [700, 800, 900, 990])
def test_odd_sketches_estimate_high_similarities(shared):
    similarity = Similarity(shingle_words=1)
    base_words = [f"w{n}" for n in range(1000)]
    left, right = (
        similarity.sketcher()(" ".join(base_words[:size]))[3] for size in (1000, shared)
    )
    hamming_distance = int(np.bitwise_count((left ^ right).view(np.uint64)).sum())
    assert similarity.estimate(hamming_distance) == pytest.approx(
        shared / 1000, abs=0.05
    )
    assert shared < 800 or hamming_distance <= similarity.most_differing_bits


def test_tiling_is_linear_when_one_cluster_dominates_a_bucket(spark):
    members_df = spark.range(5_000).select(
        *(F.lit(1).alias(name) for name in ("bucket", "weight")),
        F.col("id").alias("doc_id"),
        F.least("id", F.lit(3)).alias("label"),
    )
    tile_sizes = (
        near_duplicates._group_into_tiles(members_df, members_df.select("doc_id"), 100)
        .count()
        .collect()
    )
    assert max(row["count"] for row in tile_sizes) < 200
    assert sum(row["count"] for row in tile_sizes) < 5_500


def test_connected_components_label_chain_and_star_with_min_id(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 600)), (700, 700)]
    labels_df = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert_same_rows(labels_df.collect(), expected)


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
