"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches, verified exactly.

Grouping only needs connectivity, not every edge, so no step emits all pairs within a bucket:

1. Documents with identical shingle sets are deduplicated to their smallest id.
2. Each remaining document is compared with the closest leader (smallest id) of its buckets. This
   connects nearly all of even a very large group, with one exact comparison per member.
3. Only buckets that still span several groups are searched exhaustively, in tiles of bounded size.
   Sketches narrow them down to candidate clusters, and only those documents' texts are compared.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from buslake.llm.components import find_connected_components
from buslake.llm.sketches import SKETCH_FIELDS, Similarity, hamming_distance
from buslake.llm.steps import materialize_step, interim_steps, materialize_lookup_table
from buslake.llm.texts import null_to_empty, apply_text_udf, with_struct_fields
from buslake.operators.skew import join_with_aggregate

DOCUMENTS_PER_BLOCK = 1024
_SHINGLES_PER_DOCUMENT = 400


def _find_candidate_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return `(bucket, doc_id, first)` for each member of an LSH bucket with multiple documents."""
    members = shingle_sets.select("doc_id", F.explode("bands").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return join_with_aggregate(
        members, id_ranges.filter("first < last").drop("last"), "bucket"
    )


def _link_to_bucket_leaders(
    members: DataFrame, doc_details: DataFrame, similarity: Similarity
) -> DataFrame:
    """Link each document to the bucket leader with the closest sketch, if the exact check passes."""

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = doc_details.select("doc_id", column)
        return pairs.join(values.toDF("a", "left"), "a").join(
            values.toDF("b", "right"), "b"
        )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = (
            (similarity.shingles(text.as_py()) for text in side)
            for side in (left, right)
        )
        return pa.array(list(map(similarity.links, *shingle_sets)), pa.bool_())

    pairs = (
        members.filter("first < doc_id")
        .select("first", "doc_id")
        .distinct()
        .toDF("a", "b")
    )
    distance = hamming_distance(F.col("left"), F.col("right")).alias("bits")
    closest = (
        join_pair_values(pairs, "odd")
        .groupBy("b")
        .agg(F.min(F.struct(distance, "a")).alias("best"))
    )
    sketch_matches = closest.filter(
        F.col("best.bits") <= similarity.most_differing_bits
    )
    text_pairs = join_pair_values(sketch_matches.select("best.a", "b"), "text")
    return text_pairs.filter(is_near_duplicate("left", "right")).select("a", "b")


def _plan_multi_label_buckets(members: DataFrame, block: int) -> DataFrame:
    """Return the dominant label (by weight) and block counts of each bucket with multiple labels.

    The first `outer` blocks hold the other labels; the next `inner` blocks hold the dominant one.
    """
    label_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    buckets = label_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "label")).alias("main"), F.sum("weight").alias("total")
    )
    total_weight = F.col("total")
    main_weight = F.col("main.weight")
    return buckets.filter(total_weight > main_weight).select(
        "bucket",
        F.col("main.label").alias("main"),
        F.ceil((total_weight - main_weight) / block).alias("outer"),
        F.when(total_weight > block, F.ceil(main_weight / block))
        .otherwise(0)
        .alias("inner"),
    )


def _group_into_tiles(
    members: DataFrame, payload: DataFrame, block: int
) -> GroupedData:
    """Group `(bucket, doc_id, label, weight)` rows into tiles covering a bucket's cross-label pairs.

    A tile holds one or two blocks. Blocks of the dominant label are never paired with each other,
    so a very large group of duplicates with a few outliers takes linear work.
    """
    outer, inner, own_block, other_block = map(
        F.col, ("outer", "inner", "block", "other")
    )
    in_main = (F.col("label") == F.col("main")) & (inner > 0)
    salt = F.xxhash64("doc_id")
    block_id = F.when(in_main, outer + F.pmod(salt, inner)).otherwise(
        F.pmod(salt, outer)
    )
    multi_label_members = join_with_aggregate(
        members, _plan_multi_label_buckets(members, block), "bucket"
    )
    blocked = multi_label_members.join(payload, "doc_id").withColumn("block", block_id)
    last_paired_block = F.when(in_main, outer).otherwise(outer + inner) - 1
    tiled = blocked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), last_paired_block))
    ).select(
        *("bucket", "label", *payload.columns),
        F.least(own_block, other_block).alias("low"),
        F.greatest(own_block, other_block).alias("high"),
        (own_block <= other_block).alias("in_low"),
        (own_block >= other_block).alias("in_high"),
    )
    return tiled.groupBy("bucket", "low", "high")


def _iter_sketch_matches(
    tile: pa.Table, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each low-block row with its sketch matches among high-block rows of other labels."""
    sketches = tile["odd"].combine_chunks().flatten().to_numpy().view(np.uint64)
    sketches = sketches.reshape(len(tile), -1)
    labels = tile["label"].to_numpy()
    pending = tile["in_high"].to_numpy().copy()
    for row in np.flatnonzero(tile["in_low"].to_numpy()).tolist():
        pending[row] = False
        candidates = np.flatnonzero(pending & (labels != labels[row]))
        matches = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
            <= max_distance
        ]
        if len(matches):
            yield row, matches


def _rebucket_by_sketch(tile: pa.Table, max_distance: int) -> pa.Table:
    """Assign documents connected by sketch matches to a bucket keyed by their smallest id."""
    doc_ids = tile["doc_id"].to_numpy()
    buckets = doc_ids.copy()
    has_match = np.zeros(len(doc_ids), bool)
    for row, matches in _iter_sketch_matches(tile, max_distance):
        rows = np.append(matches, row)
        has_match[rows] = True
        buckets[np.isin(buckets, buckets[rows])] = buckets[rows].min()
    return pa.table({"bucket": buckets[has_match], "doc_id": doc_ids[has_match]})


def _find_verified_links(
    tile: pa.Table, similarity: Similarity, max_distance: int
) -> pa.Table:
    """Return exactly verified links that form a spanning forest over the tile's labels."""
    get_shingles = cache(lambda row: similarity.shingles(tile["text"][row].as_py()))
    labels = tile["label"].to_numpy().copy()
    links = []
    for row, matches in _iter_sketch_matches(tile, max_distance):
        for other in matches[labels[matches] != labels[row]].tolist():
            if labels[other] != labels[row] and similarity.links(
                get_shingles(row), get_shingles(other)
            ):
                links.append((row, other))
                labels[labels == labels[other]] = labels[row]
    id_pairs = tile["doc_id"].to_numpy()[np.array(links, int).reshape(-1, 2)]
    return pa.table({"a": id_pairs[:, 0], "b": id_pairs[:, 1]})


def _find_remaining_links(
    members: DataFrame,
    labels: DataFrame,
    doc_details: DataFrame,
    similarity: Similarity,
    block: int,
) -> DataFrame:
    """Search all buckets for links between documents with different labels."""
    max_distance = similarity.most_differing_bits

    def with_labels(df: DataFrame) -> DataFrame:
        joined = df.join(labels, "doc_id", "left")
        return joined.withColumn("label", F.coalesce("label", "doc_id"))

    def rebucket_tile(tile: pa.Table) -> pa.Table:
        return _rebucket_by_sketch(tile, max_distance)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_verified_links(tile, similarity, max_distance)

    labelled_members = with_labels(
        members.select("bucket", "doc_id", F.lit(1).alias("weight"))
    )
    tiles = _group_into_tiles(
        labelled_members, doc_details.select("doc_id", "odd"), block
    )
    candidates = tiles.applyInArrow(
        rebucket_tile, "bucket bigint, doc_id bigint"
    ).distinct()
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT).alias("weight")
    candidates = materialize_step(
        with_labels(candidates.join(doc_details.select("doc_id", weight), "doc_id"))
    )
    tiles = _group_into_tiles(
        candidates, doc_details.select("doc_id", "odd", "text"), block
    )
    return tiles.applyInArrow(verify_tile, "a bigint, b bigint")


def _label_components(
    sketched: DataFrame, texts: DataFrame, similarity: Similarity, block: int
) -> DataFrame:
    """Materialise each group's smallest id as the `label` of its other members."""
    representative = F.min(
        F.struct("doc_id", "version", "n_shingles", "bands", "odd")
    ).alias("first")
    with interim_steps(texts.sparkSession) as materialize_interim:
        shingle_sets = materialize_interim(
            sketched.groupBy("set_key").agg(representative).select("set_key", "first.*")
        )
        duplicate_links = sketched.select("set_key", F.col("doc_id").alias("a")).join(
            shingle_sets.select("set_key", F.col("doc_id").alias("b")), "set_key"
        )
        members = materialize_interim(_find_candidate_buckets(shingle_sets))
        candidate_ids = materialize_lookup_table(members.select("doc_id").distinct())
        candidate_sketches = shingle_sets.join(candidate_ids, "doc_id").drop(
            "set_key", "bands"
        )
        candidate_texts = texts.join(candidate_ids, "doc_id").distinct()
        doc_details = materialize_interim(
            candidate_sketches.join(candidate_texts, ["doc_id", "version"])
        )
        labels = find_connected_components(
            _link_to_bucket_leaders(members, doc_details, similarity)
        )
        links = materialize_interim(
            _find_remaining_links(members, labels, doc_details, similarity, block)
        )
        return find_connected_components(
            links.union(labels).union(duplicate_links.select("a", "b"))
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and a `kept` flag.

    `component_id` is the smallest id in the connected component, and that document is the one kept.
    `block` is roughly the number of documents a task compares at once and does not affect the result.

    A text that is null or has no words matches nothing. Rows that share an id count as one document
    with all their links. A row with a null id is kept and has no component. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    sketch = apply_text_udf(F.col("text"), similarity.sketcher, SKETCH_FIELDS)
    sketched = materialize_step(with_struct_fields(texts, sketch).drop("text"))

    valid_docs = sketched.filter("doc_id IS NOT NULL AND n_shingles > 0")
    labels = _label_components(valid_docs, texts, similarity, block)
    component_id = F.coalesce("label", "doc_id")
    return sketched.join(labels, "doc_id", "left").select(
        *("doc_id", "n_shingles", component_id.alias("component_id")),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` marks as `kept`, unchanged."""
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = materialize_lookup_table(
        groups.filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
