"""Predefined queries, each applying one operator to a full corpus table under `sf_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.llm import host_quality, licenses, packing, pii, sentence_pieces, toxicity
from buslake.llm.near_duplicates import find_near_duplicate_groups
from buslake.llm.pii_patterns import PATTERN_KINDS
from buslake.llm.repeats import remove_repeated_substrings
from buslake.llm.sketches import Similarity
from buslake.llm.tables import read_table, get_tokenizer_path
from buslake.llm.url_filter import SiteRule, classify_urls

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
PACKING_VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path and verdict, along with the matching site rule or terms."""
    return classify_urls(read_table(spark, sf_dir, "pages"), SITE_RULES).select(
        *(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "strict_hits",
            "soft_hits",
            "soft_weight",
        ),
        F.array_join("terms", ",").alias("terms"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.filter(~toxicity.held_out()))
    return toxicity.score_toxicity(docs, model).select(
        *("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted"),
        F.size("hits").alias("n_hits"),
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(docs, Similarity(shingle_words=2))


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk and its position in a packed sequence of up to 2,048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    return packing.pack_documents(docs, get_tokenizer_path(PACKING_VOCABULARY))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, along with counts and a hash of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return pii.find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using `source` as the host."""
    return host_quality.evaluate_quality_by_host(
        read_table(spark, sf_dir, "documents"), "source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule_failed", "host", "host_rate", "host_rejected"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels and top score. Base columns cover common notices."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    scanned = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    common_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(licenses.COMMON_NOTICES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(common_notices).cast("bigint").alias("n_base"),
        F.array_min(common_notices["word"]).alias("first_word"),
        F.array_max(common_notices["word"]).alias("last_word"),
        format_labels(common_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return sentence_pieces.encode(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
