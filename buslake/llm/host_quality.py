"""Document quality rules, and host filtering based on an empirical Bayes smoothed failure rate.

Only built-in Spark expressions are used. Text metrics are computed within each row, so only a few
numbers per document are ever materialized or shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.llm.texts import let, null_to_empty, with_struct_fields
from buslake.operators.skew import broadcast_if_small
from buslake.session import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MIN_CORRELATION = 1e-6


class QualityRules(NamedTuple):
    """Document quality thresholds, and the failure rate above which a host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Pseudo-counts of failures (`alpha`) and passes (`beta`) added to each host's observed counts."""

    alpha: float
    beta: float


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so duplicates are adjacent."""
    num_trigrams = F.size(words) - 2
    shifted = [F.slice(words, start, num_trigrams) for start in (1, 2, 3)]
    trigrams = F.transform(
        F.arrays_zip(*shifted),
        lambda trigram, pos: F.struct(
            F.concat_ws(" ", trigram["0"], trigram["1"], trigram["2"]).alias("window"),
            pos.alias("at"),
        ),
    )

    def filter_repeated(sorted_trigrams: Column) -> Column:
        return F.filter(
            sorted_trigrams,
            lambda trigram, i: (
                trigram["window"] == F.get(sorted_trigrams, i - 1)["window"]
            )
            | (trigram["window"] == F.get(sorted_trigrams, i + 1)["window"]),
        )

    starts = let(F.sort_array(trigrams), filter_repeated)["at"]
    covered_positions = F.flatten(
        F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(
        num_trigrams > 1, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules; all are 0 for null or empty text."""
    text = null_to_empty(text)

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def apply_rules(docs_df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the text metrics, `base_failed` (short or repetitive) and `rule_failed` (any rule)."""
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    symbols_failed = (
        100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words
    )
    dup_lines_failed = 100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col(
        "n_lines"
    )
    return with_struct_fields(docs_df, compute_text_metrics(F.col("text"))).withColumns(
        {
            "base_failed": base_failed,
            "rule_failed": base_failed | symbols_failed | dup_lines_failed,
        }
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to all `(host_docs, host_failures)` by the beta-binomial method of moments.

    Overdispersion between hosts sets the prior strength: similar hosts shrink strongly toward the
    global rate, while dissimilar hosts stay close to their observed rates. The strength is at least
    two pseudo-documents, and exactly two when the counts cannot estimate the dispersion.
    """
    host_docs = F.col("host_docs").cast("double")
    host_failures = F.col("host_failures").cast("double")
    num_hosts, total_docs, total_failures, weighted_sum_sq_rates, sum_sq_docs = (
        hosts_df.agg(
            F.count("*"),
            F.sum(host_docs),
            F.sum(host_failures),
            F.sum(host_failures**2 / host_docs),
            F.sum(host_docs**2),
        ).first()
    )
    if not num_hosts:
        return BetaPrior(1.0, 1.0)
    mean, strength = total_failures / total_docs, 2.0
    denominator = total_docs - sum_sq_docs / total_docs - (num_hosts - 1)
    if 0 < mean < 1 and denominator > 0:
        chi_squared = (weighted_sum_sq_rates - total_docs * mean**2) / (
            mean * (1 - mean)
        )
        correlation = max(
            (chi_squared - (num_hosts - 1)) / denominator, _MIN_CORRELATION
        )
        strength = max(1 / correlation - 1, strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_quality_by_host(
    docs_df: DataFrame, host: str | Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with `doc_id`, text metrics, host statistics and a `kept` flag.

    `host` gives each document's domain. A host is rejected when the posterior mean of its failure
    rate exceeds the threshold. A document is kept unless it fails a base rule or its host is rejected.

    Null or empty text has no words and fails. A document with a null host has null host statistics
    and is evaluated on the base rules alone. Duplicate rows and null ids count like any other row,
    other columns are ignored, and an empty input returns no rows.
    """
    with_host_df = docs_df.withColumn(
        "host", F.col(host) if isinstance(host, str) else host
    )
    metrics_df = materialize(
        apply_rules(with_host_df.select("doc_id", "host", "text"), rules).drop("text")
    )
    hosts_df = materialize(
        metrics_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if("rule_failed").alias("host_failures"),
        )
    )
    alpha, beta = fit_prior(hosts_df)
    posterior_rate = (F.col("host_failures") + alpha) / (
        F.col("host_docs") + alpha + beta
    )
    host_stats_df = hosts_df.withColumns(
        {
            "host_rate": posterior_rate,
            "host_rejected": posterior_rate > rules.max_host_failure_rate,
        }
    )
    joined_df = metrics_df.join(
        broadcast_if_small(host_stats_df, hosts_df.count()), "host", "left"
    )
    return joined_df.fillna({"host_rejected": False}).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_rejected")
    )
