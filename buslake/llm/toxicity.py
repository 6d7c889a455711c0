"""Toxicity scoring with a learned lexicon, fuzzy matching and context-based weights.

Each term hit is weighted by the term's reliability and by its context: abuse directed at a person
gets a higher weight, while quoted or reported terms are counted separately. A small logistic
regression model converts the summed weights into a score.
"""

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from buslake.llm.lexicon import FuzzyLexicon
from buslake.llm.steps import materialize_step, interim_steps
from buslake.llm.texts import (
    BoundedCache,
    null_to_empty,
    apply_text_udf,
    with_struct_fields,
)
from buslake.operators.skew import broadcast_if_small, join_with_aggregate

# Symbols used as letter substitutes are part of a word when they appear between word characters.
_WORD_PATTERN = re.compile(r"\w+(?:[@$*!]+\w+)*")
_CONTEXT_CHARACTERS = 160
_CONTEXT_WORDS = 4
_PASSAGE_CHARACTERS = 600
_OPENING_QUOTE_PATTERN = re.compile(
    r"""(?:(?<!\w)["'](?!\s)|[“„«‘])(?:[^"'”»’]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE_PATTERN = re.compile(r"""["”“»]|['’](?!\w)""")
# Reported-speech markers and second-person words in English, French, German and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes called quoted word term insult slur dit écrit mot terme sagte schrieb
    nannte wort begriff dijo escribió llamó palabra término""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself tu toi vous dich bist eres usted tú".split()
)

# Model features and their prior weights. Under the prior, one plain hit of a reliable term is
# toxic, as are two misspelled hits close together, while quoted hits are not.
PRIOR_WEIGHTS = {
    "bias": -4.0,
    "plain": 3.5,
    "plain_passage": 3.5,
    "misspelled_passage": 4.5,
    "quoted_passage": 1.0,
    "length": 0.0,
}
_PRIOR_PRECISION = 0.5
_STEM_CHARACTERS = 5
_MIN_RELIABILITY = 0.45
_CALIBRATION_FOLDS = 4
_CACHE_SIZE = 500_000
_NEGATIVES_PER_TERM = 20
_HIT_FIELDS = "start: int, term: string, kind: string, weight: double"
_SCORE_FIELDS = f"score double, hits array<struct<{_HIT_FIELDS}>>, inputs array<double>"


class TermHit(NamedTuple):
    """A term match at a code point offset. `kind` is `plain`, `misspelled` or `quoted`."""

    start: int
    term: str
    kind: str
    weight: float


def _classify_context(text: str, start: int, end: int) -> tuple[bool, bool]:
    """Return whether the span is quoted or reported, and whether it is directed at a person."""
    context_start = max(start - _CONTEXT_CHARACTERS, 0)
    _, line_break, before = text[context_start:start].rpartition("\n")
    after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    preceding_words = _WORD_PATTERN.findall(re.split(r"[.!?]\s", before)[-1])[
        -_CONTEXT_WORDS:
    ]
    following_words = _WORD_PATTERN.findall(after)[:_CONTEXT_WORDS]
    is_directed = not _SECOND_PERSON_WORDS.isdisjoint(preceding_words + following_words)
    in_quotes = _CLOSING_QUOTE_PATTERN.search(after) and _OPENING_QUOTE_PATTERN.search(
        before
    )
    in_blockquote = (line_break or not context_start) and before.lstrip().startswith(
        "> "
    )
    is_reported = not is_directed and not _REPORTED_SPEECH_WORDS.isdisjoint(
        preceding_words
    )
    return bool(in_quotes or in_blockquote or is_reported), is_directed


def _max_passage_weight(hits: list[TermHit]) -> float:
    max_weight = window_weight = left = 0
    for hit in hits:
        window_weight += hit.weight
        while hit.start - hits[left].start > _PASSAGE_CHARACTERS:
            window_weight = window_weight - hits[left].weight
            left = left + 1
        max_weight = max(max_weight, window_weight)
    return max_weight


def _extract_features(hits: list[TermHit], text: str) -> list[float]:
    plain, misspelled, quoted = (
        [hit for hit in hits if hit.kind == kind]
        for kind in ("plain", "misspelled", "quoted")
    )
    weight_sums = sum(hit.weight for hit in plain), *map(
        _max_passage_weight, (plain, misspelled, quoted)
    )
    # Length can discount spurious hits, but must not affect the score of a text with no hits.
    length = len(text) / _PASSAGE_CHARACTERS if hits else 0
    return [1.0, *map(math.log1p, (*weight_sums, length))]


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase without shifting offsets; only the dotted capital I would become two characters."""
    return text.replace("İ", "i").lower()


def _sigmoid(logit):
    return (1 + np.tanh(logit / 2)) / 2


def _score_text(
    text: str, spelled: Callable[[str], tuple | None], weights: tuple[float, ...]
) -> tuple:
    """Return a text's score, hits and features. `spelled` maps a word to (term, reliability)."""
    lowercased = _lower_preserving_offsets(text)
    hits = []
    matched_words = set(filter(spelled, set(_WORD_PATTERN.findall(lowercased))))
    for token in _WORD_PATTERN.finditer(lowercased) if matched_words else ():
        if token[0] in matched_words:
            term, reliability = spelled(token[0])
            is_quoted, is_directed = _classify_context(lowercased, *token.span())
            kind = (
                "quoted" if is_quoted else "plain" if token[0] == term else "misspelled"
            )
            hits.append(
                TermHit(token.start(), term, kind, reliability * (1.0 + is_directed))
            )
    features = _extract_features(hits, text)
    return float(_sigmoid(np.dot(weights, features))), hits, features


def _distinct_words() -> Column:
    def tokenize(text: str) -> tuple:
        return (list(set(_WORD_PATTERN.findall(_lower_preserving_offsets(text)))),)

    return apply_text_udf(F.col("text"), lambda: tokenize, "words array<string>")[
        "words"
    ]


def _match_terms(words: DataFrame, terms: Mapping[str, float]) -> DataFrame:
    """Return the rows whose `word` fuzzy-matches a term, with match details and its reliability."""

    def build_matcher() -> Callable[[str], tuple]:
        match_word = FuzzyLexicon(terms).reading
        return lambda word: (
            (*match, terms[match[2]]) if (match := match_word(word)) else (None,) * 4
        )

    schema = "disguised boolean, edits int, term string, reliability double"
    return with_struct_fields(
        words, apply_text_udf(F.col("word"), build_matcher, schema)
    ).dropna(subset="term")


@dataclass(frozen=True)
class ToxicityModel:
    """An in-memory model of lowercase `terms`, their reliability, and similar `ordinary` words."""

    terms: Mapping[str, float]
    ordinary: frozenset[str] = frozenset()
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def scorer(self) -> Callable[[str], tuple]:
        """Return a function that maps a text to its score, hits and features."""
        lexicon = FuzzyLexicon(self.terms)

        def lookup_term(word: str) -> tuple | None:
            term = word not in self.ordinary and lexicon.recognise(word)
            return (term, self.terms[term]) if term else None

        return partial(
            _score_text,
            spelled=BoundedCache(lookup_term, _CACHE_SIZE).__getitem__,
            weights=self.weights,
        )

    def scored(self, docs: DataFrame, *excluded_fields: str) -> DataFrame:
        """Add `score`, `hits` and `inputs`, except for `excluded_fields`, without a shuffle."""
        score_struct = apply_text_udf(F.col("text"), self.scorer, _SCORE_FIELDS)
        return with_struct_fields(docs, score_struct.dropFields(*excluded_fields))


@dataclass(frozen=True)
class LargeToxicityModel:
    """A model that keeps `terms` and `ordinary` words in DataFrames, as they do not fit one task.

    It produces exactly the same scores as a `ToxicityModel` with the same words.
    """

    terms: DataFrame
    ordinary: DataFrame
    shards: int
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def _spellings(self, words: DataFrame) -> DataFrame:
        """Find each word's best-matching term and its reliability, one term shard at a time."""
        candidates = materialize_step(words.join(self.ordinary, "word", "left_anti"))

        def match_shard(shard: int) -> DataFrame:
            shard_terms = self.terms.filter(
                F.pmod(F.xxhash64("word"), self.shards) == shard
            )
            return materialize_step(
                _match_terms(candidates, dict(shard_terms.collect()))
            )

        matches = reduce(DataFrame.union, map(match_shard, range(self.shards)))
        best_match = F.min_by(
            F.struct("term", "reliability"), F.struct("disguised", "edits", "term")
        )
        return materialize_step(
            matches.groupBy("word").agg(best_match.alias("spelling"))
        )

    def scored(self, docs: DataFrame, *excluded_fields: str) -> DataFrame:
        """Add `score`, `hits` and `inputs`, except for `excluded_fields`, by joining on words."""
        weights = self.weights
        digest = F.sha2(null_to_empty("text"), 256).alias("digest")

        def score_payload(payload: str) -> tuple:
            header, _, text = payload.partition("\n")
            term_lookup = {
                word: tuple(match.values())
                for word, match in json.loads(header).items()
            }
            return _score_text(text, term_lookup.get, weights)

        doc_words = docs.select(digest, "text").select(
            "digest", F.explode(_distinct_words())
        )
        doc_words = doc_words.toDF("digest", "word")
        matched_words = doc_words.join(
            self._spellings(doc_words.select("word").distinct()), "word"
        )
        matches_json = F.to_json(
            F.map_from_entries(F.collect_set(F.struct("word", "spelling")))
        )
        headers = materialize_step(
            matched_words.groupBy("digest").agg(matches_json.alias("head"))
        )
        joined = docs.select(F.struct("*").alias("row"), digest).join(
            headers, "digest", "left"
        )
        payload_col = F.concat_ws("\n", F.coalesce("head", F.lit("{}")), "row.text")
        score_struct = apply_text_udf(payload_col, lambda: score_payload, _SCORE_FIELDS)
        return with_struct_fields(
            joined, score_struct.dropFields(*excluded_fields), within="row"
        )


Model = ToxicityModel | LargeToxicityModel


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean documents containing each word, separately for calibration rows."""
    doc_words = examples.select(
        "calibrates", "toxic", F.explode_outer(_distinct_words()).alias("word")
    )
    return doc_words.groupBy("word", "calibrates").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )


def _compute_reliabilities(word_totals: DataFrame, label_counts: Row) -> DataFrame:
    """Compute each word's toxic document rate, rescaled from 0 at the base rate to 1 at 100%.

    The rate is shrunk towards that of the other words with the same stem, so that a rare inflection
    of an insult scores high and a rare word that co-occurs with abuse by chance does not. Chance
    co-occurrences increase with the number of toxic documents, so shrinkage grows with its log.
    """
    prior_strength = math.log(label_counts.toxic + 10)

    def smoothed_rate(toxic: Column, clean: Column, prior: Column) -> Column:
        return (toxic + prior_strength * prior) / (toxic + clean + prior_strength)

    toxic, clean = F.col("toxic"), F.col("clean")
    base_rate = F.lit(label_counts.toxic / max(label_counts.rows, 1))
    words = word_totals.withColumn("stem", F.substring("word", 1, _STEM_CHARACTERS))
    stem_totals = words.groupBy("stem").agg(
        F.sum(toxic).alias("toxics"), F.sum(clean).alias("cleans")
    )
    stem_rate = smoothed_rate(
        F.col("toxics") - toxic, F.col("cleans") - clean, base_rate
    )
    toxic_rate = smoothed_rate(toxic, clean, F.greatest(stem_rate, base_rate))
    reliability = F.try_divide(toxic_rate - base_rate, 1 - base_rate).alias(
        "reliability"
    )
    return join_with_aggregate(words.filter(toxic > 0), stem_totals, "stem").select(
        "word", reliability
    )


def _learn_lexicon(word_counts: DataFrame, label_counts: Row, max_terms: int) -> Model:
    """Build a model with all reliable words as terms, excluding benign words that resemble them."""
    toxic, clean = F.col("toxic"), F.col("clean")
    sum_exprs = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    word_totals = materialize_step(word_counts.dropna().groupBy("word").agg(*sum_exprs))
    is_reliable = F.col("reliability") > _MIN_RELIABILITY
    reliable_terms = materialize_step(
        _compute_reliabilities(word_totals, label_counts).filter(is_reliable)
    )
    benign_words = (
        word_totals.filter(clean >= toxic)
        .select("word")
        .join(reliable_terms, "word", "left_anti")
    )
    num_shards = math.ceil(reliable_terms.count() / max_terms)
    if num_shards > 1:
        return LargeToxicityModel(reliable_terms, benign_words, num_shards)
    terms = dict(
        sorted(reliable_terms.collect(), key=lambda row: (-row.reliability, row.word))
    )
    false_positives = materialize_step(_match_terms(benign_words, terms).select("word"))
    if false_positives.count() > _NEGATIVES_PER_TERM * max_terms:
        return LargeToxicityModel(reliable_terms, false_positives, num_shards)
    return ToxicityModel(
        terms, frozenset(row.word for row in false_positives.collect())
    )


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a Gaussian prior on the weights."""
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - _PRIOR_PRECISION * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def held_out() -> Column:
    """Return whether a row's `doc_id` is in the 20% holdout set reserved for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_terms: int = 5_000,
    max_fit_rows: int = 100_000,
) -> Model:
    """Train a model on the documents that have a `toxic` label of 0 or 1 in `labels`.

    The lexicon is built from word counts over all labelled documents and is never truncated: above
    `max_terms` terms, or twenty times as many similar benign words, it is kept in DataFrames
    instead of in memory.

    The six weights are fitted on a calibration fold (a quarter of the texts, up to `max_fit_rows`),
    with features from a lexicon learned without that fold. Identical texts are deduplicated, null
    labels and ids are dropped, and an id with both labels is treated as toxic. With no examples,
    the lexicon is empty and nothing is classified as toxic.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = materialize_step(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    )
    label_counts = doc_labels.agg(
        F.count("*").alias("rows"), F.count_if("toxic").alias("toxic")
    ).first()
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels, label_counts.rows), "doc_id"
    )
    text_hash = F.xxhash64("text")
    is_calibration = (F.pmod(text_hash, _CALIBRATION_FOLDS) == 0).alias("calibrates")
    with interim_steps(docs.sparkSession) as store_step:
        examples = store_step(
            labelled_docs.select("text", "toxic", is_calibration).distinct()
        )
        word_counts = store_step(_count_words_by_label(examples))
        out_of_fold_model = _learn_lexicon(
            word_counts.filter("NOT calibrates"), label_counts, max_terms
        )
        featurized = out_of_fold_model.scored(
            examples.filter("calibrates"), "score", "hits"
        )
        calibration_df = store_step(
            featurized.select(text_hash.alias("lot"), "toxic", "inputs")
        )
        sample = calibration_df.orderBy("lot", "toxic").limit(max_fit_rows).collect()
        features = np.array([row.inputs for row in sample]).reshape(
            -1, len(PRIOR_WEIGHTS)
        )
        weights = _fit_weights(features, np.array([row.toxic for row in sample], float))
        return replace(
            _learn_lexicon(word_counts, label_counts, max_terms), weights=weights
        )


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least 0.5) and the term `hits`.

    The score depends only on the full text, so duplicate rows get equal scores. Null and empty
    texts score the same as any text without hits. Only a `LargeToxicityModel` causes a shuffle.
    Empty input returns no rows, and the added columns overwrite any with the same name.
    """
    scored = model.scored(docs, "inputs")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
