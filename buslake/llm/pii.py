"""Detect and redact PII with a semi-Markov CRF on top of validated pattern matches."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import compress, count
from operator import not_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.llm import semi_crf
from buslake.llm.pii_examples import generate_synthetic_examples
from buslake.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from buslake.llm.pii_segments import (
    PROSE_FEATURES,
    CACHE_SIZE,
    TokenSequence,
    extract_segment_features,
)
from buslake.llm.semi_crf import OUTSIDE_LABEL, SemiCrf
from buslake.llm.texts import BoundedCache, apply_text_udf, with_struct_fields

PII_KINDS = (
    *PATTERN_KINDS,
    "secret",
    "name",
    "address",
    "birth_date",
    "iban",
    "national_id",
)
NUM_SYNTHETIC_EXAMPLES = 3_000
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


def _build_training_example(
    text: str, spans: Sequence[Span]
) -> tuple[list, list] | None:
    """Return a text's candidate segments and gold path, or None if the spans do not align."""
    tokens = TokenSequence(text)
    candidates, path = list(tokens.segments()), []
    labels = {(start, end): PII_KINDS.index(kind) + 1 for kind, start, end in spans}
    for index, segment in enumerate(candidates):
        start, end = tokens.starts[segment.start], tokens.ends[segment.end - 1]
        if (start, end) in labels:
            path.append((index, labels[start, end]))
        elif segment.end - segment.start == 1 and all(
            b <= start or end <= a for a, b in labels
        ):
            path.append((index, OUTSIDE_LABEL))
    covered = [
        position for index, _ in path for position in range(*candidates[index][:2])
    ]
    return (candidates, path) if path and covered == list(range(tokens.size)) else None


def _fit_tagger(examples: Iterable[tuple[str, Sequence[Span]]]) -> SemiCrf:
    valid_examples = filter(
        None, (_build_training_example(text, spans) for text, spans in examples)
    )
    return semi_crf.fit(list(valid_examples), len(PII_KINDS) + 1)


@cache
def default_tagger() -> SemiCrf:
    """Return the tagger trained only on synthetic data. Training is deterministic and takes seconds."""
    return _fit_tagger(generate_synthetic_examples(NUM_SYNTHETIC_EXAMPLES))


def train_tagger(sentences: DataFrame, max_rows: int = 20_000) -> SemiCrf:
    """Train a tagger on the synthetic sentences followed by at most `max_rows` annotated ones.

    Rows have `text` and `spans` of `(kind, start, end)`. Rows with a null, or with a span that is
    not a candidate segment, are skipped.
    """
    sample = (
        sentences.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .limit(max_rows)
    )
    annotated = [
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample.collect()
    ]
    return _fit_tagger(
        [*generate_synthetic_examples(NUM_SYNTHETIC_EXAMPLES), *annotated]
    )


class Decoder:
    """Decodes a whole text into the entity spans of a tagger's highest-scoring segmentation.

    Every candidate segment is scored. A segment that scores below labelling its tokens as outside,
    regardless of the neighbouring labels, cannot be on an optimal path and is pruned. The dynamic
    program runs only on the remaining segments and gives the same result as without pruning.
    """

    def __init__(self, tagger: SemiCrf):
        transitions = tagger.transitions
        # Upper bounds on each label's gain over outside from its incoming and outgoing transitions.
        max_incoming_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0)
        max_outgoing_gain = (transitions - transitions[OUTSIDE_LABEL]).max(
            axis=1, initial=0
        )

        def score_segment(features: Sequence[str]) -> tuple[float, float]:
            """Return a segment's outside score and an upper bound on its score as an entity."""
            feature_ids = [tagger.numbers.get(name, -1) for name in features]
            scores = (
                tagger.weights[feature_ids].sum(axis=0)
                + transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
            )
            upper_bound = np.delete(
                scores + max_incoming_gain + max_outgoing_gain, OUTSIDE_LABEL
            ).max()
            return float(scores[OUTSIDE_LABEL]), float(upper_bound)

        self.tagger = tagger
        self.prose_worth = score_segment(PROSE_FEATURES)
        self.worth = BoundedCache(
            lambda signature: score_segment(extract_segment_features(signature)),
            CACHE_SIZE,
        )

    def _contenders(self, tokens: TokenSequence) -> Iterator[tuple[int, int]]:
        """Yield the `(start, end)` of each segment that could be an entity on an optimal path."""
        prose_outside_score, prose_upper_bound = self.prose_worth
        if prose_upper_bound >= prose_outside_score:
            yield from ((start, start + 1) for start in compress(count(), tokens.prose))
        outside_scores = [prose_outside_score] * tokens.size
        score_cache = self.worth
        signature = tokens.signature
        for end in compress(count(1), map(not_, tokens.prose)):
            outside_total = 0.0
            for start in tokens.openings(end):
                outside_score, upper_bound = score_cache[signature(start, end)]
                if start == end - 1:
                    outside_scores[start] = outside_score
                outside_total += outside_scores[start]
                if upper_bound >= outside_total:
                    yield start, end

    def __call__(self, text: str) -> Iterator[Span]:
        tokens = TokenSequence(text)
        starts_by_end = {}
        decode_mask = bytearray(tokens.size + 1)
        for start, end in self._contenders(tokens):
            starts_by_end.setdefault(end, {end - 1}).add(start)
            # Include the next token so that the transition out of an entity is scored.
            decode_mask[start : end + 1] = b"\1" * (end + 1 - start)
        for region in re.finditer(b"\1+", decode_mask[:-1]):
            region_start, region_end = region.span()
            candidates = [
                tokens.segment(start, end)._replace(
                    start=start - region_start, end=end - region_start
                )
                for end in range(region_start + 1, region_end + 1)
                for start in sorted(starts_by_end.get(end, [end - 1]), reverse=True)
            ]
            for start, end, label in self.tagger.decode(candidates):
                bounds = (
                    tokens.starts[region_start + start],
                    tokens.ends[region_start + end - 1],
                )
                yield Span(PII_KINDS[label - 1], *bounds)


def _make_span_finder(tagger: SemiCrf) -> Callable[[str], list[tuple]]:
    decoder = Decoder(tagger)

    def find_spans(text: str) -> list[tuple]:
        pattern_spans = find_pattern_spans(text)
        covered = bytearray(len(text))
        for _, start, end in pattern_spans:
            covered[start:end] = b"\1" * (end - start)
        tagger_spans = [
            span for span in decoder(text) if not all(covered[span.start : span.end])
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in tagger_spans
        ]
        return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))

    return find_spans


def _redact(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(docs: DataFrame, tagger: SemiCrf | None = None) -> DataFrame:
    """Add `spans` of `(kind, start, end, by_pattern)`, ordered by kind and start, and `redacted`.

    Pattern matches are always kept, and the tagger adds any spans they do not already cover.
    `redacted` replaces each span with a placeholder such as `[EMAIL]`; overlapping spans share one.
    The tagger, whether supplied or default, decodes all of a text's tokens as one sequence.

    A null or empty text has no spans and is unchanged. Every row, including duplicates, is scanned
    in full and independently, without a shuffle. Empty input returns no rows, and the added columns
    overwrite any existing columns of the same name.
    """
    model = tagger or default_tagger()

    def make_redactor() -> Callable[[str], tuple]:
        find_spans = _make_span_finder(model)
        return lambda text: (
            spans := find_spans(text),
            _redact(text, spans) if spans else None,
        )

    tagged = with_struct_fields(
        docs,
        apply_text_udf(
            F.col("text"), make_redactor, f"{_SPANS_SCHEMA}, redacted string"
        ),
    )
    return tagged.withColumn("redacted", F.coalesce("redacted", "text"))
