"""Detect licence notices using a positional inverted index of their rarest words.

The scan uses only built-in Spark expressions. The index is as small as the templates, so it is
embedded in the query plan as a literal and each row is searched without a shuffle.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.llm.texts import ascii_lower, let, null_to_empty, with_struct_fields

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANCHORS_PER_TEMPLATE = 2
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, at: int, rank: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string,
    phrases: array<struct<at: int, words: array<string>>>,
    words: array<struct<at: int, word: string, share: double>>>>"""


class NoticeTemplate(NamedTuple):
    """A lower-case notice. Bracketed [key phrases] are required; other words add to the score."""

    label: str
    notice: str

    @property
    def words(self) -> list[str]:
        return re.findall(_WORD_PATTERN, self.notice)

    @property
    def phrases(self) -> list[tuple[int, list[str]]]:
        """The `(start position, words)` of each key phrase."""
        return [
            (
                len(re.findall(_WORD_PATTERN, self.notice[: phrase.start()])),
                re.findall(_WORD_PATTERN, phrase[1]),
            )
            for phrase in re.finditer(r"\[(.*?)\]", self.notice)
        ]


# Standard wording of public licence notices.
COMMON_NOTICES = (
    NoticeTemplate("mit", "released [under the mit license]"),
    NoticeTemplate("apache-2", "licensed under the [apache license, version 2].0"),
    NoticeTemplate("cc-by-nc", "licensed under [cc by-nc] 4.0"),
)
NOTICES = (
    *COMMON_NOTICES,
    NoticeTemplate(
        "mit",
        "[permission is hereby granted, free of charge], to any [person obtaining]",
    ),
    NoticeTemplate("mit", "[spdx-license-identifier: mit]"),
    NoticeTemplate("apache-2", "[spdx-license-identifier: apache-2].0"),
    NoticeTemplate("gpl-2", "under the [gnu general public license], [version 2]"),
    NoticeTemplate("gpl-3", "under the [gnu general public license], [version 3]"),
    *(
        NoticeTemplate(
            label,
            f"under the terms of the [gnu {variant} public license] as published by the free "
            f"software foundation, either [version {version}] of the license",
        )
        for label, variant, version in (
            ("gpl-2", "general", "2"),
            ("gpl-3", "general", "3"),
            ("lgpl-2.1", "lesser general", "2.1"),
            ("lgpl-3", "lesser general", "3"),
            ("agpl-3", "affero general", "3"),
        )
    ),
    NoticeTemplate(
        "mpl-2", "subject to the terms of the [mozilla public license], v. [2.0]"
    ),
    NoticeTemplate(
        "bsd", "[redistribution and use in source and binary forms], with or without"
    ),
    NoticeTemplate(
        "isc", "[permission to use, copy, modify, and/or distribute] this software"
    ),
    NoticeTemplate(
        "unlicense", "this is [free and unencumbered software] released into the public"
    ),
    NoticeTemplate("cc-by", "licensed under [cc by 4.0]"),
    NoticeTemplate("cc-by", "[creative commons attribution 4.0] international license"),
    NoticeTemplate("cc-by-sa", "licensed under [cc by-sa] 4.0"),
    NoticeTemplate(
        "cc-by-sa", "[creative commons attribution-sharealike] 4.0 international"
    ),
    NoticeTemplate(
        "cc-by-nc", "[creative commons attribution-noncommercial] 4.0 international"
    ),
    NoticeTemplate("cc0", "[cc0 1.0] universal public domain dedication"),
    NoticeTemplate("all-rights-reserved", "[all rights reserved]"),
)


def _nested_literal(value: list | Mapping, data_type: str) -> Column:
    """Convert a nested value to an expression that Spark constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0
    )


def compute_idf(
    docs_df: DataFrame, templates: Sequence[NoticeTemplate]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word over all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_terms = F.array_intersect(
        _tokenize(F.col("text")), _nested_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to every document so its count gives the corpus size.
    grouped_by_word = docs_df.select(
        F.explode(F.array_append(doc_terms, "")).alias("word")
    ).groupBy("word")
    doc_freqs = defaultdict(int, grouped_by_word.count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def build_inverted_index(
    templates: Sequence[NoticeTemplate], idf: Mapping[str, float]
) -> dict[str, list]:
    """Index each template by its anchors: the rarest key-phrase words, which every match contains."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        required_words = [
            pair
            for start, words in template.phrases
            for pair in enumerate(words, start)
        ]
        if not required_words:
            raise ValueError(f"the template {template.notice!r} has no [key phrase]")
        required_words.sort(key=lambda pair: -idf[pair[1]])
        for rank in range(_ANCHORS_PER_TEMPLATE):
            pos, word = required_words[rank % len(required_words)]
            postings[word].append({"template": template_id, "at": pos, "rank": rank})
    return postings


def _serialize_template(template: NoticeTemplate, idf: Mapping[str, float]) -> dict:
    total_idf = sum(idf[word] for word in template.words)
    return {
        "label": template.label,
        "phrases": [{"at": pos, "words": words} for pos, words in template.phrases],
        "words": [
            {"at": pos, "word": word, "share": idf[word] / total_idf}
            for pos, word in enumerate(template.words)
        ],
    }


def _find_candidates(
    words: Column, postings: Mapping[str, list], num_templates: int
) -> Column:
    """Return each `(template, origin)` at which all of the template's anchor words align.

    Each anchor word in the text votes for a template origin: its position in the text minus its
    position in the template. Votes are encoded as integers so Spark can intersect them by hashing.
    """
    index = _nested_literal(postings, _POSTINGS_SCHEMA)

    def get_votes(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda posting: F.struct(
                posting["rank"].alias("rank"),
                (
                    (pos - posting["at"]).cast("bigint") * num_templates
                    + posting["template"]
                ).alias("to"),
            ),
        )

    def intersect_votes(votes: Column) -> Column:
        primary_votes = F.filter(votes, lambda vote: vote["rank"] == 0)
        secondary_votes = F.filter(votes, lambda vote: vote["rank"] == 1)
        return F.array_intersect(primary_votes["to"], secondary_votes["to"])

    def decode_vote(vote: Column) -> Column:
        candidate = F.struct(F.pmod(vote, num_templates), F.floor(vote / num_templates))
        return candidate.cast("struct<template: int, origin: int>")

    anchor_positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*postings), pos))
    )
    return F.transform(
        let(F.flatten(F.transform(anchor_positions, get_votes)), intersect_votes),
        decode_vote,
    )


def _verify_candidates(words: Column, candidates: Column, templates: Column) -> Column:
    """Keep candidates whose key phrases all match in position, scored by the IDF of matched words."""

    def has_all_phrases(candidate: Column) -> Column:
        def matches_phrase(phrase: Column) -> Column:
            start = candidate["origin"] + phrase["at"]
            actual_words = F.when(
                start >= 0, F.slice(words, start + 1, F.size(phrase["words"]))
            )
            return actual_words.eqNullSafe(phrase["words"])

        return F.forall(templates[candidate["template"]]["phrases"], matches_phrase)

    def build_match(candidate: Column) -> Column:
        template = templates[candidate["template"]]
        origin = candidate["origin"]
        matched_words = F.filter(
            template["words"], lambda w: F.get(words, origin + w["at"]) == w["word"]
        )
        score = F.aggregate(
            matched_words, F.lit(0.0), lambda acc, word: acc + word["share"]
        )
        return F.struct(
            (origin + template["phrases"][0]["at"]).cast("bigint").alias("word"),
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            F.round(score, 6).alias("score"),
        )

    return F.sort_array(F.transform(F.filter(candidates, has_all_phrases), build_match))


def scan_licenses(
    docs_df: DataFrame, templates: Sequence[NoticeTemplate] = NOTICES
) -> DataFrame:
    """Add `n_words` and `notices`, an array of every template match in the text.

    Each notice has `word` (the zero-based position of its first key phrase), the `template` index,
    its `label`, and a `score`: the IDF-weighted fraction of template words that match in position.

    Null or empty text has no words and no notices. Overlapping notices are all reported. Each row,
    including duplicates, is scanned independently and in full. An empty input returns no rows, and
    the added columns replace any of the same name.
    """
    idf = compute_idf(docs_df, templates)
    postings = build_inverted_index(templates, idf)
    templates_col = _nested_literal(
        [_serialize_template(template, idf) for template in templates],
        _TEMPLATES_SCHEMA,
    )

    def scan_words(words: Column) -> Column:
        notices = _verify_candidates(
            words, _find_candidates(words, postings, len(templates)), templates_col
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), notices.alias("notices")
        )

    return with_struct_fields(docs_df, let(_tokenize(F.col("text")), scan_words))
