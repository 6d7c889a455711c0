"""URL filtering by explicit site rules, falling back to a weighted vocabulary."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.llm.texts import (
    ascii_lower,
    null_to_empty,
    apply_text_udf,
    with_struct_fields,
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = """strict_hits int, soft_hits int, soft_weight double, terms array<string>,
    vocabulary_blocks boolean"""


class SiteRule(NamedTuple):
    """A verdict (`allow` or `block`) for a host and its subdomains, under a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase terms that identify sites to block.

    A single strict term blocks a URL. Soft terms block it only when at least `soft_terms` distinct
    ones match and their weights sum to at least `soft_weight`.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    soft_terms: int = 2
    soft_weight: float = 1.0

    def matcher(self) -> Callable[[str], tuple]:
        """Return a function that counts a URL's terms in one Aho-Corasick pass and classifies it."""
        automaton = ahocorasick.Automaton()
        for term in {*self.strict, *self.soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_url(url: str) -> tuple:
            padded = f" {unquote(url).lower()} "
            hits = [
                term
                for end_index, term in (
                    automaton.iter(padded) if len(automaton) else ()
                )
                if not padded[end_index - len(term)].isalpha()
                and not padded[end_index + 1].isalpha()
            ]
            strict_count = sum(term in self.strict for term in hits)
            soft_matches = sorted(set(hits) - self.strict)
            weight = float(sum(self.soft[term] for term in soft_matches))
            meets_soft_threshold = (
                len(soft_matches) >= self.soft_terms and weight >= self.soft_weight
            )
            return (
                strict_count,
                len(hits) - strict_count,
                weight,
                sorted(set(hits)),
                strict_count > 0 or meets_soft_threshold,
            )

        return match_url


# Common terms on adult, gambling, pharmacy, piracy and advertising sites. Topic terms have a higher
# weight than the sales terms that accompany them.
_STRICT_TERMS = "porn porno pornography xxx hentai camgirl camgirls sexcam viagra cialis warez keygen"
_TOPIC_TERMS = """adult sex sexy nude nudes erotic escort escorts fetish casino casinos poker roulette
    slots jackpot bet bets betting gambling lottery pills pharmacy steroids payday torrent crack
    replica spam ads adserver popunder"""
_SALES_TERMS = """free cheap win bonus cash prize buy discount hot live girls cam dating loans click
    track tracker"""
DEFAULT_BLOCKLIST = Vocabulary(
    frozenset(_STRICT_TERMS.split()),
    {
        **dict.fromkeys(_TOPIC_TERMS.split(), 0.75),
        **dict.fromkeys(_SALES_TERMS.split(), 0.25),
    },
)


def _longest_matching_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(*match_exprs, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = DEFAULT_BLOCKLIST,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the vocabulary hits, the matched `rule` and the `verdict`.

    The longest matching rule applies, with `block` taking precedence on ties. If no rule matches,
    the vocabulary sets the verdict. Terms are matched against the full percent-decoded URL and only
    count when not adjacent to a letter, so "essex" does not match. No shuffle is required.

    A null URL, or one without `://`, has an empty host and path. Each row is classified
    independently, including duplicates, and the added columns overwrite any with the same name.
    """
    url = null_to_empty(url_col)
    host = ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1))
    hits = apply_text_udf(url, vocabulary.matcher, _HITS_SCHEMA)
    parsed = hits.withField("host", host).withField(
        "path", F.regexp_extract(url, _HOST_PATH_PATTERN, 2)
    )
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    vocabulary_verdict = F.when(F.col("vocabulary_blocks"), "block").otherwise("allow")
    return with_struct_fields(pages, parsed).withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], vocabulary_verdict),
        }
    )
