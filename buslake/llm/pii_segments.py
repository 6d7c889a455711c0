"""Candidate segment generation and span-level feature extraction for the PII tagger."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, compress
from operator import eq

from buslake.llm.pii_patterns import is_card, is_iban, is_ip, is_phone
from buslake.llm.semi_crf import Segment
from buslake.llm.texts import BoundedCache

MAX_SEGMENT_TOKENS = 9
# The first alternative is only a fast path for the most common tokens.
TOKEN_PATTERN = re.compile(r"([a-z]+(?= )|\+?\w(?:[\w.@%+/-]*\w)?|\S)")
# Features shared by all lower-case words outside a cue window.
PROSE_FEATURES = ("bias", "prose")
CACHE_SIZE = 200_000

# Words that signal upcoming PII or a non-PII number, keyed by what they signal.
CUE_WORDS = {
    "secret": "password passwd pwd passphrase secret token api_key apikey access_key bearer",
    "title": "mr mrs ms miss dr prof herr frau monsieur madame señor señora",
    "name": "name dear sincerely regards signed",
    "phone": "phone tel telephone mobile fax call",
    "birth": "born birth birthday dob",
    "id": "ssn passport",
    "harmless": "version release order invoice page chapter isbn commit checksum published total",
}
# Words that occur inside PII entities.
ENTITY_WORDS = {
    "given": """james john robert michael william david thomas mary patricia jennifer linda susan
        sarah elizabeth anna maria pierre jean marie sophie hans peter klaus ursula josé juan carlos
        ana lucía carmen joão ahmed fatima priya olga""",
    "street": "street st avenue ave road rd lane boulevard drive rue calle avenida rua straße",
    "month": """january february march april may june july august september october november
        december""",
    "particle": "de da del van von la",
}
# Words that are often capitalised but are not personal names.
NON_PII_WORDS = {
    "small": "the of and to in is at on for with by as it this that from are was und que",
    "thing": """license licence commons foundation university institute company corporation inc
        ltd bank city station states kingdom""",
}
WORD_LISTS = {
    name: words.split()
    for name, words in (CUE_WORDS | ENTITY_WORDS | NON_PII_WORDS).items()
}
_WORD_TO_CLASS = {word: name for name, words in WORD_LISTS.items() for word in words}
_PII_INDICATOR_WORDS = frozenset(
    word for word, name in _WORD_TO_CLASS.items() if name not in NON_PII_WORDS
)
_CUE_WINDOW_TOKENS = 4
_IDENTIFIER_SPLIT_PATTERN = re.compile(r"_|(?<=[a-z])(?=[A-Z])")
# A word starting with three hard consonants is far more likely a code or a typo than a name.
_CONSONANT_CLUSTER_PATTERN = re.compile(
    "(?!t?s?ch|tsh)[bcdfghjkpqstvx]{3}", re.IGNORECASE
)
_SEPARATOR_PATTERN = re.compile(r"""[=:;"'<>\[\]{}|!?]""")
_VALIDATORS = {"ip": is_ip, "card": is_card, "phone": is_phone, "iban": is_iban}


def _token_shape(token: str) -> str:
    """Return the shape: `a`/`Aa` (word), `I` (initial), `d<n>` (n digits), `mix` (random-looking)."""
    if token.isalpha() and token.islower():
        return "a"
    if len(token) == 1 and token.isupper():
        return "I"
    if token.isalpha() and len(token) > 12 and not token.istitle():
        return "AAA" if token.isupper() else "mix"
    if token.isalpha():
        return "Aa" if token.istitle() else "A" if token.isupper() else "aA"
    if "@" in token[1:]:
        return "a@a.a" if "." in token.rpartition("@")[2] else "a@a"
    if any(map(str.isalpha, token)):
        return (
            "mix"
            if any(map(str.isdigit, token))
            else "Aa" if token.istitle() else "a-a"
        )
    return re.sub(r"\d+", lambda digits: f"d{min(len(digits[0]), 20)}", token[:64])


@dataclass(frozen=True, eq=False, slots=True)
class _TokenFeatures:
    """Token-level features. Tokens with the same shape and kind share one interned instance."""

    shape: str
    kind: str
    part: str
    joinable: bool


@lru_cache(CACHE_SIZE)
def _intern_token_features(shape: str, kind: str) -> _TokenFeatures:
    joinable = kind in ENTITY_WORDS or not (
        kind in CUE_WORDS or shape == "a" or _SEPARATOR_PATTERN.match(shape)
    )
    use_kind = kind and not (kind in NON_PII_WORDS and shape == "a")
    return _TokenFeatures(
        shape, kind, kind if use_kind else re.sub(r"d\d+", "d", shape), joinable
    )


def _get_token_features(token: str) -> _TokenFeatures:
    kind = _WORD_TO_CLASS.get(token.lower(), "")
    if not kind and ("_" in token or not token[1:].islower()):
        kind = _WORD_TO_CLASS.get(
            _IDENTIFIER_SPLIT_PATTERN.split(token)[-1].lower(), ""
        )
    return _intern_token_features(_token_shape(token), kind)


def _extract_text_features(text: str) -> tuple:
    """Extract the features of a segment's text that token-level features do not capture."""
    length_bucket = min(len(text) // 4, 8)
    num_digits = min(sum(map(str.isdigit, text)), 24)
    validated_kind = (
        next((name for name in _VALIDATORS if _VALIDATORS[name](text)), None)
        if num_digits > 3
        else None
    )
    # API keys are recognisable by their prefix and length, regardless of context.
    prefix, length = (
        (text[:4], len(text))
        if length_bucket > 3 and TOKEN_PATTERN.fullmatch(text)
        else (None, None)
    )
    words = text.split()
    has_letters = any(map(str.isalpha, text))
    flags = ()
    if len(words) > 1:
        if any(map(str.isalpha, compress(words, map(eq, words, words[1:])))):
            flags += ("echo",)
        if all(map(_CONSONANT_CLUSTER_PATTERN.match, words)):
            flags += ("unspeakable",)
        if "\n" in text:
            flags += ("wrapped",)
    return length_bucket, num_digits, has_letters, validated_kind, prefix, length, flags


_LOOKS = BoundedCache(_get_token_features, CACHE_SIZE)
_TRAITS = BoundedCache(_extract_text_features, CACHE_SIZE)
# The text features of a short word, even with a preceding full stop, depend only on the length.
_WORD_FEATURES_BY_LENGTH = {
    length: _extract_text_features("a" * length) for length in range(1, 16)
}
_EDGE = _TokenFeatures("", "", "", False)
_PLAIN = _intern_token_features("a", "")


def extract_segment_features(signature: tuple) -> list[str]:
    """Return the features shared by all segments with this `TokenSequence.signature`."""
    cue, before, token_features, after, text_features = signature
    length_bucket, num_digits, has_letters, validated_kind, prefix, length, flags = (
        text_features
    )
    shapes = [token.shape for token in token_features]
    classes = [token.kind for token in token_features]
    shape = " ".join(shapes)
    parts = " ".join(token.part for token in token_features)
    coarse_shape = re.sub(r"d\d+", "d", shape)
    return [
        "bias",
        f"shape={shape}",
        f"parts={parts}",
        f"parts={parts} cue={cue}",
        f"parts={parts} cue={cue} before={before} after={after}",
        f"known={sorted(set(classes) - {''})} cue={cue} digits={num_digits > 0}",
        f"outline={coarse_shape} size={length_bucket}",
        f"outline={coarse_shape} proof={validated_kind}",
        f"outline={coarse_shape} cue={cue}",
        f"proof={validated_kind}",
        f"digits={num_digits} letters={has_letters}",
        f"cue={cue}",
        f"cue={cue} before={before} first={shapes[0]}",
        f"first={classes[0] or shapes[0]} before={before}",
        f"last={classes[-1] or shapes[-1]} after={after}",
        *(f"head={prefix} {detail}" for detail in ("", length, coarse_shape) if prefix),
        *(f"{flag} {detail}" for flag in flags for detail in ("", parts, f"cue={cue}")),
        *(f"holds={kind}" for kind in classes if kind in NON_PII_WORDS),
    ]


class TokenSequence:
    """A whole text tokenised as one sequence. Cue windows and segments can span line breaks."""

    def __init__(self, text: str):
        pieces = TOKEN_PATTERN.split(text)
        offsets = list(accumulate(map(len, pieces)))
        self.text = text
        self.starts = offsets[:-1:2]
        self.ends = offsets[1::2]
        words = pieces[1::2]
        self.size = len(words)
        token_features, self.prose, self.cues = (
            [_PLAIN] * self.size,
            [True] * self.size,
            [None] * self.size,
        )
        for index, word in enumerate(words):
            if word.islower() and word.isalpha() and word not in _PII_INDICATOR_WORDS:
                continue
            features = token_features[index] = _LOOKS[word]
            if features.shape != "a":
                self.prose[index] = False
            if features.kind in CUE_WORDS:
                for cued_index in range(
                    index + 1, min(index + 1 + _CUE_WINDOW_TOKENS, self.size)
                ):
                    token_features[cued_index] = _LOOKS[words[cued_index]]
                    self.cues[cued_index], self.prose[cued_index] = features.kind, False
        self.looks = (*token_features, _EDGE)

    def openings(self, end: int) -> range:
        """Return the start indices of the candidate segments ending at `end`, shortest first."""
        start, token_features = end - 1, self.looks
        if token_features[start].joinable and not self.prose[start]:
            while (
                token_features[start - 1].joinable and end - start < MAX_SEGMENT_TOKENS
            ):
                start -= 1
        return range(end - 1, start - 1, -1)

    def signature(self, start: int, end: int) -> tuple:
        """Return a cache key that determines a segment's features, so equal ones are scored once."""
        token_features = self.looks
        text = self.text[self.starts[start] : self.ends[end - 1]]
        is_word = text.removeprefix(". ").isalpha()
        text_features = (
            is_word and _WORD_FEATURES_BY_LENGTH.get(len(text))
        ) or _TRAITS[text]
        return (
            self.cues[start],
            token_features[start - 1].part,
            token_features[start:end],
            token_features[end].part,
            text_features,
        )

    def segment(self, start: int, end: int) -> Segment:
        """Build a candidate segment with its features."""
        features = (
            PROSE_FEATURES
            if self.prose[end - 1]
            else extract_segment_features(self.signature(start, end))
        )
        return Segment(start, end, features)

    def segments(self) -> Iterator[Segment]:
        """Yield every token, and every run of up to `MAX_SEGMENT_TOKENS` joinable tokens."""
        for end in range(1, self.size + 1):
            yield from (self.segment(start, end) for start in self.openings(end))
