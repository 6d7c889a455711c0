"""Synthetic labelled sentences for training the PII tagger when no annotated text is available.

All values are randomly generated, so neither the examples nor the model contain real PII.
Hard negatives such as versions, prices and checksums teach the tagger what not to tag.
"""

import random
import re
import string
from collections.abc import Iterator

from buslake.llm.pii_patterns import Span, iban_remainder, is_card
from buslake.llm.pii_segments import WORD_LISTS

# Each template lists a kind, its value formats and their contexts. In a format, # is a digit and a
# placeholder in angle brackets is filled by `_ExampleGenerator.draw`. Kind None marks non-PII.
_STANDALONE_CONTEXTS = ("_", "_", "_.", "_,", "(_)")
_ASSIGNMENT_CONTEXTS = (
    "<secret>=_",
    "<secret>: _",
    '<secret> = "_"',
    "'<secret>': '_',",
    "DB_<secret>=_",
)
_DATE_FORMATS = (
    "19##-0#-1#",
    "1#/0#/19##",
    "1#.0#.19##",
    "1# <Month> 19##",
    "<Month> 1#, 19##",
)
_INTERNATIONAL_PHONE_FORMATS = (
    "+# (###) ###-####",
    "+## ## #### ####",
    "+###########",
    "+## # ## ## ## ##",
)
_NAME_CUE_CONTEXTS = ("name is _", "Name: _", "Regards, _")
_SENTENCE_CONTEXTS = (
    ". _ <word>",
    ". _. <Word>",
    "_ <particle>. <Word>",
    "_ <signs>",
    "_, <word>",
)
_STREET_FORMATS = (
    "## <Word> <Street>",
    "### <Word> <Word> <Street>",
    "#### <Word> <Street>",
)
_UNCUED_NAME_FORMATS = (
    "<Word> <Word>",
    "<Word> <Word>",
    "<Word> <Word> <Word>",
    "<Word> <Letter>. <Word>",
)
_NON_PERSON_NAME_FORMATS = (
    "<Word> <Thing>",
    "<Word> <Word> <Thing>",
    "<WORD> <Word> <Word> <Thing>",
)
_WORD_FORMATS = (
    "<Word> <Thing>",
    "<Word>",
    "<WORD>",
    "<word><word><word>",
    "<Word><word>",
)
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("<word>@<word>.com", "<word>.##@<word>#.<word>.org"),
        (*_STANDALONE_CONTEXTS, "<_>"),
    ),
    ("ip", ("<byte>.<byte>.<byte>.<byte>",), _STANDALONE_CONTEXTS),
    ("card", ("<card>",), _STANDALONE_CONTEXTS),
    ("phone", _INTERNATIONAL_PHONE_FORMATS, _STANDALONE_CONTEXTS),
    (
        "phone",
        ("(###) ###-####", "###-###-####", "###.###.####"),
        (*_STANDALONE_CONTEXTS, "<phone>: _"),
    ),
    (
        "phone",
        ("0## #### ####", "0# ## ## ## ##", "##########"),
        ("<phone>: _", "<phone> _"),
    ),
    (
        "secret",
        ("<hex>", "<hex>", "<random>", "<word>##", "<Word>####"),
        _ASSIGNMENT_CONTEXTS,
    ),
    (
        "secret",
        ("<word>", "########"),
        _ASSIGNMENT_CONTEXTS[:1] + _ASSIGNMENT_CONTEXTS[2:],
    ),
    ("secret", ("<hex>", "<random>", "<word>##"), ("<secret> is _", "Bearer _")),
    ("secret", ("AKIA<capitals>",), _STANDALONE_CONTEXTS),
    ("secret", ("ghp_<random>", "sk_live_<random>"), _STANDALONE_CONTEXTS),
    (
        "name",
        ("<Given> <Word>", "<Given> <Word> <Word>", "<Given> <particle> <Word>"),
        _STANDALONE_CONTEXTS,
    ),
    (
        "name",
        ("<Word>", "<Word> <Word>", "<Given> <Word>"),
        ("<Title>. _", "<Title> _", "Dear _,"),
    ),
    ("name", ("<Word> <Word>", "<Given> <Word>", "<Given>"), _NAME_CUE_CONTEXTS),
    (
        "name",
        ("<Letter>. <Word>", "<Word> <Letter>"),
        (*_NAME_CUE_CONTEXTS, "<Title>. _", "Dear _,"),
    ),
    ("name", _UNCUED_NAME_FORMATS, _STANDALONE_CONTEXTS),
    ("name", _UNCUED_NAME_FORMATS, ("<word> _ <word>", "<small> _", "_ <small>")),
    (
        "name",
        _UNCUED_NAME_FORMATS,
        ("<word>. _ <word>", "<word>. _ <small>", "<word>. _, <word>"),
    ),
    ("address", _STREET_FORMATS, _STANDALONE_CONTEXTS),
    (
        "address",
        ("## rue <particle> <Word>", "<Street> <Word> ##", "# <Word> <Street>"),
        _STANDALONE_CONTEXTS,
    ),
    (
        "birth_date",
        _DATE_FORMATS,
        ("born on _", "<birth>: _", "born _", "<birth> is _."),
    ),
    ("iban", ("<iban>",), (*_STANDALONE_CONTEXTS, "IBAN: _")),
    (
        "national_id",
        ("###-##-####", "###.###.###-##"),
        (*_STANDALONE_CONTEXTS, "<id>: _", "<id> _"),
    ),
    (None, _DATE_FORMATS, (*_STANDALONE_CONTEXTS, "on _", "<harmless> _")),
    (
        None,
        ("#", "##", "###", "####", "#.#", "#.##.#", "##.##", "#,###", "##%", "$###"),
        _STANDALONE_CONTEXTS,
    ),
    (
        None,
        ("#", "#.#", "#.##.#"),
        ("<Word> <Thing>, <Harmless> _.", "<WORD> <WORD>-<WORD> _."),
    ),
    (
        None,
        ("########", "############", "###-#-###-#####-#", "<hex>"),
        ("<harmless> _", "_"),
    ),
    (
        None,
        ("## ## ###", "####-####", "9##.<byte>.3##.<byte>", "<word>#", "@<word>"),
        _STANDALONE_CONTEXTS,
    ),
    (None, ("#" * 24, "#" * 40, "<hex>"), _STANDALONE_CONTEXTS),
    (None, _NON_PERSON_NAME_FORMATS, (*_STANDALONE_CONTEXTS, "_, <harmless> #.")),
    (
        None,
        ("<Small> <Word>", "<Small> <Small>", "<echo>", "<echo>"),
        _STANDALONE_CONTEXTS,
    ),
    (None, ("<Word> <Word>",), ("<word>. _.", "<Word>. _. <Word>")),
    (None, ("<Word>\n<Word>",), ("_ <word>", "<word>. _ <word>")),
    (
        None,
        ("<WORD><WORD><WORD>", "<capitals>"),
        (*_STANDALONE_CONTEXTS, "<WORD> _!", "<WORD>! _ <WORD>"),
    ),
    (
        None,
        ("<Garbled> <Garbled>", "<Word> <Letter>"),
        (*_STANDALONE_CONTEXTS, "<word>. _ <word>"),
    ),
    (
        None,
        ("<WORD> <WORD> <WORD>", "<WORD> <PARTICLE> <WORD>", "<signs> <signs>"),
        _STANDALONE_CONTEXTS,
    ),
    (
        None,
        ("<Word> <particle>", "<Word> <street>", "<Particle>", "<Street>"),
        _SENTENCE_CONTEXTS,
    ),
    (None, ("<Letter>",), _SENTENCE_CONTEXTS),
    (None, _WORD_FORMATS, ("_ ####",)),
    (
        None,
        ("<secret>", "<Secret>", "<name>", "<Name>", "<phone>", "<title>", "<given>"),
        _STANDALONE_CONTEXTS,
    ),
    (
        None,
        ("<Given>", "<secret> is <word>", "<name> of <Word>", "<secret>. <Word>"),
        _STANDALONE_CONTEXTS,
    ),
)
_STOPWORDS = "the of and to in is at on for with by de la del von und que".split()


class _ExampleGenerator(random.Random):
    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def in_fours(self, value: str, separators: tuple[str, ...]) -> str:
        return self.choice(separators).join(re.findall(".{1,4}", value))

    def draw(self, placeholder: str) -> str:
        match placeholder:
            case "word":
                return self.run(string.ascii_lowercase, 2, 11)
            case "echo":
                return " ".join([self.draw("word").title()] * self.randint(2, 6))
            case "letter":
                return self.choice(string.ascii_lowercase)
            case "garbled":
                return self.run("bcdfghjkpqstvx", 3, 4) + self.draw("word")
            case "signs":
                return self.run(string.punctuation, 1, 3)
            case "byte":
                return str(self.randrange(256))
            case "hex":
                return self.run("0123456789abcdef", 10, 48)
            case "random":
                return self.run(string.ascii_letters + string.digits, 8, 40)
            case "capitals":
                return self.run(
                    string.ascii_uppercase + self.choice(("", "234567")), 16, 16
                )
            case "card":
                body = self.run(string.digits, 14, 15)
                number = next(
                    filter(
                        is_card, (body + check_digit for check_digit in string.digits)
                    )
                )
                return self.in_fours(number, ("", " ", "-"))
            case "iban":
                country = self.run(string.ascii_uppercase, 2, 2)
                body = self.run(string.digits, 14, 23)
                check_digits = 98 - iban_remainder(f"{country}00{body}")
                return self.in_fours(f"{country}{check_digits:02}{body}", ("", " "))
        return self.choice(WORD_LISTS[placeholder])

    def fill(self, template: str) -> str:
        def replace_placeholder(match: re.Match) -> str:
            if not match[1]:
                return self.choice(string.digits)
            value = self.draw(match[1].lower())
            if match[1].islower():
                return value
            return value.title() if match[1].istitle() else value.upper()

        return re.sub(r"<([A-Za-z]+)>|#", replace_placeholder, template)

    def wrapped(self, text: str, probability: float) -> str:
        return re.sub(" ", lambda _: "\n" if self.random() < probability else " ", text)

    def prose(self) -> list[str]:
        templates = (
            "<word>",
            "<word>",
            "<word>,",
            "<word>.",
            "<Word>.",
            "<Word> <word>",
            "|",
        )
        choices = (
            self.choice(templates if self.random() < 0.7 else _STOPWORDS)
            for _ in range(2)
        )
        return [self.fill(template) for template in choices if self.random() < 0.8]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` sentences with their PII spans. The output is deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        kind, formats, contexts = generator.choice(_EXAMPLE_TEMPLATES)
        prefix, _, suffix = generator.choice(contexts).rpartition("_")
        before = generator.wrapped(
            " ".join([*generator.prose(), generator.fill(prefix)]), 0.2
        )
        value = generator.wrapped(generator.fill(generator.choice(formats)), 0.05)
        after = generator.wrapped(
            " ".join([generator.fill(suffix), *generator.prose()]), 0.2
        )
        if kind == "name":
            # Move a following capitalised word to a new line, or it would read as part of the name.
            after = re.sub(r"\A (?=[A-Z])", "\n", after)
        text = before + value + after
        yield text, [Span(kind, len(before), len(before) + len(value))] if kind else []
