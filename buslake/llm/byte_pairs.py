"""Encode text as token ids using a `tokenizers` vocabulary file."""

import json
import re
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

# The pattern the byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level vocabularies map these bytes to themselves, and the rest sequentially from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Anything outside Latin, Greek, Cyrillic and general punctuation, which are stable in recent Unicode.
_FALLBACK_CHAR_PATTERN = re.compile("[^\x00-ԯḀ-⁯]")


def _is_plain_byte_level(spec: dict) -> bool:
    """Return whether the spec is byte-level BPE with no extra options and ids in merge-rank order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    options += [
        t[key]
        for t in spec["added_tokens"]
        for key in ("lstrip", "rstrip", "single_word")
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        options
    ):
        return False
    ranks = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return len(spec["added_tokens"]) <= 1 and ranks == sorted(set(ranks))


def _build_tiktoken_encoder(spec: dict) -> tiktoken.Encoding:
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def load_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Return an encoder that matches `tokenizers`, without truncating or adding special tokens.

    For plain byte-level vocabularies, `tiktoken` produces the same ids in a quarter of the time.
    The encoder falls back to `tokenizers` for characters that the two libraries' Unicode tables
    might classify differently, and for very long runs of one character class, which `tiktoken`
    rejects.
    """
    spec, tokenizer = json.loads(tokenizer_json), None
    fast_encoder = _build_tiktoken_encoder(spec) if _is_plain_byte_level(spec) else None

    def encode_fallback(text: str) -> list[int]:
        nonlocal tokenizer
        if tokenizer is None:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(text: str) -> list[int]:
        if fast_encoder is None or _FALLBACK_CHAR_PATTERN.search(text):
            return encode_fallback(text)
        try:
            return fast_encoder.encode(text, allowed_special="all")
        except ValueError:
            return encode_fallback(text)

    return encode
