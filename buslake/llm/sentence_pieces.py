"""Exact encoding and decoding for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of its own text (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). The
encoder therefore picks the longest piece compatible with the previous one, and backtracks when
there is none.
"""

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from buslake.llm.texts import BoundedCache, apply_text_udf, with_struct_fields

_SPACE_MARKER = "▁"
# Split words before a space, around a newline, and between a letter and a period or comma.
_WORD_PATTERN = re.compile(r"▁*[A-Za-zÀ-ÿ]+(?=[▁.,])|▁*[^▁\n]+|▁+|\n")
_CROSS_WORD_PATTERN = re.compile(r"[^▁]▁|.\n|\n.|[A-Za-zÀ-ÿ][.,]", re.DOTALL)
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64


class SentencePieceModel:
    """A BPE model with byte fallback. Uses `sentencepiece` only for loading and normalization."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        self.normalize = processor.normalize
        self.end_id = processor.eos_id()
        self.pieces = processor.id_to_piece(ids)
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        special_ids = {
            *self.byte_ids,
            processor.unk_id(),
            *(i for i in ids if processor.is_control(i)),
        }
        self.ids = {
            piece: i for i, piece in enumerate(self.pieces) if i not in special_ids
        }
        self.alphabet = frozenset(piece for piece in self.ids if len(piece) == 1)
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        if processor.unk_id() in self.byte_ids or any(
            map(_CROSS_WORD_PATTERN.search, self.ids)
        ):
            raise ValueError(
                "the model needs byte fallback, and no piece may span two words"
            )

        surfaces = [piece.replace(_SPACE_MARKER, " ").encode() for piece in self.pieces]
        for i in special_ids:
            surfaces[i] = processor.decode([i]).encode()
        for byte, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([byte])
        self.surfaces = surfaces
        self.adds_space = self.normalize("a").startswith(_SPACE_MARKER)

        # Match on reversed text so the automaton yields matches by start position, longest first.
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece[::-1], piece)
        self.automaton.make_automaton()
        self.shorter = BoundedCache(self._longest_proper_prefix, len(ids))
        self.compatible = BoundedCache(self._survives_merging, _CACHE_SIZE)
        self.encoded = BoundedCache(self._encode_word, _CACHE_SIZE)

    def _longest_proper_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self.ids), "")

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE (best score first, then leftmost) reproduces the pair from its text."""
        symbols = list("".join(pair))
        get_score = self.scores.get
        neg_inf = float("-inf")
        merge_scores = [
            get_score(left + right, neg_inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > neg_inf:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i > 0:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], neg_inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], neg_inf)
        return symbols == [piece for piece in pair if piece]

    def _backtrack(self, text: str) -> list[int]:
        """Encode `text` by backtracking. Every character must be in the vocabulary."""
        size = len(text)
        compatible = self.compatible
        longest_prefix = self.shorter
        longest_match = dict([*self.automaton.iter(text[::-1])][::-1])
        failed_bitset = bytearray(size // 8 + 1)
        stack, pos, piece = [""], 0, longest_match[size - 1]
        while True:
            end = pos + len(piece)
            if not piece:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                pos -= len(stack[-1])
                piece = longest_prefix[stack.pop()]
            elif (
                failed_bitset[end >> 3] >> (end & 7) & 1
                or not compatible[stack[-1], piece]
            ):
                piece = longest_prefix[piece]
            elif end == size:
                return [self.ids[token] for token in (*stack[1:], piece)]
            else:
                stack.append(piece)
                pos, piece = end, longest_match[size - 1 - end]

    def _encode_word(self, word: str) -> bytes:
        if self.alphabet.issuperset(word):
            return array("i", self._backtrack(word)).tobytes()
        ids = array("i")
        for in_vocab, characters in groupby(word, self.ids.__contains__):
            run = "".join(characters)
            ids.extend(
                self._backtrack(run)
                if in_vocab
                else [self.byte_ids[b] for b in run.encode()]
            )
        return ids.tobytes()

    def encode(self, text: str, add_end: bool = True) -> np.ndarray:
        """Encode text to token ids. Pieces never span words, so short words are cached per task."""
        cache = self.encoded
        encoded_words = [
            (
                cache[word]
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._encode_word(word)
            )
            for word in _WORD_PATTERN.findall(self.normalize(text))
        ]
        encoded_words.append(array("i", [self.end_id] * add_end).tobytes())
        return np.frombuffer(b"".join(encoded_words), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids, skipping control ids and replacing each invalid byte with U+FFFD."""
        surfaces = self.surfaces
        first_piece = next((self.pieces[i] for i in ids if surfaces[i]), "")
        decoded_runs = []
        token_bytes = [surfaces[i] for i in ids]
        for _, group in groupby(token_bytes, bool):
            data = b"".join(group)
            try:
                decoded_runs.append(data.decode())
            except UnicodeDecodeError:
                decoded_runs.append(
                    data.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                )
        return "".join(decoded_runs)[
            self.adds_space and first_piece.startswith(_SPACE_MARKER) :
        ]


def _distribute_model(
    df: DataFrame, model_path: str
) -> Callable[[], SentencePieceModel]:
    """Broadcast the model file and return a loader, so executors do not need a local copy."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    return lambda: SentencePieceModel(model_broadcast.value)


def encode(
    docs: DataFrame, model_path: str, add_end: bool = True, round_trip: bool = False
) -> DataFrame:
    """Tokenize `text` into an `ids` column, and add the `decoded` text if `round_trip` is set.

    Null text is treated as empty and yields only the EOS id. Each row, including duplicates, is
    encoded in full and independently, without a shuffle. The added columns replace existing
    columns with the same name.
    """
    load_model = _distribute_model(docs, model_path)

    def make_encoder() -> Callable[[str], tuple]:
        model = load_model()

        def encode_text(text: str) -> tuple:
            ids = model.encode(text, add_end)
            return (ids, model.decode(ids.tolist())) if round_trip else (ids,)

        return encode_text

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_struct_fields(docs, apply_text_udf(F.col("text"), make_encoder, schema))


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null arrays are treated as empty; null ids are skipped."""
    load_model = _distribute_model(df, model_path)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            yield pa.array(
                [model.decode(ids.as_py() or []) for ids in batch], pa.string()
            )

    return df.withColumn("decoded", decode_batches(F.array_compact("ids")))
