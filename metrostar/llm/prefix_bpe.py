"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

Merging a word pair by pair gives every prefix of it exactly one last token.
An automaton over all tokens finds those that end at each position; the last
token is the one that could follow the last token of the prefix before it, that
is, the one with which no merge across their seam would have come first.
Following the last tokens back from the word's end gives its ids.

Texts are cut at spaces and line ends, and each distinct piece is encoded once for a
task. Unicode normalisation and the split into words are those that the
tokenizer's file states.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrostar.llm.words import blocks

#: Stands for the word-end mark; no byte is written as this character.
_END = "￿"
#: Distinct words and pieces whose ids a task remembers, and the longest of them.
WORDS_KEPT = 400_000
PIECES_KEPT = 200_000
LONGEST_KEPT = 64
#: Token pairs of which a task remembers whether they can follow each other.
PAIRS_KEPT = 200_000


class PrefixBpe:
    """Encodes and decodes with the tokenizer that `definition` (the text of its
    file) describes: byte-pair merges over words whose normalisation and split
    depend on nothing beyond white space."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        model = described["model"]
        plain = {"type": "BPE", "dropout": None, "continuing_subword_prefix": None, "ignore_merges": False}
        if described["decoder"] or described["post_processor"] or any((model.get(k) or None) != (v or None) for k, v in plain.items()):
            raise ValueError("only byte-pair models without a decoder, post-processor, dropout or prefixes can be read")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in described["added_tokens"]):
            raise ValueError("added tokens must match the text as it is")
        suffix = model["end_of_word_suffix"] or ""
        self._end = _END if suffix else ""
        self._reader = Tokenizer.from_str(definition)
        letters = ascii_letters + ascii_letters[::-1]
        #: Whether the file's rules keep ASCII letters together and only lower them.
        self._letters_stay = [word for word, _ in self._words_of(letters)] == [letters.lower()]
        #: ASCII marks that these rules split off behind a letter as a word of their own.
        self._marks = {m for m in punctuation if self._letters_stay and [word for word, _ in self._words_of("a" + m)] == ["a", m]}
        self._added = {t["content"]: t["id"] for t in described["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self._added else None

        vocabulary = model["vocab"]
        self.strings = np.empty(max(chain(vocabulary.values(), self._added.values())) + 1, object)
        for text, token in chain(vocabulary.items(), self._added.items()):
            self.strings[token] = text
        #: (left token, right token) -> order of their merge.
        self._merges: dict[tuple[int, int], int] = {}
        #: token -> (left token, right token, order of the merge that makes it).
        self._parts: dict[int, tuple[int, int, int]] = {}
        for order, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token, pair = vocabulary[left + right], (vocabulary[left], vocabulary[right])
            if token in self._parts or any(part not in self._parts and len(self._symbols(part, suffix)) > 1 for part in pair):
                raise ValueError(f"merge {order} makes a token twice or before its parts")
            self._merges[pair] = order
            self._parts[token] = (*pair, order)
        self._edges = lru_cache(maxsize=None)(self._edge)
        # Tokens whose own text is encoded otherwise never occur.
        unfit: set[int] = set()
        for token, (left, right, order) in self._parts.items():
            if left in unfit or right in unfit or not self._no_merge_before(left, right, order):
                unfit.add(token)
        self._automaton = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if token in unfit:
                continue
            written = text.removesuffix(suffix) + _END if suffix and text.endswith(suffix) and text != suffix else text
            self._automaton.add_word(written, (len(written), token))
        self._automaton.make_automaton()
        #: Whether a token can follow another, by (the other << 32) + the token.
        self._follows: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}
        self._kept_piece = lru_cache(maxsize=PIECES_KEPT)(self._encode_piece)

    def _symbols(self, token: int, suffix: str) -> str:
        text = self.strings[token]
        return text.removesuffix(suffix) if suffix and text != suffix else text

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge (0 left, 1 right) of `token` while it
        was merged, each with the order of the merge that took it in."""
        found, taken = [], math.inf
        while token in self._parts:
            found.append((token, taken))
            taken = self._parts[token][2]
            token = self._parts[token][side]
        return [*found, (token, taken)]

    def _no_merge_before(self, left: int, right: int, order: float = math.inf) -> bool:
        """Whether no merge across the seam of two tokens comes before `order`. At
        equal order the merge further left goes first."""
        merges, right_edge = self._merges, self._edges(right, 0)
        for a, a_taken in self._edges(left, 1):
            for b, b_taken in right_edge:
                merge = merges.get((a, b), math.inf)
                if merge < order and merge < a_taken and merge <= b_taken:
                    return False
        return True

    def _can_follow(self, other: int, token: int, pair: int) -> bool:
        if len(self._follows) >= PAIRS_KEPT:
            self._follows.clear()
        self._follows[pair] = self._no_merge_before(other, token)
        return self._follows[pair]

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word, given as the characters that stand for its bytes. Ids
        are kept as bytes, since many words are remembered."""
        written, follows = word + self._end, self._follows
        last, begin = [-1] * len(written), [0] * len(written)
        for at, (length, token) in self._automaton.iter(written):
            if last[at] >= 0:
                continue
            before = at - length
            if before >= 0:
                other = last[before]
                pair = (other << 32) + token
                if other < 0 or not (follows[pair] if pair in follows else self._can_follow(other, token, pair)):
                    continue
            last[at], begin[at] = token, before
        ids, at = [], len(written) - 1
        while at >= 0:
            ids.append(last[at])
            at = begin[at]
        return array("i", ids[::-1]).tobytes()

    def _words_of(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        normal = self._reader.normalizer.normalize_str(text) if self._reader.normalizer else text
        return self._reader.pre_tokenizer.pre_tokenize_str(normal)

    def _encode_piece(self, piece: str) -> bytes:
        if self._letters_stay and piece.isascii() and piece.isalpha():
            return self._ids_of_word(piece.lower())
        if piece[-1:] in self._marks and piece[:-1].isascii() and piece[:-1].isalpha():
            return self._ids_of_word(piece[:-1].lower()) + self._ids_of_word(piece[-1])
        ids = []
        for part in self._added_pattern.split(piece) if self._added_pattern else [piece]:
            if part in self._added:
                ids.append(array("i", [self._added[part]]).tobytes())
            elif part:
                ids.extend(self._ids_of_word(word) for word, _ in self._words_of(part))
        return b"".join(ids)

    def _ids_of_word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._encode_word(word)
            if len(self._words) >= WORDS_KEPT:
                self._words.clear()
            if len(word) <= LONGEST_KEPT:
                self._words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        short, long = self._kept_piece, self._encode_piece
        pieces = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join([short(piece) if len(piece) <= LONGEST_KEPT else long(piece) for piece in pieces]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own texts, joined by one space."""
        return " ".join(self.strings[ids])


@lru_cache(maxsize=2)
def _loaded(definition: str) -> PrefixBpe:
    return PrefixBpe(definition)


def token_columns(path: str | Path):
    """Two column functions for the tokenizer file at `path`, which only the
    driver reads: `encode` turns a text into its ids (array<int>) and `decode`
    turns ids into a text. A null or empty text has no ids, and no ids or null give
    an empty text. Texts are encoded whole, whatever their length."""
    definition = Path(path).read_text(encoding="utf-8")

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        coder, ends, parts = _loaded(definition), [0], []
        for block in blocks(texts):
            for text in block.to_pylist():
                parts.append(coder.encode(text or ""))
                ends.append(ends[-1] + len(parts[-1]))
        values = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        coder = _loaded(definition)
        return pa.array([coder.decode(row.values.to_numpy()) if row.is_valid else "" for row in ids], pa.string())

    def encode(text: Column | str) -> Column:
        return encode_texts(text)

    def decode(ids: Column | str) -> Column:
        return decode_ids(ids)

    return encode, decode
