"""Words of Arrow text columns as 64-bit hashes.

All words of a block of texts are found and hashed with array operations on
the column's UTF-8 bytes, so no Python object is made for a word. Texts are
handled whole; only the number of texts in a block is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once (one longer text is a block of its own).
BLOCK_BYTES = 1 << 19

_BYTES = np.arange(256)
#: A-Z to a-z; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words made of a-z, 0-9 and every character beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
#: Bytes of words that end at a space, tab, line feed, form feed, vertical tab or carriage return.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_BASE = 0x9E3779B97F4A7C15
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins and ends
    in them (one entry more than texts). A null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of the column, each of about `most_bytes` of text."""
    _, bounds = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(bounds, bounds[begin] + most_bytes, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield texts.slice(begin, end - begin)
        begin = end


@dataclass
class Words:
    """The words of some texts, in order. `first[i]:first[i + 1]` are those of
    text i; `starts` and `ends` are byte positions in `data`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first `longest` bytes. Equal
        words hash alike in every block and on every machine."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        size = len(self.data) + 1
        sums = np.zeros(size, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, size)[: size - 1], out=sums[1:])
        return mix((sums[ends] - sums[self.starts]) * _power_table(pow(_BASE, -1, 1 << 64), size)[self.starts])


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of each text after A-Z became a-z: the longest runs of `word_bytes`."""
    raw, bounds = text_bytes(texts)
    data = LOWER[raw]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of `values` that belong to each text; 0 for none."""
    sums = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        sums[some] = np.add.reduceat(values, first[some], axis=0)
    return sums


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, and where each text's begin.
    A text of fewer words, but not none, has its whole sequence as one."""
    hashes, counts = words.hashes(), words.counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    total = length.astype(np.uint64)
    for k in range(size if len(at) else 0):
        inside = k < length
        total = np.where(inside, mix(total * np.uint64(_BASE) + hashes[np.where(inside, at + k, 0)]), total)
    return total, first
