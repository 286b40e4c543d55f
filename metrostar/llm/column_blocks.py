"""Blocks of n-gram columns in which two similar documents must agree.

See a corpus as a sparse matrix with a row for each document and a column for
each n-gram. If two rows have a Jaccard similarity of at least t, they differ in
at most (1 - t) / (1 + t) * (a + b) columns, for row sizes a and b. Deal all
columns to more blocks than that, and in at least one block the rows are equal.
So only documents with an equal, non-empty block need to be multiplied.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from metrostar.llm.words import mix

#: Sizes of one class differ by at most this factor.
CLASS_RATIO = 1.5
#: Ways to deal out the columns. A row with too many empty blocks in one way
#: is also dealt out in the next; the last way has enough blocks for any row.
MOST_WAYS = 6


@dataclass(frozen=True)
class ColumnBlocks:
    """Block keys for rows with a Jaccard similarity of at least
    `part` / `whole` to each other."""

    part: int
    whole: int

    @cached_property
    def _classes(self) -> list[tuple[int, int, int, int]]:
        """Of each size class: its least size, the size that ends it, the
        blocks, and how many of them may be empty."""
        made, low = [], 1
        while low < 1 << 40:
            high = max(low + 1, math.ceil(low * max(CLASS_RATIO, self.whole / self.part)))
            differ = (self.whole - self.part) * 2 * (high - 1) // (self.whole + self.part)
            blocks = differ + 1
            for _ in range(8):
                empty = blocks * math.exp(-low / blocks)
                blocks = differ + 1 + (math.ceil(empty + 2 * math.sqrt(empty)) if empty >= 0.5 else 0)
            made.append((low, high, blocks, blocks - differ - 1))
            low = high
        return made

    def keys(self, grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the non-empty blocks of each row, and the index of each
        key's row. `grams[first[i]:first[i + 1]]` are the distinct n-gram
        hashes of row i."""
        sizes = np.diff(first)
        lows = np.array([c[0] for c in self._classes])
        highs = np.array([c[1] for c in self._classes])
        own = np.searchsorted(lows, sizes, side="right") - 1
        rows = np.flatnonzero(sizes)
        # A row may be similar to larger ones of the next class, and is dealt out as one of them too.
        reach = rows[sizes[rows] * self.whole >= highs[own[rows]] * self.part]
        keys, owners = [], []
        for members, classes in ((rows, own[rows]), (reach, own[reach] + 1)):
            for way in range(MOST_WAYS + 1):
                if not len(members):
                    break
                found, owner, members, classes = self._deal(grams, first, members, classes, way)
                keys.append(found)
                owners.append(owner)
        return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def _deal(self, grams, first, members, classes, way):
        table = np.array([c[2:] for c in self._classes])
        blocks, spare = table[classes].T
        if way == MOST_WAYS:  # one block for each n-gram that may differ, and one for each of the row
            blocks = np.ones_like(blocks)
        sizes = np.diff(first)[members]
        begin = np.cumsum(blocks) - blocks
        at = np.arange(sizes.sum()) + np.repeat(first[members] - (np.cumsum(sizes) - sizes), sizes)
        gram = grams[at]
        spread = mix(gram + np.uint64(0x51ED270B * (way + 1))) >> np.uint64(32)
        place = np.repeat(begin, sizes) + ((spread * np.repeat(blocks, sizes).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place, gram = place[order], mix(gram[order])
        opens = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        sums, place = np.add.reduceat(gram, opens), place[opens]
        row = np.searchsorted(begin, place, side="right") - 1
        number = ((classes[row] * (MOST_WAYS + 1) + way) << 40) + place - begin[row]
        lacking = blocks - np.bincount(row, minlength=len(members)) > spare
        return mix(sums + mix(number.astype(np.uint64))), members[row], members[lacking], classes[lacking]
