"""CRC-32 of many byte spans of one buffer at once.

The checksum is linear: each byte adds (by exclusive or) a term that depends
only on its value and its distance from the span's end, and the length adds a
constant. The terms come from a table of SPAN_BYTES distances. A longer span is
cut into blocks of that size from its end; a block's sum is moved past the bytes
behind it with tables for 1, 2, 4, ... blocks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Distances from a span's end that the table of byte terms covers.
SPAN_BYTES = 64

_POLYNOMIAL = 0xEDB88320


def _byte_terms() -> np.ndarray:
    """Row d holds the term of each byte value that d bytes follow."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = (first >> 1) ^ np.where(first & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    rows = [first]
    while len(rows) < SPAN_BYTES:
        rows.append((rows[-1] >> 8) ^ first[rows[-1] & 255])
    return np.stack(rows)


_TERMS = _byte_terms()


def _through(tables: np.ndarray, states: np.ndarray) -> np.ndarray:
    """`states` after the zero bytes that `tables` (one for each state byte) stand for."""
    moved = tables[0][states & 255]
    for place in (1, 2, 3):
        moved = moved ^ tables[place][(states >> np.uint32(8 * place)) & 255]
    return moved


@lru_cache(maxsize=64)
def _past_blocks(power: int) -> np.ndarray:
    """Tables that move a state past 2**power blocks of zero bytes."""
    if power == 0:
        return _TERMS[SPAN_BYTES - 1 - np.arange(4)]
    half = _past_blocks(power - 1)
    return np.stack([_through(half, table) for table in half])


def _moved(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Each state after its number of blocks of zero bytes."""
    states = states.copy()
    for power in range(int(blocks.max(initial=0)).bit_length()):
        due = np.flatnonzero((blocks >> power) & 1)
        states[due] = _through(_past_blocks(power), states[due])
    return states


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Exclusive or of each run of `counts` consecutive values; 0 for none."""
    sums = np.zeros(len(counts), np.uint32)
    some = np.flatnonzero(counts)
    if len(some):
        sums[some] = np.bitwise_xor.reduceat(values, (np.cumsum(counts) - counts)[some])
    return sums


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of data[start:end] for each span; 0 for an empty one.
    Spans may overlap and have any length."""
    lengths = ends - starts
    blocks = -(-lengths // SPAN_BYTES)
    behind = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(blocks.sum())
    block_ends = np.repeat(ends, blocks) - behind * SPAN_BYTES
    sizes = block_ends - np.maximum(np.repeat(starts, blocks), block_ends - SPAN_BYTES)
    distance = np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(sizes.sum())
    terms = _TERMS.ravel()[distance * 256 + data[np.repeat(block_ends, sizes) - 1 - distance]]
    sums = _sums(_moved(_sums(terms, sizes), behind), blocks)
    # The start value, all ones, passes through the whole span; the result is inverted.
    whole, rest = np.divmod(lengths, SPAN_BYTES)
    start = _moved(_after_bytes()[rest], whole)
    return sums ^ start ^ np.uint32(0xFFFFFFFF)


@lru_cache(maxsize=1)
def _after_bytes() -> np.ndarray:
    """The start value after 0, 1, 2, ... zero bytes."""
    states = [np.uint32(0xFFFFFFFF)]
    while len(states) < SPAN_BYTES:
        states.append((states[-1] >> np.uint32(8)) ^ _TERMS[0][states[-1] & np.uint32(255)])
    return np.array(states, np.uint32)
