"""License notices in whole texts, found by patience alignment.

A notice and a stretch of text are anchored on the words that occur once in
both. The longest run of anchors in the same order is kept, and the gaps between
them are aligned in the same way. The share of the notice's words that find a
partner is its coverage, so changed, missing and added words lower it without
hiding the notice. Licenses resemble each other, so of overlapping stretches the
one that explains the most words stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrostar.llm.license_texts import LICENSE_TEXTS

LEAST_COVERAGE = 0.8
#: In a notice of fewer words each one tells licenses apart, so none may be missing.
SHORT_NOTICE = 8

_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _spare(notice: Sequence[str], least: float) -> int:
    """How many of the notice's words may be missing."""
    return int((1 - least) * len(notice) + 1e-9) if len(notice) >= SHORT_NOTICE else 0


def _longest_increasing(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of pairs in order of the first number, the longest run whose second
    numbers increase too (patience sorting)."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [index]
    run, index = [], piles[-1] if piles else -1
    while index >= 0:
        run.append(pairs[index])
        index = before[index]
    return run[::-1]


def patience_align(text: Sequence[str], notice: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of positions (in text, in notice) of equal words, rising in both."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {text[i]: i for i in range(a, b)}
        anchors = _longest_increasing([(j, place[notice[j]]) for j in range(c, d) if there[notice[j]] == here.get(notice[j]) == 1])
        for j, i in anchors:
            gaps.append((a, i, c, j))
            found.append((i, j))
            a, c = i + 1, j + 1
        if anchors:
            gaps.append((a, b, c, d))
    return sorted(found)


def find_notice(text: Sequence[str], places: Mapping[str, list[int]], notice: Sequence[str], least: float) -> list[tuple[float, int, int]]:
    """Every stretch of `text` that covers at least `least` of the notice, as
    (coverage, first word, end word). `places`: where each word stands.

    Few of the notice's words may be missing, so one of the rarest is always there. Each of their places is tried as the centre of
    a stretch half as long again as the notice on either side."""
    spare = _spare(notice, least)
    if sum(word not in places for word in notice) > spare:
        return []
    rarest = sorted(range(len(notice)), key=lambda j: (len(places.get(notice[j], ())), j))[: spare + 1]
    starts = sorted({i - j for j in rarest for i in places.get(notice[j], ())})
    slack, hits, done = len(notice) // 2 + 1, [], 0
    for start in starts:
        low, high = max(done, start - slack), min(len(text), start + len(notice) + slack)
        if high - low < len(notice) - spare:
            continue
        pairs = patience_align(text[low:high], notice)
        if len(pairs) >= len(notice) - spare:
            first, done = low + pairs[0][0], low + pairs[-1][0] + 1
            hits.append((len(pairs) / len(notice), first, done))
    return hits


def _signal_words(notices: Sequence[Sequence[str]], least: float) -> list[str]:
    """Words of which every text with a notice has at least one: enough of each
    notice that not all their places can be missing. Words that other notices
    have too are taken first, which keeps the list short."""
    shared = Counter(word for notice in notices for word in set(notice))
    signal: set[str] = set()
    for notice in notices:
        places, spare = Counter(notice), _spare(notice, least)
        spare -= sum(places[word] for word in signal)
        telling = sorted(places.keys() - signal, key=lambda word: (-(places[word] * shared[word] if len(word) > 6 else 0), -len(word), word))
        while spare >= 0:
            signal.add(telling[0])
            spare -= places[telling.pop(0)]
    return sorted(signal)


def _strongest(hits: list[tuple[int, str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """Of (words found, license, coverage, first word, end word), those that no hit
    with more words overlaps, in order of their place."""
    kept: list[tuple[str, float, int, int]] = []
    for _, *hit in sorted(hits, key=lambda hit: (-hit[0], -hit[2], hit[1:])):
        if all(hit[3] <= first or end <= hit[2] for _, _, first, end in kept):
            kept.append(tuple(hit))
    return sorted(kept, key=lambda hit: hit[2])


def scan_licenses(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), notices: Mapping[str, Sequence[str]] = LICENSE_TEXTS, least: float = LEAST_COVERAGE
) -> DataFrame:
    """One row for each license notice in each document's column text: `keys`,
    license, coverage (`least` to 1), first_word and end_word (from 0, end excluded).

    `notices` gives the texts of each license. Words are runs of letters, digits and
    underscores. A notice that stands in a text several times gives several rows;
    repeated rows give their own. Null and empty texts have none."""
    split = [(name, words_of(text)) for name, texts in sorted(notices.items()) for text in texts]
    signal = "(?i)" + "|".join(re.escape(word) for word in _signal_words([words for _, words in split], least))
    known = {word for _, words in split for word in words}
    layout = "array<struct<license: string, coverage: double, first_word: int, end_word: int>>"
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("end_word", pa.int32())]))

    @F.arrow_udf(layout)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = words_of(value.as_py() or "")
            places: dict[str, list[int]] = {}
            for at, word in enumerate(text):
                if word in known:
                    places.setdefault(word, []).append(at)
            found = [(round(hit[0] * len(notice)), name, *hit) for name, notice in split for hit in find_notice(text, places, notice, least)]
            rows.append(_strongest(found))
        return pa.array([[dict(zip(("license", "coverage", "first_word", "end_word"), hit)) for hit in row] for row in rows], kind)

    likely = docs.where(F.col("text").rlike(signal))
    return likely.select(*keys, F.explode(scan("text")).alias("_hit")).select(*keys, "_hit.*")
