import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from metrostar.llm.importance import draw_like_target
from metrostar.llm.span_crc import SPAN_BYTES, crc32_of_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, rank string"


def test_span_checksums_match_the_standard_function():
    draw = np.random.default_rng(4)
    data = draw.integers(0, 256, 90_000).astype(np.uint8)
    sizes = np.concatenate((draw.integers(0, 5 * SPAN_BYTES, 400), [0, 1, SPAN_BYTES - 1, SPAN_BYTES, SPAN_BYTES + 1, 70_001]))
    starts = np.array([draw.integers(0, len(data) - size) for size in sizes])
    found = crc32_of_spans(data, starts, starts + sizes)
    assert found.tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert crc32_of_spans(data, starts[:0], starts[:0]).tolist() == []


def features(text, longest, buckets):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def brute_force(docs, target, percent, longest, buckets, least_words):
    own, wanted = Counter(), Counter()
    for counter, texts in ((own, [row[1] for row in docs]), (wanted, target)):
        for text in texts:
            counter.update(features(text, longest, buckets)[1])
    a, b = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    gains = [math.floor(1000 * math.log((wanted[i] + 1) * a / ((own[i] + 1) * b))) for i in range(buckets)]
    rows = []
    for doc_id, text, _ in docs:
        words, found = features(text, longest, buckets)
        uniform = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gains[i] for i in found)
        rows.append((words, [doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]))
    usable = sorted((row for words, row in rows if words >= least_words), key=lambda r: (-r[3], r[0], r[1], r[2]))
    for rank, row in enumerate(usable[: len(usable) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(row) for _, row in rows), key=repr)


def test_draw_matches_brute_force(spark):
    draw = random.Random(8)
    words = ["alpha", "Béta", "GAMMA", "δέλτα", "e5", "zeta" * 40, "ß", "语言"]
    docs = [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randint(0, 30))), "x") for i in range(300)]
    docs += [docs[5], docs[5], (400, None, None), (401, "", None), (402, "...", None), (403, "alpha gamma " * 20_000, None)]
    target = ["gamma gamma δέλτα", None, "e5 alpha", ""]
    frame, wanted = spark.createDataFrame(docs, COLUMNS), spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 50)):
        found = draw_like_target(frame, wanted, 30, longest, buckets, least_words=10)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, found.collect()), key=repr) == brute_force(docs, target, 30, longest, buckets, 10)


def test_draw_from_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 25, None), (2, "other " * 25, None)], COLUMNS)
    nothing = docs.limit(0)
    assert draw_like_target(nothing, docs, 50).count() == 0
    assert sorted(row["rank"] or 0 for row in draw_like_target(docs, nothing, 50).collect()) == [0, 1]
