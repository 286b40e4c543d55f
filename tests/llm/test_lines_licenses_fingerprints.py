import random
from collections import Counter
from math import log

from pyspark.sql import functions as F

from metrostar.llm.license_alignment import _signal_words, patience_align, scan_licenses, words_of
from metrostar.llm.license_texts import LICENSE_TEXTS
from metrostar.llm.line_dedup import mark_repeated_lines
from metrostar.llm.weighted_sampling import fingerprints, likeness, weighted_words


def _changed(line: str, draw: random.Random, edits: int) -> str:
    letters = list(line)
    for _ in range(edits):
        letters[draw.randrange(len(letters))] = draw.choice("abcdefgh")
    return "".join(letters)


def _line_shingles(line: str) -> frozenset:
    line = line.strip(" ").lower()
    return frozenset(line[k : k + 8] for k in range(max(1, len(line) - 7)))


def test_one_line_of_each_component_is_kept(spark):
    draw = random.Random(6)
    bases = ["".join(draw.choices("abcdefgh ", k=draw.choice([4, 20, 90, 300]))).strip() or "x" for _ in range(25)]
    lines = [_changed(base, draw, draw.choice([0, 0, 1, 2, 9])) for base in bases for _ in range(8)]
    draw.shuffle(lines)
    texts = ["\n".join(lines[k : k + 5]) + "\n\n \n" for k in range(0, len(lines), 5)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    found = mark_repeated_lines(docs).orderBy("doc_id", "line_no").collect()
    assert [row["line"] for row in found] == [line for text in [*texts, ""] for line in text.split("\n")]

    full = [row for row in found if row["line"].strip()]
    assert all(row["kept"] and row["component"] is None for row in found if not row["line"].strip())
    sets, root = [_line_shingles(row["line"]) for row in full], list(range(len(full)))
    for b in range(len(full)):
        for a in range(b):
            if root[a] != root[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert [row["kept"] for row in full] == [root[i] == i for i in range(len(full))]
    assert mark_repeated_lines(docs.limit(0)).count() == 0


def test_patience_alignment_rises_in_both():
    draw = random.Random(8)
    for _ in range(200):
        text, notice = draw.choices("abcdefghij", k=draw.randint(0, 25)), draw.choices("abcdefghij", k=draw.randint(0, 12))
        pairs = patience_align(text, notice)
        assert all(text[i] == notice[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    same = draw.choices("abc", k=30)
    assert len(patience_align(same, same)) == 30


def test_changed_notices_are_found_at_their_place(spark):
    filler = "nothing to see in this sentence at all " * 30
    docs = spark.createDataFrame(
        [
            (1, filler + "Released under the MIT License. " + filler + "released under the mit license"),
            (2, "This work is now licensed under the GNU General Public License version 3 or later"),
            (3, "The license of the work is unclear. Released under the old license"),
            (4, None),
            (5, ""),
        ],
        "doc_id long, text string",
    )
    found = scan_licenses(docs).orderBy("doc_id", "first_word").collect()
    assert [(row["doc_id"], row["license"]) for row in found] == [(1, "MIT"), (1, "MIT"), (2, "GPL-3.0")]
    words = words_of(docs.first()["text"])
    assert words[found[0]["first_word"] : found[0]["end_word"]] == "released under the mit license".split()
    assert found[2]["coverage"] == 1.0
    assert scan_licenses(docs.limit(0)).count() == 0


def test_altered_license_texts_are_told_apart(spark):
    draw, rows, want = random.Random(4), [], []
    for name, texts in LICENSE_TEXTS.items():
        for text in texts:
            words = text.split()
            if len(words) > 20:  # A name filled in, a tenth of the words lost, other layout.
                words = [w.lower() for w in words if draw.random() > 0.1 or any(c.isdigit() for c in w) or w.istitle()]
            rows.append((len(rows), "Copyright 2020 Example Ltd\n * " + "\n * ".join(words) + "\n\nimport os"))
            want.append(name)
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "first_word").collect()
    assert [(row["doc_id"], row["license"]) for row in found] == list(enumerate(want))
    assert all(0.8 <= row["coverage"] <= 1 for row in found)


def test_every_notice_holds_a_signal_word():
    notices = [words_of(text) for texts in LICENSE_TEXTS.values() for text in texts]
    signal = set(_signal_words(notices, 0.8))
    for notice in notices:
        missing = int(0.2 * len(notice) + 1e-9) if len(notice) >= 8 else 0
        assert sum(word in signal for word in notice) > missing
    assert len(signal) < 60


def _generalised_jaccard(one: str, other: str) -> float:
    a, b = ({w: 1 + log(n) for w, n in Counter(text.lower().split()).items()} for text in (one, other))
    terms = a.keys() | b.keys()
    return sum(min(a.get(t, 0), b.get(t, 0)) for t in terms) / sum(max(a.get(t, 0), b.get(t, 0)) for t in terms)


def test_likeness_estimates_generalised_jaccard(spark):
    draw = random.Random(9)
    words = [f"w{k}" for k in range(60)]
    texts = [draw.choices(words, k=80) for _ in range(150)]
    pairs = [(i, " ".join(t), " ".join(t[: draw.randrange(80)] + draw.choices(words, k=30))) for i, t in enumerate(texts)]
    rows = [(i, side, text) for i, *both in pairs for side, text in enumerate(both)] + [(900, 0, None), (900, 1, ""), (901, 0, "A a"), (901, 1, " a A\n")]
    docs = spark.createDataFrame(rows, "doc_id long, side int, text string")
    prints = fingerprints(weighted_words(docs, ["doc_id", "side"]), ["doc_id", "side"])
    by_side = prints.groupBy("doc_id").pivot("side", [0, 1]).agg(F.first("fingerprint"))
    found = {row["doc_id"]: row["near"] for row in by_side.select("doc_id", likeness(F.col("0"), F.col("1")).alias("near")).collect()}
    assert found[900] == found[901] == 1.0
    errors = [found[i] - _generalised_jaccard(a, b) for i, a, b in pairs]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sum(e * e for e in errors) / len(errors) < 0.012
