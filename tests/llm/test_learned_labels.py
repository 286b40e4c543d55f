"""Toxicity scores and language identification, on sentences made up for the tests."""

import random

import numpy as np
import pytest

from metrostar.llm.language_id import codewords, identify_language, learn_languages
from metrostar.llm.toxicity import learn_toxicity, score_toxicity

FILLER = "the market opened early and people walked along the quiet river with their dogs".split()


def _sentences(count: int, seed: int):
    """Invented: 'grumblewort' is rude only near 'neighbours'."""
    draw = random.Random(seed)
    for doc_id in range(count):
        words = draw.choices(FILLER, k=20)
        rude, group = draw.random() < 0.5, draw.random() < 0.5
        words += ["grumblewort"] * rude + ["neighbours"] * group
        draw.shuffle(words)
        yield doc_id, " ".join(words), int(rude and group)


def test_pairs_of_terms_are_learned(spark):
    rows = list(_sentences(600, 1))
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 400] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400]
    assert np.mean(right) > 0.95


def test_toxicity_of_odd_rows(spark):
    rows = list(_sentences(200, 2))
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    machine = learn_toxicity(docs, labels)
    odd = spark.createDataFrame(
        [(1, None, "a"), (1, None, "a"), (None, "", "b"), (2, "... !", None), (3, "grumblewort neighbours " * 40_000, "c")],
        "doc_id long, text string, score string",
    )
    found = score_toxicity(odd, machine).orderBy("score").collect()
    assert len(found) == 5
    assert all(0 <= row["score"] <= 1 for row in found)
    assert len({row["score"] for row in found[:4]}) == 1, "texts without words score alike"
    assert score_toxicity(odd.limit(0), machine).count() == 0
    assert learn_toxicity(docs, labels.where("toxic = 0")) is None
    assert {row["score"] for row in score_toxicity(docs, None).collect()} == {0.0}


ALPHABETS = {"north": "aeklmst", "south": "aeilnorv", "west": "bdghouy"}


def _invented_words(language: str, count: int, draw: random.Random) -> str:
    return " ".join("".join(draw.choices(ALPHABETS[language], k=draw.randint(2, 8))) for _ in range(count))


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    rows = [(i, _invented_words(name, 30, draw), name) for i in range(240) for name in [list(ALPHABETS)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    codes = learn_languages(docs, docs.doc_id < 150)
    found = identify_language(docs.where("doc_id >= 150"), codes).collect()
    assert np.mean([row["lang"] == row["lang_pred"] for row in found]) > 0.95
    odd = spark.createDataFrame([(1, None, None, 7), (2, "12 + 3", "north", 7), (3, "", "x", 7), (4, "aek lam", "x", 7)], "doc_id long, text string, lang string, score int")
    by_id = {row["doc_id"]: row for row in identify_language(odd, codes).collect()}
    assert [by_id[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert by_id[4]["lang_pred"] in ALPHABETS and 0 <= by_id[4]["score"] <= 1
    assert learn_languages(docs.limit(0)) is None
    assert {row["lang_pred"] for row in identify_language(docs, None).collect()} == {"und"}


@pytest.mark.parametrize("classes", [1, 2, 3, 4, 5, 6, 12])
def test_codewords_differ_widely(classes):
    code = codewords(classes)
    assert code.shape[0] == classes
    apart = [(code[a] != code[b]).sum() for a in range(classes) for b in range(a)]
    assert not apart or min(apart) >= {2: 1, 3: 2, 4: 4, 5: 8}.get(classes, 5)
