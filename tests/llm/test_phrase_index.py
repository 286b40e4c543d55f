import random

import pytest

from metrostar.llm import phrase_index
from metrostar.llm.phrase_index import build_index, covered_words, find_phrases


def _covered(text: str | None, items: list[str], length: int) -> set[int]:
    words, hit = (text or "").lower().split(), set()
    for item in items:
        own = item.lower().split()
        for k in range(max(1, len(own) - length + 1) if own else 0):
            run = own[k : k + length]
            for at in range(len(words) - len(run) + 1):
                if words[at : at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
    return hit


@pytest.mark.parametrize("segment_bytes", [200, 8 << 20])
def test_exact_phrases_match_brute_force(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", segment_bytes)
    draw = random.Random(4)
    texts = [" ".join(draw.choices("ab c D e".split(), k=draw.randint(0, 60))) for _ in range(80)] + [None, "", "a " * 3000]
    items = [" ".join(draw.choices("ab c d e".split(), k=draw.randint(1, 12))) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([*enumerate(items), (0, items[0]), (50, None), (51, " ")], "item_id int, text string")
    index = build_index(docs)
    found = {row["id"]: row for row in covered_words(index, find_phrases(index, asked, length=4)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        assert found[doc_id]["n_words"] == len((text or "").split())
        assert found[doc_id]["n_hit"] == len(_covered(text, items, 4))
        assert found[doc_id]["items"] == sorted(str(i) for i, item in enumerate(items) if _covered(text, [item], 4))


def test_slack_finds_words_near_their_place(spark):
    docs = spark.createDataFrame(
        [("near", "so the quick very brown fox jumps"), ("far", "quick a b c d brown e f g fox"), ("exact", "quick brown fox"), ("two", "quick"), ("rows", "brown fox")],
        "doc_id string, text string",
    )
    asked = spark.createDataFrame([(1, "quick brown fox")], "item_id long, text string")
    index = build_index(docs)
    assert {row["id"] for row in find_phrases(index, asked).collect()} == {"exact"}
    assert {row["id"] for row in find_phrases(index, asked, slack=1).collect()} == {"exact", "near"}
    assert find_phrases(index, asked.limit(0)).count() == 0
    empty = build_index(docs.limit(0))
    assert covered_words(empty, find_phrases(empty, asked)).count() == 0
