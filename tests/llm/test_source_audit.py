import random
import re
from collections import Counter, defaultdict

from metrostar.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "source string, lang string, text string, term string"


def brute_force(rows, least_texts, top_terms):
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for source, lang, text, _ in rows:
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        texts[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = []
    for lang, held in texts.items():
        kept = [term for term, n in held.items() if n >= least_texts]
        sources = {source: own for (own_lang, source), own in counts.items() if own_lang == lang}

        def shares(own):
            words = sum(own[term] for term in kept)
            return {term: 1 + 10**9 * (own[term] + 1) // (words + len(kept)) for term in kept}

        whole = shares(sum(sources.values(), Counter()))
        own_shares = {source: shares(own) for source, own in sources.items()}
        for source, p in own_shares.items():
            pairs = {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in own_shares.items() if o != source}
            telling = {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if sources[source][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", telling, top_terms)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                found += [(lang, source, part, item, values[item], rank) for rank, item in enumerate(order, 1)]
    return sorted(found)


def test_audit_matches_brute_force(spark):
    draw = random.Random(3)
    words = [a + b for a in ("ab", "Cé", "д", "z") for b in "abcdefghij"] + ["１", "ab1cd"]
    rows = [
        (draw.choice(["hot", "hot", "hot", "s1", "s2", None]), draw.choice(["en", "fr", None]), " ".join(draw.choices(words, k=draw.randint(0, 15))), "t")
        for _ in range(250)
    ]
    rows += [rows[0]] * 5 + [("silent", "en", None, None), ("silent", "en", "12 !", None), ("only", "xx", "", None), ("other", "xx", "once", None)]
    rows += [("long", "en", "aba " * 40_000 + "tail", None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    for least_texts, top_terms in ((3, 200), (1, 7)):
        found = audit_sources(docs.repartition(5), least_texts, top_terms)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, found.collect())) == brute_force(rows, least_texts, top_terms)


def test_equal_values_are_ranked_by_their_bytes(spark):
    # All terms of "a" tie, so the report ends inside the tie.
    rows = [("a", "en", " ".join(chr(0x61 + i) + chr(0xE0 + i) for i in range(20)), None)] * 3 + [("b", "en", "zz", None)] * 9
    found = audit_sources(spark.createDataFrame(rows, COLUMNS), top_terms=5).where("part = 'term' and source = 'a'").orderBy("rank").collect()
    assert [row["rank"] for row in found] == [1, 2, 3, 4, 5]
    assert [row["item"] for row in found] == [chr(0x61 + i) + chr(0xE0 + i) for i in range(5)]


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], COLUMNS)).count() == 0
