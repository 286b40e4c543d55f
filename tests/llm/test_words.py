import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from metrostar.llm.words import ALPHANUMERIC, NON_SPACE, blocks, find_words, shingle_hashes, sum_by_text

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aBz09 .\n\té–語", max_size=30)), max_size=8)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PATTERNS = [(ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (NON_SPACE, r"[^\x20\x09-\x0D]+")]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_match_a_regular_expression(texts):
    for word_bytes, pattern in PATTERNS:
        words = find_words(pa.array(texts, pa.string()), word_bytes)
        expected = [re.findall(pattern, (text or "").translate(LOWER)) for text in texts]
        flat = [w for found in expected for w in found]
        assert words.counts.tolist() == [len(found) for found in expected]
        assert [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)] == flat
        hashes = words.hashes().tolist()
        assert len(set(hashes)) == len(set(flat))
        assert len(set(zip(hashes, flat))) == len(set(flat))


@settings(max_examples=100, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingles_are_runs_of_words(texts, size):
    hashes, first = shingle_hashes(find_words(pa.array(texts, pa.string()), NON_SPACE), size)
    runs = []
    for index, text in enumerate(texts):
        found = re.findall(PATTERNS[1][1], (text or "").translate(LOWER))
        own = [tuple(found[k : k + size]) for k in range(len(found) - size + 1)] or ([tuple(found)] if found else [])
        assert first[index + 1] - first[index] == len(own)
        runs += own
    assert len(set(zip(hashes.tolist(), runs))) == len(set(runs)) == len(set(hashes.tolist()))


def test_hashes_do_not_depend_on_the_block():
    texts = pa.array(["some words", None, "", "other words here", "x" * 5000])
    whole = find_words(texts, NON_SPACE).hashes()
    parts = [find_words(block, NON_SPACE).hashes() for block in blocks(texts, 12)]
    assert len(parts) > 2
    assert np.array_equal(whole, np.concatenate(parts))


def test_sums_of_texts_without_words_are_zero():
    assert sum_by_text(np.array([1.0, 2.0, 3.0]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [0, 3, 0, 3, 0]
