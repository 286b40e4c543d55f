import random

import numpy as np
import pyarrow as pa
import pytest

from metrostar.llm import shingle_join
from metrostar.llm.column_blocks import ColumnBlocks
from metrostar.llm.components import connected_components, merged_labels
from metrostar.llm.shingle_join import GramSets, Sketches, parity_sketches, possible_links, shared_keys, similarity_classes


def _shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def _classes(texts, size, part, whole) -> list:
    """Brute force: the smallest index that links reach; None without words."""
    sets, root = [_shingles(t, size) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and whole * both >= part * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [root[i] if sets[i] else None for i in range(len(texts))]


def _near_copies(seed: int, families: int, copies: int) -> list:
    """Random texts and copies of them with some words changed."""
    draw = random.Random(seed)
    texts = [None, None, "", " ", "one", "One", "one two", "one two", "w " * 500]
    for _ in range(families):
        words = [str(draw.randrange(400)) for _ in range(draw.choice([3, 8, 30, 120, 400]))]
        for _ in range(copies):
            own = list(words)
            for _ in range(draw.randrange(0, max(2, len(own) // 25))):
                own[draw.randrange(len(own))] = str(draw.randrange(400))
            texts.append(" ".join(own))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "part", "whole", "tile"), [(3, 90, 100, 1024), (5, 4, 5, 1024), (2, 1, 2, 8)])
def test_classes_match_brute_force(spark, monkeypatch, size, part, whole, tile):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", tile)
    texts = _near_copies(size, families=12, copies=14)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "class_id").withColumnRenamed("class_id", "doc_id")
    found = {row["doc_id"]: row for row in similarity_classes(docs.repartition(5), size, part, whole).collect()}
    assert len(found) == len(texts)
    expected = _classes(texts, size, part, whole)
    first = {}
    for index, text in enumerate(texts):
        assert found[index]["n_shingles"] == len(_shingles(text, size))
        label = found[index]["class_id"]
        assert (None if label is None else first.setdefault(label, index)) == expected[index]


def test_similar_rows_share_a_block_key():
    draw = np.random.default_rng(3)
    for part, whole in ((9, 10), (4, 5), (1, 2)):
        columns = ColumnBlocks(part, whole)
        for _ in range(300):
            size = int(draw.integers(1, 400))
            base = draw.integers(0, 2**63, size * 2 + 2).astype(np.uint64)
            # Drop and add as many n-grams as the bound allows.
            lost = int(draw.integers(0, size))
            added = int(draw.integers(0, size + 2))
            if whole * (size - lost) < part * (size + added):
                continue
            a, b = np.sort(base[:size]), np.sort(base[lost : size + added])
            keys, owner = columns.keys(np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)]))
            assert set(keys[owner == 0].tolist()) & set(keys[owner == 1].tolist())


def test_sketches_never_overstate_differences():
    draw = np.random.default_rng(5)
    grams = draw.integers(0, 2**63, 3000).astype(np.uint64)
    rows = [grams[:n] for n in (0, 1, 64, 65, 130, 1000, 1030, 2500)] + [grams[500:1500], grams[2000:3000]]
    first = np.concatenate(([0], np.cumsum([len(row) for row in rows])))
    sketches = Sketches(parity_sketches(np.concatenate(rows), first).to_pylist())
    a, b = np.divmod(np.arange(len(rows) ** 2), len(rows))
    found = sketches.differences(a, b)
    assert all(0 <= d <= len(np.setxor1d(rows[i], rows[j])) for i, j, d in zip(a, b, found))
    # Unrelated rows of 1000 must differ in more than a ninth of both to be told apart at 0.8.
    assert found[(a == 5) & (b == 9)][0] > 222


def test_rows_of_a_very_common_key_stay_connected(monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", 4)
    names = np.arange(1, 151)
    keys = np.concatenate((np.full(140, 7), np.full(10, 9)))
    batches = [pa.record_batch({"key": keys[at : at + 20], "name": names[at : at + 20]}) for at in range(0, 150, 20)]
    shared = pa.Table.from_batches(shared_keys(iter(batches))).group_by(["key", "name"]).aggregate([]).sort_by([("key", "ascending"), ("name", "ascending")])
    # Rows without a common n-gram: only the size of their key ties them.
    size = shared.num_rows
    sketches = parity_sketches(np.arange(size * 64).astype(np.uint64) ** np.uint64(3), np.arange(size + 1) * 64)
    described = shared.append_column("grams", pa.array(np.full(size, 64))).append_column("sketch", sketches)
    edges = pa.Table.from_batches(possible_links(4, 5)(iter(described.to_batches(max_chunksize=20))))
    labels = merged_labels(151, edges["a"].to_numpy(), edges["b"].to_numpy())
    assert set(labels[1:141].tolist()) == {1} and set(labels[141:].tolist()) == {141}


def test_sets_of_odd_texts():
    sets = GramSets(pa.array([None, "", "A b", "a  b", "b a"], pa.string()), 3)
    assert sets.sizes.tolist() == [0, 0, 1, 1, 1]
    assert sets.names[0] == sets.names[1] == 0 and sets.names[2] == sets.names[3] != sets.names[4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_classes(docs).count() == 0


def test_components_match_labels_in_one_task(spark):
    draw = np.random.default_rng(1)
    left, right = draw.integers(0, 900, 600), draw.integers(0, 900, 600)
    chain = np.arange(1000, 1200)
    left, right = np.concatenate((left, chain[:-1], [5] * 300)), np.concatenate((right, chain[1:], np.arange(2000, 2300)))
    expected = merged_labels(2300, left, right)
    edges = spark.createDataFrame(list(zip(left.tolist(), right.tolist())), "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    touched = {int(n) for a, b in zip(left, right) if a != b for n in (a, b)}
    assert found == {n: expected[n] for n in touched}
    assert connected_components(edges.limit(0)).count() == 0
