import random
from collections import defaultdict

from pyspark.sql import functions as F

from metrostar.llm.mixing import choose_large, mix_sources, route_words, source_targets
from metrostar.llm.sharding import shard_by_size


def test_shards_are_level_whole_and_gapless(spark):
    draw = random.Random(1)
    rows = [(i, "hot text" * 20 if i % 3 == 0 else "w" * draw.randint(0, 900), i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = shard_by_size(docs, 8).collect()
    assert sorted(row["doc_id"] for row in found) == list(range(3000))
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in found:
        assert row["size"] == len(row["text"]) + 16
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    mean = sum(sizes.values()) / 8
    assert len(sizes) == 8 and all(abs(size - mean) < 0.05 * mean for size in sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert found == shard_by_size(docs.repartition(7), 8).orderBy("doc_id").collect() or {
        (r["doc_id"], r["shard"], r["slot"]) for r in found
    } == {(r["doc_id"], r["shard"], r["slot"]) for r in shard_by_size(docs.repartition(7), 8).collect()}


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (1, ""), (2, "é"), (2, "é")], "doc_id long, text string")
    found = shard_by_size(docs, 3).collect()
    assert sorted(row["size"] for row in found) == [16, 16, 16, 18, 18]
    assert shard_by_size(docs.limit(0), 3).count() == 0


def test_targets_stop_at_three_times_the_source():
    targets = source_targets({"a": 10, "b": 500, "c": 490, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5})
    assert targets["a"] == 30 and targets["d"] == 0
    assert abs(targets["b"] / targets["c"] - 2) < 1e-9
    assert abs(sum(targets.values()) - 1000) < 1e-6


def test_flow_moves_shared_words_to_where_they_are_needed():
    # "ab" could serve a first, which would leave nothing for b.
    patterns = [(("a",), 100), (("a", "b"), 100)]
    assert route_words(patterns, {"a": 100, "b": 100}) == [100, 100]
    assert route_words(patterns, {"b": 100, "a": 100}) == [100, 100]
    assert sum(route_words(patterns, {"a": 150, "b": 250})) == 400
    assert route_words(patterns, {"a": 0, "b": 1000}) == [0, 300]


def test_large_documents_are_chosen_close_to_the_goal():
    draw = random.Random(5)
    for goal in (0, 40, 900, 2500):
        documents = [(i, min(int(draw.paretovariate(0.9)), 4000)) for i in range(200)]
        size = dict(documents)
        goal = min(goal, sum(size.values()))
        chosen = choose_large(documents, goal, 2)
        assert abs(sum(size[i] * times for i, times in chosen.items()) - goal) <= max(5, 0.05 * goal)
        assert all(times <= 2 for times in chosen.values())


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), draw.randint(0, 60)) for i in range(4000)] + [(7, "a", 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int").withColumn("text", F.lit("t"))
    mixed = mix_sources(docs, F.array("source"), F.col("words"), lambda names: [5, 2, 1][: len(names)])
    found = mixed.collect()
    assert len(found) == 4002
    taken, target = defaultdict(int), {}
    for row in found:
        (goal,) = row["targets"]
        taken[row["source"]] += row["repeats"] * row["size"]
        target[row["source"]] = goal["target"]
        assert 0 <= row["repeats"] <= 3
    assert set(target) == {"a", "b", None}
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    again = mix_sources(docs.repartition(5), F.array("source"), F.col("words"), lambda names: [5, 2, 1][: len(names)])
    key = lambda r: (r["doc_id"], r["words"], r["repeats"])
    assert sorted(map(key, found)) == sorted(map(key, again.collect()))
    assert mix_sources(docs.limit(0), F.array("source"), F.col("words"), lambda names: []).count() == 0
