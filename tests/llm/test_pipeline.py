"""The whole pipeline on documents made up for the test."""

import random

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def test_planted_documents_go_and_clean_ones_stay(spark, scratch):
    draw = random.Random(12)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    passage, base = text(30), text(80)
    rows = [(i, text(60) + (" grumblewort" * 2 if i % 4 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(400)]
    rows += [(1000, text(20) + " " + passage[:90] + " " + text(20), "en", "s0", 0)]
    rows += [(1001 + i, base + f" end{i}", "en", "s1", 0) for i in range(5)]
    rows += [(2000, None, None, None, None), (2000, None, None, None, None), (2001, "", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(row["doc_id"] for row in docs.collect()))
    clean = [i for i in range(400) if i % 4]
    assert kept[0] == [*clean, 1000, *range(1001, 1006), 2000, 2000, 2001]
    assert kept[1] == [*clean, 1000, 1001, 2000, 2000, 2001]
    assert kept[2] == [*clean, 1001, 2000, 2000, 2001]

    shards = corpus_pipeline.run(spark, scratch).collect()
    assert {row["doc_id"] for row in shards} <= set(kept[2])
    assert {row["shard"] for row in shards} <= set(range(corpus_pipeline.SHARDS))
