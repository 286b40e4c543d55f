"""A training corpus from raw documents, in five stages.

    run(spark, source_dir)

reads `documents`, `labels` and `benchmark` below `source_dir` and returns the
sharded corpus. Each stage works on all that the one before kept, and its
result is written to the shared folder before the next begins, so a lost
executor costs at most one stage's running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrostar.llm import mixing, phrase_index, sharding, shingle_join, toxicity
from metrostar.llm.queries import repeating_weights, word_count
from metrostar.llm.tables import stored, with_small_batches

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    with_small_batches(spark)
    machine = toxicity.learn_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, machine, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that is linked by four fifths of its
    five-word shingles: the one with the smallest doc_id. Documents without
    words are in no group and stay."""
    with_small_batches(spark)
    classes = shingle_join.similarity_classes(docs, size=5, part=4, whole=5)
    row = F.struct(*docs.columns)
    chosen = classes.where(F.col("class_id").isNotNull()).groupBy("class_id").agg(F.min_by(row, F.struct("doc_id", "text")).alias("_row"))
    return chosen.select("_row.*").unionByName(classes.where(F.col("class_id").isNull()).select(*docs.columns))


def drop_leaked(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    with_small_batches(spark)
    marked = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    index = phrase_index.build_index(marked, id_column="_row")
    leaks = phrase_index.find_phrases(index, spark.read.parquet(f"{source_dir}/benchmark.parquet"), length=10)
    return marked.join(leaks.select(F.col("id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, with the sources weighted
    5, 2, 1 in turn."""
    mixed = mixing.mix_sources(docs, F.array("source"), word_count("text"), repeating_weights)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
    return mixed.withColumn("_copy", copies).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their size, shard and slot."""
    return sharding.shard_by_size(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_leaked),
    ("source_mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents after all stages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
