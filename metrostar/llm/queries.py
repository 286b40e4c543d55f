"""Corpus jobs over a folder of Parquet tables: each takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrostar.llm import (
    importance,
    language_id,
    license_alignment,
    line_dedup,
    mixing,
    page_wrappers,
    phrase_index,
    prefix_bpe,
    sharding,
    shingle_join,
    source_audit,
    toxicity,
)
from metrostar.llm.tables import checkpointed, with_small_batches


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return with_small_batches(spark).read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int):
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of
    the ids. The last fifth is held out to measure the scores."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    machine = toxicity.learn_toxicity(docs, _table(spark, source_dir, "labels"), _fold(5) != 0)
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the declared languages of
    three quarters of the ids. The last quarter is held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    codes = language_id.learn_languages(docs, _fold(4) != 2)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return language_id.identify_language(docs.drop("lang"), codes).select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def byte_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes. Equal texts share a
    shard unless they alone are a large part of one."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    rows = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_by_size(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def word_count(text: str):
    """Words of a text column that end at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: list) -> list[int]:
    """5, 2, 1, 5, 2, 1, ... for the ordered sources."""
    return [(5, 2, 1)[index % 3] for index in range(len(sources))]


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, when the
    sources are weighted 5, 2, 1 in turn."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, F.array("source"), word_count("text"), repeating_weights)
    goal = F.col("targets")[0]
    return mixed.select(
        "doc_id", "size", goal["size"].alias("source_size"), goal["target"].alias("target"), (F.col("repeats") * F.col("size")).alias("taken")
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a
    benchmark item (a shorter item whole), and which items those are."""
    index = phrase_index.build_index(_table(spark, source_dir, "documents"))
    matches = phrase_index.find_phrases(index, _table(spark, source_dir, "benchmark"), length=10)
    return phrase_index.covered_words(index, matches).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the smallest doc_id reachable over links between
    documents that share nine tenths of their three-word shingles."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    classes = checkpointed(shingle_join.similarity_classes(docs, size=3, part=90, whole=100).drop("text"))
    least = classes.where(F.col("class_id").isNotNull()).groupBy("class_id").agg(F.min("doc_id").alias("least"))
    return classes.join(least, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    return page_wrappers.extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in every document, with its coverage and place."""
    return license_alignment.scan_licenses(_table(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of every document, with whether it is the one to keep among
    its near-duplicates."""
    return line_dedup.mark_repeated_lines(_table(spark, source_dir, "documents")).select("doc_id", "line_no", "component", "kept")


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark texts,
    ranked, beside the weight and score of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return importance.draw_like_target(docs, _table(spark, source_dir, "benchmark"), percent=10)


def token_digests(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text
    that they decode to. `tokenizer` is the tokenizer's file; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    encode, decode = prefix_bpe.token_columns(tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    docs = _table(spark, source_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's words lie from those of the other sources of its
    language, and the 200 terms that set it apart most."""
    return source_audit.audit_sources(_table(spark, source_dir, "documents"))
