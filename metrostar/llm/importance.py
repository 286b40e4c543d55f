"""Drawing documents that resemble a target corpus.

Word runs are hashed into buckets. A bucket's gain is the logarithm of how much
more often it occurs in the target texts than in the documents; a document's
weight is the sum of its features' gains. Adding a Gumbel variate that the
document's id determines and taking the highest sums draws without
replacement, with chances in proportion to exp(weight).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrostar.llm.span_crc import crc32_of_spans
from metrostar.llm.tables import checkpointed
from metrostar.llm.words import ALPHANUMERIC, blocks, find_words, sum_by_text


def hashed_runs(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to `longest` consecutive words, the index of each
    run's text, and the number of words of each text. Runs are hashed as their
    words joined by one space."""
    words = find_words(texts, ALPHANUMERIC)
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined[np.repeat(starts, sizes) + inside] = words.data[np.repeat(words.starts, sizes) + inside]
    owner, found, owners = words.owner(), [], []
    for length in range(1, longest + 1):
        first = np.arange(len(owner) - length + 1)
        first = first[owner[first] == owner[first + length - 1]]
        last = first + length - 1
        found.append(crc32_of_spans(joined, starts[first], starts[last] + sizes[last]) % np.uint32(buckets))
        owners.append(owner[first])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), words.counts


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in column text. Each task sends one count a
    bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                totals += np.bincount(hashed_runs(block, longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(buckets, np.int64)
    totals[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return totals


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its
    own share, rounded down, with one occurrence added to every bucket."""
    all_own, all_target, size = int(own.sum()), int(target.sum()), len(own)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_own + size) / ((s + 1) * (all_target + size)))) for s, t in zip(own.tolist(), target.tolist())],
        np.int64,
    )


def gumbel(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variate that `seed` and `key` determine, rounded down."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    key: str = "doc_id",
) -> DataFrame:
    """One row for each row of `docs` (column `key` and text): `key`, n_features,
    weight, score and rank.

    Of the documents with at least `least_words` words, the `percent` per cent
    (rounded down) with the highest scores are drawn and ranked 1, 2, 3, ...;
    rank is null for all others. Equal scores go to the smaller key, then to the
    smaller number of features and weight. A null, empty or wordless text has no
    features and weight 0. Other columns of `docs` are ignored; an empty `docs`
    gives an empty result, and without target texts common words weigh least."""
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))

    @F.arrow_udf("words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for block in blocks(texts):
            found, owner, words = hashed_runs(block, longest, buckets)
            order = np.argsort(owner, kind="stable")
            first = np.searchsorted(owner[order], np.arange(len(block) + 1))
            parts.append(np.stack((words, np.diff(first), sum_by_text(gains[found[order]], first))))
        return pa.StructArray.from_arrays([pa.array(row) for row in np.concatenate(parts, axis=1)], ["words", "n_features", "weight"])

    weighed = docs.select(F.col(key), weigh("text").alias("own")).select(key, "own.*")
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + gumbel(F.col(key), seed)))
    usable = F.col("words") >= least_words
    # The checkpoint fixes which rows each task holds and their order, so a row's
    # rank is its place in its task plus the rows of all earlier tasks.
    order = [F.desc("score"), F.asc(key), F.asc("n_features"), F.asc("weight")]
    ranked = checkpointed(scored.where(usable).repartitionByRange(*order).sortWithinPartitions(*order))
    ranked = ranked.withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = ranked.groupBy("_task").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    drawn = scored.where(usable).count() * percent // 100
    place = F.col("_before") + F.col("_at") + 1
    columns = [key, "n_features", "weight", "score"]
    return (
        ranked.join(F.broadcast(tasks), "_task")
        .select(*columns, F.when(place <= drawn, place).alias("rank"))
        .unionByName(scored.where(~usable).select(*columns, F.lit(None).cast("long").alias("rank")))
    )
