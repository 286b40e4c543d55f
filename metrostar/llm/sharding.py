"""Splitting a table into shards of near equal bytes.

Rows are range-partitioned by key: a size-weighted sample of the keys gives the
quantiles that bound the ranges, ranges that are still too large (one key can
hold a third of all rows) are subdivided, and the ranges are dealt to the
shards, largest first. Equal keys stay in one shard unless their range had to
be subdivided.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrostar.llm.tables import checkpointed

#: Ranges for each shard. More ranges level the shards better.
RANGES_PER_SHARD = 32
#: Sampled keys for each range.
SAMPLES_PER_RANGE = 16
#: A range is subdivided beyond this share of a shard.
LARGEST_RANGE = 0.25


def sample_boundaries(rows: DataFrame, ranges: int) -> np.ndarray:
    """Keys that split `rows` (key long, size long) into about equal bytes.

    Each row draws an exponential waiting time at a rate of its size; the
    earliest form a size-weighted sample without replacement, of at most
    ranges * SAMPLES_PER_RANGE rows. The draw depends on the row alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64("key", "tie"), 11) + 1) / F.lit(2.0**53 + 1)
    drawn = rows.select("key", (-F.ln(uniform) / F.greatest("size", F.lit(1))).alias("wait"))
    keys = drawn.orderBy("wait", "key").limit(ranges * SAMPLES_PER_RANGE).toArrow()["key"].to_numpy()
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.unique(np.quantile(keys, np.arange(1, ranges) / ranges, method="inverted_cdf").astype(np.int64))


def deal_ranges(sizes: list[int], shards: int) -> list[int]:
    """A shard for each range: the largest first, each to the emptiest shard."""
    loads = [(0, shard) for shard in range(shards)]
    dealt = [0] * len(sizes)
    for index in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, dealt[index] = heapq.heappop(loads)
        heapq.heappush(loads, (load + sizes[index], dealt[index]))
    return dealt


def shard_by_size(df: DataFrame, shards: int, key: str = "text", overhead: int = 16, tie: str = "doc_id") -> DataFrame:
    """`df` with columns size, shard and slot, which replace any of those names.

    size: UTF-8 bytes of column `key` (null: none) plus `overhead`. shard: 0 to
    shards - 1, of near equal total size. slot: 0, 1, 2, ... within the shard.
    Rows of one key are told apart by column `tie`; rows alike in both stay
    together. An empty table gives an empty result."""
    spark = df.sparkSession
    sized = df.withColumns(
        {
            "size": F.coalesce(F.octet_length(key), F.lit(0)).cast("long") + overhead,
            "_key": F.xxhash64(key),
            "_tie": F.xxhash64(tie, key),
        }
    )
    narrow = checkpointed(sized.select(F.col("_key").alias("key"), F.col("_tie").alias("tie"), "size"))
    bounds = sample_boundaries(narrow, shards * RANGES_PER_SHARD)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(), side="left").astype(np.int32))

    ranged = narrow.withColumn("range", range_of("key"))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).collect()
    limit = max(1.0, LARGEST_RANGE * sum(row["bytes"] for row in sums) / shards)
    pieces = spark.createDataFrame(
        [(row["range"], int(2 * row["bytes"] // limit)) for row in sums if row["bytes"] > limit], "range int, pieces int"
    )

    def in_pieces(rows: DataFrame, tie_column: str) -> DataFrame:
        split = rows.join(F.broadcast(pieces), "range", "left")
        return split.withColumn("piece", F.coalesce(F.pmod(F.col(tie_column), F.col("pieces")), F.lit(0)).cast("int")).drop("pieces")

    totals = in_pieces(ranged, "tie").groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    totals = sorted((row["range"], row["piece"], row["bytes"], row["rows"]) for row in totals.collect())
    filled, placed = [0] * shards, []
    for (range_, piece, _, rows), shard in zip(totals, deal_ranges([t[2] for t in totals], shards), strict=True):
        placed.append((range_, piece, shard, filled[shard]))
        filled[shard] += rows
    places = spark.createDataFrame(placed, "range int, piece int, shard int, _before long")

    kept = [c for c in df.columns if c.lower() not in ("size", "shard", "slot")]
    own = [F.col(c) for c in kept]
    body = sized.select(F.struct(*own).alias("_row"), "size", "_tie", "_key", range_of("_key").alias("range"))
    within = Window.partitionBy("range", "piece").orderBy("_key", "_tie")
    return (
        in_pieces(body, "_tie")
        .withColumn("_at", F.row_number().over(within) - 1)
        .join(F.broadcast(places), ["range", "piece"])
        .select("_row.*", "size", "shard", (F.col("_before") + F.col("_at")).alias("slot"))
    )
