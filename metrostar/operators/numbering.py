"""Dense, order-preserving surrogate keys computed without a single-task
window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled keys per bucket when choosing bucket boundaries.
_SAMPLES_PER_BUCKET = 64
# Keys that one task numbers.
_KEYS_PER_BUCKET = 100_000


def bucket_bounds(df: DataFrame, order: str, buckets: int) -> list:
    """Up to ``buckets - 1`` ascending values of ``order`` that split its
    values into ranges of similar size.

    The sample is the ``buckets * 64`` values with the smallest hash (ties
    by value): a bounded top-k, the same set on every evaluation whatever the
    row order, unlike a random sample. Only that many values reach the
    driver."""
    if buckets <= 1:
        return []
    size = buckets * _SAMPLES_PER_BUCKET
    sample = (
        df.select(order)
        .filter(F.col(order).isNotNull())
        .orderBy(F.xxhash64(order), F.col(order))
        .limit(size)
        .collect()
    )
    values = sorted(r[0] for r in sample)
    picked = [values[(i * len(values)) // buckets] for i in range(1, buckets)] if values else []
    return sorted(set(picked))


def bucket_of(value: Column, bounds: list) -> Column:
    """The number of ``bounds`` that are at most ``value`` (0 for NULL), as a
    balanced tree of comparisons: log2(len(bounds)) steps per row."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value >= F.lit(bounds[mid - 1]), search(mid, hi)).otherwise(search(lo, mid - 1))

    return search(0, len(bounds))


def dense_index(
    df: DataFrame, order: str, name: str, offset: int = 0, partitions: int | None = None
) -> DataFrame:
    """Adds ``name``: the 0-based rank of each row by ``order`` (ascending,
    NULL first) plus ``offset``. The values of ``order`` must be distinct.

    A global ``row_number()`` window moves every row into one task. Here each
    row goes to a bucket, a contiguous range of ``order`` values chosen from
    a bounded sample (see :func:`bucket_bounds`); a row's rank is its row
    number within its bucket plus the number of rows in all earlier buckets.
    The per-bucket counts form a table with one row per bucket, small
    whatever the data size, which is broadcast back. The bucket of a row
    depends on its value alone, so the counts and the row numbers agree even
    when the input is computed twice in a different row order. The number of
    buckets follows the number of keys unless ``partitions`` is given. A list
    that fits one bucket needs no sample and no join, and a query that doesn't
    use the key drops the numbering from its plan.
    """
    parts = partitions or -(-df.count() // _KEYS_PER_BUCKET)
    bounds = bucket_bounds(df, order, parts)
    if not bounds:
        # One bucket: a small list (or at most one distinct value) numbered in one task.
        return df.withColumn(name, F.row_number().over(Window.orderBy(F.asc_nulls_first(order))) - 1 + F.lit(offset))
    tagged = df.withColumn("_bucket", bucket_of(F.col(order), bounds))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        tagged.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select("_bucket", "_start")
    )
    within = Window.partitionBy("_bucket").orderBy(F.asc_nulls_first(order))
    return (
        tagged.join(F.broadcast(starts), "_bucket")
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1 + F.lit(offset))
        .drop("_bucket", "_start")
    )
