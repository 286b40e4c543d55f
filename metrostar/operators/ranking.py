"""Aggregation, ranking and series operators used by the query layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Aggregates a caller may name. Values are never pasted into SQL text; the
# name only selects a built-in aggregate function.
AGGREGATES = {
    "avg": F.avg,
    "mean": F.avg,
    "sum": F.sum,
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "stddev": F.stddev,
    "variance": F.variance,
}


def aggregate_expr(op: str, measure: str) -> Column:
    """The aggregate ``op`` of ``measure``; rejects unknown names."""
    try:
        fn = AGGREGATES[op]
    except KeyError:
        raise ValueError(f"unknown aggregate {op!r}; use one of {sorted(AGGREGATES)}") from None
    return fn(F.col(measure))


def check_measure(df: DataFrame, measure: str, allowed: Sequence[str]) -> None:
    """Rejects a measure that is not a column of the fact table."""
    if measure not in allowed or measure not in df.columns:
        raise ValueError(f"unknown measure {measure!r}; use one of {list(allowed)}")


def aggregate_by_member(
    df: DataFrame, keys: Sequence[str], measure: str, op: str = "avg"
) -> DataFrame:
    """One row per member (``keys``) with ``fact`` = ``op`` of ``measure``."""
    return df.groupBy(*keys).agg(aggregate_expr(op, measure).alias("fact"))


def top_k(df: DataFrame, n: int, ties: Sequence[str], by: str = "fact") -> DataFrame:
    """The ``n`` rows with the highest ``by``, NULLs last, ties broken by
    ``ties`` ascending. Planned as a bounded top-k, not a full sort."""
    return df.orderBy(F.desc_nulls_last(by), *[F.asc_nulls_first(t) for t in ties]).limit(n)


def rank_within(
    df: DataFrame, partition: Sequence[str], by: str = "fact", name: str = "rank"
) -> DataFrame:
    """Adds ``name``: 1 plus the number of rows of the same partition with a
    strictly higher ``by``; NULL when ``by`` is NULL."""
    w = Window.partitionBy(*partition).orderBy(F.desc_nulls_last(by))
    return df.withColumn(name, F.when(F.col(by).isNotNull(), F.rank().over(w)).cast("int"))


def collect_series(
    df: DataFrame, member: str = "dimension", year: str = "year", fact: str = "fact"
) -> DataFrame:
    """Folds (member, year, fact) rows into one row per member with aligned
    ``years`` and ``facts`` lists in ascending year order (pairs of equal
    years by value, NULL first). Row order does not survive a shuffle, so the
    order is made inside the aggregate."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(year).alias("y"), F.col(fact).alias("f"))))
    return (
        df.groupBy(member)
        .agg(pairs.alias("_pairs"))
        .select(
            F.col(member),
            F.col("_pairs.y").alias("years"),
            F.col("_pairs.f").alias("facts"),
        )
    )
