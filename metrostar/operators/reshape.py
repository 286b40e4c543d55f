"""Reshaping operators: unpivot, positional union, complete pivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrostar import session
from metrostar.functions.cells import is_observed, key_part
from metrostar.sources.raw import MATRIX_KEY, year_columns

# The years every matrix must carry, newest first as in the source files.
MATRIX_YEARS = list(range(2018, 1989, -1))


def split_matrix_key(wide: DataFrame) -> DataFrame:
    """Replaces the packed key by ``variable`` (indicator) and ``region``
    (place) and keeps the year columns."""
    keep = [c for c in wide.columns if c != MATRIX_KEY]
    return wide.select(
        key_part(MATRIX_KEY, 0).alias("variable"),
        key_part(MATRIX_KEY, 1).alias("region"),
        *keep,
    )


def check_years(wide: DataFrame, years: Sequence[int] = MATRIX_YEARS) -> dict[int, str]:
    """The year columns of a matrix; raises when a required year is absent."""
    found = year_columns(wide)
    missing = [y for y in years if y not in found]
    if missing:
        raise ValueError(f"matrix lacks year columns {missing}")
    return found


def unpivot_years(
    wide: DataFrame,
    years: Sequence[int] | None = None,
    ids: Sequence[str] = ("variable", "region"),
) -> DataFrame:
    """One row per (matrix row, year column): ``variable, region, value,
    year``, the cell kept exactly as given (NULL and ``:`` included).

    ``years`` restricts the columns turned into rows (all 29 by default);
    only those columns are read from the files. This is one scan and one
    generator over an array of (year, cell) pairs, where a union of one
    slice per year would rescan the matrix for every year.
    """
    found = check_years(wide)
    wanted = [y for y in (years if years is not None else MATRIX_YEARS) if y in found]
    if MATRIX_KEY in wide.columns:
        wide = split_matrix_key(wide)
    extra = [c for c in ids if c not in ("variable", "region")]
    cells = F.array(
        *[F.struct(F.lit(y).alias("year"), F.col(found[y]).alias("value")) for y in wanted]
    )
    return wide.select("variable", "region", *extra, F.inline(cells)).select(
        "variable", "region", *extra, "value", "year"
    )


def observed_cells(
    wide: DataFrame,
    years: Sequence[int] | None = None,
    ids: Sequence[str] = ("variable", "region"),
) -> DataFrame:
    """The unpivoted cells that hold an observation (not NULL, no ``:``)."""
    return unpivot_years(wide, years, ids).filter(is_observed("value"))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenates by position, keeping duplicates; names come from the
    first input."""
    return reduce(DataFrame.union, frames)


def deal_by_place(series: DataFrame, matrix: DataFrame) -> DataFrame:
    """``series`` of a matrix, shuffled by ``region`` into a number of parts that
    grows with the matrix, so that what a task gathers does not. Spark chooses
    the number if the cluster's cores are enough."""
    parts = -(-matrix.count() // session.ROWS_PER_TASK)
    spark = matrix.sparkSession
    if parts <= spark.sparkContext.defaultParallelism:
        return series.repartition("region")
    # With fewer parts than other shuffles have, a later join by place would shuffle the result again.
    return series.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), "region")


def pivot_complete(
    observations: DataFrame,
    keys: Sequence[str],
    codes: Mapping[str, str],
    value: str = "value",
    variable: str = "variable",
    attributes: Sequence[str] = (),
    carry: Mapping[str, Column] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Turns indicators into columns with inner-join semantics.

    For every group of ``keys`` that has at least one observation of every
    code in ``codes`` (code -> output column), emits one row per combination
    of one observation of each code, exactly like a chain of inner
    self-joins on ``keys``: repeated observations multiply rows. A group
    lacking any code gives nothing. An observation whose value is NULL is
    still present.

    Plan: identical observations are first counted (map-side partial
    aggregation collapses copies, however many there are), then one
    aggregation per group gathers each code's distinct values with their
    counts. The cross product of those short lists and a multiplicity
    expansion reproduce the join result without any self-join. Two shuffles
    in all, where the chain of joins needs one per code.

    ``attributes`` are columns determined by the indicator (such as its
    catalog key) kept through the first aggregation; ``carry`` adds aggregate
    columns computed over them per group (for instance the anchor's key).

    With ``years``, a row holds a whole series instead of one observation:
    ``value`` is a struct of two arrays with an item for each of the years,
    ``known`` (is there an observation?) and ``value``. The groups are then those
    of ``keys`` and ``year``. Series are an order of magnitude fewer rows to
    shuffle, count and gather than their observations.
    """
    names = list(codes.values())
    counted = (
        observations.filter(F.col(variable).isin(list(codes)))
        .groupBy(*keys, variable, *attributes, value)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    lists = [
        F.collect_list(
            F.when(
                F.col(variable) == code,
                F.struct(F.col(value).alias("v"), F.col("_copies").alias("m")),
            )
        ).alias(f"_{name}")
        for code, name in codes.items()
    ]
    extra = [expr.alias(name) for name, expr in (carry or {}).items()]
    grouped = counted.groupBy(*keys).agg(*lists, *extra)
    full = reduce(lambda a, b: a & b, [F.size(f"_{n}") > 0 for n in names])
    rows = grouped.filter(full)
    if years is not None:
        keys = [*keys, "year"]
        dated = rows.select("*", F.posexplode(F.array(*[F.lit(y) for y in years]).cast("array<int>")).alias("_at", "year"))
        rows = dated.withColumns({f"_{n}": _observed_at(f"_{n}", F.col("_at")) for n in names}).filter(full)
    for n in names:
        rows = rows.withColumn(f"_{n}", F.explode(f"_{n}"))
    mult = reduce(lambda a, b: a * b, [F.col(f"_{n}.m") for n in names])
    picked = rows.select(
        *keys,
        *[F.col(f"_{n}.v").alias(n) for n in names],
        *[F.col(name) for name in (carry or {})],
        mult.alias("_mult"),
    )
    return expand_multiplicity(picked, "_mult")


def _observed_at(series: str, at: Column) -> Column:
    """The observations that gathered series have at one position."""
    present = F.filter(series, lambda s: F.get(s["v"]["known"], at))
    return F.transform(present, lambda s: F.struct(F.get(s["v"]["value"], at).alias("v"), s["m"].alias("m")))


def expand_multiplicity(df: DataFrame, count: str, chunk: int = 4096) -> DataFrame:
    """Repeats each row ``count`` times and drops the count column.

    Rows are generated in chunks of at most ``chunk`` copies, so a row with
    a huge count never materialises one huge array.
    """
    c = F.col(count)
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / chunk).cast("long"))
    out = df.withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(chunk).cast("long"), c - F.col("_chunk") * chunk)
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return out.drop(count, "_chunk", "_copy")


def join_measures(slices: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Aligns one slice per measure (``keys`` plus one column named after the
    measure) by chained inner joins on ``keys``. Duplicate keys multiply.

    This is the literal form of the complete pivot and serves as its
    reference; :func:`pivot_complete` gives the same rows with two shuffles
    instead of one per measure.
    """
    items = list(slices.items())
    out = items[0][1]
    for _, df in items[1:]:
        out = out.join(df, list(keys), "inner")
    return out
