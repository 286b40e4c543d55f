"""The dashboard's query layer over the star schema.

Every function takes lazy DataFrames (the facts, the city dimension or their
star join) and returns a lazy DataFrame. Parameters are column expressions,
never SQL text, so names with apostrophes need no escaping; measures are
checked against the fact table and aggregates against an allow-list.

Country arguments of ``None``, ``''`` or ``'all'`` mean "no country". City
selections are a list of names or a DataFrame with a ``city_name`` column;
the latter keeps large selections off the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrostar.operators.numbering import dense_index
from metrostar.operators.ranking import aggregate_expr, collect_series, top_k

NO_COUNTRY = (None, "", "all")
DEFAULT_LIMIT = 1000


def star(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Facts joined to the city dimension on ``index_city``. The planner
    broadcasts the dimension when it is small and sort-merge joins it
    otherwise."""
    return facts.join(dimension, "index_city", "inner")


def in_years(df: DataFrame, lo: int | None, hi: int | None = None) -> DataFrame:
    """Rows with ``lo <= year <= hi``; either bound may be omitted. On stored
    tables this prunes ``year=`` folders."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("year") >= lo)
    if hi is not None:
        cond = cond & (F.col("year") <= hi)
    return df.filter(cond)


def of_country(df: DataFrame, country: str) -> DataFrame:
    """Rows whose ``country_name`` equals ``country`` exactly."""
    return df.filter(F.col("country_name") == F.lit(country))


def of_cities(df: DataFrame, cities: Sequence[str] | DataFrame) -> DataFrame:
    """Rows whose ``city_name`` is in the selection, in any country."""
    if isinstance(cities, DataFrame):
        names = cities.select("city_name").filter(F.col("city_name").isNotNull()).distinct()
        return df.join(names, "city_name", "left_semi")
    return df.filter(F.col("city_name").isin(list(cities)))


def _check(df: DataFrame, measure: str) -> None:
    reserved = {"index_city", "index_variable", "year"}
    if measure in reserved or measure not in df.columns:
        raise ValueError(f"unknown measure {measure!r}")


def _fact(op: str, measure: str):
    return aggregate_expr(op, measure).alias("fact")


# -- rankings -----------------------------------------------------------------

def rank_cities(
    stars: DataFrame, country: str, lo: int, hi: int, measure: str, op: str = "avg", n: int = DEFAULT_LIMIT
) -> DataFrame:
    """Top ``n`` cities of one country by ``op`` of ``measure`` over the
    years; cities sharing a name merge. Columns ``fact, dimension``."""
    _check(stars, measure)
    rows = in_years(of_country(stars, country), lo, hi)
    agg = rows.groupBy(F.col("city_name").alias("dimension")).agg(_fact(op, measure))
    return top_k(agg.select("fact", "dimension"), n, ["dimension"])


def rank_countries(
    stars: DataFrame, lo: int, hi: int, measure: str, op: str = "avg", n: int = DEFAULT_LIMIT
) -> DataFrame:
    """Top ``n`` countries; a country's value aggregates its city-year rows
    directly (not a mean of city means). Columns ``fact, dimension,
    country_map_code``."""
    _check(stars, measure)
    agg = (
        in_years(stars, lo, hi)
        .groupBy(F.col("country_name").alias("dimension"), "country_map_code")
        .agg(_fact(op, measure))
    )
    return top_k(agg.select("fact", "dimension", "country_map_code"), n, ["dimension", "country_map_code"])


def country_aggregate(
    stars: DataFrame, country: str, lo: int, hi: int, measure: str, op: str = "avg"
) -> DataFrame:
    """One country's aggregate: one row, or none when it has no rows."""
    _check(stars, measure)
    return (
        in_years(of_country(stars, country), lo, hi)
        .groupBy(F.col("country_name").alias("dimension"), "country_map_code")
        .agg(_fact(op, measure))
        .select("fact", "dimension", "country_map_code")
    )


def rank_selected_cities(
    stars: DataFrame,
    cities: Sequence[str] | DataFrame,
    lo: int,
    hi: int,
    measure: str,
    op: str = "avg",
    n: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Top ``n`` of the chosen city names, whatever their country."""
    _check(stars, measure)
    rows = in_years(of_cities(stars, cities), lo, hi)
    agg = rows.groupBy(F.col("city_name").alias("dimension")).agg(_fact(op, measure))
    return top_k(agg.select("fact", "dimension"), n, ["dimension"])


def drill_down(
    stars: DataFrame,
    lo: int,
    hi: int,
    measure: str,
    op: str = "avg",
    n: int = DEFAULT_LIMIT,
    country: str | None = None,
    cities: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Ranking at the level the selection implies: all countries without a
    country (cities are then ignored), the country's cities, or the chosen
    cities when both are given."""
    if country in NO_COUNTRY:
        return rank_countries(stars, lo, hi, measure, op, n)
    if cities is None or (not isinstance(cities, DataFrame) and len(cities) == 0):
        return rank_cities(stars, country, lo, hi, measure, op, n)
    return rank_selected_cities(stars, cities, lo, hi, measure, op, n)


def map_values(
    stars: DataFrame,
    dimension: DataFrame,
    lo: int,
    hi: int,
    measure: str,
    op: str = "avg",
    n: int = DEFAULT_LIMIT,
    country: str | None = None,
    shade: float = 40.0,
) -> DataFrame:
    """Values per country map code for the choropleth. With a country, its
    first dimension row carries the constant ``shade``, which only colours
    that country. Columns ``dimension, dimension_aux, fact``."""
    if country in NO_COUNTRY:
        ranked = rank_countries(stars, lo, hi, measure, op, n)
        return ranked.select("dimension", F.col("country_map_code").alias("dimension_aux"), "fact")
    rows = of_country(dimension, country).orderBy("index_city").limit(1)
    return rows.select(
        F.col("country_name").alias("dimension"),
        F.col("country_map_code").alias("dimension_aux"),
        F.lit(float(shade)).alias("fact"),
    )


# -- trends -------------------------------------------------------------------

def _yearly(rows: DataFrame, member: str, measure: str, op: str, *attributes: str) -> DataFrame:
    """Yearly value of every member, in no order."""
    agg = rows.groupBy(F.col(member).alias("dimension"), *attributes, "year").agg(_fact(op, measure))
    return agg.select("fact", "dimension", *attributes, "year")


def _countries_yearly(stars: DataFrame, lo: int, hi: int, measure: str, op: str) -> DataFrame:
    _check(stars, measure)
    return _yearly(in_years(stars, lo, hi), "country_name", measure, op, "country_map_code")


def trend_countries(stars: DataFrame, lo: int, hi: int, measure: str, op: str = "avg") -> DataFrame:
    """Yearly value of every country, by ascending year; missing years are
    absent. Columns ``fact, dimension, country_map_code, year``."""
    return _countries_yearly(stars, lo, hi, measure, op).orderBy("year", "dimension", "country_map_code")


def having_coverage(facts: DataFrame, lo: int, hi: int) -> DataFrame:
    """Cities with more fact rows, over all years, than a third of the
    range's width. Columns ``index_city, n``."""
    return (
        facts.groupBy("index_city")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > F.lit((hi - lo) / 3.0))
    )


def top_k_keys_by_mean(facts: DataFrame, measure: str, n: int) -> DataFrame:
    """The ``n`` city keys with the highest mean of ``measure`` over all
    rows, NULL means last, ties by key. Column ``index_city``."""
    _check(facts, measure)
    means = facts.groupBy("index_city").agg(F.avg(measure).alias("_mean"))
    return top_k(means, n, ["index_city"], by="_mean").select("index_city")


def pick_top_cities(stars: DataFrame, country: str, lo: int, hi: int, measure: str, n: int) -> DataFrame:
    """The country's top ``n`` city keys by all-time mean among cities with
    enough rows for the range (more than ``(hi - lo) / 3``, all years
    counted). The mean is used whatever the trend's aggregate is."""
    rows = of_country(stars, country)
    stats = rows.groupBy("index_city").agg(
        F.count(F.lit(1)).alias("_rows"), F.avg(measure).alias("_mean")
    )
    eligible = stats.filter(F.col("_rows") > F.lit((hi - lo) / 3.0))
    return top_k(eligible, n, ["index_city"], by="_mean").select("index_city")


def _top_cities_yearly(stars: DataFrame, country: str, lo: int, hi: int, measure: str, op: str, n: int) -> DataFrame:
    _check(stars, measure)
    picked = F.broadcast(pick_top_cities(stars, country, lo, hi, measure, n))
    return _yearly(in_years(stars, lo, hi).join(picked, "index_city", "left_semi"), "city_name", measure, op)


def trend_top_cities(
    stars: DataFrame, country: str, lo: int, hi: int, measure: str, op: str = "avg", n: int = 10
) -> DataFrame:
    """Yearly values of the country's top cities (see
    :func:`pick_top_cities`); a picked city without rows in range still
    takes a place. The picked set holds at most ``n`` keys, so it is
    broadcast to a semi-join. Columns ``fact, dimension, year``."""
    return _top_cities_yearly(stars, country, lo, hi, measure, op, n).orderBy("year", "dimension")


def _selected_cities_yearly(
    stars: DataFrame, cities: Sequence[str] | DataFrame, lo: int, hi: int, measure: str, op: str
) -> DataFrame:
    _check(stars, measure)
    return _yearly(in_years(of_cities(stars, cities), lo, hi), "city_name", measure, op)


def trend_selected_cities(
    stars: DataFrame, cities: Sequence[str] | DataFrame, lo: int, hi: int, measure: str, op: str = "avg"
) -> DataFrame:
    """Yearly values of the chosen city names; no limit or coverage test."""
    return _selected_cities_yearly(stars, cities, lo, hi, measure, op).orderBy("year", "dimension")


def trend_series(
    stars: DataFrame,
    lo: int,
    hi: int,
    measure: str,
    op: str = "avg",
    n: int = 10,
    country: str | None = None,
    cities: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """One series per member with aligned ``years`` and ``facts`` lists:
    countries without a country, the country's top cities with one, the
    chosen cities with both."""
    if country in NO_COUNTRY:
        rows = _countries_yearly(stars, lo, hi, measure, op)
    elif cities is None or (not isinstance(cities, DataFrame) and len(cities) == 0):
        rows = _top_cities_yearly(stars, country, lo, hi, measure, op, n)
    else:
        rows = _selected_cities_yearly(stars, cities, lo, hi, measure, op)
    return collect_series(rows.select("dimension", "year", F.col("fact").cast("double").alias("fact")))


# -- dimension lookups --------------------------------------------------------

def country_rows(dimension: DataFrame, country: str) -> DataFrame:
    """Name and map code of a country, once per city of it."""
    return of_country(dimension, country).select(
        F.col("country_name").alias("dimension"), "country_map_code"
    )


def country_map_code(dimension: DataFrame, country: str) -> DataFrame:
    """Map code of a country, once per city of it."""
    return of_country(dimension, country).select("country_map_code")


def cities_of_country(dimension: DataFrame, country: str) -> DataFrame:
    """City names of a country, unsorted, repeats and NULLs kept."""
    return of_country(dimension, country).select("city_name")


def dimension_members(table: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of one column, NULL first."""
    if column not in table.columns:
        raise ValueError(f"unknown column {column!r}")
    return table.select(F.col(column).alias("dimension")).distinct().orderBy(F.asc_nulls_first("dimension"))


def available_years(facts: DataFrame, floor: int = 2010) -> DataFrame:
    """Sorted distinct years of a fact table from ``floor`` on."""
    return (
        facts.filter(F.col("year") >= floor)
        .select(F.col("year").alias("dimension"))
        .distinct()
        .orderBy("dimension")
    )


def member_options(table: DataFrame, column: str) -> DataFrame:
    """Selector options: ``('all', '')`` at position 0, then each distinct
    non-null value with label = value, ascending from position 1. Positions
    are numbered without a single-task window."""
    if column not in table.columns:
        raise ValueError(f"unknown column {column!r}")
    members = table.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    numbered = dense_index(members, "value", "position", offset=1)
    rows = numbered.select(
        F.col("value").alias("label"), "value", F.col("position").cast("int").alias("position")
    )
    first = table.sparkSession.createDataFrame([("all", "", 0)], "label STRING, value STRING, position INT")
    return first.unionByName(rows).orderBy("position")


def city_options(dimension: DataFrame, country: str | None) -> DataFrame:
    """City selector options: the country's city names as label and value,
    or the ``'all'`` option alone when no country is chosen."""
    if country in NO_COUNTRY:
        return dimension.sparkSession.createDataFrame([("all", "")], "label STRING, value STRING")
    names = cities_of_country(dimension, country)
    return names.select(F.col("city_name").alias("label"), F.col("city_name").alias("value"))
