"""Every chart of the dashboard in one run over the stored warehouse.

The facts are first added up for each city, year and measure. These sums are
small, and each kind of chart is one grouped top-n over them for all measures
and countries at once, so the number of jobs doesn't grow with the charts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrostar.plans.analytics import NO_COUNTRY, in_years
from metrostar.plans.topics import LABOUR, TOURISM, Topic
from metrostar.plans.warehouse import StoredWarehouse, materialized

DASHBOARD_CHARTS_SCHEMA = (
    "topic STRING, measure STRING, selection STRING, chart STRING, dimension STRING, country_map_code STRING, year INT, fact DOUBLE"
)
_MEASURE = ["topic", "measure"]
#: Members that a bar chart or a country's trend shows, and countries on the map.
BARS, MAP_COUNTRIES = 10, 1000


def _city_years(stored: StoredWarehouse, topic: Topic) -> DataFrame:
    """For each city, year and measure the number of fact rows, of known values, and their sum."""
    place = ["country_name", "country_map_code", "city_name", "index_city", "year"]
    sums = [F.struct(F.count(c).alias("known"), F.sum(c).alias("total")).alias(c) for c in topic.columns]
    grouped = stored.star(topic).groupBy(*place).agg(F.count("*").alias("rows"), *sums)
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"{c}.known"), F.col(f"{c}.total")) for c in topic.columns])
    return grouped.select(F.lit(topic.name).alias("topic"), *place, "rows", F.inline(measures))


def _mean() -> Column:
    """The mean over all fact rows; NULL without a known value."""
    return F.try_divide(F.sum("total"), F.sum("known"))


def _top(df: DataFrame, groups: list[str], n: int, by: str, *ties: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc_nulls_last(by), *[F.asc_nulls_first(t) for t in ties])
    return df.withColumn("_at", F.row_number().over(order)).filter(F.col("_at") <= n).drop("_at")


def dashboard_charts(stored: StoredWarehouse, lo: int = 2010, hi: int = 2018) -> DataFrame:
    """The rows of all charts for the years ``lo`` to ``hi``, by mean.

    ``selection`` '' has the countries as bars (the best ten), on the map (up to a
    thousand) and as trends; each country has its best ten cities as bars and the
    trends of its ten best covered and highest cities, as
    :func:`~metrostar.plans.analytics.trend_top_cities` picks them. Countries
    without a name, or named like the selector's 'all', have no charts of their own."""
    cities = materialized(_city_years(stored, TOURISM).unionByName(_city_years(stored, LABOUR)), "chart_sums")
    shown = in_years(cities, lo, hi)
    country = [F.col("country_name").alias("dimension"), "country_map_code"]

    def chart(df: DataFrame, name: str) -> DataFrame:
        empty = {"selection": F.lit(""), "country_map_code": F.lit(None).cast("string"), "year": F.lit(None).cast("int")}
        df = df.withColumns({c: value for c, value in empty.items() if c not in df.columns})
        return df.select(*_MEASURE, "selection", F.lit(name).alias("chart"), "dimension", "country_map_code", "year", "fact")

    countries = shown.groupBy(*_MEASURE, *country).agg(_mean().alias("fact"))
    ranked = [chart(_top(countries, _MEASURE, n, "fact", "dimension", "country_map_code"), name) for name, n in (("bar", BARS), ("map", MAP_COUNTRIES))]
    trends = chart(shown.groupBy(*_MEASURE, *country, "year").agg(_mean().alias("fact")), "trend")

    selectable = ~F.col("country_name").isin([name for name in NO_COUNTRY if name is not None])
    own = [*_MEASURE, "selection"]
    chosen = cities.filter(selectable).withColumnRenamed("country_name", "selection").withColumnRenamed("city_name", "dimension")
    in_range = in_years(chosen, lo, hi)
    bars = chart(_top(in_range.groupBy(*own, "dimension").agg(_mean().alias("fact")), own, BARS, "fact", "dimension").drop("year"), "bar")
    covered = chosen.groupBy(*own, "index_city").agg(F.sum("rows").alias("rows"), _mean().alias("mean"))
    picked = _top(covered.filter(F.col("rows") > F.lit((hi - lo) / 3.0)), own, BARS, "mean", "index_city")
    followed = in_range.drop("country_map_code").join(picked.select(*own, "index_city"), [*own, "index_city"], "left_semi")
    city_trends = chart(followed.groupBy(*own, "dimension", "year").agg(_mean().alias("fact")), "trend")
    return ranked[0].unionByName(ranked[1]).unionByName(trends).unionByName(bars).unionByName(city_trends)
