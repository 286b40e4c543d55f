"""Analyses beyond the dashboard: per-year ranks, subtotals, trends, gaps,
smoothing, interpolation and wide exports.

Windows are partitioned by city or by (country, year) groups that have
already been aggregated, so each window partition holds at most one row per
year or per group. Aggregations run before any window so that partial
aggregation absorbs skewed countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrostar.operators.ranking import rank_within, top_k
from metrostar.plans.analytics import in_years, of_country
from metrostar.plans.topics import LABOUR, TOURISM


def city_year_values(facts: DataFrame, measure: str) -> DataFrame:
    """Mean of ``measure`` per (index_city, year) with fact rows."""
    return facts.groupBy("index_city", "year").agg(F.avg(measure).alias("value"))


def year_over_year_change(facts: DataFrame, measure: str) -> DataFrame:
    """Each city-year's value, the previous reported year and its value,
    and the change between them."""
    values = city_year_values(facts, measure)
    w = Window.partitionBy("index_city").orderBy("year")
    return (
        values.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_value", F.lag("value").over(w))
        .withColumn("change", F.col("value") - F.col("prev_value"))
        .select("index_city", "year", "value", "prev_year", "prev_value", "change")
    )


def rank_cities_per_year(
    stars: DataFrame, country: str, lo: int, hi: int, measure: str, top: int = 3
) -> DataFrame:
    """The country's top cities in each year by yearly mean (namesakes
    merged); ties may keep more than ``top`` rows. Spark pushes the rank
    limit below the shuffle (a window group limit)."""
    rows = in_years(of_country(stars, country), lo, hi)
    agg = rows.groupBy("year", F.col("city_name").alias("dimension")).agg(F.avg(measure).alias("fact"))
    ranked = rank_within(agg, ["year"])
    return ranked.filter(F.col("rank") <= top).select("year", "dimension", "fact", "rank")


def country_rank_per_year(stars: DataFrame, lo: int, hi: int, measure: str) -> DataFrame:
    """Every country's yearly mean and its rank among countries that year."""
    agg = (
        in_years(stars, lo, hi)
        .groupBy("year", F.col("country_name").alias("dimension"), "country_map_code")
        .agg(F.avg(measure).alias("fact"))
    )
    return rank_within(agg, ["year"]).select("year", "dimension", "country_map_code", "fact", "rank")


def city_rank_within_country(stars: DataFrame, lo: int, hi: int, measure: str) -> DataFrame:
    """Each city's mean over the years and its rank within its country."""
    agg = (
        in_years(stars, lo, hi)
        .groupBy("index_city", "city_name", "country_name")
        .agg(F.avg(measure).alias("fact"))
    )
    return rank_within(agg, ["country_name"]).select("index_city", "city_name", "country_name", "fact", "rank")


def top_city_per_country(stars: DataFrame, lo: int, hi: int, measure: str) -> DataFrame:
    """Per country, the city with the highest mean (ties: smallest key).

    The choice is a ``max`` over (fact, -index_city) structs, an aggregate
    with map-side partial results, so a country holding many cities is not
    sorted in one task."""
    per_city = (
        in_years(stars, lo, hi)
        .groupBy("index_city", "city_name", "country_name")
        .agg(F.avg(measure).alias("fact"))
        .filter(F.col("fact").isNotNull())
    )
    best = per_city.groupBy("country_name").agg(
        F.max(F.struct("fact", (-F.col("index_city")).alias("neg"), "city_name")).alias("_best")
    )
    return best.select(
        "country_name",
        (-F.col("_best.neg")).cast("int").alias("index_city"),
        F.col("_best.city_name").alias("city_name"),
        F.col("_best.fact").alias("fact"),
    )


def country_year_city_counts(tourism_star: DataFrame, labour_star: DataFrame) -> DataFrame:
    """Per topic, country and year: distinct cities and fact rows."""
    def counts(stars: DataFrame, topic: str) -> DataFrame:
        return stars.groupBy("country_name", "year").agg(
            F.countDistinct("index_city").alias("cities"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(topic).alias("topic"), "country_name", "year", "cities", "rows")

    return counts(tourism_star, "tourism").unionByName(counts(labour_star, "labour"))


def cities_per_country(countries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Dimension cities per listed country, 0 for a country without any.
    Cities are counted per code prefix first (partial aggregation), then the
    small per-country table is joined to the country list."""
    per_prefix = dimension.groupBy(F.substring("city_code", 1, 2).alias("code")).agg(
        F.count(F.lit(1)).alias("cities")
    )
    listed = countries.select(F.col("Code").alias("code"), F.col("English").alias("country_name"))
    return listed.join(per_prefix, "code", "left").select(
        "code", "country_name", F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities")
    )


def rollup_country_city(stars: DataFrame, lo: int, hi: int, measure: str) -> DataFrame:
    """Mean of ``measure`` at city, country and overall level in one
    result, with the number of star rows behind each value."""
    rows = in_years(stars, lo, hi)
    agg = rows.rollup("country_name", "city_name").agg(
        F.avg(measure).alias("fact"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country").otherwise("all")
    return agg.select(level.alias("level"), "country_name", "city_name", "fact", "rows")


def cube_country_year(stars: DataFrame, lo: int, hi: int, measure: str) -> DataFrame:
    """Rows and sum of ``measure`` for every grouping of (country, year)."""
    rows = in_years(stars, lo, hi)
    agg = rows.cube("country_name", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(measure).alias(measure),
        F.grouping("country_name").alias("_gc"),
        F.grouping("year").alias("_gy"),
    )
    return agg.select(
        (F.col("_gc") == 0).alias("by_country"),
        (F.col("_gy") == 0).alias("by_year"),
        "country_name",
        "year",
        "rows",
        measure,
    )


def trend_slope_per_city(facts: DataFrame, measure: str, min_points: int = 3) -> DataFrame:
    """Least-squares slope of the yearly value on year, per city with at
    least ``min_points`` known (non-NULL) yearly values."""
    known = city_year_values(facts, measure).filter(F.col("value").isNotNull())
    return (
        known.groupBy("index_city")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.regr_slope(F.col("value"), F.col("year").cast("double")).alias("slope"),
        )
        .filter(F.col("points") >= min_points)
    )


def rank_cities_by_growth(
    stars: DataFrame, country: str, lo: int, hi: int, measure: str, n: int = 10, min_points: int = 3
) -> DataFrame:
    """The ``n`` cities of one country whose yearly mean of ``measure``
    grows fastest over ``lo..hi``: the least-squares slope of the yearly
    value on year, over cities with at least ``min_points`` known yearly
    values. Ties go to the smaller ``index_city``.

    Both groupings aggregate partially before their shuffle (the slope is a
    sum-based aggregate), and the ranking is a bounded top-k."""
    yearly = (
        in_years(of_country(stars, country), lo, hi)
        .groupBy("index_city", "city_name", "year")
        .agg(F.avg(measure).alias("value"))
        .filter(F.col("value").isNotNull())
    )
    slopes = (
        yearly.groupBy("index_city", "city_name")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.regr_slope(F.col("value"), F.col("year").cast("double")).alias("slope"),
        )
        .filter(F.col("points") >= min_points)
    )
    return top_k(slopes.select("index_city", "city_name", "points", "slope"), n, ["index_city"], by="slope")


def year_gaps_per_city(facts: DataFrame) -> DataFrame:
    """Per city: first and last year with facts, the number of distinct
    years and the years missing in between, ascending."""
    years = facts.select("index_city", "year").distinct()
    spans = years.groupBy("index_city").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years"),
        F.collect_set("year").alias("_seen"),
    )
    gaps = F.array_except(F.sequence("first_year", "last_year"), F.col("_seen"))
    return spans.select("index_city", "first_year", "last_year", "years", F.array_sort(gaps).alias("gap_years"))


def rolling_three_year_mean(stars: DataFrame, measure: str, span: int = 3) -> DataFrame:
    """Per country and year with rows: mean of ``measure`` over the
    country's rows of that year and the ``span - 1`` years before. Sums and
    counts are aggregated per country-year first, so the window holds one
    row per year."""
    per_year = stars.groupBy("country_name", "year").agg(
        F.sum(measure).alias("_sum"), F.count(measure).alias("_n")
    )
    w = Window.partitionBy("country_name").orderBy("year").rangeBetween(-(span - 1), 0)
    total = F.sum("_sum").over(w)
    count = F.sum("_n").over(w)
    return per_year.select(
        "country_name", "year", F.when(count > 0, total / count).alias("fact")
    )


def city_vs_country_gap(stars: DataFrame, lo: int, hi: int, measure: str) -> DataFrame:
    """Each city's mean, its country's mean over the same rows and the gap."""
    rows = in_years(stars, lo, hi)
    cities = rows.groupBy("index_city", "city_name", "country_name").agg(F.avg(measure).alias("city_mean"))
    countries = rows.groupBy(F.col("country_name").alias("_country")).agg(F.avg(measure).alias("country_mean"))
    joined = cities.join(countries, cities["country_name"].eqNullSafe(countries["_country"]), "left")
    return joined.select(
        "index_city",
        "city_name",
        "country_name",
        "city_mean",
        "country_mean",
        (F.col("city_mean") - F.col("country_mean")).alias("gap"),
    )


def labour_country_summary(stars: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per country, the mean of each labour measure and the row count."""
    rows = in_years(stars, lo, hi)
    return rows.groupBy("country_name", "country_map_code").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in LABOUR.columns]
    )


def interpolate_missing_years(facts: DataFrame, measure: str) -> DataFrame:
    """Every year from a city's first to last known value; known years keep
    their value (``filled`` false), others get the straight-line value
    between the nearest known years before and after."""
    known = city_year_values(facts, measure).filter(F.col("value").isNotNull())
    spans = known.groupBy("index_city").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    grid = spans.select("index_city", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    rows = grid.join(known, ["index_city", "year"], "left")
    before = Window.partitionBy("index_city").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("index_city").orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    known_year = F.when(F.col("value").isNotNull(), F.col("year"))
    rows = (
        rows.withColumn("_py", F.last(known_year, ignorenulls=True).over(before))
        .withColumn("_pv", F.last("value", ignorenulls=True).over(before))
        .withColumn("_ny", F.first(known_year, ignorenulls=True).over(after))
        .withColumn("_nv", F.first("value", ignorenulls=True).over(after))
    )
    step = (F.col("_nv") - F.col("_pv")) * (F.col("year") - F.col("_py")) / (F.col("_ny") - F.col("_py"))
    return rows.select(
        "index_city",
        "year",
        F.coalesce(F.col("value"), F.col("_pv") + step).alias("value"),
        F.col("value").isNull().alias("filled"),
    )


def city_profile(tourism: DataFrame, labour: DataFrame, dimension: DataFrame) -> DataFrame:
    """Both topics' measures per city-year with city and country names: a
    full outer join on (index_city, year), so each tourism row pairs with
    each labour row of the city-year and one-sided city-years keep NULLs."""
    t = tourism.select("index_city", "year", *TOURISM.columns)
    lab = labour.select("index_city", "year", *LABOUR.columns)
    both = t.join(lab, ["index_city", "year"], "full_outer")
    names = dimension.select("index_city", "city_name", "country_name")
    return both.join(names, "index_city", "left").select(
        "index_city", "year", "city_name", "country_name", *TOURISM.columns, *LABOUR.columns
    )
