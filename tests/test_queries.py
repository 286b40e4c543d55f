import pytest
from pyspark.sql import functions as F

from metrostar.operators.ranking import collect_series
from metrostar.plans import analytics as A
from metrostar.plans import insights as I

STAR = (
    "index_city INT, year INT, beds INT, city_name STRING, country_name STRING, country_map_code STRING"
)


def star(spark, rows):
    return spark.createDataFrame(rows, STAR)


def test_coverage_threshold_and_picked_city_without_range_rows(spark):
    rows = [(1, 2010, 5, "A", "Xland", "XXL"), (1, 2011, 5, "A", "Xland", "XXL")]
    rows += [(2, 2010, 1, "B", "Xland", "XXL"), (2, 2011, 1, "B", "Xland", "XXL"), (2, 2012, 1, "B", "Xland", "XXL")]
    s = star(spark, rows)
    covered = A.having_coverage(s, 2010, 2016).collect()
    assert [(r.index_city, r.n) for r in covered] == [(2, 3)]
    # The best city by all-time mean only has rows before the range.
    old = [(3, 2001, 99, "C", "Xland", "XXL"), (3, 2002, 99, "C", "Xland", "XXL")]
    s2 = star(spark, rows + old)
    assert A.trend_top_cities(s2, "Xland", 2010, 2013, "beds", "avg", n=1).count() == 0


def test_namesakes_merge(spark):
    s = star(spark, [(1, 2010, 10, "Springfield", "Xland", "XXL"), (2, 2010, 30, "Springfield", "Yland", "YYL")])
    out = A.rank_selected_cities(s, ["Springfield"], 2010, 2010, "beds").collect()
    assert [(r.dimension, r.fact) for r in out] == [("Springfield", 20.0)]


def test_map_values_with_country(spark):
    dim = spark.createDataFrame(
        [("Xland", "XXL", "XA001C1", "A", 0), ("Xland", "XXL", "XA002C1", "B", 1)],
        "country_name STRING, country_map_code STRING, city_code STRING, city_name STRING, index_city INT",
    )
    s = star(spark, [(0, 2010, 1, "A", "Xland", "XXL")])
    known = A.map_values(s, dim, 2010, 2010, "beds", country="Xland").collect()
    assert [tuple(r) for r in known] == [("Xland", "XXL", 40.0)]
    assert A.map_values(s, dim, 2010, 2010, "beds", country="Nowhere").count() == 0


@pytest.mark.parametrize("none", [None, "", "all"])
def test_no_country_means_all_countries(spark, none):
    s = star(spark, [(1, 2010, 10, "A", "Xland", "XXL"), (2, 2010, 30, "B", "Yland", "YYL")])
    out = A.drill_down(s, 2010, 2010, "beds", country=none, cities=["A"]).collect()
    assert [(r.dimension, r.fact) for r in out] == [("Yland", 30.0), ("Xland", 10.0)]
    series = A.trend_series(s, 2010, 2010, "beds", country=none).orderBy("dimension").collect()
    assert [r.dimension for r in series] == ["Xland", "Yland"]


def test_year_floor(spark):
    facts = spark.createDataFrame([(1, y) for y in (2009, 2010, 2010, 2012)], "index_city INT, year INT")
    assert [r.dimension for r in A.available_years(facts).collect()] == [2010, 2012]


def test_names_with_apostrophes_and_unknown_measures(spark):
    s = star(spark, [(1, 2010, 10, "L'Example", "Xland", "XXL")])
    assert A.rank_selected_cities(s, ["L'Example"], 2010, 2010, "beds").count() == 1
    with pytest.raises(ValueError):
        A.rank_countries(s, 2010, 2010, "beds; DROP TABLE x")
    with pytest.raises(ValueError):
        A.rank_countries(s, 2010, 2010, "beds", op="median_of_everything")


def test_ties_and_nulls_order(spark):
    s = star(
        spark,
        [(1, 2010, 5, "B", "X", "X"), (2, 2010, 5, "A", "X", "X"), (3, 2010, None, "C", "X", "X")],
    )
    out = A.rank_cities(s, "X", 2010, 2010, "beds").collect()
    assert [r.dimension for r in out] == ["A", "B", "C"]


def test_country_mean_is_plain_mean_of_rows(spark):
    rows = [(1, y, 10, "A", "X", "XX") for y in (2010, 2011, 2012)] + [(2, 2010, 50, "B", "X", "XX")]
    out = A.rank_countries(star(spark, rows), 2010, 2012, "beds").collect()
    assert out[0].fact == 20.0


def test_series_are_ordered_inside_the_aggregate(spark):
    rows = spark.createDataFrame([("A", 2012, 2.0), ("A", 2010, 1.0)], "dimension STRING, year INT, fact DOUBLE")
    r = collect_series(rows).collect()[0]
    assert r.years == [2010, 2012] and r.facts == [1.0, 2.0]


def test_rank_ties_and_null_rank(spark):
    s = star(
        spark,
        [
            (1, 2010, 9, "A", "X", "X"),
            (2, 2010, 9, "B", "X", "X"),
            (3, 2010, 7, "C", "X", "X"),
            (4, 2010, 5, "D", "X", "X"),
            (5, 2010, None, "E", "X", "X"),
        ],
    )
    out = {r.dimension: r["rank"] for r in I.rank_cities_per_year(s, "X", 2010, 2010, "beds").collect()}
    assert out == {"A": 1, "B": 1, "C": 3}
    ranks = {r.city_name: r["rank"] for r in I.city_rank_within_country(s, 2010, 2010, "beds").collect()}
    assert ranks["E"] is None and ranks["D"] == 4


def test_gaps_interpolation_and_rolling_mean(spark):
    facts = spark.createDataFrame(
        [(1, 2010, 10), (1, 2013, 40), (1, 2011, None), (2, 2015, 7)], "index_city INT, year INT, beds INT"
    )
    gaps = {r.index_city: list(r.gap_years) for r in I.year_gaps_per_city(facts).collect()}
    assert gaps == {1: [2012], 2: []}
    filled = sorted((r.index_city, r.year, r.value, r.filled) for r in I.interpolate_missing_years(facts, "beds").collect())
    assert filled == [
        (1, 2010, 10.0, False),
        (1, 2011, 20.0, True),
        (1, 2012, 30.0, True),
        (1, 2013, 40.0, False),
        (2, 2015, 7.0, False),
    ]
    s = facts.withColumn("country_name", F.lit("X"))
    means = {r.year: r.fact for r in I.rolling_three_year_mean(s, "beds").collect()}
    assert means == {2010: 10.0, 2011: 10.0, 2013: 40.0, 2015: 23.5}


def test_slope_matches_least_squares(spark):
    import numpy as np

    pts = [(2010, 3.0), (2011, 5.0), (2013, 4.0), (2014, 9.0)]
    facts = spark.createDataFrame([(1, y, int(v)) for y, v in pts], "index_city INT, year INT, beds INT")
    slope = I.trend_slope_per_city(facts, "beds").collect()[0].slope
    assert slope == pytest.approx(np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)[0])


def test_top_city_ties_by_smallest_key(spark):
    s = star(spark, [(4, 2010, 9, "D", "X", "X"), (2, 2010, 9, "B", "X", "X"), (3, 2010, 1, "C", "X", "X")])
    out = I.top_city_per_country(s, 2010, 2010, "beds").collect()
    assert [(r.country_name, r.index_city, r.city_name, r.fact) for r in out] == [("X", 2, "B", 9.0)]


def test_growth_ranking_matches_brute_force_fit(spark):
    import numpy as np

    rows = [
        # City 1: a repeated year (averaged), a NULL year and a year outside the range.
        (1, 2009, 500, "A", "Xland", "XXL"), (1, 2010, 2, "A", "Xland", "XXL"), (1, 2010, 4, "A", "Xland", "XXL"),
        (1, 2011, None, "A", "Xland", "XXL"), (1, 2012, 7, "A", "Xland", "XXL"), (1, 2013, 8, "A", "Xland", "XXL"),
        # City 2 grows by one per year; city 5 the same, so the smaller key wins the tie.
        (5, 2010, 1, "E", "Xland", "XXL"), (5, 2011, 2, "E", "Xland", "XXL"), (5, 2012, 3, "E", "Xland", "XXL"),
        (2, 2010, 1, "B", "Xland", "XXL"), (2, 2011, 2, "B", "Xland", "XXL"), (2, 2012, 3, "B", "Xland", "XXL"),
        # City 3 has two known years only; city 4 is in another country.
        (3, 2010, 1, "C", "Xland", "XXL"), (3, 2013, 90, "C", "Xland", "XXL"), (3, 2012, None, "C", "Xland", "XXL"),
        (4, 2010, 1, "D", "Yland", "YYL"), (4, 2011, 50, "D", "Yland", "YYL"), (4, 2012, 99, "D", "Yland", "YYL"),
    ]
    out = I.rank_cities_by_growth(star(spark, rows), "Xland", 2010, 2013, "beds", n=10).collect()

    def fit(pts):
        return np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)[0]

    expected = sorted(
        [(1, 3, fit([(2010, 3.0), (2012, 7.0), (2013, 8.0)])), (2, 3, 1.0), (5, 3, 1.0)],
        key=lambda t: (-t[2], t[0]),
    )
    assert [(r.index_city, r.points) for r in out] == [(k, p) for k, p, _ in expected]
    assert [r.slope for r in out] == pytest.approx([s for _, _, s in expected])
    top = I.rank_cities_by_growth(star(spark, rows), "Xland", 2010, 2013, "beds", n=2).collect()
    assert [r.index_city for r in top] == [k for k, _, _ in expected][:2]
