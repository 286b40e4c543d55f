"""Stored keys and facts stay together, whatever job runs on a changed register."""

import pytest

from metrostar.plans import analytics as A
from metrostar.plans.charts import dashboard_charts
from metrostar.plans.topics import LABOUR, TOURISM
from metrostar.plans.warehouse import StoredWarehouse, build_warehouse
from metrostar.sources.raw import load_source_dir

from .conftest import data_dir
from .helpers import LABOUR_CODES, TOURISM_CODES, raw_tables

OLD = [("XA005C1", "Alpha", "XA"), ("XA007C1", "Beta", "XA"), ("XB001C1", "Gamma", "XB")]
NEW = [("XA001C1", "First", "XA"), ("XA005C1", "Alpha", "XA"), ("XB001C1", "Gamma", "XB"), ("XB002C1", "Last", "XB")]


def tables(spark, places, value=1, years=(2010, 2011)):
    def series(codes):
        return [(f"{code},{place}", {year: f"{value}0 " for year in years}) for code in codes for place, _, _ in places]

    return raw_tables(spark, series(TOURISM_CODES), series(LABOUR_CODES), places)


def named_facts(spark, root, topic):
    rows = StoredWarehouse(spark, root).star(topic).select("city_name", "year", topic.columns[1]).collect()
    return sorted(tuple(r) for r in rows)


def test_charts_equal_the_single_queries(spark, scratch):
    build_warehouse(spark, load_source_dir(spark, data_dir("sf0.001")), scratch)
    stored = StoredWarehouse(spark, scratch)
    charts = dashboard_charts(stored)
    assert "tourism_matrix" not in charts._jdf.queryExecution().executedPlan().toString()
    found = {}
    for r in charts.collect():
        found.setdefault((r.measure, r.selection, r.chart), []).append((r.fact, r.dimension, r.year))
    country = max((key[1] for key in found if key[1]), key=lambda name: len(found.get(("beds", name, "trend"), [])))
    for topic, measure in ((TOURISM, "beds"), (LABOUR, "unem_rate")):
        stars = stored.star(topic)
        expected = {
            ("", "bar"): A.rank_countries(stars, 2010, 2018, measure, n=10),
            ("", "map"): A.rank_countries(stars, 2010, 2018, measure),
            ("", "trend"): A.trend_countries(stars, 2010, 2018, measure),
            (country, "bar"): A.rank_cities(stars, country, 2010, 2018, measure, n=10),
            (country, "trend"): A.trend_top_cities(stars, country, 2010, 2018, measure),
        }
        for (selection, chart), frame in expected.items():
            want = [(r["fact"], r["dimension"], r["year"] if "year" in frame.columns else None) for r in frame.collect()]
            assert sorted(found.get((measure, selection, chart), []), key=repr) == sorted(want, key=repr), (measure, selection, chart)
