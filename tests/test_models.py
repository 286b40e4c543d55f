from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrostar.plans import quality as Q
from metrostar.plans.topics import LABOUR, TOURISM
from metrostar.plans.warehouse import Warehouse
from metrostar.sources.raw import load_source_dir

from .conftest import data_dir


def test_approx_quantiles_within_rank_tolerance(spark):
    wh = Warehouse(load_source_dir(spark, data_dir("sf0.01")))
    facts = wh.facts(LABOUR)
    approx = {r.year: (r.n, r.median) for r in Q.approx_median_by_year(facts, "unem_rate").collect()}
    values = {}
    for r in facts.select("year", "unem_rate").filter(F.col("unem_rate").isNotNull()).collect():
        values.setdefault(r.year, []).append(r.unem_rate)
    for year, vals in values.items():
        vals.sort()
        n, median = approx[year]
        assert n == len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == median]
        assert any(abs(r - 0.5 * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_distinct_within_five_percent(spark):
    raw = load_source_dir(spark, data_dir("sf0.01"))
    est = {(r.topic, r.variable): r.places_estimate for r in Q.approx_distinct_places(raw.tourism_matrix, raw.labour_matrix).collect()}
    obs = Q.long_observations(raw.tourism_matrix, raw.labour_matrix)
    exact = {(r.topic, r.variable): r.n for r in obs.groupBy("topic", "variable").agg(F.countDistinct("region").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_quartiles_per_country_within_rank_tolerance(spark):
    wh = Warehouse(load_source_dir(spark, data_dir("odd")))
    stars = wh.star(TOURISM, range(2010, 2019))
    got = {r.country_name: r for r in Q.approx_measure_quartiles(stars, 2010, 2018, "beds").collect()}
    values = {}
    for r in stars.filter(F.col("beds").isNotNull()).select("country_name", "beds").collect():
        values.setdefault(r.country_name, []).append(r.beds)
    assert got.keys() == values.keys()
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[country].n == n
        for p, q in ((0.25, got[country].q25), (0.5, got[country].q50), (0.75, got[country].q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), (country, p)
