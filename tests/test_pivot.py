import random

import pytest
from pyspark.sql import functions as F

from metrostar.operators.reshape import expand_multiplicity, join_measures, pivot_complete
from metrostar.plans.facts import pivot_strict
from metrostar.plans.topics import TOURISM
from metrostar.plans.warehouse import Warehouse

from .helpers import raw_tables

CODES = {"A": "a", "B": "b", "C": "c"}


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incomplete_group_is_dropped_and_flag_only_is_present(spark):
    wh = Warehouse(
        raw_tables(
            spark,
            [
                ("CR1003I,XA001C1", {2010: "10 ", 2011: "11 "}),
                ("CR2010I,XA001C1", {2010: "20 ", 2011: " e"}),
                ("CR2011I,XA001C1", {2011: "31 "}),
            ],
        )
    )
    facts = rows_of(wh.facts(TOURISM).select("year", *TOURISM.columns))
    assert facts == [(2011, 11, None, 31)]


def test_repeated_series_multiply_and_strict_pivot_fails(spark):
    wh = Warehouse(
        raw_tables(
            spark,
            [
                ("CR1003I,XA001C1", {2012: "1 "}),
                ("CR1003I,XA001C1", {2012: "1 "}),
                ("CR2010I,XA001C1", {2012: "2 "}),
                ("CR2010I,XA001C1", {2012: "3 r"}),
                ("CR2011I,XA001C1", {2012: "4 "}),
            ],
        )
    )
    facts = rows_of(wh.facts(TOURISM).select(*TOURISM.columns))
    assert facts == [(1, 2, 4), (1, 2, 4), (1, 3, 4), (1, 3, 4)]
    with pytest.raises(Exception, match="repeated indicator CR1003I for index_city 0 and year 2012"):
        pivot_strict(wh.raw.tourism_matrix, wh.dimension, wh.indicators, TOURISM).collect()


def test_strict_pivot_equals_build_without_repeats(spark):
    wh = Warehouse(
        raw_tables(
            spark,
            [(f"{c},XA00{i}C1", {2010 + j: f"{i}{j}.5 " for j in range(3)}) for c in TOURISM.measures for i in (1, 2)],
        )
    )
    strict = pivot_strict(wh.raw.tourism_matrix, wh.dimension, wh.indicators, TOURISM)
    assert rows_of(strict) == rows_of(wh.facts(TOURISM))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pivot_equals_chain_of_joins(spark, seed):
    rnd = random.Random(seed)
    obs = []
    for _ in range(300):
        obs.append((f"p{rnd.randint(0, 6)}", rnd.randint(2000, 2003), rnd.choice("ABCD"), rnd.choice([1, 2, None])))
    df = spark.createDataFrame(obs, "region STRING, year INT, variable STRING, value INT")
    pivoted = pivot_complete(df, ["region", "year"], CODES)
    slices = {
        n: df.filter(F.col("variable") == c).select("region", "year", F.col("value").alias(n)) for c, n in CODES.items()
    }
    chained = join_measures(slices, ["region", "year"]).select("region", "year", "a", "b", "c")
    assert rows_of(pivoted) == rows_of(chained)


@pytest.mark.parametrize("seed", [1, 2])
def test_pivot_of_series_equals_pivot_of_their_observations(spark, seed):
    rnd = random.Random(seed)
    years = [2003, 2001, 2002]
    rows = []
    for _ in range(60):
        known = [rnd.random() < 0.7 for _ in years]
        rows.append((f"p{rnd.randint(0, 5)}", rnd.choice("ABCD"), (known, [rnd.choice([1, 2, None]) if k else None for k in known])))
    series = spark.createDataFrame(rows, "region STRING, variable STRING, value STRUCT<known: ARRAY<BOOLEAN>, value: ARRAY<INT>>")
    cells = [(r, y, v, x) for r, v, (known, values) in rows for y, k, x in zip(years, known, values) if k]
    single = spark.createDataFrame(cells, "region STRING, year INT, variable STRING, value INT")
    found = pivot_complete(series, ["region"], CODES, years=years)
    assert found.columns == ["region", "year", "a", "b", "c"]
    assert rows_of(found) == rows_of(pivot_complete(single, ["region", "year"], CODES))


def test_expansion_in_chunks(spark):
    df = spark.createDataFrame([("x", 10), ("y", 1), ("z", 7)], "k STRING, n LONG")
    out = expand_multiplicity(df, "n", chunk=3)
    assert out.columns == ["k"]
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"x": 10, "y": 1, "z": 7}


def test_facts_do_not_depend_on_partitioning_or_reruns(spark):
    from metrostar.plans.topics import LABOUR
    from metrostar.sources.raw import RawTables, load_source_dir

    from .conftest import data_dir

    raw = load_source_dir(spark, data_dir("odd"))
    spread = RawTables(
        raw.tourism_matrix.repartition(5),
        raw.labour_matrix.repartition(3),
        raw.city_register.repartition(4),
        raw.country_list,
        raw.indicator_catalog,
    )
    for topic in (TOURISM, LABOUR):
        once = rows_of(Warehouse(raw).facts(topic))
        assert once == rows_of(Warehouse(spread).facts(topic))
        assert once == rows_of(Warehouse(raw).facts(topic))
