import pytest
from pyspark.sql import functions as F

from metrostar.functions.cells import (
    cell_digits,
    cell_flag,
    cell_number,
    is_observed,
    key_part,
    labour_value,
    place_level,
    tourism_value,
)

# Raw cell -> (observed, tourism value, labour value)
CASES = [
    ("57.9 ", True, 579, 57),
    ("57.9 e", True, 579, 57),
    ("60 ", True, 60, 6),
    ("-3.25 ", True, 325, 32),
    ("0.4 ", True, 4, 0),
    (" e", True, None, None),
    ("12345678901234 ", True, None, None),
    (": ", False, None, None),
    (": c", False, None, None),
    (":", False, None, None),
    (None, False, None, None),
]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame([(c,) for c, *_ in CASES], "cell STRING")


def test_digit_rules(spark, cells):
    out = cells.select(
        "cell",
        F.coalesce(is_observed("cell"), F.lit(False)).alias("obs"),
        tourism_value(cell_digits("cell")).alias("t"),
        labour_value(cell_digits("cell")).alias("l"),
    ).collect()
    got = {r["cell"]: (r["obs"], r["t"], r["l"]) for r in out}
    for cell, obs, t, lab in CASES:
        assert got[cell][0] == obs, cell
        if obs:
            assert got[cell][1:] == (t, lab), cell


def test_exact_parse(spark):
    rows = [("57.9 e",), ("-3.25 ",), (" e",), ("60 ",), ("1.1234567 ",), ("1e5 ",), ("7",)]
    df = spark.createDataFrame(rows, "cell STRING").select(
        "cell", cell_number("cell").cast("string").alias("n"), cell_flag("cell").alias("f")
    )
    got = {r["cell"]: (r["n"], r["f"]) for r in df.collect()}
    assert got["57.9 e"] == ("57.900000", "e")
    assert got["-3.25 "] == ("-3.250000", None)
    assert got[" e"] == (None, "e")
    assert got["60 "] == ("60.000000", None)
    assert got["1.1234567 "] == (None, None)
    assert got["1e5 "] == (None, None)
    assert got["7"] == ("7.000000", None)


def test_key_and_code_parts(spark):
    df = spark.createDataFrame([("CR2010I,XA001C1",), ("CR2010I",), ("CR2010I,",), ("a,b,c",)], "k STRING")
    got = df.select(key_part("k", 0).alias("v"), key_part("k", 1).alias("r")).collect()
    assert [tuple(r) for r in got] == [("CR2010I", "XA001C1"), ("CR2010I", None), ("CR2010I", ""), ("a", "b")]
    lv = spark.createDataFrame([("XA001C1",), ("XA",), ("xa001k1",)], "c STRING").select(place_level("c")).collect()
    assert [r[0] for r in lv] == ["C", None, "k"]


def test_exact_parse_refuses_a_trailing_line_break(spark):
    from metrostar.functions.cells import cell_number

    rows = spark.createDataFrame([("57.9\n",), ("57.9 e",)], "c STRING").select(cell_number("c").alias("v")).collect()
    assert rows[0].v is None and float(rows[1].v) == 57.9
