"""Builders of small raw tables for edge-case tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from metrostar.operators.reshape import MATRIX_YEARS
from metrostar.sources.raw import CATALOG_COLUMNS, COUNTRY_COLUMNS, REGISTER_COLUMNS, RawTables

YEAR_COLS = [f"y{y}" for y in MATRIX_YEARS]


def matrix(spark: SparkSession, rows: list[tuple[str, dict[int, str | None]]]):
    """A wide matrix from (key, {year: cell}) pairs; other cells ': '."""
    data = [(key, *[cells.get(y, ": ") for y in MATRIX_YEARS]) for key, cells in rows]
    schema = "indic_ur_cities STRING, " + ", ".join(f"{c} STRING" for c in YEAR_COLS)
    return spark.createDataFrame(data, schema)


def register(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in REGISTER_COLUMNS))


def countries(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in COUNTRY_COLUMNS))


def catalog(spark, codes):
    rows = [(c, f"label of {c}", None, None, None) for c in codes]
    return spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in CATALOG_COLUMNS))


TOURISM_CODES = ["CR1003I", "CR2010I", "CR2011I"]
LABOUR_CODES = ["EC1001I", "EC1002I", "EC1003I", "EC1020I", "EC1011I", "EC1012I", "EC2008I", "EC2009I", "EC2022I"]


def raw_tables(spark, tourism_rows, labour_rows=(), places=None, nations=None) -> RawTables:
    """Raw inputs with invented place and country names."""
    places = places or [("XA001C1", "Alpha", "XA"), ("XA002C1", "Beta", "XA"), ("XB001C1", "Gamma", "XB")]
    nations = nations or [
        ("XA", "XXA", "Aland", "Aland", "Alande", "Alandien"),
        ("XB", "XXB", "Bland", "Bland", "Blande", "Blandien"),
    ]
    return RawTables(
        tourism_matrix=matrix(spark, list(tourism_rows)),
        labour_matrix=matrix(spark, list(labour_rows)),
        city_register=register(spark, places),
        country_list=countries(spark, nations),
        indicator_catalog=catalog(spark, TOURISM_CODES + LABOUR_CODES),
    )
