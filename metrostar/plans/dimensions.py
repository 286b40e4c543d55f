"""City and indicator dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrostar.functions.cells import country_prefix, is_city_code
from metrostar.operators.numbering import dense_index

CITY_DIMENSION_SCHEMA = (
    "country_name STRING, country_map_code STRING, city_code STRING, "
    "city_name STRING, index_city INT"
)
INDICATOR_DIMENSION_SCHEMA = "variable_code STRING, variable_name STRING, index_variable BIGINT"
CITY_DIMENSION_COLUMNS = [
    "country_name",
    "country_map_code",
    "city_code",
    "city_name",
    "index_city",
]


def register_cities(register: DataFrame) -> DataFrame:
    """One row per distinct city code of the register (6th character an
    upper-case C, compared exactly) with its least non-null name."""
    return (
        register.select(F.col("UA_CODE_2017").alias("city_code"), F.col("NAME").alias("city_name"))
        .filter(is_city_code("city_code"))
        .groupBy("city_code")
        .agg(F.min("city_name").alias("city_name"))
    )


def country_attributes(countries: DataFrame) -> DataFrame:
    """Country code, name and map code as the dimension carries them. The
    name is the ``English`` column as given, shifted words included."""
    return countries.select(
        F.col("Code").alias("country_code"),
        F.col("English").alias("country_name"),
        F.col("ThreeCode").alias("country_map_code"),
    )


def attach_countries(numbered: DataFrame, countries: DataFrame) -> DataFrame:
    """Joins each city to the country whose code is its two-letter prefix;
    cities of unlisted countries are dropped. The country list is a small
    fixed code list; the planner broadcasts it by its measured size."""
    attrs = country_attributes(countries)
    return numbered.join(attrs, country_prefix("city_code") == F.col("country_code"), "inner").select(
        "country_name",
        "country_map_code",
        "city_code",
        "city_name",
        F.col("index_city").cast("int").alias("index_city"),
    )


def build_city_dimension(register: DataFrame, countries: DataFrame) -> DataFrame:
    """The city dimension: one row per city code, numbered from 0 in
    code-point order of the code before countries are attached (so keys of
    dropped cities leave gaps), then given its country's name and map code.
    The numbering is distributed (see :func:`dense_index`)."""
    numbered = dense_index(register_cities(register), "city_code", "index_city")
    return attach_countries(numbered, countries)


def build_indicator_dimension(catalog: DataFrame) -> DataFrame:
    """The indicator dimension: catalog code and label as given, numbered
    from 0 in code-point order of the code. The catalog is a fixed code list
    of a few dozen rows, so it is numbered in one task."""
    picked = catalog.select(
        F.col("indicator_code").alias("variable_code"),
        F.col("label").alias("variable_name"),
    )
    return dense_index(picked, "variable_code", "index_variable", partitions=1).select(
        "variable_code", "variable_name", F.col("index_variable").cast("bigint")
    )


def upsert_city_dimension(old: DataFrame, register: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds newly registered cities to an existing dimension, keeping every
    old key. Cities already present keep their row; names and countries come
    from the new register. New cities of listed countries are numbered
    m + 1, m + 2, ... in code order, m being the largest old key (-1 for an
    empty dimension)."""
    fresh = register_cities(register)
    old_keys = old.select("city_code", "index_city")
    kept = fresh.join(old_keys, "city_code", "inner")
    listed = countries.select(F.col("Code").alias("_code"))
    added = fresh.join(old_keys, "city_code", "left_anti").join(
        listed, country_prefix("city_code") == F.col("_code"), "left_semi"
    )
    top = old.agg(F.max("index_city")).first()[0]
    start = 0 if top is None else int(top) + 1
    numbered_new = dense_index(added, "city_code", "index_city", offset=start)
    return attach_countries(kept.unionByName(numbered_new), countries)


# Reference SQL (DuckDB) for the two dimensions, written as CTEs over the raw
# tables registered under their names. Strings compare by code point.
CITY_DIMENSION_SQL = """
city_dimension AS (
    SELECT c.English AS country_name, c.ThreeCode AS country_map_code,
           n.city_code, n.city_name, n.index_city
    FROM (
        SELECT city_code, city_name,
               CAST(row_number() OVER (ORDER BY city_code) - 1 AS INTEGER) AS index_city
        FROM (
            SELECT UA_CODE_2017 AS city_code, min(NAME) AS city_name
            FROM city_register
            WHERE substr(UA_CODE_2017, 6, 1) = 'C'
            GROUP BY UA_CODE_2017
        )
    ) n
    JOIN country_list c ON substr(n.city_code, 1, 2) = c.Code
)"""

INDICATOR_DIMENSION_SQL = """
indicator_dimension AS (
    SELECT indicator_code AS variable_code, label AS variable_name,
           CAST(row_number() OVER (ORDER BY indicator_code) - 1 AS BIGINT) AS index_variable
    FROM indicator_catalog
)"""
