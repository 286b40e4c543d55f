"""Runnable jobs: each takes ``(spark, source_dir)``, reads the raw inputs
(Parquet copies named ``<table>.parquet`` in ``source_dir``), builds what it
needs of the warehouse in the same run and returns a DataFrame.

Parameters are those of the dashboard's standard views (for instance the
ten countries with the highest mean beds for 2010-2013). A job's reference
SQL for DuckDB, over views named after the raw tables, sits beside it as a
constant ending in ``_SQL``. Jobs that store a table replace it in the one
warehouse below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrostar.operators.reshape import MATRIX_YEARS, check_years, split_matrix_key, unpivot_years
from metrostar.plans import analytics as A
from metrostar.plans import insights as I
from metrostar.plans import models as M
from metrostar.plans import observations as O
from metrostar.plans import quality as Q
from metrostar.plans.charts import DASHBOARD_CHARTS_SCHEMA, dashboard_charts
from metrostar.plans.dimensions import CITY_DIMENSION_SCHEMA
from metrostar.plans.facts import cells_sql, fact_schema, pivot_strict, warehouse_sql
from metrostar.plans.open_data import CATALOGUE_SCHEMA, publish_sets
from metrostar.plans.topics import LABOUR, TOURISM, Topic
from metrostar.plans.warehouse import StoredWarehouse, Warehouse, build_warehouse as run_warehouse_build, materialized, refresh_tables
from metrostar.session import new_run_dir, warehouse_dir
from metrostar.sources.raw import RawTables, load_source_dir
from metrostar.sources.store import TableStore

# The country the standard views drill into, by its list code.
FOCUS_COUNTRY_CODE = "XD"


def _open(spark: SparkSession, source_dir: str, materialize: bool = False) -> Warehouse:
    return Warehouse(load_source_dir(spark, source_dir), materialize)


def country_name_of(raw: RawTables, code: str) -> str | None:
    """The dimension's name of a listed country (its ``English`` column)."""
    row = raw.country_list.filter(F.col("Code") == code).select("English").limit(1).collect()
    return row[0][0] if row else None


def focus_country(wh: Warehouse) -> str | None:
    return country_name_of(wh.raw, FOCUS_COUNTRY_CODE)


def focus_city_names(wh: Warehouse) -> DataFrame:
    """The city names of the focus country, as a selection DataFrame."""
    return A.of_country(wh.dimension, focus_country(wh)).select("city_name")


def _sql_focus() -> str:
    return f"(SELECT English FROM country_list WHERE Code = '{FOCUS_COUNTRY_CODE}')"


def _star_sql(topic: str) -> str:
    return (
        f"{topic}_star AS (SELECT f.*, d.country_name, d.country_map_code, d.city_code, d.city_name "
        f"FROM {topic}_facts f JOIN city_dimension d USING (index_city))"
    )


def _with_star(select: str) -> str:
    return warehouse_sql(f", {_star_sql('tourism')}, {_star_sql('labour')}\n{select}")


# -- warehouse builds ---------------------------------------------------------

def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_dir(spark))


def _replace(spark: SparkSession, name: str, df: DataFrame, schema, by_year: bool = False) -> DataFrame:
    """Replaces table ``name`` of the stored warehouse; returns what was written."""
    write = _store(spark).begin()
    write.write(name, df, partitioned=by_year)
    write.commit()
    return write.read(name, schema)


def build_city_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and stores the city dimension; returns the stored table. Facts
    stored earlier are keyed anew where the register changed."""
    write = refresh_tables(_store(spark), load_source_dir(spark, source_dir))
    return write.read("city_dimension", CITY_DIMENSION_SCHEMA)


BUILD_CITY_DIMENSION_SQL = warehouse_sql("SELECT * FROM city_dimension")


def build_indicator_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered indicator catalog (rebuilt by each fact job)."""
    return _open(spark, source_dir).indicators


BUILD_INDICATOR_DIMENSION_SQL = warehouse_sql("SELECT * FROM indicator_dimension")


def _store_facts(spark: SparkSession, source_dir: str, topic: Topic, exact: bool = False) -> DataFrame:
    """Builds and stores a topic's facts together with the dimension they are keyed by."""
    write = refresh_tables(_store(spark), load_source_dir(spark, source_dir), [topic], exact)
    return write.read(topic.table + ("_exact" if exact else ""), fact_schema(topic, exact))


def build_tourism_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and stores the tourism facts (partitioned by year)."""
    return _store_facts(spark, source_dir, TOURISM)


BUILD_TOURISM_FACTS_SQL = warehouse_sql("SELECT * FROM tourism_facts")


def build_labour_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and stores the labour facts (partitioned by year)."""
    return _store_facts(spark, source_dir, LABOUR)


BUILD_LABOUR_FACTS_SQL = warehouse_sql("SELECT * FROM labour_facts")


def build_tourism_facts_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tourism facts with exact decimal measures, stored by year."""
    return _store_facts(spark, source_dir, TOURISM, exact=True)


BUILD_TOURISM_FACTS_EXACT_SQL = warehouse_sql("SELECT * FROM tourism_facts_exact", exact=True)


def build_labour_facts_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labour facts with exact decimal measures, stored by year."""
    return _store_facts(spark, source_dir, LABOUR, exact=True)


BUILD_LABOUR_FACTS_EXACT_SQL = warehouse_sql("SELECT * FROM labour_facts_exact", exact=True)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of dimension and both fact tables; their row counts."""
    raw = load_source_dir(spark, source_dir)
    return run_warehouse_build(spark, raw, warehouse_dir(spark))


BUILD_WAREHOUSE_SQL = warehouse_sql(
    "SELECT 'city_dimension' AS table_name, count(*) AS row_count FROM city_dimension "
    "UNION ALL SELECT 'tourism_facts', count(*) FROM tourism_facts "
    "UNION ALL SELECT 'labour_facts', count(*) FROM labour_facts"
)


def stored_country_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the stored warehouse and ranks the ten countries with the
    highest mean beds of 2010-2013 from its tables."""
    build_warehouse(spark, source_dir)
    stars = StoredWarehouse(spark, warehouse_dir(spark)).star(TOURISM)
    return A.rank_countries(stars, 2010, 2013, "beds", "avg", 10)


def stored_country_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the stored warehouse and follows each country's mean activity
    rate of 2005-2018 in its tables."""
    build_warehouse(spark, source_dir)
    stars = StoredWarehouse(spark, warehouse_dir(spark)).star(LABOUR)
    return A.trend_countries(stars, 2005, 2018, "activity_rate", "avg")


STORED_COUNTRY_TREND_SQL = _with_star(
    "SELECT avg(activity_rate) AS fact, country_name AS dimension, country_map_code, year FROM labour_star "
    "WHERE year BETWEEN 2005 AND 2018 GROUP BY country_name, country_map_code, year ORDER BY year"
)


def publish_dashboard_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the stored warehouse, computes every chart of the dashboard from
    its tables and replaces the stored table ``dashboard_charts``."""
    build_warehouse(spark, source_dir)
    charts = dashboard_charts(StoredWarehouse(spark, warehouse_dir(spark)))
    return _replace(spark, "dashboard_charts", charts, DASHBOARD_CHARTS_SCHEMA)


def _measures_sql(topic: Topic) -> str:
    return " UNION ALL ".join(
        f"SELECT '{topic.name}' AS topic, '{c}' AS measure, country_name, country_map_code, city_name, index_city, year, {c} AS value "
        f"FROM {topic.name}_star"
        for c in topic.columns
    )


PUBLISH_DASHBOARD_CHARTS_SQL = _with_star(
    f"""
, v AS ({_measures_sql(TOURISM)} UNION ALL {_measures_sql(LABOUR)}),
r AS (SELECT * FROM v WHERE year BETWEEN 2010 AND 2018),
named AS (SELECT * FROM v WHERE country_name NOT IN ('', 'all')),
countries AS (SELECT topic, measure, country_name, country_map_code, avg(value) AS fact FROM r GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, measure
    ORDER BY fact DESC NULLS LAST, country_name NULLS FIRST, country_map_code NULLS FIRST) AS place FROM countries),
cities AS (SELECT topic, measure, country_name, city_name, avg(value) AS fact FROM named WHERE year BETWEEN 2010 AND 2018 GROUP BY ALL),
picked AS (SELECT topic, measure, index_city FROM named GROUP BY topic, measure, country_name, index_city HAVING count(*) > 8 / 3.0
    QUALIFY row_number() OVER (PARTITION BY topic, measure, country_name ORDER BY avg(value) DESC NULLS LAST, index_city) <= 10)
SELECT topic, measure, '' AS selection, chart, country_name AS dimension, country_map_code, CAST(NULL AS INTEGER) AS year, fact
FROM ranked JOIN (VALUES ('bar', 10), ('map', 1000)) c(chart, n) ON place <= n
UNION ALL SELECT topic, measure, '', 'trend', country_name, country_map_code, year, avg(value) FROM r GROUP BY ALL
UNION ALL SELECT topic, measure, country_name, 'bar', city_name, NULL, NULL, fact FROM cities
    QUALIFY row_number() OVER (PARTITION BY topic, measure, country_name ORDER BY fact DESC NULLS LAST, city_name NULLS FIRST) <= 10
UNION ALL SELECT topic, measure, country_name, 'trend', city_name, NULL, year, avg(value)
    FROM r JOIN picked USING (topic, measure, index_city) GROUP BY ALL"""
)


def top_countries_by_beds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten countries with the highest mean beds for 2010-2013."""
    wh = _open(spark, source_dir)
    years = range(2010, 2014)
    return A.rank_countries(wh.star(TOURISM, years), 2010, 2013, "beds", "avg", 10)


TOP_COUNTRIES_BY_BEDS_SQL = _with_star(
    "SELECT avg(beds) AS fact, country_name AS dimension, country_map_code FROM tourism_star "
    "WHERE year BETWEEN 2010 AND 2013 GROUP BY country_name, country_map_code "
    "ORDER BY fact DESC NULLS LAST, dimension, country_map_code LIMIT 10"
)


# -- scans and reshaping ------------------------------------------------------

def scan_wide_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tourism matrix with its key split and year columns named by
    year; cells exactly as given."""
    wide = load_source_dir(spark, source_dir).tourism_matrix
    found = check_years(wide)
    split = split_matrix_key(wide)
    return split.select("variable", "region", *[F.col(found[y]).alias(str(y)) for y in MATRIX_YEARS])


SCAN_WIDE_MATRIX_SQL = (
    "SELECT string_split(indic_ur_cities, ',')[1] AS variable, string_split(indic_ur_cities, ',')[2] AS region, "
    + ", ".join(f'y{y} AS "{y}"' for y in MATRIX_YEARS)
    + " FROM tourism_matrix"
)


def unpivot_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """29 rows per tourism matrix row: (variable, region, value, year)."""
    return unpivot_years(load_source_dir(spark, source_dir).tourism_matrix)


UNPIVOT_YEARS_SQL = (
    "SELECT string_split(indic_ur_cities, ',')[1] AS variable, string_split(indic_ur_cities, ',')[2] AS region, "
    "cell AS value, CAST(substr(yname, 2) AS INTEGER) AS year "
    "FROM tourism_matrix UNPIVOT INCLUDE NULLS (cell FOR yname IN (COLUMNS('^y[0-9]{4}$')))"
)


_CELLS_CTE = (
    f"cells AS (SELECT 'tourism' AS topic, * FROM ({cells_sql('tourism_matrix')}) "
    f"UNION ALL SELECT 'labour' AS topic, * FROM ({cells_sql('labour_matrix')}))"
)


def _cells_both_sql(select: str) -> str:
    return f"WITH {_CELLS_CTE}\n{select}"


def long_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All observed cells of both matrices with digits and topic value."""
    raw = load_source_dir(spark, source_dir)
    return Q.long_observations(raw.tourism_matrix, raw.labour_matrix)


def _value_sql() -> str:
    from metrostar.plans.facts import LABOUR_VALUE_SQL, TOURISM_VALUE_SQL

    return f"CASE WHEN topic = 'tourism' THEN {TOURISM_VALUE_SQL} ELSE {LABOUR_VALUE_SQL} END"


LONG_OBSERVATIONS_SQL = _cells_both_sql(
    "SELECT topic, variable, region, year, regexp_replace(cell, '[^0-9]', '', 'g') AS digits, "
    f"{_value_sql()} AS value FROM cells"
)


def parse_cells_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact decimal number and flag of every observed cell."""
    raw = load_source_dir(spark, source_dir)
    return Q.parse_cells_exact(raw.tourism_matrix, raw.labour_matrix)


def _exact_sql() -> str:
    from metrostar.plans.facts import EXACT_VALUE_SQL

    return EXACT_VALUE_SQL


PARSE_CELLS_EXACT_SQL = _cells_both_sql(
    f"SELECT topic, variable, region, year, {_exact_sql()} AS number, "
    "nullif(CASE WHEN strpos(cell, ' ') > 0 THEN replace(substr(cell, strpos(cell, ' ') + 1), ' ', '') ELSE '' END, '') AS flag "
    "FROM cells"
)


def _observations(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_source_dir(spark, source_dir)
    return O.build_observation_table(raw.tourism_matrix, raw.labour_matrix, raw.city_register, raw.indicator_catalog)


def build_observation_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and stores one exact value for every catalogued indicator,
    registered place and year."""
    return _replace(spark, "observations", _observations(spark, source_dir), O.OBSERVATIONS_SCHEMA)


CANDIDATES_CTE = f"""parsed AS ({PARSE_CELLS_EXACT_SQL}),
candidates AS (SELECT * FROM parsed WHERE number IS NOT NULL AND variable IN (SELECT indicator_code FROM indicator_catalog)
    AND region IN (SELECT UA_CODE_2017 FROM city_register))"""


def settled_sql(candidates: str) -> str:
    """DuckDB: the observation that wins of all `candidates` for its series and year."""
    return f"""SELECT variable, region, year, CASE WHEN length(region) >= 6 THEN substr(region, 6, 1) END AS level, number AS value, flag,
    (SELECT count(DISTINCT o.number) FROM {candidates} o
     WHERE o.variable = c.variable AND o.region = c.region AND o.year = c.year) AS versions
    FROM {candidates} c QUALIFY row_number() OVER (PARTITION BY variable, region, year
        ORDER BY coalesce(contains(flag, 'r'), FALSE) DESC, number DESC, flag NULLS FIRST) = 1"""


_OBSERVATIONS_CTE = f"{CANDIDATES_CTE}, observations AS ({settled_sql('candidates')})"
BUILD_OBSERVATION_TABLE_SQL = f"WITH {_OBSERVATIONS_CTE} SELECT * FROM observations"


def find_implausible_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations more than ten times above or below the median of their
    series' other years."""
    return O.find_implausible_values(_observations(spark, source_dir))


FIND_IMPLAUSIBLE_VALUES_SQL = f"""WITH {_OBSERVATIONS_CTE},
ordered AS (SELECT a.variable, a.region, a.year, a.value, a.flag, b.value AS other,
    row_number() OVER (PARTITION BY a.variable, a.region, a.year ORDER BY b.value) AS place,
    count(*) OVER (PARTITION BY a.variable, a.region, a.year) AS n
    FROM observations a JOIN observations b ON a.variable = b.variable AND a.region = b.region AND a.year <> b.year),
judged AS (SELECT variable, region, year, value, flag, n, sum(other) AS total, count(*) AS middle
    FROM ordered WHERE n >= 3 AND place IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL)
SELECT variable, region, year, value, flag, CAST(total AS DOUBLE) / middle AS usual, n AS other_years FROM judged
WHERE total > 0 AND (value * middle > 10 * total OR 10 * value * middle < total)"""


def correlate_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank correlation of every two tourism and labour measures over the
    city-years that have both."""
    wh = _open(spark, source_dir)
    return O.correlate_measures(O.city_measures(_observations(spark, source_dir), wh.dimension))


_MEASURE_NAMES_SQL = ", ".join(f"('{code}', '{column}')" for topic in (TOURISM, LABOUR) for code, column in topic.measures.items())
CORRELATE_MEASURES_SQL = warehouse_sql(
    f""", {_OBSERVATIONS_CTE}, names(variable, measure) AS (VALUES {_MEASURE_NAMES_SQL}),
known AS (SELECT measure, region, year, value FROM observations JOIN names USING (variable) JOIN city_dimension ON region = city_code),
pairs AS (SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y
    FROM known a JOIN known b ON a.region = b.region AND a.year = b.year AND a.measure < b.measure),
ranked AS (SELECT measure_a, measure_b,
    rank() OVER (PARTITION BY measure_a, measure_b ORDER BY x) + (count(*) OVER (PARTITION BY measure_a, measure_b, x) - 1) / 2.0 AS x,
    rank() OVER (PARTITION BY measure_a, measure_b ORDER BY y) + (count(*) OVER (PARTITION BY measure_a, measure_b, y) - 1) / 2.0 AS y
    FROM pairs),
found AS (SELECT measure_a, measure_b, count(*) AS n,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation FROM ranked GROUP BY ALL)
SELECT a.measure AS measure_a, b.measure AS measure_b, coalesce(n, 0) AS n, correlation
FROM names a JOIN names b ON a.measure < b.measure LEFT JOIN found f ON f.measure_a = a.measure AND f.measure_b = b.measure"""
)


def measure_disparities(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far cities lie apart in each measure and year, and how much of that
    lies between countries."""
    return O.measure_disparities(materialized(_observations(spark, source_dir), "observations"), _open(spark, source_dir).dimension)


MEASURE_DISPARITIES_SQL = warehouse_sql(
    f""", {_OBSERVATIONS_CTE}, names(variable, measure) AS (VALUES {_MEASURE_NAMES_SQL}),
implausible AS ({FIND_IMPLAUSIBLE_VALUES_SQL}),
v AS (SELECT measure, year, substr(region, 1, 2) AS country, value AS exact, CAST(value AS DOUBLE) AS value FROM observations o JOIN names USING (variable)
    WHERE region IN (SELECT city_code FROM city_dimension)
    AND NOT EXISTS (SELECT 1 FROM implausible i WHERE i.variable = o.variable AND i.region = o.region AND i.year = o.year)),
m AS (SELECT *, avg(value) OVER (PARTITION BY measure, year) AS mean, avg(value) OVER (PARTITION BY measure, year, country) AS own FROM v)
SELECT measure, year, count(*) AS cities, count(DISTINCT country) AS countries, CAST(sum(exact) AS DOUBLE) / count(*) AS mean,
    CASE WHEN avg(value) > 0 THEN CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) / avg(value) END END AS variation,
    CASE WHEN min(value) < max(value) THEN CASE WHEN count(DISTINCT country) = 1 THEN 0
        ELSE sum((own - mean) ** 2) / sum((value - mean) ** 2) END END AS between_share
FROM m GROUP BY measure, year"""
)


def publish_open_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes all observations as one text set per country; stores and returns
    their catalogue. The stored table ``open_data`` also has each set's path."""
    raw = load_source_dir(spark, source_dir)
    folder = new_run_dir(spark, "open_data")
    catalogue = publish_sets(_observations(spark, source_dir), raw.city_register, raw.country_list, raw.indicator_catalog, folder)
    return _replace(spark, "open_data", catalogue, CATALOGUE_SCHEMA).drop("path")


PUBLISH_OPEN_DATA_SQL = f"""WITH {_OBSERVATIONS_CTE}
SELECT substr(region, 1, 2) AS country, any_value(English) AS country_name, count(*) AS observations, count(DISTINCT region) AS places,
    count(DISTINCT variable) AS indicators, count(flag) AS flagged, min(year) AS first_year, max(year) AS last_year
FROM observations LEFT JOIN country_list ON Code = substr(region, 1, 2) GROUP BY substr(region, 1, 2)"""


def estimate_missing_labour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every labour measure of every city-year that reports one, gaps estimated.
    Stores the estimates, and their errors on hidden known values in the table
    ``labour_estimate_errors``."""
    wh = _open(spark, source_dir)
    raw = wh.raw
    labour = O.build_observation_table(raw.labour_matrix.limit(0), raw.labour_matrix, raw.city_register, raw.indicator_catalog)
    measures = materialized(O.city_measures(labour, wh.dimension, [LABOUR]), "labour_measures")
    _replace(spark, "labour_estimate_errors", M.measure_estimate_errors(measures), M.LABOUR_ERRORS_SCHEMA)
    return _replace(spark, "labour_estimates", M.estimate_missing_labour(measures), M.LABOUR_ESTIMATES_SCHEMA)


def reconcile_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reported matrix cell by where the warehouse build leaves it."""
    wh = _open(spark, source_dir)
    return Q.reconcile_warehouse_load(wh.raw.tourism_matrix, wh.raw.labour_matrix, wh.dimension, wh.raw.indicator_catalog)


def _used_sql(topic: Topic) -> str:
    return ", ".join(f"'{code}'" for code in topic.measures)


RECONCILE_WAREHOUSE_LOAD_SQL = warehouse_sql(
    f""", {_CELLS_CTE},
used(topic, needed, code) AS (SELECT 'tourism', {len(TOURISM.measures)}, unnest([{_used_sql(TOURISM)}])
    UNION ALL SELECT 'labour', {len(LABOUR.measures)}, unnest([{_used_sql(LABOUR)}])),
complete AS (SELECT topic, region, year FROM cells JOIN used USING (topic) WHERE variable = code
    AND variable IN (SELECT indicator_code FROM indicator_catalog) GROUP BY topic, region, year, needed HAVING count(DISTINCT code) = needed)
SELECT topic, variable, year, CASE
    WHEN topic = 'labour' AND contains(variable, ':') THEN 'bad_indicator'
    WHEN variable NOT IN (SELECT indicator_code FROM indicator_catalog) THEN 'uncatalogued_indicator'
    WHEN region IS NULL OR region NOT IN (SELECT city_code FROM city_dimension) THEN 'unknown_city'
    WHEN (topic, variable) NOT IN (SELECT (topic, code) FROM used) THEN 'unused_indicator'
    WHEN (topic, region, year) NOT IN (SELECT (topic, region, year) FROM complete WHERE region IS NOT NULL) THEN 'incomplete_city_year'
    ELSE 'loaded' END AS fate, count(*) AS cells
FROM cells GROUP BY ALL"""
)


def pivot_complete_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tourism pivot that fails on an indicator repeated for a city-year."""
    wh = _open(spark, source_dir)
    return pivot_strict(wh.raw.tourism_matrix, wh.dimension, wh.indicators, TOURISM)


PIVOT_COMPLETE_STRICT_SQL = warehouse_sql(
    ", repeats AS (SELECT index_city, year, variable FROM tourism_tourism_facts_obs "
    "WHERE variable IN ('CR1003I', 'CR2010I', 'CR2011I') GROUP BY ALL HAVING count(*) > 1) "
    "SELECT * FROM tourism_facts WHERE (SELECT CASE WHEN count(*) > 0 THEN error('repeated indicator') "
    "ELSE true END FROM repeats)"
)


# -- dashboard rankings and lookups -------------------------------------------

def rank_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 cities of the focus country by mean beds, 2010-2013."""
    wh = _open(spark, source_dir)
    country = focus_country(wh)
    return A.rank_cities(wh.star(TOURISM, range(2010, 2014), country), country, 2010, 2013, "beds", "avg", 10)


RANK_CITIES_SQL = _with_star(
    f"SELECT avg(beds) AS fact, city_name AS dimension FROM tourism_star WHERE country_name = {_sql_focus()} "
    "AND year BETWEEN 2010 AND 2013 GROUP BY city_name ORDER BY fact DESC NULLS LAST, dimension NULLS FIRST LIMIT 10"
)


def rank_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """All countries by mean share of jobs in industry, 2005-2018."""
    wh = _open(spark, source_dir)
    return A.rank_countries(wh.star(LABOUR, range(2005, 2019)), 2005, 2018, "empl_industry", "avg", 1000)


RANK_COUNTRIES_SQL = _with_star(
    "SELECT avg(empl_industry) AS fact, country_name AS dimension, country_map_code FROM labour_star "
    "WHERE year BETWEEN 2005 AND 2018 GROUP BY country_name, country_map_code "
    "ORDER BY fact DESC NULLS LAST, dimension, country_map_code LIMIT 1000"
)


def country_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total tourist nights of the focus country, 2010-2018."""
    wh = _open(spark, source_dir)
    country = focus_country(wh)
    return A.country_aggregate(wh.star(TOURISM, range(2010, 2019), country), country, 2010, 2018, "nights", "sum")


COUNTRY_AGGREGATE_SQL = _with_star(
    "SELECT CAST(sum(nights) AS BIGINT) AS fact, country_name AS dimension, country_map_code FROM tourism_star "
    f"WHERE country_name = {_sql_focus()} AND year BETWEEN 2010 AND 2018 GROUP BY country_name, country_map_code"
)


def rank_selected_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 of the focus country's city names, namesakes abroad
    included, by mean beds, 2010-2018."""
    wh = _open(spark, source_dir)
    return A.rank_selected_cities(
        wh.star(TOURISM, range(2010, 2019)), focus_city_names(wh), 2010, 2018, "beds", "avg", 10
    )


_FOCUS_NAMES_SQL = f"(SELECT DISTINCT city_name FROM city_dimension WHERE country_name = {_sql_focus()} AND city_name IS NOT NULL)"

RANK_SELECTED_CITIES_SQL = _with_star(
    f"SELECT avg(beds) AS fact, city_name AS dimension FROM tourism_star WHERE city_name IN {_FOCUS_NAMES_SQL} "
    "AND year BETWEEN 2010 AND 2018 GROUP BY city_name ORDER BY fact DESC NULLS LAST, dimension LIMIT 10"
)


def drill_down(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country selected, no cities: the focus country's cities by highest
    unemployment rate, 2012-2018."""
    wh = _open(spark, source_dir)
    country = focus_country(wh)
    return A.drill_down(
        wh.star(LABOUR, range(2012, 2019), country), 2012, 2018, "unem_rate", "max", 1000, country=country
    )


DRILL_DOWN_SQL = _with_star(
    f"SELECT max(unem_rate) AS fact, city_name AS dimension FROM labour_star WHERE country_name = {_sql_focus()} "
    "AND year BETWEEN 2012 AND 2018 GROUP BY city_name ORDER BY fact DESC NULLS LAST, dimension NULLS FIRST LIMIT 1000"
)


def map_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map values, no country chosen: mean tourist nights, 2010-2018."""
    wh = _open(spark, source_dir)
    return A.map_values(wh.star(TOURISM, range(2010, 2019)), wh.dimension, 2010, 2018, "nights", "avg", 1000)


MAP_VALUES_SQL = _with_star(
    "SELECT country_name AS dimension, country_map_code AS dimension_aux, avg(nights) AS fact FROM tourism_star "
    "WHERE year BETWEEN 2010 AND 2018 GROUP BY country_name, country_map_code "
    "ORDER BY fact DESC NULLS LAST, dimension, dimension_aux LIMIT 1000"
)


def country_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name and map code of the focus country, once per city."""
    wh = _open(spark, source_dir)
    return A.country_rows(wh.dimension, focus_country(wh))


COUNTRY_ROWS_SQL = warehouse_sql(
    f"SELECT country_name AS dimension, country_map_code FROM city_dimension WHERE country_name = {_sql_focus()}"
)


def country_map_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map code of the focus country, once per city."""
    wh = _open(spark, source_dir)
    return A.country_map_code(wh.dimension, focus_country(wh))


COUNTRY_MAP_CODE_SQL = warehouse_sql(
    f"SELECT country_map_code FROM city_dimension WHERE country_name = {_sql_focus()}"
)


def cities_of_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names of the focus country, repeats kept."""
    wh = _open(spark, source_dir)
    return A.cities_of_country(wh.dimension, focus_country(wh))


CITIES_OF_COUNTRY_SQL = warehouse_sql(
    f"SELECT city_name FROM city_dimension WHERE country_name = {_sql_focus()}"
)


def dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct city names of the dimension."""
    return A.dimension_members(_open(spark, source_dir).dimension, "city_name")


DIMENSION_MEMBERS_SQL = warehouse_sql(
    "SELECT DISTINCT city_name AS dimension FROM city_dimension ORDER BY dimension NULLS FIRST"
)


def available_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years of tourism facts from 2010 on."""
    wh = _open(spark, source_dir)
    return A.available_years(wh.facts(TOURISM, range(2010, 2019)), 2010)


AVAILABLE_YEARS_SQL = warehouse_sql(
    "SELECT DISTINCT year AS dimension FROM tourism_facts WHERE year >= 2010 ORDER BY dimension"
)


def member_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country selector options: 'all', then every country name."""
    return A.member_options(_open(spark, source_dir).dimension, "country_name")


MEMBER_OPTIONS_SQL = warehouse_sql(
    "SELECT 'all' AS label, '' AS value, 0 AS position UNION ALL "
    "SELECT country_name, country_name, CAST(row_number() OVER (ORDER BY country_name) AS INTEGER) "
    "FROM (SELECT DISTINCT country_name FROM city_dimension WHERE country_name IS NOT NULL) ORDER BY position"
)


def city_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """City selector options of the focus country: label = value = name."""
    wh = _open(spark, source_dir)
    return A.city_options(wh.dimension, focus_country(wh))


CITY_OPTIONS_SQL = warehouse_sql(
    f"SELECT city_name AS label, city_name AS value FROM city_dimension WHERE country_name = {_sql_focus()}"
)


def having_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities with more than (2016 - 2010) / 3 tourism fact rows."""
    return A.having_coverage(_open(spark, source_dir).facts(TOURISM), 2010, 2016)


HAVING_COVERAGE_SQL = warehouse_sql(
    "SELECT index_city, count(*) AS n FROM tourism_facts GROUP BY index_city HAVING count(*) > (2016 - 2010) / 3"
)


def top_k_keys_by_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 city keys with the highest all-time mean beds."""
    return A.top_k_keys_by_mean(_open(spark, source_dir).facts(TOURISM), "beds", 10)


TOP_K_KEYS_BY_MEAN_SQL = warehouse_sql(
    "SELECT index_city FROM (SELECT index_city, avg(beds) AS m FROM tourism_facts GROUP BY index_city "
    "ORDER BY m DESC NULLS LAST, index_city LIMIT 10)"
)


# -- trends -----------------------------------------------------------------------

def trend_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean beds of every country, 2005-2018."""
    wh = _open(spark, source_dir)
    return A.trend_countries(wh.star(TOURISM, range(2005, 2019)), 2005, 2018, "beds", "avg")


TREND_COUNTRIES_SQL = _with_star(
    "SELECT avg(beds) AS fact, country_name AS dimension, country_map_code, year FROM tourism_star "
    "WHERE year BETWEEN 2005 AND 2018 GROUP BY country_name, country_map_code, year ORDER BY year"
)


def trend_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean beds 2010-2016 of the focus country's top 10 cities."""
    wh = _open(spark, source_dir, materialize=True)
    country = focus_country(wh)
    return A.trend_top_cities(wh.star(TOURISM, country=country), country, 2010, 2016, "beds", "avg", 10)


TREND_TOP_CITIES_SQL = _with_star(
    "SELECT avg(beds) AS fact, city_name AS dimension, year FROM tourism_star "
    "WHERE year BETWEEN 2010 AND 2016 AND index_city IN ("
    f"SELECT index_city FROM tourism_star WHERE country_name = {_sql_focus()} GROUP BY index_city "
    "HAVING count(*) > (2016 - 2010) / 3 ORDER BY avg(beds) DESC NULLS LAST, index_city LIMIT 10) "
    "GROUP BY city_name, year ORDER BY year"
)


def trend_selected_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean activity rate 2010-2018 of the focus country's city
    names, wherever they lie."""
    wh = _open(spark, source_dir)
    return A.trend_selected_cities(
        wh.star(LABOUR, range(2010, 2019)), focus_city_names(wh), 2010, 2018, "activity_rate", "avg"
    )


TREND_SELECTED_CITIES_SQL = _with_star(
    f"SELECT avg(activity_rate) AS fact, city_name AS dimension, year FROM labour_star WHERE city_name IN {_FOCUS_NAMES_SQL} "
    "AND year BETWEEN 2010 AND 2018 GROUP BY city_name, year ORDER BY year"
)


def trend_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series of yearly mean activity rate per country, 2005-2018."""
    wh = _open(spark, source_dir)
    return A.trend_series(wh.star(LABOUR, range(2005, 2019)), 2005, 2018, "activity_rate", "avg")


TREND_SERIES_SQL = _with_star(
    "SELECT dimension, list(year ORDER BY year, fact NULLS FIRST) AS years, "
    "list(fact ORDER BY year, fact NULLS FIRST) AS facts FROM ("
    "SELECT avg(activity_rate) AS fact, country_name AS dimension, year FROM labour_star "
    "WHERE year BETWEEN 2005 AND 2018 GROUP BY country_name, country_map_code, year) GROUP BY dimension"
)


# -- further analyses ---------------------------------------------------------

def city_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both topics per city-year with names, stored by year."""
    wh = _open(spark, source_dir)
    profile = I.city_profile(wh.facts(TOURISM), wh.facts(LABOUR), wh.dimension)
    return _replace(spark, "city_profile", profile, CITY_PROFILE_SCHEMA, by_year=True)


CITY_PROFILE_SCHEMA = (
    "index_city INT, year INT, city_name STRING, country_name STRING, "
    + ", ".join(f"{c} INT" for c in TOURISM.columns + LABOUR.columns)
)

CITY_PROFILE_SQL = warehouse_sql(
    "SELECT index_city, year, d.city_name, d.country_name, "
    + ", ".join(TOURISM.columns + LABOUR.columns)
    + " FROM (SELECT index_city, year, cinema_seats, beds, nights FROM tourism_facts) t "
    "FULL OUTER JOIN (SELECT index_city, year, " + ", ".join(LABOUR.columns) + " FROM labour_facts) l "
    "USING (index_city, year) LEFT JOIN city_dimension d USING (index_city)"
)


def year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each city's mean beds from its previous reported year."""
    return I.year_over_year_change(_open(spark, source_dir).facts(TOURISM), "beds")


YEAR_OVER_YEAR_CHANGE_SQL = warehouse_sql(
    "SELECT index_city, year, value, lag(year) OVER w AS prev_year, lag(value) OVER w AS prev_value, "
    "value - lag(value) OVER w AS change FROM (SELECT index_city, year, avg(beds) AS value FROM tourism_facts "
    "GROUP BY index_city, year) WINDOW w AS (PARTITION BY index_city ORDER BY year)"
)


def rank_cities_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three cities of the focus country per year by mean beds."""
    wh = _open(spark, source_dir)
    country = focus_country(wh)
    return I.rank_cities_per_year(wh.star(TOURISM, range(2010, 2019), country), country, 2010, 2018, "beds")


RANK_CITIES_PER_YEAR_SQL = _with_star(
    "SELECT year, dimension, fact, rank FROM (SELECT year, dimension, fact, "
    "CASE WHEN fact IS NULL THEN NULL ELSE CAST(rank() OVER (PARTITION BY year ORDER BY fact DESC NULLS LAST) AS INTEGER) END AS rank "
    f"FROM (SELECT year, city_name AS dimension, avg(beds) AS fact FROM tourism_star WHERE country_name = {_sql_focus()} "
    "AND year BETWEEN 2010 AND 2018 GROUP BY year, city_name)) WHERE rank <= 3"
)


def country_rank_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries' yearly mean unemployment rate and rank, 2005-2018."""
    wh = _open(spark, source_dir)
    return I.country_rank_per_year(wh.star(LABOUR, range(2005, 2019)), 2005, 2018, "unem_rate")


COUNTRY_RANK_PER_YEAR_SQL = _with_star(
    "SELECT year, dimension, country_map_code, fact, "
    "CASE WHEN fact IS NULL THEN NULL ELSE CAST(rank() OVER (PARTITION BY year ORDER BY fact DESC NULLS LAST) AS INTEGER) END AS rank "
    "FROM (SELECT year, country_name AS dimension, country_map_code, avg(unem_rate) AS fact FROM labour_star "
    "WHERE year BETWEEN 2005 AND 2018 GROUP BY year, country_name, country_map_code)"
)


def city_rank_within_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's mean beds 2010-2018 and its rank in its country."""
    wh = _open(spark, source_dir)
    return I.city_rank_within_country(wh.star(TOURISM, range(2010, 2019)), 2010, 2018, "beds")


CITY_RANK_WITHIN_COUNTRY_SQL = _with_star(
    "SELECT index_city, city_name, country_name, fact, "
    "CASE WHEN fact IS NULL THEN NULL ELSE CAST(rank() OVER (PARTITION BY country_name ORDER BY fact DESC NULLS LAST) AS INTEGER) END AS rank "
    "FROM (SELECT index_city, city_name, country_name, avg(beds) AS fact FROM tourism_star "
    "WHERE year BETWEEN 2010 AND 2018 GROUP BY index_city, city_name, country_name)"
)


def top_city_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, the city with the highest mean beds, 2010-2018."""
    wh = _open(spark, source_dir)
    return I.top_city_per_country(wh.star(TOURISM, range(2010, 2019)), 2010, 2018, "beds")


TOP_CITY_PER_COUNTRY_SQL = _with_star(
    "SELECT country_name, index_city, city_name, fact FROM (SELECT *, row_number() OVER "
    "(PARTITION BY country_name ORDER BY fact DESC, index_city) AS r FROM (SELECT index_city, city_name, country_name, "
    "avg(beds) AS fact FROM tourism_star WHERE year BETWEEN 2010 AND 2018 GROUP BY index_city, city_name, country_name) "
    "WHERE fact IS NOT NULL) WHERE r = 1"
)


def country_year_city_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities and fact rows per topic, country and year."""
    wh = _open(spark, source_dir)
    return I.country_year_city_counts(wh.star(TOURISM), wh.star(LABOUR))


COUNTRY_YEAR_CITY_COUNTS_SQL = _with_star(
    "SELECT 'tourism' AS topic, country_name, year, count(DISTINCT index_city) AS cities, count(*) AS rows "
    "FROM tourism_star GROUP BY ALL UNION ALL "
    "SELECT 'labour', country_name, year, count(DISTINCT index_city), count(*) FROM labour_star GROUP BY ALL"
)


def cities_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension cities per listed country, zero included."""
    wh = _open(spark, source_dir)
    return I.cities_per_country(wh.raw.country_list, wh.dimension)


CITIES_PER_COUNTRY_SQL = warehouse_sql(
    "SELECT c.Code AS code, c.English AS country_name, count(d.city_code) AS cities FROM country_list c "
    "LEFT JOIN city_dimension d ON substr(d.city_code, 1, 2) = c.Code GROUP BY c.Code, c.English"
)


def rollup_country_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean beds 2010-2018 by city, country and overall."""
    wh = _open(spark, source_dir)
    return I.rollup_country_city(wh.star(TOURISM, range(2010, 2019)), 2010, 2018, "beds")


ROLLUP_COUNTRY_CITY_SQL = _with_star(
    "SELECT CASE grouping(country_name, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level, "
    "country_name, city_name, avg(beds) AS fact, count(*) AS rows FROM tourism_star WHERE year BETWEEN 2010 AND 2018 "
    "GROUP BY ROLLUP (country_name, city_name)"
)


def cube_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and total nights 2005-2018 for every grouping of country and
    year."""
    wh = _open(spark, source_dir)
    return I.cube_country_year(wh.star(TOURISM, range(2005, 2019)), 2005, 2018, "nights")


CUBE_COUNTRY_YEAR_SQL = _with_star(
    "SELECT grouping(country_name) = 0 AS by_country, grouping(year) = 0 AS by_year, country_name, year, "
    "count(*) AS rows, CAST(sum(nights) AS BIGINT) AS nights FROM tourism_star WHERE year BETWEEN 2005 AND 2018 "
    "GROUP BY CUBE (country_name, year)"
)


def trend_slope_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares slope of yearly mean beds per city (3+ points)."""
    return I.trend_slope_per_city(_open(spark, source_dir).facts(TOURISM), "beds")


TREND_SLOPE_PER_CITY_SQL = warehouse_sql(
    "SELECT index_city, count(*) AS points, regr_slope(value, year) AS slope FROM (SELECT index_city, year, "
    "avg(beds) AS value FROM tourism_facts GROUP BY index_city, year) WHERE value IS NOT NULL "
    "GROUP BY index_city HAVING count(*) >= 3"
)


def rank_cities_by_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 cities of the focus country whose yearly mean beds grew
    fastest over 2005-2018 (least-squares slope, 3+ known years)."""
    wh = _open(spark, source_dir)
    country = focus_country(wh)
    return I.rank_cities_by_growth(wh.star(TOURISM, range(2005, 2019), country), country, 2005, 2018, "beds", 10)


RANK_CITIES_BY_GROWTH_SQL = _with_star(
    "SELECT index_city, city_name, count(*) AS points, regr_slope(value, year) AS slope FROM (SELECT index_city, "
    f"city_name, year, avg(beds) AS value FROM tourism_star WHERE country_name = {_sql_focus()} "
    "AND year BETWEEN 2005 AND 2018 GROUP BY index_city, city_name, year) WHERE value IS NOT NULL "
    "GROUP BY index_city, city_name HAVING count(*) >= 3 ORDER BY slope DESC NULLS LAST, index_city LIMIT 10"
)


def year_gaps_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last tourism year per city and the years missing."""
    return I.year_gaps_per_city(_open(spark, source_dir).facts(TOURISM))


YEAR_GAPS_PER_CITY_SQL = warehouse_sql(
    "SELECT index_city, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS years, "
    "list_sort(list_filter(range(min(year), max(year) + 1), lambda x: NOT list_contains(list(year), x)))::INTEGER[] "
    "AS gap_years FROM tourism_facts GROUP BY index_city"
)


def rolling_three_year_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and year, mean beds over that and the two prior years."""
    return I.rolling_three_year_mean(_open(spark, source_dir).star(TOURISM), "beds")


ROLLING_THREE_YEAR_MEAN_SQL = _with_star(
    "SELECT country_name, year, sum(s) OVER w / nullif(sum(n) OVER w, 0) AS fact FROM (SELECT country_name, year, "
    "sum(beds) AS s, count(beds) AS n FROM tourism_star GROUP BY country_name, year) "
    "WINDOW w AS (PARTITION BY country_name ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"
)


def city_vs_country_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's mean beds 2010-2018 against its country's mean."""
    wh = _open(spark, source_dir, materialize=True)
    return I.city_vs_country_gap(wh.star(TOURISM, range(2010, 2019)), 2010, 2018, "beds")


CITY_VS_COUNTRY_GAP_SQL = _with_star(
    "SELECT c.index_city, c.city_name, c.country_name, c.city_mean, k.country_mean, c.city_mean - k.country_mean AS gap "
    "FROM (SELECT index_city, city_name, country_name, avg(beds) AS city_mean FROM tourism_star "
    "WHERE year BETWEEN 2010 AND 2018 GROUP BY ALL) c LEFT JOIN (SELECT country_name, avg(beds) AS country_mean "
    "FROM tourism_star WHERE year BETWEEN 2010 AND 2018 GROUP BY country_name) k "
    "ON c.country_name IS NOT DISTINCT FROM k.country_name"
)


def labour_country_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, the mean of each labour measure, 2010-2018."""
    wh = _open(spark, source_dir)
    return I.labour_country_summary(wh.star(LABOUR, range(2010, 2019)), 2010, 2018)


LABOUR_COUNTRY_SUMMARY_SQL = _with_star(
    "SELECT country_name, country_map_code, count(*) AS rows, "
    + ", ".join(f"avg({c}) AS {c}" for c in LABOUR.columns)
    + " FROM labour_star WHERE year BETWEEN 2010 AND 2018 GROUP BY country_name, country_map_code"
)


def interpolate_missing_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean beds per city with gaps filled by interpolation."""
    return I.interpolate_missing_years(_open(spark, source_dir, materialize=True).facts(TOURISM), "beds")


INTERPOLATE_MISSING_YEARS_SQL = warehouse_sql(
    ", known AS (SELECT index_city, year, avg(beds) AS value FROM tourism_facts GROUP BY ALL HAVING avg(beds) IS NOT NULL), "
    "grid AS (SELECT index_city, unnest(range(min(year), max(year) + 1)) AS year FROM known GROUP BY index_city) "
    "SELECT g.index_city, CAST(g.year AS INTEGER) AS year, coalesce(k.value, "
    "(SELECT p.value FROM known p WHERE p.index_city = g.index_city AND p.year < g.year ORDER BY p.year DESC LIMIT 1) + "
    "((SELECT n.value FROM known n WHERE n.index_city = g.index_city AND n.year > g.year ORDER BY n.year LIMIT 1) - "
    "(SELECT p.value FROM known p WHERE p.index_city = g.index_city AND p.year < g.year ORDER BY p.year DESC LIMIT 1)) * "
    "(g.year - (SELECT max(p.year) FROM known p WHERE p.index_city = g.index_city AND p.year < g.year)) / "
    "((SELECT min(n.year) FROM known n WHERE n.index_city = g.index_city AND n.year > g.year) - "
    "(SELECT max(p.year) FROM known p WHERE p.index_city = g.index_city AND p.year < g.year))) AS value, "
    "k.value IS NULL AS filled FROM grid g LEFT JOIN known k ON k.index_city = g.index_city AND k.year = g.year"
)


# -- quality reports ----------------------------------------------------------

def rejected_matrix_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matrix series the build cannot use, with their first reason; the
    rejected rows are stored in a quarantine table."""
    wh = _open(spark, source_dir)
    rejected = Q.rejected_matrix_rows(
        wh.raw.tourism_matrix, wh.raw.labour_matrix, wh.dimension, wh.raw.indicator_catalog
    )
    return Q.rejection_summary(_replace(spark, "rejected_matrix_rows", rejected, QUARANTINE_SCHEMA))


QUARANTINE_SCHEMA = (
    "topic STRING, indic_ur_cities STRING, " + ", ".join(f"y{y} STRING" for y in MATRIX_YEARS) + ", reason STRING"
)


REJECTED_MATRIX_ROWS_SQL = warehouse_sql(
    ", keys AS (SELECT 'tourism' AS topic, indic_ur_cities AS key, count(*) AS rows FROM tourism_matrix GROUP BY ALL "
    "UNION ALL SELECT 'labour', indic_ur_cities, count(*) FROM labour_matrix GROUP BY ALL), "
    "parts AS (SELECT *, string_split(key, ',') AS p FROM keys) "
    "SELECT topic, key, reason, rows FROM (SELECT topic, key, rows, CASE "
    "WHEN len(p) <> 2 OR p[1] = '' OR p[2] = '' THEN 'malformed_key' "
    "WHEN contains(p[1], ':') THEN 'bad_indicator' "
    "WHEN p[1] NOT IN (SELECT indicator_code FROM indicator_catalog) THEN 'uncatalogued_indicator' "
    "WHEN substr(p[2], 6, 1) <> 'C' OR length(p[2]) < 6 THEN 'not_city' "
    "WHEN p[2] NOT IN (SELECT city_code FROM city_dimension) THEN 'unknown_place' END AS reason FROM parts) "
    "WHERE reason IS NOT NULL"
)


def recover_rejected_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected series whose key is only misspelt. Stores them under clean keys
    (``recovered_series``), and the place register with clean codes
    (``clean_register``), so that a build over both finds them."""
    wh = _open(spark, source_dir)
    raw = wh.raw
    matrices = Q.tagged_matrices(raw.tourism_matrix, raw.labour_matrix)
    rejected = materialized(Q.rejected_matrix_rows(raw.tourism_matrix, raw.labour_matrix, wh.dimension, raw.indicator_catalog), "rejected")
    recovered = materialized(Q.recoverable_rows(rejected, raw.city_register, raw.country_list, raw.indicator_catalog), "recovered")
    key = F.concat_ws(",", "variable", "city_code").alias("indic_ur_cities")
    write = _store(spark).begin()
    write.write("recovered_series", recovered.select("topic", key, *[f"y{y}" for y in MATRIX_YEARS]))
    write.write("clean_register", raw.city_register.withColumn("UA_CODE_2017", Q.clean_code("UA_CODE_2017")))
    write.commit()
    return Q.recovery_report(recovered, rejected, matrices)


def _clean_sql(code: str) -> str:
    return f"translate(regexp_replace({code}, '[\\t-\\r\\x{{85}}\\p{{Z}}]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


_OBSERVED_SQL = " + ".join(f"CAST(y{y} IS NOT NULL AND NOT contains(y{y}, ':') AS BIGINT)" for y in MATRIX_YEARS)
RECOVER_REJECTED_SERIES_SQL = f"""WITH rejected AS ({REJECTED_MATRIX_ROWS_SQL}),
held AS (SELECT 'tourism' AS topic, indic_ur_cities AS key, {_OBSERVED_SQL} AS n FROM tourism_matrix
    UNION ALL SELECT 'labour', indic_ur_cities, {_OBSERVED_SQL} FROM labour_matrix),
parts AS (SELECT *, string_split(replace({_clean_sql("key")}, ';', ','), ',') AS p FROM rejected),
used AS (SELECT topic, {_clean_sql("string_split(key, ',')[1]")} AS variable, {_clean_sql("string_split(key, ',')[2]")} AS city_code
    FROM held WHERE (topic, key) NOT IN (SELECT (topic, key) FROM rejected))
SELECT topic, key, p[1] AS variable, p[2] AS city_code, reason, rows,
    (SELECT CAST(sum(n) AS BIGINT) FROM held h WHERE h.topic = parts.topic AND h.key = parts.key) AS observations,
    (topic, p[1], p[2]) IN (SELECT (topic, variable, city_code) FROM used WHERE city_code IS NOT NULL) AS in_use
FROM parts WHERE len(p) = 2 AND NOT contains(p[1], ':') AND p[1] IN (SELECT {_clean_sql("indicator_code")} FROM indicator_catalog)
    AND substr(p[2], 6, 1) = 'C' AND p[2] IN (SELECT {_clean_sql("UA_CODE_2017")} FROM city_register)
    AND substr(p[2], 1, 2) IN (SELECT {_clean_sql("Code")} FROM country_list)"""


def duplicate_matrix_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw keys occurring more than once: copies and distinct versions."""
    raw = load_source_dir(spark, source_dir)
    return Q.duplicate_matrix_keys(raw.tourism_matrix, raw.labour_matrix)


_YCOLS = ", ".join(f"y{y}" for y in MATRIX_YEARS)
DUPLICATE_MATRIX_KEYS_SQL = (
    f"SELECT topic, key, sum(n) AS copies, count(*) AS versions FROM (SELECT topic, indic_ur_cities AS key, {_YCOLS}, "
    f"count(*) AS n FROM (SELECT 'tourism' AS topic, * FROM tourism_matrix UNION ALL SELECT 'labour', * FROM labour_matrix) "
    f"GROUP BY ALL) GROUP BY topic, key HAVING sum(n) >= 2"
)


def register_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every distinct register code."""
    raw = load_source_dir(spark, source_dir)
    return Q.register_profile(raw.city_register, raw.country_list)


REGISTER_PROFILE_SQL = (
    "SELECT UA_CODE_2017 AS code, count(*) AS rows, count(DISTINCT NAME) AS names, "
    "CASE WHEN length(UA_CODE_2017) >= 6 THEN substr(UA_CODE_2017, 6, 1) END AS level, "
    "regexp_full_match(UA_CODE_2017, '[A-Z]{2}[0-9]{3}[CKL][0-9]+') AS well_formed, "
    "substr(UA_CODE_2017, 1, 2) IN (SELECT Code FROM country_list) AS country_listed "
    "FROM city_register GROUP BY UA_CODE_2017"
)


def unmatched_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places whose catalogued observations the city lookup loses."""
    wh = _open(spark, source_dir)
    return Q.unmatched_places(wh.raw.tourism_matrix, wh.raw.labour_matrix, wh.dimension, wh.raw.indicator_catalog)


UNMATCHED_PLACES_SQL = warehouse_sql(
    f", {_CELLS_CTE} "
    "SELECT topic, region, count(*) AS observations FROM cells WHERE variable IN (SELECT indicator_code FROM indicator_catalog) "
    "AND (region IS NULL OR region NOT IN (SELECT city_code FROM city_dimension)) GROUP BY topic, region"
)


def uncatalogued_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator codes absent from the catalog, with series and cells."""
    raw = load_source_dir(spark, source_dir)
    return Q.uncatalogued_indicators(raw.tourism_matrix, raw.labour_matrix, raw.indicator_catalog)


UNCATALOGUED_INDICATORS_SQL = (
    "SELECT topic, variable, count(*) AS series, CAST(sum(n) AS BIGINT) AS observations FROM (SELECT topic, "
    "string_split(indic_ur_cities, ',')[1] AS variable, "
    + " + ".join(f"CASE WHEN y{y} IS NOT NULL AND NOT contains(y{y}, ':') THEN 1 ELSE 0 END" for y in MATRIX_YEARS)
    + " AS n FROM (SELECT 'tourism' AS topic, * FROM tourism_matrix UNION ALL SELECT 'labour', * FROM labour_matrix)) "
    "WHERE variable NOT IN (SELECT indicator_code FROM indicator_catalog) GROUP BY topic, variable"
)


def namesake_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names carried by two or more dimension cities."""
    return Q.namesake_cities(_open(spark, source_dir).dimension)


NAMESAKE_CITIES_SQL = warehouse_sql(
    "SELECT city_name, count(*) AS cities, count(DISTINCT country_name) AS countries FROM city_dimension "
    "WHERE city_name IS NOT NULL GROUP BY city_name HAVING count(*) >= 2"
)


def flag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed cells per topic, indicator and flag."""
    raw = load_source_dir(spark, source_dir)
    return Q.flag_profile(raw.tourism_matrix, raw.labour_matrix)


FLAG_PROFILE_SQL = _cells_both_sql(
    "SELECT topic, variable, CASE WHEN strpos(cell, ' ') > 0 THEN replace(substr(cell, strpos(cell, ' ') + 1), ' ', '') "
    "ELSE '' END AS flag, count(*) AS cells FROM cells GROUP BY ALL"
)


def indicator_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places and cells per topic, indicator and year."""
    raw = load_source_dir(spark, source_dir)
    return Q.indicator_year_coverage(raw.tourism_matrix, raw.labour_matrix)


INDICATOR_YEAR_COVERAGE_SQL = _cells_both_sql(
    "SELECT topic, variable, year, count(DISTINCT region) AS places, count(*) AS cells FROM cells GROUP BY ALL"
)


def incomplete_city_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tourism city-years with some but not all three indicators."""
    wh = _open(spark, source_dir)
    return Q.incomplete_city_years(wh.raw.tourism_matrix, wh.dimension, wh.indicators, TOURISM)


INCOMPLETE_CITY_YEARS_SQL = warehouse_sql(
    "SELECT index_city, year, list_sort(list(DISTINCT variable)) AS present_codes, "
    "list_sort(list_filter(['CR1003I', 'CR2010I', 'CR2011I'], lambda x: NOT list_contains(list(variable), x))) AS missing_codes "
    "FROM tourism_tourism_facts_obs WHERE variable IN ('CR1003I', 'CR2010I', 'CR2011I') GROUP BY index_city, year "
    "HAVING count(DISTINCT variable) < 3"
)


def fact_year_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load checks per topic, year and measure."""
    wh = _open(spark, source_dir)
    return Q.fact_year_profile(wh.facts(TOURISM), wh.facts(LABOUR))


FACT_YEAR_PROFILE_SQL = warehouse_sql(
    " UNION ALL ".join(
        f"SELECT '{t.name}' AS topic, year, '{c}' AS measure, count(*) AS rows, count({c}) AS non_null, "
        f"min({c}) AS min, max({c}) AS max, avg({c}) AS mean FROM {t.table} GROUP BY year"
        for t in (TOURISM, LABOUR)
        for c in t.columns
    )
)


def repeated_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-years holding more than one fact row, per topic."""
    wh = _open(spark, source_dir)
    return Q.repeated_fact_keys(wh.fact_row_counts(TOURISM), wh.fact_row_counts(LABOUR))


REPEATED_FACT_KEYS_SQL = warehouse_sql(
    "SELECT 'tourism' AS topic, index_city, year, count(*) AS rows FROM tourism_facts GROUP BY ALL HAVING count(*) >= 2 "
    "UNION ALL SELECT 'labour', index_city, year, count(*) FROM labour_facts GROUP BY ALL HAVING count(*) >= 2"
)


# -- approximate aggregates and models (no exact reference SQL) -------------

def approx_measure_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of beds per country, 2010-2018."""
    wh = _open(spark, source_dir)
    return Q.approx_measure_quartiles(wh.star(TOURISM, range(2010, 2019)), 2010, 2018, "beds")


def approx_distinct_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reporting places per topic and indicator."""
    raw = load_source_dir(spark, source_dir)
    return Q.approx_distinct_places(raw.tourism_matrix, raw.labour_matrix)


def approx_median_unemployment_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median unemployment rate of all city rows per year."""
    return Q.approx_median_by_year(_open(spark, source_dir).facts(LABOUR), "unem_rate")


def cluster_cities_by_labour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five clusters of cities by mean labour profile, 2010-2018."""
    wh = _open(spark, source_dir)
    return M.cluster_cities_by_labour(wh.facts(LABOUR, range(2010, 2019)), wh.dimension, 2010, 2018, k=5)


def forecast_city_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-year forecast of each city's mean beds."""
    return M.forecast_city_measure(_open(spark, source_dir).facts(TOURISM), "beds")
