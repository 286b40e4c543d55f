"""Fact-table builds: wide matrix -> observations -> one row per city-year.

Plan of a build (one matrix scan, no self-join):

1. scan the year columns needed; drop places that cannot be cities and
   indicators outside the catalog (a join with the small catalog);
2. value the cells and shuffle the series by place, one row each. No task
   aggregates what it reads, so its memory does not follow the file size;
3. pivot the topic's indicators with :func:`pivot_complete` where the series
   arrived: copies are counted, then gathered per place and dealt to years;
4. look the place up in the city dimension (the planner broadcasts it when
   small and sort-merge joins it otherwise) and attach the anchor's
   indicator key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrostar.functions.cells import EXACT_DECIMAL, cell_digits, cell_number, is_city_code, is_observed, key_part
from metrostar.operators.reshape import MATRIX_YEARS, check_years, deal_by_place, observed_cells, pivot_complete, split_matrix_key
from metrostar.plans.topics import LABOUR, TOURISM, Topic
from metrostar.sources.raw import MATRIX_KEY


def fact_schema(topic: Topic, exact: bool = False) -> str:
    """DDL schema of a topic's fact table."""
    kind = EXACT_DECIMAL.upper() if exact else "INT"
    measures = ", ".join(f"{c} {kind}" for c in topic.columns)
    return f"index_city INT, index_variable INT, {measures}, year INT"


def fact_columns(topic: Topic) -> list[str]:
    return ["index_city", "index_variable", *topic.columns, "year"]


def topic_cells(wide: DataFrame, topic: Topic, years: Sequence[int] | None = None) -> DataFrame:
    """Observed cells of a topic's matrix (``variable, region, value,
    year``), without rows whose indicator holds ``:`` when the topic drops
    them."""
    cells = observed_cells(wide, years)
    if topic.drop_bad_indicator:
        cells = cells.filter(~F.col("variable").contains(":"))
    return cells


def digit_observations(
    wide: DataFrame, topic: Topic, years: Sequence[int] | None = None
) -> DataFrame:
    """Observations valued by the topic's digit-stripping rule (an INT)."""
    cells = topic_cells(wide, topic, years)
    return cells.select("variable", "region", "year", topic.value(cell_digits("value")).alias("value"))


def topic_series(
    wide: DataFrame, indicators: DataFrame, topic: Topic, years: Sequence[int], exact: bool = False
) -> DataFrame:
    """The series of :func:`catalogued` observations, one row each, dealt out by
    place: ``variable, region, index_variable`` and ``value``, a struct of the
    arrays ``known`` and ``value`` with an item for each of ``years``.

    The few series without any observation stay: a filter over all year columns
    takes Spark minutes to plan when the columns are computed ones."""
    found = check_years(wide)
    cells = F.array(*[F.when(is_observed(found[y]), F.col(found[y])) for y in years]).cast("array<string>")
    rows = split_matrix_key(wide).select("variable", "region", cells.alias("_cells"))
    # A value reads its digits several times, so they are taken from the cell in a step of their own.
    values = F.transform("_cells", cell_number) if exact else F.transform(F.transform("_cells", cell_digits), topic.value)
    held = F.struct(F.transform("_cells", lambda c: c.isNotNull()).alias("known"), values.alias("value"))
    series = catalogued(rows, indicators, topic)
    return deal_by_place(series.select("variable", "region", "index_variable", held.alias("value")), wide)


def catalogued(observations: DataFrame, indicators: DataFrame, topic: Topic) -> DataFrame:
    """Observations of the topic's indicators that the catalog lists, at
    places that can be cities, with the indicator's catalog key
    ``index_variable``. The city-code test is implied by the later
    dimension lookup and only removes rows early."""
    codes = indicators.select(
        F.col("variable_code").alias("variable"), F.col("index_variable").cast("int")
    )
    return (
        observations.filter(F.col("variable").isin(list(topic.measures)))
        .filter(is_city_code("region"))
        .join(codes, "variable", "inner")
    )


def anchor_key(topic: Topic):
    """Aggregate giving the catalog key of the topic's anchor indicator."""
    return F.max(F.when(F.col("variable") == topic.anchor, F.col("index_variable")))


def locate_cities(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replaces ``region`` by the dimension's ``index_city``; places that are
    not dimension cities are dropped."""
    cities = dimension.select(F.col("city_code"), F.col("index_city"))
    return rows.join(cities, F.col("region") == F.col("city_code"), "inner").drop("region", "city_code")


def build_facts(
    wide: DataFrame,
    dimension: DataFrame,
    indicators: DataFrame,
    topic: Topic,
    years: Sequence[int] | None = None,
    exact: bool = False,
) -> DataFrame:
    """A topic's fact table: one row per combination of one observation of
    each of its indicators for the same city and year (repeated series
    multiply rows; a city-year lacking one indicator gives none).

    ``years`` limits the build to those year columns, which prunes the
    matrix scan; a filter on ``year`` of the full build gives the same rows.
    ``exact`` values cells by :func:`cell_number` instead of digit stripping.
    """
    return locate_cities(pivoted_facts(wide, indicators, topic, years, exact), dimension).select(
        *fact_columns(topic)
    )


def pivoted_facts(
    wide: DataFrame,
    indicators: DataFrame,
    topic: Topic,
    years: Sequence[int] | None = None,
    exact: bool = False,
) -> DataFrame:
    """Fact rows keyed by place code (``region``) before the city lookup."""
    found = check_years(wide)
    wanted = [y for y in (MATRIX_YEARS if years is None else years) if y in found]
    return pivot_complete(
        topic_series(wide, indicators, topic, wanted, exact),
        ["region"],
        topic.measures,
        attributes=["index_variable"],
        carry={"index_variable": anchor_key(topic)},
        years=wanted,
    )


def count_fact_rows(wide: DataFrame, dimension: DataFrame, indicators: DataFrame, topic: Topic) -> DataFrame:
    """How many rows :func:`build_facts` gives each city and year, as
    (index_city, year, rows), without making them: the product of the numbers
    of observations of the topic's indicators."""
    years = F.array(*[F.lit(y) for y in MATRIX_YEARS])
    known = F.arrays_zip(years.alias("year"), F.col("value.known").alias("known"))
    obs = topic_series(wide, indicators, topic, MATRIX_YEARS).select("variable", "region", F.inline(known)).filter("known")
    counts = [F.count_if(F.col("variable") == code) for code in topic.measures]
    per_place = obs.groupBy("region", "year").agg(reduce(lambda a, b: a * b, counts).alias("rows")).filter("rows > 0")
    return locate_cities(per_place, dimension).groupBy("index_city", "year").agg(F.sum("rows").alias("rows"))


def restrict_to_country(wide: DataFrame, countries: DataFrame, country: str) -> DataFrame:
    """Matrix rows whose place code starts with a code of the listed
    countries named ``country`` (several codes may share a name).

    A country's star rows can only come from such places, since the city
    dimension attaches countries by code prefix; filtering the wide rows
    first keeps every other country's cells out of the unpivot and the
    shuffles. The country list is a small fixed code list."""
    codes = countries.filter(F.col("English") == F.lit(country)).select(F.col("Code").alias("_code"))
    prefix = F.substring(key_part(MATRIX_KEY, 1), 1, 2)
    return wide.join(F.broadcast(codes), prefix == F.col("_code"), "left_semi")


def build_star(
    wide: DataFrame,
    dimension: DataFrame,
    indicators: DataFrame,
    topic: Topic,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Facts with their dimension attributes, from one join: the place
    lookup that gives ``index_city`` also brings the city and country names,
    so the dimension is joined once instead of once for the key and again
    for the star."""
    rows = pivoted_facts(wide, indicators, topic, years)
    joined = rows.join(dimension, F.col("region") == F.col("city_code"), "inner")
    return joined.select(
        *fact_columns(topic), "country_name", "country_map_code", "city_code", "city_name"
    )


def build_tourism_facts(wide, dimension, indicators, years=None) -> DataFrame:
    """Tourism facts: cinema seats, beds and nights, digit-stripped integers
    (``'57.9 e'`` is stored as 579)."""
    return build_facts(wide, dimension, indicators, TOURISM, years)


def build_labour_facts(wide, dimension, indicators, years=None) -> DataFrame:
    """Labour facts: nine rates and shares, digit strings divided by ten and
    truncated (``'57.9 e'`` is stored as 57, ``'60 '`` as 6)."""
    return build_facts(wide, dimension, indicators, LABOUR, years)


def pivot_strict(
    wide: DataFrame, dimension: DataFrame, indicators: DataFrame, topic: Topic = TOURISM
) -> DataFrame:
    """The complete pivot for input without repeats, in one aggregation.

    Each indicator's count and value per place-year come from conditional
    aggregates (a hash aggregation on integers). When any indicator occurs
    twice for a city and year the job fails with an error naming the
    indicator, the city key and the year; repeated matrix rows cause this.
    Otherwise the rows equal :func:`build_facts`.
    """
    obs = catalogued(digit_observations(wide, topic), indicators, topic)
    aggs = []
    for code, name in topic.measures.items():
        hit = F.col("variable") == code
        aggs.append(F.count_if(hit).alias(f"_n_{name}"))
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(name))
    grouped = obs.groupBy("region", "year").agg(*aggs, anchor_key(topic).alias("index_variable"))
    cities = dimension.select("city_code", "index_city")
    located = grouped.join(cities, F.col("region") == F.col("city_code"), "inner")
    repeated = F.coalesce(
        *[F.when(F.col(f"_n_{n}") > 1, F.lit(c)) for c, n in topic.measures.items()]
    )
    message = F.concat(
        F.lit("repeated indicator "),
        repeated,
        F.lit(" for index_city "),
        F.col("index_city").cast("string"),
        F.lit(" and year "),
        F.col("year").cast("string"),
    )
    complete = reduce(lambda a, b: a & b, [F.col(f"_n_{n}") > 0 for n in topic.columns])
    guarded = located.filter(F.when(repeated.isNotNull(), F.raise_error(message)).otherwise(complete))
    return guarded.select(*fact_columns(topic))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Observations come from UNPIVOT; facts are the
# literal chain of inner self-joins, one per indicator, so repeated series
# multiply exactly as the contract of the build states.

def cells_sql(matrix: str) -> str:
    """DuckDB: observed cells of a matrix with split key and year."""
    return f"""
    SELECT string_split(indic_ur_cities, ',')[1] AS variable,
           string_split(indic_ur_cities, ',')[2] AS region,
           CAST(substr(yname, 2) AS INTEGER) AS year,
           cell
    FROM (UNPIVOT {matrix} ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yname VALUE cell)
    WHERE cell IS NOT NULL AND NOT contains(cell, ':')"""


def _digits_sql(cell: str) -> str:
    return f"regexp_replace({cell}, '[^0-9]', '', 'g')"


TOURISM_VALUE_SQL = f"try_cast({_digits_sql('cell')} AS INTEGER)"
LABOUR_VALUE_SQL = (
    f"CASE WHEN {_digits_sql('cell')} = '' THEN NULL "
    f"ELSE try_cast(try_cast({_digits_sql('cell')} AS HUGEINT) // 10 AS INTEGER) END"
)
EXACT_VALUE_SQL = (
    "CASE WHEN regexp_matches(split_part(cell, ' ', 1), '^-?[0-9]+(\\.[0-9]{1,6})?$') "
    "THEN try_cast(split_part(cell, ' ', 1) AS DECIMAL(38,6)) END"
)


def _facts_sql(topic: Topic, value_sql: str, name: str) -> str:
    bad = "AND NOT contains(o.variable, ':')" if topic.drop_bad_indicator else ""
    obs = f"""
{topic.name}_{name}_obs AS (
    SELECT o.variable, d.index_city, o.year, {value_sql.replace('cell', 'o.cell')} AS value
    FROM ({cells_sql(topic.matrix)}) o
    JOIN city_dimension d ON o.region = d.city_code
    WHERE o.variable IN (SELECT variable_code FROM indicator_dimension) {bad}
)"""
    aliases = [f"m{i}" for i in range(len(topic.measures))]
    first = aliases[0]
    joins = " ".join(
        f"JOIN {topic.name}_{name}_obs {a} ON {a}.index_city = {first}.index_city AND {a}.year = {first}.year"
        for a in aliases[1:]
    )
    wheres = " AND ".join(f"{a}.variable = '{c}'" for a, c in zip(aliases, topic.measures, strict=True))
    cols = ", ".join(f"{a}.value AS {col}" for a, col in zip(aliases, topic.columns, strict=True))
    facts = f"""
{name} AS (
    SELECT {first}.index_city,
           (SELECT CAST(index_variable AS INTEGER) FROM indicator_dimension
            WHERE variable_code = '{topic.anchor}') AS index_variable,
           {cols}, {first}.year
    FROM {topic.name}_{name}_obs {first} {joins}
    WHERE {wheres}
)"""
    return obs + "," + facts


TOURISM_FACTS_SQL = _facts_sql(TOURISM, TOURISM_VALUE_SQL, "tourism_facts")
LABOUR_FACTS_SQL = _facts_sql(LABOUR, LABOUR_VALUE_SQL, "labour_facts")
TOURISM_FACTS_EXACT_SQL = _facts_sql(TOURISM, EXACT_VALUE_SQL, "tourism_facts_exact")
LABOUR_FACTS_EXACT_SQL = _facts_sql(LABOUR, EXACT_VALUE_SQL, "labour_facts_exact")


def warehouse_sql(select: str, exact: bool = False) -> str:
    """A DuckDB statement: the warehouse CTEs followed by ``select``."""
    from metrostar.plans.dimensions import CITY_DIMENSION_SQL, INDICATOR_DIMENSION_SQL

    parts = [CITY_DIMENSION_SQL, INDICATOR_DIMENSION_SQL, TOURISM_FACTS_SQL, LABOUR_FACTS_SQL]
    if exact:
        parts += [TOURISM_FACTS_EXACT_SQL, LABOUR_FACTS_EXACT_SQL]
    return "WITH " + ",".join(parts) + "\n" + select
