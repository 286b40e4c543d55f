"""The warehouse: lazy star-schema plans over raw inputs, the full refresh,
and incremental maintenance (fact deliveries, new cities)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrostar.plans.analytics import star
from metrostar.plans.dimensions import (
    CITY_DIMENSION_SCHEMA,
    build_city_dimension,
    build_indicator_dimension,
    upsert_city_dimension,
)
from metrostar.plans.facts import build_facts, build_star, count_fact_rows, fact_schema, restrict_to_country
from metrostar.plans.topics import LABOUR, TOURISM, Topic, topic_for
from metrostar.session import new_run_dir
from metrostar.sources.raw import RawTables
from metrostar.sources.store import StoreWrite, TableStore


class Warehouse:
    """Lazy plans of the star schema over one set of raw inputs.

    Facts are computed only by an action: each property is a DataFrame plan
    (the dimension counts its cities first, to number them) that Catalyst
    optimises together with the query that uses it (a year filter of a query,
    for instance, prunes the matrix columns read).

    With ``materialize`` set, each fact table is computed once and written
    to the session's shared folder, for queries that read the facts in
    several branches; this also cuts the lineage, so a lost executor does
    not force the build to be recomputed.
    """

    def __init__(self, raw: RawTables, materialize: bool = False):
        self.raw = raw
        self.materialize = materialize
        self._stored: dict = {}

    @cached_property
    def dimension(self) -> DataFrame:
        return build_city_dimension(self.raw.city_register, self.raw.country_list)

    @cached_property
    def indicators(self) -> DataFrame:
        return build_indicator_dimension(self.raw.indicator_catalog)

    def matrix(self, topic: Topic, country: str | None = None) -> DataFrame:
        """The topic's matrix, restricted to a country's places if given."""
        wide = self.raw.matrix(topic.name)
        if country is None:
            return wide
        return restrict_to_country(wide, self.raw.country_list, country)

    def facts(
        self,
        topic: Topic | str,
        years: Sequence[int] | None = None,
        exact: bool = False,
        country: str | None = None,
    ) -> DataFrame:
        """The topic's fact rows; ``years`` and ``country`` narrow the build
        (a country keeps at least all rows of its cities, and callers filter
        by name as usual)."""
        t = topic if isinstance(topic, Topic) else topic_for(topic)
        facts = build_facts(self.matrix(t, country), self.dimension, self.indicators, t, years, exact)
        if not self.materialize:
            return facts
        key = (t.name, tuple(years) if years is not None else None, exact, country)
        if key not in self._stored:
            self._stored[key] = materialized(facts, f"facts_{t.name}")
        return self._stored[key]

    def fact_row_counts(self, topic: Topic) -> DataFrame:
        """Fact rows of each city and year, counted without building them."""
        return count_fact_rows(self.matrix(topic), self.dimension, self.indicators, topic)

    def star(
        self, topic: Topic | str, years: Sequence[int] | None = None, country: str | None = None
    ) -> DataFrame:
        """Facts joined to the city dimension. Built in one dimension join,
        or from the materialised facts when the warehouse materialises.
        ``country`` restricts the matrix to that country's places first."""
        t = topic if isinstance(topic, Topic) else topic_for(topic)
        if self.materialize:
            return star(self.facts(t, years, country=country), self.dimension)
        return build_star(self.matrix(t, country), self.dimension, self.indicators, t, years)


class StoredWarehouse:
    """The tables that a full refresh stored below ``root``. All are read as
    of the commit that is the newest when the warehouse is opened, so its keys
    and facts belong together."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)
        self.commit = self.store.latest_commit()

    @property
    def dimension(self) -> DataFrame:
        return self.store.read("city_dimension", CITY_DIMENSION_SCHEMA, self.commit)

    def facts(self, topic: Topic | str) -> DataFrame:
        t = topic if isinstance(topic, Topic) else topic_for(topic)
        return self.store.read(t.table, fact_schema(t), self.commit)

    def star(self, topic: Topic | str) -> DataFrame:
        """The topic's facts with their cities and countries."""
        return star(self.facts(topic), self.dimension)


def materialized(df: DataFrame, label: str = "materialized") -> DataFrame:
    """``df`` written once as Parquet to a fresh folder below the session's
    shared folder and read back. This cuts the lineage like a reliable
    checkpoint, but computes the plan only once (a checkpoint of an
    unpersisted plan computes it a second time to write it)."""
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_fact_tables() -> dict[str, str]:
    """Every fact table that the store may hold, with its schema."""
    topics = (TOURISM, LABOUR)
    return {t.table: fact_schema(t) for t in topics} | {f"{t.table}_exact": fact_schema(t, True) for t in topics}


def refresh_tables(store: TableStore, raw: RawTables, topics: Sequence[Topic] = (), exact: bool = False) -> StoreWrite:
    """Rebuilds the city dimension and the fact tables of ``topics`` and commits
    them together.

    Keys follow the register, so a changed register can give a city another key.
    Fact tables that are not rebuilt are then keyed anew in the same commit:
    every stored fact still names its city, and facts of cities that left the
    register go. Returns the committed write."""
    write = store.begin()
    write.write("city_dimension", build_city_dimension(raw.city_register, raw.country_list))
    dimension = write.read("city_dimension", CITY_DIMENSION_SCHEMA)
    indicators = build_indicator_dimension(raw.indicator_catalog)
    for topic in topics:
        facts = build_facts(raw.matrix(topic.name), dimension, indicators, topic, exact=exact)
        write.write(topic.table + ("_exact" if exact else ""), facts, partitioned=True)
    write.rely_on("city_dimension")
    if write.base and "city_dimension" in write.base["tables"]:
        old = store.read("city_dimension", CITY_DIMENSION_SCHEMA, write.base)
        if old.unionAll(dimension).groupBy(*old.columns).count().filter("count % 2 = 1").isEmpty():
            write.leave("city_dimension")
        else:
            _rekey_facts(write, old, dimension)
    write.commit()
    return write


def _rekey_facts(write: StoreWrite, old: DataFrame, new: DataFrame) -> None:
    keys = old.select("city_code", "index_city").join(new.select("city_code", F.col("index_city").alias("_key")), "city_code", "left")
    if keys.filter(~F.col("index_city").eqNullSafe(F.col("_key"))).isEmpty():
        return
    keys = keys.filter(F.col("_key").isNotNull()).drop("city_code")
    for name, schema in stored_fact_tables().items():
        if name in write.base["tables"] and name not in write.written:
            facts = write.store.read(name, schema, write.base)
            moved = facts.join(keys, "index_city").withColumn("index_city", F.col("_key")).select(*facts.columns)
            write.write(name, moved, partitioned=True)
            write.rely_on(name)


def build_warehouse(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Full refresh into the versioned store at ``root``.

    All five inputs are opened before anything is written. The dimension is
    written first and read back, so both fact tables are keyed against the
    stored dimension of this run; the three tables are committed together,
    so readers never see new keys beside old facts. A stopped run commits
    nothing and is simply rerun. Returns ``table_name, row_count`` of the
    written tables.
    """
    write = refresh_tables(TableStore(spark, root), raw, (TOURISM, LABOUR))
    tables = {"city_dimension": CITY_DIMENSION_SCHEMA, TOURISM.table: fact_schema(TOURISM), LABOUR.table: fact_schema(LABOUR)}
    counts = [(name, write.read(name, schema).count()) for name, schema in tables.items()]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def _merge_delivery(write: StoreWrite, table: str, delivery: DataFrame, schema: str) -> None:
    """Stages ``table`` with every (index_city, year) of the delivery replaced.
    The delivery is materialised first, since its years, its keys and its rows
    are all read from it."""
    delivery = materialized(delivery, "delivery")
    current = write.store.read(table, schema, write.base)
    years = [r[0] for r in delivery.select("year").distinct().collect()]
    if years:
        keys = delivery.select("index_city", "year").distinct()
        kept = current.filter(F.col("year").isin(years)).join(keys, ["index_city", "year"], "left_anti")
        write.write_years(table, kept.unionByName(delivery.select(*current.columns)), years)


def merge_fact_delivery(store: TableStore, table: str, delivery: DataFrame, schema: str) -> DataFrame:
    """Upserts a delivery into a stored year-partitioned fact table.

    Every stored row whose (index_city, year) occurs in the delivery is
    replaced by the delivery's rows for it; other rows stay. Only the years
    the delivery touches are rewritten; the other year folders of the stored
    version are kept as they are. Applying the same delivery twice gives the
    same table. Returns the merged table.
    """
    write = store.begin()
    _merge_delivery(write, table, delivery, schema)
    write.commit()
    return store.read(table, schema)


def apply_delivery(store: TableStore, delivery: RawTables, years: Sequence[int]) -> None:
    """Updates the stored dimension and both fact tables from a delivery of raw
    tables, in one commit.

    Newly registered cities get new keys; no stored key changes, and a city that
    the delivered register lacks stays. The delivery's facts of ``years`` are
    keyed against that dimension and replace the stored rows of the same city and
    year; other rows stay. Applying a delivery again changes nothing."""
    write = store.begin()
    old = store.read("city_dimension", CITY_DIMENSION_SCHEMA, write.base)
    updated = upsert_city_dimension(old, delivery.city_register, delivery.country_list)
    unlisted = old.join(updated.select("city_code"), "city_code", "left_anti")
    write.write("city_dimension", updated.unionByName(unlisted))
    write.rely_on("city_dimension")
    dimension = write.read("city_dimension", CITY_DIMENSION_SCHEMA)
    indicators = build_indicator_dimension(delivery.indicator_catalog)
    for topic in (TOURISM, LABOUR):
        facts = build_facts(delivery.matrix(topic.name), dimension, indicators, topic, years)
        _merge_delivery(write, topic.table, facts, fact_schema(topic))
    write.commit()


def city_year_totals(stored: StoredWarehouse) -> DataFrame:
    """One row per city and year with stored facts of either topic: how many rows
    each topic has, and the sums of beds and activity rates, to check an update."""

    def totals(topic: Topic, measure: str) -> DataFrame:
        grouped = stored.facts(topic).groupBy("index_city", "year")
        return grouped.agg(F.count("*").alias(f"{topic.name}_rows"), F.sum(measure).alias(measure))

    both = totals(TOURISM, "beds").join(totals(LABOUR, "activity_rate"), ["index_city", "year"], "full")
    rows = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tourism_rows", "labour_rows")]
    cities = stored.dimension.select("city_code", "index_city")
    return both.join(cities, "index_city").select("city_code", "index_city", "year", *rows, "beds", "activity_rate")


def upsert_city_dimension_table(store: TableStore, register: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds newly registered cities to the stored ``city_dimension``,
    keeping the keys of cities already present, and commits the result."""
    old = store.read("city_dimension", CITY_DIMENSION_SCHEMA)
    updated = upsert_city_dimension(old, register, countries)
    store.replace({"city_dimension": updated})
    return store.read("city_dimension", CITY_DIMENSION_SCHEMA)
