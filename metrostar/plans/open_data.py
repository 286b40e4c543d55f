"""Observations as open data: one delimited text set per country and a catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrostar.functions.cells import country_prefix
from metrostar.plans.warehouse import materialized

SET_SCHEMA = "variable STRING, label STRING, region STRING, place_name STRING, year INT, value DECIMAL(38,6), flag STRING"
CATALOGUE_SCHEMA = (
    "country STRING, country_name STRING, observations BIGINT, places BIGINT, indicators BIGINT, "
    "flagged BIGINT, first_year INT, last_year INT, path STRING"
)
#: Texts come back as they were: quotes are doubled, outer spaces and line breaks
#: stay, an empty text is quoted and NULL is not.
_TEXT_FORMAT = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


#: What the reader gives for a quoted empty text; this character stands in no text.
_EMPTY = "\uffff"


def read_set(spark: SparkSession, path: str) -> DataFrame:
    """A published set, read back exactly."""
    rows = spark.read.schema(SET_SCHEMA).options(multiLine=True, emptyValue=_EMPTY, **_TEXT_FORMAT).csv(path)
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c, kind in rows.dtypes if kind == "string"})


def publish_sets(observations: DataFrame, register: DataFrame, countries: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Writes the sets below the new folder ``folder``, compressed with gzip, and
    returns their catalogue.

    A country is the first two characters of the place code. A country's rows are
    written by as many tasks as their size asks for. Each publication has a folder
    of its own, and the catalogue names the sets that count, so a country that is
    no longer observed leaves the catalogue with the next publication."""
    names = register.groupBy(F.col("UA_CODE_2017").alias("region")).agg(F.min("NAME").alias("place_name"))
    labels = catalog.select(F.col("indicator_code").alias("variable"), "label")
    rows = observations.join(labels, "variable").join(names, "region").withColumn("country", country_prefix("region"))
    rows = materialized(rows.select("country", "variable", "label", "region", "place_name", "year", "value", "flag"), "open_data_rows")
    ordered = rows.hint("rebalance", "country").sortWithinPartitions("country", "variable", "region", "year")
    ordered.write.partitionBy("country").options(emptyValue='""', compression="gzip", **_TEXT_FORMAT).csv(folder)
    places = rows.groupBy("country", "region").agg(
        F.count("*").alias("_n"), F.count("flag").alias("_flagged"), F.min("year").alias("_first"), F.max("year").alias("_last")
    )
    held = places.groupBy("country").agg(
        F.sum("_n").alias("observations"),
        F.count("*").alias("places"),
        F.sum("_flagged").alias("flagged"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
    )
    indicators = rows.select("country", "variable").distinct().groupBy("country").agg(F.count("*").alias("indicators"))
    listed = countries.select(F.col("Code").alias("country"), F.col("English").alias("country_name"))
    path = F.concat(F.lit(f"{folder}/country="), "country").alias("path")
    return (
        held.join(indicators, "country")
        .join(listed, "country", "left")
        .select("country", "country_name", "observations", "places", "indicators", "flagged", "first_year", "last_year", path)
    )
