"""Readers for the five raw inputs of the warehouse.

The inputs arrive either as delimited text (tab-separated matrices, comma
separated code lists, a space-separated country list) or as Parquet copies of
those files. Every column is read as a nullable string with its padding kept;
nothing is inferred. Readers return DataFrames with canonical column names so
that the plans do not depend on the file format:

* matrices: ``indic_ur_cities`` then ``y<year>`` for each year column
* city register: ``UA_CODE_2017``, ``NAME``, ``CNTR_CODE``
* country list: ``Code``, ``ThreeCode``, ``Country``, ``English``, ``French``,
  ``German``
* indicator catalog: ``indicator_code``, ``label``, ``nominator``,
  ``denominator``, ``remark``
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrostar.session import spread_shuffles

MATRIX_KEY = "indic_ur_cities"
REGISTER_COLUMNS = ["UA_CODE_2017", "NAME", "CNTR_CODE"]
COUNTRY_COLUMNS = ["Code", "ThreeCode", "Country", "English", "French", "German"]
CATALOG_COLUMNS = ["indicator_code", "label", "nominator", "denominator", "remark"]

# Year headers: '2018 ' in the statistical office's files, 'y2018' in copies.
_YEAR_HEADER = re.compile(r"^\s*y?(\d{4})\s*$")


def year_columns(df: DataFrame) -> dict[int, str]:
    """Maps each year to its column in a canonical wide matrix."""
    years = {}
    for name in df.columns[1:]:
        m = _YEAR_HEADER.match(name)
        if m:
            years[int(m.group(1))] = name
    return years


def canonical_matrix(df: DataFrame) -> DataFrame:
    """Names the first column ``indic_ur_cities`` and each year column
    ``y<year>``; other columns are dropped. A table already in that form
    is returned as it is."""
    if df.columns[0] == MATRIX_KEY and all(re.fullmatch(r"y\d{4}", c) for c in df.columns[1:]):
        return df
    cols = [F.col(f"`{df.columns[0]}`").alias(MATRIX_KEY)]
    for name in df.columns[1:]:
        m = _YEAR_HEADER.match(name)
        if m:
            cols.append(F.col(f"`{name}`").alias(f"y{m.group(1)}"))
    return df.select(*cols)


def _rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    if df.columns == names:
        return df
    cols = [
        F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, names, strict=False)
    ]
    return df.select(*cols)


def _read_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def read_wide_matrix(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a wide matrix: a packed key column, then one column per year.

    ``fmt`` is ``'parquet'`` or ``'tsv'``. For TSV the first header is the
    key (``indic_ur,cities\\time``) and year headers carry a trailing space;
    both are normalised. Columns that are not years are ignored.
    """
    if fmt == "tsv":
        raw = _read_text(spark, path, "\t")
    else:
        raw = spark.read.parquet(path)
    return canonical_matrix(raw)


def read_code_list(
    spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet"
) -> DataFrame:
    """Reads a comma-separated code list (quoted fields may hold commas), or
    its Parquet copy, naming its columns ``columns`` by position."""
    raw = _read_text(spark, path, ",") if fmt == "csv" else spark.read.parquet(path)
    return _rename_by_position(raw, columns)


def read_space_delimited(
    spark: SparkSession, path: str, columns: list[str] = COUNTRY_COLUMNS
) -> DataFrame:
    """Reads the unquoted, space-separated country list.

    Rows with more tokens than the header keep the first ones, so a two-word
    name shifts the later columns; Spark's permissive parser drops the
    surplus tokens.
    """
    return _rename_by_position(_read_text(spark, path, " "), columns)


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of one warehouse refresh."""

    tourism_matrix: DataFrame
    labour_matrix: DataFrame
    city_register: DataFrame
    country_list: DataFrame
    indicator_catalog: DataFrame

    def matrix(self, topic: str) -> DataFrame:
        return self.tourism_matrix if topic == "tourism" else self.labour_matrix


def load_source_dir(spark: SparkSession, source_dir: str) -> RawTables:
    """Opens the Parquet copies ``<name>.parquet`` of the raw inputs in a
    folder. All five are opened eagerly, so a missing input fails before any
    job writes anything. Shuffles of the session are made to fit the matrices,
    whose rows the file footers give."""
    base = source_dir.rstrip("/")
    raw = RawTables(
        tourism_matrix=read_wide_matrix(spark, f"{base}/tourism_matrix.parquet"),
        labour_matrix=read_wide_matrix(spark, f"{base}/labour_matrix.parquet"),
        city_register=read_code_list(
            spark, f"{base}/city_register.parquet", REGISTER_COLUMNS
        ),
        country_list=read_code_list(spark, f"{base}/country_list.parquet", COUNTRY_COLUMNS),
        indicator_catalog=read_code_list(
            spark, f"{base}/indicator_catalog.parquet", CATALOG_COLUMNS
        ),
    )
    spread_shuffles(spark, raw.tourism_matrix.count() + raw.labour_matrix.count())
    return raw


def load_delimited_sources(
    spark: SparkSession,
    tourism_tsv: str,
    labour_tsv: str,
    register_csv: str,
    countries_txt: str,
    catalog_csv: str,
) -> RawTables:
    """Opens the five raw inputs in their original text formats: the
    tab-separated matrices, the comma-separated register and catalog and the
    space-separated country list."""
    return RawTables(
        tourism_matrix=read_wide_matrix(spark, tourism_tsv, fmt="tsv"),
        labour_matrix=read_wide_matrix(spark, labour_tsv, fmt="tsv"),
        city_register=read_code_list(spark, register_csv, REGISTER_COLUMNS, fmt="csv"),
        country_list=read_space_delimited(spark, countries_txt),
        indicator_catalog=read_code_list(spark, catalog_csv, CATALOG_COLUMNS, fmt="csv"),
    )
