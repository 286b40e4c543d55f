"""Data-quality reports over the raw inputs and the built tables.

Each report aggregates first (per raw key, per place, per indicator) so that
joins with the dimension or the catalog see one row per distinct value, not
one per cell, and copies of a hot key collapse in map-side partial
aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrostar.functions.cells import cell_digits, cell_flag, cell_number, country_prefix, is_city_code, is_observed, key_part, place_level
from metrostar.operators.reshape import MATRIX_YEARS, check_years, observed_cells
from metrostar.plans.analytics import in_years
from metrostar.plans.facts import locate_cities
from metrostar.plans.topics import LABOUR, TOURISM, Topic
from metrostar.sources.raw import MATRIX_KEY

# Rejection reasons in the order they are tested.
REJECTION_REASONS = ["malformed_key", "bad_indicator", "uncatalogued_indicator", "not_city", "unknown_place"]

WELL_FORMED_CODE = r"^[A-Z]{2}[0-9]{3}[CKL][0-9]+\z"


def tagged_matrices(tourism_matrix: DataFrame, labour_matrix: DataFrame) -> DataFrame:
    """Both matrices in one frame with a leading ``topic`` column."""
    def tag(df: DataFrame, topic: str) -> DataFrame:
        found = check_years(df)
        cols = [F.col(found[y]).alias(f"y{y}") for y in MATRIX_YEARS]
        return df.select(F.lit(topic).alias("topic"), MATRIX_KEY, *cols)

    return tag(tourism_matrix, "tourism").unionByName(tag(labour_matrix, "labour"))


def long_observations(tourism_matrix: DataFrame, labour_matrix: DataFrame) -> DataFrame:
    """All observed cells of both matrices with their digit string and the
    integer each topic's rule gives; no catalog or place filter."""
    def one(df: DataFrame, topic: Topic) -> DataFrame:
        cells = observed_cells(df).withColumn("digits", cell_digits("value"))
        return cells.select(
            F.lit(topic.name).alias("topic"),
            "variable",
            "region",
            "year",
            "digits",
            topic.value(F.col("digits")).alias("value"),
        )

    return one(tourism_matrix, TOURISM).unionByName(one(labour_matrix, LABOUR))


def exact_cells(cells: DataFrame) -> DataFrame:
    """Observed cells as exact signed decimals and their flag letters."""
    return cells.select("variable", "region", "year", cell_number("value").alias("number"), cell_flag("value").alias("flag"))


def parse_cells_exact(tourism_matrix: DataFrame, labour_matrix: DataFrame) -> DataFrame:
    """Every observed cell of both matrices as an exact signed decimal and
    its flag letters."""
    def one(df: DataFrame, topic: str) -> DataFrame:
        return exact_cells(observed_cells(df)).select(F.lit(topic).alias("topic"), "*")

    return one(tourism_matrix, "tourism").unionByName(one(labour_matrix, "labour"))


def rejected_matrix_rows(
    tourism_matrix: DataFrame, labour_matrix: DataFrame, dimension: DataFrame, catalog: DataFrame
) -> DataFrame:
    """The matrix rows the build cannot use, each with ``topic`` and the
    first reason that applies, for a quarantine table.

    Reasons in order: ``malformed_key`` (not exactly one comma, or an empty
    side), ``bad_indicator`` (``:`` in the indicator), ``uncatalogued_indicator``,
    ``not_city`` (6th place character not ``C``) and ``unknown_place`` (no
    dimension city has that code). Each row is looked up directly: the small
    catalog by indicator and the dimension's city codes by place, so the
    matrix is shuffled at most once (not at all when the planner broadcasts
    the dimension).
    """
    rows = tagged_matrices(tourism_matrix, labour_matrix)
    parts = F.split(F.col(MATRIX_KEY), ",", -1)
    rows = rows.withColumn("_variable", key_part(MATRIX_KEY, 0)).withColumn("_region", key_part(MATRIX_KEY, 1))
    codes = catalog.select(F.col("indicator_code").alias("_variable"), F.lit(True).alias("_catalogued"))
    cities = dimension.select(F.col("city_code").alias("_region"), F.lit(True).alias("_known"))
    looked = rows.join(codes, "_variable", "left").join(cities, "_region", "left")
    reason = (
        F.when((F.size(parts) != 2) | (F.col("_variable") == "") | (F.col("_region") == ""), "malformed_key")
        .when(F.col("_variable").contains(":"), "bad_indicator")
        .when(F.col("_catalogued").isNull(), "uncatalogued_indicator")
        .when(F.substring("_region", 6, 1) != "C", "not_city")
        .when(F.col("_known").isNull(), "unknown_place")
    )
    data = [c for c in rows.columns if not c.startswith("_")]
    return looked.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*data, "reason")


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """One row per (topic, raw key, reason) of rejected rows with their
    count."""
    return rejected.groupBy("topic", F.col(MATRIX_KEY).alias("key"), "reason").agg(F.count(F.lit(1)).alias("rows"))


def reconcile_warehouse_load(tourism_matrix: DataFrame, labour_matrix: DataFrame, dimension: DataFrame, catalog: DataFrame) -> DataFrame:
    """Where every reported matrix cell ends: ``(topic, variable, year, fate, cells)``.

    A cell's fate is the first that applies: ``bad_indicator`` (``:`` in a labour
    indicator), ``uncatalogued_indicator``, ``unknown_city``, ``unused_indicator`` (not
    in the topic's fact table), ``incomplete_city_year`` (the city and year lack one
    of the topic's indicators) or ``loaded``. Cells are counted for each series and
    year first, so repeated rows cost no lookup, and each place and year is
    completed in one window over its few indicators."""
    codes = catalog.select(F.col("indicator_code").alias("variable"), F.lit(True).alias("_catalogued"))
    cities = dimension.select(F.col("city_code").alias("region"), F.lit(True).alias("_known"))

    def one(matrix: DataFrame, topic: Topic) -> DataFrame:
        counted = observed_cells(matrix).groupBy("variable", "region", "year").agg(F.count("*").alias("cells"))
        looked = counted.join(codes, "variable", "left").join(cities, "region", "left")
        bad = F.col("variable").contains(":") if topic.drop_bad_indicator else F.lit(False)
        lost = (
            F.when(bad, "bad_indicator")
            .when(F.col("_catalogued").isNull(), "uncatalogued_indicator")
            .when(F.col("_known").isNull(), "unknown_city")
            .when(~F.col("variable").isin(list(topic.measures)), "unused_indicator")
        )
        usable = F.count_if(F.col("_lost").isNull()).over(Window.partitionBy("region", "year"))
        complete = F.when(usable < len(topic.measures), "incomplete_city_year").otherwise("loaded")
        fated = looked.withColumn("_lost", lost).withColumn("fate", F.coalesce("_lost", complete))
        return fated.groupBy(F.lit(topic.name).alias("topic"), "variable", "year", "fate").agg(F.sum("cells").alias("cells"))

    return one(tourism_matrix, TOURISM).unionByName(one(labour_matrix, LABOUR))


def duplicate_matrix_keys(tourism_matrix: DataFrame, labour_matrix: DataFrame) -> DataFrame:
    """Raw keys on two or more rows: ``copies`` rows in ``versions``
    distinct contents (NULL cells equal). A row's cells are compared by their
    SHA-256 digest, so only keys and digests are shuffled, however many keys repeat."""
    rows = tagged_matrices(tourism_matrix, labour_matrix)
    cells = F.to_json(F.struct(*[f"y{y}" for y in MATRIX_YEARS]))
    contents = F.unhex(F.sha2(cells, 256)).alias("_contents")
    versions = rows.groupBy("topic", F.col(MATRIX_KEY).alias("key"), contents).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("topic", "key")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") >= 2)
    )


def register_profile(register: DataFrame, countries: DataFrame) -> DataFrame:
    """Per distinct register code: rows, distinct non-null names, level,
    well-formedness and whether its country is listed."""
    per_code = register.groupBy(F.col("UA_CODE_2017").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("NAME").alias("names")
    )
    listed = countries.select(F.col("Code").alias("_prefix"), F.lit(True).alias("_listed"))
    out = per_code.join(listed, country_prefix("code") == F.col("_prefix"), "left")
    return out.select(
        "code",
        "rows",
        "names",
        place_level("code").alias("level"),
        F.col("code").rlike(WELL_FORMED_CODE).alias("well_formed"),
        F.col("_listed").isNotNull().alias("country_listed"),
    )


def observed_per_row(rows: DataFrame) -> DataFrame:
    """Topic, variable, region and number of observed cells of each matrix row
    that has any, without a row for each cell."""
    observed = reduce(lambda a, b: a + b, [is_observed(f"y{y}").cast("int") for y in MATRIX_YEARS])
    return rows.select(
        "topic", key_part(MATRIX_KEY, 0).alias("variable"), key_part(MATRIX_KEY, 1).alias("region"), observed.cast("bigint").alias("observed")
    ).filter("observed > 0")


def unmatched_places(
    tourism_matrix: DataFrame, labour_matrix: DataFrame, dimension: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Places whose catalogued observations the city lookup loses, with
    the number lost (NULL places included)."""
    codes = catalog.select(F.col("indicator_code").alias("variable"))
    per_place = (
        observed_per_row(tagged_matrices(tourism_matrix, labour_matrix))
        .join(codes, "variable", "left_semi")
        .groupBy("topic", "region")
        .agg(F.sum("observed").alias("observations"))
    )
    cities = dimension.select(F.col("city_code"))
    return per_place.join(cities, F.col("region") == F.col("city_code"), "left_anti")


def uncatalogued_indicators(tourism_matrix: DataFrame, labour_matrix: DataFrame, catalog: DataFrame) -> DataFrame:
    """Indicator codes outside the catalog, with their series and observed
    cells. Observed cells are counted across each row's year columns, so the
    matrix is not unpivoted."""
    rows = tagged_matrices(tourism_matrix, labour_matrix)
    observed = reduce(
        lambda a, b: a + b, [is_observed(f"y{y}").cast("int") for y in MATRIX_YEARS]
    )
    per_var = rows.groupBy("topic", key_part(MATRIX_KEY, 0).alias("variable")).agg(
        F.count(F.lit(1)).alias("series"), F.sum(observed).cast("bigint").alias("observations")
    )
    codes = catalog.select(F.col("indicator_code"))
    return per_var.join(codes, F.col("variable") == F.col("indicator_code"), "left_anti")


def namesake_cities(dimension: DataFrame) -> DataFrame:
    """City names held by two or more dimension cities."""
    return (
        dimension.filter(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("cities"), F.countDistinct("country_name").alias("countries"))
        .filter(F.col("cities") >= 2)
    )


def flag_profile(tourism_matrix: DataFrame, labour_matrix: DataFrame) -> DataFrame:
    """Observed cells per (topic, indicator, flag); ``''`` for no flag."""
    def one(df: DataFrame, topic: str) -> DataFrame:
        return observed_cells(df).select(
            F.lit(topic).alias("topic"), "variable", cell_flag("value", empty_as_null=False).alias("flag")
        )

    cells = one(tourism_matrix, "tourism").unionByName(one(labour_matrix, "labour"))
    return cells.groupBy("topic", "variable", "flag").agg(F.count(F.lit(1)).alias("cells"))


def indicator_year_coverage(tourism_matrix: DataFrame, labour_matrix: DataFrame) -> DataFrame:
    """Distinct places and observed cells per (topic, indicator, year)."""
    obs = long_observations(tourism_matrix, labour_matrix)
    return obs.groupBy("topic", "variable", "year").agg(
        F.countDistinct("region").alias("places"), F.count(F.lit(1)).alias("cells")
    )


def incomplete_city_years(
    matrix: DataFrame, dimension: DataFrame, indicators: DataFrame, topic: Topic = TOURISM
) -> DataFrame:
    """City-years with some but not all of the topic's indicators
    observed, listing the present and missing codes."""
    from metrostar.plans.facts import catalogued, digit_observations

    obs = catalogued(digit_observations(matrix, topic), indicators, topic)
    per_place = obs.groupBy("region", "year").agg(F.array_sort(F.collect_set("variable")).alias("present_codes"))
    located = locate_cities(per_place, dimension)
    codes = F.array(*[F.lit(c) for c in sorted(topic.measures)])
    return located.filter(F.size("present_codes") < len(topic.measures)).select(
        "index_city", "year", "present_codes", F.array_except(codes, F.col("present_codes")).alias("missing_codes")
    )


def fact_year_profile(tourism: DataFrame, labour: DataFrame) -> DataFrame:
    """Per topic, year and measure: rows, non-NULL values, min, max, mean.
    One aggregation per fact table by year, then the per-measure statistics
    are unpivoted into rows."""
    def one(facts: DataFrame, topic: Topic) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in topic.columns:
            aggs += [
                F.count(c).alias(f"{c}__n"),
                F.min(c).alias(f"{c}__min"),
                F.max(c).alias(f"{c}__max"),
                F.avg(c).alias(f"{c}__mean"),
            ]
        per_year = facts.groupBy("year").agg(*aggs)
        stats = F.array(
            *[
                F.struct(
                    F.lit(c).alias("measure"),
                    F.col(f"{c}__n").alias("non_null"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                    F.col(f"{c}__mean").alias("mean"),
                )
                for c in topic.columns
            ]
        )
        return per_year.select(F.lit(topic.name).alias("topic"), "year", "rows", F.inline(stats)).select(
            "topic", "year", "measure", "rows", "non_null", "min", "max", "mean"
        )

    return one(tourism, TOURISM).unionByName(one(labour, LABOUR))


def repeated_fact_keys(tourism_counts: DataFrame, labour_counts: DataFrame) -> DataFrame:
    """City-years with two or more fact rows, per topic, from each topic's
    ``index_city, year, rows``."""
    def one(counts: DataFrame, topic: str) -> DataFrame:
        return counts.filter(F.col("rows") >= 2).select(F.lit(topic).alias("topic"), "index_city", "year", "rows")

    return one(tourism_counts, "tourism").unionByName(one(labour_counts, "labour"))


def approx_measure_quartiles(stars: DataFrame, lo: int, hi: int, measure: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per country from a mergeable sketch; each is a
    value of the data whose rank is within ``n / accuracy`` of the exact
    one."""
    rows = in_years(stars, lo, hi).filter(F.col(measure).isNotNull())
    q = F.percentile_approx(measure, [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("country_name").agg(F.count(measure).alias("n"), q.alias("_q")).select(
        "country_name", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def approx_distinct_places(tourism_matrix: DataFrame, labour_matrix: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting places per indicator."""
    return observed_per_row(tagged_matrices(tourism_matrix, labour_matrix)).groupBy("topic", "variable").agg(
        F.approx_count_distinct("region", rsd).cast("double").alias("places_estimate")
    )


def approx_median_by_year(facts: DataFrame, measure: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of ``measure`` per year with its exact count."""
    rows = facts.filter(F.col(measure).isNotNull())
    return rows.groupBy("year").agg(
        F.count(measure).alias("n"), F.percentile_approx(measure, 0.5, accuracy).alias("median")
    )




# White space of any kind, and what a code may hold instead of its own letters.
_WHITE_SPACE = r"[\t-\r\x85\p{Z}]"
_SMALL, _LARGE = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def clean_code(code: Column | str) -> Column:
    """A code without white space and with a-z in upper case."""
    return F.translate(F.regexp_replace(code, _WHITE_SPACE, ""), _SMALL, _LARGE)


def recoverable_rows(rejected: DataFrame, register: DataFrame, countries: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rejected matrix rows whose key names a catalogued indicator and a
    registered city of a listed country once both sides are spelt cleanly and a
    semicolon is read as the comma. Adds ``variable`` and ``city_code``."""
    parts = F.split(F.translate(clean_code(MATRIX_KEY), ";", ","), ",", -1)
    rows = rejected.filter(F.size(parts) == 2).withColumns({"variable": parts[0], "city_code": parts[1]})
    codes = catalog.select(clean_code("indicator_code").alias("variable")).filter(~F.col("variable").contains(":"))
    listed = countries.select(clean_code("Code").alias("_country"))
    cities = register.select(clean_code("UA_CODE_2017").alias("city_code")).filter(is_city_code("city_code"))
    cities = cities.join(listed, country_prefix("city_code") == F.col("_country"), "left_semi")
    return rows.join(codes, "variable", "left_semi").join(cities, "city_code", "left_semi")


def recovery_report(recovered: DataFrame, rejected: DataFrame, matrices: DataFrame) -> DataFrame:
    """One row per recoverable ``(topic, key)``: its rows and observed cells, and
    whether an accepted series of ``matrices`` already has that indicator and city."""
    observed = reduce(lambda a, b: a + b, [is_observed(f"y{y}").cast("long") for y in MATRIX_YEARS])
    keys = recovered.groupBy("topic", F.col(MATRIX_KEY).alias("key"), "variable", "city_code", "reason").agg(
        F.count("*").alias("rows"), F.sum(observed).alias("observations")
    )
    accepted = matrices.select("topic", MATRIX_KEY).join(rejected.select("topic", MATRIX_KEY), ["topic", MATRIX_KEY], "left_anti")
    used = accepted.select("topic", clean_code(key_part(MATRIX_KEY, 0)).alias("variable"), clean_code(key_part(MATRIX_KEY, 1)).alias("city_code"))
    used = used.join(keys, ["topic", "variable", "city_code"], "left_semi").distinct().withColumn("_used", F.lit(True))
    report = keys.join(used, ["topic", "variable", "city_code"], "left")
    in_use = F.col("_used").isNotNull().alias("in_use")
    return report.select("topic", "key", "variable", "city_code", "reason", "rows", "observations", in_use)
