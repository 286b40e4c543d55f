"""Reports over small inputs, with the expected rows written out."""

from metrostar.functions.cells import strip_whitespace
from metrostar.operators.reshape import union_all
from metrostar.plans import insights as I
from metrostar.plans import quality as Q
from metrostar.plans.topics import LABOUR, TOURISM
from metrostar.plans.warehouse import Warehouse

from .helpers import countries, matrix, raw_tables, register

STAR = "index_city INT, year INT, beds INT, city_name STRING, country_name STRING"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def facts(spark, topic, rows):
    return spark.createDataFrame(rows, "index_city INT, year INT, " + ", ".join(f"{c} INT" for c in topic.columns))


def star(spark):
    rows = [(1, 2010, 10, "A", "X"), (2, 2011, 30, "A", "X"), (3, 2010, None, "B", "X"), (4, 2010, 6, "A", "Y"), (1, 2009, 500, "A", "X")]
    return spark.createDataFrame(rows, STAR)


def test_rejected_rows_get_their_first_reason(spark):
    expected = {
        "CR1003I": ("malformed_key", 1),
        "CR1003I,XA001C1,": ("malformed_key", 1),
        ",XA001C1": ("malformed_key", 1),
        "CR:1,XA001K1": ("bad_indicator", 1),
        "ZZ9999I,XA001K1": ("uncatalogued_indicator", 1),
        "CR1003I,XA001K1": ("not_city", 1),
        "CR1003I,XA00": ("not_city", 1),
        "CR1003I,XA009C1": ("unknown_place", 2),
        "CR1003I,XA001C1 ": ("unknown_place", 1),
    }
    series = [(key, {}) for key, (_, times) in expected.items() for _ in range(times)]
    raw = raw_tables(spark, [("CR1003I,XA001C1", {}), *series], [("EC1001I,XB001C1", {}), ("EC1001I,XB009C1", {})])
    rejected = Q.rejected_matrix_rows(raw.tourism_matrix, raw.labour_matrix, Warehouse(raw).dimension, raw.indicator_catalog)
    assert rows_of(Q.rejection_summary(rejected)) == sorted(
        [("tourism", key, reason, times) for key, (reason, times) in expected.items()] + [("labour", "EC1001I,XB009C1", "unknown_place", 1)],
        key=repr,
    )


def test_repeated_keys_tell_copies_from_revisions(spark):
    revised = [("CR1003I,XA001C1", {2010: "1 "}), ("CR1003I,XA001C1", {2010: "1 "}), ("CR1003I,XA001C1", {2010: "2 "})]
    copied = [("CR2010I,XA001C1", {2010: None})] * 2
    single = ("CR2011I,XA001C1", {2010: "1 "})
    got = Q.duplicate_matrix_keys(matrix(spark, [*revised, *copied, single]), matrix(spark, [single]))
    assert rows_of(got) == [("tourism", "CR1003I,XA001C1", 3, 2), ("tourism", "CR2010I,XA001C1", 2, 1)]


def test_register_profile(spark):
    places = [("XA001C1", "Alpha", "XA"), ("XA001C1", "Alpha ", "XA"), ("XA001C1", None, "XA")]
    places += [("XZ001K12", "Zeta", "XZ"), ("XA00", "Short", "XA"), ("XA001C1\n", "Break", "XA"), ("XA001F1", "Other level", "XA")]
    got = Q.register_profile(register(spark, places), countries(spark, [("XA", "XXA", "Aland", "Aland", "Alande", "Alandien")]))
    assert rows_of(got) == [
        ("XA00", 1, 1, None, False, True),
        ("XA001C1", 3, 2, "C", True, True),
        ("XA001C1\n", 1, 1, "C", False, True),
        ("XA001F1", 1, 1, "F", False, True),
        ("XZ001K12", 1, 1, "K", True, False),
    ]


def test_rollup_merges_namesakes_within_a_country(spark):
    assert rows_of(I.rollup_country_city(star(spark), 2010, 2018, "beds")) == [
        ("all", None, None, 46 / 3, 4),
        ("city", "X", "A", 20.0, 2),
        ("city", "X", "B", None, 1),
        ("city", "Y", "A", 6.0, 1),
        ("country", "X", None, 20.0, 3),
        ("country", "Y", None, 6.0, 1),
    ]


def test_cube_has_all_four_groupings(spark):
    assert rows_of(I.cube_country_year(star(spark), 2010, 2018, "beds")) == [
        (False, False, None, None, 4, 46),
        (False, True, None, 2010, 3, 16),
        (False, True, None, 2011, 1, 30),
        (True, False, "X", None, 3, 40),
        (True, False, "Y", None, 1, 6),
        (True, True, "X", 2010, 2, 10),
        (True, True, "X", 2011, 1, 30),
        (True, True, "Y", 2010, 1, 6),
    ]


def test_city_profile_pairs_rows_and_keeps_one_sided_years(spark):
    tourism = facts(spark, TOURISM, [(0, 2010, 1, 2, 3), (0, 2010, 4, 5, 6), (0, 2011, 7, 8, 9)])
    labour = facts(spark, LABOUR, [(0, 2010, *range(10, 19)), (1, 2010, *range(20, 29))])
    names = spark.createDataFrame([(0, "Alpha", "Aland"), (1, "Beta", "Bland")], "index_city INT, city_name STRING, country_name STRING")
    assert rows_of(I.city_profile(tourism, labour, names)) == [
        (0, 2010, "Alpha", "Aland", 1, 2, 3, *range(10, 19)),
        (0, 2010, "Alpha", "Aland", 4, 5, 6, *range(10, 19)),
        (0, 2011, "Alpha", "Aland", 7, 8, 9, *[None] * 9),
        (1, 2010, "Beta", "Bland", None, None, None, *range(20, 29)),
    ]


def test_fact_year_profile_skips_nulls(spark):
    tourism = facts(spark, TOURISM, [(0, 2010, 1, None, 3), (1, 2010, 4, None, None)])
    labour = facts(spark, LABOUR, [(0, 2012, *[7] * 9)])
    assert rows_of(Q.fact_year_profile(tourism, labour)) == sorted(
        [("labour", 2012, measure, 1, 1, 7, 7, 7.0) for measure in LABOUR.columns]
        + [("tourism", 2010, "cinema_seats", 2, 2, 1, 4, 2.5), ("tourism", 2010, "beds", 2, 0, None, None, None), ("tourism", 2010, "nights", 2, 1, 3, 3, 3.0)],
        key=repr,
    )


def test_repeated_series_multiply_fact_rows(spark):
    series = [("CR1003I", 1), ("CR2010I", 2), ("CR2011I", 3)]
    rows = [(f"{code},XA001C1", {2010: f"{n} ", 2011: "1 " if n == 0 else ": "}) for code, times in series for n in range(times)]
    rows += [(f"{code},XA002C1", {2010: "5 "}) for code, _ in series] + [("CR1003I,XB001C1", {2010: "5 "})] * 2
    wh = Warehouse(raw_tables(spark, rows))
    assert rows_of(wh.fact_row_counts(TOURISM)) == [(0, 2010, 6), (0, 2011, 1), (1, 2010, 1)]
    assert wh.facts(TOURISM).count() == 8
    assert rows_of(Q.repeated_fact_keys(wh.fact_row_counts(TOURISM), wh.fact_row_counts(LABOUR))) == [("tourism", 0, 2010, 6)]


def test_union_keeps_repeats_and_matches_by_position(spark):
    one, other = spark.createDataFrame([(1, "a")], "n INT, s STRING"), spark.createDataFrame([(1, "a"), (2, None)], "m INT, t STRING")
    both = union_all(one, other)
    assert both.columns == ["n", "s"] and rows_of(both) == [(1, "a"), (1, "a"), (2, None)]


def test_all_white_space_is_stripped(spark):
    cells = spark.createDataFrame([(" 5 7.9\te\n",), ("",), (None,)], "cell STRING")
    assert [r[0] for r in cells.select(strip_whitespace("cell")).collect()] == ["57.9e", "", None]
