from pyspark.sql import functions as F

from metrostar.operators.numbering import dense_index
from metrostar.plans.dimensions import build_city_dimension, build_indicator_dimension, upsert_city_dimension
from metrostar.sources.raw import read_space_delimited

from .helpers import catalog, countries, register

NATIONS = [("XA", "XXA", "Aland", "Aland", "Alande", "Alandien")]


def test_only_listed_cities_remain(spark):
    places = register(
        spark, [("XA001C1", "Alpha", "XA"), ("XA001L1", "Alpha", "XA"), ("XA", "Aland", "XA"), ("ZZ001C1", "Zed", "ZZ")]
    )
    dim = build_city_dimension(places, countries(spark, NATIONS)).collect()
    assert [(r.city_code, r.index_city, r.country_name, r.country_map_code) for r in dim] == [
        ("XA001C1", 0, "Aland", "XXA")
    ]


def test_keys_do_not_depend_on_partitioning(spark):
    # Invented codes, in no order, with repeats, a lower-case code and a NULL name.
    rows = [(f"XA{i:03d}C{v}", f"N{i % 7}", "XA") for i in range(300, 0, -1) for v in (1, 2)]
    rows += [("XA005C1", "Another", "XA"), ("xa006C1", "Lower", "XA"), ("XA007C1", None, "XA")]
    nations = countries(spark, NATIONS)
    one = build_city_dimension(register(spark, rows).coalesce(1), nations)
    four = build_city_dimension(register(spark, rows).repartition(4), nations)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in four.collect())
    assert a == b
    keys = [r[4] for r in a]
    assert len(set(keys)) == len(keys)
    by_key = [r[2] for r in sorted(a, key=lambda r: r[4])]
    assert by_key == sorted(by_key)
    names = {r[2]: r[3] for r in a}
    assert names["XA005C1"] == "Another"


def test_dense_index_matches_sorted_positions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        df = spark.createDataFrame([(f"k{i:05d}",) for i in range(997, 0, -3)], "k STRING").repartition(7)
        out = dense_index(df, "k", "i", offset=10).orderBy("k").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r.i for r in out] == list(range(10, 10 + len(out)))


def test_dense_index_stable_when_input_order_changes(spark):
    # The input is shuffled anew on every evaluation and carries a column that
    # one branch prunes; keys must still be unique and follow the order.
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        base = spark.range(0, 20000, numPartitions=16).select(
            F.format_string("c%06d", (F.col("id") * 7919) % 5003).alias("k"), F.col("id")
        )
        df = base.groupBy("k").agg(F.min("id").alias("first_id"))
        out = dense_index(df, "k", "i").select("k", "i").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r.i for r in out) == list(range(5003))
    assert [r.k for r in sorted(out, key=lambda r: r.i)] == sorted(r.k for r in out)


def test_indicator_numbering(spark):
    dim = build_indicator_dimension(catalog(spark, ["CR2010I", "CR1003I", "EC1001I"])).orderBy("index_variable")
    assert [(r.variable_code, r.index_variable) for r in dim.collect()] == [
        ("CR1003I", 0),
        ("CR2010I", 1),
        ("EC1001I", 2),
    ]


def test_shifted_country_row(spark, scratch):
    path = f"{scratch}/countries.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Code ThreeCode Country English French German\n")
        fh.write("XA XXA Terra Nova New Land Terre Neuve Neuland\n")
        fh.write("XB XXB Bland Bland Blande Blandien\n")
    df = read_space_delimited(spark, path)
    rows = {r.Code: r for r in df.collect()}
    assert rows["XA"].English == "Nova"
    assert rows["XA"].ThreeCode == "XXA"
    assert rows["XB"].English == "Bland"


def test_upsert_keeps_old_keys(spark):
    nations = countries(spark, NATIONS + [("XB", "XXB", "Bland", "Bland", "Blande", "Blandien")])
    old = build_city_dimension(register(spark, [("XA002C1", "B", "XA"), ("XA009C1", "Z", "XA")]), nations)
    new_register = register(
        spark, [("XA001C1", "A", "XA"), ("XA002C1", "B", "XA"), ("XA009C1", "Z", "XA"), ("XB001C1", "C", "XB"), ("QQ001C1", "Q", "QQ")]
    )
    up = {r.city_code: r.index_city for r in upsert_city_dimension(old, new_register, nations).collect()}
    assert up == {"XA002C1": 0, "XA009C1": 1, "XA001C1": 2, "XB001C1": 3}
