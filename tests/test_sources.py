from pyspark.sql import functions as F

from metrostar.operators.reshape import MATRIX_YEARS
from metrostar.plans.topics import TOURISM
from metrostar.plans.warehouse import Warehouse
from metrostar.sources.raw import RawTables, read_code_list, read_wide_matrix

from .helpers import raw_tables

FACTS = "index_city INT, v INT, year INT"


def test_tsv_matrix_round_trip(spark, scratch):
    path = f"{scratch}/matrix.tsv"
    header = "indic_ur,cities\\time\t" + "\t".join(f"{y} " for y in MATRIX_YEARS)
    lines = [header]
    for code in TOURISM.measures:
        cells = {2012: "57.9 e", 2011: "60 ", 2010: ": "}
        lines.append(f"{code},XA001C1\t" + "\t".join(cells.get(y, ": ") for y in MATRIX_YEARS))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    wide = read_wide_matrix(spark, path, fmt="tsv")
    assert wide.columns[0] == "indic_ur_cities"
    assert wide.columns[1:] == [f"y{y}" for y in MATRIX_YEARS]
    assert wide.filter(F.col("y2012") == "57.9 e").count() == 3
    base = raw_tables(spark, [])
    raw = RawTables(wide, base.labour_matrix, base.city_register, base.country_list, base.indicator_catalog)
    facts = sorted(tuple(r) for r in Warehouse(raw).facts(TOURISM).select("year", *TOURISM.columns).collect())
    assert facts == [(2011, 60, 60, 60), (2012, 579, 579, 579)]


def test_quoted_csv_code_list(spark, scratch):
    path = f"{scratch}/catalog.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('CODE,LABEL,NOMINATOR,DENOMINATOR,\n"CR2010I","Beds, total  ",CR4120V*1000,,\n')
    df = read_code_list(spark, path, ["indicator_code", "label", "nominator", "denominator", "remark"], fmt="csv")
    row = df.collect()[0]
    assert row.indicator_code == "CR2010I"
    assert row.label == "Beds, total  "


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def test_quoted_name_with_quote_and_comma(spark, scratch):
    path = f"{scratch}/register.csv"
    names = [("XA001C1", 'The "Big" One, a', "XA"), ("XA002C1", " padded ", None)]
    spark.createDataFrame(names, "a STRING, b STRING, c STRING").write.option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
    assert sorted(tuple(r) for r in read_code_list(spark, path, ["a", "b", "c"], fmt="csv").collect()) == names


def test_stored_warehouse_answers_like_a_fresh_build(spark, scratch):
    from metrostar.plans.warehouse import StoredWarehouse, build_warehouse

    rows = lambda years: [(f"{code},XA001C1", {y: f"{y - 2000} " for y in years}) for code in TOURISM.measures]
    build_warehouse(spark, raw_tables(spark, rows([2009, 2010, 2011])), f"{scratch}/wh")
    build_warehouse(spark, raw_tables(spark, rows([2010, 2011])), f"{scratch}/wh")
    fresh = Warehouse(raw_tables(spark, rows([2010, 2011]))).star(TOURISM)
    stored = StoredWarehouse(spark, f"{scratch}/wh").star(TOURISM)
    columns = ["city_name", "country_name", "year", *TOURISM.columns]
    assert sorted(map(tuple, stored.select(*columns).collect())) == sorted(map(tuple, fresh.select(*columns).collect()))
    assert {r["year"] for r in stored.collect()} == {2010, 2011}
