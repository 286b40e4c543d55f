import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from metrostar.plans import quality as Q
from metrostar.plans.warehouse import Warehouse

from .helpers import TOURISM_CODES, matrix, raw_tables


def test_every_cell_has_one_fate(spark):
    full = [(f"{code},XA001C1", {2010: "1 ", 2011: "2 "}) for code in TOURISM_CODES]
    raw = raw_tables(
        spark,
        [*full, full[0], ("CR2010I,XA002C1", {2010: "1 "}), ("EC1001I,XA001C1", {2010: "1 "}), ("CR2010I", {2010: "1 "}), ("ZZ,XA001C1", {2010: "1 "})],
        [("EC1001I:,XA001C1", {2010: "1 "})],
    )
    wh = Warehouse(raw)
    found = Q.reconcile_warehouse_load(raw.tourism_matrix, raw.labour_matrix, wh.dimension, raw.indicator_catalog)
    by_fate = {r.fate: r.cells for r in found.groupBy("fate").agg(F.sum("cells").alias("cells")).collect()}
    assert by_fate == {
        "loaded": 8,
        "incomplete_city_year": 1,
        "unused_indicator": 1,
        "unknown_city": 1,
        "uncatalogued_indicator": 1,
        "bad_indicator": 1,
    }
