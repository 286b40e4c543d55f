from decimal import Decimal

from metrostar.operators.reshape import MATRIX_YEARS
from metrostar.plans import quality as Q
from metrostar.plans.warehouse import Warehouse

from .helpers import raw_tables

ODD_TEXTS = ['a, "b"', " outer ", "two\nlines", "two\r\nlines", "", None, "é 語", '"', "back\\slash", "\\", "#note", "'", "tab\t", "\\N", "null"]


def test_misspelt_keys_are_recovered(spark):
    # Invented misspellings.
    places = [("XA001C1", "Alpha", "XA"), ("xa002C1", "Beta", "XA"), ("XA 003C1 ", "Gamma", "XA"), ("ZZ001C1", "Omega", None), ("XA004L1", "Area", "XA")]
    keys = ["CR2010I;XA001C1", "CR2010I, xa001c1", "CR2010I,XA001C1", "cr2011i,XA002C1", "CR2010I,XA003C1", "CR2010I,ZZ001C1", "CR2010I,XA004L1", "XX,XA001C1", "CR2010I"]
    raw = raw_tables(spark, [(key, {2010: "1 ", 2011: "2 "}) for key in [*keys, keys[0]]], [], places)
    dimension = Warehouse(raw).dimension
    rejected = Q.rejected_matrix_rows(raw.tourism_matrix, raw.labour_matrix, dimension, raw.indicator_catalog)
    recovered = Q.recoverable_rows(rejected, raw.city_register, raw.country_list, raw.indicator_catalog)
    report = Q.recovery_report(recovered, rejected, Q.tagged_matrices(raw.tourism_matrix, raw.labour_matrix))
    assert sorted((r.key, r.variable, r.city_code, r.rows, r.observations, r.in_use) for r in report.collect()) == [
        ("CR2010I, xa001c1", "CR2010I", "XA001C1", 1, 2, True),
        ("CR2010I,XA003C1", "CR2010I", "XA003C1", 1, 2, False),
        ("CR2010I;XA001C1", "CR2010I", "XA001C1", 2, 4, True),
        ("cr2011i,XA002C1", "CR2011I", "XA002C1", 1, 2, False),
    ]
    assert len(MATRIX_YEARS) == len([c for c in recovered.columns if c.startswith("y")])
