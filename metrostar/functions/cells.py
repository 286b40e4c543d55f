"""Scalar column expressions.

Every function returns a native Spark ``Column``, so the expressions stay in
whole-stage generated code; none of them is a Python UDF. They are safe under
ANSI mode: malformed text gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type of a parsed cell: up to 32 integer and 6 fraction digits.
EXACT_DECIMAL = "decimal(38,6)"

# A number before the flag: optional minus, digits, optional 1-6 decimals.
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_part(key: Column | str, index: int) -> Column:
    """Element ``index`` of the packed key split at every comma.

    Element 0 is the indicator code and element 1 the place code. A missing
    element is NULL; nothing is trimmed, so ``'CR2010I,'`` has place ``''``.
    """
    return F.get(F.split(_col(key), ",", -1), index)


def country_prefix(code: Column | str) -> Column:
    """The first two characters of a place code: its country."""
    return F.substring(_col(code), 1, 2)


def place_level(code: Column | str) -> Column:
    """The 6th character of a place code (C city, K greater city, L urban
    area); NULL when the code is shorter."""
    c = _col(code)
    return F.when(F.length(c) >= 6, F.substring(c, 6, 1))


def is_city_code(code: Column | str) -> Column:
    """True when the 6th character of the code is an upper-case ``C``."""
    return F.substring(_col(code), 6, 1) == F.lit("C")


def is_observed(cell: Column | str) -> Column:
    """A cell holds an observation when it is not NULL and has no ``:``
    missing-value marker. A cell holding a flag alone is observed."""
    c = _col(cell)
    return c.isNotNull() & ~c.contains(":")


def strip_whitespace(cell: Column | str) -> Column:
    """Removes every whitespace character from a cell."""
    return F.regexp_replace(_col(cell), r"\s+", "")


def cell_digits(cell: Column | str) -> Column:
    """The cell with every non-digit removed: flags, spaces, the sign and the
    decimal point all go, so ``'57.9 e'`` becomes ``'579'`` and ``'-3.25 '``
    becomes ``'325'``. This loses the scale and the sign of the number; see
    :func:`cell_number` for the exact parse."""
    return F.regexp_replace(_col(cell), r"[^0-9]", "")


def tourism_value(digits: Column | str) -> Column:
    """Tourism rule: the digit string read as an integer; NULL when it is
    empty or beyond the 32-bit range."""
    return _col(digits).try_cast("int")


def labour_value(digits: Column | str) -> Column:
    """Labour rule: the digit string read as a number, divided by ten and
    truncated toward zero; NULL when empty or beyond the 32-bit range.

    Integer division by ten of a non-negative digit string is that string
    without its last digit, which keeps the result exact for any length.
    """
    d = _col(digits)
    n = F.length(d)
    return (
        F.when(n == 0, F.lit(None).cast("int"))
        .when(n == 1, F.lit(0))
        .otherwise(F.substr(d, F.lit(1), n - 1).try_cast("int"))
    )


def cell_number(cell: Column | str) -> Column:
    """Exact signed decimal of a cell: the text before its first space (the
    whole cell without one) when it is an optional ``-``, digits and up to
    six decimals; NULL otherwise or beyond 32 integer digits."""
    text = F.substring_index(_col(cell), " ", 1)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(EXACT_DECIMAL))


def cell_flag(cell: Column | str, empty_as_null: bool = True) -> Column:
    """Flag letters of a cell: the text after its first space with spaces
    removed. With ``empty_as_null`` a missing flag is NULL, else ``''``."""
    c = _col(cell)
    pos = F.instr(c, " ")
    after = F.when(pos > 0, F.substr(c, pos + 1, F.length(c))).otherwise(F.lit(""))
    flag = F.regexp_replace(after, " ", "")
    if empty_as_null:
        return F.when(flag != "", flag)
    return flag
