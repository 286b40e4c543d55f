"""Column expressions for packed keys, place codes and matrix cells."""

from metrostar.functions.cells import (
    cell_digits,
    cell_flag,
    cell_number,
    country_prefix,
    is_city_code,
    is_observed,
    key_part,
    labour_value,
    place_level,
    strip_whitespace,
    tourism_value,
)

__all__ = [
    "cell_digits",
    "cell_flag",
    "cell_number",
    "country_prefix",
    "is_city_code",
    "is_observed",
    "key_part",
    "labour_value",
    "place_level",
    "strip_whitespace",
    "tourism_value",
]
