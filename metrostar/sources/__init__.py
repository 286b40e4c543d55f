"""Readers for the raw inputs and the versioned Parquet table store."""

from metrostar.sources.raw import (
    MATRIX_KEY,
    RawTables,
    canonical_matrix,
    load_delimited_sources,
    load_source_dir,
    read_code_list,
    read_space_delimited,
    read_wide_matrix,
    year_columns,
)

__all__ = [
    "MATRIX_KEY",
    "RawTables",
    "canonical_matrix",
    "load_delimited_sources",
    "load_source_dir",
    "read_code_list",
    "read_space_delimited",
    "read_wide_matrix",
    "year_columns",
]
