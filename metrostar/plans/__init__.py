"""Warehouse build and query plans."""
