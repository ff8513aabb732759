"""Readers for raw tables, extract files and EWKT geometries, plus layer storage."""
