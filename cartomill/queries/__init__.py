"""Predefined queries. Each takes a SparkSession and the directory of the raw tables.

Queries whose jobs write tables use a fresh scratch store and read their results from it. To persist
the tables, run the job directly from ``plans``, ``streaming`` or the command line.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Read a bundled ``.sql`` file. These express some of the queries in plain DuckDB SQL."""
    return files(__name__).joinpath(f"{name}.sql").read_text()
