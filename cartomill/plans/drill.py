"""Fault injection: fail a job just before a commit to verify that it recovers on restart."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cartomill.sources.store import Commit, Store


class Stopped(RuntimeError):
    """Raised to simulate a job failure."""


class FaultInjectingStore(Store):
    """A store that fails after writing a given table version's files, before committing them."""

    def __init__(self, spark: SparkSession, folder: str, table: str, version: int = 1):
        super().__init__(spark, folder)
        self._stop_at = (table, version)

    def _commit(self, name: str, commit: Commit) -> Commit:
        if (name, commit.version) == self._stop_at:
            raise Stopped(f"Stopped while writing {name}")
        return super()._commit(name, commit)
