"""Test helpers that load raw tables and query results as plain Python objects."""

from __future__ import annotations

from functools import cache, cached_property
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from cartomill.queries.storage import layer_validation
from tests import planar
from tests.plain_import import ELEMENT_TYPES, ReferenceImport


def to_rows(table):
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def index_by_key(rows, *key):
    """Index rows by key, asserting that the key is unique."""
    by_key = {attrgetter(*key)(row): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


class Dataset:
    def __init__(self, spark, data_dir):
        self.spark, self.folder = spark, data_dir
        self.rows, self.shapes, self.clusters = map(
            cache, (self._rows, self._shapes, self._clusters)
        )
        self.run = cache(self._run)

    def result(self, query, *key):
        return index_by_key(self.run(query), *key)

    @cached_property
    def world(self):
        return ReferenceImport(*(self.rows(f"osm_{name}s") for name in ELEMENT_TYPES))

    def stacked(self, *names):
        """Return the valid shapes of the given layers, keyed by (layer, fid)."""
        return {
            (name, fid): shape
            for name in names
            for fid, shape in self.shapes(name).items()
        }

    def _run(self, query):
        return to_rows(query(self.spark, self.folder).toArrow())

    def _rows(self, name):
        return to_rows(pq.read_table(f"{self.folder}/{name}.parquet"))

    def _shapes(self, name):
        invalid_features = self.result(layer_validation, "layer", "fid")
        valid_rows = (
            row for row in self.rows(name) if (name, row.fid) not in invalid_features
        )
        return {row.fid: planar.Shape.read(row.geom) for row in valid_rows}

    def _clusters(self, name, gap=0):
        return planar.clusters(self.shapes(name), gap)
