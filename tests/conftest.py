import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartomill import Store, prepare, settings, with_srid
from cartomill.sources.tables import TABLES
from tests.dataset import Dataset
from tests.odd_rows import EDGE_CASE_ROWS
from tests.planar import Shape


def to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    values = ([v.wkb() if isinstance(v, Shape) else v for v in row] for row in rows)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, r, strict=True)) for r in values], arrow_schema
    )


@pytest.fixture(scope="session")
def spark():
    # Disable the JVM's optimizing JIT compiler, which doesn't pay off for thousands of tiny jobs.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return prepare(session)


@pytest.fixture(scope="session")
def data(spark, tmp_path_factory):
    """Return a dataset of the sample tables plus synthetic edge-case rows."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    data_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = to_arrow_table(TABLES[name].schema, rows)
        sample = (
            pq.read_table(sample_dir / f"{name}.parquet")
            .select(edge_cases.column_names)
            .cast(edge_cases.schema)
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), data_dir / f"{name}.parquet"
        )
    return Dataset(spark, str(data_dir))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples, serializing shapes as WKB."""
    return lambda schema, rows: spark.createDataFrame(to_arrow_table(schema, rows))


@pytest.fixture(scope="session")
def layer(table):
    """Return a factory that builds a layer from a mapping of fid to shape."""

    def make_layer(shapes, srid=32633):
        return with_srid(table("fid bigint, geom binary", shapes.items()), srid)

    return make_layer


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for setting, value in overrides.items():
            name = setting.name if isinstance(setting, settings.Setting) else setting
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
