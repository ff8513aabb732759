"""Helpers for materializing intermediate results, broadcast joins and concurrent job branches."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, broadcast, count, explode, xxhash64

from cartomill import settings
from cartomill.files import FileSystemClient, ManagedDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
MAX_PARALLEL_BRANCHES = 9

_steps_dir: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to every executor.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartomill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def get_application_dir(spark: SparkSession) -> str:
    """Return the checkpoint subdirectory that holds this application's intermediate results."""
    return f"{get_checkpoint_dir(spark)}/cartomill/{spark.sparkContext.applicationId}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the application directory and return its qualified path."""
    fs = FileSystemClient(spark)
    scratch_dir = f"{get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs.make_folder(scratch_dir)
    return fs.qualified(scratch_dir)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Write results materialized in this context to a temporary directory that is deleted on exit.

    DataFrames that depend on those results must not be used afterwards. Stored tables persist.
    """
    temp_dir = ManagedDirectory(
        FileSystemClient(spark), get_application_dir(spark), "steps"
    )
    token = _steps_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _steps_dir.reset(token)
        temp_dir.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, optionally in another session.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, a Parquet table
    supports column pruning downstream and gives the optimizer accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = f"{_steps_dir.get() or get_application_dir(spark)}/step-{uuid.uuid4().hex}"
    rows.write.option(SUCCESS_MARKER, False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **totals)
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def force_evaluation(rows: DataFrame) -> None:
    """Write a DataFrame to the ``noop`` sink to trigger its validations and side effects."""
    rows.write.save(format="noop", mode="append")


def count_rows(rows: DataFrame) -> int:
    """Count rows without the final aggregation stage that ``rows.count()`` requires."""
    observed_df, observation = observe_metrics(rows.select(), n_rows=count("*"))
    force_evaluation(observed_df)
    return observation.get["n_rows"]


def observe_metrics(rows: DataFrame, **totals: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to a DataFrame, readable from the observation after a write."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in totals.items())
        ),
        observation,
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``n_rows`` is within the limit; a larger one is shuffled."""
    return broadcast(df) if n_rows <= settings.BROADCAST_ROWS.of(df) else df


def materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame of join keys, adding a broadcast hint if small."""
    return broadcast_if_small(*materialize_with_count(keys_df))


def materialize_sparse_keys(keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a key set that is usually small or empty, and return it with its row count.

    Unlike ``materialize_keys``, this avoids a table write by collecting the keys to the driver
    when they fit within the broadcast limit.
    """
    broadcast_limit = settings.BROADCAST_ROWS.of(keys_df)
    arrow_table = keys_df.limit(broadcast_limit + 1).toArrow()
    if arrow_table.num_rows > broadcast_limit:
        return materialize_with_count(keys_df)
    return (
        broadcast(keys_df.sparkSession.createDataFrame(arrow_table, keys_df.schema)),
        arrow_table.num_rows,
    )


def row_hash(rows: DataFrame) -> Column:
    """Hash each row's non-map columns, for salts that are deterministic across task retries."""
    return xxhash64(
        *(name for name, data_type in rows.dtypes if "map<" not in data_type)
    )


def repartition_by_key(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by key with a fixed count, so AQE won't coalesce small, CPU-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Catalyst inlines an ordinary expression into every downstream filter on it and pushes that
    filter below any repartitioning. It does neither with the output of a generator.
    """
    return explode(array(expr))


def run_parallel(spark: SparkSession, *branches: Callable[[], Result]) -> list[Result]:
    """Run independent branches of a job concurrently, so that small ones share the cluster."""
    with ThreadPoolExecutor(MAX_PARALLEL_BRANCHES) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(branch))
            for branch in branches
        ]
        return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_parallel(spark, *(partial(func, item) for item in items))
