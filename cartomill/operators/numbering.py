"""Consecutive row numbering without shuffling the table into a single partition."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cartomill.execution import materialize


def number_rows(
    df: DataFrame,
    name: str = "fid",
    *,
    order_by: Sequence[Column | str] = (),
    series: str | None = None,
) -> DataFrame:
    """Prepend a column of row numbers 1 to n, in arbitrary order unless ``order_by`` is given.

    ``series`` optionally names a low-cardinality string column; numbering restarts for each value.

    Per-partition row IDs are materialized first, so later task retries cannot change the numbers.
    Only one offset per partition and series is collected to the driver.
    """
    series_key = col(series) if series else lit("")
    if order_by:
        df = df.repartitionByRange(series_key, *order_by)
    if order_by or series:
        df = df.sortWithinPartitions(series_key, *order_by)
    id_columns = {
        "_task": spark_partition_id(),
        "_count": monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(id_columns))
    stats = (
        indexed.groupBy("_task", series_key).agg(F.min("_count"), count("*")).collect()
    )

    n_partitions = max((row["_task"] + 1 for row in stats), default=0)
    running_counts = Counter()
    offsets = defaultdict(lambda: [0] * n_partitions)
    for partition_id, series_value, first_id, n_rows in sorted(stats):
        offsets[series_value][partition_id] = (
            running_counts[series_value] + 1 - first_id
        )
        running_counts[series_value] += n_rows
    offset_map = from_json(lit(json.dumps(offsets)), "map<string,array<bigint>>")
    row_number = offset_map[series_key][col("_task")] + col("_count")
    return indexed.select(row_number.alias(name), *df.columns)
