"""Session settings that limit the work done per task. No limit ever drops a row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    name: str
    default: int
    minimum: int = 1

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's Spark session, or the default."""
        value = int(df.sparkSession.conf.get(self.name, str(self.default)))
        if value < self.minimum:
            raise ValueError(
                f"{self.name} must be at least {self.minimum}, not {value}"
            )
        return value


# Initial grid cell size, in metres, for spatial joins and clustering.
JOIN_CELL_SIZE = Setting("spark.cartomill.joinCellSize", 512)
CLUSTER_CELL_SIZE = Setting("spark.cartomill.clusterCellSize", 1024)

# Smallest grid cell size, in metres, used to find the nearest line to a point.
NEAREST_CELL_SIZE = Setting("spark.cartomill.nearestCellSize", 128)

# A cell with more geometries than this is subdivided, or sliced if its geometries overlap.
CELL_CAPACITY = Setting("spark.cartomill.cellCapacity", 2_500)

# A geometry is not replicated in full if its copies across all cells would exceed this many bytes.
MAX_REPLICATED_BYTES = Setting("spark.cartomill.copiedBytes", 1 << 20)

# Maximum bytes and geometries unioned per task; larger groups use a multi-level union.
UNION_BYTES = Setting("spark.cartomill.unionBytes", 32 << 20)
UNION_FAN_IN = Setting("spark.cartomill.unionFanIn", 2_500, minimum=4)

# Groups above this byte threshold are unioned in tiles of this size in metres, then stitched.
UNSTITCHED_BYTES = Setting("spark.cartomill.unsewnBytes", 4 << 20)
STITCH_TILE_SIZE = Setting("spark.cartomill.sewnTileSize", 256)

# Maximum number of points simplified per task for a line that is split into chunks.
SPAN_POINTS = Setting("spark.cartomill.spanPoints", 500_000, minimum=3)

# A graph is contracted by joins until it has at most this many edges.
LOCAL_GRAPH_EDGES = Setting("spark.cartomill.localGraphEdges", 500_000, minimum=0)

# A cluster with more geometry bytes than this is generalized tile by tile.
UNTILED_CLUSTER_BYTES = Setting("spark.cartomill.untiledClusterBytes", 2 << 20)
TILE_SIZE = Setting("spark.cartomill.tileSize", 2048)

# Broadcast threshold, in rows, for key tables with a known row count.
BROADCAST_ROWS = Setting("spark.cartomill.broadcastRows", 500_000, minimum=0)

# Target split size, in bytes, for reading extract files.
EXTRACT_SPLIT_BYTES = Setting("spark.cartomill.extractSplitBytes", 8 << 20)

# Target number of rows per shard for tables that are looked up by key.
SHARD_ROWS = Setting("spark.cartomill.shardRows", 500_000)

# At this many change sets, a stored table compacts them into one, or into the base table if large.
MAX_CHANGE_SETS = Setting("spark.cartomill.maxChangeSets", 16)
