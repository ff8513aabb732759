"""Compiles the Java UDFs in ``java/`` and registers them as ``geo_*`` SQL functions.

They delegate to JTS, which ships with Spark, and run inside whole-stage code generation, so
geometries are never serialized to a Python worker.
"""

from __future__ import annotations

import hashlib
import os
import subprocess
from pathlib import Path

from pyspark.find_spark_home import _find_spark_home
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, lit

from cartomill.files import FileSystemClient

JAR_SETTING = "spark.cartomill.jar"

_JAVA_SOURCE_DIR = Path(__file__).with_name("java")
_CLASSPATH_JAR_PATTERNS = (
    "jts-core-*.jar",
    "spark-sql-api_*.jar",
    "scala-library-*.jar",
)

_XY_TYPE = "struct<x:double,y:double>"
_NEAREST_POINT_TYPE = "struct<x:double,y:double,distance:double,normal_x:double,normal_y:double,inside:boolean>"
_SPANS_TYPE = "array<struct<start:double,end:double>>"
_EVENTS_TYPE = "array<struct<side:int,at:double,change:int>>"
CELL_TYPE = "struct<size:bigint,x:bigint,y:bigint>"
PLACEMENT_TYPE = "struct<x:double,y:double,cost:double,over_line:boolean>"

# SQL function name without the geo_ prefix -> (Java class, return type).
_FUNCTIONS = {
    "from_text": ("Build$FromText", "binary"),
    "as_text": ("Build$AsText", "string"),
    "point": ("Build$Point", "binary"),
    "box": ("Build$Box", "binary"),
    "line": ("Build$Line", "binary"),
    "multi_line": ("Build$MultiLine", "binary"),
    "collect": ("Build$Collect", "binary"),
    "enclose": ("Build$Enclose", "struct<geom:binary,reason:string>"),
    "parts": ("Build$Parts", "array<binary>"),
    "rings": ("Build$Rings", "array<binary>"),
    "vertices": ("Build$Vertices", f"array<{_XY_TYPE}>"),
    "first_vertex": ("Build$FirstVertex", _XY_TYPE),
    "defect": ("Measure$Defect", "string"),
    "type_name": ("Measure$TypeName", "string"),
    "bbox": ("Measure$Bbox", "struct<xmin:double,ymin:double,xmax:double,ymax:double>"),
    "area": ("Measure$Area", "double"),
    "length": ("Measure$Length", "double"),
    "perimeter": ("Measure$Perimeter", "double"),
    "n_points": ("Measure$PointCount", "int"),
    "n_parts": ("Measure$PartCount", "int"),
    "n_holes": ("Measure$HoleCount", "int"),
    "is_clockwise": ("Measure$IsClockwise", "boolean"),
    "centroid": ("Measure$Centroid", _XY_TYPE),
    "smallest_rectangle": (
        "Measure$SmallestRectangle",
        "struct<azimuth:double,along:double,across:double,x:double,y:double>",
    ),
    "largest_circle": (
        "Measure$LargestCircle",
        "struct<radius:double,x:double,y:double>",
    ),
    "simplify_by_distance": ("Simplify$ByDistance", "binary"),
    "vanishing_tolerances": ("Simplify$VanishingTolerances", "array<double>"),
    "simplify_by_area": ("Simplify$ByArea", "binary"),
    "sieve": ("Simplify$Sieve", "binary"),
    "canonical": ("Simplify$Canonical", "binary"),
    "steady": ("Simplify$Steady", "binary"),
    "offset": ("Reshape$Offset", "binary"),
    "footprint_within": ("Reshape$FootprintWithin", "binary"),
    "union": ("Reshape$Union", "binary"),
    "intersection": ("Reshape$Intersection", "binary"),
    "difference": ("Reshape$Difference", "binary"),
    "claimed_ground": ("Reshape$ClaimedGround", "binary"),
    "hull": ("Reshape$Hull", "binary"),
    "translate": ("Reshape$Translate", "binary"),
    "rotate": ("Reshape$Rotate", "binary"),
    "is_within": ("Relate$IsWithin", "boolean"),
    "distance": ("Relate$Gap", "double"),
    "contact": ("Relate$Contact", "string"),
    "nearest_on_outline": ("Relate$NearestOnOutline", f"array<{_NEAREST_POINT_TYPE}>"),
    "covering_cells": ("Cells$Covering", f"array<{CELL_TYPE}>"),
    "tiles": ("Cells$Tiles", f"array<struct<cell:{CELL_TYPE},piece:binary>>"),
    "local_parts": ("Cells$LocalParts", f"array<struct<cell:{CELL_TYPE},part:binary>>"),
    "count_near": ("Cells$CountNear", "array<bigint>"),
    "meet_in_cell": ("Cells$MeetIn", "boolean"),
    "curve_position": ("Cells$CurvePosition", "bigint"),
    "link_shapes": ("Cells$LinkShapes", "array<bigint>"),
    "link_edges": ("Cells$LinkEdges", "array<struct<node:bigint,component:bigint>>"),
    "dominance_sums": ("Cells$DominanceSums", "array<bigint>"),
    "open_at_border": (
        "Seams$Open",
        f"struct<strands:array<binary>,events:{_EVENTS_TYPE}>",
    ),
    "close_rings": ("Seams$CloseRings", "array<binary>"),
    "polygon_of": ("Seams$PolygonOf", "binary"),
    "blocked_moves": ("Moves$Blocked", "binary"),
    "first_free_move": ("Moves$FirstFree", "int"),
    "encounter": (
        "Moves$Encounter",
        f"struct<touches:boolean,crossings:array<double>,spans:{_SPANS_TYPE}>",
    ),
    "auction": ("Auction", f"array<{PLACEMENT_TYPE}>"),
}


def call(name: str, *args: Column | str | float) -> Column:
    """Call a ``geo_*`` function, treating strings as column names and numbers as double literals."""
    columns = [
        arg if isinstance(arg, Column | str) else lit(float(arg)) for arg in args
    ]
    return call_function(f"geo_{name}", *columns)


def register(spark: SparkSession, jar_dir: str) -> str:
    """Register the UDFs in a running session and return the path of their JAR.

    The JAR is built once per source version and cached in ``jar_dir``. On a machine without a JDK,
    set ``spark.cartomill.jar`` to a prebuilt JAR instead.
    """
    jar_path = spark.conf.get(JAR_SETTING, None) or _get_or_build_jar(
        FileSystemClient(spark), jar_dir
    )
    spark.sql(f'ADD JAR "{jar_path}"')
    for name, (java_class, return_type) in _FUNCTIONS.items():
        spark.udf.registerJavaFunction(
            f"geo_{name}", f"cartomill.{java_class}", return_type
        )
    return jar_path


def build_jar() -> bytes:
    """Compile the Java sources against Spark's bundled JARs and return the resulting JAR's bytes."""
    spark_jars_dir = Path(_find_spark_home(), "jars")
    classpath = os.pathsep.join(
        str(jar)
        for pattern in _CLASSPATH_JAR_PATTERNS
        for jar in spark_jars_dir.glob(pattern)
    )
    java = (
        Path(os.environ["JAVA_HOME"], "bin", "java")
        if "JAVA_HOME" in os.environ
        else "java"
    )
    command = [
        java,
        "-Xlog:disable",
        _JAVA_SOURCE_DIR / "BuildJar.java",
        classpath,
        *_list_java_sources(),
    ]
    result = subprocess.run(command, capture_output=True, check=False)
    if result.returncode:
        raise RuntimeError(
            f"Could not compile the geometry functions. Install a JDK or set {JAR_SETTING}.\n"
            + result.stderr.decode(errors="replace")
        )
    return result.stdout


def _get_or_build_jar(fs: FileSystemClient, jar_dir: str) -> str:
    source_hash = hashlib.sha256(
        b"".join(source.read_bytes() for source in _list_java_sources())
    ).hexdigest()
    jar_path = f"{jar_dir}/cartomill-{source_hash[:16]}.jar"
    if not fs.exists(jar_path):
        fs.publish(jar_path, build_jar())
    return jar_path


def _list_java_sources() -> list[Path]:
    return sorted(_JAVA_SOURCE_DIR.glob("cartomill/*.java"))
