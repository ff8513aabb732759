"""Run the library's jobs: python -m cartomill JOB SOURCE TARGET [options]."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from cartomill.execution import temporary_steps
from cartomill.files import FileSystemClient
from cartomill.functions.jvm import build_jar
from cartomill.layer import with_srid
from cartomill.operators.buildings import DEFAULT_BUILDING_PARAMS
from cartomill.operators.clearing import DEFAULT_CLEARING_RULE
from cartomill.operators.displacement import GUIDEPOST_RULE, LINE_VERTEX_RULE
from cartomill.operators.land_cover import BUILT_UP_PARAMS, LAND_COVER_PARAMS
from cartomill.operators.placement import SQUARE_SYMBOLS
from cartomill.operators.stretches import POWER_LINE_RULE
from cartomill.operators.validation import filter_valid
from cartomill.plans import (
    displace,
    generalize,
    intake,
    land_cover_map,
    map_build,
    osm_import,
    refresh,
    sheets,
    traffic,
)
from cartomill.sources import tables
from cartomill.sources.ewkt import AREA_TYPES
from cartomill.sources.store import Store
from cartomill.sources.tables import DISPLACEMENT_SRID, MAP_SRID
from cartomill.streaming import edits, features
from cartomill.streaming.runner import CATCH_UP, Trigger, read_arrivals

Job = Callable[[Namespace, Store], None]
Recipe = TypeVar("Recipe")

# A stream stops once it has caught up, unless a trigger interval is set, e.g. --every "1 minute".
_STREAM_OPTIONS = {"every": "", "files_per_batch": 100}

_LAND_COVER_OPTIONS = {
    name: value
    for name, value in asdict(LAND_COVER_PARAMS).items()
    if name != "corners"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run one job in the session that ``spark-submit`` provides."""
    options = _build_parser().parse_args(argv)
    if options.job == "build-jar":
        with Path(options.jar).open("xb") as jar_file:
            jar_file.write(build_jar())
        return
    spark = (
        SparkSession.builder.appName(f"cartomill {options.job}")
        # Capturing the Python call site costs many JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false").getOrCreate()
    )
    with temporary_steps(spark):
        options.run(options, Store(spark, options.target))


def _import(options: Namespace, store: Store) -> None:
    """Import the OSM element tables into the eight layers."""
    osm_import.import_layers(
        tables.read_elements(store.spark, options.source), store, options.srid
    )


def _import_files(options: Namespace, store: Store) -> None:
    """Import a directory of PBF and XML extracts into the eight layers."""
    osm_import.import_extracts(options.source, store, options.srid)


def _build_map(options: Namespace, store: Store) -> None:
    """Import element tables or extract files, then generalize forests and buildings. Resumable."""
    configs = LAND_COVER_PARAMS.scaled(options.scale), DEFAULT_BUILDING_PARAMS.scaled(
        options.scale
    )
    if FileSystemClient(store.spark).exists(
        tables.table_path(options.source, "osm_nodes")
    ):
        map_build.build_map(options.source, store, options.srid, *configs)
    else:
        map_build.build_map_from_extracts(options.source, store, options.srid, *configs)


def _generalize_traffic(options: Namespace, store: Store) -> None:
    """Merge and simplify the roads and railways previously imported into the source directory."""
    lines = Store(store.spark, options.source).read("traffic")
    traffic.build_traffic(lines, store, options.tolerance)


def _generalize_land_cover(options: Namespace, store: Store) -> None:
    """Generalize the forest or the water layer."""
    areas = _load_validated_layer(options, store, options.layer)
    generalize.build_land_cover(
        areas,
        store,
        f"map/{options.layer}",
        _config_from_options(LAND_COVER_PARAMS, options),
    )


def _generalize_buildings(options: Namespace, store: Store) -> None:
    """Merge buildings into blocks and simplify them."""
    blocks = generalize.build_blocks(
        _load_validated_layer(options, store, "building"), store
    )
    generalize.build_buildings(
        blocks, store, recipe=_config_from_options(DEFAULT_BUILDING_PARAMS, options)
    )


def _derive_built_up_areas(options: Namespace, store: Store) -> None:
    """Derive built-up areas from buildings."""
    buildings = _load_validated_layer(options, store, "building")
    generalize.build_built_up_areas(
        buildings, store, _config_from_options(BUILT_UP_PARAMS, options)
    )


def _build_land_cover_map(options: Namespace, store: Store) -> None:
    """Combine land cover types into one layer, assigning overlaps to the type listed first."""

    def load_cover(name: str) -> land_cover_map.Cover:
        table, config = land_cover_map.COVERS[name]
        overrides = {field: getattr(options, field) for field in _LAND_COVER_OPTIONS}
        # Angular cover types are never simplified, so their tolerance stays zero.
        overrides["tolerance"] = options.tolerance if config.tolerance else 0.0
        areas = _load_validated_layer(options, store, table)
        return land_cover_map.Cover(name, areas, replace(config, **overrides))

    land_cover_map.build_land_cover_map(
        list(map(load_cover, options.covers)), store, options.min_area
    )


def _displace_buildings(options: Namespace, store: Store) -> None:
    """Import and generalize buildings, then displace those that overlap road symbols."""
    rule = _config_from_options(DEFAULT_CLEARING_RULE, options)
    map_build.build_displaced_buildings(
        options.source, store, options.srid, rule, options.classes
    )


def _displace_guideposts(options: Namespace, store: Store) -> None:
    """Displace guideposts from roads, in a single pass or iteratively."""
    guideposts, roads = (
        _load_validated_layer(options, store, name) for name in ("guidepost", "highway")
    )
    job = displace.GuidepostDisplacement(
        guideposts, roads, store, _config_from_options(GUIDEPOST_RULE, options)
    )
    if options.max_moves == 1:
        job.store_all()
    else:
        job.store_cleared(options.max_moves)


def _displace_power_lines(options: Namespace, store: Store) -> None:
    """Displace the vertices of power lines from roads."""
    lines, roads = (
        _load_validated_layer(options, store, name)
        for name in ("power_line", "highway")
    )
    rule = _config_from_options(LINE_VERTEX_RULE, options)
    displace.displace_power_lines(lines, roads, store, rule, options.classes)


def _relax_power_lines(options: Namespace, store: Store) -> None:
    """Displace power line stretches from all roads by relaxation, preserving real crossings."""
    lines, roads = (
        _load_validated_layer(options, store, name)
        for name in ("power_line", "highway")
    )
    displace.displace_power_line_stretches(
        lines, roads, store, _config_from_options(POWER_LINE_RULE, options)
    )


def _place_guideposts(options: Namespace, store: Store) -> None:
    """Place all guideposts jointly, avoiding overlaps with roads, power lines and each other."""
    layer_names = ("guidepost", "highway", "power_line")
    guideposts, roads, lines = (
        _load_validated_layer(options, store, name) for name in layer_names
    )
    obstacles = [(roads, options.road_half), (lines, options.line_half)]
    displace.place_guideposts(
        guideposts, obstacles, store, _config_from_options(SQUARE_SYMBOLS, options)
    )


def _validate_geometry_texts(options: Namespace, store: Store) -> None:
    """Validate geometry strings, writing valid rows to a layer and quarantining the rest."""
    geometry_texts = tables.read_features(store.spark, options.source, "shape_texts")
    intake.check_texts(geometry_texts, store, options.types, options.srid)


def _export_sheets(options: Namespace, store: Store) -> None:
    """Clip the area layers to map sheets and export them as text."""
    areas = tables.read_layers(store.spark, options.source, tables.AREA_LAYERS)
    sheets.export_sheets(filter_valid(areas), store, options.size)


def _init_incremental(options: Namespace, store: Store) -> None:
    """Write the initial elements, layers and blocks that the refresh job updates incrementally."""
    elements = tables.read_elements(store.spark, options.source)
    refresh.start_tracking(elements, store, options.srid, with_blocks=True)


def _refresh(options: Namespace, store: Store) -> None:
    """Apply the change feed to the tables written by the track job."""
    refresh.refresh_layers(
        tables.read_table(store.spark, options.source, "osm_changes"), store
    )


def _stream_addresses(options: Namespace, store: Store) -> None:
    """Update the address layer incrementally from a file stream of edits."""
    changes = _read_input_stream(options, store, "osm_changes")
    trigger = _get_trigger(options)
    nodes = tables.read_table(store.spark, options.source, "osm_nodes")
    edits.follow_addresses(
        changes, nodes, store, options.srid, trigger
    ).awaitTermination()


def _stream_tile_counts(options: Namespace, store: Store) -> None:
    """Count edits per day and map tile from a file stream."""
    changes = _read_input_stream(options, store, "osm_changes")
    trigger = _get_trigger(options)
    nodes = tables.read_table(store.spark, options.source, "osm_nodes")
    edits.follow_dirty_tiles(
        changes, nodes, store, options.srid, options.tile_size, trigger
    ).awaitTermination()


def _stream_sessions(options: Namespace, store: Store) -> None:
    """Sessionize a file stream of edits."""
    changes = _read_input_stream(options, store, "osm_changes")
    trigger = _get_trigger(options)
    edits.follow_sessions(changes, store, trigger=trigger).awaitTermination()


def _stream_buildings(options: Namespace, store: Store) -> None:
    """Update blocks incrementally from a file stream of buildings."""
    buildings = _read_input_stream(options, store, "building")
    features.start_building_stream(
        buildings, store, _get_trigger(options)
    ).awaitTermination()


def _stream_guideposts(options: Namespace, store: Store) -> None:
    """Read a file stream of guideposts and displace them from roads."""
    roads = filter_valid(tables.read_features(store.spark, options.source, "highway"))
    guideposts = _read_input_stream(options, store, "guidepost")
    rule = _config_from_options(GUIDEPOST_RULE, options)
    features.start_guidepost_stream(
        guideposts, roads, store, rule, _get_trigger(options)
    ).awaitTermination()


def _stream_geometry_texts(options: Namespace, store: Store) -> None:
    """Validate and store geometry strings from a file stream."""
    geometry_texts = _read_input_stream(options, store, "shape_texts")
    features.start_shape_text_stream(
        geometry_texts, store, _get_trigger(options)
    ).awaitTermination()


# Job name -> (handler, config, extra defaults). Each config field and default becomes a CLI option.
_JOBS: dict[str, tuple[Job, object, dict]] = {
    "import": (_import, None, {"srid": MAP_SRID}),
    "import-files": (_import_files, None, {"srid": MAP_SRID}),
    "build-map": (_build_map, None, {"srid": MAP_SRID, "scale": 1.0}),
    "traffic": (_generalize_traffic, None, {"tolerance": traffic.TOLERANCE}),
    "land-cover": (
        _generalize_land_cover,
        LAND_COVER_PARAMS,
        {"layer": "forest", "srid": MAP_SRID},
    ),
    "buildings": (_generalize_buildings, DEFAULT_BUILDING_PARAMS, {"srid": MAP_SRID}),
    "built-up": (_derive_built_up_areas, BUILT_UP_PARAMS, {"srid": MAP_SRID}),
    "land-cover-map": (
        _build_land_cover_map,
        None,
        {
            "srid": MAP_SRID,
            "covers": tuple(land_cover_map.COVERS),
            **_LAND_COVER_OPTIONS,
        },
    ),
    "clear-roads": (
        _displace_buildings,
        DEFAULT_CLEARING_RULE,
        {"srid": MAP_SRID, "classes": displace.MAIN_ROADS},
    ),
    "guideposts": (
        _displace_guideposts,
        GUIDEPOST_RULE,
        {"srid": DISPLACEMENT_SRID, "max_moves": 1},
    ),
    "power-lines": (
        _displace_power_lines,
        LINE_VERTEX_RULE,
        {"srid": DISPLACEMENT_SRID, "classes": displace.MAIN_ROADS},
    ),
    "stretches": (_relax_power_lines, POWER_LINE_RULE, {"srid": DISPLACEMENT_SRID}),
    "place-guideposts": (
        _place_guideposts,
        SQUARE_SYMBOLS,
        {
            "srid": DISPLACEMENT_SRID,
            "road_half": GUIDEPOST_RULE.road_half,
            "line_half": LINE_VERTEX_RULE.symbol_radius,
        },
    ),
    "check-texts": (
        _validate_geometry_texts,
        None,
        {"srid": MAP_SRID, "types": AREA_TYPES},
    ),
    "export-sheets": (_export_sheets, None, {"size": sheets.SHEET_SIZE}),
    "track": (_init_incremental, None, {"srid": MAP_SRID}),
    "refresh": (_refresh, None, {}),
    "follow-addresses": (
        _stream_addresses,
        None,
        {"srid": MAP_SRID, **_STREAM_OPTIONS},
    ),
    "follow-tiles": (
        _stream_tile_counts,
        None,
        {"srid": MAP_SRID, "tile_size": 1000, **_STREAM_OPTIONS},
    ),
    "follow-sessions": (_stream_sessions, None, _STREAM_OPTIONS),
    "follow-buildings": (_stream_buildings, None, _STREAM_OPTIONS),
    "follow-guideposts": (_stream_guideposts, GUIDEPOST_RULE, _STREAM_OPTIONS),
    "follow-texts": (_stream_geometry_texts, None, _STREAM_OPTIONS),
}


def _load_validated_layer(
    options: Namespace, store: Store, layer_name: str
) -> DataFrame:
    layer = with_srid(
        tables.read_features(store.spark, options.source, layer_name), options.srid
    )
    return intake.quarantine_invalid(layer, store, layer_name)


def _read_input_stream(options: Namespace, store: Store, table_name: str) -> DataFrame:
    input_dir = tables.table_path(options.source, table_name)
    return read_arrivals(store.spark, input_dir, table_name, options.files_per_batch)


def _get_trigger(options: Namespace) -> Trigger:
    return {"processingTime": options.every} if options.every else CATCH_UP


def _config_from_options(defaults: Recipe, options: Namespace) -> Recipe:
    return replace(
        defaults, **{name: getattr(options, name) for name in asdict(defaults)}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartomill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (handler, config, defaults) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=config and config.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        job_parser.set_defaults(run=handler)
        job_parser.add_argument("source", help="folder of the input")
        job_parser.add_argument("target", help="folder of the tables to write")
        for option, default in (defaults | (asdict(config) if config else {})).items():
            is_list = isinstance(default, tuple)
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(default[0] if is_list else default),
                nargs="+" if is_list else None,
                default=default,
                help=option.replace("_", " "),
            )
    jar_parser = subparsers.add_parser(
        "build-jar", help="Compile the SQL functions for machines without a JDK."
    )
    jar_parser.add_argument("jar", help="new file to write")
    return parser
