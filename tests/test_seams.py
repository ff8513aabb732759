import random

from pyspark.sql import functions as F
from pyspark.sql.functions import isnull
from pytest import approx

from cartomill import settings
from cartomill.functions import geometry as geo
from cartomill.operators.dissolve import dissolve, dissolve_small
from cartomill.operators.measures import measure_columns
from tests.planar import corners, polygon, rectangle
from tests.samples import EAST, NORTH


def make_edge_case_groups():
    """Build shape groups with edges, corner contacts and holes on or across tile edges and corners."""
    rng = random.Random(0)

    def make_grid(side, density):
        cells = [
            (x, y)
            for x in range(-10, 10)
            for y in range(-10, 10)
            if rng.random() < density
        ]
        return [rectangle(side * x, side * y, side, side) for x, y in cells]

    def make_diamond(x, y):
        return polygon([(x - 8, y), (x, y - 8), (x + 8, y), (x, y + 8)])

    def make_hollow_square(outer):
        return polygon(
            *(corners(-half, -half, 2 * half, 2 * half) for half in (outer, outer - 9))
        )

    centers = [(8 * x, 8 * y) for x in range(14) for y in range(14) if (x + y) % 2]
    rotated_rectangles = (
        rectangle(0, 0, 30, 9).moved(
            rng.uniform(0, 150), rng.uniform(0, 150), rng.uniform(0, 180)
        )
        for _ in range(120)
    )
    diamonds = [make_diamond(*center) for center in centers if rng.random() < 0.65]
    return {
        "on the seams": make_grid(8, 0.6),
        "across the seams": make_grid(7, 0.6),
        "diamonds": [*diamonds, rectangle(-9, 0, 9, 99)],
        "turned": [shape.moved(EAST, NORTH) for shape in rotated_rectangles],
        "islands in holes": list(map(make_hollow_square, (30, 60, 90))),
        None: [rectangle(0, 0, 100, 100)] * 9,
        "light": [rectangle(20, 20, 20, 20)],
    }


def test_tiled_dissolve_matches_untiled_dissolve(table, configure):
    rows = [
        (name, 1, shape)
        for name, shapes in make_edge_case_groups().items()
        for shape in shapes
    ]
    shapes_df = table("name string, n long, geom binary", rows)

    def summarize(dissolved_df):
        measures = measure_columns("n_parts", "n_holes", "area", "perimeter")
        n_corners = geo.n_points(geo.canonical("geom"))
        is_valid = isnull(geo.defect("geom")).cast("int")
        summary_rows = dissolved_df.select(
            "name", "n", is_valid, n_corners, *measures
        ).collect()
        return {name: tuple(values) for name, *values in summary_rows}

    expected = summarize(dissolve_small(shapes_df, ["name"], {"n": F.sum}))
    configure({settings.UNSTITCHED_BYTES: 200, settings.STITCH_TILE_SIZE: 32})
    actual = summarize(dissolve(shapes_df, ["name"], {"n": F.sum}))
    assert actual == {
        name: approx(values, rel=1e-9) for name, values in expected.items()
    }
