"""Points inside shapes, also those with holes and several parts."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

import brute_geometry as B
from sightline.functions import geometry as G


def star(pick, cx, cy, n, size):
    """A made-up outline around (cx, cy) that doesn't cross itself."""
    corners = [(cx + size * pick.uniform(0.3, 1) * math.cos(2 * math.pi * i / n),
                cy + size * pick.uniform(0.3, 1) * math.sin(2 * math.pi * i / n)) for i in range(n)]
    return "(" + ", ".join(f"{x} {y}" for x, y in [*corners, corners[0]]) + ")"


def test_points_lie_strictly_inside(spark):
    pick = random.Random(3)
    hole = "(-20 -20, 20 -20, 20 20, -20 20, -20 -20)"
    shapes = [f"POLYGON ({star(pick, 0, 0, pick.randint(3, 30), 100)})" for _ in range(60)]
    shapes += [f"POLYGON ({star(pick, 0, 0, 12, 400)}, {hole})" for _ in range(20)]
    shapes += [f"MULTIPOLYGON (({star(pick, 0, 0, 9, 300)}, {hole}), ({star(pick, 900, 5, 9, 90)}))" for _ in range(10)]
    shapes += ["POLYGON ((0 0, 100 0, 100 100, 0 100, 0 0), (1 1, 99 1, 99 99, 1 99, 1 1))"]  # little more than a frame
    rows = spark.createDataFrame(list(enumerate(shapes)), "i int, wkt string").select("i", G.parse_wkt(F.col("wkt")).alias("g"))
    for row in rows.select("i", G.interior_point(F.col("g")).alias("p")).collect():
        g, point = B.parse(shapes[row.i]), (row.p.x, row.p.y)
        assert B.point_distance(point, g) == 0
        outline = B.parse("MULTILINESTRING " + shapes[row.i].split(" ", 1)[1].replace("((", "(").replace("))", ")"))
        assert B.point_distance(point, outline) > 1e-6


def test_other_shapes_give_their_first_vertex(spark):
    given = ["LINESTRING (3 4, 5 6)", "POINT (1 2)", "POLYGON ((0 1, 5 1, 9 1, 0 1))"]
    rows = spark.createDataFrame([(w,) for w in given], "wkt string").select(G.interior_point(G.parse_wkt(F.col("wkt"))).alias("p"))
    assert [tuple(r.p) for r in rows.collect()] == [(3, 4), (1, 2), (0, 1)]
