"""Areas swept tile by tile against plain Python, for shapes that span many tiles."""

from __future__ import annotations

import random

import brute_geometry as B
import pytest
from pyspark.sql import functions as F

from sightline.functions import geometry as G
from sightline.operators import overlay
from sightline.plans import base


def box(x0, y0, x1, y1):
    return f"({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0})"


def edges(spark, rows):
    df = spark.createDataFrame(rows, "site string, layer int, wkt string").withColumn("g", G.parse_wkt(F.col("wkt")))
    return overlay.oriented_edges(base.add_shape_columns(df), ["site"], "e", F.col("layer"))


@pytest.mark.parametrize("tile", [50.0, 5000.0])
def test_union_of_many_shapes(spark, tile):
    rnd = random.Random(3)
    rows = [("rings", 0, f"POLYGON ({box(0, 0, 600, 500)}, {box(50, 60, 555, 450)})"),  # sides on and beside tile borders
            ("rings", 0, f"POLYGON ({box(100, 100, 200, 400)})"), ("rings", 0, f"POLYGON ({box(150, 100, 200, 700)})")]
    for _ in range(25):
        x, y = rnd.randrange(-200, 300), rnd.randrange(-200, 300)
        rows.append((None, 0, f"POLYGON (({x} {y}, {x + rnd.randrange(5, 300)} {y + 7}, {x + 3} {y + rnd.randrange(20, 400)}, {x} {y}))"))
    got = {r.site: r.area for r in overlay.covered_areas(
        edges(spark, rows), ["site"], {"area": F.col("w0") > 0}, 1, tile=tile).collect()}
    assert got.keys() == {"rings", None}
    # the frame, then what the two bars add inside its hole and above it
    assert got["rings"] == pytest.approx(600 * 500 - 505 * 390 + 100 * 300 + 50 * 50 + 50 * 200, rel=1e-9)
    assert got[None] == pytest.approx(B.union_area([B.parse(wkt) for of, _, wkt in rows if of is None]), rel=1e-9)


def test_shared_area_within_a_range(spark):
    rows = [("a", 0, f"POLYGON ({box(0, 0, 1000, 1000)})"), ("a", 1, f"POLYGON ({box(300, -500, 2000, 400)})")]
    clip = spark.createDataFrame([("a", 130.0, 730.0)], "site string, cx0 double, cx1 double")
    both = (F.col("w0") > 0) & (F.col("w1") > 0)
    got = overlay.covered_areas(edges(spark, rows), ["site"], {"one": F.col("w0") > 0, "both": both}, 2, clip, tile=70.0).first()
    assert (got.one, got.both) == (pytest.approx(600 * 1000), pytest.approx(430 * 400))


def test_no_rows_are_gathered_for_a_broadcast(spark):
    rows = [(site, 0, f"POLYGON ({box(0, 0, 90, 40)})") for site in "abc"]
    areas = overlay.covered_areas(edges(spark, rows), ["site"], {"area": F.col("w0") > 0}, 1)
    assert areas.count() == 3
    assert "Broadcast" not in areas._jdf.queryExecution().toString()
