"""Corridor areas against a fine raster: every cell centre within 30 m of a
line section (or of the site's own shape) counts, so the raster area
converges on the exact buffer area as the cells shrink."""

from __future__ import annotations

import numpy as np
import pytest

import brute_geometry as B
from compare import duck
from sightline.plans.sites import transect_corridors
from sightline.sources.tables import SCHEMAS, from_frames, load_tables


def _raster_area(shapes, metres, cell=0.5):
    pts = [v for g in shapes for v in B.vertices(g)]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    gx = np.arange(min(xs) - metres - cell, max(xs) + metres + cell, cell) + cell / 2
    gy = np.arange(min(ys) - metres - cell, max(ys) + metres + cell, cell) + cell / 2
    X, Y = np.meshgrid(gx, gy)
    best = np.full(X.shape, np.inf)
    for g in shapes:
        segs = B.edges(g) or [(v, v) for v in B.vertices(g)]
        for (x1, y1), (x2, y2) in segs:
            dx, dy = x2 - x1, y2 - y1
            n = dx * dx + dy * dy
            t = np.zeros_like(X) if n == 0 else np.clip(((X - x1) * dx + (Y - y1) * dy) / n, 0, 1)
            best = np.minimum(best, np.hypot(X - (x1 + t * dx), Y - (y1 + t * dy)))
        if "POLYGON" in g[0]:
            inside = np.vectorize(lambda x, y: B.point_in_polygon((x, y), g))
            mask = best > metres
            if mask.any():
                best[mask] = np.where(inside(X[mask], Y[mask]), 0.0, best[mask])
    return float((best <= metres).sum()) * cell * cell


def test_corridor_areas_match_raster(spark, data_dir):
    folder = data_dir / "sf0.001"
    con = duck(folder)
    sites = con.execute("SELECT site_id, parent_id, geom_wkt FROM sites").fetchall()
    mains = {s: B.parse(w) for s, p, w in sites if (p is None or p == -1) and B.parse(w) is not None}
    lines = {}
    for s, p, w in sites:
        g = B.parse(w)
        if p not in (None, -1) and p in mains and g is not None and "LINE" in g[0]:
            lines.setdefault(p, []).append(g)
    got = {r.site_id: r for r in transect_corridors(load_tables(spark, str(folder))).collect()}
    with_lines = sorted(lines)[:4]
    without = [s for s in sorted(mains) if s not in lines and "POINT" not in mains[s][0]][:3]
    assert with_lines and without
    for s in with_lines:
        assert got[s].used_sections is True
        assert got[s].area_m2 == pytest.approx(_raster_area(lines[s], 30.0), rel=0.01)
    for s in without:
        assert got[s].used_sections is False
        assert got[s].area_m2 == pytest.approx(_raster_area([mains[s]], 30.0), rel=0.01)


def test_corridor_of_an_outline_that_crosses_itself(spark):
    wkt = "POLYGON ((0 0, 200 200, 200 0, 0 200, 0 0))"
    site = spark.createDataFrame([(1, 10, "Dune", None, True, True, None, None, wkt, None, None)], SCHEMAS["sites"])
    row = transect_corridors(from_frames(spark, sites=site)).first()
    assert row.area_m2 == pytest.approx(_raster_area([B.parse(wkt)], 30.0), rel=0.01)
