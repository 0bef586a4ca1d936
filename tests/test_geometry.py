"""Geometry expressions and spatial jobs against the plain-Python reference
in ``brute_geometry``: hand-built shapes with holes, several parts and
broken text, and every site of the smallest generated tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import brute_geometry as B
from sightline import jobs
from sightline.functions import geometry as G
from sightline.plans import sites as site_jobs
from sightline.sources.tables import SCHEMAS, from_frames

SHAPES = [
    (1, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 2 4, 4 4, 4 2, 2 2))"),
    (2, "POLYGON((0 0,0 10,10 10,10 0,0 0))"),  # clockwise outline
    (3, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((5 5, 7 5, 7 7, 5 7, 5 5)))"),
    (4, "LINESTRING (0 0, 3 4, 3 10)"),
    (5, "MULTILINESTRING ((0 0, 0 2), (5 5, 8 9))"),
    (6, "POINT (3.5 -2)"),
    (7, " polygon ((0 0, 6 0, 6 2, 2 2, 2 6, 0 6, 0 0)) "),  # L shape, lower case and spaces
    (8, "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))"),  # bow tie: crosses itself
    (9, "POLYGON ((0 0, 1 0, 1"),  # broken text
    (10, None),
    (11, "POLYGON ((0 0, 4 0, 4 0, 4 4, 0 4, 0 0))"),  # a corner given twice
    (12, "POLYGON ((0 0, 4 0, 4 4, 2 0, 0 4, 0 0))"),  # a corner touches another edge
]


@pytest.fixture(scope="module")
def shapes(spark):
    df = spark.createDataFrame(SHAPES, "id bigint, wkt string")
    return df.withColumn("g", G.parse_wkt(F.col("wkt"))).withColumn("e", G.edges(F.col("g")))


def test_measures_match_reference(shapes):
    rows = shapes.select("id", "wkt", G.area(F.col("g")).alias("a"), G.length(F.col("g")).alias("l"),
                         G.centroid(F.col("g")).alias("c"), G.wkt_problem(F.col("wkt")).alias("p")).collect()
    for r in rows:
        g = B.parse(r.wkt)
        if r.id in (9, 10):
            assert r.a is None and r.c is None and r.p == ("missing" if r.id == 10 else "unparsable")
            continue
        assert r.p is None
        assert r.a == pytest.approx(B.area(g), rel=1e-12, abs=1e-9)
        assert r.l == pytest.approx(B.length(g), rel=1e-12)
        if r.id != 8:
            cx, cy = B.centroid(g)
            assert (r.c.x, r.c.y) == pytest.approx((cx, cy), rel=1e-9)


def test_known_values(shapes):
    got = {r.id: r for r in shapes.select("id", G.area(F.col("g")).alias("a"), G.length(F.col("g")).alias("l"),
                                          G.centroid(F.col("g")).alias("c")).collect()}
    assert got[1].a == 96.0 and got[1].l == 48.0
    assert got[2].a == 100.0 and (got[2].c.x, got[2].c.y) == (5.0, 5.0)
    assert got[4].l == 11.0
    assert (got[6].c.x, got[6].c.y) == (3.5, -2.0)


def test_self_crossing_flag(shapes):
    flags = {r.id: r.s for r in shapes.select("id", G.self_crossing(F.col("g"), F.col("e")).alias("s")).collect()}
    assert flags[8] is True
    assert flags[1] is False and flags[7] is False and flags[3] is False
    assert flags[4] is False and flags[6] is False
    assert flags[11] is False and flags[12] is False


def test_point_in_polygon_boundary_and_hole(spark, shapes):
    pts = spark.createDataFrame([(0.0, 5.0), (3.0, 3.0), (2.0, 3.0), (5.0, 5.0), (11.0, 5.0)], "px double, py double")
    square = shapes.where("id = 1")
    got = pts.crossJoin(square).select(
        "px", "py", G.point_in_polygon(F.col("px"), F.col("py"), F.col("e"), G.n_parts(F.col("g"))).alias("inside"))
    g = B.parse(SHAPES[0][1])
    for r in got.collect():
        assert r.inside == B.point_in_polygon((r.px, r.py), g)
    assert {(r.px, r.py): r.inside for r in got.collect()} == {
        (0.0, 5.0): True, (3.0, 3.0): False, (2.0, 3.0): True, (5.0, 5.0): True, (11.0, 5.0): False}


def test_site_measures_on_all_sites(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = {r.site_id: r for r in jobs.site_measures(spark, folder).collect()}
    sites = spark.read.parquet(f"{folder}/sites.parquet").select("site_id", "geom_wkt").collect()
    checked = 0
    for s in sites:
        g = B.parse(s.geom_wkt)
        if g is None:
            continue
        r = got[s.site_id]
        assert r.area_m2 == pytest.approx(B.area(g), rel=1e-9, abs=1e-6)
        assert r.length_m == pytest.approx(B.length(g), rel=1e-9)
        c = B.centroid(g)
        if c is not None and B.area(g) > 0 or "POLYGON" not in g[0]:
            assert (r.cx, r.cy) == pytest.approx(c, rel=1e-9)
        checked += 1
    assert checked > 0


def test_site_zone_join_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = {(r.site_id, r.zone_id) for r in jobs.site_zone_join(spark, folder).collect()}
    sites = spark.read.parquet(f"{folder}/sites.parquet").select("site_id", "geom_wkt").collect()
    zones = spark.read.parquet(f"{folder}/zones.parquet").where("layer = 'province'").collect()
    want = set()
    for s in sites:
        g = B.parse(s.geom_wkt)
        hits = [z.zone_id for z in zones if g is not None and B.intersects(g, B.parse(z.geom_wkt))]
        want |= {(s.site_id, z) for z in hits} or {(s.site_id, None)}
    assert got == want


def test_assign_sites_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = jobs.assign_sites(spark, folder).collect()
    h = jobs.harmonise_sightings(spark, folder).collect()
    sites = spark.read.parquet(f"{folder}/sites.parquet").collect()
    schemes = {r.scheme_id: r.species_group for r in spark.read.parquet(f"{folder}/schemes.parquet").collect()}
    mains = [s for s in sites if (s.parent_id is None or s.parent_id == -1) and B.parse(s.geom_wkt) is not None]
    want = []
    for r in h:
        best = None
        for s in mains:
            if s.scheme_id != r.scheme_id:
                continue
            d = B.point_distance((r.x, r.y), B.parse(s.geom_wkt))
            if best is None or (d, s.site_id) < best[:2]:
                best = (d, s.site_id, s.is_active)
        if best is None:
            want.append((r.record_id, None, None))
            continue
        cut = 500.0 if schemes.get(r.scheme_id) in ("molluscs", "plants") else 250.0
        keep = round(best[0]) <= cut
        want.append((r.record_id, best[1] if keep else None, best[0]))
    assert len(got) == len(want)
    got_rows = sorted(((r.record_id, r.site_id, r.distance_m) for r in got), key=repr)
    for a, b in zip(got_rows, sorted(want, key=repr)):
        assert a[:2] == b[:2]
        assert (a[2] is None) == (b[2] is None)
        if a[2] is not None:
            assert a[2] == pytest.approx(b[2], rel=1e-9, abs=1e-9)


def _site_tables(spark, shapes, zones=()):
    stamp = dt.datetime(2020, 1, 1)
    sites = spark.createDataFrame(
        [(i, 1, f"s{i}", None, True, True, None, None, w, stamp, stamp) for i, w in shapes], SCHEMAS["sites"])
    schemes = spark.createDataFrame([(1, "scheme one", "plants", "regular", None)], SCHEMAS["schemes"])
    z = spark.createDataFrame([(i, layer, f"z{i}", w) for i, layer, w in zones], SCHEMAS["zones"])
    return from_frames(spark, sites=sites, schemes=schemes, zones=z)


def test_overlap_of_two_squares(spark):
    t = _site_tables(spark, [(1, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))")],
                     [(7, "reserve", "POLYGON ((5 5, 15 5, 15 15, 5 15, 5 5))")])
    r = site_jobs.site_reserve_overlap(t).collect()
    assert [(x.site_id, x.zone_id) for x in r] == [(1, 7)]
    assert r[0].overlap_m2 == pytest.approx(25.0) and r[0].share == pytest.approx(0.25)


def test_footprint_union_counts_overlap_once(spark):
    t = _site_tables(spark, [(1, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"),
                             (2, "POLYGON ((5 5, 15 5, 15 15, 5 15, 5 5))")])
    r = site_jobs.scheme_footprint(t).collect()
    assert len(r) == 1 and r[0].n_shapes == 2
    assert r[0].area_sum_m2 == pytest.approx(200.0) and r[0].union_area_m2 == pytest.approx(175.0)


def test_corridor_of_a_point_is_a_disc(spark):
    t = _site_tables(spark, [(1, "POINT (100 100)")])
    r = site_jobs.transect_corridors(t).collect()
    assert r[0].used_sections is False
    assert r[0].area_m2 == pytest.approx(math.pi * 30 * 30, rel=0.01)


def test_sites_near_zones_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = {(r.site_id, r.zone_id): r.distance_m for r in jobs.sites_near_zones(spark, folder).collect()}
    sites = spark.read.parquet(f"{folder}/sites.parquet").collect()
    zones = spark.read.parquet(f"{folder}/zones.parquet").where(
        "layer IN ('reserve', 'estate', 'public_parcel')").collect()
    want = {}
    for s in sites:
        g = B.parse(s.geom_wkt)
        if g is None or not (s.parent_id is None or s.parent_id == -1):
            continue
        for z in zones:
            d = B.distance(g, B.parse(z.geom_wkt))
            if d <= 100.0:
                want[(s.site_id, z.zone_id)] = d
    assert set(got) == set(want)
    for k, d in want.items():
        assert got[k] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_province_of_centroid_matches_brute_force(spark, data_dir):
    from sightline.plans.reports import site_zone_by_centroid
    from sightline.sources.tables import load_tables

    folder = str(data_dir / "sf0.001")
    got = {r.site_id: r.province for r in site_zone_by_centroid(load_tables(spark, folder), "province").collect()}
    zones = sorted(spark.read.parquet(f"{folder}/zones.parquet").where("layer = 'province'").collect(),
                   key=lambda z: z.zone_id)
    for s in spark.read.parquet(f"{folder}/sites.parquet").collect():
        g = B.parse(s.geom_wkt)
        c = B.centroid(g) if g is not None else None
        hit = next((z.name for z in zones if c is not None and B.point_in_polygon(c, B.parse(z.geom_wkt))), None)
        assert got.get(s.site_id) == hit, s.site_id


def test_match_visits_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = sorted(((r.record_id, r.active_site_id, r.inactive_site_id, r.visit_id, r.matched_on)
                  for r in jobs.match_visits(spark, folder).collect()), key=repr)
    h = [r for r in jobs.harmonise_sightings(spark, folder).collect() if r.scheme_id is not None]
    sites = spark.read.parquet(f"{folder}/sites.parquet").collect()
    by_id = {s.site_id: s for s in sites}
    mains = [s for s in sites if (s.parent_id is None or s.parent_id == -1) and B.parse(s.geom_wkt) is not None]
    visits = {}
    for v in spark.read.parquet(f"{folder}/visits.parquet").collect():
        s = by_id.get(v.site_id)
        main = s.parent_id if s and s.parent_id not in (None, -1) and s.parent_id in by_id else v.site_id
        key = (v.scheme_id, main, v.start_date)
        visits[key] = min(visits.get(key, v.visit_id), v.visit_id)

    def nearest(r, active):
        best = None
        for s in mains:
            if s.scheme_id == r.scheme_id and s.is_active == active:
                d = B.point_distance((r.x, r.y), B.parse(s.geom_wkt))
                if best is None or (d, s.site_id) < best:
                    best = (d, s.site_id)
        return best[1] if best else None

    want = []
    for r in h:
        a, i = nearest(r, True), nearest(r, False)
        va, vi = visits.get((r.scheme_id, a, r.date)), visits.get((r.scheme_id, i, r.date))
        want.append((r.record_id, a, i, va if va is not None else vi,
                     "active" if va is not None else "inactive" if vi is not None else "none"))
    assert got == sorted(want, key=repr)
