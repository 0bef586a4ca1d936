"""Shared and union areas against the plain-Python boundary-integral
brute force, over every polygon site and reserve of the smallest tables."""

from __future__ import annotations

import pytest

import brute_geometry as B
from compare import duck
from sightline import jobs


def test_overlap_area_of_squares_with_hole():
    a = B.parse("POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (1 1, 1 3, 3 3, 3 1, 1 1))")
    b = B.parse("POLYGON ((2 2, 12 2, 12 12, 2 12, 2 2))")
    assert B.overlap_area(a, b) == pytest.approx(64.0 - 1.0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_site_reserve_overlap(spark, data_dir, name):
    folder = data_dir / name
    con = duck(folder)
    sites = [(s, B.parse(w)) for s, w in con.execute("SELECT site_id, geom_wkt FROM sites").fetchall()]
    sites = [(s, g) for s, g in sites if g is not None and "POLYGON" in g[0] and not B.self_crossing(g)]
    reserves = [(z, B.parse(w)) for z, w in con.execute(
        "SELECT zone_id, geom_wkt FROM zones WHERE layer = 'reserve'").fetchall()]
    want = {}
    for s, g in sites:
        for z, h in reserves:
            a = B.overlap_area(g, h)
            if a > 1e-6:
                want[(s, z)] = (a, B.area(g))
    got = {(r.site_id, r.zone_id): r for r in jobs.site_reserve_overlap(spark, str(folder)).collect()}
    assert {k for k, r in got.items() if r.overlap_m2 > 1e-6} == set(want)
    share = {}
    for (s, z), (a, total) in want.items():
        share[s] = share.get(s, 0.0) + a / total
    for k, (a, total) in want.items():
        assert got[k].overlap_m2 == pytest.approx(a, rel=1e-6)
        assert got[k].site_area_m2 == pytest.approx(total, rel=1e-9)
        assert got[k].share == pytest.approx(share[k[0]], rel=1e-6)


def test_union_area_of_three_squares():
    sq = [B.parse(f"POLYGON (({x} {x}, {x + 10} {x}, {x + 10} {x + 10}, {x} {x + 10}, {x} {x}))") for x in (0, 5, 8)]
    # 100 + 100 + 100 - 25 - 4 - 49 + 4 (the three share a 2 x 2 square)
    assert B.union_area(sq) == pytest.approx(226.0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_scheme_footprint(spark, data_dir, name):
    folder = data_dir / name
    con = duck(folder)
    rows = con.execute("""
        SELECT sc.name, s.geom_wkt FROM sites s JOIN schemes sc USING (scheme_id)
        WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1)""").fetchall()
    per = {}
    for scheme, w in rows:
        g = B.parse(w)
        if g is not None and "POLYGON" in g[0] and not B.self_crossing(g):
            per.setdefault(scheme, []).append(g)
    got = {r.scheme: r for r in jobs.scheme_footprint(spark, str(folder)).collect()}
    assert set(got) == set(per)
    for scheme, shapes in per.items():
        r = got[scheme]
        assert r.n_shapes == len(shapes)
        assert r.area_sum_m2 == pytest.approx(sum(B.area(g) for g in shapes), rel=1e-9)
        assert r.union_area_m2 == pytest.approx(B.union_area(shapes), rel=1e-6)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_publish_sites_provinces(spark, data_dir, name):
    folder = data_dir / name
    con = duck(folder)
    provinces = sorted(((z, n, B.parse(w)) for z, n, w in con.execute(
        "SELECT zone_id, name, geom_wkt FROM zones WHERE layer = 'province'").fetchall()), key=lambda p: p[0])
    rows = con.execute("""
        SELECT s.site_id, sc.scheme_type, s.geom_wkt FROM sites s JOIN schemes sc USING (scheme_id)
        WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1)""").fetchall()
    want = {}
    for sid, kind, w in rows:
        g = B.parse(w)
        if g is None or B.self_crossing(g):
            continue
        if kind == "catch-up":
            c = B.centroid(g)
            want[sid] = next((n for z, n, h in provinces if B.point_in_polygon(c, h)), None)
            continue
        best = None
        for z, n, h in provinces:
            if "POLYGON" in g[0]:
                score = B.overlap_area(g, h)
            elif "LINE" in g[0]:
                score = B.length_inside(g, h)
            else:
                score = 1.0 if B.point_in_polygon(B.vertices(g)[0], h) else 0.0
            if score > 1e-9 and (best is None or score > best[0] + 1e-6):
                best = (score, n)
        want[sid] = best[1] if best else None
    got = {r.site_id: r.province for r in jobs.publish_sites(spark, str(folder), version="v1").collect()}
    assert got == want


def test_private_land_points_and_polygons(spark, data_dir):
    from sightline.plans.sites import private_land_sites
    from sightline.sources.tables import load_tables

    folder = data_dir / "sf0.001"
    con = duck(folder)
    zones = {}
    for layer, w in con.execute("""SELECT layer, geom_wkt FROM zones
                                   WHERE layer IN ('reserve', 'estate', 'public_parcel')""").fetchall():
        zones.setdefault(layer, []).append(B.parse(w))
    everything = [z for zs in zones.values() for z in zs]

    def covered(g, layer):
        near = [z for z in zones.get(layer, []) if B.distance(g, z) == 0.0]
        if not near:
            return 0.0
        return B.area(g) + B.union_area(near) - B.union_area([g] + near)

    got = {r.site_id: r.private for r in private_land_sites(load_tables(spark, str(folder))).collect()}
    checked = 0
    for sid, w in con.execute("""SELECT site_id, geom_wkt FROM sites
                                WHERE is_active AND (parent_id IS NULL OR parent_id = -1)""").fetchall():
        g = B.parse(w)
        if g is None or "LINE" in g[0] or B.self_crossing(g):
            continue
        if "POINT" in g[0]:
            want = all(B.distance(g, z) > 100.0 for z in everything)
        else:
            a = B.area(g)
            share_a = round(100 * (1 - (covered(g, "reserve") + covered(g, "estate")) / a))
            share_b = round(100 * (1 - covered(g, "public_parcel") / a))
            want = share_a > 85 and share_b > 85
        assert got[sid] == want, sid
        checked += 1
    assert checked > 0
