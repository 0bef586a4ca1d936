"""Track lengths per square and groups of close points against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sightline import jobs
from sightline.functions import geometry as G
from sightline.plans.proposals import _between_cells, close_groups
from sightline.plans.routes import track_squares


def inside(a, b, cx, cy, cell=1000.0):
    """Length of the edge from ``a`` to ``b`` inside one square, by clipping."""
    low, high = 0.0, 1.0
    for p, q, edge in ((a[0], b[0], cx * cell), (a[1], b[1], cy * cell)):
        if p == q:
            if not edge <= p < edge + cell:
                return 0.0
            continue
        s, t = sorted(((edge - p) / (q - p), (edge + cell - p) / (q - p)))
        low, high = max(low, s), min(high, t)
    return max(0.0, high - low) * math.dist(a, b)


def squares(track):
    xs, ys = ([math.floor(p[i] / 1000) for p in track] for i in (0, 1))
    found = {(x, y): sum(inside(a, b, x, y) for a, b in zip(track, track[1:]))
             for x in range(min(xs), max(xs) + 1) for y in range(min(ys), max(ys) + 1)}
    return {k: v for k, v in found.items() if v > 0.001}


def test_track_lengths_equal_clipped_edges(spark):
    pick = random.Random(8)
    tracks = {i: [(round(pick.uniform(-2500, 2500), 1), round(pick.uniform(-2500, 2500), 1)) for _ in range(12)] for i in range(20)}
    tracks |= {100: [(0.0, 500.0), (3000.0, 500.0), (0.0, 500.0)], 101: [(1000.0, 100.0), (1000.0, 900.0)],  # there and back; along a border
               102: [(100.0, 2000.0), (900.0, 2000.0)], 103: [(5.0, 5.0), (5.0, 5.0)]}
    tracks |= {200 + i: tracks[i][::-1] for i in range(5)}
    wkt = [(i, "LINESTRING (" + ", ".join(f"{x} {y}" for x, y in t) + ")") for i, t in tracks.items()]
    lines = spark.createDataFrame(wkt, "visit_id long, wkt string").select("visit_id", G.parse_wkt(F.col("wkt")).alias("g"))
    found = defaultdict(dict)
    for row in track_squares(lines).collect():
        found[row.visit_id][row.cell_x, row.cell_y] = row.metres
    for i, track in tracks.items():
        assert found[i] == pytest.approx(squares(track), abs=1e-6)
        assert sum(found[i].values()) == pytest.approx(sum(map(math.dist, track, track[1:])), abs=0.01)


def test_every_plant_visit_is_counted(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = jobs.route_evidence(spark, folder)
    plants = spark.read.parquet(f"{folder}/schemes.parquet").where("species_group = 'plants'")
    visits = (spark.read.parquet(f"{folder}/visits.parquet").join(plants.select("scheme_id"), "scheme_id")
              .where("validation_status IS NULL OR validation_status <> -1"))
    tracks = visits.select("visit_id", G.length(G.parse_wkt(F.col("track_wkt"))).alias("m")).where("m > 0")
    assert rows.agg(F.sum("track_m")).first()[0] == pytest.approx(tracks.agg(F.sum("m")).first()[0], abs=0.1)
    assert rows.agg(F.sum("n_untracked")).first()[0] <= visits.count() - tracks.count()
    assert rows.where("(n_tracked > 0) <> (track_m > 0) OR n_tracked + n_untracked = 0").count() == 0


def grouped(points, gap):
    group = {p: p for p in points}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(points):
        for b in points[:i]:
            if a[0] == b[0] and math.hypot(a[1] - b[1], a[2] - b[2]) <= gap:
                group[root(a)] = root(b)
    out = defaultdict(set)
    for p in points:
        out[root(p)].add(p)
    return {frozenset(g) for g in out.values()}


def test_close_groups_equal_all_pairs_compared(spark):
    pick = random.Random(6)
    spread = [(s, round(pick.uniform(-900, 900), 1), round(pick.uniform(-900, 900), 1)) for s in (1, 2) for _ in range(180)]
    dense = [(1, 2000 + i % 20 * 3.0, i // 20 * 3.0) for i in range(300)]  # one busy place
    edge = [(3, 0.0, 0.0), (3, 100.0, 0.0), (3, 100.0, 100.1), (3, -60.0, 80.0)]
    points = sorted({*spread, *dense, *edge})
    found = defaultdict(set)
    for row in close_groups(spark.createDataFrame(points, "scheme_id long, x double, y double"), 100.0).collect():
        found[row.group].add((row.scheme_id, row.x, row.y))
    assert {frozenset(g) for g in found.values()} == grouped(points, 100.0)


@pytest.mark.parametrize("smaller", [1, 9])
def test_neighbouring_cells_are_paired_once_and_stored(spark, smaller):
    rows = [(10 * k + c, 7, 5 * k + dx, dy, float(dx), float(dy)) for k, (dx, dy) in enumerate([(1, -2), (2, 2), (0, 1), (2, -1)])
            for c, (dx, dy) in ((smaller, (0, 0)), (10 - smaller, (dx, dy)))]
    points = spark.createDataFrame(rows, "cell long, scheme_id long, cell_x long, cell_y long, x double, y double")
    pairs = _between_cells(points, points.select("cell", F.col("cell").alias("group")), 3.0)
    assert {(10 * k + 1, 10 * k + 9) for k in range(4)} <= {tuple(r) for r in pairs.collect()}
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_proposals_hold_the_outside_sightings(spark, data_dir):
    folder = str(data_dir / "odd")
    typed = spark.read.parquet(f"{folder}/sightings.parquet")
    outside = [r for r in jobs.sightings_outside_sites(spark, folder).collect() if r.proposed_site_id is None]
    positions = sorted({(r.scheme_id, r.x, r.y) for r in outside})
    boxes = jobs.site_proposals(spark, folder).collect()
    assert boxes and typed.count() > len(outside)
    for box in boxes:  # leaving out rejected sightings and zero counts can only shrink a group
        assert any(len(g) >= box.n_points and box.scheme_id == next(iter(g))[0]
                   and min(p[1] for p in g) <= box.x_min <= box.x_max <= max(p[1] for p in g) for g in grouped(
                       [p for p in positions if p[0] == box.scheme_id], 100.0))
        assert box.n_sightings >= box.n_points >= 5 and box.first_date <= box.last_date
