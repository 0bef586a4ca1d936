"""Plain-Python planar geometry used as the brute-force reference in tests.

Slow and simple on purpose: every measure loops over every vertex, every
predicate over every pair of edges.
"""

from __future__ import annotations

import itertools
import math
import re

NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"


def parse(wkt):
    """(kind, parts) with parts as a list of lists of rings of (x, y); None when unparsable."""
    if wkt is None:
        return None
    t = wkt.strip().upper()
    m = re.match(r"^([A-Z]+)\s*(\(.*\))$", t, re.S)
    if not m:
        return None
    kind, body = m.group(1), m.group(2)

    def ring(s):
        return [tuple(float(v) for v in p.split()) for p in s.split(",")]

    try:
        if kind in ("POINT", "LINESTRING"):
            return kind, [[ring(body.strip("() "))]]
        if kind == "POLYGON":
            return kind, [[ring(r) for r in re.findall(r"\(([^()]*)\)", body)]]
        if kind == "MULTILINESTRING":
            return kind, [[ring(r)] for r in re.findall(r"\(([^()]*)\)", body)]
        if kind == "MULTIPOINT":
            return kind, [[[p]] for p in ring(body.replace("(", "").replace(")", ""))]
        if kind == "MULTIPOLYGON":
            polys = re.findall(r"\(((?:\s*\([^()]*\)\s*,?)+)\)", body[1:-1])
            return kind, [[ring(r) for r in re.findall(r"\(([^()]*)\)", p)] for p in polys]
    except ValueError:
        return None
    return None


def shoelace(r):
    """Signed area, summed around the first vertex to keep precision."""
    ox, oy = r[0]
    return sum((r[i][0] - ox) * (r[i + 1][1] - oy) - (r[i + 1][0] - ox) * (r[i][1] - oy)
               for i in range(len(r) - 1)) / 2.0


def area(g):
    kind, parts = g
    if "POLYGON" not in kind:
        return 0.0
    return sum(abs(shoelace(p[0])) - sum(abs(shoelace(h)) for h in p[1:]) for p in parts)


def edges(g):
    return [(r[i], r[i + 1]) for p in g[1] for r in p for i in range(len(r) - 1)]


def length(g):
    if "POINT" in g[0]:
        return 0.0
    return sum(math.dist(a, b) for a, b in edges(g))


def centroid(g):
    """Centroid computed around the first vertex, then moved back."""
    ox, oy = vertices(g)[0]
    c = _centroid((g[0], [[[(x - ox, y - oy) for x, y in r] for r in p] for p in g[1]]))
    return None if c is None else (c[0] + ox, c[1] + oy)


def _centroid(g):
    kind, parts = g
    if "POLYGON" in kind:
        a = mx = my = 0.0
        for p in parts:
            for k, r in enumerate(p):
                s = shoelace(r)
                sign = (1 if s >= 0 else -1) * (1 if k == 0 else -1)
                for i in range(len(r) - 1):
                    (x0, y0), (x1, y1) = r[i], r[i + 1]
                    c = x0 * y1 - x1 * y0
                    a += sign * c / 2
                    mx += sign * (x0 + x1) * c / 6
                    my += sign * (y0 + y1) * c / 6
        if a:
            return (mx / a, my / a)
    if "POINT" not in kind:
        tot = sx = sy = 0.0
        for (x0, y0), (x1, y1) in edges(g):
            ln = math.hypot(x1 - x0, y1 - y0)
            tot += ln
            sx += ln * (x0 + x1) / 2
            sy += ln * (y0 + y1) / 2
        if tot:
            return (sx / tot, sy / tot)
    pts = [v for p in parts for r in p for v in r]
    return (sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts))


def on_segment(p, a, b):
    cross = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return cross == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def point_in_polygon(p, g):
    """Inside or on the boundary; holes are outside (even-odd per part)."""
    if any(on_segment(p, a, b) for a, b in edges(g)):
        return True
    for part in g[1]:
        crossings = 0
        for r in part:
            for i in range(len(r) - 1):
                (x1, y1), (x2, y2) = r[i], r[i + 1]
                if (y1 > p[1]) != (y2 > p[1]) and p[0] < x1 + (p[1] - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
        if crossings % 2:
            return True
    return False


def segments_meet(a, b, c, d):
    def orient(p, q, r):
        v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return (v > 0) - (v < 0)

    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return ((o1 == 0 and on_segment(c, a, b)) or (o2 == 0 and on_segment(d, a, b))
            or (o3 == 0 and on_segment(a, c, d)) or (o4 == 0 and on_segment(b, c, d)))


def vertices(g):
    return [v for p in g[1] for r in p for v in r]


def intersects(g, h):
    if any(segments_meet(a, b, c, d) for a, b in edges(g) for c, d in edges(h)):
        return True
    if "POLYGON" in h[0] and any(point_in_polygon(v, h) for v in vertices(g)):
        return True
    if "POLYGON" in g[0] and any(point_in_polygon(v, g) for v in vertices(h)):
        return True
    if any(on_segment(v, a, b) for v in vertices(g) for a, b in edges(h)):
        return True
    if any(on_segment(v, a, b) for v in vertices(h) for a, b in edges(g)):
        return True
    return bool(set(vertices(g)) & set(vertices(h)))


def point_segment_distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    n = dx * dx + dy * dy
    t = 0.0 if n == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / n))
    return math.hypot(p[0] - (a[0] + t * dx), p[1] - (a[1] + t * dy))


def point_distance(p, g):
    if "POLYGON" in g[0] and point_in_polygon(p, g):
        return 0.0
    ds = [math.dist(p, v) for v in vertices(g)] + [point_segment_distance(p, a, b) for a, b in edges(g)]
    return min(ds)


def distance(g, h):
    """Minimum distance between two shapes; 0 when they meet."""
    if intersects(g, h):
        return 0.0
    ds = [math.dist(v, w) for v in vertices(g) for w in vertices(h)]
    ds += [point_segment_distance(v, a, b) for v in vertices(g) for a, b in edges(h)]
    ds += [point_segment_distance(v, a, b) for v in vertices(h) for a, b in edges(g)]
    return min(ds)


def self_crossing(g):
    """A polygon ring with fewer than four positions, or two edges of one ring
    that cross at a point inside both."""
    if "POLYGON" not in g[0]:
        return False

    def side(a, b, p):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])

    for ring in (r for part in g[1] for r in part):
        pairs = itertools.combinations(zip(ring, ring[1:]), 2)
        if len(ring) < 4 or any(side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
                                for (a, b), (c, d) in pairs):
            return True
    return False


def _oriented_edges(g):
    """Polygon edges with outer rings counter-clockwise and holes clockwise."""
    out = []
    for p in g[1]:
        for k, r in enumerate(p):
            ccw = shoelace(r) > 0
            ring = r if ccw == (k == 0) else r[::-1]
            out += [(ring[i], ring[i + 1]) for i in range(len(ring) - 1)]
    return out


def _cuts(a, b, edges_of):
    ts = {0.0, 1.0}
    dx, dy = b[0] - a[0], b[1] - a[1]
    for c, d in edges_of:
        ex, ey = d[0] - c[0], d[1] - c[1]
        den = dx * ey - dy * ex
        if den == 0:
            continue
        t = ((c[0] - a[0]) * ey - (c[1] - a[1]) * ex) / den
        u = ((c[0] - a[0]) * dy - (c[1] - a[1]) * dx) / den
        if 0 < t < 1 and 0 <= u <= 1:
            ts.add(t)
    return sorted(ts)


def _boundary_inside(g, h):
    """Integral of x dy over the parts of g's oriented outline inside h."""
    total = 0.0
    h_edges = edges(h)
    for a, b in _oriented_edges(g):
        ts = _cuts(a, b, h_edges)
        for t0, t1 in zip(ts, ts[1:]):
            p = (a[0] + t0 * (b[0] - a[0]), a[1] + t0 * (b[1] - a[1]))
            q = (a[0] + t1 * (b[0] - a[0]), a[1] + t1 * (b[1] - a[1]))
            mid = ((p[0] + q[0]) / 2, (p[1] + q[1]) / 2)
            if point_in_polygon(mid, h):
                total += (p[0] + q[0]) / 2 * (q[1] - p[1])
    return total


def overlap_area(g, h):
    """Area shared by two polygon shapes (holes excluded), from the parts of
    each outline that lie inside the other."""
    return _boundary_inside(g, h) + _boundary_inside(h, g)


def _strictly_inside(p, g):
    return point_in_polygon(p, g) and not any(on_segment(p, a, b) for a, b in edges(g))


def union_area(shapes):
    """Area of the union of polygon shapes, from the parts of every outline
    that lie inside no other shape."""
    total = 0.0
    for i, g in enumerate(shapes):
        others = [h for j, h in enumerate(shapes) if j != i]
        other_edges = [e for h in others for e in edges(h)]
        for a, b in _oriented_edges(g):
            ts = _cuts(a, b, other_edges)
            for t0, t1 in zip(ts, ts[1:]):
                p = (a[0] + t0 * (b[0] - a[0]), a[1] + t0 * (b[1] - a[1]))
                q = (a[0] + t1 * (b[0] - a[0]), a[1] + t1 * (b[1] - a[1]))
                mid = ((p[0] + q[0]) / 2, (p[1] + q[1]) / 2)
                if not any(_strictly_inside(mid, h) for h in others):
                    total += (p[0] + q[0]) / 2 * (q[1] - p[1])
    return total


def length_inside(g, h):
    """Length of the lines of g lying inside or on polygon h."""
    total = 0.0
    h_edges = edges(h)
    for a, b in edges(g):
        ts = _cuts(a, b, h_edges)
        for t0, t1 in zip(ts, ts[1:]):
            mid = (a[0] + (t0 + t1) / 2 * (b[0] - a[0]), a[1] + (t0 + t1) / 2 * (b[1] - a[1]))
            if point_in_polygon(mid, h):
                total += (t1 - t0) * math.dist(a, b)
    return total
