"""Planar geometry on WKT text, as Spark Column expressions.

A geometry column is the struct

    struct<kind: string,
           parts: array<array<array<struct<x: double, y: double>>>>>

nested as part, ring and vertex.  ``kind`` is the upper-case WKT type
(``POINT``, ``LINESTRING``, ``POLYGON`` and their ``MULTI`` forms).  All
functions are built from Spark's higher-order array functions, so they run
inside the JVM on every executor; no Python runs per row.

Edges carry the part and ring they belong to and, for polygons, a sign that
orients every outer ring counter-clockwise and every hole clockwise.  That
sign makes area sums, overlap integrals and winding counts independent of
how the outline was written.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"

#: Accepted layouts after every coordinate pair is replaced by ``C`` and every
#: comma-separated run of pairs by ``L``.
_LAYOUTS = {
    "POINT": r"^\(L\)$",
    "LINESTRING": r"^\(L\)$",
    "POLYGON": r"^\(\(L\)(?:,\(L\))*\)$",
    "MULTIPOINT": r"^\((?:L|\(L\)(?:,\(L\))*)\)$",
    "MULTILINESTRING": r"^\(\(L\)(?:,\(L\))*\)$",
    "MULTIPOLYGON": r"^\(\(\(L\)(?:,\(L\))*\)(?:,\(\(L\)(?:,\(L\))*\))*\)$",
}

POLYGON_KINDS = ("POLYGON", "MULTIPOLYGON")
LINE_KINDS = ("LINESTRING", "MULTILINESTRING")
POINT_KINDS = ("POINT", "MULTIPOINT")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions that use one sub-result several times would otherwise repeat
    its whole expression tree at every use; binding it keeps plans small and
    evaluates it once per row.
    """
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, body)


def bound(fn):
    """Decorator: bind the Column arguments of a geometry function once.

    The functions use their inputs many times; when an input is itself a
    large expression (a parse, an edge list) the optimizer would otherwise
    copy it into every use, and plans grow with the product of the nesting.
    """
    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        at = [i for i, a in enumerate(args) if isinstance(a, Column)]
        if not at:
            return fn(*args, **kwargs)
        # building an expression tree costs one call into the JVM per node;
        # the same function of the same inputs is built once and reused
        key = (fn.__name__, tuple(str(a) if isinstance(a, Column) else repr(a) for a in args),
               tuple(sorted(kwargs.items())))
        if key in _BUILT:
            return _BUILT[key]
        packed = F.struct(*[args[i].alias(f"a{i}") for i in at])

        def body(s):
            new = list(args)
            for i in at:
                new[i] = s[f"a{i}"]
            return fn(*new, **kwargs)

        built = let(packed, body)
        if len(_BUILT) < 512:
            _BUILT[key] = built
        return built

    return wrapper


#: Expressions already built by ``bound`` functions, by function and inputs.
_BUILT: dict = {}


def _no_ints() -> Column:
    return F.array().cast("array<int>")


# --------------------------------------------------------------------------
# parsing
# --------------------------------------------------------------------------

def _kind_and_body(wkt: Column) -> tuple[Column, Column]:
    t = F.upper(F.trim(wkt))
    kind = F.regexp_extract(t, r"^([A-Z]+)\s*\(", 1)
    body = F.trim(F.regexp_replace(t, r"^[A-Z]+", ""))
    body = F.regexp_replace(body, r"\s+", " ")
    body = F.regexp_replace(body, r" ?([(),]) ?", "$1")
    return kind, body


def wkt_problem(wkt: Column) -> Column:
    """``'missing'``, ``'unparsable'`` or NULL for a WKT text column."""
    kind, body = _kind_and_body(wkt)
    pairs = F.regexp_replace(body, f"{_NUM} {_NUM}", "C")
    runs = F.regexp_replace(pairs, r"C[C,]*", "L")
    layout_ok = None
    for k, pat in _LAYOUTS.items():
        cond = (kind == k) & runs.rlike(pat)
        layout_ok = cond if layout_ok is None else (layout_ok | cond)
    well_formed = (
        layout_ok
        & ~pairs.rlike(r",,|\(,|,\)|CC")
        & ~((kind == "POINT") & (pairs != "(C)"))
    )
    return (F.when(wkt.isNull(), F.lit("missing"))
            .when(~F.coalesce(well_formed, F.lit(False)), F.lit("unparsable")))


def _vertices(ring_text: Column) -> Column:
    return F.transform(
        F.split(ring_text, ","),
        lambda v: F.struct(
            F.split(v, " ").getItem(0).cast("double").alias("x"),
            F.split(v, " ").getItem(1).cast("double").alias("y"),
        ),
    )


def _strip_parens(s: Column) -> Column:
    return F.regexp_replace(s, r"^\(+|\)+$", "")


@bound
def parse_wkt(wkt: Column) -> Column:
    """Geometry struct from WKT text; NULL when missing or unparsable."""
    kind, body = _kind_and_body(wkt)
    inner = _strip_parens(body)
    rings_of = lambda s: F.transform(F.split(s, r"\),\("), lambda r: _vertices(_strip_parens(r)))
    polygon_parts = F.array(rings_of(F.regexp_replace(body, r"^\(|\)$", "")))
    multi_polygon_parts = F.transform(
        F.split(F.regexp_replace(body, r"^\(|\)$", ""), r"\)\),\(\("),
        lambda p: rings_of(_strip_parens(p)),
    )
    line_parts = F.array(F.array(_vertices(inner)))
    multi_line_parts = F.transform(rings_of(F.regexp_replace(body, r"^\(|\)$", "")), lambda r: F.array(r))
    multi_point_parts = F.transform(
        _vertices(F.regexp_replace(body, r"[()]", "")), lambda v: F.array(F.array(v)))
    parts = (
        F.when(kind.isin("POINT", "LINESTRING"), line_parts)
        .when(kind == "POLYGON", polygon_parts)
        .when(kind == "MULTIPOLYGON", multi_polygon_parts)
        .when(kind == "MULTILINESTRING", multi_line_parts)
        .when(kind == "MULTIPOINT", multi_point_parts)
    )
    return F.when(wkt_problem(wkt).isNull(), F.struct(kind.alias("kind"), parts.alias("parts")))


# --------------------------------------------------------------------------
# structure
# --------------------------------------------------------------------------

def is_polygon(g: Column) -> Column:
    return g["kind"].isin(*POLYGON_KINDS)


def is_line(g: Column) -> Column:
    return g["kind"].isin(*LINE_KINDS)


def is_point(g: Column) -> Column:
    return g["kind"].isin(*POINT_KINDS)


def vertices(g: Column) -> Column:
    """All vertices as ``array<struct<x, y>>``."""
    return F.flatten(F.flatten(g["parts"]))


def n_parts(g: Column) -> Column:
    return F.size(g["parts"])


def _ring_signed_area(ring: Column) -> Column:
    """Shoelace area of one ring as written, around its first vertex."""
    o = ring[0]
    idx = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(_no_ints())
    return F.aggregate(
        idx, F.lit(0.0),
        lambda acc, i: acc + ((ring[i]["x"] - o["x"]) * (ring[i + 1]["y"] - o["y"])
                              - (ring[i + 1]["x"] - o["x"]) * (ring[i]["y"] - o["y"])),
    ) / 2.0


@bound
def edges(g: Column) -> Column:
    """Edges as ``array<struct<p, r, s, x1, y1, x2, y2>>``.

    ``p`` and ``r`` are the part and ring index; ``s`` is +1 or -1 so that
    outer polygon rings run counter-clockwise and holes clockwise (1 for
    lines).
    """
    def ring_edges(ring, ri, pi):
        idx = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(_no_ints())
        a = _ring_signed_area(ring)
        s = F.when(is_polygon(g),
                   F.when(a < 0, F.lit(-1)).otherwise(F.lit(1)) * F.when(ri == 0, F.lit(1)).otherwise(F.lit(-1))
                   ).otherwise(F.lit(1))
        return F.transform(idx, lambda i: F.struct(
            pi.alias("p"), ri.alias("r"), s.alias("s"),
            ring[i]["x"].alias("x1"), ring[i]["y"].alias("y1"),
            ring[i + 1]["x"].alias("x2"), ring[i + 1]["y"].alias("y2")))

    return F.flatten(F.transform(
        g["parts"], lambda part, pi: F.flatten(F.transform(part, lambda ring, ri: ring_edges(ring, ri, pi)))))


@bound
def bbox(g: Column) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` of a geometry."""
    v = vertices(g)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


@bound
def interior_point(g: Column) -> Column:
    """``struct<x, y>`` of a point strictly inside a polygon, outside its holes.

    A level line halfway across the tallest gap between vertex heights meets no
    vertex; the point is the middle of the widest span inside the shape.  A
    line, a point and a polygon without height give their first vertex.
    """
    def crossings(s):
        y, cut = s["y"], F.filter(s["e"], lambda e: (F.least(e["y1"], e["y2"]) < s["y"]) & (F.greatest(e["y1"], e["y2"]) > s["y"]))
        return F.array_sort(F.transform(cut, lambda e: e["x1"] + (y - e["y1"]) / (e["y2"] - e["y1"]) * (e["x2"] - e["x1"])))

    def widest(xs):  # the line enters the shape at every other crossing
        ways_in = F.filter(xs, lambda x, i: i % 2 == 0)
        return F.array_max(F.transform(ways_in, lambda x, i: F.struct(
            (xs[2 * i + 1] - x).alias("wide"), ((xs[2 * i + 1] + x) / 2).alias("x"))))["x"]

    def tallest(ys):
        lower = F.slice(ys, F.lit(1), F.size(ys) - 1)
        return F.array_max(F.transform(lower, lambda y, i: F.struct((ys[i + 1] - y).alias("tall"), ((ys[i + 1] + y) / 2).alias("y"))))["y"]

    first = vertices(g)[0]
    heights = F.array_sort(F.array_distinct(F.transform(vertices(g), lambda p: p["y"])))
    inside = lambda y: F.struct(let(let(F.struct(y.alias("y"), edges(g).alias("e")), crossings), widest).alias("x"), y.alias("y"))
    return F.when(is_polygon(g) & (F.size(heights) > 1), let(let(heights, tallest), inside)).otherwise(
        F.struct(first["x"].alias("x"), first["y"].alias("y")))


# --------------------------------------------------------------------------
# measures
# --------------------------------------------------------------------------

@bound
def area(g: Column) -> Column:
    """Polygon area with holes subtracted; 0 for points and lines."""
    per_part = F.transform(g["parts"], lambda part: F.aggregate(
        F.transform(part, lambda ring, ri: F.when(ri == 0, F.abs(_ring_signed_area(ring)))
                    .otherwise(-F.abs(_ring_signed_area(ring)))),
        F.lit(0.0), lambda acc, a: acc + a))
    return (F.when(g.isNull(), F.lit(None).cast("double"))
            .when(is_polygon(g), F.aggregate(per_part, F.lit(0.0), lambda acc, a: acc + a)).otherwise(F.lit(0.0)))


def _edge_length(e: Column) -> Column:
    return F.sqrt((e["x2"] - e["x1"]) * (e["x2"] - e["x1"]) + (e["y2"] - e["y1"]) * (e["y2"] - e["y1"]))


@bound
def length(g: Column) -> Column:
    """Line length, or polygon perimeter over all rings; 0 for points."""
    return F.when(is_point(g), F.lit(0.0)).otherwise(
        F.aggregate(edges(g), F.lit(0.0), lambda acc, e: acc + _edge_length(e)))


def _sum3(items: Column, names: tuple[str, str, str]) -> Column:
    zero = F.struct(*[F.lit(0.0).alias(n) for n in names])
    return F.aggregate(items, zero, lambda acc, t: F.struct(*[(acc[n] + t[n]).alias(n) for n in names]))


@bound
def centroid(g: Column) -> Column:
    """``struct<x, y>``: area centroid of polygons, length-weighted centroid of
    lines, the point (or mean of points) for points.  A polygon whose outline
    encloses no net area (a bow tie) falls back to the centroid of its
    outline, and a shape of zero length to the mean of its vertices."""
    def with_origin(o):
        ox, oy = o["x"], o["y"]

        def ring_terms(ring, ri):
            idx = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(_no_ints())

            def term(i):
                x0, y0 = ring[i]["x"] - ox, ring[i]["y"] - oy
                x1, y1 = ring[i + 1]["x"] - ox, ring[i + 1]["y"] - oy
                return let(x0 * y1 - x1 * y0, lambda c: F.struct(
                    (c / 2.0).alias("a"), ((x0 + x1) * c / 6.0).alias("mx"), ((y0 + y1) * c / 6.0).alias("my")))

            def oriented(sums):
                sign = (F.when(sums["a"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
                        * F.when(ri == 0, F.lit(1.0)).otherwise(F.lit(-1.0)))
                return F.struct((sums["a"] * sign).alias("a"), (sums["mx"] * sign).alias("mx"),
                                (sums["my"] * sign).alias("my"))

            return let(_sum3(F.transform(idx, term), ("a", "mx", "my")), oriented)

        terms = F.flatten(F.transform(g["parts"], lambda part: F.transform(part, ring_terms)))
        poly = _sum3(terms, ("a", "mx", "my"))

        def edge_term(e):
            return let(_edge_length(e), lambda ln: F.struct(
                ln.alias("l"), (ln * ((e["x1"] + e["x2"]) / 2.0 - ox)).alias("mx"),
                (ln * ((e["y1"] + e["y2"]) / 2.0 - oy)).alias("my")))

        line = _sum3(F.transform(edges(g), edge_term), ("l", "mx", "my"))
        v = vertices(g)
        pts = F.struct(F.size(v).cast("double").alias("n"),
                       F.aggregate(v, F.lit(0.0), lambda acc, p: acc + p["x"] - ox).alias("sx"),
                       F.aggregate(v, F.lit(0.0), lambda acc, p: acc + p["y"] - oy).alias("sy"))
        return let(F.struct(poly.alias("poly"), line.alias("line"), pts.alias("pts")), lambda m: F.struct(
            (F.when(is_polygon(g) & (m["poly"]["a"] != 0), ox + m["poly"]["mx"] / m["poly"]["a"])
             .when(~is_point(g) & (m["line"]["l"] > 0), ox + m["line"]["mx"] / m["line"]["l"])
             .when(m["pts"]["n"] > 0, ox + m["pts"]["sx"] / m["pts"]["n"])).alias("x"),
            (F.when(is_polygon(g) & (m["poly"]["a"] != 0), oy + m["poly"]["my"] / m["poly"]["a"])
             .when(~is_point(g) & (m["line"]["l"] > 0), oy + m["line"]["my"] / m["line"]["l"])
             .when(m["pts"]["n"] > 0, oy + m["pts"]["sy"] / m["pts"]["n"])).alias("y")))

    return F.when(g.isNotNull(), let(vertices(g)[0], with_origin))


# --------------------------------------------------------------------------
# predicates and distances (touching counts as meeting)
# --------------------------------------------------------------------------

def _cross(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _sign(v: Column) -> Column:
    return F.when(v > 0, F.lit(1)).when(v < 0, F.lit(-1)).otherwise(F.lit(0))


def _within(v, a, b):
    return (v >= F.least(a, b)) & (v <= F.greatest(a, b))


def point_on_edge(px: Column, py: Column, e: Column) -> Column:
    return ((_cross(e["x1"], e["y1"], e["x2"], e["y2"], px, py) == 0)
            & _within(px, e["x1"], e["x2"]) & _within(py, e["y1"], e["y2"]))


def _ray_crosses(px: Column, py: Column, e: Column) -> Column:
    return (((e["y1"] > py) != (e["y2"] > py))
            & (px < e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])))


@bound
def point_in_polygon(px: Column, py: Column, poly_edges: Column, poly_parts: Column) -> Column:
    """True when the point lies inside or on the boundary of a polygon
    (even-odd rule per part, so holes are outside)."""
    on_boundary = F.exists(poly_edges, lambda e: point_on_edge(px, py, e))
    inside = F.exists(
        F.sequence(F.lit(0), poly_parts - 1),
        lambda p: F.size(F.filter(poly_edges, lambda e: (e["p"] == p) & _ray_crosses(px, py, e))) % 2 == 1)
    return on_boundary | inside


def edges_meet(a: Column, b: Column) -> Column:
    """Two segments share at least one point."""
    o1 = _sign(_cross(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"]))
    o2 = _sign(_cross(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"]))
    o3 = _sign(_cross(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"]))
    o4 = _sign(_cross(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"]))
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return (proper
            | ((o1 == 0) & _within(b["x1"], a["x1"], a["x2"]) & _within(b["y1"], a["y1"], a["y2"]))
            | ((o2 == 0) & _within(b["x2"], a["x1"], a["x2"]) & _within(b["y2"], a["y1"], a["y2"]))
            | ((o3 == 0) & _within(a["x1"], b["x1"], b["x2"]) & _within(a["y1"], b["y1"], b["y2"]))
            | ((o4 == 0) & _within(a["x2"], b["x1"], b["x2"]) & _within(a["y2"], b["y1"], b["y2"])))


def edges_cross_properly(a: Column, b: Column) -> Column:
    """Two segments cross at a point interior to both."""
    o1 = _sign(_cross(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"]))
    o2 = _sign(_cross(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"]))
    o3 = _sign(_cross(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"]))
    o4 = _sign(_cross(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"]))
    return (o1 * o2 < 0) & (o3 * o4 < 0)


@bound
def intersects(ga: Column, ea: Column, gb: Column, eb: Column) -> Column:
    """Geometries ``ga`` and ``gb`` (with their edge arrays) share a point."""
    va, vb = vertices(ga), vertices(gb)
    return (
        F.exists(ea, lambda a: F.exists(eb, lambda b: edges_meet(a, b)))
        | (is_polygon(gb) & F.exists(va, lambda v: point_in_polygon(v["x"], v["y"], eb, n_parts(gb))))
        | (is_polygon(ga) & F.exists(vb, lambda v: point_in_polygon(v["x"], v["y"], ea, n_parts(ga))))
        | F.exists(va, lambda v: F.exists(eb, lambda e: point_on_edge(v["x"], v["y"], e)))
        | F.exists(vb, lambda v: F.exists(ea, lambda e: point_on_edge(v["x"], v["y"], e)))
        | F.exists(va, lambda v: F.exists(vb, lambda w: (v["x"] == w["x"]) & (v["y"] == w["y"])))
    )


def point_edge_distance(px: Column, py: Column, e: Column) -> Column:
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / len2))).otherwise(F.lit(0.0))
    qx, qy = e["x1"] + t * dx, e["y1"] + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def _to_outline(px: Column, py: Column, g: Column, ge: Column) -> Column:
    to_edges = F.array_min(F.transform(ge, lambda e: point_edge_distance(px, py, e)))
    to_vertices = F.array_min(F.transform(
        vertices(g), lambda v: F.sqrt((px - v["x"]) * (px - v["x"]) + (py - v["y"]) * (py - v["y"]))))
    return F.coalesce(F.least(to_edges, to_vertices), to_vertices)


@bound
def outline_distance(px: Column, py: Column, g: Column, ge: Column) -> Column:
    """Planar distance from a point to the outline of a geometry, also from inside a polygon."""
    return _to_outline(px, py, g, ge)


@bound
def point_distance(px: Column, py: Column, g: Column, ge: Column) -> Column:
    """Planar distance from a point to a geometry; 0 inside a polygon."""
    return (F.when(is_polygon(g) & point_in_polygon(px, py, ge, n_parts(g)), F.lit(0.0))
            .otherwise(_to_outline(px, py, g, ge)))


@bound
def distance(ga: Column, ea: Column, gb: Column, eb: Column) -> Column:
    """Minimum planar distance between two geometries; 0 when they meet."""
    a_to_b = F.array_min(F.transform(vertices(ga), lambda v: point_distance(v["x"], v["y"], gb, eb)))
    b_to_a = F.array_min(F.transform(vertices(gb), lambda v: point_distance(v["x"], v["y"], ga, ea)))
    return F.when(intersects(ga, ea, gb, eb), F.lit(0.0)).otherwise(F.least(a_to_b, b_to_a))


@bound
def self_crossing(g: Column, ge: Column) -> Column:
    """A polygon ring has fewer than four positions, or two of its edges cross.

    Edges that only touch, as at a repeated vertex, or that run along each
    other do not cross.
    """
    short_ring = F.exists(F.flatten(g["parts"]), lambda r: F.size(r) < 4)
    crossing = F.exists(ge, lambda a: F.exists(ge, lambda b: (
        (a["p"] == b["p"]) & (a["r"] == b["r"]) & edges_cross_properly(a, b))))
    return is_polygon(g) & (short_ring | crossing)


# --------------------------------------------------------------------------
# areas shared by two polygons
# --------------------------------------------------------------------------

def _lower_integral(a: Column, b: Column, ox: Column, oy: Column) -> Column:
    """Integral over the shared x-range of min(a(x), b(x)), around (ox, oy)."""
    xl = F.greatest(F.least(a["x1"], a["x2"]), F.least(b["x1"], b["x2"]))
    xr = F.least(F.greatest(a["x1"], a["x2"]), F.greatest(b["x1"], b["x2"]))

    def at(e, x):
        return e["y1"] - oy + (x - e["x1"]) * (e["y2"] - e["y1"]) / (e["x2"] - e["x1"])

    fa_l, fa_r, fb_l, fb_r = at(a, xl), at(a, xr), at(b, xl), at(b, xr)
    dl, dr = fa_l - fb_l, fa_r - fb_r
    t = dl / (dl - dr)
    xc = xl + t * (xr - xl)
    fc = fa_l + t * (fa_r - fa_l)
    no_cross = (xr - xl) * (F.least(fa_l, fb_l) + F.least(fa_r, fb_r)) / 2.0
    split = (xc - xl) * (F.least(fa_l, fb_l) + fc) / 2.0 + (xr - xc) * (F.least(fa_r, fb_r) + fc) / 2.0
    return (F.when(xr <= xl, F.lit(0.0))
            .when(dl * dr >= 0, no_cross)
            .otherwise(split))


@bound
def overlap_area(ea: Column, eb: Column) -> Column:
    """Area shared by two polygons given their oriented edge arrays.

    Each polygon's indicator is a signed sum of "below this edge" terms, so
    the shared area is the sum over edge pairs of the integral of the lower
    edge over their shared x-range, times both edges' signs.
    """
    ox = ea[0]["x1"]
    oy = ea[0]["y1"]

    def sigma(e):
        return F.when(e["x2"] > e["x1"], F.lit(-1.0)).when(e["x2"] < e["x1"], F.lit(1.0)).otherwise(F.lit(0.0)) * e["s"]

    return F.aggregate(
        ea, F.lit(0.0),
        lambda acc, a: acc + F.aggregate(
            eb, F.lit(0.0),
            lambda acc2, b: acc2 + F.when((sigma(a) != 0) & (sigma(b) != 0),
                                          sigma(a) * sigma(b) * _lower_integral(a, b, ox, oy)).otherwise(F.lit(0.0))))


@bound
def length_inside(line_edges: Column, poly_edges: Column, poly_parts: Column) -> Column:
    """Length of a line lying inside (or on) a polygon."""
    def seg_inside(s):
        dx, dy = s["x2"] - s["x1"], s["y2"] - s["y1"]

        def cut(e):
            ex, ey = e["x2"] - e["x1"], e["y2"] - e["y1"]
            den = dx * ey - dy * ex
            t = F.try_divide((e["x1"] - s["x1"]) * ey - (e["y1"] - s["y1"]) * ex, den)
            u = F.try_divide((e["x1"] - s["x1"]) * dy - (e["y1"] - s["y1"]) * dx, den)
            return F.when((den != 0) & (t > 0) & (t < 1) & (u >= 0) & (u <= 1), t)

        ts = F.array_sort(F.array_distinct(F.concat(
            F.array(F.lit(0.0), F.lit(1.0)),
            F.filter(F.transform(poly_edges, cut), lambda t: t.isNotNull()))))
        seg_len = F.sqrt(dx * dx + dy * dy)
        idx = F.sequence(F.lit(0), F.size(ts) - 2)
        return F.aggregate(idx, F.lit(0.0), lambda acc, k: acc + F.when(
            point_in_polygon(s["x1"] + (ts[k] + ts[k + 1]) / 2.0 * dx, s["y1"] + (ts[k] + ts[k + 1]) / 2.0 * dy,
                             poly_edges, poly_parts),
            (ts[k + 1] - ts[k]) * seg_len).otherwise(F.lit(0.0)))

    return F.aggregate(line_edges, F.lit(0.0), lambda acc, s: acc + seg_inside(s))


@bound
def to_wkt(g: Column, digits: int = 1) -> Column:
    """WKT text of a geometry struct (coordinates rounded to ``digits``)."""
    fmt = lambda v: F.format_number(v, digits)

    def coords(ring):
        return F.array_join(F.transform(ring, lambda p: F.concat(
            F.regexp_replace(fmt(p["x"]), ",", ""), F.lit(" "), F.regexp_replace(fmt(p["y"]), ",", ""))), ", ")

    def rings(part):
        return F.array_join(F.transform(part, lambda r: F.concat(F.lit("("), coords(r), F.lit(")"))), ", ")

    body = (F.when(g["kind"] == "POINT", F.concat(F.lit("("), coords(g["parts"][0][0]), F.lit(")")))
            .when(g["kind"] == "LINESTRING", F.concat(F.lit("("), coords(g["parts"][0][0]), F.lit(")")))
            .when(g["kind"] == "POLYGON", F.concat(F.lit("("), rings(g["parts"][0]), F.lit(")")))
            .otherwise(F.concat(F.lit("("), F.array_join(F.transform(
                g["parts"], lambda p: F.concat(F.lit("("), rings(p), F.lit(")"))), ", "), F.lit(")"))))
    return F.concat(g["kind"], F.lit(" "), body)
