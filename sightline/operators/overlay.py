"""Areas of unions and intersections of polygon sets, by a sweep over tiles.

Shapes are given as oriented edges (interior on the left: outer rings
counter-clockwise, holes clockwise) tagged with the layer they belong to.
Edges are cut at the borders of square tiles.  Within a tile, the x-axis is cut
at each vertex and at each crossing, so inside one slab no two edges cross and
their order in y is fixed.  Walking up a slab, every edge changes the winding
number of its layer by +1 (an edge running right) or -1 (running left); a point
is inside a layer's union where that layer's winding number is positive.  The
covered height at the slab's mid-line times the slab's width is then the exact
covered area of the slab, because all edges are straight.

A tile starts from the winding numbers that the edges below it leave, which
are summed per tile and not per edge.  It reaches up to the next tile with
edges, so the inside of a large shape costs nothing.  Every join is on one
tile of one group: a large group spreads over the cluster, and the rows grow
with the edges and their crossings.  The joins are merged where the tiles lie;
none gathers rows on the driver to broadcast them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDGE_COLUMNS = ("tag", "x1", "y1", "x2", "y2")
TILE = ["of", "i", "j"]
#: Metres below which two edges that meet count as touching, not crossing.
TOUCHING = 1e-9


def oriented_edges(df: DataFrame, keys: list[str], edges_col: str = "e", tag: Column | int = 0) -> DataFrame:
    """Explode a geometry edge array (see ``geometry.edges``) into oriented
    edge rows ``keys + (tag, x1, y1, x2, y2)``; vertical edges are dropped."""
    e = df.select(*keys, (tag if isinstance(tag, Column) else F.lit(tag)).alias("tag"),
                  F.explode(edges_col).alias("_e"))
    flip = F.col("_e.s") < 0
    return e.select(
        *keys, "tag",
        F.when(flip, F.col("_e.x2")).otherwise(F.col("_e.x1")).alias("x1"),
        F.when(flip, F.col("_e.y2")).otherwise(F.col("_e.y1")).alias("y1"),
        F.when(flip, F.col("_e.x1")).otherwise(F.col("_e.x2")).alias("x2"),
        F.when(flip, F.col("_e.y1")).otherwise(F.col("_e.y2")).alias("y2"),
    ).where(F.col("x1") != F.col("x2"))


def ring_edges(df: DataFrame, keys: list[str], ring_col: str, tag: Column | int = 0) -> DataFrame:
    """Oriented edge rows from a counter-clockwise ring column
    ``array<struct<x, y>>`` (closed or not)."""
    r = F.col(ring_col)
    idx = F.sequence(F.lit(0), F.size(r) - 1)
    segs = F.transform(idx, lambda i: F.struct(
        r[i]["x"].alias("x1"), r[i]["y"].alias("y1"),
        F.element_at(r, ((i + 1) % F.size(r)) + 1)["x"].alias("x2"),
        F.element_at(r, ((i + 1) % F.size(r)) + 1)["y"].alias("y2")))
    e = df.select(*keys, (tag if isinstance(tag, Column) else F.lit(tag)).alias("tag"), F.explode(segs).alias("_e"))
    return e.select(*keys, "tag", "_e.x1", "_e.y1", "_e.x2", "_e.y2").where(F.col("x1") != F.col("x2"))


def disc(cx: Column, cy: Column, radius: float, n: int = 32) -> Column:
    """Counter-clockwise ``n``-gon with the area of the disc of ``radius``."""
    r = radius * math.sqrt(2 * math.pi / (n * math.sin(2 * math.pi / n)))
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.struct(
        (cx + F.lit(r) * F.cos(k * F.lit(2 * math.pi / n))).alias("x"),
        (cy + F.lit(r) * F.sin(k * F.lit(2 * math.pi / n))).alias("y")))


def segment_rectangle(x1: Column, y1: Column, x2: Column, y2: Column, radius: float) -> Column:
    """Counter-clockwise rectangle of half-width ``radius`` around a segment."""
    ln = F.sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))
    nx, ny = -(y2 - y1) / ln * radius, (x2 - x1) / ln * radius
    return F.array(F.struct((x1 - nx).alias("x"), (y1 - ny).alias("y")),
                   F.struct((x2 - nx).alias("x"), (y2 - ny).alias("y")),
                   F.struct((x2 + nx).alias("x"), (y2 + ny).alias("y")),
                   F.struct((x1 + nx).alias("x"), (y1 + ny).alias("y")))


def buffer_rings(df: DataFrame, keys: list[str], radius: float, g: str = "g", e: str = "e",
                 n: int = 32) -> DataFrame:
    """Rings whose union is the ``radius`` buffer of each geometry: a disc per
    vertex and a rectangle per edge (polygons also keep their own outline as
    edges, see ``buffer_edges``).  Returns ``keys + ring``."""
    from sightline.functions import geometry as G

    discs = df.select(*keys, F.explode(G.vertices(F.col(g))).alias("_v")).select(
        *keys, disc(F.col("_v.x"), F.col("_v.y"), radius, n).alias("ring"))
    rects = df.select(*keys, F.explode(F.col(e)).alias("_s")).where(
        (F.col("_s.x1") != F.col("_s.x2")) | (F.col("_s.y1") != F.col("_s.y2"))).select(
        *keys, segment_rectangle(F.col("_s.x1"), F.col("_s.y1"), F.col("_s.x2"), F.col("_s.y2"), radius)
        .alias("ring"))
    return discs.unionByName(rects)


def buffer_edges(df: DataFrame, keys: list[str], radius: float, g: str = "g", e: str = "e",
                 tag: int = 0, n: int = 32, outline_tag: int | None = None) -> DataFrame:
    """Oriented edges of the ``radius`` buffer of each geometry (points become
    discs, lines capsules, polygons grow outward), tagged ``tag``.

    A lobe of a self-crossing outline runs clockwise and would cancel its own
    buffer; give outlines their own ``outline_tag`` where these can occur."""
    from sightline.functions import geometry as G

    rings = ring_edges(buffer_rings(df, keys, radius, g, e, n), keys, "ring", tag)
    own = oriented_edges(df.where(G.is_polygon(F.col(g))), keys, e, tag if outline_tag is None else outline_tag)
    return rings.unionByName(own)


def _pieces(edges: DataFrame, tile: float) -> DataFrame:
    """Cut edges at tile borders: a row per edge and tile ``(i, j)``, from ``lo`` to ``hi`` in x.

    The pieces of an edge share their ends exactly, so together they span it
    without gap or overlap however the cuts are rounded.
    """
    start, end = F.greatest("a", F.col("i") * tile), F.least("b", (F.col("i") + 1) * tile)
    low, high = F.floor(F.least(_height(start), _height(end)) / tile), F.floor(F.greatest(_height(start), _height(end)) / tile)
    columns = (edges.withColumn("slope", (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1")))
               .withColumn("i", F.explode(F.sequence(F.floor(F.col("a") / tile), F.floor(F.col("b") / tile))))
               .withColumns({"start": start, "end": end, "low": low, "high": high})
               .withColumn("j", F.explode(F.sequence("low", "high"))))

    def cut(row: Column) -> Column:
        """Where the edge passes the lower border of ``row``; the outermost pieces keep the edge's own ends."""
        x = F.col("x1") + F.try_divide(row * tile - F.col("y1"), F.col("slope"))
        rising = F.col("slope") > 0
        return (F.when(row <= F.col("low"), F.when(rising, F.col("start")).otherwise(F.col("end")))
                .when(row > F.col("high"), F.when(rising, F.col("end")).otherwise(F.col("start")))
                .otherwise(F.greatest("start", F.least("end", x))))

    ends = columns.withColumns({"below": cut(F.col("j")), "above": cut(F.col("j") + 1)})
    return ends.select(*TILE, "tag", "x1", "y1", "slope", F.least("below", "above").alias("lo"), F.greatest("below", "above").alias("hi"),
                       F.when(F.col("x2") > F.col("x1"), 1).otherwise(-1).alias("turn")).where("lo < hi")


def _height(x: Column, prefix: str = "") -> Column:
    """The y of an edge at ``x``."""
    return F.col(prefix + "y1") + (x - F.col(prefix + "x1")) * F.col(prefix + "slope")


def _crossings(pieces: DataFrame) -> DataFrame:
    """The x of every crossing of two edges, found among the pieces of one tile."""
    line = ["x1", "y1", "slope", "lo", "hi"]
    a, b = (pieces.select(*TILE, *(F.col(c).alias(side + c) for c in line)) for side in ("a_", "b_"))
    left, right = F.greatest("a_lo", "b_lo"), F.least("a_hi", "b_hi")
    pairs = (a.join(b.hint("merge"), TILE).where((F.struct(*("a_" + c for c in line)) < F.struct(*("b_" + c for c in line))) & (left < right))
             .withColumns({"left": left, "right": right}))
    gap = {at: _height(F.col(at), "a_") - _height(F.col(at), "b_") for at in ("left", "right")}
    crossed = pairs.withColumns({"before": gap["left"], "after": gap["right"]}).where(
        (F.signum("before") * F.signum("after") < 0) & (F.least(F.abs("before"), F.abs("after")) > TOUCHING))
    share = F.col("before") / (F.col("before") - F.col("after"))
    return crossed.select(*TILE, (F.col("left") + (F.col("right") - F.col("left")) * share).alias("x"))


def _carried(ends: DataFrame, tiles: DataFrame, turns: list[str]) -> DataFrame:
    """What the edges below a tile add to its winding numbers, as steps along x.

    Where one edge ends and the next begins in the same tile, their turns
    cancel; what is left are edges that leave a tile, and each step reaches up
    to the tile where it is undone.
    """
    upwards = Window.partitionBy("of", "i", "x").orderBy("n")
    some = F.greatest(*(F.abs(v) for v in turns), F.lit(0)) > 0
    sums = ends.where(some).join(tiles.select(*TILE, "n").hint("merge"), TILE).withColumns(
        {"until": F.lead("n").over(upwards), **{v: F.sum(v).over(upwards) for v in turns}})
    reached = sums.where(some & F.col("until").isNotNull()).select(
        "of", "i", "x", *turns, F.explode(F.sequence(F.col("n") + 1, "until")).alias("n"))
    return reached.join(tiles.select(*TILE, "n").hint("merge"), ["of", "i", "n"]).select(*TILE, "x", *turns)


def covered_areas(edges: DataFrame, keys: list[str], measures: dict[str, Column], n_tags: int,
                  clip: DataFrame | None = None, tile: float = 500.0) -> DataFrame:
    """Per group (``keys``), the area where each measure's predicate holds.

    ``edges``: ``keys + (tag, x1, y1, x2, y2)``, oriented with the interior on
    the left.  ``measures`` maps an output column to a predicate over the
    winding columns ``w0 .. w{n_tags-1}``, e.g. ``{"area": F.col("w0") > 0}``.
    ``clip`` (``keys + (cx0, cx1)``) restricts each group to an x-range.
    ``tile`` is the side of the squares that are swept on their own.
    """
    group = F.struct(*keys).alias("of")  # structs with NULL fields are equal
    e = edges.where(F.col("x1") != F.col("x2")).select(
        group, *EDGE_COLUMNS, F.least("x1", "x2").alias("a"), F.greatest("x1", "x2").alias("b"))
    if clip is not None:
        e = e.join(clip.select(group, "cx0", "cx1"), "of").withColumns(
            {"a": F.greatest("a", "cx0"), "b": F.least("b", "cx1")}).where("a < b")
    # every step below reads the pieces; stored by tile, they are neither
    # computed nor shuffled again
    pieces = _pieces(e, tile).repartition(*TILE).checkpoint()
    turns = [f"v{k}" for k in range(n_tags)]
    by_tag = [F.when(F.col("tag") == k, F.col("turn")).otherwise(0).alias(v) for k, v in enumerate(turns)]
    none = [F.lit(0).alias(v) for v in turns]

    column = Window.partitionBy("of", "i").orderBy("j")
    tiles = pieces.select(*TILE).distinct().withColumns({"n": F.row_number().over(column), "top": F.lead("j").over(column) * tile})
    ends = pieces.select(*TILE, "tag", F.explode(F.array(
        F.struct(F.col("lo").alias("x"), F.col("turn")), F.struct(F.col("hi").alias("x"), (-F.col("turn")).alias("turn")))).alias("end"))
    ends = ends.select(*TILE, "tag", "end.*").select(*TILE, "x", *by_tag).groupBy(*TILE, "x").agg(*(F.sum(v).alias(v) for v in turns))

    along = Window.partitionBy(*TILE).orderBy("x")
    breaks = (ends.select(*TILE, "x", *none).unionByName(_crossings(pieces).select("*", *none))
              .unionByName(_carried(ends, tiles, turns)).groupBy(*TILE, "x").agg(*(F.sum(v).alias(v) for v in turns)))
    slabs = (breaks.withColumns({"xr": F.lead("x").over(along), **{v: F.sum(v).over(along) for v in turns}})
             .where(F.col("xr").isNotNull()).withColumnRenamed("x", "xl").join(tiles.select(*TILE, "top").hint("merge"), TILE).checkpoint())

    at = [*TILE, "xl", "xr", "top"]
    floors = slabs.select(*at, F.lit(0).alias("layer"), (F.col("j") * tile).alias("y"), *turns)
    spans = pieces.join(slabs.select(*at).hint("merge"), TILE).where("xl >= lo AND xr <= hi").select(
        *at, F.lit(1).alias("layer"), _height((F.col("xl") + F.col("xr")) / 2).alias("y"), *by_tag)
    up = Window.partitionBy(*TILE, "xl").orderBy("layer", "y")
    so_far = up.rowsBetween(Window.unboundedPreceding, 0)
    stacked = floors.unionByName(spans).withColumns(
        {"h": F.coalesce(F.lead("y").over(up), "top") - F.col("y"), **{f"w{k}": F.sum(v).over(so_far) for k, v in enumerate(turns)}})
    part = (F.col("xr") - F.col("xl")) * F.col("h")
    return stacked.where(F.col("h").isNotNull()).groupBy("of").agg(*(
        F.sum(F.when(holds, part).otherwise(0.0)).alias(name) for name, holds in measures.items())).select("of.*", *measures)
