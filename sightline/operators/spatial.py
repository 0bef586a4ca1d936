"""Distributed spatial joins on planar geometry.

Spark has no spatial index, so every join here is an equality join on a
grid cell followed by an exact test:

* each feature is assigned every cell its (optionally grown) bounding box
  covers; points cover exactly one cell;
* the two sides are joined on the cell (and any extra equality keys, such as
  the scheme), which bounds the candidate pairs without a Cartesian product;
* a candidate pair is kept only in the cell that holds the lower-left corner
  of the intersection of the two boxes, so a pair found in several cells is
  emitted once without a ``distinct``;
* the exact predicate or distance is evaluated on the surviving pairs with
  the JVM-side expressions of ``sightline.functions.geometry``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import geometry as G

BOX = ("xmin", "ymin", "xmax", "ymax")


def with_cells(df: DataFrame, cell: float | Column, pad: float | Column = 0.0, prefix: str = "") -> DataFrame:
    """Explode ``df`` to one row per grid cell its bounding box (grown by
    ``pad``) covers.  Adds ``cx`` and ``cy``."""
    x0 = F.floor((F.col(prefix + "xmin") - pad) / cell)
    x1 = F.floor((F.col(prefix + "xmax") + pad) / cell)
    y0 = F.floor((F.col(prefix + "ymin") - pad) / cell)
    y1 = F.floor((F.col(prefix + "ymax") + pad) / cell)
    return (df.withColumn("cx", F.explode(F.sequence(x0, x1)))
            .withColumn("cy", F.explode(F.sequence(y0, y1))))


def candidate_pairs(left: DataFrame, right: DataFrame, cell: float, pad: float = 0.0,
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of rows whose bounding boxes, the left one grown by ``pad``, overlap.

    Both inputs carry ``xmin, ymin, xmax, ymax``.  Right-side columns are
    prefixed with ``r_`` (except equality ``keys``).  Each pair appears once.
    """
    rcols = [c for c in right.columns if c not in keys]
    r = right.select(*keys, *[F.col(c).alias("r_" + c) for c in rcols])
    lc = with_cells(left, cell, pad)
    rc = with_cells(r, cell, 0.0, prefix="r_")
    j = lc.join(rc, [*keys, "cx", "cy"])
    overlap = ((F.col("xmin") - pad <= F.col("r_xmax")) & (F.col("xmax") + pad >= F.col("r_xmin"))
               & (F.col("ymin") - pad <= F.col("r_ymax")) & (F.col("ymax") + pad >= F.col("r_ymin")))
    ref_x = F.greatest(F.col("xmin") - pad, F.col("r_xmin"))
    ref_y = F.greatest(F.col("ymin") - pad, F.col("r_ymin"))
    owner = (F.floor(ref_x / cell) == F.col("cx")) & (F.floor(ref_y / cell) == F.col("cy"))
    return j.where(overlap & owner).drop("cx", "cy")


def point_box(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Give a point table the bounding-box columns of its points."""
    return (df.withColumn("xmin", F.col(x)).withColumn("xmax", F.col(x))
            .withColumn("ymin", F.col(y)).withColumn("ymax", F.col(y)))


def zone_containing_point(points: DataFrame, zones: DataFrame, id_col: str,
                          cell: float = 5000.0, by: tuple[str, ...] = ()) -> DataFrame:
    """For each point (``id_col``, ``x``, ``y``), the lowest ``zone_id`` whose
    polygon contains it (boundary counts).  Points in no zone are absent.

    ``zones`` carries ``zone_id``, ``zone``, ``g``, ``e``, a bounding box and
    the columns ``by`` (for example ``layer``); with ``by`` the answer is per
    point and value, so several layers are matched in one join.
    """
    pts = point_box(points.where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    pairs = candidate_pairs(pts.select(id_col, "x", "y", *BOX),
                            zones.select("zone_id", "zone", "g", "e", *BOX, *by), cell)
    hit = pairs.where(G.is_polygon(F.col("r_g"))
                      & G.point_in_polygon(F.col("x"), F.col("y"), F.col("r_e"), G.n_parts(F.col("r_g"))))
    keys = [id_col, *[F.col("r_" + b).alias(b) for b in by]]
    return hit.groupBy(*keys).agg(F.min(F.struct("r_zone_id", "r_zone")).alias("m")).select(
        id_col, *by, F.col("m.r_zone_id").alias("zone_id"), F.col("m.r_zone").alias("zone"))


def features_meeting(features: DataFrame, zones: DataFrame, id_col: str, cell: float = 5000.0,
                     pad: float = 0.0) -> DataFrame:
    """Pairs (``id_col``, ``zone_id``, ``zone``, ``distance_m``) of features and
    zones whose geometries lie within ``pad`` metres of each other (``pad`` 0:
    they meet, touching included).

    ``features`` carries ``id_col``, ``g``, ``e`` and a bounding box; so do
    ``zones`` with ``zone_id`` and ``zone``.
    """
    pairs = candidate_pairs(features.select(id_col, "g", "e", *BOX),
                            zones.select("zone_id", "zone", "g", "e", *BOX), cell, pad)
    if pad == 0.0:
        return pairs.where(G.intersects(F.col("g"), F.col("e"), F.col("r_g"), F.col("r_e"))).select(
            id_col, F.col("r_zone_id").alias("zone_id"), F.col("r_zone").alias("zone"),
            F.lit(0.0).alias("distance_m"))
    d = G.distance(F.col("g"), F.col("e"), F.col("r_g"), F.col("r_e"))
    return pairs.withColumn("distance_m", d).where(F.col("distance_m") <= pad).select(
        id_col, F.col("r_zone_id").alias("zone_id"), F.col("r_zone").alias("zone"), "distance_m")
