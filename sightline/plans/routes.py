"""Where GPS tracks run, per kilometre square."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import codes
from sightline.functions import geometry as G
from sightline.plans import base
from sightline.sources.tables import SourceTables

#: Shorter stretches in a square (metres) come from rounding at its border.
LEAST_STRETCH = 0.001


def _crossings(a: Column, b: Column, cell: float) -> Column:
    """Where an edge from ``a`` to ``b`` passes a grid line, as shares of its length."""
    first, last = F.floor(F.least(a, b) / cell) + 1, F.ceil(F.greatest(a, b) / cell) - 1
    return F.when(first <= last, F.transform(F.sequence(first, last), lambda k: (k * cell - a) / (b - a))).otherwise(
        F.array().cast("array<double>"))


def track_squares(tracks: DataFrame, cell: float = 1000.0) -> DataFrame:
    """Length of every track in every grid square it passes.

    ``tracks`` has ``visit_id`` and the parsed line ``g``.  Edges are cut at the
    grid lines; a piece lies in the square of its middle, so one along a border
    belongs to the square above or to the right.  Returns ``visit_id``,
    ``cell_x``, ``cell_y`` and ``metres``.
    """
    e = tracks.select("visit_id", F.explode(G.edges(F.col("g"))).alias("e")).select("visit_id", "e.x1", "e.y1", "e.x2", "e.y2")
    cuts = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), _crossings(F.col("x1"), F.col("x2"), cell),
                                 _crossings(F.col("y1"), F.col("y2"), cell)))
    e = e.withColumn("cuts", cuts)
    piece = F.explode(F.zip_with(F.slice("cuts", F.lit(1), F.size("cuts") - 1), F.slice("cuts", F.lit(2), F.size("cuts")),
                                 lambda a, b: F.struct(((a + b) / 2).alias("middle"), (b - a).alias("share"))))
    square = lambda a, b: F.floor((F.col(a) + F.col("piece.middle") * (F.col(b) - F.col(a))) / cell).cast("bigint")
    length = F.sqrt(F.pow(F.col("x2") - F.col("x1"), 2) + F.pow(F.col("y2") - F.col("y1"), 2))
    return (e.withColumn("piece", piece)
            .groupBy("visit_id", square("x1", "x2").alias("cell_x"), square("y1", "y2").alias("cell_y"))
            .agg(F.sum(F.col("piece.share") * length).alias("metres")).where(F.col("metres") > LEAST_STRETCH))


def route_evidence(t: SourceTables, cell: float = 1000.0) -> DataFrame:
    """Per plant scheme, year and square: visits whose track passes it, the
    length of their tracks there, and visits without a track, counted at the
    centroid of their main site."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status", "track_wkt"])
    v = v.where((F.col("species_group") == "plants") & codes.not_rejected(F.col("validation_status"))).select(
        "visit_id", "scheme_id", "year", "main_site_id", G.parse_wkt(F.col("track_wkt")).alias("g"))
    v = v.withColumn("tracked", F.coalesce((F.col("g.kind") == "LINESTRING") & (G.length(F.col("g")) > 0), F.lit(False)))
    passed = v.select("visit_id", "scheme_id", "year").join(
        track_squares(v.where("tracked").select("visit_id", "g"), cell), "visit_id")
    centres = base.site_centroids(t, id_alias="main_site_id").where("cx IS NOT NULL")
    square = lambda c: F.floor(F.col(c) / cell).cast("bigint")
    at_site = v.where("NOT tracked").select("visit_id", "scheme_id", "year", "main_site_id").join(centres, "main_site_id").select(
        "visit_id", "scheme_id", "year", square("cx").alias("cell_x"), square("cy").alias("cell_y"), F.lit(None).cast("double").alias("metres"))
    return passed.unionByName(at_site).groupBy("scheme_id", "year", "cell_x", "cell_y").agg(
        F.count("metres").alias("n_tracked"), F.count_if(F.col("metres").isNull()).alias("n_untracked"),
        F.coalesce(F.sum("metres"), F.lit(0.0)).alias("track_m"))
