"""Building blocks shared by the jobs: main-site resolution, visits filed
under their main site, parsed site geometry and target-species flags.

Fixed-size dimension tables (schemes, species, scheme-species pairs, zones)
are broadcast explicitly; their size does not grow with the data.  Joins
between growing tables are left to the planner, which broadcasts a side
only when its measured size is below the broadcast threshold and falls back
to a shuffled sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import geometry as G
from sightline.functions.expressions import full_name, is_main_site
from sightline.sources.tables import SourceTables


def schemes(t: SourceTables) -> DataFrame:
    """Schemes with their name as ``scheme`` (broadcast: fixed size)."""
    return F.broadcast(t.schemes.select(
        "scheme_id", F.col("name").alias("scheme"), "species_group", "scheme_type", "measure"))


def target_pairs(t: SourceTables) -> DataFrame:
    """One row per (scheme_id, species_id) with ``is_target_species``.

    Repeated pairs in the source are copies; they are collapsed so that the
    flag never multiplies rows.
    """
    return F.broadcast(t.scheme_species.groupBy("scheme_id", "species_id")
                       .agg(F.max("is_primary").alias("is_target_species")))


def is_target(flag: F.Column, species_id: F.Column) -> F.Column:
    """Target flag after a left join: false without a pair, NULL without species."""
    return F.when(species_id.isNotNull(), F.coalesce(flag, F.lit(False)))


def site_main(t: SourceTables) -> DataFrame:
    """Every site with the main site it is filed under.

    A section whose parent exists is filed under the parent: ``location`` is
    the parent's name and ``sublocation`` its own.  A main site, or a section
    whose parent is missing, is its own main site.
    """
    s = t.sites.select("site_id", "scheme_id", "name", "parent_id")
    parents = t.sites.select(F.col("site_id").alias("p_id"), F.col("name").alias("p_name"))
    j = s.join(parents, (s.parent_id == parents.p_id) & ~is_main_site(s.parent_id), "left")
    has_parent = F.col("p_id").isNotNull()
    return j.select(
        "site_id",
        F.col("scheme_id").alias("site_scheme_id"),
        F.when(has_parent, F.col("p_id")).otherwise(F.col("site_id")).alias("main_site_id"),
        F.when(has_parent, F.col("p_name")).otherwise(F.col("name")).alias("location"),
        F.when(has_parent, F.col("name")).alias("sublocation"),
    )


def visits_filed(t: SourceTables, columns: list[str] | None = None) -> DataFrame:
    """Visits with ``main_site_id``, ``location``, ``sublocation``, scheme name,
    species group, ``date`` and ``year``; one row per visit."""
    v = t.visits if columns is None else t.visits.select(*columns)
    sm = site_main(t).select("site_id", "main_site_id", "location", "sublocation")
    return (v.join(sm, "site_id", "left")
            .join(schemes(t).select("scheme_id", "scheme", "species_group", "scheme_type"), "scheme_id", "left")
            .withColumn("date", F.col("start_date"))
            .withColumn("year", F.year("start_date")))


def persons_named(t: SourceTables) -> DataFrame:
    return t.persons.select("person_id", "first_name", "last_name", "email", "is_staff",
                            full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))


def site_geometry(t: SourceTables, columns: tuple[str, ...] = ()) -> DataFrame:
    """Sites with parsed geometry ``g``, its edges ``e`` and bounding box.

    Rows with missing or unparsable geometry have ``g`` NULL.
    """
    df = t.sites.select("site_id", "geom_wkt", *columns).withColumn("g", G.parse_wkt(F.col("geom_wkt")))
    return add_shape_columns(df)


def with_geometry(df: DataFrame, wkt: str = "geom_wkt", g: str = "g") -> DataFrame:
    """Add the parsed geometry of ``wkt`` as column ``g``.

    Geometry functions reference their input many times, often inside array
    lambdas; parsing once into a column keeps that input a cheap reference.
    """
    return df.withColumn(g, G.parse_wkt(F.col(wkt)))


def site_centroids(t: SourceTables, sites: DataFrame | None = None, id_alias: str = "site_id") -> DataFrame:
    """(``id_alias``, cx, cy): centroid of each site geometry (NULL when missing)."""
    s = with_geometry((sites if sites is not None else t.sites).select("site_id", "geom_wkt"))
    c = s.select(F.col("site_id").alias(id_alias), G.centroid(F.col("g")).alias("c"))
    return c.select(id_alias, F.col("c.x").alias("cx"), F.col("c.y").alias("cy"))


def add_shape_columns(df: DataFrame, g: str = "g") -> DataFrame:
    """Add edges ``e`` and bounding-box columns for geometry column ``g``."""
    return (df.withColumn("e", G.edges(F.col(g)))
            .withColumn("_bb", G.bbox(F.col(g)))
            .withColumn("xmin", F.col("_bb.xmin")).withColumn("ymin", F.col("_bb.ymin"))
            .withColumn("xmax", F.col("_bb.xmax")).withColumn("ymax", F.col("_bb.ymax"))
            .drop("_bb"))


def zone_geometry(t: SourceTables, layers: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Zones of the given layers with parsed geometry (fixed size)."""
    z = t.zones
    if layers is not None:
        z = z.where(F.col("layer").isin(list(layers)))
    z = z.select("zone_id", "layer", F.col("name").alias("zone"), "geom_wkt").withColumn(
        "g", G.parse_wkt(F.col("geom_wkt")))
    return add_shape_columns(z)


def valid_geometry(g: F.Column, e: F.Column) -> F.Column:
    """Parsed and, for polygons, not self-crossing."""
    return g.isNotNull() & ~F.coalesce(G.self_crossing(g, e), F.lit(False))
