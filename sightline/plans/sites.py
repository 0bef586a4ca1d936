"""Site jobs: measures, validity, reprojection, changes, inventories,
coverage, transects, zone joins, overlaps, footprints and published layers.

All geometry work runs on parsed WKT with JVM-side expressions; joins
between sites and zones are grid-cell equality joins (see
``sightline.operators.spatial``) and union areas use the slab sweep of
``sightline.operators.overlay``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import codes
from sightline.functions import geometry as G
from sightline.functions.expressions import average_rank, is_main_site, joined_distinct, round_even
from sightline.functions.projection import lambert72_to_wgs84
from sightline.operators import overlay, ranking, spatial
from sightline.operators.nearest import nearest_feature
from sightline.plans import base
from sightline.plans.extracts import selection_type
from sightline.plans.reports import active_main_sites
from sightline.sources.tables import SourceTables


def site_measures(t: SourceTables) -> DataFrame:
    """Area, length and centroid of every site with a geometry."""
    g = t.sites.select("site_id", G.parse_wkt(F.col("geom_wkt")).alias("g")).where(F.col("g").isNotNull())
    c = G.centroid(F.col("g"))
    kind = (F.when(G.is_polygon(F.col("g")), F.lit("polygon")).when(G.is_line(F.col("g")), F.lit("line"))
            .otherwise(F.lit("point")))
    return g.select("site_id", kind.alias("kind"), G.area(F.col("g")).alias("area_m2"),
                    G.length(F.col("g")).alias("length_m"), c["x"].alias("cx"), c["y"].alias("cy"))


def flag_invalid_sites(t: SourceTables) -> DataFrame:
    """Sites whose geometry is missing, unparsable or self-crossing."""
    g = base.site_geometry(t)
    problem = F.coalesce(G.wkt_problem(F.col("geom_wkt")),
                         F.when(G.self_crossing(F.col("g"), F.col("e")), F.lit("self_crossing")))
    return g.select("site_id", problem.alias("problem")).withColumn("valid", F.col("problem").isNull())


def reproject_observations(t: SourceTables) -> DataFrame:
    """Located observations in WGS 84 longitude and latitude."""
    o = t.observations.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("observation_id", "x", "y")
    return lambert72_to_wgs84(o).select("observation_id", "lon", "lat")


def _main_shapes(t: SourceTables, active_only: bool = False, valid_only: bool = False) -> DataFrame:
    s = active_main_sites(t) if active_only else t.sites.where(is_main_site(F.col("parent_id")))
    g = base.add_shape_columns(s.select("site_id", "geom_wkt").withColumn("g", G.parse_wkt(F.col("geom_wkt"))))
    g = g.where(F.col("g").isNotNull())
    if valid_only:
        g = g.where(base.valid_geometry(F.col("g"), F.col("e")))
    return g


def sites_near_zones(t: SourceTables, layers: tuple[str, ...] = ("reserve", "estate", "public_parcel"),
                     metres: float = 100.0) -> DataFrame:
    """For every main site, the zones of the chosen layers within ``metres``."""
    near = spatial.features_meeting(_main_shapes(t), base.zone_geometry(t, layers), "site_id", pad=metres)
    return near.select("site_id", "zone_id", "distance_m")


def site_changes(t: SourceTables, cutoff: str | _dt.datetime = "2024-01-01") -> DataFrame:
    """Sites created ('new') or edited ('changed') since a snapshot at ``cutoff``."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    change = (F.when(F.col("created") >= cut, F.lit("new"))
              .when((F.col("created") < cut) & (F.col("updated") >= cut), F.lit("changed")))
    return t.sites.select("site_id", change.alias("change"), "updated").where(F.col("change").isNotNull())


def site_inventory(t: SourceTables) -> DataFrame:
    """Active main sites per scheme, sampled and extra side by side."""
    s = active_main_sites(t)
    sampled = F.coalesce(F.col("is_sample"), F.lit(False))
    return s.groupBy("scheme").agg(F.count_if(sampled).alias("n_sampled"), F.count_if(~sampled).alias("n_extra"),
                                   F.count(F.lit(1)).alias("n_total"))


def _sections_per_main(t: SourceTables) -> DataFrame:
    shape = F.upper(F.trim(F.col("geom_wkt")))
    is_line = F.coalesce(shape.startswith("LINESTRING") | shape.startswith("MULTILINESTRING"), F.lit(False))
    return t.sites.where(~is_main_site(F.col("parent_id"))).groupBy(F.col("parent_id").alias("site_id")).agg(
        F.count(F.lit(1)).alias("n_sections"), F.count_if(F.col("is_active")).alias("n_active"),
        F.max(is_line).alias("has_transect"))


def transect_coverage(t: SourceTables) -> DataFrame:
    """Per main site: sections, active sections, whether one is a line, and
    whether an active sampled site lacks one."""
    mains = t.sites.where(is_main_site(F.col("parent_id"))).join(
        base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left")
    j = mains.join(_sections_per_main(t), "site_id", "left")
    has = F.coalesce(F.col("has_transect"), F.lit(False))
    return j.select("site_id", "scheme", F.col("name").alias("location"),
                    F.coalesce("n_sections", F.lit(0)).cast("bigint").alias("n_sections"),
                    F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"), has.alias("has_transect"),
                    F.coalesce(F.col("is_active") & F.col("is_sample") & ~has, F.lit(False)).alias("lacks_transect"))


def survey_coverage(t: SourceTables, start: str = "2025-01-01", end: str = "2026-01-01") -> DataFrame:
    """Active main sites counted or not in [start, end), their visit dates, and
    whether they were ever visited."""
    sites = active_main_sites(t).select("site_id", "scheme", "location")
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status"]).where(
        codes.not_rejected(F.col("validation_status")))
    in_period = F.col("date").between(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))
    per = v.groupBy(F.col("main_site_id").alias("site_id")).agg(
        joined_distinct(F.when(in_period, F.date_format("date", "yyyy-MM-dd")), ", ").alias("dates"),
        F.count(F.lit(1)).alias("n_all"))
    return sites.join(per, "site_id", "left").select(
        "site_id", "scheme", "location", F.col("dates").isNotNull().alias("counted"), "dates",
        F.col("n_all").isNull().alias("never_visited"))


def transect_metadata(t: SourceTables) -> DataFrame:
    """Length and first and last vertex of every LINESTRING site or section."""
    s = t.sites.join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left").withColumn(
        "g", G.parse_wkt(F.col("geom_wkt"))).where(F.col("g.kind") == "LINESTRING")
    v = G.vertices(F.col("g"))
    return s.select("site_id", "scheme", "name", round_even(G.length(F.col("g")), 1).alias("length_m"),
                    v[0]["x"].alias("start_x"), v[0]["y"].alias("start_y"),
                    F.element_at(v, -1)["x"].alias("end_x"), F.element_at(v, -1)["y"].alias("end_y"))


def restricted_site_history(t: SourceTables, flagged: list[int] | None = None) -> DataFrame:
    """For flagged active main sites: selection type, years and protocols of
    non-rejected visits, and number of sections.  By default the flagged
    sites are the active main sites without a region."""
    sites = active_main_sites(t)
    sites = sites.where(F.col("region").isNull()) if flagged is None else sites.where(
        F.col("site_id").isin(list(flagged)))
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "protocol", "start_date",
                              "validation_status"]).where(codes.not_rejected(F.col("validation_status")))
    per = v.groupBy(F.col("main_site_id").alias("site_id")).agg(
        joined_distinct(F.col("year").cast("string"), ", ").alias("years"),
        joined_distinct(F.col("protocol"), ", ").alias("protocols"))
    n_sec = t.sites.where(~is_main_site(F.col("parent_id"))).groupBy(F.col("parent_id").alias("site_id")).agg(
        F.count(F.lit(1)).alias("n_sections"))
    return sites.join(per, "site_id", "left").join(n_sec, "site_id", "left").select(
        "site_id", "scheme", "location", selection_type(F.col("scheme_type"), F.col("is_sample")).alias("selection_type"),
        "years", "protocols", F.coalesce("n_sections", F.lit(0)).cast("bigint").alias("n_sections"))


def site_zone_join(t: SourceTables, layer: str = "province") -> DataFrame:
    """Every site with each zone of ``layer`` it meets; unmatched sites once."""
    g = base.add_shape_columns(t.sites.select("site_id", "geom_wkt").withColumn("g", G.parse_wkt(F.col("geom_wkt"))))
    hits = spatial.features_meeting(g.where(F.col("g").isNotNull()), base.zone_geometry(t, [layer]), "site_id")
    return t.sites.select("site_id").join(hits.select("site_id", "zone_id", "zone"), "site_id", "left")


def schemes_in_region(t: SourceTables, zone_id: int | None = None) -> DataFrame:
    """Whether each scheme's active main sites lie wholly, partly or not in a zone."""
    z = base.zone_geometry(t)
    if zone_id is None:
        z = z.join(z.where(F.col("layer") == "province").agg(F.min("zone_id").alias("zone_id")), "zone_id",
                   "left_semi")
    else:
        z = z.where(F.col("zone_id") == zone_id)
    shapes = _main_shapes(t, active_only=True, valid_only=True)
    inside = spatial.features_meeting(shapes, z, "site_id").select("site_id").distinct().withColumn("inside",
                                                                                                   F.lit(True))
    s = shapes.select("site_id").join(t.sites.select("site_id", "scheme_id"), "site_id").join(
        base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left").join(inside, "site_id", "left")
    per = s.groupBy("scheme").agg(F.count(F.lit(1)).alias("n_sites"), F.count("inside").alias("n_inside"))
    pos = (F.when(F.col("n_inside") == F.col("n_sites"), F.lit("whole"))
           .when(F.col("n_inside") > 0, F.lit("part")).otherwise(F.lit("none")))
    return per.select("scheme", "n_sites", "n_inside", pos.alias("position"))


def _polygon_sites(t: SourceTables, active_main: bool = False) -> DataFrame:
    s = active_main_sites(t) if active_main else t.sites
    g = base.add_shape_columns(s.select("site_id", "scheme_id", "geom_wkt").withColumn(
        "g", G.parse_wkt(F.col("geom_wkt"))))
    return g.where(F.col("g").isNotNull() & G.is_polygon(F.col("g")) & base.valid_geometry(F.col("g"), F.col("e")))


def site_reserve_overlap(t: SourceTables, layer: str = "reserve", min_area: float = 1e-6) -> DataFrame:
    """Area each polygon site shares with each overlapping reserve, and the
    site's summed share."""
    sites = _polygon_sites(t).withColumn("site_area_m2", G.area(F.col("g")))
    pairs = spatial.candidate_pairs(sites.select("site_id", "g", "e", "site_area_m2", *spatial.BOX),
                                    base.zone_geometry(t, [layer]).select("zone_id", "e", *spatial.BOX), 5000.0)
    ov = pairs.select("site_id", F.col("r_zone_id").alias("zone_id"),
                      G.overlap_area(F.col("e"), F.col("r_e")).alias("overlap_m2"), "site_area_m2").where(
        F.col("overlap_m2") > min_area)
    share = ov.groupBy("site_id").agg(F.sum("overlap_m2").alias("_sum"))
    return ov.join(share, "site_id").select("site_id", "zone_id", "overlap_m2", "site_area_m2",
                                            (F.col("_sum") / F.col("site_area_m2")).alias("share"))


def scheme_footprint(t: SourceTables) -> DataFrame:
    """Per scheme: number of polygon sites, their summed area and the area of
    their union (overlaps counted once)."""
    sites = _polygon_sites(t, active_main=True).join(
        base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left")
    per = sites.groupBy("scheme").agg(F.count(F.lit(1)).alias("n_shapes"),
                                      F.sum(G.area(F.col("g"))).alias("area_sum_m2"))
    edges = overlay.oriented_edges(sites, ["scheme"], "e")
    union = overlay.covered_areas(edges, ["scheme"], {"union_area_m2": F.col("w0") > 0}, 1)
    return per.join(union, "scheme", "left").select(
        "scheme", "n_shapes", "area_sum_m2", F.coalesce("union_area_m2", F.lit(0.0)).alias("union_area_m2"))


def transect_corridors(t: SourceTables, metres: float = 30.0) -> DataFrame:
    """Area of the corridor of ``metres`` around each main site's line
    sections, or around the site itself when it has none."""
    mains = base.add_shape_columns(t.sites.where(is_main_site(F.col("parent_id"))).select(
        "site_id", "geom_wkt").withColumn("g", G.parse_wkt(F.col("geom_wkt")))).where(F.col("g").isNotNull())
    secs = base.add_shape_columns(t.sites.where(~is_main_site(F.col("parent_id"))).select(
        F.col("parent_id").alias("site_id"), "geom_wkt").withColumn("g", G.parse_wkt(F.col("geom_wkt"))))
    secs = secs.where(F.col("g").isNotNull() & G.is_line(F.col("g"))).join(mains.select("site_id"), "site_id",
                                                                            "left_semi")
    with_lines = secs.select("site_id").distinct().withColumn("used_sections", F.lit(True))
    own = mains.join(with_lines, "site_id", "left_anti")
    edges = overlay.buffer_edges(secs, ["site_id"], metres).unionByName(
        overlay.buffer_edges(own, ["site_id"], metres, outline_tag=1))
    area = overlay.covered_areas(edges, ["site_id"], {"area_m2": (F.col("w0") > 0) | (F.col("w1") != 0)}, 2)
    return mains.select("site_id").join(with_lines, "site_id", "left").join(area, "site_id", "left").select(
        "site_id", F.coalesce("used_sections", F.lit(False)).alias("used_sections"),
        F.coalesce("area_m2", F.lit(0.0)).alias("area_m2"))


PRIVATE_LAYERS = ("reserve", "estate", "public_parcel")


def private_land_sites(t: SourceTables, point_metres: float = 100.0, line_metres: float = 1.0,
                       threshold: float = 85.0) -> DataFrame:
    """Classify each active main site with a geometry as private land or not
    (``site_id``, ``species_group``, ``private``).

    A point site is private when no reserve, estate or public parcel lies
    within ``point_metres``.  Another site (lines buffered by
    ``line_metres``) is private when both its rounded share outside reserves
    and estates and its rounded share outside public parcels exceed
    ``threshold`` percent; zones of one layer are merged before measuring.
    """
    sites = active_main_sites(t).select("site_id", "species_group", "geom_wkt")
    g = base.add_shape_columns(sites.withColumn("g", G.parse_wkt(F.col("geom_wkt")))).where(F.col("g").isNotNull())
    zones = base.zone_geometry(t, PRIVATE_LAYERS)
    points = g.where(G.is_point(F.col("g")))
    near = spatial.features_meeting(points, zones, "site_id", pad=point_metres).select("site_id").distinct()
    point_class = points.select("site_id", "species_group").join(
        near.withColumn("near", F.lit(True)), "site_id", "left").select(
        "site_id", "species_group", F.col("near").isNull().alias("private"))

    shapes = g.where(~G.is_point(F.col("g")))
    subject = (overlay.oriented_edges(shapes.where(G.is_polygon(F.col("g"))), ["site_id"], "e", 0)
               .unionByName(overlay.buffer_edges(shapes.where(G.is_line(F.col("g"))), ["site_id"], line_metres, tag=0)))
    box = subject.groupBy("site_id").agg(F.least(F.min("x1"), F.min("x2")).alias("cx0"),
                                         F.greatest(F.max("x1"), F.max("x2")).alias("cx1"),
                                         F.least(F.min("y1"), F.min("y2")).alias("ymin"),
                                         F.greatest(F.max("y1"), F.max("y2")).alias("ymax"))
    layer_tag = F.when(F.col("layer") == "reserve", 1).when(F.col("layer") == "estate", 2).otherwise(3)
    zone_edges = overlay.oriented_edges(zones.withColumn("tag", layer_tag), ["zone_id"], "e", F.col("tag"))
    # zones whose bounding box overlaps the subject's bounding box
    zb = zones.select("zone_id", *spatial.BOX)
    sb = box.select("site_id", F.col("cx0").alias("xmin"), "ymin", F.col("cx1").alias("xmax"), "ymax")
    near_zones = spatial.candidate_pairs(sb, zb, 5000.0).select("site_id", F.col("r_zone_id").alias("zone_id"))
    clip_edges = (zone_edges.join(near_zones, "zone_id").join(box.select("site_id", "cx0", "cx1"), "site_id")
                  .where((F.greatest("x1", "x2") > F.col("cx0")) & (F.least("x1", "x2") < F.col("cx1")))
                  .select("site_id", "tag", "x1", "y1", "x2", "y2"))
    edges = subject.unionByName(clip_edges)
    w0 = F.col("w0") != 0
    areas = overlay.covered_areas(
        edges, ["site_id"],
        {"a": w0, "a_res": w0 & (F.col("w1") > 0), "a_est": w0 & (F.col("w2") > 0), "a_pub": w0 & (F.col("w3") > 0)},
        4, clip=box.select("site_id", "cx0", "cx1"))
    share_a = round_even(100 * (1 - (F.col("a_res") + F.col("a_est")) / F.col("a")), 0)
    share_b = round_even(100 * (1 - F.col("a_pub") / F.col("a")), 0)
    shape_class = shapes.select("site_id", "species_group").join(areas, "site_id", "left").select(
        "site_id", "species_group", F.coalesce((share_a > threshold) & (share_b > threshold), F.lit(False))
        .alias("private"))
    return point_class.unionByName(shape_class)


def private_land(t: SourceTables, point_metres: float = 100.0, line_metres: float = 1.0,
                 threshold: float = 85.0) -> DataFrame:
    """Share of active main sites on private land per species group (see
    ``private_land_sites`` for the rule)."""
    both = private_land_sites(t, point_metres, line_metres, threshold)
    per = both.groupBy("species_group").agg(F.count(F.lit(1)).alias("n_sites"),
                                            F.count_if(F.col("private")).alias("n_private"))
    return per.select("species_group", "n_sites", "n_private",
                      round_even(100.0 * F.col("n_private") / F.col("n_sites"), 1).alias("share_private"))


def publish_sites(t: SourceTables, version: str | None = None) -> DataFrame:
    """Active main sites with a province: by largest shared area (polygons),
    length inside (lines) or containment (points) for regular schemes, and
    by centroid for catch-up schemes.  ``version`` is copied to every row."""
    version = version or _dt.date.today().isoformat()
    sites = active_main_sites(t).select("site_id", "scheme", "scheme_type", "location", "geom_wkt")
    g = base.add_shape_columns(sites.withColumn("g", G.parse_wkt(F.col("geom_wkt"))))
    g = g.where(base.valid_geometry(F.col("g"), F.col("e")))
    prov = base.zone_geometry(t, ["province"])
    regular = g.where(F.col("scheme_type") != "catch-up")
    pairs = spatial.candidate_pairs(regular.select("site_id", "g", "e", *spatial.BOX),
                                    prov.select("zone_id", "zone", "g", "e", *spatial.BOX), 5000.0)
    score = (F.when(G.is_polygon(F.col("g")), G.overlap_area(F.col("e"), F.col("r_e")))
             .when(G.is_line(F.col("g")), G.length_inside(F.col("e"), F.col("r_e"), G.n_parts(F.col("r_g"))))
             .otherwise(F.when(G.point_in_polygon(G.vertices(F.col("g"))[0]["x"], G.vertices(F.col("g"))[0]["y"],
                                                  F.col("r_e"), G.n_parts(F.col("r_g"))), F.lit(1.0))))
    scored = pairs.select("site_id", F.col("r_zone_id").alias("zone_id"), F.col("r_zone").alias("zone"),
                          score.alias("score")).where(F.col("score") > 0)
    best = scored.groupBy("site_id").agg(
        F.max_by(F.col("zone"), F.struct(F.col("score"), -F.col("zone_id"))).alias("province"))
    catch_up = g.where(F.col("scheme_type") == "catch-up")
    c = catch_up.select("site_id", G.centroid(F.col("g")).alias("c")).select(
        "site_id", F.col("c.x").alias("x"), F.col("c.y").alias("y"))
    by_centroid = spatial.zone_containing_point(c, prov, "site_id").select("site_id", F.col("zone").alias("province"))
    chosen = best.unionByName(by_centroid)
    return g.join(chosen, "site_id", "left").select(
        "site_id", "scheme", "location", "province", F.lit(version).alias("version"), "geom_wkt")


def species_group_summary(t: SourceTables) -> DataFrame:
    """Per species group: active schemes, their distinct target species and
    active catch-up schemes."""
    active = active_main_sites(t).select("scheme_id").distinct()
    sch = base.schemes(t).join(active, "scheme_id", "left_semi")
    targets = t.scheme_species.where(F.col("is_primary")).select("scheme_id", "species_id").join(
        sch.select("scheme_id", "species_group"), "scheme_id")
    per = sch.groupBy("species_group").agg(F.count(F.lit(1)).alias("n_schemes"),
                                           F.count_if(F.col("scheme_type") == "catch-up").alias("n_catch_up"))
    tg = targets.groupBy("species_group").agg(F.count_distinct("species_id").alias("n_target_species"))
    return per.join(tg, "species_group", "left").select(
        "species_group", "n_schemes", F.coalesce("n_target_species", F.lit(0)).cast("bigint").alias("n_target_species"),
        "n_catch_up")


def duplicate_visits(t: SourceTables) -> DataFrame:
    """Visits repeating another visit's scheme, main site, date and lead observer."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "person_id"]).select(
        "visit_id", "scheme_id", "main_site_id", "start_date", "person_id")
    return ranking.duplicate_rows(v, ["scheme_id", "main_site_id", "start_date", "person_id"])


def visit_index(t: SourceTables) -> DataFrame:
    """Rank of each visit by date within its scheme, protocol, main site and
    year; visits on one date share the mean of their ranks."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "protocol", "start_date"])
    return v.select("visit_id", "main_site_id", F.col("year").cast("int").alias("year"),
                    average_rank(F.col("start_date"), "scheme_id", "protocol", "main_site_id", "year")
                    .alias("visit_index"))


def reassign_visits(t: SourceTables, redrawn: DataFrame | None = None) -> DataFrame:
    """Refile visits after sites are redrawn.

    ``redrawn`` is the new site layer (``site_id``, ``scheme_id``,
    ``geom_wkt``); by default the current main sites, which checks every
    visit against the outlines it is filed under.  Each located sample goes
    to the nearest redrawn site of the visit's scheme (distance 0 inside a
    polygon, ties to the lowest id).  A sample is ``kept`` when that site is
    the visit's main site, else ``moved``; unlocated samples stay.  A visit
    whose samples all move to one site is ``renamed`` to it; one whose
    samples partly move is ``split``, the moved samples forming a new visit
    per new site (``new_visit_ref`` = visit id, underscore, site id).
    """
    if redrawn is None:
        redrawn = t.sites.where(is_main_site(F.col("parent_id"))).select("site_id", "scheme_id", "geom_wkt")
    feats = base.add_shape_columns(redrawn.withColumn("g", G.parse_wkt(F.col("geom_wkt")))).where(
        F.col("g").isNotNull()).select(F.col("site_id").alias("new_site_id"), "scheme_id", "g", "e", *spatial.BOX)
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date"]).select(
        "visit_id", "scheme_id", "main_site_id")
    s = t.samples.select("sample_id", "visit_id", "x", "y").join(v, "visit_id")
    located = s.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    near = nearest_feature(located.select("sample_id", "x", "y", "scheme_id"), feats, "sample_id",
                           "new_site_id", keys=("scheme_id",))
    rows = s.join(near, "sample_id", "left").withColumn(
        "new_site_id", F.coalesce(F.col("new_site_id"), F.col("main_site_id")))
    moved = ~F.col("new_site_id").eqNullSafe(F.col("main_site_id"))
    rows = rows.withColumn("sample_status", F.when(moved, F.lit("moved")).otherwise(F.lit("kept")))
    per_visit = rows.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col("sample_status") == "moved").alias("n_moved"),
        F.count_distinct(F.when(F.col("sample_status") == "moved", F.col("new_site_id"))).alias("n_targets"))
    action = (F.when(F.col("n_moved") == 0, F.lit("unchanged"))
              .when((F.col("n_moved") == F.col("n_samples")) & (F.col("n_targets") == 1), F.lit("renamed"))
              .otherwise(F.lit("split")))
    out = rows.join(per_visit.select("visit_id", action.alias("visit_action")), "visit_id")
    ref = (F.when((F.col("visit_action") == "split") & (F.col("sample_status") == "moved"),
                  F.concat_ws("_", F.col("visit_id").cast("string"), F.col("new_site_id").cast("string")))
           .otherwise(F.col("visit_id").cast("string")))
    return out.select("sample_id", "visit_id", F.col("main_site_id").alias("old_site_id"), "new_site_id",
                      "distance_m", "sample_status", "visit_action", ref.alias("new_visit_ref"))


def track_site_check(t: SourceTables, max_distance: float = 250.0) -> DataFrame:
    """GPS tracks beside the main site of their visit; ``wrong_site`` marks
    those that stay further than ``max_distance`` from it all the way."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status", "track_wkt"])
    v = v.where(codes.not_rejected(F.col("validation_status")) & F.col("track_wkt").isNotNull()).select(
        "visit_id", "scheme", F.col("main_site_id").alias("site_id"), G.parse_wkt(F.col("track_wkt")).alias("track"))
    v = v.where(G.is_line(F.col("track")) & (G.n_parts(F.col("track")) == 1))
    shapes = base.site_geometry(t).where(F.col("g").isNotNull()).select("site_id", "g", "e")
    far = F.transform(G.vertices(F.col("track")), lambda p: G.point_distance(p["x"], p["y"], F.col("g"), F.col("e")))
    rows = v.join(shapes, "site_id").withColumn("far", far).withColumn(
        "n_far", F.size(F.filter("far", lambda d: d > max_distance)))
    return rows.select("visit_id", "scheme", "site_id", F.size("far").alias("n_vertices"), "n_far",
                       F.array_min("far").alias("nearest_m"), F.array_max("far").alias("farthest_m"),
                       (F.col("n_far") == F.size("far")).alias("wrong_site"))
