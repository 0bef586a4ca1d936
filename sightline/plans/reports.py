"""Count reports built on the count tables: permit report, domain report,
visit frequency, occupancy, totals per visit, site and species, latest
survey, bycatch, season overview, trap effort and habitat table.

Multi-level summaries are chained ``groupBy`` steps.  Each level keeps a
partial (map-side) aggregate before its shuffle, so a very common species or
scheme is pre-aggregated per task instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import codes
from sightline.functions import geometry as G
from sightline.functions.expressions import full_name, is_main_site, joined_distinct, round_even, total_count
from sightline.operators import spatial
from sightline.plans import base
from sightline.plans.extracts import counts_extract, plant_counts_extract, visits_extract
from sightline.sources.tables import SourceTables

# The six visit covariates that the habitat table turns into columns.
HABITAT_ATTRIBUTES = ["cloud cover", "temperature", "wind force", "water present", "vegetation height",
                      "habitat quality"]


def report_rows(t: SourceTables, year: int) -> DataFrame:
    """Animal counts and plant estimates of one year, ready for the permit and
    domain reports: visit, site, scheme, life stage, species and count.

    A plant record counts (class_max - class_min) / 2; its life stage is
    ``patch`` on area protocols and ``individual`` otherwise.  Rows with a blank
    life stage, a maximum-type count, a NULL or placeholder count or no
    species are dropped; dormice are counted as nests.
    """
    animals = counts_extract(t, extra=("main_site_id",), years=(year, year)).where(F.col("year") == year).select(
        "visit_id", "main_site_id", "location", "scheme", "life_stage", "species_id", "common_name",
        "is_target_species", F.col("count").cast("double").alias("count"), "count_type")
    plants = (plant_counts_extract(t, extra=("main_site_id", "year"), years=(year, year))
              .where((F.col("year") == year) & codes.not_rejected(F.col("validation_status")))
              .select("visit_id", "main_site_id", "location", "scheme",
                      F.when(F.col("protocol").contains("(area)"), F.lit("patch"))
                      .otherwise(F.lit("individual")).alias("life_stage"),
                      "species_id", "common_name", "is_target_species",
                      ((F.col("class_max") - F.col("class_min")) / 2.0).alias("count"),
                      F.lit(None).cast("string").alias("count_type")))
    rows = animals.unionByName(plants)
    keep = (F.col("life_stage").isNotNull() & (F.col("life_stage") != "")
            & (F.col("count_type").isNull() | (F.col("count_type") != "maximum"))
            & F.col("count").isNotNull() & (F.col("count") != codes.COUNT_SENTINEL)
            & F.col("species_id").isNotNull())
    return rows.where(keep).withColumn(
        "life_stage",
        F.when(F.lower(F.col("common_name")).contains("dormouse"), F.lit("nest")).otherwise(F.col("life_stage")))


def permit_report(t: SourceTables, year: int = 2024) -> DataFrame:
    """Yearly permit report per scheme, life stage and target species.

    Counts are summed per visit; per site the visit sums are summed and their
    maximum taken; the report gives the total, the sum of site maxima and
    the number of visits and sites.  Only target species with a positive
    total are reported.
    """
    rows = report_rows(t, year)
    per_visit = rows.groupBy("scheme", "life_stage", "location", "visit_id", "species_id", "common_name",
                             "is_target_species").agg(F.sum("count").alias("visit_total"))
    per_site = per_visit.groupBy("scheme", "life_stage", "species_id", "common_name", "is_target_species",
                                 "location").agg(F.sum("visit_total").alias("site_total"),
                                                 F.max("visit_total").alias("site_max"),
                                                 F.count(F.lit(1)).alias("n_visits"))
    out = per_site.groupBy("scheme", "life_stage", "species_id", "common_name", "is_target_species").agg(
        F.sum("site_total").alias("total"), F.sum("site_max").alias("sum_site_max"),
        F.sum("n_visits").alias("n_visits"), F.count(F.lit(1)).alias("n_sites"))
    return out.where(F.col("is_target_species") & (F.col("total") > 0)).select(
        "scheme", "life_stage", "species_id", "common_name", F.col("total").cast("double").alias("total"),
        F.col("sum_site_max").cast("double").alias("sum_site_max"), F.col("n_visits").cast("bigint").alias("n_visits"),
        "n_sites")


def domain_report(t: SourceTables, year: int = 2024) -> DataFrame:
    """Per scheme, region (domain) and species: total count, distinct visit and
    life-stage pairs and distinct main sites; non-target species included."""
    rows = report_rows(t, year)
    region = t.sites.select(F.col("site_id").alias("main_site_id"), F.col("region").alias("domain"))
    rows = rows.join(region, "main_site_id", "left")
    return rows.groupBy("scheme", "domain", "species_id", "common_name", "is_target_species").agg(
        F.sum("count").cast("double").alias("total"),
        F.count_distinct("visit_id", "life_stage").alias("n_visit_stages"),
        F.count_distinct("main_site_id").alias("n_sites"))


def visit_frequency(t: SourceTables, cap: int = 3) -> DataFrame:
    """Per scheme and year, the number of main sites visited once, twice, ...
    or ``cap`` and more times (non-rejected visits)."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status"])
    per_site = (v.where(codes.not_rejected(F.col("validation_status")))
                .groupBy("scheme", "year", "main_site_id").agg(F.count(F.lit(1)).alias("n")))
    cls = F.when(F.col("n") >= cap, F.lit(f"{cap}+")).otherwise(F.col("n").cast("string"))
    return per_site.groupBy("scheme", F.col("year").cast("int").alias("year"), cls.alias("visit_class")).agg(
        F.count(F.lit(1)).alias("n_sites"))


def species_occupancy(t: SourceTables, from_year: int = 2016) -> DataFrame:
    """Per scheme, year and species: total count and the share of surveyed
    sites and sections where the species was recorded."""
    rows = counts_extract(t, years=(from_year, None)).where(F.col("year") >= from_year)
    denom = rows.groupBy("scheme", "year").agg(F.count_distinct("location").alias("n_loc"),
                                               F.count_distinct("sublocation").alias("n_sub"))
    per_species = rows.where(F.col("species_id").isNotNull()).groupBy("scheme", "year", "species_id").agg(
        total_count(F.col("count")).alias("total"),
        F.count_distinct("location").alias("loc"), F.count_distinct("sublocation").alias("sub"))
    return per_species.join(denom, ["scheme", "year"]).select(
        "scheme", "year", "species_id", "total",
        round_even(F.try_divide(F.col("loc"), F.col("n_loc")), 3).alias("site_share"),
        F.when(F.col("n_sub") > 0, round_even(F.col("sub") / F.col("n_sub"), 3)).alias("section_share"))


def visits_per_year(t: SourceTables) -> DataFrame:
    """Distinct visits per scheme and year in the count table."""
    return counts_extract(t).groupBy("scheme", "year").agg(F.count_distinct("visit_id").alias("n_visits"))


def visit_totals(t: SourceTables, scheme: str | None = None) -> DataFrame:
    """Totals per visit, section, species, life stage and activity for visits
    marked for analysis and not rejected."""
    rows = counts_extract(t, extra=("validation_status", "for_analysis")).where(
        F.coalesce(F.col("for_analysis"), F.lit(False)) & codes.not_rejected(F.col("validation_status"))
        & F.col("species_id").isNotNull())
    if scheme is not None:
        rows = rows.where(F.col("scheme") == scheme)
    return rows.groupBy("visit_id", "scheme", "location", "sublocation", "year", "species_id", "life_stage",
                        "activity").agg(total_count(F.col("count")).alias("total"),
                                        F.count(F.lit(1)).alias("n_records"))


def data_request(t: SourceTables, schemes: list[str] | None = None, first_year: int = 2016,
                 last_year: int = 2025, target_only: bool = True,
                 site_name_pattern: str | None = None) -> DataFrame:
    """Record-level extract for an outside data request, with visit details
    and the centroid of the main site."""
    rows = counts_extract(t, extra=("main_site_id",), years=(first_year, last_year)).where(
        F.col("species_id").isNotNull() & F.col("year").between(first_year, last_year))
    if schemes is not None:
        rows = rows.where(F.col("scheme").isin(list(schemes)))
    if target_only:
        rows = rows.where(F.col("is_target_species"))
    if site_name_pattern is not None:
        rows = rows.where(F.lower(F.col("location")).contains(site_name_pattern.lower()))
    visits = visits_extract(t).select("visit_id", "visit_status", "lead_observer", "notes")
    centre = base.site_centroids(t, id_alias="main_site_id")
    return rows.join(visits, "visit_id", "left").join(centre, "main_site_id", "left").select(
        "observation_id", "visit_id", "scheme", "location", "sublocation", "date", "visit_status",
        "lead_observer", "notes", "species_id", "common_name", "life_stage", "count", "x", "y",
        F.col("cx").alias("site_x"), F.col("cy").alias("site_y"))


def prefer_point_counts(t: SourceTables) -> DataFrame:
    """Per visit, species and life stage, the total count where located
    records replace unlocated ones in visits that have any located record."""
    rows = counts_extract(t).where(F.col("species_id").isNotNull() & codes.usable_count(F.col("count")))
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    any_located = rows.groupBy("visit_id").agg(F.max(located.cast("int")).alias("used"))
    rows = rows.join(any_located, "visit_id").withColumn("used_points", F.col("used") == 1)
    rows = rows.where(~F.col("used_points") | located)
    return rows.groupBy("visit_id", "species_id", "life_stage", "used_points").agg(
        F.sum("count").cast("bigint").alias("total")).select(
        "visit_id", "species_id", "life_stage", "total", "used_points")


def species_totals(t: SourceTables, from_year: int = 2016) -> DataFrame:
    """Total count per scheme and target species since a start year."""
    rows = counts_extract(t, years=(from_year, None)).where((F.col("year") >= from_year)
                                                            & F.col("is_target_species"))
    return rows.groupBy("scheme", "species_id", "common_name").agg(
        total_count(F.col("count")).alias("total"), F.count(F.lit(1)).alias("n_records"))


def site_year_summary(t: SourceTables) -> DataFrame:
    """Per site, year and species: total, largest record, visits of that site
    and year, and mean count per visit."""
    rows = counts_extract(t)
    visits = rows.groupBy("scheme", "location", "year").agg(F.count_distinct("visit_id").alias("n_visits"))
    per = rows.where(F.col("species_id").isNotNull() & codes.usable_count(F.col("count"))).groupBy(
        "scheme", "location", "year", "species_id").agg(F.sum("count").cast("bigint").alias("total"),
                                                        F.max("count").alias("max_record"))
    return per.join(visits, ["scheme", "location", "year"]).select(
        "scheme", "location", "year", "species_id", "total", "max_record", "n_visits",
        round_even(F.col("total") / F.col("n_visits"), 2).alias("mean_per_visit"))


def active_main_sites(t: SourceTables) -> DataFrame:
    """Active main sites with scheme name (``location`` is the site name)."""
    return (t.sites.where(F.col("is_active") & is_main_site(F.col("parent_id")))
            .join(base.schemes(t).select("scheme_id", "scheme", "scheme_type", "species_group"), "scheme_id", "left")
            .withColumnRenamed("name", "location"))


def latest_survey(t: SourceTables) -> DataFrame:
    """For each active main site: its latest year with visits and the visits
    per status label in that year."""
    sites = active_main_sites(t).select("site_id", "scheme", "location")
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "status"]).select(
        F.col("main_site_id").alias("site_id"), "year",
        F.coalesce(codes.visit_status_label(F.col("status")), F.lit("unknown")).alias("visit_status"))
    v = v.join(sites.select("site_id"), "site_id", "left_semi")
    latest = v.groupBy("site_id").agg(F.max("year").alias("latest_year"))
    per = (v.join(latest, "site_id").where(F.col("year") == F.col("latest_year"))
           .groupBy("site_id", "latest_year", "visit_status").agg(F.count(F.lit(1)).alias("n_visits")))
    return sites.join(per, "site_id", "left").select(
        "site_id", "scheme", "location", F.col("latest_year").cast("int").alias("latest_year"), "visit_status",
        "n_visits")


def bycatch(t: SourceTables, species_id: int = 1001) -> DataFrame:
    """Records of a species made as non-target, per scheme and site."""
    rows = counts_extract(t).where((F.col("species_id") == species_id) & ~F.col("is_target_species"))
    return rows.groupBy("scheme", "location").agg(
        F.count(F.lit(1)).alias("n_records"), total_count(F.col("count")).alias("total"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def site_zones_by_centroid(t: SourceTables, layers: list[str], sites: DataFrame | None = None) -> DataFrame:
    """(site_id, one column per layer): the zone of each layer containing the
    site's centroid, found for all layers in one spatial join; boundary
    counts as inside, ties go to the lowest zone id."""
    c = base.site_centroids(t, sites).select("site_id", F.col("cx").alias("x"), F.col("cy").alias("y"))
    hits = spatial.zone_containing_point(c, base.zone_geometry(t, layers), "site_id", by=("layer",))
    return hits.groupBy("site_id").agg(*[
        F.max(F.when(F.col("layer") == layer, F.col("zone"))).alias(layer) for layer in layers])


def site_zone_by_centroid(t: SourceTables, layer: str, sites: DataFrame | None = None) -> DataFrame:
    """(site_id, zone) for the zone of ``layer`` containing each site's
    centroid; boundary counts as inside, ties go to the lowest zone id."""
    c = base.site_centroids(t, sites).select("site_id", F.col("cx").alias("x"), F.col("cy").alias("y"))
    return spatial.zone_containing_point(c, base.zone_geometry(t, [layer]), "site_id").select(
        "site_id", F.col("zone").alias(layer))


def season_overview(t: SourceTables, since: str | _dt.date = "2025-01-01") -> DataFrame:
    """Every active main site with its province, its visits since a date and
    its species totals; unvisited sites stay with one empty row."""
    sites = active_main_sites(t)
    province = site_zone_by_centroid(t, "province", sites)
    since_col = F.lit(since).cast("date")
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status"]).where(
        (F.col("start_date") >= since_col) & codes.not_rejected(F.col("validation_status")))
    n_visits = v.groupBy(F.col("main_site_id").alias("site_id")).agg(F.count(F.lit(1)).alias("n_visits"))
    rows = counts_extract(t, extra=("main_site_id",)).where(
        (F.col("date") >= since_col) & F.col("species_id").isNotNull())
    totals = rows.groupBy(F.col("main_site_id").alias("site_id"), "species_id").agg(
        F.sum(F.when(codes.usable_count(F.col("count")), F.col("count"))).cast("bigint").alias("total"))
    return (sites.select("site_id", "scheme", "location")
            .join(province.withColumnRenamed("province", "province"), "site_id", "left")
            .join(n_visits, "site_id", "left")
            .join(totals, "site_id", "left")
            .select("site_id", "scheme", "location", "province",
                    F.coalesce(F.col("n_visits"), F.lit(0)).cast("bigint").alias("n_visits"), "species_id",
                    "total"))


def trap_effort(t: SourceTables, protocol_tag: str = "trap") -> DataFrame:
    """Catch and number of traps per main site and date for trap visits, with
    province and ecoregion of the site centroid."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "protocol", "start_date", "status",
                              "validation_status"]).where(
        codes.not_rejected(F.col("validation_status")) & F.col("protocol").contains(protocol_tag))
    s = t.samples.select("sample_id", "visit_id")
    o = t.observations.select("sample_id", "number_min")
    catch = (v.select("visit_id").join(s, "visit_id").join(o, "sample_id")
             .groupBy("visit_id").agg(F.sum(F.when(codes.usable_count(F.col("number_min")),
                                                   F.col("number_min"))).alias("catch")))
    traps = v.select("visit_id").join(s, "visit_id").groupBy("visit_id").agg(
        F.count_distinct("sample_id").alias("n_samples"))
    per_visit = v.join(catch, "visit_id", "left").join(traps, "visit_id", "left")
    per_day = per_visit.groupBy(F.col("main_site_id").alias("site_id"), "date").agg(
        F.coalesce(F.sum("catch"), F.lit(0)).cast("bigint").alias("catch"),
        F.sum(F.coalesce(F.col("n_samples"), F.lit(0))).alias("traps_all"),
        F.min(F.coalesce(F.col("status") == 1, F.lit(False))).alias("all_per_protocol"))
    sites = t.sites.join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left").select(
        "site_id", "scheme", F.col("name").alias("location"), "geom_wkt")
    sites_used = sites.join(per_day.select("site_id").distinct(), "site_id", "left_semi")
    zones = site_zones_by_centroid(t, ["province", "ecoregion"], sites_used)
    return (per_day.join(sites.drop("geom_wkt"), "site_id", "left").join(zones, "site_id", "left")
            .select("site_id", "scheme", "location", "date", "province", "ecoregion", "catch",
                    F.when(F.col("all_per_protocol"), F.col("traps_all")).cast("bigint").alias("n_traps")))


def trap_counts(t: SourceTables, protocol_tag: str = "trap") -> DataFrame:
    """Catch per trap of every non-rejected visit of schemes that use traps.

    Samples of trap visits are traps, numbered by sample id within the visit,
    empty ones included.  Only target species are listed; a sample without
    them and a visit without samples keep one row.
    """
    trapped = F.col("protocol").contains(protocol_tag)
    trapping = F.broadcast(t.visits.where(trapped).select("scheme_id").distinct())  # schemes do not grow
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "protocol", "start_date", "status",
                              "validation_status"]).where(codes.not_rejected(F.col("validation_status")))
    v = v.join(trapping, "scheme_id", "left_semi")
    number = F.row_number().over(Window.partitionBy("visit_id").orderBy("sample_id")).cast("bigint")
    traps = v.join(t.samples.select("sample_id", "visit_id"), "visit_id", "left").withColumn(
        "trap_number", F.when(trapped & F.col("sample_id").isNotNull(), number))
    wanted = base.target_pairs(t).where("is_target_species").select("scheme_id", "species_id")
    caught = (t.observations.select("observation_id", "sample_id", "species_id", "sex", "life_stage", "number_min")
              .join(traps.select("sample_id", "scheme_id"), "sample_id")
              .join(F.broadcast(wanted), ["scheme_id", "species_id"]).drop("scheme_id"))
    visited = t.sites.join(v.select(F.col("main_site_id").alias("site_id")), "site_id", "left_semi")
    zones = site_zones_by_centroid(t, ["province", "ecoregion"], visited).withColumnRenamed("site_id", "main_site_id")
    return (traps.join(caught, "sample_id", "left").join(zones, "main_site_id", "left")
            .select("visit_id", "sample_id", "observation_id", "scheme", "protocol", "location", "province", "ecoregion",
                    "date", codes.visit_status_label(F.col("status")).alias("visit_status"), "trap_number", "species_id",
                    "sex", "life_stage", F.col("number_min").alias("count")))


def habitat_table(t: SourceTables, attributes: list[str] = HABITAT_ATTRIBUTES) -> DataFrame:
    """One row per visit with one column per visit covariate: 'not examined'
    dropped, booleans as yes/no, several distinct values joined with '; '."""
    vv = t.visit_values.join(t.visits.select("visit_id"), "visit_id", "left_semi")
    vv = vv.where(F.col("value").isNull() | (F.lower(F.trim(F.col("value"))) != "not examined"))
    value = (F.when(F.lower(F.col("value")) == "true", F.lit("yes"))
             .when(F.lower(F.col("value")) == "false", F.lit("no")).otherwise(F.col("value")))
    wide = (vv.withColumn("v", value).groupBy("visit_id").pivot("attribute", attributes)
            .agg(joined_distinct(F.col("v"), "; ")))
    return wide.select("visit_id", *[F.col(a).alias(a.replace(" ", "_")) for a in attributes])


def locate_observations(t: SourceTables) -> DataFrame:
    """Each counted record with a position: its own point, else a point on or
    inside the geometry of its sample's section or its main site."""
    rows = counts_extract(t, extra=("main_site_id", "sample_site_id")).where(
        F.col("observation_id").isNotNull())
    own = F.col("x").isNotNull() & F.col("y").isNotNull()
    rows = rows.withColumn("geo_site", F.coalesce(F.col("sample_site_id"), F.col("main_site_id")))
    anchor = base.with_geometry(t.sites.select("site_id", "geom_wkt")).select(
        F.col("site_id").alias("geo_site"), F.when(F.col("g").isNotNull(), G.interior_point(F.col("g"))).alias("a"))
    rows = rows.join(anchor, "geo_site", "left")
    on_site = F.col("a").isNotNull()
    return rows.select(
        "observation_id", "visit_id",
        F.when(own, F.col("x")).when(on_site, F.col("a.x")).alias("x"),
        F.when(own, F.col("y")).when(on_site, F.col("a.y")).alias("y"),
        F.when(own, F.lit("observation")).when(on_site, F.lit("site")).alias("source"))


def _area_zone(t: SourceTables, zone_id: int | None) -> DataFrame:
    z = base.zone_geometry(t)
    if zone_id is None:
        first = z.where(F.col("layer") == "reserve").agg(F.min("zone_id").alias("zone_id"))
        return z.join(first, "zone_id", "left_semi")
    return z.where(F.col("zone_id") == zone_id)


def area_sites(t: SourceTables, zone_id: int | None = None, name_pattern: str | None = None) -> DataFrame:
    """Active main sites whose valid geometry meets the area, or whose name
    matches ``name_pattern`` (case-insensitive substring)."""
    sites = active_main_sites(t).select("site_id", "location", "geom_wkt")
    g = base.add_shape_columns(sites.withColumn("g", G.parse_wkt(F.col("geom_wkt"))))
    g = g.where(base.valid_geometry(F.col("g"), F.col("e")))
    hits = spatial.features_meeting(g, _area_zone(t, zone_id), "site_id").select("site_id")
    if name_pattern is not None:
        by_name = sites.where(F.lower(F.col("location")).contains(name_pattern.lower())).select("site_id")
        hits = hits.unionByName(by_name)
    return hits.distinct()


def area_counts(t: SourceTables, zone_id: int | None = None, name_pattern: str | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Animal and plant records of non-rejected visits at sites of an area."""
    chosen = area_sites(t, zone_id, name_pattern).withColumnRenamed("site_id", "main_site_id")
    animals = counts_extract(t, extra=("main_site_id",)).where(F.col("observation_id").isNotNull()).select(
        F.lit("animal").alias("kind"), "observation_id", F.col("main_site_id"), "scheme", "location", "date",
        "species_id", "life_stage", "count", "visit_id", "year")
    plants = plant_counts_extract(t, extra=("main_site_id", "year")).where(
        codes.not_rejected(F.col("validation_status"))).select(
        F.lit("plant").alias("kind"), "observation_id", "main_site_id", "scheme", "location", "date",
        "species_id", F.lit(None).cast("string").alias("life_stage"), F.col("class_max").alias("count"),
        "visit_id", "year")
    rows = animals.unionByName(plants).join(chosen, "main_site_id", "left_semi")
    return rows.select("kind", "observation_id", F.col("main_site_id").alias("site_id"), "scheme", "location",
                       "date", "species_id", "life_stage", "count", *keep)


def area_trends(t: SourceTables, zone_id: int | None = None, name_pattern: str | None = None) -> DataFrame:
    """Per scheme, species and year in an area: sites, visits, total, mean per
    visit and presence."""
    rows = area_counts(t, zone_id, name_pattern, keep=("visit_id", "year")).where(
        (F.col("kind") == "animal") & codes.usable_count(F.col("count")) & F.col("species_id").isNotNull())
    per_visit = rows.groupBy("visit_id", "scheme", "species_id", "year", "site_id").agg(
        F.sum("count").alias("visit_total"))
    out = per_visit.groupBy("scheme", "species_id", "year").agg(
        F.count_distinct("site_id").alias("n_sites"), F.count_distinct("visit_id").alias("n_visits"),
        F.sum("visit_total").cast("bigint").alias("total"))
    return out.select("scheme", "species_id", "year", "n_sites", "n_visits", "total",
                      (F.col("total") / F.col("n_visits")).alias("mean_per_visit"),
                      (F.col("total") > 0).alias("present"))


def area_observations(t: SourceTables, zone_id: int | None = None, name_pattern: str | None = None) -> DataFrame:
    """One point table for an area, for map display: located animal counts at
    their own point, unlocated ones at the centroid of their section or site,
    and plant records at their point with the midpoint of their class.  Each
    row is marked present (count > 0) or zero."""
    chosen = area_sites(t, zone_id, name_pattern).withColumnRenamed("site_id", "main_site_id")
    animals = counts_extract(t, extra=("main_site_id", "sample_site_id")).where(
        F.col("observation_id").isNotNull() & codes.usable_count(F.col("count"))).join(
        chosen, "main_site_id", "left_semi")
    centre = base.site_centroids(t, id_alias="geo_site")
    animals = animals.withColumn("geo_site", F.coalesce("sample_site_id", "main_site_id")).join(
        centre, "geo_site", "left")
    own = F.col("x").isNotNull() & F.col("y").isNotNull()
    a = animals.select(
        F.lit("animal").alias("kind"), "observation_id", "visit_id", "scheme", "location", "sublocation",
        "date", "species_id", "life_stage", F.col("count").cast("double").alias("count"),
        F.when(own, F.col("x")).otherwise(F.col("cx")).alias("x"),
        F.when(own, F.col("y")).otherwise(F.col("cy")).alias("y"),
        F.when(own, F.lit("observation")).otherwise(F.lit("centroid")).alias("position_source"))
    a = a.where(F.col("x").isNotNull())
    plants = plant_counts_extract(t, extra=("main_site_id", "x", "y")).where(
        codes.not_rejected(F.col("validation_status")) & F.col("has_point")).join(chosen, "main_site_id",
                                                                                    "left_semi")
    p = plants.select(
        F.lit("plant").alias("kind"), "observation_id", "visit_id", "scheme", "location",
        F.lit(None).cast("string").alias("sublocation"), "date", "species_id",
        F.lit(None).cast("string").alias("life_stage"),
        ((F.col("class_min") + F.col("class_max")) / 2.0).alias("count"), "x", "y",
        F.lit("observation").alias("position_source"))
    return a.unionByName(p).withColumn("present", F.col("count") > 0)


def approx_count_quantiles(t: SourceTables, accuracy: int = 10000) -> DataFrame:
    """Per species: number of usable counts and approximate median and 90th
    percentile (Greenwald-Khanna sketch; rank error about 1/accuracy of n)."""
    o = t.observations.where(F.col("species_id").isNotNull() & codes.usable_count(F.col("number_min")))
    return o.groupBy("species_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("number_min", 0.5, accuracy).cast("bigint").alias("q50"),
        F.percentile_approx("number_min", 0.9, accuracy).cast("bigint").alias("q90"))


def late_entries(t: SourceTables, min_days: int = 365) -> DataFrame:
    """Data-entry delay per scheme and year of the visit: visits, visits
    entered at least ``min_days`` after their start date, their share, and
    the median and largest delay in days.  Late entries change reports of
    closed years, so they are worth watching per scheme."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "created"]).select(
        "scheme", F.col("year").cast("int").alias("year"),
        F.datediff(F.to_date("created"), F.col("start_date")).alias("delay"))
    # the exact median comes from the counts per delay (at most a few
    # thousand distinct days per group), never from a group's raw values
    per_day = v.groupBy("scheme", "year", "delay").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("scheme", "year")
    ranked = (per_day.withColumn("n", F.sum("k").over(w))
              .withColumn("upto", F.sum("k").over(w.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    per = ranked.groupBy("scheme", "year").agg(
        F.first("n").alias("n_visits"), F.sum(F.when(F.col("delay") >= min_days, F.col("k"))).alias("n_late"),
        ((F.min(F.when(F.col("upto") >= lo, F.col("delay"))) + F.min(F.when(F.col("upto") >= hi, F.col("delay"))))
         / 2.0).alias("median_delay_days"),
        F.max("delay").alias("max_delay_days"))
    per = per.withColumn("n_late", F.coalesce(F.col("n_late"), F.lit(0)).cast("bigint"))
    return per.select("scheme", "year", "n_visits", "n_late",
                      round_even(F.col("n_late") / F.col("n_visits"), 3).alias("share_late"),
                      "median_delay_days", F.col("max_delay_days").cast("bigint").alias("max_delay_days"))


def validation_overview(t: SourceTables) -> DataFrame:
    """Observations per scheme, year and validation label (as in the plant
    validation extract), with the share of the scheme-year they make up."""
    o = t.observations.select("sample_id", "validation_status")
    s = t.samples.select("sample_id", "visit_id")
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date"]).select("visit_id", "scheme", "year")
    rows = o.join(s, "sample_id").join(v, "visit_id").select(
        "scheme", F.col("year").cast("int").alias("year"),
        codes.observation_validation_label(F.col("validation_status")).alias("validation"))
    per = rows.groupBy("scheme", "year", "validation").agg(F.count(F.lit(1)).alias("n_observations"))
    total = F.sum("n_observations").over(Window.partitionBy("scheme", "year"))
    return per.select("scheme", "year", "validation", "n_observations",
                      round_even(F.col("n_observations") / total, 3).alias("share"))
