"""Volunteers and planning: contact lists, field days, rosters, new
registrations, activity, participation and follow-up of under-surveyed
sites.

People are identified by ``person_id`` throughout, never by name, so two
namesakes stay apart and one person with two spellings stays one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import codes
from sightline.functions import geometry as G
from sightline.functions.expressions import full_name, is_main_site, joined_distinct
from sightline.operators import spatial
from sightline.operators.graph import connected_components
from sightline.plans import base
from sightline.plans.extracts import visit_observer_pairs
from sightline.plans.reports import active_main_sites
from sightline.sources.tables import SourceTables


def scheme_members(t: SourceTables) -> DataFrame:
    """(person_id, scheme_id) for everyone who claims or backs up a site of a
    scheme, or leads or co-observes one of its visits."""
    claims = t.sites.where(F.col("claimant_id").isNotNull()).select(
        F.col("claimant_id").alias("person_id"), "scheme_id")
    backups = t.site_backups.select("site_id", "person_id").join(
        t.sites.select("site_id", "scheme_id"), "site_id").select("person_id", "scheme_id")
    observers = visit_observer_pairs(t.visits.select("visit_id", "person_id", "co_observer_ids")).join(
        t.visits.select("visit_id", "scheme_id"), "visit_id").select("person_id", "scheme_id")
    return claims.unionByName(backups).unionByName(observers).distinct()


def volunteer_contacts(t: SourceTables, species_group: str | None = None) -> DataFrame:
    """Contact list of people active in the schemes of a species group (all
    groups by default), each person's schemes joined into one field."""
    m = scheme_members(t).join(base.schemes(t).select("scheme_id", "scheme", "species_group"), "scheme_id")
    if species_group is not None:
        m = m.where(F.col("species_group") == species_group)
    per_person = m.groupBy("person_id").agg(joined_distinct(F.col("scheme"), ", ").alias("schemes"))
    return per_person.join(t.persons, "person_id").select(
        "person_id", "first_name", "last_name", "email", "city", "postal_code", "schemes")


def volunteer_days(t: SourceTables, from_year: int = 2016) -> DataFrame:
    """Each non-staff observer's field days in their busiest year, with the
    schemes of that year, and their field days over all years."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date"])
    pairs = visit_observer_pairs(t.visits.select("visit_id", "person_id", "co_observer_ids"))
    staff = t.persons.where(F.col("is_staff")).select("person_id")
    rows = (pairs.join(staff, "person_id", "left_anti").join(v, "visit_id")
            .where(F.col("year") >= from_year).select("person_id", "year", "date", "scheme"))
    per_year = rows.groupBy("person_id", "year").agg(
        F.count_distinct("date").alias("n_days"), joined_distinct(F.col("scheme"), ", ").alias("schemes"))
    w = Window.partitionBy("person_id").orderBy(F.desc("n_days"), F.desc("year"))
    busiest = per_year.withColumn("k", F.row_number().over(w)).where(F.col("k") == 1)
    total = rows.groupBy("person_id").agg(F.count_distinct("date").alias("person_days_total"))
    return busiest.join(total, "person_id").select(
        "person_id", F.col("year").cast("int").alias("busiest_year"), "n_days", "schemes", "person_days_total")


def volunteers_by_zone(t: SourceTables, layer: str = "reserve") -> DataFrame:
    """Per zone of a layer and active main site meeting it: the lead observer
    and the interested backups."""
    sites = active_main_sites(t).select("site_id", "scheme", "location", "claimant_id", "geom_wkt")
    g = base.add_shape_columns(sites.withColumn("g", G.parse_wkt(F.col("geom_wkt"))).where(F.col("g").isNotNull()))
    hits = spatial.features_meeting(g, base.zone_geometry(t, [layer]), "site_id")
    names = t.persons.select("person_id", full_name(F.col("first_name"), F.col("last_name")).alias("name"))
    lead = sites.select("site_id", F.col("claimant_id").alias("person_id")).join(names, "person_id", "left")
    backups = (t.site_backups.where(F.col("interested")).select("site_id", "person_id")
               .join(names, "person_id", "left").groupBy("site_id")
               .agg(joined_distinct(F.col("name"), "; ").alias("backups")))
    return (hits.join(sites.select("site_id", "scheme", "location"), "site_id")
            .join(lead.select("site_id", F.col("name").alias("lead")), "site_id", "left")
            .join(backups, "site_id", "left")
            .select("zone_id", "zone", "site_id", "scheme", "location", "lead", "backups"))


def volunteer_roster(t: SourceTables) -> DataFrame:
    """One row per person and scheme listing the person's active main sites as
    lead and as interested backup.  People without a first name or e-mail
    address are left out."""
    sites = active_main_sites(t).select("site_id", "scheme", "location", "claimant_id")
    leads = sites.where(F.col("claimant_id").isNotNull()).select(
        F.col("claimant_id").alias("person_id"), "site_id", "scheme", "location", F.lit("lead").alias("role"))
    backups = t.site_backups.where(F.col("interested")).select("site_id", "person_id").join(
        sites.select("site_id", "scheme", "location"), "site_id").withColumn("role", F.lit("backup"))
    roles = leads.unionByName(backups)
    ok = t.persons.where(
        (F.coalesce(F.trim(F.col("first_name")), F.lit("")) != "")
        & (F.coalesce(F.trim(F.col("email")), F.lit("")) != ""))
    per = roles.groupBy("person_id", "scheme").agg(
        joined_distinct(F.when(F.col("role") == "lead", F.col("location")), ", ").alias("lead_sites"),
        joined_distinct(F.when(F.col("role") == "backup", F.col("location")), ", ").alias("backup_sites"),
        F.count_distinct("site_id").alias("n_sites"))
    return per.join(ok, "person_id").select("person_id", "scheme", "first_name", "last_name", "email",
                                            "lead_sites", "backup_sites", "n_sites")


def new_registrations(t: SourceTables, cutoff: str | _dt.date = "2025-01-01") -> DataFrame:
    """Site registrations since a cut-off: backups changed after it, and claims
    that were neither a claim nor an interested backup before it.

    The previous snapshot is reconstructed from the ``updated`` stamps: the
    claims of sites updated before the cut-off and the backup rows updated
    before it.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    claims = t.sites.where(F.col("claimant_id").isNotNull()).select(
        "site_id", F.col("claimant_id").alias("person_id"), "updated")
    backups = t.site_backups.select("site_id", "person_id", "interested", "updated")
    prev_claims = claims.where(F.col("updated") < cut).select("site_id", "person_id")
    prev_backups = backups.where(F.col("updated") < cut)
    prev_pairs = prev_claims.unionByName(
        prev_backups.where(F.col("interested")).select("site_id", "person_id"))
    prev_people = prev_claims.select("person_id").unionByName(prev_backups.select("person_id")).distinct()
    new_backups = backups.where(F.col("updated") >= cut).select(
        "site_id", "person_id", F.lit("backup").alias("role"), "updated")
    new_claims = (claims.where(F.col("updated") >= cut)
                  .join(prev_pairs, ["site_id", "person_id"], "left_anti")
                  .select("site_id", "person_id", F.lit("lead").alias("role"), "updated"))
    rows = new_backups.unionByName(new_claims).distinct()
    flagged = prev_people.withColumn("known", F.lit(True))
    return rows.join(flagged, "person_id", "left").select(
        "site_id", "person_id", "role", "updated", F.col("known").isNull().alias("is_new_person"))


def observer_activity(t: SourceTables) -> DataFrame:
    """Per person, scheme and role: visits and first and last year; members
    who never observed in a scheme keep one row with no role."""
    v = t.visits.select("visit_id", "scheme_id", F.year("start_date").alias("year"))
    pairs = visit_observer_pairs(t.visits.select("visit_id", "person_id", "co_observer_ids")).join(v, "visit_id")
    active = pairs.groupBy("person_id", "scheme_id", "role").agg(
        F.count_distinct("visit_id").alias("n_visits"), F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"))
    idle = (scheme_members(t).join(pairs.select("person_id", "scheme_id").distinct(), ["person_id", "scheme_id"],
                                   "left_anti")
            .select("person_id", "scheme_id", F.lit(None).cast("string").alias("role"),
                    F.lit(0).cast("bigint").alias("n_visits"), F.lit(None).cast("int").alias("first_year"),
                    F.lit(None).cast("int").alias("last_year")))
    return active.unionByName(idle).join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left").select(
        "person_id", "scheme", "role", "n_visits", "first_year", "last_year")


def participation(t: SourceTables) -> DataFrame:
    """Distinct observers, scheme-site pairs and visits per scheme and year,
    and per year over all schemes (scheme NULL)."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status"]).where(
        codes.not_rejected(F.col("validation_status")))
    pairs = visit_observer_pairs(t.visits.select("visit_id", "person_id", "co_observer_ids"))
    rows = v.select("visit_id", "scheme_id", "scheme", "main_site_id", F.col("year").cast("int").alias("year")).join(
        pairs.select("visit_id", "person_id"), "visit_id", "left")
    agg = [F.count_distinct("person_id").alias("n_observers"),
           F.count_distinct("scheme_id", "main_site_id").alias("n_site_pairs"),
           F.count_distinct("visit_id").alias("n_visits")]
    per_scheme = rows.groupBy("scheme", "year").agg(*agg)
    overall = rows.groupBy("year").agg(*agg).withColumn("scheme", F.lit(None).cast("string"))
    return per_scheme.unionByName(overall).select("scheme", "year", "n_observers", "n_site_pairs", "n_visits")


def approx_observers_per_scheme_year(t: SourceTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct observers per scheme and year and the exact number
    of visits.

    Each group is estimated with a HyperLogLog++ sketch (relative standard
    deviation ``rsd``).
    """
    v = t.visits.where(codes.not_rejected(F.col("validation_status"))).select(
        "visit_id", "scheme_id", F.year("start_date").cast("int").alias("year"), "person_id", "co_observer_ids")
    people = v.select("scheme_id", "year",
                      F.explode(F.concat(F.array("person_id"), F.coalesce(
                          "co_observer_ids", F.array().cast("array<bigint>")))).alias("observer")).where(
        F.col("observer").isNotNull())
    observers = people.groupBy("scheme_id", "year").agg(
        F.approx_count_distinct("observer", rsd).alias("n_observers_approx"))
    visits = v.groupBy("scheme_id", "year").agg(F.count(F.lit(1)).alias("n_visits"))
    return visits.join(observers, ["scheme_id", "year"], "left").select(
        "scheme_id", "year", F.coalesce("n_observers_approx", F.lit(0)).cast("bigint").alias("n_observers_approx"),
        "n_visits")


def visits_without_track(t: SourceTables, species_group: str | None = None) -> DataFrame:
    """Non-rejected visits without a GPS track whose lead observer has an
    account at the outside recording portal."""
    v = t.visits.where(F.col("track_wkt").isNull() & codes.not_rejected(F.col("validation_status"))).join(
        base.schemes(t).select("scheme_id", "scheme", "species_group"), "scheme_id", "left")
    if species_group is not None:
        v = v.where(F.col("species_group") == species_group)
    p = t.persons.where(F.coalesce(F.trim(F.col("outside_account")), F.lit("")) != "").select(
        "person_id", "outside_account")
    return v.join(p, "person_id").select("visit_id", "scheme", F.col("start_date").alias("date"), "person_id",
                                         "outside_account")


def follow_up_sites(t: SourceTables, years: tuple[int, int] = (2023, 2025), min_visits: int = 3) -> DataFrame:
    """Sampled active main sites where no year in range reached ``min_visits``
    target visits, with region and the claimant's contact."""
    sites = active_main_sites(t).where(F.col("is_sample"))
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "for_targets",
                              "validation_status"]).where(
        F.coalesce(F.col("for_targets"), F.lit(False)) & codes.not_rejected(F.col("validation_status"))
        & F.col("year").between(years[0], years[1]))
    per_year = v.groupBy("main_site_id", "year").agg(F.count(F.lit(1)).alias("n"))
    best = per_year.groupBy(F.col("main_site_id").alias("site_id")).agg(F.max("n").alias("best"))
    p = t.persons.select(F.col("person_id").alias("claimant_id"), "first_name", "last_name", "email")
    return (sites.join(best, "site_id", "left")
            .withColumn("best", F.coalesce(F.col("best"), F.lit(0)).cast("bigint"))
            .where(F.col("best") < min_visits)
            .join(p, "claimant_id")
            .select("site_id", "scheme", "location", "region", "best", "first_name", "last_name", "email"))


def observer_groups(t: SourceTables) -> DataFrame:
    """Teams of observers: people linked by sharing any visit, as connected
    components labelled by their smallest person id."""
    pairs = visit_observer_pairs(t.visits.select("visit_id", "person_id", "co_observer_ids"))
    # link every observer of a visit to the visit's smallest observer id
    anchor = pairs.groupBy("visit_id").agg(F.min("person_id").alias("anchor"))
    edges = pairs.join(anchor, "visit_id").select(F.col("person_id").alias("src"), F.col("anchor").alias("dst"))
    comp = connected_components(edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(size, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("group_id"), "group_size")
