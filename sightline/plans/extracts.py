"""Extracts: flatten the normalised fieldwork tables into analysis-ready
tables (visits, counts, plant counts, covariates, tracks, sites, observers).

Each function takes the source tables and returns one DataFrame.  The large
fact chain is joined from the small end: visits are filtered first, joined to
their samples, and only then to the observations, so the largest table is
shuffled once on ``sample_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import codes
from sightline.functions import geometry as G
from sightline.functions.expressions import full_name, is_main_site, joined_distinct, one_line
from sightline.plans import base
from sightline.sources.tables import SourceTables

VISITS_COLUMNS = [
    "visit_id", "species_group", "scheme", "protocol", "location", "sublocation", "year", "date",
    "day_of_year", "visit_status", "validation_status", "for_targets", "for_analysis",
    "lead_observer", "notes",
]

COUNTS_COLUMNS = [
    "sample_id", "observation_id", "visit_id", "species_group", "scheme", "protocol", "location",
    "sublocation", "year", "date", "not_counted", "species_id", "common_name", "scientific_name",
    "is_target_species", "activity", "life_stage", "sex", "count", "count_type", "x", "y",
]


def visits_extract(t: SourceTables) -> DataFrame:
    """One row per visit with scheme, main site, status label, year and lead observer.

    Rejected visits stay.  Notes are flattened to one line.
    """
    v = base.visits_filed(t)
    p = t.persons.select("person_id", full_name(F.col("first_name"), F.col("last_name")).alias("lead_observer"))
    return v.join(p, "person_id", "left").select(
        "visit_id", "species_group", "scheme", "protocol", "location", "sublocation",
        F.col("year").cast("int").alias("year"), "date",
        F.dayofyear("date").cast("int").alias("day_of_year"),
        codes.visit_status_label(F.col("status")).alias("visit_status"),
        "validation_status", "for_targets", "for_analysis", "lead_observer",
        one_line(F.col("notes")).alias("notes"),
    )


def _usable_samples(t: SourceTables) -> DataFrame:
    """Samples that are not placeholders: notes present and not 'dummy sample'."""
    notes = F.lower(F.trim(F.col("notes")))
    return t.samples.where(F.col("notes").isNotNull() & (notes != "dummy sample"))


#: Columns that ``counts_extract(..., extra=...)`` can carry along for later steps.
COUNTS_EXTRA = ("scheme_id", "main_site_id", "sample_site_id", "validation_status", "for_analysis")


def in_years(date: F.Column, years: tuple[int | None, int | None] | None) -> F.Column:
    """``date`` within the inclusive range of years (either end open).

    Written as a date range rather than on ``year(date)`` so the scan can
    skip files and row groups by their date statistics."""
    cond = F.lit(True)
    if years is not None and years[0] is not None:
        cond = cond & (date >= F.make_date(F.lit(years[0]), F.lit(1), F.lit(1)))
    if years is not None and years[1] is not None:
        cond = cond & (date <= F.make_date(F.lit(years[1]), F.lit(12), F.lit(31)))
    return cond


def counts_extract(t: SourceTables, excluded_schemes: list[str] | None = None,
                   extra: tuple[str, ...] = (), years: tuple[int | None, int | None] | None = None) -> DataFrame:
    """The animal count table: one row per observation, or per empty sample.

    Plant schemes, rejected visits and placeholder samples are left out.
    The count is ``number_min`` as stored; adult dragonflies become ``imago``.
    ``extra`` names columns of ``COUNTS_EXTRA`` to keep for later steps;
    ``years`` (first, last; inclusive) limits the visits read.
    """
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "protocol", "start_date",
                              "validation_status", "for_analysis"])
    v = v.where(in_years(F.col("start_date"), years))
    v = v.where(codes.not_rejected(F.col("validation_status")) & (F.col("species_group") != "plants"))
    if excluded_schemes:
        v = v.where(~F.col("scheme").isin(list(excluded_schemes)))
    s = _usable_samples(t).select("sample_id", "visit_id", "not_counted",
                                  F.col("site_id").alias("sample_site_id"))
    v = v.drop("site_id", "scheme", "species_group")  # short texts of a small table: joined again after the shuffles
    o = t.observations.select("observation_id", "sample_id", "species_id", "activity", "life_stage",
                              "sex", "number_min", "count_type", "x", "y")
    sp = F.broadcast(t.species.select("species_id", "common_name", "scientific_name"))
    rows = (s.join(v, "visit_id")
            .join(o, "sample_id", "left")
            .join(base.schemes(t).select("scheme_id", "scheme", "species_group"), "scheme_id")
            .join(sp, "species_id", "left")
            .join(base.target_pairs(t), ["scheme_id", "species_id"], "left"))
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    return rows.select(
        "sample_id", "observation_id", "visit_id", "species_group", "scheme", "protocol", "location",
        "sublocation", F.col("year").cast("int").alias("year"), "date", "not_counted", "species_id",
        "common_name", "scientific_name",
        base.is_target(F.col("is_target_species"), F.col("species_id")).alias("is_target_species"),
        "activity",
        F.when((F.col("species_group") == "dragonflies") & (F.col("life_stage") == "adult"), F.lit("imago"))
        .otherwise(F.col("life_stage")).alias("life_stage"),
        "sex", F.col("number_min").alias("count"), "count_type",
        F.when(located, F.col("x")).alias("x"), F.when(located, F.col("y")).alias("y"),
        *extra,
    )


def plant_counts_extract(t: SourceTables, extra: tuple[str, ...] = (),
                         years: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Plant observations with abundance class and bounds, observer and
    has-point and has-track flags.  Rejected visits stay.  ``extra`` keeps
    further columns (``scheme_id``, ``main_site_id``, ``year``, ``x``, ``y``);
    ``years`` limits the visits read."""
    visits = t.visits.withColumn("has_track", F.col("track_wkt").isNotNull())  # so that no track is shuffled
    v = base.visits_filed(t.with_table("visits", visits), ["visit_id", "scheme_id", "site_id", "protocol", "start_date",
                                                           "validation_status", "person_id", "has_track"])
    v = v.where(in_years(F.col("start_date"), years)).where(F.col("species_group") == "plants")
    s = t.samples.select("sample_id", "visit_id")
    o = t.observations.select("observation_id", "sample_id", "species_id", "abundance_code",
                              "number_min", "number_max", "x", "y")
    sp = F.broadcast(t.species.select("species_id", "common_name"))
    p = t.persons.select("person_id", "first_name", "last_name")
    rows = (s.join(v, "visit_id").join(o, "sample_id").join(sp, "species_id", "left")
            .join(base.target_pairs(t), ["scheme_id", "species_id"], "left")
            .join(p, "person_id", "left"))
    cls = F.upper(F.trim(F.col("abundance_code")))
    lo, hi = codes.class_bounds(cls)
    return rows.select(
        "observation_id", "visit_id", "sample_id", "scheme", "protocol", "location", "date",
        "validation_status", "species_id", "common_name",
        base.is_target(F.col("is_target_species"), F.col("species_id")).alias("is_target_species"),
        cls.alias("abundance_class"), lo.alias("class_min"), hi.alias("class_max"),
        F.col("number_min").alias("count_min"), F.col("number_max").alias("count_max"),
        "first_name", "last_name",
        (F.col("x").isNotNull() & F.col("y").isNotNull()).alias("has_point"), "has_track",
        *extra,
    )


def plant_validation_extract(t: SourceTables) -> DataFrame:
    """Every plant observation with validation labels, a usable flag and the
    best available position: the observation's, else the sample's, else the
    centroid of the visit's site."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status"])
    v = v.where(F.col("species_group") == "plants").withColumnRenamed("validation_status", "visit_vs")
    s = t.samples.select("sample_id", "visit_id", F.col("x").alias("sx"), F.col("y").alias("sy"))
    o = t.observations.select("observation_id", "sample_id", "species_id", "validation_status", "x", "y")
    site_c = base.site_centroids(t)
    rows = o.join(s, "sample_id").join(v, "visit_id").join(site_c, "site_id", "left")
    own = F.col("x").isNotNull() & F.col("y").isNotNull()
    smp = F.col("sx").isNotNull() & F.col("sy").isNotNull()
    site = F.col("cx").isNotNull()
    return rows.select(
        "observation_id", "visit_id", "scheme", "date", "species_id",
        codes.visit_validation_label(F.col("visit_vs")).alias("visit_validation"),
        codes.observation_validation_label(F.col("validation_status")).alias("observation_validation"),
        (~(F.coalesce(F.col("visit_vs") == codes.REJECTED_VISIT, F.lit(False))
           | F.coalesce(F.col("validation_status") == codes.REJECTED_OBSERVATION, F.lit(False)))
         ).alias("usable"),
        F.when(own, F.col("x")).when(smp, F.col("sx")).when(site, F.col("cx")).alias("x"),
        F.when(own, F.col("y")).when(smp, F.col("sy")).when(site, F.col("cy")).alias("y"),
        F.when(own, F.lit("observation")).when(smp, F.lit("sample")).when(site, F.lit("site"))
        .alias("position_source"),
    )


def visit_covariates_extract(t: SourceTables) -> DataFrame:
    """Visit covariates in long form, values as delivered (repeats stay)."""
    v = t.visits.select("visit_id", "scheme_id", "protocol").join(
        base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left")
    return t.visit_values.join(v, "visit_id").select(
        "visit_id", "scheme", "protocol", F.col("attribute").alias("covariate"), "value", "unit")


def sample_covariates(t: SourceTables) -> DataFrame:
    """Sample covariates in long form, values as noted (repeats stay)."""
    v = t.visits.select("visit_id", "scheme_id", "protocol").join(
        base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left")
    noted = t.field_values.where(F.col("kind") == "sample").select("sample_id", "attribute", "value", "unit")
    return noted.join(t.samples.select("sample_id", "visit_id"), "sample_id").join(v, "visit_id").select(
        "sample_id", "visit_id", "scheme", "protocol", F.col("attribute").alias("covariate"), "value", "unit")


def track_length(track: F.Column) -> tuple[F.Column, F.Column]:
    """Vertex count and planar length of a LINESTRING track."""
    g = G.parse_wkt(track)
    return F.size(G.vertices(g)).cast("int"), G.length(g)


def _with_track_measures(df: DataFrame) -> DataFrame:
    g = df.withColumn("_g", G.parse_wkt(F.col("track_wkt")))
    return g.withColumn("n_vertices", F.size(G.vertices(F.col("_g"))).cast("int")).withColumn(
        "length_m", G.length(F.col("_g"))).drop("_g")


def tracks_extract(t: SourceTables, species_group: str | None = None) -> DataFrame:
    """GPS tracks of non-rejected visits with vertex count and planar length."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status",
                              "track_wkt"])
    v = v.where(F.col("track_wkt").isNotNull() & codes.not_rejected(F.col("validation_status")))
    if species_group is not None:
        v = v.where(F.col("species_group") == species_group)
    return _with_track_measures(v).select("visit_id", "scheme", "location", "date", "n_vertices",
                                          "length_m", "track_wkt")


def selection_type(scheme_type: F.Column, is_sample: F.Column) -> F.Column:
    return (F.when(scheme_type == "catch-up", F.lit("catch-up"))
            .when(is_sample, F.lit("sampled"))
            .when(~is_sample, F.lit("optional")))


def locations_extract(t: SourceTables) -> DataFrame:
    """One row per site with scheme, level, selection type, region and claimant."""
    s = t.sites.join(base.schemes(t).select("scheme_id", "scheme", "scheme_type"), "scheme_id", "left")
    p = t.persons.select(F.col("person_id").alias("claimant_id"),
                         F.col("first_name").alias("claimant_first_name"),
                         F.col("last_name").alias("claimant_last_name"))
    return s.join(p, "claimant_id", "left").select(
        "site_id", "scheme", "name", "parent_id",
        F.when(is_main_site(F.col("parent_id")), F.lit("main")).otherwise(F.lit("sub")).alias("level"),
        "scheme_type", selection_type(F.col("scheme_type"), F.col("is_sample")).alias("selection_type"),
        "region", "is_active", "is_sample", "claimant_first_name", "claimant_last_name", "geom_wkt")


def sublocations_extract(t: SourceTables) -> DataFrame:
    """Sections with parent name, parent claim status and an is-line flag; orphans dropped."""
    s = t.sites.where(~is_main_site(F.col("parent_id"))).select("site_id", "name", "parent_id", "is_active",
                                                                "geom_wkt")
    p = t.sites.select(F.col("site_id").alias("parent_id"), F.col("name").alias("parent_name"),
                       F.col("claimant_id").isNotNull().alias("parent_claimed"))
    shape = F.upper(F.trim(F.col("geom_wkt")))
    return s.join(p, "parent_id").select(
        "site_id", "name", "parent_id", "parent_name", "parent_claimed",
        F.when(F.col("geom_wkt").isNull(), F.lit(None).cast("boolean"))
        .otherwise(shape.startswith("LINESTRING") | shape.startswith("MULTILINESTRING")).alias("is_line"),
        "is_active")


def site_observers_extract(t: SourceTables) -> DataFrame:
    """Lead (claimant) and backup observers per scheme and site."""
    s = t.sites.join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left").select(
        "site_id", "scheme", F.col("name").alias("location"), "is_sample", "is_active", "claimant_id",
        F.col("updated").alias("site_updated"))
    leads = s.where(F.col("claimant_id").isNotNull()).select(
        "scheme", "location", "site_id", F.lit("lead").alias("role"), F.col("claimant_id").alias("person_id"),
        F.lit(None).cast("boolean").alias("interested"), "is_sample", "is_active",
        F.col("site_updated").alias("updated"))
    backups = t.site_backups.distinct().join(s, "site_id").select(
        "scheme", "location", "site_id", F.lit("backup").alias("role"), "person_id", "interested",
        "is_sample", "is_active", "updated")
    p = t.persons.select("person_id", "first_name", "last_name", "email", "is_staff")
    return leads.unionByName(backups).join(p, "person_id", "left").select(
        "scheme", "location", "site_id", "role", "person_id", "first_name", "last_name", "email",
        "is_staff", "interested", "is_sample", "is_active", "updated")


def visit_observer_pairs(visits: DataFrame) -> DataFrame:
    """(visit_id, role, person_id) for the lead and every co-observer of each
    visit; NULL persons dropped and repeats collapsed."""
    lead = visits.select("visit_id", F.lit("lead").alias("role"), "person_id")
    co = visits.select("visit_id", F.lit("co").alias("role"),
                       F.explode("co_observer_ids").alias("person_id"))
    return lead.unionByName(co).where(F.col("person_id").isNotNull()).distinct()


def visit_observers_extract(t: SourceTables) -> DataFrame:
    """One row per visit, role and person, with the observer's name."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "for_targets"])
    pairs = visit_observer_pairs(t.visits.select("visit_id", "person_id", "co_observer_ids"))
    p = t.persons.select("person_id", full_name(F.col("first_name"), F.col("last_name")).alias("observer"))
    return pairs.join(v, "visit_id").join(p, "person_id", "left").select(
        "visit_id", "role", "person_id", "observer", "scheme", "location", "date",
        F.col("year").cast("int").alias("year"), "for_targets")


def scheme_counts(t: SourceTables, scheme_id: int = 101) -> DataFrame:
    """Counts of one scheme's non-rejected visits; visits without samples and
    samples without observations each keep one row."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status"])
    v = v.where((F.col("scheme_id") == scheme_id) & codes.not_rejected(F.col("validation_status")))
    s = t.samples.select("sample_id", "visit_id")
    o = t.observations.select("observation_id", "sample_id", "species_id", "life_stage", "number_min")
    sp = F.broadcast(t.species.select("species_id", "common_name"))
    rows = v.join(s, "visit_id", "left").join(o, "sample_id", "left").join(sp, "species_id", "left")
    return rows.select("visit_id", "sample_id", "observation_id", "location", "sublocation", "date",
                       "species_id", "common_name", "life_stage", F.col("number_min").alias("count"))


def nest_tube_counts(t: SourceTables, positive_only: bool = False,
                     protocol: str = "nest tube count") -> DataFrame:
    """Observations naming a species on nest-tube visits that are not rejected."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "protocol", "start_date",
                              "validation_status"])
    v = v.where((F.col("protocol") == protocol) & codes.not_rejected(F.col("validation_status")))
    o = t.observations.where(F.col("species_id").isNotNull()).select(
        "observation_id", "sample_id", "species_id", "count_type", "abundance_code", "number_min")
    if positive_only:
        o = o.where(F.col("number_min").isNull() | (F.col("number_min") > 0))
    rows = t.samples.select("sample_id", "visit_id").join(v, "visit_id").join(o, "sample_id")
    return rows.select("observation_id", "visit_id", "scheme", "location", "date", "species_id",
                       "count_type", "abundance_code", F.col("number_min").alias("count"))


def site_layers(t: SourceTables, schemes: list[str] | None = None, name_pattern: str | None = None) -> DataFrame:
    """Chosen main sites and all their sections as one layer with level and parent."""
    s = t.sites.join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left")
    mains = s.where(is_main_site(F.col("parent_id")))
    if schemes is not None:
        mains = mains.where(F.col("scheme").isin(list(schemes)))
    if name_pattern is not None:
        mains = mains.where(F.lower(F.col("name")).contains(name_pattern.lower()))
    main_rows = mains.select("site_id", F.lit("main").alias("level"), F.col("site_id").alias("main_site_id"),
                             "scheme", "name", "geom_wkt")
    subs = s.where(~is_main_site(F.col("parent_id"))).join(
        mains.select(F.col("site_id").alias("parent_id")), "parent_id", "left_semi")
    sub_rows = subs.select("site_id", F.lit("sub").alias("level"), F.col("parent_id").alias("main_site_id"),
                           "scheme", "name", "geom_wkt")
    return main_rows.unionByName(sub_rows)


#: Numbers noted with an egg count, by attribute id.
EGG_ATTRIBUTES = {"plant": (43,), "stem": (44, 66), "bud": (45, 67)}


def egg_counts(t: SourceTables, drop_rejected: bool = True, protocol: str = "egg count") -> DataFrame:
    """Eggs per plant, stem and bud on egg-count visits.

    One row per observation with the numbers noted for its plant, stem and
    bud.  Blank and unreadable numbers are left out; several different ones
    are joined with '; '.
    """
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "protocol", "start_date",
                              "validation_status"])
    v = v.where(F.col("protocol") == protocol)
    if drop_rejected:
        v = v.where(codes.not_rejected(F.col("validation_status")))
    number = F.regexp_extract(F.trim("value"), r"^\d+$", 0)
    noted = t.field_values.where((F.col("kind") == "observation") & (number != "")).groupBy("observation_id").agg(
        *[joined_distinct(F.when(F.col("attribute_id").isin(*ids), number), "; ").alias(part)
          for part, ids in EGG_ATTRIBUTES.items()])
    o = t.observations.select("sample_id", "observation_id", "species_id", "number_min")
    rows = t.samples.select("sample_id", "visit_id").join(v, "visit_id").join(o, "sample_id")
    sp = F.broadcast(t.species.select("species_id", "common_name"))
    return (rows.join(noted, "observation_id", "left").join(sp, "species_id", "left")
            .select("observation_id", "visit_id", "scheme", "location", "sublocation", "date", "species_id",
                    "common_name", *EGG_ATTRIBUTES, F.col("number_min").alias("n_eggs")))

