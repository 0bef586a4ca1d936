"""Outside deliveries: harmonise raw sightings, repair names, attach sites and
visits, and prepare, reconcile and merge migration batches.

A delivery arrives as text.  ``harmonise_sightings`` types it once; every
later step works on the typed rows.  Nearest-site searches run on the
distinct (scheme, x, y) points, not on every delivered row, so repeated
positions cost one search.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import codes
from sightline.functions import geometry as G
from sightline.functions.expressions import full_name, is_main_site, joined_distinct, normalised_name, round_even
from sightline.functions.text import parse_count, parse_date_text, parse_decimal, repair_species_name
from sightline.operators import merge, names, ranking, spatial
from sightline.operators.nearest import nearest_feature
from sightline.plans import base
from sightline.session import work_folder
from sightline.sources.tables import SourceTables

HARMONISED_COLUMNS = ["record_id", "scheme_id", "common_name", "scientific_name", "date", "x", "y", "count",
                      "abundance_code", "observer", "status_class", "delivered"]

#: Nearest-site cut-off in metres by species group; other groups use the default.
SITE_CUTOFFS = {"molluscs": 500.0, "plants": 500.0}
DEFAULT_SITE_CUTOFF = 250.0


def status_class(status: F.Column) -> F.Column:
    s = F.lower(F.trim(status))
    return (F.when(s.startswith("approved"), F.lit("approved"))
            .when(s.startswith("rejected"), F.lit("rejected"))
            .otherwise(F.lit("unassessed")))


def typed_sightings(sightings: DataFrame, schemes: DataFrame, distinct: bool = True,
                    keep_raw: bool = False) -> DataFrame:
    """Distinct delivered rows converted to the harmonised types, including
    rows that lack a position or date (``problem`` names what is missing).

    ``distinct=False`` skips the collapse of exact repeats (a stream drops
    them with its own state); ``keep_raw`` adds the delivered text as the
    struct ``raw``, for quarantine tables.
    """
    by_name = schemes.groupBy(F.lower(F.col("name")).alias("_scheme_key")).agg(
        F.min("scheme_id").alias("scheme_id"))
    rows = sightings.distinct() if distinct else sightings
    if keep_raw:
        rows = rows.withColumn("raw", F.struct(*[F.col(c) for c in sightings.columns]))
    rows = rows.withColumn("_scheme_key", F.lower(F.trim(F.col("scheme"))))
    rows = rows.join(F.broadcast(by_name), "_scheme_key", "left")
    typed = rows.select(*(["raw"] if keep_raw else []),
        "record_id", "scheme_id", F.trim(F.col("common_name")).alias("common_name"),
        F.trim(F.col("scientific_name")).alias("scientific_name"), parse_date_text(F.col("date_text")).alias("date"),
        parse_decimal(F.col("x_text")).alias("x"), parse_decimal(F.col("y_text")).alias("y"),
        parse_count(F.col("count_text")).alias("count"), "abundance_code", "observer",
        status_class(F.col("status")).alias("status_class"), "delivered")
    problem = (F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("no position"))
               .when(F.col("date").isNull(), F.lit("no date")))
    return typed.withColumn("problem", problem)


def harmonise_sightings(t: SourceTables, distinct: bool = True) -> DataFrame:
    """The delivery in one typed schema; rows without position or date are left
    out (see ``quarantined_sightings``).

    ``distinct=False`` keeps exact repeats, which saves a shuffle of the whole
    delivery where only some of its values are asked for."""
    return typed_sightings(t.sightings, t.schemes, distinct).where(F.col("problem").isNull()).select(*HARMONISED_COLUMNS)


def harmonised_columns(t: SourceTables, *columns: str) -> DataFrame:
    """``columns`` of ``harmonise_sightings``, one row for each of its rows.

    Exact repeats are told by a digest of the delivered text, so that only the
    columns asked for are shuffled with it."""
    typed = typed_sightings(t.sightings, t.schemes, distinct=False, keep_raw=True).where(F.col("problem").isNull())
    delivered = F.to_json(F.array(*(F.col(f"raw.{c}").cast("string") for c in t.sightings.columns)))
    return typed.select(*columns, F.unhex(F.md5(delivered)).alias("_digest")).distinct().drop("_digest")


def quarantined_sightings(t: SourceTables) -> DataFrame:
    """Delivered rows held back for lack of a position or date, with the reason."""
    return typed_sightings(t.sightings, t.schemes).where(F.col("problem").isNotNull())


def dedupe_sightings(t: SourceTables, rows: DataFrame | None = None) -> DataFrame:
    """One row per record id: the largest count wins, then the latest delivery,
    then the smallest (date, x, y, scientific name), then the smallest scheme
    id and remaining text, so the choice never depends on input order."""
    h = rows if rows is not None else harmonise_sightings(t)
    order = [F.col("count").desc_nulls_last(), F.col("delivered").desc_nulls_last(),
             F.col("date").asc_nulls_last(), F.col("x").asc_nulls_last(), F.col("y").asc_nulls_last(),
             F.col("scientific_name").asc_nulls_last(),
             # rows equal in all of the above differ elsewhere; settle them too
             F.col("scheme_id").asc_nulls_last(), F.col("common_name").asc_nulls_last(),
             F.col("abundance_code").asc_nulls_last(), F.col("observer").asc_nulls_last(),
             F.col("status_class").asc_nulls_last()]
    w = Window.partitionBy("record_id").orderBy(*order)
    ranked = h.withColumn("_k", F.row_number().over(w)).withColumn(
        "n_copies", F.count(F.lit(1)).over(Window.partitionBy("record_id")))
    return ranked.where(F.col("_k") == 1).select(
        "record_id", "scheme_id", "scientific_name", "date", "x", "y", "count", "delivered", "n_copies")


def match_species_names(t: SourceTables) -> DataFrame:
    """Delivered name pairs linked to the species list after text repair, by
    scientific name first and common name second; unmatched pairs keep NULL."""
    pairs = t.sightings.groupBy("common_name", "scientific_name").agg(F.count(F.lit(1)).alias("n_rows"))
    sp = t.species
    by_sci = F.broadcast(sp.groupBy(F.lower("scientific_name").alias("_sci")).agg(
        F.min("species_id").alias("sci_id")))
    by_common = F.broadcast(sp.groupBy(F.lower("common_name").alias("_com")).agg(
        F.min("species_id").alias("com_id")))
    rep = pairs.withColumn("_sci", F.lower(repair_species_name(F.col("scientific_name")))).withColumn(
        "_com", F.lower(repair_species_name(F.col("common_name"))))
    j = rep.join(by_sci, "_sci", "left").join(by_common, "_com", "left")
    return j.select(
        "common_name", "scientific_name", F.coalesce("sci_id", "com_id").alias("species_id"),
        F.when(F.col("sci_id").isNotNull(), F.lit("scientific")).when(F.col("com_id").isNotNull(), F.lit("common"))
        .alias("how"), "n_rows")


def _main_site_features(t: SourceTables) -> DataFrame:
    g = base.site_geometry(t, ("scheme_id", "parent_id", "is_active"))
    return g.where(is_main_site(F.col("parent_id")) & F.col("g").isNotNull())


def stored_positions(rows: DataFrame) -> DataFrame:
    """The distinct (scheme_id, x, y) of ``rows``, stored so that several searches can use them."""
    positions = rows.select("scheme_id", "x", "y").where(
        F.col("scheme_id").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    path = f"{work_folder(rows.sparkSession, 'positions')}/points"
    positions.write.parquet(path)
    return rows.sparkSession.read.schema(positions.schema).parquet(path)


def nearest_sites(positions: DataFrame, sites: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """For each of the ``stored_positions``, the nearest site of the same scheme.

    ``by`` names further site columns to search within separately (for
    example ``is_active``: one nearest site per value), in one search.
    Returns ``scheme_id, x, y, *by, site_id, distance_m`` (only points of
    schemes with a site).
    """
    for col in by:
        positions = positions.crossJoin(F.broadcast(sites.select(col).distinct()))
    keys = ("scheme_id", *by)
    return nearest_feature(positions.withColumn("pid", F.monotonically_increasing_id()), sites, "pid", "site_id",
                           keys=keys, keep=(*keys, "x", "y")).drop("pid")


def assign_sites(t: SourceTables, rows: DataFrame | None = None, max_distance: float | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Nearest main site of the sighting's scheme with distance and active flag.

    The cut-off (``max_distance``, else 500 m for molluscs and plants and
    250 m otherwise) applies to the distance rounded half to even: beyond it
    the site and flag are blanked but the row and distance stay.
    """
    h = rows if rows is not None else harmonised_columns(t, *dict.fromkeys(("record_id", "scheme_id", "date", "x", "y", *keep)))
    feats = _main_site_features(t)
    near = nearest_sites(stored_positions(rows if rows is not None else harmonise_sightings(t, distinct=False)), feats)
    groups = base.schemes(t).select("scheme_id", "species_group")
    cutoff = F.lit(max_distance) if max_distance is not None else F.coalesce(
        *[F.when(F.col("species_group") == g, F.lit(d)) for g, d in SITE_CUTOFFS.items()], F.lit(DEFAULT_SITE_CUTOFF))
    active = t.sites.select("site_id", "is_active")
    j = (h.join(near, ["scheme_id", "x", "y"], "left").join(groups, "scheme_id", "left")
         .join(active, "site_id", "left"))
    within = round_even(F.col("distance_m"), 0) <= cutoff
    return j.select("record_id", "date", "x", "y", F.when(within, F.col("site_id")).alias("site_id"),
                    "distance_m", F.when(within, F.col("is_active")).alias("is_active"), *keep)


def sighting_visit_ids(t: SourceTables, prefix: str = "ext_") -> DataFrame:
    """A generated visit reference per scheme, site and date of the assigned
    sightings, numbered from 1 in ascending key order."""
    a = assign_sites(t, keep=("scheme_id",)).where(F.col("site_id").isNotNull() & F.col("scheme_id").isNotNull())
    numbered = ranking.dense_ids(a, ["scheme_id", "site_id", "date"], name="n")
    return numbered.select("record_id", "scheme_id", "site_id", "date",
                           F.concat(F.lit(prefix), F.col("n").cast("string")).alias("visit_ref"))


def grid_summary(t: SourceTables, cell: float = 1000.0) -> DataFrame:
    """Per scientific name and grid square: distinct points, approved records
    and positive records."""
    h = harmonise_sightings(t)
    return h.groupBy("scientific_name", F.floor(F.col("x") / cell).cast("bigint").alias("cell_x"),
                     F.floor(F.col("y") / cell).cast("bigint").alias("cell_y")).agg(
        F.count_distinct("x", "y").alias("n_points"),
        F.count_if(F.col("status_class") == "approved").alias("n_approved"),
        F.count_if(F.col("count") > 0).alias("positive_records"))


def match_visits(t: SourceTables) -> DataFrame:
    """Link each sighting to a same-day visit at its nearest active site, else
    at its nearest inactive site, else to none."""
    h = harmonised_columns(t, "record_id", "scheme_id", "date", "x", "y").where(F.col("scheme_id").isNotNull())
    feats = _main_site_features(t)
    # one search finds the nearest active and the nearest inactive site
    both = nearest_sites(stored_positions(harmonise_sightings(t, distinct=False)), feats.where(F.col("is_active").isNotNull()), by=("is_active",))
    act = both.where(F.col("is_active")).select("scheme_id", "x", "y", F.col("site_id").alias("active_site_id"))
    ina = both.where(~F.col("is_active")).select("scheme_id", "x", "y", F.col("site_id").alias("inactive_site_id"))
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date"]).groupBy(
        "scheme_id", "main_site_id", "date").agg(F.min("visit_id").alias("visit_id"))
    va = v.select("scheme_id", F.col("main_site_id").alias("active_site_id"), "date",
                  F.col("visit_id").alias("va"))
    vi = v.select("scheme_id", F.col("main_site_id").alias("inactive_site_id"), "date",
                  F.col("visit_id").alias("vi"))
    j = (h.join(act, ["scheme_id", "x", "y"], "left").join(ina, ["scheme_id", "x", "y"], "left")
         .join(va, ["scheme_id", "active_site_id", "date"], "left")
         .join(vi, ["scheme_id", "inactive_site_id", "date"], "left"))
    return j.select("record_id", "date", "active_site_id", "inactive_site_id",
                    F.coalesce("va", "vi").alias("visit_id"),
                    F.when(F.col("va").isNotNull(), F.lit("active")).when(F.col("vi").isNotNull(), F.lit("inactive"))
                    .otherwise(F.lit("none")).alias("matched_on"))


def _plant_sightings(t: SourceTables) -> DataFrame:
    plants = base.schemes(t).where(F.col("species_group") == "plants").select("scheme_id", "measure")
    return harmonise_sightings(t).join(plants, "scheme_id")


def abundance_class_from_count(t: SourceTables) -> DataFrame:
    """Abundance class of delivered plant sightings: the entered class when
    valid, else binned from the count for count measures or zero counts."""
    rows = _plant_sightings(t)
    cls, entered = codes.abundance_class(F.col("abundance_code"), F.col("count"), F.col("measure"))
    return rows.select("record_id", "count", cls.alias("abundance_class"), entered.alias("entered"))


def _visits_to_fill(t: SourceTables) -> DataFrame:
    """Visits without observations, with ``who``, their lead observer's name as compared."""
    has_obs = t.samples.select("sample_id", "visit_id").join(
        t.observations.select("sample_id"), "sample_id", "left_semi").select("visit_id").distinct()
    return (base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "person_id"])
            .join(has_obs, "visit_id", "left_anti").join(_compared_leads(t), "person_id")
            .select("visit_id", "scheme_id", F.col("main_site_id").alias("site_id"), "date", "who"))


def _compared_leads(t: SourceTables) -> DataFrame:
    return t.persons.select("person_id", normalised_name(full_name(F.col("first_name"), F.col("last_name"))).alias("who"))


def observer_aliases(t: SourceTables, max_edits: int = 2) -> DataFrame:
    """Lead observers whose name nearly equals that of a delivered plant observer unknown as one.

    ``n_visits`` counts the visits without observations that ``migration_batch``
    could fill if the alias were accepted.
    """
    rows = _plant_sightings(t).where(F.col("abundance_code").isNotNull()).withColumn("who", normalised_name(F.col("observer")))
    plant_visits = t.visits.join(base.schemes(t).where(F.col("species_group") == "plants"), "scheme_id", "left_semi")
    leads = (_compared_leads(t).join(plant_visits.select("person_id"), "person_id", "left_semi")
             .select(F.col("who").alias("name")).where("trim(name) <> ''").distinct())
    delivered = rows.select(F.col("who").alias("name")).where("trim(name) <> ''").distinct().join(leads, "name", "left_anti")
    near = names.similar_names(delivered, leads, max_edits).withColumnsRenamed(
        {"left": "delivered_observer", "right": "lead_observer"}).checkpoint()
    seen = assign_sites(t, rows.join(near.select(F.col("delivered_observer").alias("who")), "who", "left_semi"),
                        keep=("scheme_id", "who")).where(F.col("site_id").isNotNull())
    days = seen.select("scheme_id", "site_id", "date", F.col("who").alias("delivered_observer")).distinct()
    filled = (days.join(near.select("delivered_observer", "lead_observer"), "delivered_observer")
              .join(_visits_to_fill(t).withColumnRenamed("who", "lead_observer"), ["scheme_id", "site_id", "date", "lead_observer"])
              .groupBy("delivered_observer", "lead_observer").agg(F.count_distinct("visit_id").alias("n_visits")))
    return near.join(filled, ["delivered_observer", "lead_observer"], "left").select(
        "delivered_observer", "lead_observer", "edits", F.coalesce("n_visits", F.lit(0)).alias("n_visits"))


def migration_batch(t: SourceTables, year: int = 2024, keep: tuple[str, ...] = (), aliases: DataFrame | None = None) -> DataFrame:
    """Plant sightings with a class, matched to an existing visit without
    counts on scheme, main site, date and observer name.  ``batch`` is
    'migrate', 'no_site', 'late' (earlier years) or 'unmatched'.

    ``aliases`` holds accepted rows of ``observer_aliases``: sightings of a
    ``delivered_observer`` are then matched as the ``lead_observer``'s (the
    first in order, if several were accepted).
    """
    rows = _plant_sightings(t).where(F.col("abundance_code").isNotNull())
    a = assign_sites(t, rows, max_distance=SITE_CUTOFFS["plants"],
                     keep=("scheme_id", "abundance_code", "observer", *keep))
    v = _visits_to_fill(t).groupBy("scheme_id", "site_id", "date", "who").agg(F.min("visit_id").alias("visit_id"))
    a = a.withColumn("who", normalised_name(F.col("observer")))
    if aliases is not None:
        known = aliases.groupBy(F.col("delivered_observer").alias("who")).agg(F.min("lead_observer").alias("lead"))
        a = a.join(known, "who", "left").withColumn("who", F.coalesce("lead", "who")).drop("lead")
    j = a.join(v, ["scheme_id", "site_id", "date", "who"], "left")
    batch = (F.when(F.col("site_id").isNull(), F.lit("no_site"))
             .when(F.col("visit_id").isNotNull() & (F.year("date") == year), F.lit("migrate"))
             .when(F.year("date") < year, F.lit("late"))
             .otherwise(F.lit("unmatched")))
    return j.select("record_id", "site_id", "visit_id", "date", "abundance_code", batch.alias("batch"), *keep)


def reconcile_batch(t: SourceTables, year: int = 2024) -> DataFrame:
    """Sightings of the batch without a visit, and non-rejected plant visits of
    the year without observations and without a linked sighting."""
    batch = migration_batch(t, year)
    unmatched = batch.where(F.col("batch") == "unmatched").select(
        F.lit("sighting_without_visit").alias("kind"), "record_id", F.lit(None).cast("bigint").alias("visit_id"),
        "site_id", "date")
    has_obs = t.samples.select("sample_id", "visit_id").join(
        t.observations.select("sample_id"), "sample_id", "left_semi").select("visit_id")
    linked = batch.where(F.col("visit_id").isNotNull()).select("visit_id")
    v = (base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "validation_status"])
         .where((F.col("species_group") == "plants") & (F.col("year") == year)
                & codes.not_rejected(F.col("validation_status")))
         .join(has_obs, "visit_id", "left_anti").join(linked, "visit_id", "left_anti"))
    lonely = v.select(F.lit("visit_without_sighting").alias("kind"), F.lit(None).cast("string").alias("record_id"),
                      "visit_id", F.col("main_site_id").alias("site_id"), "date")
    return unmatched.unionByName(lonely)


def combined_plant_data(t: SourceTables, years: tuple[int, int] = (2016, 2025),
                        batch_year: int = 2024) -> DataFrame:
    """Migrated plant sightings (the 'migrate' rows of the batch of
    ``batch_year``) and native located plant records of the chosen years in
    one table, labelled by source."""
    from sightline.plans.extracts import plant_counts_extract

    batch = migration_batch(t, batch_year, keep=("distance_m", "x", "y", "count", "measure"))
    cls, _ = codes.abundance_class(F.col("abundance_code"), F.col("count"), F.col("measure"))
    migrated = batch.where((F.col("batch") == "migrate") & F.year("date").between(*years)).select(
        F.lit("migrated").alias("source"), F.col("record_id").alias("record_ref"), "site_id", "date",
        cls.alias("abundance_class"), "x", "y", "distance_m", F.lit(None).cast("boolean").alias("has_track"))
    native = plant_counts_extract(t, extra=("main_site_id", "x", "y", "year")).where(
        F.col("has_point") & F.col("year").between(*years)).select(
        F.lit("native").alias("source"), F.col("observation_id").cast("string").alias("record_ref"),
        F.col("main_site_id").alias("site_id"), "date", "abundance_class", "x", "y",
        F.lit(0.0).alias("distance_m"), "has_track")
    return migrated.unionByName(native)


def merge_delivery(t: SourceTables, cutoff: str = "2025-01-01") -> DataFrame:
    """Merge the deliveries made on or after ``cutoff`` into the rows stored
    before it, by (scheme, date, x, y, scientific name): delivered rows win,
    stored rows with an unseen key stay."""
    d = dedupe_sightings(t).drop("n_copies")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    stored = d.where(F.col("delivered") < cut)
    delivery = d.where(F.col("delivered") >= cut)
    return merge.upsert(stored, delivery, MERGE_KEYS)


#: Key of the stored sightings dataset.
MERGE_KEYS = ["scheme_id", "date", "x", "y", "scientific_name"]


class DatasetRule(NamedTuple):
    """A stored dataset: which schemes feed it, what identifies a row, and which side wins."""

    name: str
    keys: tuple[str, ...]
    scheme_word: str | None = None
    species_group: str | None = None
    #: Delivered rows replace stored rows with their key; otherwise stored rows stay and only unseen keys are added.
    delivery_wins: bool = False
    #: Stored rows of the year under revision are removed first.
    renews_year: bool = False


DATASETS = (
    DatasetRule("hamster", ("scheme_id", "date", "x", "y"), scheme_word="hamster"),
    DatasetRule("badger", ("scheme_id", "site_id", "date"), scheme_word="badger"),
    DatasetRule("spiders", ("scheme_id", "date", "x", "y", "common_name"), species_group="spiders"),
    DatasetRule("molluscs", ("record_id",), species_group="molluscs", delivery_wins=True),
    DatasetRule("beetles", ("scheme_id", "site_id", "date"), species_group="beetles", renews_year=True),
)
DATASET_COLUMNS = ["record_id", "scheme_id", "site_id", "date", "x", "y", "common_name", "scientific_name", "count", "delivered"]


def dataset_sightings(t: SourceTables, rules: tuple[DatasetRule, ...] = DATASETS) -> DataFrame:
    """The delivered sightings that belong to a stored dataset, with its name and their site."""
    belongs = lambda rule: (F.lower("scheme").contains(rule.scheme_word) if rule.scheme_word
                            else F.col("species_group") == rule.species_group)
    fed = F.explode(F.array_compact(F.array(*(F.when(belongs(rule), F.lit(rule.name)) for rule in rules))))
    schemes = base.schemes(t).select("scheme_id", fed.alias("dataset"))
    rows = harmonise_sightings(t).join(schemes, "scheme_id")
    return assign_sites(t, rows, keep=("dataset", *(c for c in DATASET_COLUMNS if c not in ("record_id", "site_id", "date", "x", "y")))
                        ).select("dataset", *DATASET_COLUMNS)


def updated_dataset(stored: DataFrame, delivery: DataFrame, rule: DatasetRule, year: int) -> DataFrame:
    """``stored`` with a delivery merged in by the dataset's rule; a rerun gives the same rows."""
    if rule.renews_year:
        stored = stored.where(F.coalesce(F.year("date") != year, F.lit(True)))
    return (merge.upsert if rule.delivery_wins else merge.append_new)(stored, delivery, list(rule.keys))


def burrow_records(t: SourceTables, scheme_tags: tuple[str, ...] = ("hamster", "badger"),
                   prefix: str = "burrow_") -> DataFrame:
    """Burrow and sett deliveries as one visit and count record set.

    Sightings of schemes whose name carries one of ``scheme_tags`` get their
    nearest site; one visit reference is generated per scheme, site and
    date, and each record becomes presence 1 (count above zero) or 0.
    """
    tagged = base.schemes(t).where(F.lower(F.col("scheme")).rlike("|".join(scheme_tags))).select("scheme_id")
    rows = harmonise_sightings(t).join(tagged, "scheme_id", "left_semi")
    a = assign_sites(t, rows, keep=("scheme_id", "count")).where(F.col("site_id").isNotNull())
    numbered = ranking.dense_ids(a, ["scheme_id", "site_id", "date"], name="n")
    return numbered.select(
        F.concat(F.lit(prefix), F.col("n").cast("string")).alias("visit_ref"), "scheme_id", "site_id", "date",
        "record_id", "count", F.when(F.col("count") > 0, F.lit(1)).otherwise(F.lit(0)).alias("presence"))


def burrow_effort(t: SourceTables, from_year: int = 2022) -> DataFrame:
    """Visits and sites of burrow records per scheme and region: one row per
    year, and one without a year for the whole cycle since ``from_year``."""
    regions = t.sites.select("site_id", "region")
    year = F.year("date")
    none = F.lit(None).cast("int")
    periods = F.explode(F.when(year >= from_year, F.array(year, none)).otherwise(F.array(year))).alias("year")
    return (burrow_records(t).join(regions, "site_id", "left").select("scheme_id", "region", "visit_ref", "site_id", periods)
            .groupBy("scheme_id", "region", "year")
            .agg(F.count_distinct("visit_ref").alias("n_visits"), F.count_distinct("site_id").alias("n_sites")))


def sightings_outside_sites(t: SourceTables, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sightings outside every main site of their scheme, with the nearest site
    and the proposed new site (lowest id) that would take them in; ``keep``
    names further columns of the sightings to return."""
    rows = harmonised_columns(t, "record_id", "scheme_id", "date", "x", "y", *keep).where(F.col("scheme_id").isNotNull())
    positions = stored_positions(harmonise_sightings(t, distinct=False))
    near = nearest_sites(positions, _main_site_features(t)).withColumnRenamed("site_id", "nearest_site_id")
    outside = rows.join(near, ["scheme_id", "x", "y"], "left").where(
        F.col("distance_m").isNull() | (F.col("distance_m") > 0))
    drawn = t.outlines.where(F.col("kind") == "proposed site").select("outline_id", "scheme_id", "geom_wkt")
    shapes = base.add_shape_columns(base.with_geometry(drawn)).where(F.col("g").isNotNull()).drop("geom_wkt")
    pairs = spatial.candidate_pairs(spatial.point_box(positions), shapes, cell=1000.0, keys=("scheme_id",))
    inside = G.point_distance(F.col("x"), F.col("y"), F.col("r_g"), F.col("r_e")) == 0
    taken = pairs.where(inside).groupBy("scheme_id", "x", "y").agg(F.min("r_outline_id").alias("proposed_site_id"))
    return outside.join(taken, ["scheme_id", "x", "y"], "left").select(
        "record_id", "scheme_id", "date", "x", "y", "nearest_site_id", "distance_m", "proposed_site_id", *keep)


def observer_name_check(t: SourceTables) -> DataFrame:
    """Visits whose lead observer is not the (only) observer named by the plant
    sightings of that site and day, so that aliases can be added first."""
    rows = _plant_sightings(t).where(F.col("abundance_code").isNotNull() & F.col("observer").isNotNull())
    named = (assign_sites(t, rows, keep=("scheme_id", "observer")).where(F.col("site_id").isNotNull())
             .groupBy("scheme_id", "site_id", "date", normalised_name(F.col("observer")).alias("who"))
             .agg(F.count(F.lit(1)).alias("n")))
    lead = t.persons.select("person_id", normalised_name(full_name(F.col("first_name"), F.col("last_name")))
                            .alias("lead_observer")).where(F.col("lead_observer").isNotNull())
    visits = (base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "person_id"]).drop("site_id")
              .withColumnRenamed("main_site_id", "site_id").join(lead, "person_id"))
    differs = F.col("who") != F.col("lead_observer")
    return (visits.join(named, ["scheme_id", "site_id", "date"])
            .groupBy("visit_id", "scheme", "site_id", "date", "lead_observer")
            .agg(joined_distinct(F.col("who"), "; ").alias("delivered_observers"), F.sum("n").alias("n_sightings"),
                 F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("n_differing"))
            .where("n_differing > 0"))
