"""Runnable jobs: each takes a session and the folder holding the source
tables (``<root>/<table>.parquet``) and returns the job's DataFrame.

Jobs whose result is a stored table (snapshots, merged datasets, refreshed
count tables) write below ``out``; when ``out`` is omitted they use a fresh
folder inside the cluster's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans import deliveries, extracts, metadata, planning, proposals, repairs, reports, routes, sites, trends, volunteers
from sightline.plans import storage
from sightline.session import work_folder
from sightline.sources.sinks import (delimited_lines, header_line, read_snapshot, write_layer,
                                     write_semicolon_csv, write_snapshot)
from sightline.sources.tables import load_tables
from sightline.operators.ranking import sequence_numbers


def _t(spark: SparkSession, root: str):
    return load_tables(spark, root)


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out if out is not None else work_folder(spark, job)


# --- extracts ---------------------------------------------------------------

def visits_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visits snapshot, partitioned by species group and year."""
    path = _out(spark, out, "visits_extract")
    write_snapshot(extracts.visits_extract(_t(spark, root)), path, ["species_group", "year"])
    return read_snapshot(spark, path).select(*extracts.VISITS_COLUMNS)


def counts_extract(spark: SparkSession, root: str, out: str | None = None,
                   excluded_schemes: list[str] | None = None) -> DataFrame:
    """Animal count table, stored partitioned by species group and year."""
    path = _out(spark, out, "counts_extract")
    write_snapshot(extracts.counts_extract(_t(spark, root), excluded_schemes), path, ["species_group", "year"])
    return read_snapshot(spark, path).select(*extracts.COUNTS_COLUMNS)


def plant_counts_extract(spark, root):
    return extracts.plant_counts_extract(_t(spark, root))


def plant_validation_extract(spark, root):
    return extracts.plant_validation_extract(_t(spark, root))


def visit_covariates_extract(spark, root):
    return extracts.visit_covariates_extract(_t(spark, root))


def sample_covariates(spark, root):
    return extracts.sample_covariates(_t(spark, root))


def tracks_extract(spark, root, species_group: str | None = None):
    return extracts.tracks_extract(_t(spark, root), species_group)


def locations_extract(spark, root):
    return extracts.locations_extract(_t(spark, root))


def sublocations_extract(spark, root):
    return extracts.sublocations_extract(_t(spark, root))


def site_observers_extract(spark, root):
    return extracts.site_observers_extract(_t(spark, root))


def visit_observers_extract(spark, root):
    return extracts.visit_observers_extract(_t(spark, root))


def scheme_counts(spark, root, scheme_id: int = 101):
    return extracts.scheme_counts(_t(spark, root), scheme_id)


def nest_tube_counts(spark, root, positive_only: bool = False):
    return extracts.nest_tube_counts(_t(spark, root), positive_only)


def site_layers(spark, root, schemes: list[str] | None = None, name_pattern: str | None = None):
    return extracts.site_layers(_t(spark, root), schemes, name_pattern)


def egg_counts(spark, root, drop_rejected: bool = True):
    return extracts.egg_counts(_t(spark, root), drop_rejected)


# --- reports ----------------------------------------------------------------

def permit_report(spark: SparkSession, root: str, year: int = 2024, out: str | None = None) -> DataFrame:
    """Permit report, also written as ``;``-separated text to ``out`` (default: a new work folder)."""
    rows = work_folder(spark, "permit_report_rows")
    write_snapshot(reports.permit_report(_t(spark, root), year), rows)  # so that the report is computed once
    df = read_snapshot(spark, rows)
    write_semicolon_csv(df, out or work_folder(spark, "permit_report"), na="")
    return df


def domain_report(spark, root, year: int = 2024):
    return reports.domain_report(_t(spark, root), year)


def visit_frequency(spark, root, cap: int = 3):
    return reports.visit_frequency(_t(spark, root), cap)


def species_occupancy(spark, root, from_year: int = 2016):
    return reports.species_occupancy(_t(spark, root), from_year)


def visits_per_year(spark, root):
    return reports.visits_per_year(_t(spark, root))


def visit_totals(spark, root, scheme: str | None = None):
    return reports.visit_totals(_t(spark, root), scheme)


def data_request(spark, root, **params):
    return reports.data_request(_t(spark, root), **params)


def prefer_point_counts(spark, root):
    return reports.prefer_point_counts(_t(spark, root))


def species_totals(spark, root, from_year: int = 2016):
    return reports.species_totals(_t(spark, root), from_year)


def site_year_summary(spark, root):
    return reports.site_year_summary(_t(spark, root))


def latest_survey(spark, root):
    return reports.latest_survey(_t(spark, root))


def bycatch(spark, root, species_id: int = 1001):
    return reports.bycatch(_t(spark, root), species_id)


def season_overview(spark, root, since: str = "2025-01-01"):
    return reports.season_overview(_t(spark, root), since)


def trap_effort(spark, root):
    return reports.trap_effort(_t(spark, root))


def habitat_table(spark, root):
    return reports.habitat_table(_t(spark, root))


def locate_observations(spark, root):
    return reports.locate_observations(_t(spark, root))


def area_counts(spark, root, zone_id: int | None = None, name_pattern: str | None = None):
    return reports.area_counts(_t(spark, root), zone_id, name_pattern)


def area_observations(spark, root, zone_id: int | None = None, name_pattern: str | None = None):
    return reports.area_observations(_t(spark, root), zone_id, name_pattern)


def area_trends(spark, root, zone_id: int | None = None, name_pattern: str | None = None):
    return reports.area_trends(_t(spark, root), zone_id, name_pattern)


def approx_count_quantiles(spark, root):
    return reports.approx_count_quantiles(_t(spark, root))


def counts_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The count table as sorted ``;``-separated lines (header not numbered),
    also written as text files per species group to ``out`` (default: a new work folder)."""
    counts = extracts.counts_extract(_t(spark, root))
    order = [F.col(c).asc_nulls_last() for c in ("scheme", "date", "location", "sample_id", "observation_id")]
    lines = sequence_numbers(counts.select(*order_columns(counts), delimited_lines(counts).alias("line")),
                             order, "line_no", keep=("species_group", "line"))
    storage.write_lines_per_group(lines, out or work_folder(spark, "counts_csv_export"), header_line(counts))
    return lines.select("line_no", "line")


def order_columns(df: DataFrame) -> list[str]:
    return ["species_group", "scheme", "date", "location", "sample_id", "observation_id"]


# --- volunteers -------------------------------------------------------------

def volunteer_contacts(spark, root, species_group: str | None = None):
    return volunteers.volunteer_contacts(_t(spark, root), species_group)


def volunteer_days(spark, root, from_year: int = 2016):
    return volunteers.volunteer_days(_t(spark, root), from_year)


def volunteers_by_zone(spark, root, layer: str = "reserve"):
    return volunteers.volunteers_by_zone(_t(spark, root), layer)


def volunteer_roster(spark, root):
    return volunteers.volunteer_roster(_t(spark, root))


def new_registrations(spark, root, cutoff: str = "2025-01-01"):
    return volunteers.new_registrations(_t(spark, root), cutoff)


def observer_activity(spark, root):
    return volunteers.observer_activity(_t(spark, root))


def participation(spark, root):
    return volunteers.participation(_t(spark, root))


def approx_observers_per_scheme_year(spark, root):
    return volunteers.approx_observers_per_scheme_year(_t(spark, root))


def visits_without_track(spark, root, species_group: str | None = None):
    return volunteers.visits_without_track(_t(spark, root), species_group)


def follow_up_sites(spark, root, years: tuple[int, int] = (2023, 2025), min_visits: int = 3):
    return volunteers.follow_up_sites(_t(spark, root), years, min_visits)


def observer_groups(spark, root):
    return volunteers.observer_groups(_t(spark, root))


# --- sites ------------------------------------------------------------------

def site_measures(spark, root):
    return sites.site_measures(_t(spark, root))


def flag_invalid_sites(spark, root):
    return sites.flag_invalid_sites(_t(spark, root))


def reproject_observations(spark, root):
    return sites.reproject_observations(_t(spark, root))


def sites_near_zones(spark, root, layers=("reserve", "estate", "public_parcel"), metres: float = 100.0):
    return sites.sites_near_zones(_t(spark, root), tuple(layers), metres)


def site_changes(spark, root, cutoff: str = "2024-01-01"):
    return sites.site_changes(_t(spark, root), cutoff)


def site_inventory(spark, root):
    return sites.site_inventory(_t(spark, root))


def transect_coverage(spark, root):
    return sites.transect_coverage(_t(spark, root))


def survey_coverage(spark, root, start: str = "2025-01-01", end: str = "2026-01-01"):
    return sites.survey_coverage(_t(spark, root), start, end)


def transect_metadata(spark, root):
    return sites.transect_metadata(_t(spark, root))


def restricted_site_history(spark, root, flagged: list[int] | None = None):
    return sites.restricted_site_history(_t(spark, root), flagged)


def site_zone_join(spark, root, layer: str = "province"):
    return sites.site_zone_join(_t(spark, root), layer)


def schemes_in_region(spark, root, zone_id: int | None = None):
    return sites.schemes_in_region(_t(spark, root), zone_id)


def site_reserve_overlap(spark, root):
    return sites.site_reserve_overlap(_t(spark, root))


def scheme_footprint(spark, root):
    return sites.scheme_footprint(_t(spark, root))


def transect_corridors(spark, root, metres: float = 30.0):
    return sites.transect_corridors(_t(spark, root), metres)


def private_land(spark, root):
    return sites.private_land(_t(spark, root))


def publish_sites(spark: SparkSession, root: str, version: str | None = None, out: str | None = None) -> DataFrame:
    """Write the sites with their province as one layer per scheme and as a
    combined layer with points and lines buffered by 2 m; returns the first."""
    path = _out(spark, out, "publish_sites")
    version = version or datetime.date.today().isoformat()
    rows = sites.publish_sites(_t(spark, root), version)
    write_layer(rows, f"{path}/per_scheme", version, ["scheme"])
    stored = spark.read.schema(rows.schema).parquet(f"{path}/per_scheme").where(F.col("version") == version)
    write_layer(storage.buffered_layer(stored, 2.0), f"{path}/combined", version, [])
    return stored.select(*rows.columns)


def species_group_summary(spark, root):
    return sites.species_group_summary(_t(spark, root))


def duplicate_visits(spark, root):
    return sites.duplicate_visits(_t(spark, root))


def visit_index(spark, root):
    return sites.visit_index(_t(spark, root))


# --- deliveries -------------------------------------------------------------

def harmonise_sightings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed delivery.  Writes the harmonised table and the quarantine (rows
    without position or date, with the reason) below ``out`` (default: a new work folder)."""
    t = _t(spark, root)
    out = out or work_folder(spark, "harmonise_sightings")
    write_snapshot(deliveries.harmonise_sightings(t), f"{out}/harmonised")
    write_snapshot(deliveries.quarantined_sightings(t), f"{out}/quarantine")
    return read_snapshot(spark, f"{out}/harmonised")


def dedupe_sightings(spark, root):
    return deliveries.dedupe_sightings(_t(spark, root))


def match_species_names(spark, root):
    return deliveries.match_species_names(_t(spark, root))


def assign_sites(spark, root, max_distance: float | None = None):
    return deliveries.assign_sites(_t(spark, root), max_distance=max_distance)


def sighting_visit_ids(spark, root):
    return deliveries.sighting_visit_ids(_t(spark, root))


def grid_summary(spark, root):
    return deliveries.grid_summary(_t(spark, root))


def match_visits(spark, root):
    return deliveries.match_visits(_t(spark, root))


def abundance_class_from_count(spark, root):
    return deliveries.abundance_class_from_count(_t(spark, root))


def migration_batch(spark: SparkSession, root: str, year: int = 2024, out: str | None = None) -> DataFrame:
    """Migration batch.  Writes it and separate review tables for sightings
    without a site and late sightings below ``out`` (default: a new work folder)."""
    df = deliveries.migration_batch(_t(spark, root), year)
    out = out or work_folder(spark, "migration_batch")
    write_snapshot(df, f"{out}/all")
    df = spark.read.parquet(f"{out}/all").select(df.columns)  # so that the search runs once
    write_snapshot(df.where(F.col("batch").isin("migrate", "unmatched")), f"{out}/batch")
    write_snapshot(df.where(F.col("batch") == "no_site"), f"{out}/review_no_site")
    write_snapshot(df.where(F.col("batch") == "late"), f"{out}/review_late")
    return df


def reconcile_batch(spark, root, year: int = 2024):
    return deliveries.reconcile_batch(_t(spark, root), year)


def combined_plant_data(spark, root, years: tuple[int, int] = (2016, 2025)):
    return deliveries.combined_plant_data(_t(spark, root), years)


def burrow_records(spark, root):
    return deliveries.burrow_records(_t(spark, root))


def merge_delivery(spark: SparkSession, root: str, out: str | None = None, cutoff: str = "2025-01-01") -> DataFrame:
    """Merge the later deliveries into the stored sightings dataset as a new
    version; returns the current version."""
    return storage.merge_delivery_versioned(_t(spark, root), _out(spark, out, "merge_delivery"), cutoff)


def replace_year_partition(spark: SparkSession, root: str, year: int = 2025, out: str | None = None) -> DataFrame:
    """Rebuild one year of the stored count table; returns that year's rows."""
    return storage.replace_year_partition(_t(spark, root), _out(spark, out, "replace_year_partition"), year)


def incremental_counts_refresh(spark: SparkSession, root: str, out: str | None = None,
                               first_cutoff: str = "2025-01-01") -> DataFrame:
    """Refresh the stored count table twice (visits updated before the cut-off,
    then all) and return the stored table."""
    return storage.incremental_counts_refresh(_t(spark, root), _out(spark, out, "incremental_counts_refresh"),
                                              first_cutoff)


# --- the whole dataset --------------------------------------------------------

def dataset_release(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every extract, publish them together and return the manifest."""
    t = _t(spark, root)
    packages = planning.work_packages(t)
    build = (extracts.visits_extract, extracts.counts_extract, extracts.plant_counts_extract, extracts.egg_counts,
             extracts.nest_tube_counts, extracts.visit_covariates_extract, extracts.sample_covariates,
             extracts.tracks_extract, extracts.locations_extract, extracts.sublocations_extract,
             extracts.site_observers_extract, extracts.visit_observers_extract)
    tables = {extract.__name__: extract(t) for extract in build} | {
        "work_packages_extract": planning.work_packages_extract(t, packages, planning.package_sites(t)),
        "tasks_extract": planning.tasks_extract(t, planning.tasks(t), packages),
        "site_comments_extract": planning.site_comments_extract(t, planning.site_remarks(t))}
    return storage.publish_release(tables, _out(spark, out, "dataset_release"))


# --- scheme metadata ----------------------------------------------------------

def counting_periods(spark, root, year: int = 2025):
    return metadata.counting_periods(_t(spark, root), year)


def scheme_characteristics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the characteristics table and return it."""
    path = _out(spark, out, "scheme_characteristics")
    write_snapshot(metadata.scheme_characteristics(_t(spark, root)), path)
    return read_snapshot(spark, path)


def searched_area(spark, root):
    return metadata.searched_area(_t(spark, root).outlines.where(F.col("kind") == "search"))


# --- planning -----------------------------------------------------------------

def work_packages_extract(spark, root):
    t = _t(spark, root)
    return planning.work_packages_extract(t, planning.work_packages(t), planning.package_sites(t))


def tasks_extract(spark, root):
    t = _t(spark, root)
    return planning.tasks_extract(t, planning.tasks(t), planning.work_packages(t))


def site_comments_extract(spark, root):
    t = _t(spark, root)
    return planning.site_comments_extract(t, planning.site_remarks(t))


def update_targets(spark: SparkSession, root: str, year: int = 2025, out: str | None = None) -> DataFrame:
    """Write the targets table with one year replaced by the new delivery; returns the table."""
    t = _t(spark, root)
    path = _out(spark, out, "update_targets")
    write_snapshot(planning.update_targets(planning.targets(t), planning.targets(t, "new target"), year), path)
    return read_snapshot(spark, path)


def target_progress(spark, root, year: int = 2025):
    return planning.target_progress(_t(spark, root), year)


def species_trends(spark, root):
    return trends.species_trends(_t(spark, root))


def trap_counts(spark, root):
    return reports.trap_counts(_t(spark, root))


def burrow_effort(spark, root, from_year: int = 2022):
    return deliveries.burrow_effort(_t(spark, root), from_year)


def sightings_outside_sites(spark, root):
    return deliveries.sightings_outside_sites(_t(spark, root))


def observer_name_check(spark, root):
    return deliveries.observer_name_check(_t(spark, root))


def track_site_check(spark, root, max_distance: float = 250.0):
    return sites.track_site_check(_t(spark, root), max_distance)


def reassign_visits(spark, root):
    return sites.reassign_visits(_t(spark, root))


def late_entries(spark, root, min_days: int = 365):
    return reports.late_entries(_t(spark, root), min_days)


def validation_overview(spark, root):
    return reports.validation_overview(_t(spark, root))


def observer_aliases(spark, root, max_edits: int = 2):
    return deliveries.observer_aliases(_t(spark, root), max_edits)


def route_evidence(spark, root):
    return routes.route_evidence(_t(spark, root))


def text_repairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """List of repairs.  Writes the sightings with repaired texts to ``out`` (default: a new work folder)."""
    t = _t(spark, root)
    write_snapshot(repairs.repaired_sightings(t), _out(spark, out, "text_repairs"))
    return repairs.text_repairs(t)


def site_proposals(spark, root, max_gap: float = 100.0, min_points: int = 5):
    return proposals.site_proposals(_t(spark, root), max_gap, min_points)
