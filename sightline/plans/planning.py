"""Fieldwork planning: work packages, their tasks, monitoring targets and
dated site remarks.

The extracts take their tables as DataFrames; ``work_packages``,
``package_sites``, ``tasks``, ``targets`` and ``site_remarks`` read them from
the stored plans and field notes.

Tasks are read starting from the tasks themselves and joined to their
package and site, never by pairing every site of a scheme with every
package first, so the work grows with the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import codes
from sightline.functions.text import parse_decimal
from sightline.operators.merge import replace_partition
from sightline.plans import base
from sightline.sources.tables import SourceTables


def _plans(t: SourceTables, kind: str) -> DataFrame:
    return t.work_plans.where(F.col("kind") == kind)


def work_packages(t: SourceTables) -> DataFrame:
    """Planned fieldwork periods of the schemes."""
    return _plans(t, "package").select(F.col("plan_id").alias("work_package_id"), "scheme_id", "name",
                                       "start_date", "end_date")


def package_sites(t: SourceTables) -> DataFrame:
    """Main sites that each work package covers."""
    return _plans(t, "site").select(F.col("parent_id").alias("work_package_id"), "site_id")


def tasks(t: SourceTables) -> DataFrame:
    """Planned counts at a site, each part of a work package."""
    return _plans(t, "task").select(F.col("plan_id").alias("task_id"), F.col("parent_id").alias("work_package_id"),
                                    "site_id", "protocol", "name", "start_date", "end_date")


def targets(t: SourceTables, kind: str = "target") -> DataFrame:
    """Yearly monitoring targets, as stored (``target``) or newly delivered
    (``new target``), with their numbers read from text."""
    return _plans(t, kind).select("scheme_id", "year", "cycle_years", parse_decimal(F.col("target")).alias("target"),
                                  "unit", parse_decimal(F.col("cycle_target")).alias("cycle_target"))


def site_remarks(t: SourceTables) -> DataFrame:
    """Remarks that observers left on sites."""
    return t.field_values.where(F.col("kind") == "site").select("site_id", F.col("value").alias("remark"), "created")


def work_packages_extract(t: SourceTables, work_packages: DataFrame, package_sites: DataFrame) -> DataFrame:
    """Work packages per scheme with the first, last and middle day of year
    of their counting period and the number and names of the sites they
    cover (names sorted, joined with ', ')."""
    sites = t.sites.select("site_id", F.col("name").alias("site_name"))
    covered = package_sites.join(sites, "site_id", "left").groupBy("work_package_id").agg(
        F.count_distinct("site_id").alias("n_sites"),
        F.array_join(F.array_sort(F.collect_set("site_name")), ", ").alias("sites"))
    first, last = F.dayofyear("start_date"), F.dayofyear("end_date")
    return (work_packages.join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left")
            .join(covered, "work_package_id", "left")
            .select("work_package_id", "scheme", F.col("name").alias("work_package"), "start_date", "end_date",
                    first.alias("first_doy"), last.alias("last_doy"),
                    F.dayofyear(F.date_add("start_date", F.floor(F.datediff("end_date", "start_date") / 2).cast("int")))
                    .alias("middle_doy"),  # winter periods run into the next year
                    F.coalesce("n_sites", F.lit(0)).alias("n_sites"), "sites"))


def tasks_extract(t: SourceTables, tasks: DataFrame, work_packages: DataFrame) -> DataFrame:
    """Named tasks whose site belongs to the scheme of the task's work
    package, with protocol, start and end date and year."""
    wp = work_packages.select("work_package_id", F.col("scheme_id").alias("wp_scheme_id"),
                              F.col("name").alias("work_package"))
    sites = t.sites.select("site_id", "scheme_id", F.col("name").alias("location"))
    rows = (tasks.where(F.col("name").isNotNull() & (F.trim(F.col("name")) != ""))
            .join(wp, "work_package_id").join(sites, "site_id")
            .where(F.col("scheme_id") == F.col("wp_scheme_id")))
    return rows.join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left").select(
        "task_id", "scheme_id", "scheme", "work_package", "location", F.col("name").alias("task"), "protocol", "start_date",
        "end_date", F.year("start_date").alias("year"))


def site_comments_extract(t: SourceTables, site_remarks: DataFrame) -> DataFrame:
    """Dated remarks per scheme and site with the site name; remarks on sites
    that do not exist are dropped."""
    sites = t.sites.select("site_id", "scheme_id", F.col("name").alias("location"))
    return (site_remarks.join(sites, "site_id")
            .join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left")
            .select("scheme", "site_id", "location", F.to_date("created").alias("date"), "remark"))


def update_targets(stored: DataFrame, new: DataFrame, year: int) -> DataFrame:
    """The stored monitoring targets with one year replaced by ``new``.

    Rows of other years are untouched; all stored rows of ``year`` are
    dropped and every row of ``new`` for that year is added, so several
    targets of one scheme and year (different units) stay apart.
    """
    return replace_partition(stored, new, "year", year)


def target_progress(t: SourceTables, year: int = 2025) -> DataFrame:
    """Every monitoring target beside what was counted in its year.

    Targets of ``year`` come from the new delivery.  Visits count when they
    are made for the targets and not rejected: ``visits`` is their number,
    ``sites`` the main sites they went to, ``new sites`` the main sites whose
    first such visit lies in that year.
    """
    visits = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "start_date", "for_targets", "validation_status"])
    visits = visits.where(F.col("for_targets") & codes.not_rejected(F.col("validation_status")))
    per_site = visits.groupBy("scheme_id", "main_site_id", "year").agg(F.count(F.lit(1)).alias("visits"))
    counted = per_site.groupBy("scheme_id", "year").agg(
        F.sum("visits").alias("visits"), F.count("main_site_id").alias("sites"))
    opened = per_site.groupBy("scheme_id", "main_site_id").agg(F.min("year").alias("year")).groupBy(
        "scheme_id", "year").agg(F.count("main_site_id").alias("new_sites"))
    known = F.when(F.col("unit") == "visits", F.coalesce("visits", F.lit(0))).when(
        F.col("unit") == "sites", F.coalesce("sites", F.lit(0))).when(
        F.col("unit") == "new sites", F.coalesce("new_sites", F.lit(0)))
    share = F.when(F.col("target") != 0, F.col("reached") / F.col("target"))
    return (update_targets(targets(t), targets(t, "new target"), year)
            .join(counted, ["scheme_id", "year"], "left").join(opened, ["scheme_id", "year"], "left")
            .join(base.schemes(t).select("scheme_id", "scheme"), "scheme_id", "left")
            .withColumn("reached", known)
            .select("scheme_id", "scheme", "year", "cycle_years", "unit", "target", "reached", share.alias("share")))
