"""Scheme metadata: counting periods, scheme characteristics and searched area.

The counting period of a protocol is the stretch of the year in which it is
counted.  It is read from the year's planned tasks, else from the scheme's
latest work package, else from the hand-kept metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.expressions import is_main_site
from sightline.plans import planning
from sightline.sources.tables import SourceTables

PERIOD_COLUMNS = ["scheme_id", "protocol", "generation", "period_start", "period_end", "source"]


def counting_periods(t: SourceTables, year: int = 2025, since: int = 2018) -> DataFrame:
    """Per scheme, protocol and generation: the counting period of ``year``.

    ``source`` says where it comes from.  ``tasks``: from the earliest start
    to the latest end of the year's tasks; in schemes with a second brood in
    the metadata every start date opens a generation of its own.  ``work
    package``: the scheme's packages of their latest year, for every protocol
    it has used from ``since`` on.  ``metadata``: the hand-kept season of
    protocols still in use.
    """
    span = (F.min("start_date").alias("period_start"), F.max("end_date").alias("period_end"))
    two_broods = F.broadcast(t.scheme_metadata.where("generation = 2").select("scheme_id").distinct()
                             .withColumn("broods", F.lit(2)))
    tasks = planning.tasks_extract(t, planning.tasks(t), planning.work_packages(t)).where(
        F.col("protocol").isNotNull() & (F.col("year") == year)).join(two_broods, "scheme_id", "left")
    opening = F.when(F.col("broods") == 2, F.col("start_date")).alias("opening")
    planned = tasks.groupBy("scheme_id", "protocol", opening).agg(*span).withColumn(
        "generation", F.row_number().over(Window.partitionBy("scheme_id", "protocol").orderBy("opening")))
    planned = planned.withColumn("source", F.lit("tasks")).select(*PERIOD_COLUMNS)

    used = t.visits.where(F.col("start_date") >= F.make_date(F.lit(since), F.lit(1), F.lit(1))).select(
        "scheme_id", "protocol").distinct()
    packages = planning.work_packages(t).groupBy("scheme_id", F.year("start_date").alias("year")).agg(*span)
    latest = packages.where("year IS NOT NULL").groupBy("scheme_id").agg(
        F.max_by(F.struct("period_start", "period_end"), "year").alias("latest"))
    packaged = (latest.join(planned, "scheme_id", "left_anti").join(used, "scheme_id")
                .select("scheme_id", "protocol", F.lit(1).alias("generation"), "latest.period_start",
                        "latest.period_end", F.lit("work package").alias("source")))

    kept = (t.scheme_metadata.join(packaged, "scheme_id", "left_anti").join(planned, ["scheme_id", "protocol"], "left_anti")
            .join(used, ["scheme_id", "protocol"], "left_semi")
            .select("scheme_id", "protocol", "generation", F.try_to_date("season_start", "d/M/yyyy").alias("period_start"),
                    F.try_to_date("season_end", "d/M/yyyy").alias("period_end"), F.lit("metadata").alias("source")))
    return planned.unionByName(packaged).unionByName(kept)


def scheme_characteristics(t: SourceTables) -> DataFrame:
    """The hand-kept metadata with counting periods and numbers of main sites.

    One row per metadata row and ``is_sample`` value among the scheme's main
    sites.  ``n_historic`` counts the sites that are or were in the sample:
    sampled now, or no longer active.
    """
    sites = t.sites.where(is_main_site(F.col("parent_id"))).groupBy("scheme_id", "is_sample").agg(
        F.count_if("is_active").alias("n_active"), F.count(F.lit(1)).alias("n_sites"),
        F.count_if(F.coalesce("is_sample", F.lit(False)) | ~F.col("is_active")).alias("n_historic"))
    periods = counting_periods(t).drop("source")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_active", "n_sites", "n_historic")]
    return (t.scheme_metadata.join(sites, "scheme_id", "left").join(periods, ["scheme_id", "protocol", "generation"], "left")
            .select("scheme_id", "protocol", "generation", "is_sample", "selection", "cycle_years", "visits_per_season",
                    "start_year", "priority", "period_start", "period_end", *counts))


def searched_area(parcels: DataFrame, season_start_month: int = 6) -> DataFrame:
    """Hectares of parcels searched per season, as stated and as measured.

    ``parcels`` holds one row per parcel search: ``parcel_id``,
    ``survey_date``, ``stated_ha`` and the outline ``geom_wkt``.  A season
    runs from ``season_start_month`` to the month before it a year later and
    is named by the year it starts in.  Per season: parcels, survey days
    (distinct dates), stated hectares (summed once per parcel, the largest
    statement) and measured hectares (outline areas, once per parcel).
    """
    from sightline.functions import geometry as G

    d = F.col("survey_date")
    season = (F.year(d) - F.when(F.month(d) < season_start_month, 1).otherwise(0)).cast("int")
    rows = parcels.select("parcel_id", d.alias("survey_date"), "stated_ha", season.alias("season"),
                          (G.area(G.parse_wkt(F.col("geom_wkt"))) / 10000.0).alias("measured_ha"))
    per_parcel = rows.groupBy("season", "parcel_id").agg(
        F.max("stated_ha").alias("stated_ha"), F.max("measured_ha").alias("measured_ha"))
    days = rows.groupBy("season").agg(F.count_distinct("survey_date").alias("survey_days"))
    return per_parcel.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_parcels"), F.sum("stated_ha").alias("stated_ha"),
        F.sum("measured_ha").alias("measured_ha")).join(days, "season")
