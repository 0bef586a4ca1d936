"""Planning extracts on hand-built work packages, tasks and remarks over
hand-built sites: a task at a site of another scheme is left out, remarks
on missing sites are dropped."""

from __future__ import annotations

import datetime as dt

from sightline.plans import planning
from sightline.sources.tables import SCHEMAS, from_frames


def _tables(spark):
    stamp = dt.datetime(2020, 1, 1)
    sites = spark.createDataFrame([
        (1, 10, "Heath", None, True, True, None, None, None, stamp, stamp),
        (2, 10, "Dune", None, True, True, None, None, None, stamp, stamp),
        (3, 20, "Marsh", None, True, True, None, None, None, stamp, stamp),
    ], SCHEMAS["sites"])
    schemes = spark.createDataFrame([(10, "Heath scheme", "butterflies", "regular", None),
                                     (20, "Marsh scheme", "dragonflies", "regular", None)], SCHEMAS["schemes"])
    return from_frames(spark, sites=sites, schemes=schemes)


def test_planning_extracts(spark):
    t = _tables(spark)
    # made-up planning rows for the test
    wp = spark.createDataFrame([(100, 10, "spring round", dt.date(2024, 4, 1), dt.date(2024, 4, 30))],
                               "work_package_id bigint, scheme_id bigint, name string, start_date date, end_date date")
    ps = spark.createDataFrame([(100, 1), (100, 2)], "work_package_id bigint, site_id bigint")
    tasks = spark.createDataFrame([
        (1, 100, 1, "transect count", "count 1", dt.date(2024, 4, 2), dt.date(2024, 4, 9)),
        (2, 100, 3, "transect count", "count 2", dt.date(2024, 4, 2), dt.date(2024, 4, 9)),
        (3, 100, 2, "transect count", " ", dt.date(2024, 4, 2), dt.date(2024, 4, 9)),
    ], "task_id bigint, work_package_id bigint, site_id bigint, protocol string, name string, start_date date, "
       "end_date date")
    remarks = spark.createDataFrame([(1, "gate locked", dt.datetime(2024, 5, 1, 9)), (9, "gone", dt.datetime(2024, 5, 2))],
                                    "site_id bigint, remark string, created timestamp_ntz")
    w = planning.work_packages_extract(t, wp, ps).collect()
    assert [(r.scheme, r.first_doy, r.last_doy, r.middle_doy, r.n_sites, r.sites) for r in w] == [
        ("Heath scheme", 92, 121, 106, 2, "Dune, Heath")]
    k = planning.tasks_extract(t, tasks, wp).collect()
    assert [(r.task_id, r.location, r.year) for r in k] == [(1, "Heath", 2024)]
    c = planning.site_comments_extract(t, remarks).collect()
    assert [(r.scheme, r.location, r.date, r.remark) for r in c] == [
        ("Heath scheme", "Heath", dt.date(2024, 5, 1), "gate locked")]
