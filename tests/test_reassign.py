"""Refiling visits after sites are redrawn, on a hand-built layer of two
square sites: one visit splits, one is renamed, one stays."""

from __future__ import annotations

import datetime as dt

from sightline.plans.sites import reassign_visits
from sightline.sources.tables import SCHEMAS, from_frames


def test_split_rename_and_keep(spark):
    stamp = dt.datetime(2020, 1, 1)
    day = dt.date(2020, 5, 1)
    sites = spark.createDataFrame([
        (1, 9, "A", None, True, True, None, None, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))", stamp, stamp),
        (2, 9, "B", -1, True, True, None, None, "POLYGON ((20 20, 30 20, 30 30, 20 30, 20 20))", stamp, stamp),
        # a site of another scheme right on top of the samples: never a candidate
        (3, 8, "C", None, True, True, None, None, "POLYGON ((0 0, 30 0, 30 30, 0 30, 0 0))", stamp, stamp),
    ], SCHEMAS["sites"])
    names = SCHEMAS["visits"].fieldNames()

    def visit(vid):
        row = dict.fromkeys(names)
        row.update(visit_id=vid, scheme_id=9, site_id=1, protocol="p", start_date=day, validation_status=100,
                   created=stamp, updated=stamp)
        return tuple(row[n] for n in names)

    visits = spark.createDataFrame([visit(10), visit(11), visit(12)], SCHEMAS["visits"])
    samples = spark.createDataFrame([
        (100, 10, None, False, True, "", 5.0, 5.0), (101, 10, None, False, True, "", 25.0, 25.0),
        (110, 11, None, False, True, "", 22.0, 22.0), (111, 11, None, False, True, "", 28.0, 28.0),
        (120, 12, None, False, True, "", 1.0, 1.0), (121, 12, None, False, True, "", None, None),
    ], SCHEMAS["samples"])
    t = from_frames(spark, sites=sites, visits=visits, samples=samples,
                    schemes=spark.createDataFrame([(9, "s", "amphibians", "regular", None)], SCHEMAS["schemes"]))
    got = {r.sample_id: (r.new_site_id, r.sample_status, r.visit_action, r.new_visit_ref)
           for r in reassign_visits(t).collect()}
    assert got == {
        100: (1, "kept", "split", "10"), 101: (2, "moved", "split", "10_2"),
        110: (2, "moved", "renamed", "11"), 111: (2, "moved", "renamed", "11"),
        120: (1, "kept", "unchanged", "12"), 121: (1, "kept", "unchanged", "12"),
    }
