"""Buffered outlines of points and lines in the published layer."""

from __future__ import annotations

import math

import pytest

import brute_geometry as B
from sightline import jobs

SHAPES = {
    "POINT (5 5)": math.pi * 4,
    "LINESTRING (0 0, 100 0)": 400 + math.pi * 4,
    "LINESTRING (0 0, 50 0, 50 0, 100 0)": 400 + math.pi * 4,  # a vertex given twice
    "LINESTRING (7 7, 7 7)": math.pi * 4,
    "LINESTRING (0 0, 100 0, 100 100)": 800 + math.pi * 4,
    "MULTILINESTRING ((0 0, 100 0), (0 50, 100 50))": 2 * (400 + math.pi * 4),
}


def test_sites_that_have_gone_leave_no_layer(spark, data_dir, tmp_path):
    root, fewer = str(data_dir / "sf0.001"), str(tmp_path / "source")
    for name in ("sites", "schemes", "zones"):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        (rows.where("scheme_id % 7 = 0") if name == "sites" else rows).write.parquet(f"{fewer}/{name}.parquet")
    for version in ("a", "b"):
        before = jobs.publish_sites(spark, root, version, str(tmp_path / "out")).count()
    after = jobs.publish_sites(spark, fewer, "b", str(tmp_path / "out"))
    assert after.count() == jobs.publish_sites(spark, fewer, "b").count() < before
    for layer in ("per_scheme", "combined"):
        counts = dict(spark.read.parquet(str(tmp_path / "out" / layer)).groupBy("version").count().collect())
        assert counts == {"a": before} | ({"b": n} if (n := after.count()) else {})


def test_published_layers_are_replaced(spark, data_dir, tmp_path):
    for _ in range(2):
        rows = jobs.publish_sites(spark, str(data_dir / "sf0.001"), "2025-06-01", str(tmp_path))
    combined = spark.read.parquet(str(tmp_path / "combined"))
    assert rows.count() == combined.count() == rows.select("site_id").distinct().count() > 0
    assert rows.dtypes[4] == ("version", "string")
    assert combined.where("geom_wkt NOT LIKE '%POLYGON%'").count() == 0
