"""Reports that attach zones to sites by their centroid (season overview,
trap effort), checked against SQL over a site-to-zone table computed by the
plain-Python brute force."""

from __future__ import annotations

import pandas as pd
import pytest

import brute_geometry as B
from compare import differences, duck
from sightline import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


@pytest.fixture(scope="module")
def con(spark, folder):
    c = duck(folder)
    sites = c.execute("SELECT site_id, geom_wkt FROM sites").fetchall()
    zones = c.execute("SELECT zone_id, layer, name, geom_wkt FROM zones ORDER BY zone_id").fetchall()
    rows = []
    for sid, wkt in sites:
        g = B.parse(wkt)
        cen = B.centroid(g) if g is not None else None
        for layer in ("province", "ecoregion"):
            hit = next((name for zid, lay, name, zw in zones
                        if lay == layer and cen is not None and B.point_in_polygon(cen, B.parse(zw))), None)
            rows.append((sid, layer, hit))
    site_zone = pd.DataFrame(rows, columns=["site_id", "layer", "zone"])
    c.register("site_zone", site_zone)
    yield c
    c.close()


SEASON_SQL = """
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
a AS (SELECT s.site_id, sc.name AS scheme, s.name AS location FROM sites s LEFT JOIN schemes sc USING (scheme_id)
      WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1)),
v AS (SELECT v.visit_id, sm.main_site_id FROM visits v JOIN site_main sm ON v.site_id = sm.site_id
      WHERE v.start_date >= DATE '2025-01-01' AND (v.validation_status IS NULL OR v.validation_status <> -1)),
nv AS (SELECT main_site_id, count(*) AS n FROM v GROUP BY 1),
c AS (SELECT v.main_site_id, ce.species_id, CAST(sum(CASE WHEN ce.count <> 999 THEN ce.count END) AS BIGINT) AS total
      FROM COUNTS ce JOIN v ON ce.visit_id = v.visit_id WHERE ce.species_id IS NOT NULL GROUP BY ALL)
SELECT a.site_id, a.scheme, a.location, z.zone AS province, coalesce(nv.n, 0) AS n_visits, c.species_id, c.total
FROM a LEFT JOIN site_zone z ON z.site_id = a.site_id AND z.layer = 'province'
LEFT JOIN nv ON nv.main_site_id = a.site_id LEFT JOIN c ON c.main_site_id = a.site_id
"""

TRAP_SQL = """
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
v AS (SELECT v.visit_id, v.status, v.start_date AS date, sm.main_site_id FROM visits v
      JOIN site_main sm ON v.site_id = sm.site_id
      WHERE v.protocol LIKE '%trap%' AND (v.validation_status IS NULL OR v.validation_status <> -1)),
per_visit AS (
  SELECT v.visit_id, v.main_site_id, v.date, v.status,
         (SELECT sum(o.number_min) FROM samples sa JOIN observations o ON o.sample_id = sa.sample_id
          WHERE sa.visit_id = v.visit_id AND o.number_min IS NOT NULL AND o.number_min <> 999) AS catch,
         (SELECT count(DISTINCT sa.sample_id) FROM samples sa WHERE sa.visit_id = v.visit_id) AS traps
  FROM v
),
d AS (SELECT main_site_id AS site_id, date, CAST(coalesce(sum(catch), 0) AS BIGINT) AS catch,
             CASE WHEN bool_and(coalesce(status = 1, false)) THEN sum(traps) END AS n_traps
      FROM per_visit GROUP BY ALL)
SELECT d.site_id, sc.name AS scheme, s.name AS location, d.date, p.zone AS province, e.zone AS ecoregion,
       d.catch, CAST(d.n_traps AS BIGINT) AS n_traps
FROM d JOIN sites s ON s.site_id = d.site_id LEFT JOIN schemes sc ON s.scheme_id = sc.scheme_id
LEFT JOIN site_zone p ON p.site_id = d.site_id AND p.layer = 'province'
LEFT JOIN site_zone e ON e.site_id = d.site_id AND e.layer = 'ecoregion'
"""


def test_season_overview(spark, folder, con):
    from sightline.plans import reference_sql

    sql = SEASON_SQL.replace("COUNTS", "(" + reference_sql()["counts_extract"] + ")")
    problems = differences(jobs.season_overview(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_trap_effort(spark, folder, con):
    problems = differences(jobs.trap_effort(spark, str(folder)), con, TRAP_SQL)
    assert not problems, "\n".join(problems)
