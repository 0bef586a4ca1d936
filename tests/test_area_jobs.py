"""Jobs that pick sites by meeting a zone or by their centroid, checked
against SQL over site facts (centroid, validity, zones met) computed by the
plain-Python brute force."""

from __future__ import annotations

import pandas as pd
import pytest

import brute_geometry as B
from compare import differences, duck
from sightline import jobs
from sightline.plans import reference_sql


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    zones = [(z, B.parse(w)) for z, w in c.execute("SELECT zone_id, geom_wkt FROM zones").fetchall()]
    facts, hits = [], []
    for sid, wkt in c.execute("SELECT site_id, geom_wkt FROM sites").fetchall():
        g = B.parse(wkt)
        cen = B.centroid(g) if g is not None else None
        facts.append((sid, cen[0] if cen else None, cen[1] if cen else None,
                      g is not None and not B.self_crossing(g)))
        if g is not None:
            hits += [(sid, z) for z, zg in zones if B.intersects(g, zg)]
    c.register("site_fact", pd.DataFrame(facts, columns=["site_id", "cx", "cy", "valid"]))
    c.register("site_meets", pd.DataFrame(hits, columns=["site_id", "zone_id"]).astype("int64"))
    yield c
    c.close()


AREA_SITES = """
SELECT s.site_id FROM sites s JOIN site_fact f USING (site_id)
WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1) AND f.valid
  AND s.site_id IN (SELECT site_id FROM site_meets
                    WHERE zone_id = (SELECT min(zone_id) FROM zones WHERE layer = 'reserve'))
"""

SITE_MAIN = """
site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
)"""

AREA_COUNTS = f"""
WITH {SITE_MAIN},
chosen AS ({AREA_SITES}),
animals AS (
  SELECT 'animal' AS kind, c.observation_id, sm.main_site_id AS site_id, c.scheme, c.location, c.date, c.species_id,
         c.life_stage, c.count
  FROM (COUNTS) c JOIN visits v ON c.visit_id = v.visit_id JOIN site_main sm ON v.site_id = sm.site_id
  WHERE c.observation_id IS NOT NULL
),
plants AS (
  SELECT 'plant' AS kind, p.observation_id, sm.main_site_id, p.scheme, p.location, p.date, p.species_id,
         CAST(NULL AS VARCHAR), p.class_max
  FROM (PLANTS) p JOIN visits v ON p.visit_id = v.visit_id JOIN site_main sm ON v.site_id = sm.site_id
  WHERE p.validation_status IS NULL OR p.validation_status <> -1
)
SELECT * FROM (SELECT * FROM animals UNION ALL SELECT * FROM plants) WHERE site_id IN (SELECT site_id FROM chosen)
"""


def _sql(text):
    sql = reference_sql()
    return (text.replace("COUNTS", sql["counts_extract"]).replace("PLANTS", sql["plant_counts_extract"]))


def test_area_counts(spark, folder, con):
    problems = differences(jobs.area_counts(spark, str(folder)), con, _sql(AREA_COUNTS))
    assert not problems, "\n".join(problems)


def test_area_trends(spark, folder, con):
    sql = _sql(f"""
    WITH a AS ({AREA_COUNTS}),
    r AS (SELECT a.*, c.visit_id, c.year FROM a JOIN (COUNTS) c USING (observation_id)
          WHERE a.kind = 'animal' AND a.count IS NOT NULL AND a.count <> 999 AND a.species_id IS NOT NULL),
    pv AS (SELECT visit_id, scheme, species_id, year, site_id, sum(count) AS vt FROM r GROUP BY ALL)
    SELECT scheme, species_id, year, count(DISTINCT site_id) AS n_sites, count(DISTINCT visit_id) AS n_visits,
           CAST(sum(vt) AS BIGINT) AS total, sum(vt) / count(DISTINCT visit_id) AS mean_per_visit,
           sum(vt) > 0 AS present
    FROM pv GROUP BY ALL""")
    problems = differences(jobs.area_trends(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_schemes_in_region(spark, folder, con):
    sql = """
    WITH z AS (SELECT min(zone_id) AS zone_id FROM zones WHERE layer = 'province'),
    s AS (SELECT s.site_id, sc.name AS scheme,
                 s.site_id IN (SELECT site_id FROM site_meets WHERE zone_id = (SELECT zone_id FROM z)) AS inside
          FROM sites s JOIN site_fact f USING (site_id) LEFT JOIN schemes sc USING (scheme_id)
          WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1) AND f.valid)
    SELECT scheme, count(*) AS n_sites, count(*) FILTER (WHERE inside) AS n_inside,
           CASE WHEN count(*) FILTER (WHERE inside) = count(*) THEN 'whole'
                WHEN count(*) FILTER (WHERE inside) > 0 THEN 'part' ELSE 'none' END AS position
    FROM s GROUP BY scheme"""
    problems = differences(jobs.schemes_in_region(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_volunteers_by_zone(spark, folder, con):
    sql = """
    SELECT z.zone_id, z.name AS zone, s.site_id, sc.name AS scheme, s.name AS location,
           p.first_name || ' ' || p.last_name AS lead,
           (SELECT string_agg(DISTINCT q.first_name || ' ' || q.last_name, '; '
                              ORDER BY q.first_name || ' ' || q.last_name)
            FROM site_backups b JOIN persons q ON b.person_id = q.person_id
            WHERE b.site_id = s.site_id AND b.interested) AS backups
    FROM site_meets m JOIN zones z ON m.zone_id = z.zone_id AND z.layer = 'reserve'
    JOIN sites s ON s.site_id = m.site_id LEFT JOIN schemes sc ON s.scheme_id = sc.scheme_id
    LEFT JOIN persons p ON s.claimant_id = p.person_id
    WHERE s.is_active AND (s.parent_id IS NULL OR s.parent_id = -1)"""
    problems = differences(jobs.volunteers_by_zone(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_plant_validation_extract(spark, folder, con):
    sql = """
    SELECT o.observation_id, v.visit_id, sc.name AS scheme, v.start_date AS date, o.species_id,
           CASE v.validation_status WHEN -1 THEN 'rejected' WHEN 10 THEN 'open' WHEN 100 THEN 'approved' END
             AS visit_validation,
           CASE o.validation_status WHEN 2 THEN 'in review' WHEN 3 THEN 'in review' WHEN 4 THEN 'approved'
                WHEN 5 THEN 'rejected' WHEN 6 THEN 'cannot be judged' WHEN 7 THEN 'validated through visit'
                ELSE 'open' END AS observation_validation,
           NOT (coalesce(v.validation_status = -1, false) OR coalesce(o.validation_status = 5, false)) AS usable,
           CASE WHEN o.x IS NOT NULL AND o.y IS NOT NULL THEN o.x WHEN sa.x IS NOT NULL AND sa.y IS NOT NULL
                THEN sa.x ELSE f.cx END AS x,
           CASE WHEN o.x IS NOT NULL AND o.y IS NOT NULL THEN o.y WHEN sa.x IS NOT NULL AND sa.y IS NOT NULL
                THEN sa.y ELSE f.cy END AS y,
           CASE WHEN o.x IS NOT NULL AND o.y IS NOT NULL THEN 'observation'
                WHEN sa.x IS NOT NULL AND sa.y IS NOT NULL THEN 'sample'
                WHEN f.cx IS NOT NULL THEN 'site' END AS position_source
    FROM observations o JOIN samples sa ON o.sample_id = sa.sample_id JOIN visits v ON sa.visit_id = v.visit_id
    JOIN schemes sc ON v.scheme_id = sc.scheme_id LEFT JOIN site_fact f ON f.site_id = v.site_id
    WHERE sc.species_group = 'plants'"""
    problems = differences(jobs.plant_validation_extract(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_locate_observations_points_lie_on_their_site(spark, folder):
    rows = jobs.locate_observations(spark, str(folder)).where("source = 'site'").collect()
    con = duck(folder)
    shape = dict(con.execute("SELECT site_id, geom_wkt FROM sites").fetchall())
    where = dict(con.execute("""
        WITH site_main AS (
          SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
          FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1)
        SELECT o.observation_id, coalesce(sa.site_id, sm.main_site_id) FROM observations o
        JOIN samples sa ON o.sample_id = sa.sample_id JOIN visits v ON sa.visit_id = v.visit_id
        JOIN site_main sm ON v.site_id = sm.site_id""").fetchall())
    assert rows
    for r in rows:
        g = B.parse(shape.get(where[r.observation_id]))
        assert g is not None
        assert B.point_distance((r.x, r.y), g) <= 1e-6


def test_flag_invalid_sites(spark, folder, con):
    facts = dict((r[0], r[1]) for r in con.execute("SELECT site_id, geom_wkt FROM sites").fetchall())
    got = {r.site_id: (r.problem, r.valid) for r in jobs.flag_invalid_sites(spark, str(folder)).collect()}
    assert set(got) == set(facts)
    for sid, wkt in facts.items():
        g = B.parse(wkt)
        if wkt is None:
            want = "missing"
        elif g is None:
            want = "unparsable"
        else:
            want = "self_crossing" if B.self_crossing(g) else None
        if want == "unparsable":
            assert got[sid][0] == "unparsable"
        else:
            assert got[sid] == (want, want is None), (sid, wkt)


def test_data_request(spark, folder, con):
    sql = _sql(f"""
    WITH {SITE_MAIN}
    SELECT c.observation_id, c.visit_id, c.scheme, c.location, c.sublocation, c.date, ve.visit_status,
           ve.lead_observer, ve.notes, c.species_id, c.common_name, c.life_stage, c.count, c.x, c.y,
           f.cx AS site_x, f.cy AS site_y
    FROM (COUNTS) c JOIN visits v ON c.visit_id = v.visit_id JOIN site_main sm ON v.site_id = sm.site_id
    LEFT JOIN site_fact f ON f.site_id = sm.main_site_id
    LEFT JOIN (VISITS) ve ON ve.visit_id = c.visit_id
    WHERE c.species_id IS NOT NULL AND c.year BETWEEN 2016 AND 2025 AND c.is_target_species""").replace(
        "VISITS", reference_sql()["visits_extract"])
    problems = differences(jobs.data_request(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_area_observations(spark, folder, con):
    sql = _sql(f"""
    WITH {SITE_MAIN},
    chosen AS ({AREA_SITES}),
    a AS (
      SELECT 'animal' AS kind, c.observation_id, c.visit_id, c.scheme, c.location, c.sublocation, c.date,
             c.species_id, c.life_stage, CAST(c.count AS DOUBLE) AS count,
             CASE WHEN c.x IS NOT NULL AND c.y IS NOT NULL THEN c.x ELSE f.cx END AS x,
             CASE WHEN c.x IS NOT NULL AND c.y IS NOT NULL THEN c.y ELSE f.cy END AS y,
             CASE WHEN c.x IS NOT NULL AND c.y IS NOT NULL THEN 'observation' ELSE 'centroid' END AS position_source
      FROM (COUNTS) c JOIN visits v ON c.visit_id = v.visit_id JOIN site_main sm ON v.site_id = sm.site_id
      JOIN samples sa ON sa.sample_id = c.sample_id
      LEFT JOIN site_fact f ON f.site_id = coalesce(sa.site_id, sm.main_site_id)
      WHERE c.observation_id IS NOT NULL AND c.count IS NOT NULL AND c.count <> 999
        AND sm.main_site_id IN (SELECT site_id FROM chosen)
    ),
    p AS (
      SELECT 'plant', p.observation_id, p.visit_id, p.scheme, p.location, CAST(NULL AS VARCHAR), p.date,
             p.species_id, CAST(NULL AS VARCHAR), (p.class_min + p.class_max) / 2.0, o.x, o.y, 'observation'
      FROM (PLANTS) p JOIN visits v ON p.visit_id = v.visit_id JOIN site_main sm ON v.site_id = sm.site_id
      JOIN observations o ON o.observation_id = p.observation_id
      WHERE (p.validation_status IS NULL OR p.validation_status <> -1) AND p.has_point
        AND sm.main_site_id IN (SELECT site_id FROM chosen)
    )
    SELECT *, count > 0 AS present FROM (SELECT * FROM a WHERE x IS NOT NULL UNION ALL SELECT * FROM p)""")
    problems = differences(jobs.area_observations(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)
