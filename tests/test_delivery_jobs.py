"""Delivery jobs that rest on the nearest site (visit references, migration
batch, reconciliation, combined plant data), checked against SQL over a
nearest-site table computed by the plain-Python brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

import brute_geometry as B
from compare import differences, duck
from pyspark.sql import functions as F
from sightline import jobs
from sightline.plans import deliveries, reference_sql
from sightline.sources.tables import SCHEMAS, load_tables
from test_names_and_texts import edits

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    pts = c.execute(f"SELECT DISTINCT scheme_id, x, y FROM ({SQL['harmonise_sightings']}) "
                    "WHERE scheme_id IS NOT NULL").fetchall()
    mains = [(sid, sch, B.parse(w)) for sid, sch, w in c.execute(
        "SELECT site_id, scheme_id, geom_wkt FROM sites WHERE parent_id IS NULL OR parent_id = -1").fetchall()]
    mains = [m for m in mains if m[2] is not None]
    rows = []
    for sch, x, y in pts:
        best = min(((B.point_distance((x, y), g), sid) for sid, s, g in mains if s == sch), default=None)
        if best is not None:
            rows.append((sch, x, y, best[1], best[0]))
    c.register("nearest", pd.DataFrame(rows, columns=["scheme_id", "x", "y", "site_id", "distance_m"]))
    yield c
    c.close()


ASSIGNED = f"""
SELECT h.*, CASE WHEN round_even(n.distance_m, 0) <= CUTOFF THEN n.site_id END AS site_id, n.distance_m
FROM ({SQL['harmonise_sightings']}) h LEFT JOIN schemes sc ON h.scheme_id = sc.scheme_id
LEFT JOIN nearest n ON n.scheme_id = h.scheme_id AND n.x = h.x AND n.y = h.y
"""
CUTOFF = "CASE WHEN sc.species_group IN ('molluscs', 'plants') THEN 500 ELSE 250 END"


def test_sighting_visit_ids(spark, folder, con):
    sql = f"""
    WITH a AS ({ASSIGNED.replace('CUTOFF', CUTOFF)})
    SELECT record_id, scheme_id, site_id, date,
           'ext_' || CAST(dense_rank() OVER (ORDER BY scheme_id, site_id, date) AS VARCHAR) AS visit_ref
    FROM a WHERE site_id IS NOT NULL AND scheme_id IS NOT NULL"""
    problems = differences(jobs.sighting_visit_ids(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


BATCH = f"""
WITH site_main AS (
  SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
  FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
),
a AS (SELECT * FROM ({ASSIGNED.replace('CUTOFF', '500')}) WHERE abundance_code IS NOT NULL
      AND scheme_id IN (SELECT scheme_id FROM schemes WHERE species_group = 'plants')),
has_obs AS (SELECT DISTINCT sa.visit_id FROM samples sa JOIN observations o ON o.sample_id = sa.sample_id),
v AS (SELECT v.scheme_id, sm.main_site_id, v.start_date,
             lower(regexp_replace(trim(p.first_name || ' ' || p.last_name), '\\s+', ' ', 'g')) AS who,
             min(v.visit_id) AS visit_id
      FROM visits v JOIN site_main sm ON v.site_id = sm.site_id JOIN persons p ON v.person_id = p.person_id
      WHERE v.visit_id NOT IN (SELECT visit_id FROM has_obs) GROUP BY ALL),
j AS (SELECT a.*, v.visit_id FROM a LEFT JOIN v ON v.scheme_id = a.scheme_id AND v.main_site_id = a.site_id
        AND v.start_date = a.date
        AND v.who = lower(regexp_replace(trim(a.observer), '\\s+', ' ', 'g')))
SELECT record_id, site_id, visit_id, date, abundance_code,
       CASE WHEN site_id IS NULL THEN 'no_site' WHEN visit_id IS NOT NULL AND year(date) = 2024 THEN 'migrate'
            WHEN year(date) < 2024 THEN 'late' ELSE 'unmatched' END AS batch,
       distance_m, x, y, count, scheme_id
FROM j
"""


def test_migration_batch(spark, folder, con):
    sql = f"SELECT record_id, site_id, visit_id, date, abundance_code, batch FROM ({BATCH})"
    problems = differences(jobs.migration_batch(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_observer_aliases(spark, folder, con):
    sites = ASSIGNED.replace('CUTOFF', '500')
    plants = "scheme_id IN (SELECT scheme_id FROM schemes WHERE species_group = 'plants')"
    plain = lambda name: f"lower(regexp_replace(trim({name}), '\\s+', ' ', 'g'))"
    lead = plain("p.first_name || ' ' || p.last_name")
    delivered = con.execute(f"SELECT DISTINCT {plain('observer')} FROM ({sites}) WHERE {plants} AND abundance_code IS NOT NULL").fetchall()
    leads = con.execute(f"SELECT DISTINCT {lead} FROM visits v JOIN persons p USING (person_id) WHERE {plants}").fetchall()
    leads = {name for name, in leads if name and name.strip()}
    ordered = lambda name: " ".join(sorted(name.split(" ")))
    pairs = [(a, b, n) for a, in delivered if a and a.strip() and a not in leads for b in leads
             if (n := edits(ordered(a), ordered(b))) <= 2]
    con.register("pairs", pd.DataFrame(pairs, columns=["delivered_observer", "lead_observer", "edits"]).astype({"edits": "int32"}))
    sql = f"""
    WITH a AS (SELECT *, {plain('observer')} AS who FROM ({sites}) WHERE {plants} AND abundance_code IS NOT NULL),
    v AS (SELECT v.*, {lead} AS lead, coalesce(m.site_id, s.site_id) AS main_site_id
          FROM visits v JOIN persons p USING (person_id) JOIN sites s ON s.site_id = v.site_id
          LEFT JOIN sites m ON m.site_id = s.parent_id AND s.parent_id <> -1
          WHERE visit_id NOT IN (SELECT visit_id FROM samples JOIN observations USING (sample_id)))
    SELECT delivered_observer, lead_observer, edits, count(DISTINCT v.visit_id) AS n_visits
    FROM pairs LEFT JOIN a ON a.who = delivered_observer
    LEFT JOIN v ON v.lead = lead_observer AND v.scheme_id = a.scheme_id AND v.main_site_id = a.site_id AND v.start_date = a.date
    GROUP BY ALL"""
    problems = differences(jobs.observer_aliases(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_accepted_aliases_fill_visits(spark, folder):
    t = load_tables(spark, str(folder))
    matched = deliveries.migration_batch(t, keep=("observer",)).where("visit_id IS NOT NULL").limit(3).collect()
    renamed = t.sightings.withColumn("observer", F.when(F.col("record_id").isin(*[r.record_id for r in matched]),
                                                        F.concat(F.lit("x "), F.trim("observer"))).otherwise(F.col("observer")))
    t = t.with_table("sightings", renamed)
    accepted = spark.createDataFrame([(f"x {' '.join(r.observer.lower().split())}", " ".join(r.observer.lower().split()))
                                      for r in matched], "delivered_observer string, lead_observer string")
    found = lambda **options: {r.record_id for r in deliveries.migration_batch(t, **options).where("visit_id IS NOT NULL").collect()}
    wanted = {r.record_id for r in matched}
    assert not wanted & found() and wanted <= found(aliases=accepted)


def test_reconcile_batch(spark, folder, con):
    sql = f"""
    WITH b AS ({BATCH}),
    site_main AS (
      SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
      FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
    )
    SELECT 'sighting_without_visit' AS kind, record_id, CAST(NULL AS BIGINT) AS visit_id, site_id, date
    FROM b WHERE batch = 'unmatched'
    UNION ALL
    SELECT 'visit_without_sighting', NULL, v.visit_id, sm.main_site_id, v.start_date
    FROM visits v JOIN schemes sc ON v.scheme_id = sc.scheme_id JOIN site_main sm ON v.site_id = sm.site_id
    WHERE sc.species_group = 'plants' AND year(v.start_date) = 2024
      AND (v.validation_status IS NULL OR v.validation_status <> -1)
      AND v.visit_id NOT IN (SELECT sa.visit_id FROM samples sa JOIN observations o ON o.sample_id = sa.sample_id)
      AND v.visit_id NOT IN (SELECT visit_id FROM b WHERE visit_id IS NOT NULL)"""
    problems = differences(jobs.reconcile_batch(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_combined_plant_data(spark, folder, con):
    sql = f"""
    WITH b AS ({BATCH}),
    site_main AS (
      SELECT s.site_id, CASE WHEN p.site_id IS NOT NULL THEN p.site_id ELSE s.site_id END AS main_site_id
      FROM sites s LEFT JOIN sites p ON s.parent_id = p.site_id AND s.parent_id <> -1
    ),
    migrated AS (
      SELECT 'migrated' AS source, b.record_id AS record_ref, b.site_id, b.date,
             CASE WHEN c0 IN ('A', 'B', 'C', 'D', 'E', 'F', '0') THEN c0
                  WHEN sc.measure = 'count' OR b.count = 0 THEN
                    CASE WHEN b.count IS NULL THEN NULL WHEN b.count <= 0 THEN '0' WHEN b.count <= 1 THEN 'A'
                         WHEN b.count <= 5 THEN 'B' WHEN b.count <= 25 THEN 'C' WHEN b.count <= 50 THEN 'D'
                         WHEN b.count <= 500 THEN 'E' ELSE 'F' END END AS abundance_class,
             b.x, b.y, b.distance_m, CAST(NULL AS BOOLEAN) AS has_track
      FROM (SELECT *, CASE WHEN code0 = '0' AND count > 0 THEN NULL ELSE code0 END AS c0 FROM (
              SELECT *, CASE WHEN upper(trim(abundance_code)) = '0.0' THEN '0'
                             ELSE upper(trim(abundance_code)) END AS code0 FROM b)) b
      JOIN schemes sc ON sc.scheme_id = b.scheme_id
      WHERE b.batch = 'migrate' AND year(b.date) BETWEEN 2016 AND 2025
    ),
    native AS (
      SELECT 'native', CAST(p.observation_id AS VARCHAR), sm.main_site_id, p.date, p.abundance_class,
             o.x, o.y, 0.0, p.has_track
      FROM ({SQL['plant_counts_extract']}) p JOIN visits v ON p.visit_id = v.visit_id
      JOIN site_main sm ON v.site_id = sm.site_id JOIN observations o ON o.observation_id = p.observation_id
      WHERE p.has_point AND year(p.date) BETWEEN 2016 AND 2025
    )
    SELECT * FROM migrated UNION ALL SELECT * FROM native"""
    problems = differences(jobs.combined_plant_data(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_burrow_records(spark, folder, con):
    sql = f"""
    WITH a AS ({ASSIGNED.replace('CUTOFF', CUTOFF)}),
    b AS (SELECT a.* FROM a JOIN schemes s ON s.scheme_id = a.scheme_id
          WHERE regexp_matches(lower(s.name), 'hamster|badger') AND a.site_id IS NOT NULL)
    SELECT 'burrow_' || CAST(dense_rank() OVER (ORDER BY scheme_id, site_id, date) AS VARCHAR) AS visit_ref,
           scheme_id, site_id, date, record_id, count, CASE WHEN count > 0 THEN 1 ELSE 0 END AS presence
    FROM b"""
    got = jobs.burrow_records(spark, str(folder))
    assert got.count() > 0 or con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0] == 0
    problems = differences(got, con, sql)
    assert not problems, "\n".join(problems)


def test_burrow_effort(spark, folder, con):
    records = jobs.burrow_records(spark, str(folder)).toPandas()
    con.register("burrows", records)
    sql = """
    WITH b AS (SELECT b.scheme_id, s.region, year(CAST(b.date AS DATE)) AS y, visit_ref, b.site_id FROM burrows b LEFT JOIN sites s USING (site_id)),
    p AS (SELECT scheme_id, region, y AS year, visit_ref, site_id FROM b
          UNION ALL SELECT scheme_id, region, NULL, visit_ref, site_id FROM b WHERE y >= 2022)
    SELECT scheme_id, region, year, count(DISTINCT visit_ref) AS n_visits, count(DISTINCT site_id) AS n_sites FROM p GROUP BY ALL"""
    problems = differences(jobs.burrow_effort(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_sightings_outside_sites(spark, folder, con):
    drawn = [(i, s, B.parse(w)) for i, s, w in con.execute(
        "SELECT outline_id, scheme_id, geom_wkt FROM outlines WHERE kind = 'proposed site'").fetchall()]
    points = con.execute(f"SELECT DISTINCT scheme_id, x, y FROM ({SQL['harmonise_sightings']})").fetchall()
    taken = [(s, x, y, min((i for i, scheme, g in drawn if scheme == s and g and B.point_in_polygon((x, y), g)), default=None))
             for s, x, y in points]
    con.register("taken", pd.DataFrame(taken, columns=["scheme_id", "x", "y", "site"]).astype({"site": "Int64"}))
    sql = f"""
    SELECT h.record_id, h.scheme_id, h.date, h.x, h.y, n.site_id AS nearest_site_id, n.distance_m, t.site AS proposed_site_id
    FROM ({SQL['harmonise_sightings']}) h LEFT JOIN nearest n ON n.scheme_id = h.scheme_id AND n.x = h.x AND n.y = h.y
    LEFT JOIN taken t ON t.scheme_id = h.scheme_id AND t.x = h.x AND t.y = h.y
    WHERE h.scheme_id IS NOT NULL AND (n.distance_m IS NULL OR n.distance_m > 0)"""
    problems = differences(jobs.sightings_outside_sites(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_observer_name_check(spark, folder, con):
    name = "lower(regexp_replace(trim({}), '\\s+', ' ', 'g'))"
    sql = f"""
    WITH a AS ({ASSIGNED.replace('CUTOFF', '500')} WHERE sc.species_group = 'plants' AND h.abundance_code IS NOT NULL
               AND h.observer IS NOT NULL),
    v AS (SELECT v.visit_id, v.scheme_id, coalesce(p.site_id, s.site_id) AS site_id, v.start_date AS date,
                 {name.format("q.first_name || ' ' || q.last_name")} AS lead
          FROM visits v JOIN persons q USING (person_id) LEFT JOIN sites s ON s.site_id = v.site_id
          LEFT JOIN sites p ON p.site_id = s.parent_id AND s.parent_id <> -1),
    j AS (SELECT v.*, {name.format('a.observer')} AS who FROM v JOIN a ON a.scheme_id = v.scheme_id AND a.site_id = v.site_id
          AND a.date = v.date WHERE v.lead IS NOT NULL)
    SELECT j.visit_id, sc.name AS scheme, j.site_id, j.date, j.lead AS lead_observer,
           string_agg(DISTINCT who, '; ' ORDER BY who) AS delivered_observers, count(*) AS n_sightings,
           count(*) FILTER (WHERE who <> lead) AS n_differing
    FROM j LEFT JOIN schemes sc ON sc.scheme_id = j.scheme_id GROUP BY ALL HAVING count(*) FILTER (WHERE who <> lead) > 0"""
    problems = differences(jobs.observer_name_check(spark, str(folder)), con, sql)
    assert not problems, "\n".join(problems)


def test_track_site_check(spark, folder, con):
    shapes = {i: B.parse(w) for i, w in con.execute("SELECT site_id, geom_wkt FROM sites").fetchall()}
    tracks = con.execute("""
    SELECT v.visit_id, coalesce(p.site_id, s.site_id), v.track_wkt FROM visits v JOIN sites s ON s.site_id = v.site_id
    LEFT JOIN sites p ON p.site_id = s.parent_id AND s.parent_id <> -1
    WHERE v.track_wkt IS NOT NULL AND v.validation_status IS DISTINCT FROM -1""").fetchall()
    expected = {}
    for visit, site, wkt in tracks:
        track = B.parse(wkt)
        if track and track[0] == "LINESTRING" and shapes[site]:
            far = [B.point_distance(p, shapes[site]) for p in B.vertices(track)]
            n_far = sum(d > 250 for d in far)
            expected[visit] = (site, len(far), n_far, pytest.approx(min(far)), pytest.approx(max(far)), n_far == len(far))
    found = {r.visit_id: tuple(r)[2:] for r in jobs.track_site_check(spark, str(folder)).collect()}
    assert found == expected


def test_trap_counts(spark, folder, con):
    sql = """
    WITH s AS (SELECT sample_id, visit_id, row_number() OVER (PARTITION BY visit_id ORDER BY sample_id) AS n FROM samples),
    target AS (SELECT DISTINCT scheme_id, species_id FROM scheme_species WHERE is_primary),
    o AS (SELECT o.*, t.scheme_id FROM observations o JOIN target t USING (species_id))
    SELECT v.visit_id, s.sample_id, o.observation_id, CASE WHEN contains(v.protocol, 'trap') THEN s.n END AS trap_number,
           o.species_id, o.number_min AS count
    FROM visits v LEFT JOIN s ON s.visit_id = v.visit_id LEFT JOIN o ON o.sample_id = s.sample_id AND o.scheme_id = v.scheme_id
    WHERE v.validation_status IS DISTINCT FROM -1
      AND v.scheme_id IN (SELECT scheme_id FROM visits WHERE contains(protocol, 'trap'))"""
    rows = jobs.trap_counts(spark, str(folder))
    problems = differences(rows.select("visit_id", "sample_id", "observation_id", "trap_number", "species_id", "count"), con, sql)
    assert not problems, "\n".join(problems)


def test_chosen_columns_keep_one_row_per_distinct_delivered_row(spark, data_dir):
    base = dict.fromkeys(SCHEMAS["sightings"].fieldNames()) | {  # made-up deliveries
        "record_id": "r", "x_text": "1", "y_text": "2", "date_text": "2024-05-01", "delivered": dt.datetime(2024, 6, 1)}
    changes = [{}, {}, {"common_name": "a"}, {"scientific_name": "a"}, {"observer": ""}, {"delivered": dt.datetime(2024, 6, 1, 0, 0, 0, 1)}]
    rows = spark.createDataFrame([tuple((base | change).values()) for change in changes], SCHEMAS["sightings"])
    t = load_tables(spark, str(data_dir / "sf0.001")).with_table("sightings", rows)
    got = deliveries.harmonised_columns(t, "record_id", "x")
    assert [tuple(r) for r in got.collect()] == [("r", 1.0)] * 5
