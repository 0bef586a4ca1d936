"""Observer teams against a union-find brute force, and the approximate
jobs against exact answers computed in SQL."""

from __future__ import annotations

import pytest

from compare import duck
from sightline import jobs
from sightline.operators.graph import connected_components


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


def _union_find(pairs):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {a: find(a) for a in parent}


def test_observer_groups(spark, folder):
    con = duck(folder)
    people = con.execute("""
        SELECT visit_id, p FROM (SELECT visit_id, person_id AS p FROM visits
                                 UNION ALL SELECT visit_id, unnest(co_observer_ids) FROM visits)
        WHERE p IS NOT NULL""").fetchall()
    by_visit = {}
    for v, p in people:
        by_visit.setdefault(v, []).append(p)
    pairs = [(ps[0], q) for ps in by_visit.values() for q in ps]
    comp = _union_find(pairs)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(p, c, sizes[c]) for p, c in comp.items()}
    got = {(r.person_id, r.group_id, r.group_size) for r in jobs.observer_groups(spark, str(folder)).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # a path 1-2-...-40 given in scrambled order, and a separate pair
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    df = spark.createDataFrame(sorted(edges, key=lambda e: (e[0] * 7919) % 97), "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_approx_observers_within_five_percent(spark, folder):
    con = duck(folder)
    exact = dict(((s, y), (n, v)) for s, y, n, v in con.execute("""
        WITH v AS (SELECT * FROM visits WHERE validation_status IS NULL OR validation_status <> -1),
        o AS (SELECT visit_id, p FROM (SELECT visit_id, person_id AS p FROM v
                                       UNION ALL SELECT visit_id, unnest(co_observer_ids) FROM v)
              WHERE p IS NOT NULL)
        SELECT v.scheme_id, year(v.start_date), count(DISTINCT o.p), count(DISTINCT v.visit_id)
        FROM v LEFT JOIN o ON o.visit_id = v.visit_id GROUP BY ALL""").fetchall())
    got = {(r.scheme_id, r.year): (r.n_observers_approx, r.n_visits)
           for r in jobs.approx_observers_per_scheme_year(spark, str(folder)).collect()}
    assert set(got) == set(exact)
    assert all(got[k][1] == v for k, (_, v) in exact.items())
    # in a very small group one collision in the sketch is already more than that
    assert sum(abs(got[k][0] - n) <= 0.05 * n for k, (n, _) in exact.items()) >= 0.95 * len(exact)


def test_approx_quantiles_within_rank_error(spark, folder):
    con = duck(folder)
    counts = {}
    for sp, c in con.execute("""SELECT species_id, number_min FROM observations
                                WHERE species_id IS NOT NULL AND number_min IS NOT NULL
                                  AND number_min <> 999""").fetchall():
        counts.setdefault(sp, []).append(c)
    rows = jobs.approx_count_quantiles(spark, str(folder)).collect()
    assert {r.species_id for r in rows} == set(counts)
    for r in rows:
        vals = sorted(counts[r.species_id])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.q50), (0.9, r.q90)):
            ranks = [i for i, v in enumerate(vals, start=1) if v == got]
            assert ranks, (r.species_id, q, got)
            slack = 0.01 * n + 1
            assert min(abs(k - q * n) for k in ranks) <= slack
