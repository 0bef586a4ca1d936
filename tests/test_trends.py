"""The distributed fit of species trends against one dense fit per species."""

from __future__ import annotations

import numpy as np
import pytest

from sightline import jobs
from sightline.plans.trends import yearly_cells
from sightline.sources.tables import load_tables


def _dense_fit(visits, counts):
    """Year effects of the model, by Newton steps over all effects at once."""
    n, m = visits.shape
    design = np.zeros((n * m, 1 + n + m))
    design[:, 0] = 1
    design[np.arange(n * m), 1 + np.repeat(np.arange(n), m)] = 1
    design[np.arange(n * m), 1 + n + np.tile(np.arange(m), n)] = 1
    prior = np.append(0.0, np.ones(n + m))
    effects = np.zeros(1 + n + m)
    effects[0] = np.log(counts.sum() / visits.sum())
    for _ in range(200):
        mean = visits.ravel() * np.exp(design @ effects)
        step = np.linalg.solve((design.T * mean) @ design + np.diag(prior),
                               design.T @ (counts.ravel() - mean) - prior * effects)
        effects += step / max(1.0, np.abs(step).max())
    return effects[1 + n:]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_species_trends(spark, data_dir, name):
    folder = str(data_dir / name)
    cells = yearly_cells(load_tables(spark, folder)).toPandas()
    expected = {}
    for key, group in cells.groupby(["scheme_id", "protocol", "species_id"]):
        if group["total"].sum() > 0:
            wide = group.pivot_table(index="main_site_id", columns="year", values=["visits", "total"], aggfunc="sum", fill_value=0)
            effects = _dense_fit(wide["visits"].to_numpy(float), wide["total"].to_numpy(float))
            for year, effect in zip(wide["visits"].columns, effects):
                expected[(*key, year)] = pytest.approx(100 * np.exp(effect - effects[0]), rel=1e-4)
    found = {(r.scheme_id, r.protocol, r.species_id, r.year): r["index"] for r in jobs.species_trends(spark, folder).collect()}
    assert found and found == expected
