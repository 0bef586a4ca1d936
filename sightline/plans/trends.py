"""Yearly abundance index per species, corrected for which sites were visited.

Counts follow a Poisson model per scheme, protocol and species: the mean is
the number of visits times exp(level + site effect + year effect), with both
kinds of effects held near 0 by a standard normal prior.

The sites stay distributed.  Given the level and the year effects, each site's
effect is found by itself, so a Newton step needs only sums over sites of
small matrices; what comes to the driver is one such matrix per scheme,
protocol and target species, tables that do not grow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import codes
from sightline.plans import base
from sightline.session import work_folder
from sightline.sources.tables import SourceTables

GROUP = ["scheme_id", "protocol", "species_id"]
#: Newton steps end when no effect moves further than this.
PRECISION = 1e-7


def yearly_cells(t: SourceTables) -> DataFrame:
    """``visits`` and ``total`` per scheme, protocol, target species, main site and year."""
    v = base.visits_filed(t, ["visit_id", "scheme_id", "site_id", "protocol", "start_date", "status",
                              "for_analysis", "validation_status"])
    v = v.where((F.col("status") == 1) & F.col("for_analysis") & codes.not_rejected(F.col("validation_status"))
                & (F.col("species_group") != "plants")).select("visit_id", "scheme_id", "protocol", "main_site_id", "year")
    wanted = F.broadcast(base.target_pairs(t).where("is_target_species").select("scheme_id", "species_id"))
    place = ["scheme_id", "protocol", "main_site_id", "year"]
    visited = v.groupBy(*place).agg(F.count(F.lit(1)).alias("visits")).join(wanted, "scheme_id")
    usable = codes.usable_count(F.col("number_min")) & (F.col("number_min") >= 0)
    counted = (t.observations.where(usable).select("sample_id", "species_id", "number_min")
               .join(t.samples.select("sample_id", "visit_id"), "sample_id").join(v, "visit_id")
               .join(wanted, ["scheme_id", "species_id"])
               .groupBy(*place, "species_id").agg(F.sum("number_min").alias("total")))
    return visited.join(counted, [*place, "species_id"], "left").fillna(0, ["total"])


def site_effects(expected: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Solve ``expected * exp(s) + s = counted`` for every site.

    The left side is convex and rising and the start lies right of the
    solution, so Newton steps only ever move down to it."""
    s = np.log(np.maximum(counted, 1e-300) / expected).clip(min=0)
    while True:
        step = (expected * np.exp(s) + s - counted) / (expected * np.exp(s) + 1)
        s = s - step
        if not len(step) or np.abs(step).max() < 1e-10:
            return s


def newton_sums(visits: np.ndarray, counts: np.ndarray, effects: np.ndarray) -> np.ndarray:
    """Per site its share of gradient and curvature of the likelihood in the
    level and year effects, flattened."""
    mean = visits * np.exp(effects[:, :1] + effects[:, 1:])
    mean *= np.exp(site_effects(mean.sum(axis=1), counts.sum(axis=1)))[:, None]
    both = np.concatenate([mean.sum(axis=1, keepdims=True), mean], axis=1)
    gradient = np.concatenate([(counts - mean).sum(axis=1, keepdims=True), counts - mean], axis=1)
    curvature = -both[:, :, None] * both[:, None, :] / (both[:, :1] + 1)[:, :, None]
    years = np.arange(1, both.shape[1])
    curvature[:, 0, 0] += both[:, 0]
    curvature[:, 0, 1:] += mean
    curvature[:, 1:, 0] += mean
    curvature[:, years, years] += mean
    return np.concatenate([gradient, curvature.reshape(len(mean), -1)], axis=1)


def newton_step(sums: np.ndarray, effects: np.ndarray) -> np.ndarray:
    """The move of level and year effects, at most 1 in any of them."""
    n = len(effects)
    prior = np.append(0.0, np.ones(n - 1))
    step = np.linalg.solve(sums[n:].reshape(n, n) + np.diag(prior), sums[:n] - prior * effects)
    return step / max(1.0, np.abs(step).max())


def species_trends(t: SourceTables) -> DataFrame:
    """Per scheme, protocol, target species and year with visits: the index
    (100 in the first year), sites, visits and total count.  Species that were
    never counted are left out."""
    spark = t.visits.sparkSession
    path = work_folder(spark, "species-trends")
    yearly_cells(t).write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    yearly = cells.groupBy(*GROUP, "year").agg(
        F.count(F.lit(1)).alias("n_sites"), F.sum("visits").alias("n_visits"), F.sum("total").alias("total"))
    years = sorted(r.year for r in cells.select("year").distinct().collect())
    groups = (cells.groupBy(*GROUP).agg(F.sum("visits").alias("visits"), F.sum("total").alias("total"))
              .where("total > 0").collect())  # one row per scheme, protocol and target species
    effects = np.zeros((len(groups), len(years) + 1))
    effects[:, 0] = [np.log(g.total / g.visits) for g in groups]
    numbers = spark.createDataFrame([(i, *(g[c] for c in GROUP)) for i, g in enumerate(groups)],
                                    "number int, scheme_id bigint, protocol string, species_id bigint")
    per_year = lambda name: F.array(*[F.coalesce(F.sum(F.when(F.col("year") == y, F.col(name))), F.lit(0)).cast("double")
                                      for y in years] or [F.lit(0.0)]).alias(name)
    (cells.join(F.broadcast(numbers), GROUP).groupBy("number", "main_site_id").agg(per_year("visits"), per_year("total"))
     .write.parquet(f"{path}/sites"))
    sites = spark.read.parquet(f"{path}/sites").select("number", "visits", "total")

    width = effects.shape[1] * (effects.shape[1] + 1)
    while len(groups):
        current = effects.copy()

        def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    sums = newton_sums(np.stack(batch["visits"]), np.stack(batch["total"]), current[batch["number"]])
                    whole = pd.DataFrame(sums).groupby(batch["number"].to_numpy()).sum()
                    yield pd.DataFrame({"number": whole.index, "sums": list(whole.to_numpy())})

        parts = sites.mapInPandas(add_up, "number int, sums array<double>")
        added = parts.groupBy("number").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        steps = {r.number: newton_step(np.array(r.sums), effects[r.number]) for r in added.collect()}
        for number, step in steps.items():
            effects[number] += step
        if max(np.abs(step).max() for step in steps.values()) < PRECISION:
            break

    found = spark.createDataFrame(
        [(*(g[c] for c in GROUP), y, float(e)) for g, row in zip(groups, effects) for y, e in zip(years, row[1:])],
        "scheme_id bigint, protocol string, species_id bigint, year int, effect double")
    rows = yearly.join(F.broadcast(found), [*GROUP, "year"])
    first = rows.groupBy(*GROUP).agg(F.min_by("effect", "year").alias("first"))
    return rows.join(F.broadcast(first), GROUP).select(
        *GROUP, "year", (100 * F.exp(F.col("effect") - F.col("first"))).alias("index"), "n_sites", "n_visits", "total")
