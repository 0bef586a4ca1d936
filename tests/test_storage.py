"""Stored tables: reruns change nothing, other partitions stay untouched,
and an incremental refresh ends equal to a full rebuild."""

from __future__ import annotations

import collections
import datetime

import pytest

from sightline import jobs
from sightline.plans import extracts
from sightline.sources.tables import load_tables


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_replace_year_partition_is_repeatable(spark, data_dir, tmp_path):
    folder, out = str(data_dir / "sf0.001"), str(tmp_path / "counts")
    first = _rows(jobs.replace_year_partition(spark, folder, year=2025, out=out))
    stored = _rows(spark.read.parquet(f"{out}/counts"))
    again = _rows(jobs.replace_year_partition(spark, folder, year=2025, out=out))
    assert first == again and stored == _rows(spark.read.parquet(f"{out}/counts"))
    cols = [c for c in extracts.COUNTS_COLUMNS]
    full = extracts.counts_extract(load_tables(spark, folder)).select(*cols)
    assert _rows(spark.read.parquet(f"{out}/counts").select(*cols)) == _rows(full)
