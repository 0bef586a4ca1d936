"""Operators whose faults only show once a table fills many partitions, or arrives late."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sightline.operators.ranking import sequence_numbers
from sightline.plans import extracts
from sightline.sources.tables import SCHEMAS, load_tables
from sightline.streaming.ingest import _unseen


def test_a_million_rows_are_numbered_once_each(spark):
    rows = spark.range(1_000_000, numPartitions=16).select(
        F.xxhash64("id").alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("wide"))
    got = sequence_numbers(rows, [F.col("k")], "n").select("n", "k")
    pairs = got.toPandas().sort_values("n")
    assert pairs["n"].tolist() == list(range(1, 1_000_001))
    assert pairs["k"].is_monotonic_increasing


def test_repeats_are_dropped_in_any_order_of_delivery(spark, tmp_path):
    schema, seen = SCHEMAS["sightings"], str(tmp_path / "seen")
    names = schema.fieldNames()

    def batch(*days):  # made-up deliveries that differ in their day only
        return spark.createDataFrame(
            [tuple(dt.datetime(2025, *d) if n == "delivered" else "r" if n == "record_id" else None for n in names)
             for d in days], schema)

    kept = []
    for number, days in enumerate([[(6, 1), (6, 1)], [(1, 5)], [(6, 1), (7, 1)], [(1, 5), (3, 2)]]):
        for _ in range(2):  # the second run stands for a restart of the same batch
            fresh = _unseen(batch(*days), number, seen)
            rows = [r["delivered"].month for r in fresh.collect()]
            fresh.write.mode("overwrite").partitionBy("month").parquet(f"{seen}/batch={number}")
        kept += rows
    assert sorted(kept) == [1, 3, 6, 7]


@pytest.mark.parametrize("extract", [extracts.plant_counts_extract, extracts.egg_counts, extracts.nest_tube_counts])
def test_visits_are_found_without_shuffling_observations_or_tracks(spark, tmp_path, capsys, extract):
    for name in ("schemes", "species", "scheme_species", "persons", "sites", "visits", "samples", "observations", "field_values"):
        spark.createDataFrame([(None,) * len(SCHEMAS[name])], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        extract(load_tables(spark, str(tmp_path))).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)", capsys.readouterr().out)
    assert "visit_id" in {key for _, key in shuffled}
    assert not any("number_min" in columns for columns, key in shuffled if key == "visit_id")
    assert not any("track_wkt" in columns for columns, _ in shuffled)
