"""Streaming jobs on small hand-built deliveries: exact repeats split over
two deliveries are kept once, late sightings are kept, quarantined rows
land in their own folder, and a second run over the same checkpoint adds
nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from sightline.sources.tables import SCHEMAS
from sightline.streaming import daily, ingest

# made-up delivery rows for the test
ROWS_1 = [
    ("r1", "Meadow scheme ", "Blue", "Polyommatus icarus", "2021-06-01", "100,5", "200", "3", None, "A B",
     "Approved", None, dt.datetime(2021, 7, 1)),
    ("r2", "meadow scheme", "Blue", "Polyommatus icarus", "unknown", "1", "2", "1", None, "A B", "x", None,
     dt.datetime(2021, 7, 1)),
]
ROWS_2 = [
    # an exact repeat of r1, delivered again in the second file
    ROWS_1[0],
    # a sighting of 2017 delivered four years late
    ("r3", "Meadow scheme", "Blue", "Polyommatus icarus", "3/5/2017 10:00", "5", "6", "NULL", None, "C D",
     "rejected by expert", None, dt.datetime(2021, 8, 1)),
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["sightings"]).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_keeps_distinct_rows_once(spark, tmp_path):
    schemes = spark.createDataFrame([(7, "Meadow scheme", "butterflies", "regular", None)], SCHEMAS["schemes"])
    landing = str(tmp_path / "landing")
    _land(spark, ROWS_1, landing)
    _land(spark, ROWS_2, landing)
    raw = spark.readStream.schema(SCHEMAS["sightings"]).option("maxFilesPerTrigger", 1).parquet(landing)
    out, bad, ckpt = str(tmp_path / "out"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    ingest.start_sightings_ingest(raw, schemes, out, bad, ckpt).awaitTermination()
    got = sorted(ingest.read_ingested(spark, out).collect())
    assert [(r.record_id, r.scheme_id, r.date, r.x, r["count"], r.status_class) for r in got] == [
        ("r1", 7, dt.date(2021, 6, 1), 100.5, 3, "approved"),
        ("r3", 7, dt.date(2017, 5, 3), 5.0, None, "rejected"),
    ]
    quarantined = spark.read.parquet(bad).collect()
    assert [(r.record_id, r.problem) for r in quarantined] == [("r2", "no date")]
    # a rerun on the same checkpoint finds nothing new
    ingest.start_sightings_ingest(raw, schemes, out, bad, ckpt).awaitTermination()
    assert ingest.read_ingested(spark, out).count() == 2


def test_state_has_few_parts_whatever_the_session_shuffles_into(spark, tmp_path):
    visits = spark.createDataFrame([], SCHEMAS["visits"])
    landing, ckpt = str(tmp_path / "visits"), tmp_path / "ckpt"
    visits.write.parquet(landing)
    per_visit = spark.createDataFrame([(1, 5)], "visit_id bigint, individuals bigint")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stream = spark.readStream.schema(SCHEMAS["visits"]).parquet(landing)
        daily.start_daily_totals(stream, per_visit, str(tmp_path / "out"), str(ckpt)).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(part.name.isdigit() for part in (ckpt / "state" / "0").iterdir()) == daily.STATE_PARTITIONS
