"""Small helpers on hand-built rows: field corrections, tab-separated
snapshots, global numbering and NULL-aware expressions."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import codes
from sightline.functions.expressions import average_rank
from sightline.operators.ranking import dense_ids, sequence_numbers
from sightline.sources.readers import read_tsv_snapshot


def test_tsv_snapshot_types(spark, tmp_path):
    path = tmp_path / "s.tsv"
    path.write_text("scheme\tfirst_day\tsampled\tn\nA\t19000\t1\t3\nB\tNA\t0\tNA\nC\t2024-05-01\tTRUE\t\n")
    schema = T.StructType([T.StructField("scheme", T.StringType()), T.StructField("first_day", T.DateType()),
                           T.StructField("sampled", T.BooleanType()), T.StructField("n", T.LongType())])
    got = sorted(tuple(r) for r in read_tsv_snapshot(spark, str(path), schema).collect())
    assert got == [("A", dt.date(2022, 1, 8), True, 3), ("B", None, False, None),
                   ("C", dt.date(2024, 5, 1), True, None)]


def test_sequence_numbers_are_dense_and_ordered(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("k"))
    got = sequence_numbers(df, [F.col("k")], "n").collect()
    assert sorted((r.n, r.k) for r in got) == [(i + 1, i) for i in range(1000)]


def test_average_rank_and_codes(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (1, dt.date(2020, 1, 1)), (1, dt.date(2020, 1, 3)),
                                (2, dt.date(2020, 1, 2))], "g int, d date")
    got = sorted(tuple(r) for r in df.select("g", "d", average_rank(F.col("d"), "g").alias("r")).collect())
    assert [r[2] for r in got] == [1.5, 1.5, 3.0, 1.0]
    counts = spark.createDataFrame([(c,) for c in (0, 1, 5, 6, 25, 26, 50, 51, 500, 501, None)], "c bigint")
    classes = [r[0] for r in counts.select(codes.class_from_count(F.col("c"))).collect()]
    assert classes == ["0", "A", "B", "C", "C", "D", "D", "E", "E", "F", None]


def test_update_targets_replaces_one_year(spark):
    from sightline.plans.planning import update_targets

    # made-up targets for the test; scheme and year repeat with different target types
    stored = spark.createDataFrame([(1, 2024, "sites", 10), (1, 2024, "visits", 30), (1, 2025, "sites", 12),
                                    (2, 2025, "sites", 5)], "scheme_id bigint, year int, target string, value int")
    new = spark.createDataFrame([(1, 2025, "sites", 14), (1, 2025, "visits", 40)],
                                "scheme_id bigint, year int, target string, value int")
    got = sorted(tuple(r) for r in update_targets(stored, new, 2025).collect())
    assert got == [(1, 2024, "sites", 10), (1, 2024, "visits", 30), (1, 2025, "sites", 14), (1, 2025, "visits", 40)]


def test_searched_area_per_season(spark):
    from sightline.plans.metadata import searched_area

    # made-up parcel searches for the test: a 1 ha and a 0.5 ha parcel
    sq = "POLYGON ((0 0, 100 0, 100 100, 0 100, 0 0))"
    half = "POLYGON ((0 0, 50 0, 50 100, 0 100, 0 0))"
    rows = [(1, dt.date(2023, 8, 1), 1.2, sq), (1, dt.date(2024, 3, 1), 1.2, sq),
            (2, dt.date(2024, 3, 1), 0.4, half), (2, dt.date(2024, 9, 1), 0.5, half)]
    df = spark.createDataFrame(rows, "parcel_id bigint, survey_date date, stated_ha double, geom_wkt string")
    got = {r.season: (r.n_parcels, r.survey_days, r.stated_ha, r.measured_ha)
           for r in searched_area(df).collect()}
    assert set(got) == {2023, 2024}
    assert got[2023][:2] == (2, 2) and got[2023][2:] == pytest.approx((1.6, 1.5))
    assert got[2024][:2] == (1, 1) and got[2024][2:] == pytest.approx((0.5, 0.5))


def test_numbered_rows_store_only_the_columns_asked_for(spark):
    from sightline.operators.ranking import dense_ids, sequence_numbers

    rows = spark.createDataFrame([(2, "b"), (1, "a"), (3, "c")], "k int, line string")
    got = sequence_numbers(rows, [rows["k"]], "n", keep=("line",))
    assert got.columns == ["line", "n"] and sorted(map(tuple, got.collect())) == [("a", 1), ("b", 2), ("c", 3)]


def test_dense_ids_work_out_their_rows_once(spark):
    fresh = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()  # another key each time the rows are worked out
    got = dense_ids(spark.range(5).withColumn("key", fresh()), ["key"], name="n").collect()
    assert sorted(r.n for r in got) == [1, 2, 3, 4, 5]
    assert [r.key for r in sorted(got, key=lambda r: r.n)] == sorted(r.key for r in got)
