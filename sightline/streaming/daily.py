"""Running per-day visit totals from a stream of visits.

Visits arrive in the order they are entered (``created``); about one in
thirty is entered years after the day it was made.  Totals are kept per
scheme and visit day in streaming state, so a late visit updates the day it
belongs to, however old.  That state is bounded by the calendar (schemes
times days), not by the number of visits.

Counts per visit come from the stored samples and observations: they are
reduced to one row per visit and stored when the stream starts, so each
micro-batch joins its visits to that table and never reads the observations.
The table is stored in the partitions and order of that join, which so moves
only the visits of the batch.
Every micro-batch commits the full totals (one row per scheme and day) as a
new version: readers always find a whole table, and a batch replayed after a
restart commits the same totals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.functions import codes
from sightline.plans.storage import commit_version, current_version

#: Parts of the streaming state.  Every micro-batch writes each part anew, however
#: few rows it holds, and the state never outgrows the calendar.
STATE_PARTITIONS = 12
DAILY_SCHEMA = "scheme_id bigint, date date, n_visits bigint, individuals bigint"
DAILY_COLUMNS = ["scheme_id", "date", "n_visits", "individuals"]


def individuals_per_visit(samples: DataFrame, observations: DataFrame) -> DataFrame:
    """(visit_id, individuals): summed counts per visit, placeholders and
    NULL counts skipped; visits with no usable count are absent."""
    o = observations.where(codes.usable_count(F.col("number_min"))).groupBy("sample_id").agg(
        F.sum("number_min").alias("n"))
    return o.join(samples.select("sample_id", "visit_id"), "sample_id").groupBy("visit_id").agg(
        F.sum("n").alias("individuals"))


def daily_totals(visits: DataFrame, per_visit: DataFrame) -> DataFrame:
    """Per scheme and visit day: non-rejected visits and their individuals.

    Works on a static or a streaming ``visits`` frame."""
    v = visits.where(codes.not_rejected(F.col("validation_status"))).select(
        "visit_id", "scheme_id", F.col("start_date").alias("date"))
    return (v.join(per_visit, "visit_id", "left")
            .groupBy("scheme_id", "date")
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.coalesce(F.sum("individuals"), F.lit(0)).cast("bigint").alias("individuals")))


def start_daily_totals(visits: DataFrame, per_visit: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the running totals over a stream of visits; ``read_totals`` gives
    the latest ones stored in ``out``.  Counts are those known at the start."""
    counts = per_visit.repartition(STATE_PARTITIONS, "visit_id").sortWithinPartitions("visit_id").checkpoint()
    totals = daily_totals(visits, counts)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        commit_version(batch.select(*DAILY_COLUMNS), out)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = visits.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)  # a stream keeps the settings it starts with
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals in ``out``; no rows before the first batch is committed."""
    totals = current_version(spark, out)
    return spark.createDataFrame([], DAILY_SCHEMA) if totals is None else totals.select(*DAILY_COLUMNS)
