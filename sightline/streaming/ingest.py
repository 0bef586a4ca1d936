"""Streaming ingest of outside sightings deliveries.

Raw rows arrive as text in order of delivery.  Each micro-batch is typed
with the same rules as the batch harmonisation.  Exact repeats are dropped by
comparing a batch with the stored rows of its own delivery months, so a row is
kept exactly once however late it arrives.

Valid rows and quarantined rows (no position or no date) go to their own
folders.  Every micro-batch writes into a folder named by its batch id with
overwrite, so a batch replayed after a restart replaces its own output and
rows are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sightline.plans.deliveries import typed_sightings
from sightline.sources.tables import SCHEMAS

STREAM_COLUMNS = ["record_id", "scheme_id", "scientific_name", "date", "x", "y", "count", "status_class",
                  "delivered"]


def _unseen(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """Rows of ``batch`` that no other batch has brought, each once.

    Exact repeats share their ``delivered`` value, so a batch is compared only
    with stored rows of its own delivery months, however old those are.  Rows
    that an interrupted run of the same batch stored do not count.
    """
    keys = SCHEMAS["sightings"].fieldNames()
    month = F.trunc("delivered", "month").alias("month")
    rows = batch.select(*keys).distinct().select("*", month)
    months = [row["month"] for row in batch.select(month).distinct().collect()]
    schema = StructType([*rows.schema.fields, StructField("batch", LongType())])
    try:
        stored = batch.sparkSession.read.schema(schema).parquet(seen)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    stored = stored.where(F.col("month").isin(months) & (F.col("batch") != batch_id)).select(
        *(F.col(key).alias(f"seen_{key}") for key in keys))
    same = [F.col(key).eqNullSafe(F.col(f"seen_{key}")) for key in keys]
    return rows.join(stored, same, "left_anti")


def start_sightings_ingest(raw: DataFrame, schemes: DataFrame, out: str, quarantine: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a stream of raw sightings rows.

    ``out`` receives the harmonised rows and ``quarantine`` the rows without
    a position or date with their reason; both are Parquet folders with one
    sub-folder per micro-batch.  ``checkpoint`` holds the stream's progress
    and must sit on shared storage; the raw rows that repeats are compared with
    lie beside ``out``.
    """
    seen = f"{out.rstrip('/')}-raw"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # typed once and stored beside the raw text; both sinks then copy their rows from there
        fresh = _unseen(batch, batch_id, seen).drop("month")
        typed = typed_sightings(fresh, schemes, distinct=False, keep_raw=True).select(
            "raw.*", F.struct(*STREAM_COLUMNS).alias("typed"), "problem", F.trunc("delivered", "month").alias("month"))
        typed.write.mode("overwrite").partitionBy("month").parquet(f"{seen}/batch={batch_id}")
        stored = batch.sparkSession.read.schema(typed.schema).parquet(f"{seen}/batch={batch_id}")
        good = stored.where(F.col("problem").isNull()).select("typed.*")
        bad = stored.where(F.col("problem").isNotNull()).select(*fresh.columns, "problem")
        good.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """All rows ingested so far (every micro-batch folder)."""
    return spark.read.parquet(out).select(*STREAM_COLUMNS)
