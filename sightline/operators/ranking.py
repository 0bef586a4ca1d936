"""Ordering operators without a single-partition window.

``sequence_numbers`` numbers rows 1..n in a global order.  The sorted rows are
stored once below the session's shared work folder, so that the numbers and
the sizes of the partitions before them come from the same cut of the rows.
No window over the whole table runs in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import work_folder


def sequence_numbers(df: DataFrame, order: list[Column], name: str = "row_no", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be total); ``keep``
    names the columns needed after that, so that the others are not stored."""
    path = f"{work_folder(df.sparkSession, 'numbering')}/sorted"
    df.sort(*order).select(*keep, F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    within = F.col("_row") - F.shiftleft("_part", 33)
    return (rows.join(F.broadcast(offsets), "_part")  # one row per partition
            .withColumn(name, F.col("_offset") + within + 1).drop("_part", "_row", "_offset"))


def dense_ids(df: DataFrame, keys: list[str], order: list[Column] | None = None,
              name: str = "key_no") -> DataFrame:
    """Number the distinct ``keys`` 1, 2, ... in ascending order and attach the
    number to every row of ``df``.  The rows are stored first, because they are
    read twice."""
    path = f"{work_folder(df.sparkSession, 'dense-ids')}/rows"
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    distinct = df.select(*keys).distinct()
    numbered = sequence_numbers(distinct, order or [F.col(k).asc_nulls_last() for k in keys], name)
    return df.join(numbered, [df[k].eqNullSafe(numbered[k]) for k in keys]).drop(
        *[numbered[k] for k in keys])


def duplicate_rows(df: DataFrame, keys: list[str], count_name: str = "n_in_group") -> DataFrame:
    """Rows whose ``keys`` (NULL equal to NULL) occur more than once, with the
    number of rows sharing them."""
    w = Window.partitionBy(*keys)
    return df.withColumn(count_name, F.count(F.lit(1)).over(w)).where(F.col(count_name) > 1)
