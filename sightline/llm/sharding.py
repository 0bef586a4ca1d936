"""Deal documents out to shards of near-equal size, copies together.

Texts fall by their hash into a fixed number of ordered groups, so equal
texts always share one.  A shard is a run of groups: a binary search finds
the smallest capacity for which greedy filling needs no more shards than
asked for, and the cuts are placed within it.  Only the sizes of the groups
reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.words import NO_ID
from sightline.session import work_folder

#: Ordered groups of texts: bounds what the driver holds, and how finely shards can be cut.
GROUPS = 1 << 16
#: Parts in which the rows of one shard are numbered side by side.
NUMBERED_PARTS = 4096


def _next_cuts(total: np.ndarray, capacity: int) -> np.ndarray:
    """For a shard that begins at each group: the farthest group it can end before."""
    return np.searchsorted(total, total + capacity, "right") - 1


def contiguous_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut an ordered list of sizes into at most ``shards`` runs whose largest
    sum is as small as possible; returns the ``shards - 1`` cut positions.

    Within that capacity each cut is put nearest to an even share of what is
    left, so one group above the even share does not empty the last shards.
    """
    total = np.append(0, np.cumsum(sizes))
    low, high = max(int(sizes.max(initial=0)), -(-int(total[-1]) // shards)), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(total, total[at] + middle, "right")) - 1
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    ends = _next_cuts(total, low)
    needed = np.zeros(len(total), np.int64)
    for i in range(len(sizes) - 1, -1, -1):
        needed[i] = needed[ends[i]] + 1
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = total[at] + (total[-1] - total[at]) / (left + 1)
        near = int(np.searchsorted(total, even))
        near -= near > at and even - total[near - 1] < total[min(near, len(sizes))] - even
        first = int(np.argmax(needed <= left))  # from here on the other shards suffice
        at = min(max(near, first, at), int(ends[at]))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1, and the shards' sums of it are
    near equal.  ``slot`` numbers the rows of a shard from 0 without gaps.
    Equal texts share a shard, null texts count as empty ones.  A set of
    copies larger than an even share gets a shard nearly to itself.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    path = f"{work_folder(spark, 'shards')}/sizes"
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), text), F.lit(NUMBERED_PARTS))
        .cast("int").alias("part")).write.parquet(path)
    stored = spark.read.schema("doc_id long, size long, text_crc32 long, group int, part int").parquet(path)
    sums = stored.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").toArrow()
    groups, sizes = sums.column("group").to_numpy(), sums.column("size").to_numpy()
    cuts = contiguous_cuts(sizes, shards)
    first = np.append(groups, GROUPS)[cuts].tolist()
    shard = sum(((F.col("group") >= F.lit(g)).cast("int") for g in first), F.lit(0))
    dealt = stored.withColumn("shard", shard)
    rows = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("own", own).join(rows.withColumn("before", before), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own") - 1).alias("slot")))
