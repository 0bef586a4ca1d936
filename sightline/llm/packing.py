"""Pack tokenized documents into training sequences of a fixed length.

Only the number of documents of each length matters for packing, so the plan
is made on that histogram: fill a sequence greedily with the longest
documents that fit; then, if two unpacked documents fill the place of its
smallest one and the gap more tightly, exchange them.  The same filling is
repeated as often as the counts allow.  The documents then take their places
in parallel, by their number among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.token_ids import word_ids
from sightline.llm.words import text_chunks
from sightline.session import work_folder

#: Parts in which pieces of one length are numbered side by side.
NUMBERED_PARTS = 256
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECES}, sequence_id long, offset long"


def best_two_fit(counts: np.ndarray) -> np.ndarray:
    """Plan sequences of ``len(counts) - 1`` tokens for ``counts[n]`` pieces of ``n`` tokens.

    Returns rows of (length, first, number, sequence, offset): the pieces of
    ``length`` numbered from ``first`` on go, one each, into ``number``
    sequences from ``sequence`` on, at ``offset``.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    lengths, used, sequence, plan = np.arange(size + 1), np.zeros(size + 1, np.int64), 0, []
    while left.any():
        free, gap, held = left.copy(), size, []
        while gap and (fits := np.flatnonzero(free[:gap + 1])).size:
            longest = int(fits[-1])
            number = min(int(free[longest]), gap // longest)
            held += [longest] * number
            free[longest] -= number
            gap -= number * longest
        room = gap + held[-1]
        top = np.maximum.accumulate(np.where(free[:room + 1] > 0, lengths[:room + 1], 0))
        one = np.flatnonzero(free[:room])
        two = top[room - one]
        alone = (two == one) & (free[one] < 2)
        two[alone] = top[one[alone] - 1]
        sums = np.where(two > 0, one + two, 0)
        if len(sums) and sums.max() > held[-1]:
            best = int(sums.argmax())
            held[-1:] = [int(one[best]), int(two[best])]
        number = min(int(left[n]) // k for n, k in Counter(held).items())
        offset = 0
        for n in held:
            plan.append((n, int(used[n]), number, sequence, offset))
            used[n] += number
            left[n] -= number
            offset += n
        sequence += number
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int) -> Iterator[pa.RecordBatch]:
    encode = word_ids(tokenizer)
    for chunk in text_chunks(batches):
        rows = []
        for doc_id, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist(), strict=True):
            ids = encode.document(text)
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at:at + 4 * size]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def _place(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    code = lambda length, number: (length << 48) + number
    begins = code(plan[:, 0], plan[:, 1])
    for batch in batches:
        length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        row = plan[np.searchsorted(begins, code(length, number), "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Place every document of ``docs`` into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file on every worker.  A document
    is its token ids and a closing id; only those longer than ``size`` are cut,
    into pieces of ``size`` and a shorter last one.  Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``.  The pieces of a sequence follow each other
    without gaps.

    Null and empty texts are one closing id.  Rows with a null or repeated id
    are packed like any other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = f"{work_folder(spark, 'packing')}/pieces"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .mapInArrow(lambda batches: _pieces(batches, tokenizer, size), _PIECES).write.parquet(path))
    pieces = spark.read.schema(_PIECES).parquet(path).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERED_PARTS)))
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(size + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row["length"]] = row["pieces"]
    plan = best_two_fit(counts)
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = pieces.withColumn("own", own).join(sizes.withColumn("before", before), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("number"))
    return numbered.mapInArrow(lambda batches: _place(batches, plan), _PLACED)
