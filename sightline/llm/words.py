"""Words of many texts as numpy arrays, for operators that work on word runs.

The texts of one Arrow batch are split and joined into one byte buffer, one
space between words, so that any run of words is a slice of the buffer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at a time; one longer text is handled by itself.
CHUNK_BYTES = 8_000_000

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
#: Lower-cases A-Z and leaves the rest.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class Words(NamedTuple):
    """Words of several texts; word ``i`` is ``buffer[starts[i]:ends[i]]`` and
    text ``t`` holds the words ``first[t]`` up to ``first[t + 1]``."""

    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: Iterable[str | None], table: bytes | None = None) -> Words:
    """Split texts at ASCII white space, after mapping their bytes by ``table``.

    A null text has no words.
    """
    joined, counts = [], [0]
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = (data.translate(table) if table else data).split()
        counts.append(len(words))
        if words:
            joined.append(b" ".join(words))
    buffer = b" ".join(joined)
    spaces = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32)
    if not buffer:
        return Words(b"", np.zeros(0, np.int64), np.zeros(0, np.int64), np.cumsum(counts))
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(buffer)]])
    return Words(buffer, starts, ends, np.cumsum(counts))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, read eight bytes at a time."""
    padded = np.frombuffer(words.buffer + bytes(8), np.uint8)
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    left = words.ends - words.starts
    hashes = left.astype(np.uint64)
    at, rows = words.starts, None
    while len(left):
        bits = (8 * np.minimum(left, 8)).astype(np.uint64)
        part = eights[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - bits))
        if rows is None:
            hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + part)
            rows = np.flatnonzero(left > 8)
        else:
            hashes[rows] = mix(hashes[rows] * np.uint64(0x9E3779B97F4A7C15) + part)
            rows = rows[left > 8]
        more = left > 8
        at, left = at[more] + 8, left[more] - 8
    return hashes


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by start word.

    Runs of twice the length come from two neighbouring runs, so the work
    grows with the logarithm of the length.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, covered, power, run = None, 0, hashes, 1
    while run <= length:
        if length & run:
            part = power[covered:covered + n]
            total = part.copy() if total is None else mix(total * np.uint64(0x9E3779B97F4A7C15) + part)
            covered += run
        power = mix(power[:-run] * np.uint64(0x9E3779B97F4A7C15) + power[run:]) if len(power) > run else power[:0]
        run *= 2
    return total


class WordTable(NamedTuple):
    """Numbers for a list of words, found by hash; every other word is 0."""

    slots: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> WordTable:
        """Number the words with these hashes from 1 on; a word whose slot is taken goes to the next free one."""
        slots = np.zeros(1 << max(21, (4 * len(hashes)).bit_length()), np.int32)
        left, at = np.arange(1, len(hashes) + 1), (hashes % np.uint64(len(slots))).astype(np.int64)
        while len(left):
            free = np.flatnonzero(slots[at] == 0)[::-1]
            slots[at[free]] = left[free]
            lost = slots[at] != left
            left, at = left[lost], (at[lost] + 1) % len(slots)
        return cls(slots, np.append(np.uint64(0), hashes))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes % np.uint64(len(self.slots))).astype(np.int64)
        row = self.slots[at]
        other = np.flatnonzero((row > 0) & (self.hashes[row] != hashes))
        while len(other):
            at[other] = (at[other] + 1) % len(self.slots)
            row[other] = self.slots[at[other]]
            other = other[(row[other] > 0) & (self.hashes[row[other]] != hashes[other])]
        return row


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < batch.num_rows:
            yield batch.slice(begin)


#: Stands for a missing document id where ids are compared: it sorts before all others.
NO_ID = -(2 ** 63)


def keyed(docs: DataFrame) -> DataFrame:
    """``key`` (the document id, ``NO_ID`` when null), ``text`` and
    ``document``, a struct of every other input column.

    Packing the input columns keeps them apart from an operator's own, so
    callers may bring columns of any name.
    """
    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                       F.col("text").cast("string").alias("text"), F.struct(*rest).alias("document"))


def with_document(docs: DataFrame, others: str) -> StructType:
    """The type of rows that hold a document's packed columns and the ``others``.

    It is built from types, not from text, as a column name may hold any character.
    """
    return StructType([keyed(docs).schema["document"], *StructType.fromDDL(others)])


def input_parts(df: DataFrame) -> int:
    """In how many partitions ``df`` is read; it grows with the input."""
    return max(1, df.rdd.getNumPartitions())
