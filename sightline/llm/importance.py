"""Draw documents whose words are spread like those of a target collection.

Runs of words are hashed into a fixed number of buckets.  The buckets' shares
in the target and in the whole corpus give every run a gain, a document weighs
the mean gain of its runs, and random noise from the document's id turns the
highest weights into a weighted draw without replacement.

Buckets come from CRC-32, computed for many runs at once: every byte adds a
known term that depends on its distance from the end of the run only, so a
run's checksum is the exclusive or of table entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.words import ALPHANUMERIC, Words, keyed, split_words, text_chunks
from sightline.operators.ranking import sequence_numbers
from sightline.session import work_folder

#: Distances from the end that the table covers; longer runs are folded in blocks of this size.
BLOCK = 64
#: Runs of words handled at a time, each with up to ``BLOCK`` bytes; every byte takes part in several arrays of numbers.
SPANS = 1 << 16
_POLYNOMIAL = 0xEDB88320


class Features(NamedTuple):
    """The shortest and longest run of words that counts, and the number of buckets."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds by its distance from the end, and what a run's length adds."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(_POLYNOMIAL), steps >> 1)
    terms = np.empty((BLOCK, 256), np.uint32)
    lengths = np.full(BLOCK + 1, 0xFFFFFFFF, np.uint32)
    terms[0] = steps
    for i in range(1, BLOCK):
        terms[i] = (terms[i - 1] >> 8) ^ steps[terms[i - 1] & 255]
    for i in range(1, BLOCK + 1):
        lengths[i] = (lengths[i - 1] >> 8) ^ steps[lengths[i - 1] & 255]
    return terms.ravel(), lengths


_TERMS, _LENGTHS = _tables()


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all bytes of the spans, one span after the other, and where each span begins there."""
    first = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes), first


def _short_sums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exclusive or of the bytes' terms over spans of 1 to ``BLOCK`` bytes."""
    at, first = _spread(starts, sizes)
    distance = np.repeat(starts + sizes - 1, sizes) - at
    return np.bitwise_xor.reduceat(_TERMS[distance * 256 + data[at]], first)


def _checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    head = np.where(sizes > BLOCK, (sizes - 1) % BLOCK + 1, sizes)  # whole blocks follow it
    state = _LENGTHS[head]
    some = np.flatnonzero(head)
    if len(some):
        state[some] ^= _short_sums(data, starts[some], head[some])
    at, end = starts + head, starts + sizes
    while len(left := np.flatnonzero(at < end)):
        folded = _short_sums(data, at[left], np.full(len(left), BLOCK))
        for i in range(4):  # the state so far acts like bytes added to the block's first four
            folded ^= _TERMS[(BLOCK - 1 - i) * 256 + ((state[left] >> np.uint32(8 * i)) & np.uint32(255))]
        state[left] = folded
        at[left] += BLOCK
    return ~state


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of the bytes ``data[start:start + size]`` of every span."""
    parts = [_checksums(data, starts[i:i + SPANS], sizes[i:i + SPANS]) for i in range(0, len(starts), SPANS)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``length`` words within one text, and the runs per text."""
    counts = np.maximum(np.diff(words.first) - length + 1, 0)
    return _spread(words.first[:-1], counts)[0], counts


def bucket_runs(texts: Iterable[str | None], features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run, the text it comes from, and the number of words per text."""
    words = split_words(texts, ALPHANUMERIC)
    data = np.frombuffer(words.buffer, np.uint8)
    buckets, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in range(features.shortest, features.longest + 1):
        first, counts = _runs(words, length)
        starts = words.starts[first]
        sums = crc32_of_spans(data, starts, words.ends[first + length - 1] - starts)
        buckets.append(sums.astype(np.int64) % features.buckets)
        owners.append(np.repeat(np.arange(len(counts)), counts))
    return np.concatenate(buckets), np.concatenate(owners), np.diff(words.first)


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many runs of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for chunk in text_chunks(batches, limit=4_000_000):
            total += np.bincount(bucket_runs(chunk["text"].to_pylist(), features)[0], minlength=features.buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(features.buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1000 times the logarithm, rounded down, of how much likelier each bucket is in the target."""
    wide, wider = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * wide / ((s + 1) * wider)))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, features: Features) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the rounded-down mean gain of the runs, to keyed documents."""
    added = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=4_000_000):
            buckets, owners, n_words = bucket_runs(chunk["text"].to_pylist(), features)
            counts = np.bincount(owners, minlength=len(n_words))
            sums = np.bincount(owners, gain[buckets], len(n_words)).astype(np.int64)
            found = [n_words, counts, sums // np.maximum(counts, 1)]
            rest = chunk.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, found)], [*rest.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(score, T.StructType([f for f in docs.schema if f.name != "text"] + added))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                     features: Features = Features(), seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, likelier the more they resemble ``target``.

    Returns every document: ``document`` (its columns but the text),
    ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise) and
    ``rank``, 1 for the highest score; it is null for documents not drawn.
    Equal scores go by the smaller document id.

    Null texts have no words, weigh 0 and are never drawn.  A missing id
    counts as the smallest, with noise of its own.  Rows that share an id get
    the same noise, and each can be drawn.  An empty target or corpus is
    allowed.
    """
    path = f"{work_folder(docs.sparkSession, 'importance')}/weights"
    gain = gains(bucket_counts(target, features), bucket_counts(docs, features))
    weighed = weigh(keyed(docs), gain, features)
    weighed.write.parquet(path)  # sorting reads its rows twice
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("document.doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    scored = (docs.sparkSession.read.schema(weighed.schema).parquet(path)
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296))))
              .withColumn("able", F.col("n_words") >= least_words))
    order = [F.desc("able"), F.desc("score"), F.col("key"), F.col("n_words"), F.col("weight")]
    numbered = sequence_numbers(scored, order, "place")
    drawn = numbered.where("able").count() * percent // 100
    return numbered.select("document", "n_words", "n_features", "weight", "score",
                           F.when(F.col("able") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
