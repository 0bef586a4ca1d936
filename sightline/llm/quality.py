"""Score texts for quality with an additive model that can be read.

Each feature of a text falls into a bin, and the score adds up one learnt
number per bin: a table for each feature, and one for each of the strongest
pairs of features.  The tables are built by boosting shallow trees on one
feature after the other in turn, so no feature takes credit for another.
Scoring is a lookup and a sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import work_folder

#: Labelled documents that the fitting may use.
SAMPLE_DOCUMENTS = 40_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, SMOOTH = 150, 60, 0.1, 5.0
FEATURES = ("log_words", "word_length", "distinct_words", "repeated_neighbours", "upper_case", "digits",
            "sentence_marks", "symbols", "non_ascii", "distinct_lines", "line_words", "top_symbol")
_KINDS = np.zeros(256, np.int64)
for _kind, _chars in enumerate((rb"[A-Z]", rb"[0-9]", rb"[.,;:!?'\"()-]", rb"[^\sA-Za-z0-9.,;:!?'\"()\-\x80-\xff]", rb"[\x80-\xff]"), 1):
    _KINDS[[c for c in range(256) if re.match(_chars, bytes([c]))]] = _kind


class Model(NamedTuple):
    """Cut points and tables of single features, then of pairs."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_cuts: list[np.ndarray]
    pair_tables: list[np.ndarray]


def features(text: str | None) -> list[float]:
    """The numbers in ``FEATURES``; all 0 for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, lines = len(words), [x for x in data.split(b"\n") if x]
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, chars, 6)
    size = sum(map(len, words))
    return [np.log1p(n), size / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, *(kinds[[1, 2, 3, 4, 5]] / size),
            len(set(lines)) / len(lines), n / len(lines), chars[_KINDS == 4].max() / size]


def _bin(values: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(own, values[:, k], "right") for k, own in enumerate(cuts)]


def _cuts(values: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in values.T]


def _best_split(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins; place 0 if none helps."""
    left, heavy = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left ** 2 / (heavy + SMOOTH) + (slope.sum() - left) ** 2 / (weight.sum() - heavy + SMOOTH)
    gain -= slope.sum() ** 2 / (weight.sum() + SMOOTH)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) and gain.max() > 0 else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over ordered bins, as one value per bin."""
    cut = _best_split(slope, weight)[1] if depth else 0
    if not cut:
        return np.full(len(slope), slope.sum() / (weight.sum() + SMOOTH))
    return np.append(_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Cut one feature, then the other on either side; gain and one value per cell."""
    best = (0.0, np.zeros_like(slope))
    for turned in (False, True):
        s, w = (slope.T, weight.T) if turned else (slope, weight)
        for cut in range(1, len(s)):
            sides = [(s[:cut].sum(axis=0), w[:cut].sum(axis=0)), (s[cut:].sum(axis=0), w[cut:].sum(axis=0))]
            gain = sum(_best_split(*side)[0] + side[0].sum() ** 2 / (side[1].sum() + SMOOTH) for side in sides)
            if gain > best[0]:
                low, high = (_tree(*side, depth=1) for side in sides)
                values = np.vstack([np.tile(low, (cut, 1)), np.tile(high, (len(s) - cut, 1))])
                best = (gain, values.T if turned else values)
    return best


def fit(values: np.ndarray, good: np.ndarray) -> Model:
    """Learn the tables from feature rows and their labels."""
    base = float(np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5)))
    cuts, pair_cuts = _cuts(values, BINS), _cuts(values, PAIR_BINS)
    bins, coarse = _bin(values, cuts), _bin(values, pair_cuts)
    tables, logit = [np.zeros(len(own) + 1) for own in cuts], np.full(len(good), base)

    def slopes(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-logit))
        return np.bincount(cell, good - chance, cells), np.bincount(cell, chance * (1 - chance), cells)

    for _ in range(ROUNDS):
        for own, table in zip(bins, tables, strict=True):
            step = RATE * _tree(*slopes(own, len(table)))
            table += step
            logit += step[own]
    shape = lambda a, b: (len(pair_cuts[a]) + 1, len(pair_cuts[b]) + 1)
    cell = lambda a, b: coarse[a] * shape(a, b)[1] + coarse[b]
    grid = lambda a, b: [x.reshape(shape(a, b)) for x in slopes(cell(a, b), int(np.prod(shape(a, b))))]
    pairs = sorted(combinations(range(values.shape[1]), 2), key=lambda p: -_pair_tree(*grid(*p))[0])[:PAIRS]
    pair_tables = [np.zeros(shape(*pair)) for pair in pairs]
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(pairs, pair_tables, strict=True):
            step = RATE * _pair_tree(*grid(*pair))[1]
            table += step
            logit += step.ravel()[cell(*pair)]
    return Model(base, cuts, tables, pairs, pair_cuts, pair_tables)


def score(values: np.ndarray, model: Model) -> np.ndarray:
    """Chance of good quality for each feature row."""
    total = np.full(len(values), model.base)
    for own, table in zip(_bin(values, model.cuts), model.tables, strict=True):
        total += table[own]
    coarse = _bin(values, model.pair_cuts)
    for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
        total += table[coarse[a], coarse[b]]
    return 1 / (1 + np.exp(-total))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(batch.column("text")[i].as_py()) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                         ["doc_id", "features"])


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(values, model))], ["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; the score runs from 0 to
    1, higher for better texts.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad) of the documents
    to learn from; other labels are ignored.  Only the text enters a score.
    Null and empty texts share one score.  Without labels every score is 0.5.
    """
    spark = docs.sparkSession
    path = f"{work_folder(spark, 'quality')}/features"
    schema = "doc_id long, features array<double>"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _features, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    known = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    sample = stored.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(SAMPLE_DOCUMENTS).toArrow()
    if sample.num_rows:
        values = np.array(sample.column("features").to_pylist())
        model = fit(values, sample.column("label").to_numpy())
    else:
        model = Model(0.0, [], [], [], [], [])
    return stored.mapInArrow(lambda batches: _scored(batches, model), "doc_id long, score double")
