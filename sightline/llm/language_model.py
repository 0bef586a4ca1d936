"""Score documents by how well their words fit between their neighbours.

A small network sees the words on both sides of a position and predicts the
one in the middle.  The sum of the log-probabilities of a document's own words
is its pseudo-likelihood.

Everything is learnt from the whole corpus.  The network predicts the most
common words one by one and all others by group; within its group a word is as
likely as its share of the group's occurrences.  The counts behind that hold
every word of the corpus, so they stay a distributed table and are joined to
the words that each piece of the corpus uses.

Each partition trains its own copy of the network on all of its documents from
the same start, and the copies are averaged, weighted by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import ALPHANUMERIC, WordTable, hash_words, keyed, split_words, text_chunks, with_document
from sightline.session import work_folder

#: A word is predicted in two steps: one of CLASSES groups, then one of CLASSES members.
CLASSES, HIDDEN = 32, 16
#: Groups of the words that the network does not tell apart.
RARE = 256
AROUND = (-2, -1, 1, 2)
STEP_WORDS, RATE = 8192, 0.1
#: Partial sums of network copies that reach the driver.
SUMS = 64
_WORDS = CLASSES * CLASSES
_SHAPES = ((len(AROUND), _WORDS + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,), (HIDDEN, CLASSES), (CLASSES, CLASSES))


class Model(NamedTuple):
    """The most common words, the network, and the occurrences in each group of other words."""

    table: WordTable
    network: np.ndarray
    grouped: np.ndarray


def _split(values: np.ndarray) -> list[np.ndarray]:
    """The network's arrays as views of one flat array."""
    cuts = np.cumsum([int(np.prod(shape)) for shape in _SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(values, cuts[:-1]), _SHAPES, strict=True)]


def _start() -> np.ndarray:
    random = np.random.default_rng(11)
    return random.normal(0, 0.1, sum(int(np.prod(shape)) for shape in _SHAPES)).astype(np.float32)


def _numbered(texts: list[str | None], table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers with blanks around every text, the places of the words, each text's first word, and the words' hashes."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = hash_words(words)
    found = table.find(hashes)
    number = np.where(found > 0, found - 1, _WORDS - RARE + (hashes % np.uint64(RARE)).astype(np.int64))
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    place = np.arange(len(number)) + 2 * (text_of + 1)
    row = np.full(len(number) + 2 * len(texts) + 2, _WORDS, np.int64)
    row[place] = number
    return row, place, words.first, hashes


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return logits / logits.sum(axis=1, keepdims=True)


def _predict(row: np.ndarray, place: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden values, and the probabilities of every group and of every member of the word's own group."""
    near, lift, groups, group_bias, members, member_bias = parts
    hidden = np.tanh(sum(near[k][row[place + step]] for k, step in enumerate(AROUND)) + lift)
    return hidden, _softmax(hidden @ groups + group_bias), _softmax(hidden @ members + member_bias[row[place] // CLASSES])


def log_probabilities(row: np.ndarray, place: np.ndarray, network: np.ndarray) -> np.ndarray:
    """Log-probability of the word at each place, given the words around it."""
    out, parts = np.zeros(len(place)), _split(network)
    for i in range(0, len(place), STEP_WORDS):
        at = place[i:i + STEP_WORDS]
        group, member = np.divmod(row[at], CLASSES)
        _, by_group, by_member = _predict(row, at, parts)
        each = np.arange(len(at))
        out[i:i + STEP_WORDS] = np.log(by_group[each, group] + 1e-12) + np.log(by_member[each, member] + 1e-12)
    return out


def train(row: np.ndarray, place: np.ndarray, network: np.ndarray, square: np.ndarray) -> None:
    """One pass over the given words; changes ``network`` and its sum of squared slopes."""
    parts = _split(network)
    for i in range(0, len(place), STEP_WORDS):
        at = place[i:i + STEP_WORDS]
        group, member = np.divmod(row[at], CLASSES)
        hidden, by_group, by_member = _predict(row, at, parts)
        each = np.arange(len(at))
        by_group[each, group] -= 1
        by_member[each, member] -= 1
        back = (by_group @ parts[2].T + by_member @ parts[4].T) * (1 - hidden * hidden)
        slope = np.zeros_like(network)
        near, lift, groups, group_bias, members, member_bias = _split(slope)
        columns = np.arange(HIDDEN)
        for k, step in enumerate(AROUND):
            cell = (row[at + step][:, None] * HIDDEN + columns).ravel()
            near[k] = np.bincount(cell, back.ravel(), (_WORDS + 1) * HIDDEN).reshape(-1, HIDDEN)
        lift[:] = back.sum(axis=0)
        groups[:], group_bias[:] = hidden.T @ by_group, by_group.sum(axis=0)
        members[:] = hidden.T @ by_member
        cell = (group[:, None] * CLASSES + np.arange(CLASSES)).ravel()
        member_bias[:] = np.bincount(cell, by_member.ravel(), CLASSES * CLASSES).reshape(CLASSES, CLASSES)
        slope /= len(at)
        square += slope * slope
        network -= RATE * slope / (np.sqrt(square) + 1e-6)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words, counts = np.unique(hash_words(split_words(chunk.column("text").to_pylist(), ALPHANUMERIC)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _train_part(batches: Iterator[pa.RecordBatch], table: WordTable) -> Iterator[pa.RecordBatch]:
    network, words = _start(), 0
    square = np.zeros_like(network)
    for chunk in text_chunks(batches):
        row, place, _, _ = _numbered(chunk.column("text").to_pylist(), table)
        train(row, place, network, square)
        words += len(place)
    if words:
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId() % SUMS]), pa.array([words]),
             pa.array([(network.astype(np.float64) * words).tobytes()], pa.binary())], ["part", "words", "network"])


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the copies of one group, holding one at a time."""
    total, words = 0, 0
    for batch in batches:
        for i in range(batch.num_rows):
            total = total + np.frombuffer(batch.column("network")[i].as_py())
            words += batch.column("words")[i].as_py()
    if words:
        yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([total.tobytes()], pa.binary())], ["words", "network"])


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: the hash of every word of ``docs`` and how often it occurs, stored."""
    spark = docs.sparkSession
    path = f"{work_folder(spark, 'language-model')}/words"
    docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).write.parquet(path)
    return spark.read.schema("word long, n long").parquet(path)


def fit(docs: DataFrame, counts: DataFrame) -> Model:
    """Learn from every text of ``docs``, whose words ``counts`` holds."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    common = counts.orderBy(F.desc("n"), "word").limit(_WORDS - RARE).toArrow()
    hashes, n = common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy()
    table = WordTable.of(hashes)
    grouped = np.zeros(RARE, np.int64)
    for row in counts.groupBy(F.pmod("word", F.lit(RARE)).alias("group")).agg(F.sum("n").alias("n")).collect():
        grouped[row["group"]] = row["n"]
    told = table.find(hashes) > 0
    np.subtract.at(grouped, (hashes[told] % np.uint64(RARE)).astype(np.int64), n[told])
    copies = (texts.mapInArrow(lambda batches: _train_part(batches, table), "part long, words long, network binary")
              .repartition(SUMS, "part").mapInArrow(_sum, "words long, network binary").collect())
    words = sum(copy["words"] for copy in copies)
    total = sum(np.frombuffer(copy["network"]) for copy in sorted(copies, key=lambda x: bytes(x["network"])))
    return Model(table, (total / words).astype(np.float32) if words else _start(), grouped)


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Likelihood of each text but for the counts of its grouped words.

    The first text of a piece brings the list of the piece's grouped words, and
    every text the places of its own in that list.
    """
    for number, chunk in enumerate(text_chunks(batches)):
        row, place, first, hashes = _numbered(chunk.column("text").to_pylist(), model.table)
        each, group = log_probabilities(row, place, model.network), row[place] - (_WORDS - RARE)
        rare = group >= 0
        each[rare] -= np.log(model.grouped[group[rare]])
        total, cuts = np.append(0, np.cumsum(each)), 4 * np.append(0, np.cumsum(rare))[first]
        listed, at = np.unique(hashes[rare], return_inverse=True)
        at = at.astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays(
            [chunk.column("document"), pa.array(np.full(chunk.num_rows, (TaskContext.get().partitionId() << 32) + number)),
             pa.array(np.diff(first)), pa.array(total[first[1:]] - total[first[:-1]]),
             pa.array([at[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)], pa.binary()),
             pa.array([listed.view(np.int64), *[None] * (chunk.num_rows - 1)], pa.list_(pa.int64()))],
            ["document", "piece", "n_words", "log_likelihood", "places", "listed"])


def _with_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add the logarithms of the grouped words' counts to the likelihoods of one piece."""
    logs = np.zeros(counts.num_rows)
    logs[counts.column("place").to_numpy()] = np.log(counts.column("n").to_numpy())
    places = texts.column("places").to_pylist()
    total = np.append(0, np.cumsum(logs[np.frombuffer(b"".join(places), "<u4")]))
    ends = np.cumsum([0, *(len(x) // 4 for x in places)])
    likelihood = texts.column("log_likelihood").to_numpy() + total[ends[1:]] - total[ends[:-1]]
    return pa.table({"document": texts.column("document"), "n_words": texts.column("n_words"), "log_likelihood": likelihood})


def score_documents(docs: DataFrame) -> DataFrame:
    """Pseudo-likelihood of every row of ``docs`` under a model of all of them.

    Returns ``document`` (a struct of the other input columns), ``n_words``,
    ``log_likelihood`` (natural logarithm, summed over the words) and
    ``per_word``, its mean.  Null and empty texts have no words, likelihood 0
    and a null mean.  Words are runs of ASCII letters, digits and non-ASCII
    characters, A-Z in lower case.  Every word has a probability of its own,
    however rare it is.
    """
    spark = docs.sparkSession
    counts = count_words(docs)
    model = fit(docs, counts)
    rows = keyed(docs).select("document", "text")
    schema = with_document(docs, "piece long, n_words long, log_likelihood double, places binary, listed array<long>")
    path = f"{work_folder(spark, 'language-model')}/scored"
    rows.mapInArrow(lambda batches: _scored(batches, model), schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    used = (stored.select(F.col("piece").alias("of"), F.posexplode("listed").alias("place", "word"))
            .join(counts, "word").select("of", "place", "n"))
    scored = stored.drop("listed").groupBy("piece").cogroup(used.groupBy("of")).applyInArrow(
        _with_counts, with_document(docs, "n_words long, log_likelihood double"))
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
