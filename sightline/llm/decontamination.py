"""Find benchmark passages in documents.

Each benchmark item is cut into windows of consecutive words.  A document
holds a window only if it holds every shingle of it, so it is enough to look
up each window's rarest shingle (by its count over all documents), place the
window around it where it fits into the document, and compare the words.

The benchmark is the stated query set: its windows are taken in blocks of
bounded size, and each block passes over the documents once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import ALPHANUMERIC, Words, hash_runs, hash_words, keyed, split_words, text_chunks, with_document
from sightline.session import work_folder

SHINGLE_WORDS = 3
#: Benchmark windows held by one task at a time.
BLOCK_WINDOWS = 200_000
_FILTER_BITS = 20
_FOUND = "found array<struct<start: long, words: long, item_id: string>>"


class Lookup(NamedTuple):
    """Shingles in ascending order of hash, each with the window it stands for."""

    size: int
    shingles: np.ndarray
    likely: np.ndarray
    window: list[int]
    place: list[int]


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch.column("text").to_pylist(), ALPHANUMERIC)
        texts, items = [], []
        for item, a, b in zip(batch.column("item_id").to_pylist(), words.first[:-1].tolist(),
                              words.first[1:].tolist(), strict=True):
            run = min(size, b - a)
            for i in range(a, b - run + 1 if run else a):
                texts.append(words.buffer[words.starts[i]:words.ends[i + run - 1]])
                items.append(item)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(items, pa.string())],
                                         ["window", "item_id"])


def _likely(shingles: np.ndarray) -> np.ndarray:
    """Which low bits of a hash occur at all; sorts out most words at once."""
    found = np.zeros(1 << _FILTER_BITS, bool)
    found[(shingles & np.uint64(len(found) - 1)).astype(np.int64)] = True
    return found


def _matches(hashes: np.ndarray, shingles: np.ndarray, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``hashes`` holds one of the sorted ``shingles``, and the first place of that one."""
    at = np.flatnonzero(likely[(hashes & np.uint64(len(likely) - 1)).astype(np.int64)])
    place = np.searchsorted(shingles, hashes[at])
    same = shingles[np.minimum(place, len(shingles) - 1)] == hashes[at]
    return at[same], place[same]


def _count(batches: Iterator[pa.RecordBatch], wanted: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each wanted shingle occurs in a task's documents."""
    likely = {size: _likely(shingles) for size, shingles in wanted.items()}
    counts = {size: np.zeros(len(shingles), np.int64) for size, shingles in wanted.items()}
    for chunk in text_chunks(batches):
        hashes = hash_words(split_words(chunk.column("text").to_pylist(), ALPHANUMERIC))
        for size, shingles in wanted.items():
            place = _matches(hash_runs(hashes, size), shingles, likely[size])[1]
            counts[size] += np.bincount(place, minlength=len(shingles))
    for size, shingles in wanted.items():
        seen = np.flatnonzero(counts[size])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(seen), size)), pa.array(shingles[seen].view(np.int64)),
            pa.array(counts[size][seen])], ["size", "shingle", "n"])


def _lookups(docs: DataFrame, windows: list[bytes]) -> list[Lookup]:
    """Each window under its rarest shingle; windows with an unseen one are left out."""
    starts = np.cumsum([0, *(x.count(b" ") + 1 for x in windows)])
    buffer = b" ".join(windows)
    spaces = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32)
    hashes = hash_words(Words(buffer, np.append(0, spaces + 1), np.append(spaces, len(buffer)), starts))
    by_size: dict[int, list[int]] = {}
    for i, n in enumerate(np.diff(starts).tolist()):
        by_size.setdefault(min(n, SHINGLE_WORDS), []).append(i)
    runs = {size: hash_runs(hashes, size) for size in by_size}
    parts = {(size, i): runs[size][starts[i]:starts[i + 1] - size + 1] for size, own in by_size.items() for i in own}
    wanted = {size: np.unique(np.concatenate([parts[size, i] for i in own])) for size, own in by_size.items()}
    counted = (docs.select(F.col("text").cast("string").alias("text"))
               .mapInArrow(lambda batches: _count(batches, wanted), "size long, shingle long, n long")
               .groupBy("size", "shingle").agg(F.sum("n").alias("n")).toArrow())
    counts = Counter({(size, shingle): n for size, shingle, n in zip(
        *(counted.column(name).to_pylist() for name in ("size", "shingle", "n")), strict=True)})
    found = []
    for size, own in by_size.items():
        rows = []
        for i in own:
            shingles = parts[size, i].view(np.int64).tolist()
            n, place = min((counts[size, x], k) for k, x in enumerate(shingles))
            if n:
                rows.append((shingles[place] % (1 << 64), i, place))
        if rows:
            shingles, window, place = zip(*sorted(rows), strict=True)
            hashes = np.array(shingles, np.uint64)
            found.append(Lookup(size, hashes, _likely(hashes), list(window), list(place)))
    return found


def _find(batches: Iterator[pa.RecordBatch], windows: list[bytes], items: list[list[str | None]],
          lookups: list[Lookup]) -> Iterator[pa.RecordBatch]:
    lengths = [x.count(b" ") + 1 for x in windows]
    for chunk in text_chunks(batches):
        words = split_words(chunk.column("text").to_pylist(), ALPHANUMERIC)
        hashes = hash_words(words)
        found: list[dict] = [{} for _ in range(chunk.num_rows)]
        for look in lookups:
            at, place = _matches(hash_runs(hashes, look.size), look.shingles, look.likely)
            texts = np.searchsorted(words.first, at, "right") - 1
            for word, first, text in zip(at.tolist(), place.tolist(), texts.tolist(), strict=True):
                low, high = int(words.first[text]), int(words.first[text + 1])
                shingle = look.shingles[first]
                while first < len(look.window) and look.shingles[first] == shingle:
                    window, start = look.window[first], word - look.place[first]
                    end = start + lengths[window]
                    if start >= low and end <= high and \
                            words.buffer[words.starts[start]:words.ends[end - 1]] == windows[window]:
                        for item in items[window]:
                            found[text].setdefault(item, set()).add((start - low, end - low))
                    first += 1
        spans = [[{"start": a, "words": b - a, "item_id": item} for item, own in by_item.items()
                  for a, b in _merged(sorted(own))] for by_item in found]
        spans = [before + own for before, own in zip(chunk.column("found").to_pylist(), spans, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [chunk.column("document"), chunk.column("text"), pa.array(np.diff(words.first)),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()),
                                                 ("item_id", pa.string())])))],
            ["document", "text", "n_words", "found"])


def _merged(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    begin, end = spans[0]
    for a, b in spans[1:]:
        if a > end:
            yield begin, end
            begin = a
        end = max(end, b)
    yield begin, end


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of ``docs`` that lie in a benchmark passage.

    ``benchmark`` needs ``item_id`` and ``text``.  Words are runs of ASCII
    letters, digits and non-ASCII characters, A-Z in lower case.  A passage
    is ``window`` consecutive words of an item; a shorter item is one passage.

    Returns one row per row of ``docs``: ``document`` (a struct of the other
    input columns), ``text``, ``n_words``, ``n_hit`` (words inside any
    passage), ``item_ids`` (items found, distinct and sorted as text) and
    ``found`` (start, words and item of every stretch).  Null and empty texts
    have no words; null and empty items are never found.  An item without an
    id marks words but is not listed.
    """
    schema = with_document(docs, f"text string, n_words long, {_FOUND}")
    windows = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
               .mapInArrow(lambda batches: _windows(batches, window), "window binary, item_id string").distinct())
    folder = work_folder(docs.sparkSession, "benchmark-passages")
    windows.write.parquet(f"{folder}/windows")
    stored = docs.sparkSession.read.schema("window binary, item_id string").parquet(f"{folder}/windows")
    blocks = max(1, -(-stored.count() // BLOCK_WINDOWS))
    rows = keyed(docs).select("document", "text", F.array().cast(_FOUND.removeprefix("found ")).alias("found"))
    for block in range(blocks):
        held = stored.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).groupBy("window").agg(
            F.collect_set("item_id").alias("items"), F.max(F.col("item_id").isNull()).alias("unnamed")).collect()
        texts = [bytes(x["window"]) for x in held]
        items = [[*x["items"], *[None] * x["unnamed"]] for x in held]
        lookups = _lookups(docs, texts) if texts else []
        rows = rows.select("document", "text", "found").mapInArrow(
            lambda batches, own=(texts, items, lookups): _find(batches, *own), schema)
        if block + 1 < blocks:  # so that one task never holds two blocks
            rows.write.parquet(f"{folder}/found-{block}")
            rows = docs.sparkSession.read.schema(schema).parquet(f"{folder}/found-{block}")
    listed = F.array_sort(F.array_distinct(F.filter(F.transform("found", lambda x: x["item_id"]), lambda x: x.isNotNull())))
    hit = F.size(F.array_distinct(F.flatten(F.transform(
        "found", lambda x: F.sequence(x["start"], x["start"] + x["words"] - 1)))))
    return rows.select("document", "text", "n_words", hit.cast("long").alias("n_hit"), listed.alias("item_ids"), "found")
