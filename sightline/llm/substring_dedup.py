"""Remove word runs that already occur earlier in a corpus.

Windows of ``window`` words are compared over all documents.  Neighbouring
windows mostly share their minimiser, the smallest hash among their short
word runs, so they travel together as one packed string to the minimiser's
bucket.  Equal windows have equal minimisers and always meet in one bucket,
where sorting finds every repeat exactly.  A string that repeats within one
task is settled there and sent once, so a passage held by a large share of
all documents reaches its bucket once per task, not once per document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import hash_runs, hash_words, input_parts, keyed, split_words, text_chunks, with_document, Words

#: Words in the runs whose hashes choose a window's bucket.
SEED_WORDS = 4
#: Buckets per input partition: keeps a bucket's text well below one partition's.
BUCKETS_PER_PART = 16
PACK_BYTES = 6_000_000
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
_PACKED = "bucket long, runs binary, places binary, repeats binary"
_SPANS = "key long, mark long, start long, windows long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _spans(places: np.ndarray) -> np.ndarray:
    """Join rows of (key, mark, start, windows), in order, that continue each other."""
    if not len(places):
        return places
    key, mark, start, windows = places.T
    new = np.ones(len(places), bool)
    new[1:] = (key[1:] != key[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    heads = np.flatnonzero(new)
    return np.column_stack([key[heads], mark[heads], start[heads], np.add.reduceat(windows, heads)])


def _pack(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Cut each text into runs of windows with one minimiser, by bucket."""
    seed = min(SEED_WORDS, window)
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for chunk in text_chunks(batches, limit=PACK_BYTES):
        chunk = chunk.take(pc.sort_indices(chunk, sort_keys=[("key", "ascending"), ("mark", "ascending")]))
        keys, marks = chunk.column("key").to_numpy(), chunk.column("mark").to_numpy()
        words = split_words(chunk.column("text").to_pylist())
        if len(words.starts) < window:
            continue
        low = _smallest(hash_runs(hash_words(words), seed), window - seed + 1)
        text_of = np.repeat(np.arange(len(keys)), np.diff(words.first))[:len(low)]
        at = np.flatnonzero(np.arange(len(low)) + window <= words.first[1:][text_of])
        if not len(at):
            continue
        new = np.ones(len(at), bool)
        new[1:] = (low[at[1:]] != low[at[:-1]]) | (text_of[at[1:]] != text_of[at[:-1]])
        heads = np.flatnonzero(new)
        count = np.diff(np.append(heads, len(at)))
        begin = at[heads]
        places = np.column_stack([keys[text_of[begin]], marks[text_of[begin]], begin - words.first[text_of[begin]], count])
        bucket = (low[begin] % np.uint64(buckets)).astype(np.int64)
        cuts = zip(bucket.tolist(), words.starts[begin].tolist(), words.ends[begin + count + window - 2].tolist(),
                   strict=True)
        seen: dict[bytes, int] = {}
        parts: dict[int, list[bytes]] = defaultdict(list)
        members: dict[int, list[int]] = defaultdict(list)
        repeats = []
        for run, (to, a, b) in enumerate(cuts):
            text = words.buffer[a:b]
            earlier = seen.setdefault(text, run)
            if earlier == run:
                parts[to].append(text)
                members[to].append(run)
            else:
                repeats.append((run, earlier))
        if repeats:
            run, earlier = np.array(repeats).T
            later = (places[run, :3] != places[earlier, :3]).any(axis=1)  # else a repeated row
            repeats = _spans(places[run[later]])
        rows = [(to, squeeze(b"\n".join(texts)), squeeze(places[members[to], :3].tobytes()), None)
                for to, texts in parts.items()]
        if len(repeats):
            rows.append((int(keys[0]) % buckets, None, None, squeeze(repeats.tobytes())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
            ["bucket", "runs", "places", "repeats"])


def _repeated(table: pa.Table, window: int) -> pa.Table:
    """The windows of one bucket that also start earlier, as spans."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = lambda name: [unpack(x) for x in table.column(name).to_pylist() if x is not None]
    found = [np.frombuffer(x, np.int64).reshape(-1, 4) for x in blocks("repeats")]
    runs = b"\n".join(blocks("runs"))
    if runs:
        places = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 3) for x in blocks("places")])
        buffer = np.frombuffer(runs, np.uint8)
        gaps = np.flatnonzero((buffer == 32) | (buffer == 10))
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(runs))
        first = np.concatenate([[0], np.flatnonzero(buffer[gaps] == 10) + 1, [len(starts)]])
        hashes = hash_runs(hash_words(Words(runs, starts, ends, first)), window)
        run_of = np.repeat(np.arange(len(places)), np.diff(first))[:len(hashes)]
        at = np.flatnonzero(np.arange(len(hashes)) + window <= first[1:][run_of])
        order = np.argsort(hashes[at], kind="stable")
        same = np.diff(hashes[at][order]) == 0
        at = at[order[np.append(same, False) | np.append(False, same)]]  # the only ones that can repeat
        key, mark, start = places[run_of[at]].T
        start = start + at - first[run_of[at]]
        texts = (runs[a:b] for a, b in zip(starts[at].tolist(), ends[at + window - 1].tolist(), strict=True))
        held, earliest, later = None, None, []
        for text, *place in sorted(zip(texts, key.tolist(), mark.tolist(), start.tolist(), strict=True)):
            if text != held:
                held, earliest = text, place
            elif place != earliest:
                later.append((*place, 1))
        if later:
            found.append(_spans(np.array(sorted(set(later)), np.int64)))
    spans = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    return pa.table({name: spans[:, i] for i, name in enumerate(("key", "mark", "start", "windows"))})


def _marked(docs: DataFrame) -> DataFrame:
    """``keyed(docs)`` with a ``mark`` that tells texts under one id apart: their
    hash, or 0 throughout where every row has an id of its own."""
    shared = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    return keyed(docs).withColumn("mark", F.lit(0).cast("long") if shared.isEmpty() else F.xxhash64("text"))


def repeated_spans(rows: DataFrame, window: int = 20) -> DataFrame:
    """``(key, mark, start, windows)``: from word ``start`` of the text ``key``,
    ``mark`` on, so many consecutive windows also start earlier in the corpus.
    Earlier means a smaller key, then a smaller mark, then a smaller start."""
    buckets = BUCKETS_PER_PART * input_parts(rows)
    packed = rows.select("key", "mark", "text").mapInArrow(lambda batches: _pack(batches, window, buckets), _PACKED)
    return packed.groupBy("bucket").applyInArrow(lambda table: _repeated(table, window), _SPANS)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            n = gone = 0
            if spans:
                words = _WORD.findall(data)
                n, drop = len(words), np.zeros(len(words), bool)
                for span in spans:
                    drop[span["start"]:span["start"] + span["windows"] + window - 1] = True
                gone = int(drop.sum())
                text = b"".join([w for w, out in zip(words, drop.tolist(), strict=True) if not out]).decode(
                    "utf-8", "surrogatepass")
            else:
                n = len(data.split())
            texts.append(text)
            counts.append(n)
            removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64())], ["document", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cut every word covered by a window that also starts earlier.

    ``docs`` needs ``doc_id`` (integer) and ``text``; words are runs without
    ASCII white space.  Returns one row per input row: ``document`` (a struct
    of the other input columns), ``text`` without the repeated words, and the
    counts ``n_words`` and ``n_removed``.  Windows are judged on the input, so
    the result does not depend on the order of removal.

    A null text stays null and has no words; texts shorter than a window stay
    as they are.  Earlier is the text with the smaller id; a null id counts as
    the smallest one.  Different texts that share an id, or lack one, are
    documents of their own; rows equal in id and text are one document and get
    the same result.
    """
    marked = _marked(docs)
    found = (repeated_spans(marked, window).groupBy("key", "mark")
             .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    rows = marked.join(found, ["key", "mark"], "left").select("document", "text", "spans")
    return rows.mapInArrow(lambda batches: _cut(batches, window),
                           with_document(docs, "text string, n_words long, n_removed long"))
