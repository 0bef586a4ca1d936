"""Groups of near-duplicate documents by SimHash.

A document's fingerprint takes, bit by bit, the majority of its shingles'
64-bit hashes.  Fingerprints that differ in few bits are linked, and
documents joined by links form one group.

Two fingerprints with at most ``max_bits`` different bits agree fully on one
of ``max_bits + 1`` blocks of bits, and within the rest on one of as many
smaller blocks.  Each distinct fingerprint therefore goes to the bucket of
every such pair of blocks, and each bucket is searched by itself: sorted by
Gray rank, neighbours share most bits, so a node over a run of fingerprints
holds their shared bits once, nodes below it only what they share beyond it.
A search adds up the differences from node to node and leaves a whole run as
soon as there are too many, or when the run is already linked to the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import LOWER, NO_ID, split_words, text_chunks
from sightline.operators.graph import connected_components
from sightline.session import work_folder

HASH_SEED = 42
#: Nodes below one node of the index.
FAN = 8
#: Fingerprints searched before links are merged again.
SEARCH_ROWS = 4096
#: Hashes whose bits are counted at a time.
COUNT_ROWS = 1 << 16


def _fingerprint(shingles: list[bytes]) -> int:
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, HASH_SEED) for x in shingles), "<u8", len(shingles))
    ones = np.zeros(64, np.uint64)
    for i in range(0, len(hashes), COUNT_ROWS):
        part = hashes[i:i + COUNT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk.column("text").to_pylist(), LOWER)
        prints = []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            run = min(size, b - a)
            cuts = zip(words.starts[a:b - run + 1].tolist(), words.ends[a + run - 1:b].tolist(), strict=True)
            prints.append(_fingerprint([words.buffer[i:j] for i, j in cuts]) if run else 0)
        yield pa.RecordBatch.from_arrays([chunk.column("key"), pa.array(prints, pa.int64())], ["key", "fingerprint"])


def _blocks(bits: list[int], parts: int) -> list[list[int]]:
    return [bits[len(bits) * i // parts:len(bits) * (i + 1) // parts] for i in range(parts)]


def _buckets(max_bits: int) -> Column:
    """One bucket for each pair of a block of bits and a block of the rest."""
    keys = []
    for block in _blocks(list(range(64)), max_bits + 1):
        for inner in _blocks([b for b in range(64) if b not in block], max_bits + 1):
            mask = sum(1 << b for b in (*block, *inner))
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.xxhash64(F.lit(len(keys)), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))
    return F.explode(F.array(*keys))


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each number in the Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]``; a label is the smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label != label[label]).any():
            label = label[label]


def _search(prints: np.ndarray, label: np.ndarray, max_bits: int) -> np.ndarray:
    """Link all of one bucket's fingerprints, given in Gray order."""
    same, some, levels = prints, prints, [prints]
    shared = [np.full(len(prints), 0xFFFFFFFFFFFFFFFF, np.uint64)]
    while len(same) > FAN:
        heads = np.arange(0, len(same), FAN)
        same, some = np.bitwise_and.reduceat(same, heads), np.bitwise_or.reduceat(some, heads)
        levels.append(same)
        shared.append(~(same ^ some))
    own = [mask & ~np.repeat(above, FAN)[:len(mask)] for mask, above in zip(shared, shared[1:], strict=False)]
    own.append(shared[-1])
    for begin in range(0, len(prints), SEARCH_ROWS):
        low, high, bounds = label, label, [(label, label)]
        for _ in levels[1:]:
            heads = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads)
            bounds.append((low, high))
        asked = np.arange(begin, min(begin + SEARCH_ROWS, len(prints)))
        query, node = (x.ravel() for x in np.meshgrid(asked, np.arange(len(levels[-1])), indexing="ij"))
        differ = np.zeros(len(query), np.uint8)
        for depth in range(len(levels) - 1, -1, -1):
            low, high = bounds[depth]
            linked = (low[node] == high[node]) & (low[node] == label[query])
            differ = differ + np.bitwise_count((prints[query] ^ levels[depth][node]) & own[depth][node])
            stay = (differ <= max_bits) & ~linked & ((node + 1) * FAN ** depth > query)
            query, node, differ = query[stay], node[stay], differ[stay]
            if depth:
                below = (node[:, None] * FAN + np.arange(FAN)).ravel()
                query, differ = np.repeat(query, FAN), np.repeat(differ, FAN)
                real = below < len(levels[depth - 1])
                query, node, differ = query[real], below[real], differ[real]
        label = _join(label, query, node)
    return label


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that hold the groups of each bucket together, one per member at most."""
    rows = [(np.zeros(0, np.int64),) * 2, *([column.to_numpy() for column in batch.columns] for batch in batches)]
    bucket, prints = (np.concatenate(column) for column in zip(*rows, strict=True))
    prints = prints.view(np.uint64)
    order = np.lexsort([_gray_rank(prints), bucket])
    bucket, prints = bucket[order], prints[order]
    if len(prints) > 1:
        near = (np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits) & (bucket[1:] == bucket[:-1])
        run = np.cumsum(np.append(True, ~near)) - 1
        label = np.flatnonzero(np.append(True, ~near))[run]
        heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(heads[1:], len(prints))
        open_ = (ends - heads > 2) & (label[heads] != label[ends - 1])
        for a, b in zip(heads[open_].tolist(), ends[open_].tolist(), strict=True):
            label[a:b] = a + _search(prints[a:b], label[a:b] - a, max_bits)
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)), pa.array(prints[label[linked]].view(np.int64))], ["src", "dst"])


def _grouped(texts: DataFrame, key: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``(key, fingerprint, first)`` for every row of ``texts`` (key, text),
    whose keys have the type ``key``; ``first`` is the smallest key of the group."""
    spark = texts.sparkSession
    path = f"{work_folder(spark, 'simhash')}/fingerprints"
    schema = f"key {key}, fingerprint long"
    texts.mapInArrow(lambda batches: _fingerprints(batches, shingle_words), schema).write.parquet(path)
    prints = spark.read.schema(schema).parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("own_first"))
    links = (distinct.select(_buckets(max_bits).alias("bucket"), "fingerprint").repartition("bucket")
             .mapInArrow(lambda batches: _links(batches, max_bits), "src long, dst long").distinct())
    members = connected_components(links).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(members, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("own_first").alias("first"))
    return prints.join(groups.join(smallest, "component").select("fingerprint", "first"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    Shingles are runs of ``shingle_words`` words without ASCII white space,
    A-Z in lower case, repeats included; a shorter text is one shingle.  A
    text without words, or null, has fingerprint 0 and is linked like any
    other.  ``component_id`` is the smallest document id that links reach; a
    null id counts as the smallest.  ``fingerprint`` is 16 hex digits.

    Copies share a fingerprint, and only distinct fingerprints are compared,
    so a large group of copies costs no more than one of its texts.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                        F.col("text").cast("string").alias("text"))
    real = lambda name: F.when(F.col(name) != NO_ID, F.col(name))
    return _grouped(texts, "long", shingle_words, max_bits).select(
        real("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        real("first").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, the one with the
    smallest id; columns stay as they are.

    Only texts decide which rows are alike.  Rows may lack an id or share it:
    they are told apart by a number stored with them.
    """
    path = f"{work_folder(docs.sparkSession, 'simhash')}/rows"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    numbered.write.parquet(path)
    stored = docs.sparkSession.read.schema(numbered.schema).parquet(path)
    key = F.struct(F.coalesce(F.col("document.doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "row")
    texts = stored.select(key.alias("key"), F.col("document.text").cast("string").alias("text"))
    groups = _grouped(texts, "struct<id: long, row: long>", shingle_words, max_bits)
    stay = groups.where(F.col("key") == F.col("first")).select("key.row")
    return stored.join(stay, "row", "left_semi").select("document.*")
