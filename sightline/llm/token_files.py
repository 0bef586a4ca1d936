"""Store documents as compressed token ids that can be read one by one.

Each document's ids are compressed by themselves with a dictionary shared by
the whole data set, because a short document alone holds too little to
compress well.  A stored block keeps the compressed documents end to end with
their offsets and the hash of the dictionary, so a reader can take one
document without unpacking the others and can tell a wrong dictionary.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.token_ids import word_ids
from sightline.llm.words import NO_ID, text_chunks

#: Documents that train the dictionary, the bytes taken from each, and the dictionary's size.
SAMPLE_DOCUMENTS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 32_768, 65_536
#: Text bytes in one stored block.
BLOCK_TEXT = 2_000_000
_BLOCK = ("part int, block int, dictionary_hash string, tokens long, doc_ids array<long>, "
          "n_tokens array<long>, offsets array<long>, data binary")
_DOCUMENT = "part int, block int, doc_id long, before long, n_tokens long, ids_crc32 long"


def _sample(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encode = word_ids(tokenizer)
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([encode.document(x)[:SAMPLE_BYTES] for x in batch.column("text").to_pylist()], pa.binary())], ["ids"])


def _dictionary(texts: DataFrame, tokenizer: str) -> bytes:
    """Train on the ids of a fixed number of documents, chosen by a hash of their id."""
    keys = [x["key"] for x in texts.select("key").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_DOCUMENTS).collect()]
    rows = (texts.where(F.col("key").isin(keys)).select("text").mapInArrow(
        lambda batches: _sample(batches, tokenizer), "ids binary").limit(2 * SAMPLE_DOCUMENTS).collect()) if keys else []
    samples = [bytes(x["ids"]) for x in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few ids to train on: their own bytes serve
        return (b"".join(samples) or bytes(8))[:DICTIONARY_BYTES].ljust(8, b"\0")


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    encode, part = word_ids(tokenizer), TaskContext.get().partitionId()
    squeeze = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
    name = hashlib.sha256(dictionary).hexdigest()
    for block, chunk in enumerate(text_chunks(batches, limit=BLOCK_TEXT)):
        sizes, packed = [], []
        for text in chunk.column("text").to_pylist():
            ids = encode.document(text)
            sizes.append(len(ids) // 4)
            packed.append(squeeze(ids))
        offsets = np.cumsum([0, *map(len, packed)])
        yield pa.RecordBatch.from_pylist([{
            "part": part, "block": block, "dictionary_hash": name, "tokens": sum(sizes),
            "doc_ids": chunk.column("key").to_pylist(), "n_tokens": sizes, "offsets": offsets.tolist(),
            "data": b"".join(packed)}], pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("dictionary_hash", pa.string()), ("tokens", pa.int64()),
                *((x, pa.list_(pa.int64())) for x in ("doc_ids", "n_tokens", "offsets")), ("data", pa.binary())]))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Write the token ids of ``docs`` below ``folder``, in ascending order of
    ``doc_id``.  Each document ends with a closing id; null and empty texts
    hold only that.  A null id is stored as the smallest one."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                        F.col("text").cast("string").alias("text"))
    dictionary = _dictionary(texts, tokenizer)
    name = hashlib.sha256(dictionary).hexdigest()
    docs.sparkSession.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary").write.parquet(
        f"{folder}/dictionary")
    (texts.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(lambda batches: _write(batches, tokenizer, dictionary), _BLOCK).write.parquet(f"{folder}/blocks"))


def read_document(block: dict, place: int, dictionary: bytes) -> bytes:
    """The ids of one document of a stored block, as little-endian 32-bit numbers."""
    if hashlib.sha256(dictionary).hexdigest() != block["dictionary_hash"]:
        raise ValueError("the block was written with another dictionary")
    begin, end = block["offsets"][place:place + 2]
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return unpack.decompress(block["data"][begin:end])


def _read(batches: Iterator[pa.RecordBatch], dictionary: bytes) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
    name = hashlib.sha256(dictionary).hexdigest()
    for batch in batches:
        for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            if block["dictionary_hash"] != name:
                raise ValueError("the block was written with another dictionary")
            ids = [unpack(block["data"][a:b]) for a, b in zip(block["offsets"], block["offsets"][1:], strict=False)]
            sizes = [len(x) // 4 for x in ids]
            yield pa.RecordBatch.from_arrays([
                pa.array([block["part"]] * len(ids), pa.int32()), pa.array([block["block"]] * len(ids), pa.int32()),
                pa.array(block["doc_ids"], pa.int64()), pa.array(np.cumsum([0, *sizes])[:-1]),
                pa.array(sizes, pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())],
                ["part", "block", "doc_id", "before", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every stored document back: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` with the closing id, and ``ids_crc32``."""
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()["dictionary"])
    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    part_start = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("part_start"))
    starts = blocks.select("part", "block", (F.sum("tokens").over(
        Window.partitionBy("part").orderBy("block")) - F.col("tokens")).alias("block_start")).join(part_start, "part")
    documents = blocks.mapInArrow(lambda batches: _read(batches, dictionary), _DOCUMENT)
    return documents.join(starts, ["part", "block"]).select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"),
        (F.col("part_start") + F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
