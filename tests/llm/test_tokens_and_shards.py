"""Round trips of token ids, packed sequences and shards."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from rows import documents, nothing, texts
from tokenizers import Tokenizer

from sightline.llm.packing import best_two_fit, pack_documents
from sightline.llm.sharding import assign_shards, contiguous_cuts
from sightline.llm.token_files import read_document, read_token_files, write_token_files
from sightline.llm.token_ids import tokenizer_path


def _ids(name):
    whole = Tokenizer.from_file(tokenizer_path(name))
    return {i: np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in texts().items()}


def test_packed_pieces_cover_every_document(spark):
    wanted, sequences, covered = _ids("word_bpe_49k.json"), defaultdict(list), defaultdict(int)
    for row in pack_documents(documents(spark), tokenizer_path("word_bpe_49k.json")).collect():
        ids = wanted[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert row["start"] == 2048 * row["piece"] and row["ids_crc32"] == zlib.crc32(ids.tobytes())
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        covered[row["doc_id"]] += row["length"]
    assert covered == {i: len(ids) * (2 if i == 3 else 1) for i, ids in wanted.items()}
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_documents(nothing(spark), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_two_pieces_replace_the_smallest_one():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy fills 6 + 3; 6 + 2 + 2 is full
    assert sorted(best_two_fit(counts)[:, 3].tolist()) == [0, 0, 0, 1]


def test_token_files_round_trip(spark, tmp_path):
    wanted, path, start = _ids("byte_bpe_50k.json"), str(tmp_path / "tokens"), 0
    write_token_files(documents(spark).dropDuplicates(["doc_id"]), tokenizer_path("byte_bpe_50k.json"), path)
    rows = {row["doc_id"]: row for row in read_token_files(spark, path).collect()}
    for i in sorted(wanted):
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (start, len(wanted[i]), zlib.crc32(wanted[i].tobytes()))
        start += len(wanted[i])
    block = spark.read.parquet(f"{path}/blocks").first().asDict()
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    assert read_document(block, 1, dictionary) == wanted[block["doc_ids"][1]].tobytes()
    write_token_files(nothing(spark), tokenizer_path("byte_bpe_50k.json"), f"{path}-none")
    assert read_token_files(spark, f"{path}-none").count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    slots, shard_of = defaultdict(list), defaultdict(set)
    for row in assign_shards(documents(spark), 4).collect():
        text = texts()[row["doc_id"]] or ""
        assert row["size"] == len(text.encode()) + 1 and row["text_crc32"] == zlib.crc32(text.encode())
        slots[row["shard"]].append(row["slot"])
        shard_of[text].add(row["shard"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in shard_of.values())
    assert assign_shards(nothing(spark)).count() == 0
    sizes = np.random.default_rng(1).integers(1, 9, 40)
    sums = lambda cuts: max(part.sum() for part in np.split(sizes, cuts))
    assert sums(contiguous_cuts(sizes, 3)) == min(sums([a, b]) for a in range(41) for b in range(a, 41))
