"""Centroid clustering, text rules and weighted draws against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from sightline.llm import centroids, importance, queries
from sightline.llm.quality_rules import judge_documents

from rows import documents, nothing, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_vectors() -> list[tuple]:
    pick = random.Random(11)
    rows = [(i, [pick.gauss(i % 5, 0.4) for _ in range(4)]) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(30)]  # copies, all equally far from every centroid
    return rows + [(300, None), (301, [1.0, 2.0]), (302, [1.0, None, 0.0, 0.0]), (303, [math.nan, 0.0, 0.0, 0.0]),
                   (304, [0.0, -math.inf, 0.0, 0.0]), (305, []), (3, rows[7][1])]


def clustered(rows, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept)
    middles = [v for _, v in first[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middles))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        middles = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(middles)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, distance, j in found:
        inertia[j] += distance
    return [(i, j, distance, inertia[j], sum(inertia.values()), middles[j]) for i, distance, j in found]


def test_clusters_equal_plain_python(spark):
    rows = made_up_vectors()
    for rows, k, rounds in ((rows, 8, 3), (rows[:9], 20, 1)):
        vectors = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, embedding array<double>, `clus.ter` string")
        found = [tuple(r) for r in centroids.cluster_vectors(vectors, k, 4, rounds=rounds).collect()]
        assert sorted(found) == sorted(clustered(rows, k, rounds))


def test_clusters_of_missing_ids_large_numbers_and_no_rows(spark):
    kind = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], kind), size=2).count() == 0
    vectors = spark.createDataFrame([(None, [3e38, -3e38]), (None, [0.0, 0.0]), (1, [0.5, 0.5])], kind)
    assert centroids.cluster_vectors(vectors, 2, 2).count() == 3


def rules(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = len({j for i, w in enumerate(windows) if w in often for j in range(i, i + 3)})
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words))


def test_text_rules_equal_plain_python(spark):
    odd = texts() | {200: "a b c " * 40, 201: "Une ligne\nUne ligne\n \n \nautre #|<é>\r\n" * 9, 202: "x\vy\fz " * 20 + "𝒳é & b",
                     203: " ".join(map(str, range(99))) + " 7 8 9"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in odd.items()], "doc_id long, text string, `n_words` int")
    trusted = spark.createDataFrame([(1,), (1,), (94,), (None,)], "doc_id long")
    found = judge_documents(docs, trusted)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r[0]: tuple(r[1:]) for r in found.select("document.doc_id", *names).collect()} == {i: rules(t) for i, t in odd.items()}
    assert not found.where("base_failed AND kept").count()


def test_text_unlike_the_trusted_part_goes(spark):
    pick = random.Random(2)
    plain, noise = [f"w{i}" for i in range(80)], [f"#{i}#" for i in range(80)]  # made-up words
    prose = {i: " ".join(pick.choices(noise if i % 5 == 0 else plain, k=600)) for i in range(300)}
    docs = spark.createDataFrame(list(prose.items()), "doc_id long, text string")
    trusted = docs.where("doc_id % 5 > 0 AND doc_id % 2 = 0").select("doc_id")
    kept = {r.doc_id for r in judge_documents(docs, trusted).where("kept").select("document.doc_id").collect()}
    assert kept == {i for i in prose if i % 5}


def test_rules_accept_odd_tables(spark):
    docs = documents(spark)
    assert judge_documents(docs, docs).count() == docs.count()
    assert judge_documents(nothing(spark), nothing(spark)).count() == 0
    assert judge_documents(docs, nothing(spark)).where("kept = base_failed").count() == 0


def test_span_checksums_equal_zlib():
    data = random.Random(1).randbytes(20_000)
    pick = np.random.default_rng(1)
    sizes = np.concatenate([np.arange(200), pick.integers(0, 3000, 50), [64, 128, 20_000, 0]])
    starts = np.array([pick.integers(0, len(data) - size + 1) for size in sizes])
    found = importance.crc32_of_spans(np.frombuffer(data, np.uint8), starts, sizes)
    assert found.tolist() == [zlib.crc32(data[a:a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]


def drawn(docs, target, longest, percent, least):
    def buckets(text):
        words = LETTERS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    have, want = (Counter(b for text in side for b in buckets(text)[1]) for side in ([t for _, t in docs], target))
    gain = lambda b: math.floor(1000 * math.log(
        (want[b] + 1) * (have.total() + 10_000) / ((have[b] + 1) * (want.total() + 10_000))))
    rows = []
    for i, text in docs:
        n_words, found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words])
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return {tuple(r[:4]) + (rank.get(r[0]),) for r in rows}


def test_draw_equals_plain_python(spark):
    rows, target = list(texts().items()), [texts()[5], texts()[7], None, "The  Bé"]
    docs = spark.createDataFrame([(*r, 4) for r in rows], "doc_id long, text string, `wei.ght` int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent, least in ((1, 10, 20), (3, 45, 1)):
        found = importance.draw_like_target(docs, wanted, percent, least, importance.Features(1, longest))
        assert {tuple(r) for r in found.select("document.doc_id", "n_features", "weight", "score", "rank").collect()} == drawn(
            rows, target, longest, percent, least)


def test_draw_accepts_odd_tables(spark):
    docs = documents(spark)
    assert importance.draw_like_target(docs, nothing(spark)).count() == docs.count()
    assert importance.draw_like_target(nothing(spark), docs).count() == 0
    lost = spark.createDataFrame([(None, "a b " * 20), (None, "c d " * 20), (1, "c d " * 20)], "doc_id long, text string")
    assert importance.draw_like_target(lost, lost, 100).where("rank IS NOT NULL").count() == 3


def test_queries_give_the_stated_digests(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    row = queries.embedding_clusters(spark, folder).first()
    middle = centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).where(f"vec_id = {row.vec_id}").first().centroid
    assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest()
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert {tuple(r) for r in queries.drawn_documents(spark, folder).collect()} == drawn(docs, target, 1, 10, 20)
    judged = queries.judged_documents(spark, folder).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert {r[0]: tuple(r[1:]) for r in judged} == {i: rules(t) for i, t in docs}
