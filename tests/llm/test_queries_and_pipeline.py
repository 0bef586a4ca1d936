"""What the corpus queries and every stage of the pipeline return, over a small folder of odd tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from rows import documents, texts

import corpus_pipeline
from sightline.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    documents(spark).distinct().write.parquet(f"{root}/documents.parquet")
    # made-up labels: texts with the passage that documents 40 to 59 share are toxic and of low quality
    labels = [(i, int(not 40 <= i < 60), int(40 <= i < 60)) for i in texts() if i % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [(10, " ".join(texts()[i].split()[:14])) for i in (7, 8)] + [(2, None), (9, " ".join(texts()[7].split()[2:15]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_kept_words_have_the_stated_digest(spark, folder):
    seen, wanted = set(), {}
    for i, text in sorted(texts().items()):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if run in seen else set()
            seen.add(run)
        wanted[i] = (len(words), len(gone), digest(" ".join(w for at, w in enumerate(words) if at not in gone)))
    assert {r[0]: tuple(r[1:]) for r in queries.substring_repeats(spark, folder).collect()} == wanted


def test_edited_texts_have_the_stated_digest(spark, folder):
    given = texts()
    order = sorted(given, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    edited = lambda a, b: a[:len(a) - len(a) // 2] + b[:len(a) // 2]
    wanted = {i: (len(t or ""), digest(edited(t or "", given[after[i]] or ""))) for i, t in given.items()}
    rows = queries.spot_fingerprints(spark, folder).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == wanted
    assert len({r.fingerprint for r in rows if given[r.doc_id] == given[3]}) == 1


def test_listed_items_have_the_stated_digest(spark, folder):
    rows = {r.doc_id: r for r in queries.benchmark_leaks(spark, folder).collect()}
    assert rows[7].items_sha256 == digest("10,9") and rows[8].items_sha256 == digest("10")
    assert rows[91].items_sha256 == digest("") and rows.keys() == texts().keys()
    assert all(r.contaminated == (r.n_hit > 0) == (r.n_items > 0) for r in rows.values())


def test_scores_mark_what_was_held_out(spark, folder):
    for query, parts, part, cut in ((queries.quality_scores, 3, 1, 0.5), (queries.toxicity_scores, 4, 2, 0.3)):
        rows = query(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: held_out(i, parts, part) for i in texts()}
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= cut) for r in rows)


def test_places_and_ids_of_all_documents(spark, folder):
    pieces = queries.packed_sequences(spark, folder).collect()
    stored = queries.stored_token_ids(spark, folder).collect()
    shards = queries.document_shards(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in stored} == {r.doc_id for r in shards} == texts().keys()
    assert all(r.text_crc32 == zlib.crc32((texts()[r.doc_id] or "").encode()) for r in shards)
    start = 0
    for row in sorted(stored, key=lambda r: r.doc_id):
        assert row.start == start
        start += row.n_tokens


def test_every_stage_keeps_the_columns_and_acts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    calm = stages["toxicity"](spark, docs, folder)
    assert calm.columns == docs.columns and set(range(30)) <= ids(calm)
    single = stages["near duplicates"](spark, docs, folder)
    assert single.columns == docs.columns and len(ids(single) & {3, *range(60, 72)}) == 1
    cut = stages["repeated passages"](spark, docs, folder)
    assert cut.columns == docs.columns and ids(cut) == texts().keys()
    assert len(cut.where("doc_id = 45").first().text) < len(texts()[45]) - 200
    clean = stages["benchmark passages"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(docs) - ids(clean) == {7, 8}
    assert stages["packing"](spark, docs, folder).agg({"length": "max"}).first()[0] == 2048
    assert 0 < corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() < docs.count()
