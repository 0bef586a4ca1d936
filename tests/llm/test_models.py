"""Learnt scores on labelled texts that were held out, and odd texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from rows import documents, nothing, texts

from sightline.llm import toxicity
from sightline.llm.language_model import score_documents
from sightline.llm.quality import score_quality
from sightline.llm.toxicity import CUT_OFF, score_toxicity
from sightline.llm.words import hash_words, split_words


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: some hold a made-up insult, some shout."""
    pick, rows = random.Random(3), []
    for i in range(1200):
        words = ["".join(pick.choices("abcdefg", k=pick.randint(1, 3))) for _ in range(pick.randint(20, 80))]
        toxic, good = int(pick.random() < 0.2), int(pick.random() < 0.7)
        if toxic:
            words[pick.randrange(len(words))] = pick.choice(["grobblewit", "snorkface", "mudlump"])
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int").cache()


def _right(scored, labelled, name, cut):
    rows = scored.join(labelled.select("doc_id", name), "doc_id").where("doc_id >= 800").collect()
    return sum((row["score"] >= cut) == bool(row[name]) for row in rows) / len(rows)


def test_toxicity_on_held_out_texts(spark, labelled):
    labels = labelled.where("doc_id < 800").selectExpr("doc_id", "toxic AS label")
    scored = score_toxicity(labelled.select("doc_id", "text"), labels).select("document.doc_id", "score")
    assert _right(scored, labelled, "toxic", CUT_OFF) > 0.97
    odd = score_toxicity(documents(spark), labels.where("label = 0"))
    assert {row["score"] for row in odd.collect()} == {0.0}
    assert score_toxicity(nothing(spark), labels).count() == 0


def test_toxicity_cut_off_of_a_language_with_few_labels(spark, monkeypatch):
    """Made-up texts: one made-up insult is harmless in German unless it is repeated."""
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 200)
    pick, rows = random.Random(4), []
    for i in range(6000):
        german, toxic = pick.random() < 0.03, int(pick.random() < 0.4)
        words = pick.choices(("der die das und ist nicht" if german else "the and of to is that").split(), k=30)
        words[10:10] = ["so"] * 3 + ["grobblewit"] * (1 + 2 * toxic if german else toxic) + ["so"] * 3
        rows.append((i, " ".join(words), toxic, german))
    given = spark.createDataFrame(rows, "doc_id long, text string, toxic int, german boolean")
    docs, labels = given.select("doc_id", "text"), given.selectExpr("doc_id", "toxic AS label")
    limits = dict(zip(toxicity.FUNCTION_WORDS, toxicity.fit_on(docs, labels).cut_offs, strict=False))
    assert limits["de"] > limits["en"]
    scored = score_toxicity(docs, labels)
    right = [(scored["score"] >= CUT_OFF) == bool(rows[scored["doc_id"]][2]) for scored in scored.select(
        "document.doc_id", "score").collect() if rows[scored["doc_id"]][3]]
    assert len(right) > 100 and sum(right) / len(right) > 0.97


def test_quality_on_held_out_texts(spark, labelled):
    labels = labelled.where("doc_id < 800").selectExpr("doc_id", "good AS label")
    assert _right(score_quality(labelled.select("doc_id", "text"), labels), labelled, "good", 0.5) > 0.97
    assert {row["score"] for row in score_quality(documents(spark), labels.where("doc_id < 0")).collect()} == {0.5}
    assert score_quality(nothing(spark), labels).count() == 0


def test_texts_in_order_are_likelier_than_shuffled_ones(spark):
    pick = random.Random(9)
    line = "every word of this made up line follows the one before it".split()
    rows = [(i, " ".join(line * 20)) for i in range(60)] + [(60 + i, " ".join(pick.sample(line * 20, 240))) for i in range(6)]
    scores = {row["doc_id"]: row["per_word"] for row in score_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).select("document.doc_id", "per_word").collect()}
    assert min(scores[i] for i in range(60)) > max(scores[i] for i in range(60, 66))
    odd = {row["doc_id"]: row for row in score_documents(documents(spark)).select(
        "document.doc_id", "n_words", "log_likelihood", "per_word").collect()}
    assert len(odd) == len(texts()) and odd[90]["per_word"] is None and odd[91]["log_likelihood"] == 0
    assert score_documents(nothing(spark)).count() == 0


def test_rare_words_have_their_own_probability(spark):
    common = [f"common{i}" for i in range(800)]
    made_up = [f"rare{i}" for i in range(3000)]
    groups = hash_words(split_words([" ".join(made_up)])) % 256
    alike = [word for word, group in zip(made_up, groups.tolist(), strict=True) if group == groups[0]][:6]
    rows = [(i, " ".join(common)) for i in range(40)]
    rows += [(100 * (k + 1) + i, f"common1 common2 {word} common3 common4") for k, word in enumerate(alike) for i in range(3 * k + 1)]
    counts = Counter(text.split()[2] for i, text in rows if i >= 100)
    scores = {row["doc_id"]: row["log_likelihood"] for row in score_documents(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).select("document.doc_id", "log_likelihood").collect()}
    assert len(scores) == len(rows)
    for k, word in enumerate(alike):
        assert scores[100 * (k + 1)] - scores[100] == pytest.approx(math.log(counts[word] / counts[alike[0]]), abs=1e-6)
