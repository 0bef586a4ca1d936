"""Operators on runs of words against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from rows import documents, nothing, texts

from sightline.llm.decontamination import find_benchmark
from sightline.llm.simhash import keep_one_per_group, near_duplicate_groups
from sightline.llm.spot_signatures import ANCHORS, compare_with_edited, fingerprint, near_copies, with_signatures
from sightline.llm.substring_dedup import remove_repeats
from sightline.llm.words import ALPHANUMERIC, WordTable, mix


def test_word_table_holds_every_word():
    hashes = mix(np.arange(1, 200_001, dtype=np.uint64))
    table = WordTable.of(hashes[:100_000])
    assert (table.find(hashes) == np.append(np.arange(1, 100_001), np.zeros(100_000))).all()


def test_repeated_windows_are_cut(spark):
    seen, wanted = set(), {}
    for i, text in sorted(texts().items()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            if run in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(run)
        wanted[i] = (len(words), sum(gone), [w for w, out in zip(words, gone, strict=True) if not out])
    rows = remove_repeats(documents(spark)).select("document.*", "text", "n_words", "n_removed").collect()
    assert len(rows) == len(wanted) + 1 and {row["found"] for row in rows} == {"kept"}
    for row in rows:
        assert (row["n_words"], row["n_removed"], (row["text"] or "").encode().split()) == wanted[row["doc_id"]]
    assert remove_repeats(nothing(spark)).count() == 0


def test_texts_that_share_an_id_are_cut_apart(spark):
    long = (texts()[94] or "").split()
    part = lambda a, b: " ".join(long[a:b])
    given = [(None, part(0, 60)), (None, part(100, 160)), (5, f"{part(0, 30)} {part(200, 260)}"), (5, part(300, 390)), (6, part(400, 450))]
    for rows, removed in ((given, [0, 0, 0, 0, 30]), (given[3:], [0, 0])):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
        assert sorted(row["n_removed"] for row in found) == removed
        assert {row["text"] for row in found if not row["n_removed"]} <= {text for _, text in rows}


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    prints = {i: _fingerprint(text) for i, text in texts().items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    rows = near_duplicate_groups(documents(spark)).collect()
    assert len(rows) == len(prints) + 1
    assert all((row["fingerprint"], row["component_id"]) == (f"{prints[row['doc_id']]:016x}", group[row["doc_id"]]) for row in rows)
    kept = keep_one_per_group(documents(spark))
    assert kept.columns == documents(spark).columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(group.values()))
    assert near_duplicate_groups(nothing(spark)).count() == 0


def test_rows_without_an_id_of_their_own_are_kept(spark):
    given = [(None, texts()[0]), (None, texts()[2]), (None, texts()[5]), (7, texts()[6]), (7, texts()[7]), (8, texts()[5]),
             (7, texts()[94]), (9, texts()[94]), (None, texts()[2])]
    kept = keep_one_per_group(spark.createDataFrame(given, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(given[:5] + given[6:7], key=str)


def test_benchmark_passages(spark):
    items = [(1, " ".join((texts()[40] or "").split()[20:45])), (2, "One"), (3, None), (4, "..."), (5, "never seen " * 9),
             (6, " ".join((texts()[7] or "").upper().split()[:12])), (None, "x" * 30_000), (2, "One")]
    split = lambda text: (text or "").encode().translate(ALPHANUMERIC).split()
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at:at + size])].add(item)
    found = find_benchmark(documents(spark), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.select("document.doc_id", "n_words", "n_hit", "item_ids").collect():
        words, hit, ids = split(texts()[row["doc_id"]]), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= owners
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words), len(hit), sorted(str(x) for x in ids if x is not None))
    assert find_benchmark(documents(spark), spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0


def _spots(text):
    chain, anchor, words = [], None, "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    for word in words:
        if word in ANCHORS:
            anchor = word
        else:
            chain.append((anchor, word))
            anchor = None
    return {(a, x, y) for (a, x), (_, y) in zip(chain, chain[1:], strict=False) if a} or {tuple(words)}


def _likeness(a, b):
    return len(a & b) / len(a | b)


def test_spot_signatures(spark):
    ids = sorted(texts(), reverse=True)
    rows = {row["doc_id"]: row for row in compare_with_edited(documents(spark)).collect()}
    for i, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, after = texts()[i] or "", texts()[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[i]["edited"] == edited
        assert np.isclose(rows[i]["near_edited"], _likeness(_spots(text), _spots(edited)))
        assert np.isclose(rows[i]["near_next"], _likeness(_spots(text), _spots(after)))
    assert rows[60]["signatures"] == rows[61]["signatures"]
    assert compare_with_edited(nothing(spark)).count() == 0


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_near_copies(spark, least):
    pick, given = random.Random(11), [*texts().items(), (3, texts()[3]), (None, texts()[4])]
    for i in range(100, 220):  # made-up letters: one of three forms with some words exchanged, or shortened
        words = texts()[94].split()[300 * (i % 3):300 * (i % 3) + pick.choice([40, 150, 180])]
        for _ in range(pick.randint(0, 9)):
            words[pick.randrange(len(words))] = pick.choice(["new", "other", f"own{i}"])
        given.append((i, " ".join(words)))
    spots = [_spots(text) for _, text in given]
    near = [[b for b in range(len(given)) if b != a and _likeness(spots[a], spots[b]) >= least] for a in range(len(given))]
    order = lambda i: (i is not None, i)
    group, changed = [i for i, _ in given], True
    while changed:
        changed = False
        for a, others in enumerate(near):
            low = min([group[a], *(group[b] for b in others)], key=order)
            changed, group[a] = changed or low != group[a], low
    assert len(set(group)) < len(given) - 60
    docs = spark.createDataFrame(given, "doc_id long, text string")
    prints = with_signatures(docs, "text", "signatures").select("doc_id", fingerprint("signatures").alias("fingerprint"))
    found = prints.join(near_copies(docs, least), "fingerprint").collect()
    assert sorted(((row["doc_id"], row["group_id"]) for row in found), key=str) == sorted(
        ((i, own) for (i, _), own in zip(given, group, strict=True)), key=str)
    assert near_copies(nothing(spark)).count() == 0
