"""Keep documents that pass plain text rules and read like trusted ones.

The rules look at length and repetition.  What they let through is judged by
its words: single words and pairs are hashed into buckets, and each bucket's
share in the trusted documents is set against its share in the whole corpus.
A document's score is the mean log-likelihood ratio of its n-grams, so long
and short texts compare, and every document above the cut-off is kept:
nothing is drawn at random.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import keyed

#: Buckets that words and pairs of words are hashed into.
BUCKETS = 1 << 14
#: So many trusted documents are learnt from at most, drawn by a hash of the id; all documents count for the corpus.
MOST_TRUSTED = 100_000
#: The trusted part counts as if it held so many more n-grams per bucket, spread like the corpus; rare n-grams then say little.
PRIOR = 10
#: Mean log-likelihood ratio, in thousandths, from which on a document is kept.  Sound text lies near 0, as most of a
#: corpus is like its trusted part.
LEAST_RATIO = -80
FEWEST_WORDS = 50
#: More than this percentage of words in repeated windows of three words fails a text.
MOST_REPEATED = 50

_SPACE = r"[ \t-\r]+"


def _pairs(left: str, right: str, skip: int) -> Column:
    """A hash of each ``left[i]`` with ``right[i + skip]``."""
    rest = F.slice(right, F.lit(skip + 1), F.greatest(F.size(right) - skip, F.lit(0)))
    return F.zip_with(F.slice(left, F.lit(1), F.size(rest)), rest, lambda a, b: F.xxhash64(a, b))


def with_ngrams(rows: DataFrame) -> DataFrame:
    """Add ``_words``, ``_pairs`` and ``_triples``: hashes of the runs of one, two and three words of ``text``."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), _SPACE), lambda x: x != "")
    return (rows.withColumn("_words", F.transform(words, lambda x: F.xxhash64(x)))
            .withColumn("_pairs", _pairs("_words", "_words", 1))
            .withColumn("_triples", _pairs("_pairs", "_words", 2)))


def _buckets() -> Column:
    return F.transform(F.concat("_words", "_pairs"), lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[int]:
    """Each bucket's log-likelihood ratio between the trusted documents and all, in thousandths."""
    good = (trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED).withColumn("trusted", F.lit(1)))
    counts = (with_ngrams(docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left"))
              .select("trusted", F.explode(_buckets()).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)), F.count("trusted")).collect())  # one row per bucket
    total, wanted, added = sum(n for _, n, _ in counts), sum(n for _, _, n in counts), PRIOR * BUCKETS
    ratios = [0] * BUCKETS
    for bucket, n, n_wanted in counts:
        ratios[bucket] = round(1000 * math.log((n_wanted * total / n + added) / (wanted + added)))
    return ratios


def _neighbours(ordered: str, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
    """The places of all entries of an ordered array that are the same as the one before or after."""
    after = F.slice(ordered, F.lit(2), F.greatest(F.size(ordered), F.lit(1)))
    both = F.zip_with(ordered, after, lambda a, b: F.when(same(a, b), F.array(place(a), place(b))))
    return F.array_distinct(F.flatten(F.array_compact(both)))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many words lie in a window of three words that the text holds twice or more.

    Windows are sorted as numbers first, half hash and half place; only those
    that seem to repeat are then compared by their whole hashes.
    """
    half = F.transform("_triples", lambda x, i: F.shiftleft(x, 31).bitwiseOR(i.cast("long")))
    rows = rows.withColumn("_sorted", F.sort_array(half))
    maybe = _neighbours("_sorted", lambda a, b: F.shiftright(a, 31) == F.shiftright(b, 31),
                        lambda a: a.bitwiseAND(2 ** 31 - 1).cast("int"))
    rows = rows.withColumn("_maybe", F.sort_array(F.transform(
        maybe, lambda i: F.struct(F.get("_triples", i).alias("window"), i.alias("place")))))
    starts = _neighbours("_maybe", lambda a, b: a["window"] == b["window"], lambda a: a["place"])
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2))))
    return rows.withColumn("n_repeat_words", F.size(covered).cast("long"))


def judge_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` by the rules and by its likeness to the documents whose ``doc_id`` is in ``trusted``.

    Returns ``document`` (a struct of the input columns but the text),
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words``, ``base_failed``, ``log_ratio``
    (thousandths per n-gram) and ``kept``.

    A null text counts as empty; without words a text fails the rules and has
    the ratio 0.  Repeated rows are judged alike.  Where ``trusted`` names no
    document all ratios are 0 and the rules alone decide.
    """
    ratios = F.split(F.lit(" ".join(map(str, log_ratios(docs, trusted)))), " ").cast("array<int>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    total = F.aggregate(_buckets(), F.lit(0).cast("long"), lambda a, x: a + F.get(ratios, x))
    judged = with_repeated_words(with_ngrams(keyed(docs))).select(
        "document", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join(F.split(text, _SPACE), "")).cast("long").alias("word_chars"),
        (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        (total / F.greatest(F.size("_words") + F.size("_pairs"), F.lit(1))).alias("log_ratio"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= LEAST_RATIO))
