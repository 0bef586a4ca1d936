"""Fingerprint documents by what follows their most common words.

Wherever an anchor (a very common word) is followed by content words, the
anchor and the next two content words form a signature.  Running text is full
of such spots while menus, lists and boilerplate have few, so two documents
with the same story share most signatures whatever surrounds it.  A document's
fingerprint is the set of its signatures; the likeness of two documents is
the Jaccard similarity of their sets.

``near_copies`` finds all documents that are alike.  Most signatures occur in
one set only and can never be shared, so a set is described by its core (the
signatures that others hold too) and its size; sets that agree in both are
compared as one.  Sets meet under their rarest signatures and only within
neighbouring bands of size.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.words import NO_ID
from sightline.operators.graph import connected_components
from sightline.session import work_folder

#: Rounding must not lose a pair that is exactly alike enough.
SLACK = 1e-9
#: Common words of English, French, German and Spanish that open a signature.
ANCHORS = ("the", "and", "of", "to", "is", "that", "it", "was", "for", "with",
           "le", "la", "les", "des", "et", "un", "une", "est", "dans", "pour",
           "der", "die", "das", "und", "ist", "nicht", "ein", "mit", "von", "den",
           "el", "los", "y", "en", "una", "por", "con", "para", "del", "que")


def with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the sorted distinct signatures of column ``text``, as
    32-bit hashes.  A text without a spot has one signature, of all its words;
    null counts as empty."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    # anchors stay glued to the content word after them: "the:of:story told" -> "the:of:story", "told"
    marked = F.transform(words, lambda x: F.concat(x, F.when(x.isin(*ANCHORS), ":").otherwise(" ")))
    rows = rows.withColumn("_glued", F.array_join(marked, "")).withColumn("_chain", F.split("_glued", " "))
    following = F.slice("_chain", 2, F.greatest(F.size("_chain"), F.lit(1)))
    spots = F.zip_with("_chain", following, lambda a, b: F.when(
        F.contains(a, F.lit(":")) & (F.substring_index(b, ":", -1) != ""),
        F.hash(F.substring_index(a, ":", -2), F.substring_index(b, ":", -1))))
    rows = rows.withColumn("_spots", F.array_sort(F.array_distinct(F.array_compact(spots))))
    return rows.withColumn(name, F.when(F.size("_spots") > 0, F.col("_spots")).otherwise(
        F.array(F.hash("_glued")))).drop("_glued", "_chain", "_spots")


def fingerprint(name: str) -> Column:
    """A digest of the signature set in column ``name``; equal sets have equal ones."""
    return F.sha2(F.array_join(name, " "), 256)


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _next_ids(docs: DataFrame) -> DataFrame:
    """``(key, half, next_key)``: each id, half its text's length, and the id
    before it in ascending order; the smallest id is followed by the largest."""
    spark = docs.sparkSession
    path = f"{work_folder(spark, 'spot-signatures')}/ids"
    half = F.floor(F.coalesce(F.max(F.length("text")), F.lit(0)) / 2).cast("int")
    (docs.groupBy("key").agg(half.alias("half")).repartitionByRange("key")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    stored = spark.read.schema("key long, half int, part int").parquet(path)
    tops = stored.groupBy("part").agg(F.max("key").alias("top"))
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = tops.select("part", F.coalesce(F.lag("top").over(Window.orderBy("part")), F.max("top").over(whole)).alias("before"))
    own = F.lag("key").over(Window.partitionBy("part").orderBy("key"))
    return stored.withColumn("own", own).join(before, "part").select("key", "half", F.coalesce("own", "before").alias("next_key"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it.

    The edit replaces the second half of a text by the beginning of the next
    document's, in descending order of ``doc_id`` (after the last comes the
    first).  Returns ``doc_id``, ``n_chars``, ``edited`` (the text),
    ``signatures``, ``edited_signatures``, and the likeness of the document to
    its edited copy (``near_edited``) and to the next document (``near_next``).

    Null texts count as empty, a null id as the smallest.  Rows that share an
    id each get a row; as a next document they count once, by the first text
    in order.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    links = _next_ids(texts).withColumnsRenamed({"key": "asker", "next_key": "key"})
    given = with_signatures(texts.join(links, "key"), "text", "next_signatures")
    given = given.groupBy("asker").agg(F.min(F.struct(
        F.expr("substring(text, 1, half)").alias("start"), "next_signatures")).alias("next"))
    size = F.length("text")
    rows = texts.join(given.withColumnRenamed("asker", "key"), "key").select(
        "key", "text", size.cast("long").alias("n_chars"), F.col("next.next_signatures").alias("next_signatures"),
        F.concat(F.substring("text", F.lit(1), size - F.floor(size / 2).cast("int")),
                 F.substring("next.start", F.lit(1), F.floor(size / 2).cast("int"))).alias("edited"))
    rows = with_signatures(with_signatures(rows, "text", "signatures"), "edited", "edited_signatures")
    return rows.select(F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id"), "n_chars", "edited", "signatures",
                       "edited_signatures", likeness("signatures", "edited_signatures").alias("near_edited"),
                       likeness("signatures", "next_signatures").alias("near_next"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_cores(sets: DataFrame) -> DataFrame:
    """``(set_id, size, core)`` of the sets that share a signature with
    another; ``core`` holds the shared ones, rarest first."""
    spots = sets.select("set_id", F.explode("signatures").alias("signature"))
    shared = spots.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cores = spots.join(shared, "signature").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "signature")))["signature"].alias("core"))
    return sets.select("set_id", F.size("signatures").alias("size")).join(cores, "set_id")


def _visits(classes: DataFrame, least: float) -> DataFrame:
    """Where classes can meet: under one of their first ``reach`` signatures, in
    their own band of size (``home``) and in those of smaller sets still alike."""
    band = lambda size: F.floor(F.log(size) / -math.log(least) + SLACK)
    places = classes.select("class_id", "size", F.size("core").alias("held"), F.posexplode(
        F.slice("core", F.lit(1), F.col("reach"))).alias("place", "signature"))
    bands = F.sequence(F.greatest(band(F.col("size") * least - SLACK), F.lit(0)), band(F.col("size")))
    return places.select("signature", F.explode(bands).alias("band"), F.struct(
        "class_id", "size", (F.col("held") - F.col("place")).alias("left")).alias("a")).withColumn(
        "home", F.col("band") == band(F.col("a.size")))  # left: so many signatures of the core can still be shared


def _alike(met: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs ``(src, dst)`` of classes among those that ``met`` as ``a`` and ``b``
    whose sets have a likeness of ``least`` or more."""
    needed = (F.col("a.size") + F.col("b.size")) * (least / (1 + least)) - SLACK
    able = ((F.col("a.class_id") != F.col("b.class_id")) & (F.least("a.left", "b.left") >= needed)
            & (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * least - SLACK))
    # only numbers travel here: cores follow once per pair, as long sets meet under many signatures
    ids = met.where(able).select(F.least("a.class_id", "b.class_id").alias("src"), F.greatest("a.class_id", "b.class_id").alias("dst"))
    core_of = lambda node: classes.select(F.col("class_id").alias(node), F.col("size").alias(f"{node}_size"),
                                          F.col("core").alias(f"{node}_core"))
    common = F.size(F.array_intersect("src_core", "dst_core"))
    return (ids.distinct().join(core_of("src"), "src").join(core_of("dst"), "dst")
            .where(common / (F.col("src_size") + F.col("dst_size") - common) >= least).select("src", "dst"))


def _links(classes: DataFrame, least: float, folder: str) -> DataFrame:
    """Pairs ``(src, dst)`` of alike classes that connect all classes which a
    chain of such pairs connects; a class whose own sets are alike links to itself.

    All classes that meet in one place are first compared with one of them.
    What that connects needs no more pairs, so after it only classes that are
    not yet connected to the first one are compared with the others.
    """
    place = ["signature", "band"]
    visits = _visits(classes, least)
    heads = visits.where("home").groupBy(*place).agg(F.min("a").alias("b"))
    first = _stored(_alike(visits.join(heads, place), classes, least), f"{folder}/first-links")
    joined = connected_components(first).withColumnsRenamed({"node": "a_id", "component": "joined"})
    joined = _stored(joined, f"{folder}/joined")
    group = lambda rows, of, name: (rows.withColumn("a_id", F.col(f"{of}.class_id")).join(joined, "a_id", "left")
                                    .withColumn(name, F.coalesce("joined", "a_id")).drop("joined", "a_id"))
    known = group(visits, "a", "group").join(group(heads, "b", "head").drop("b"), place)
    apart, every = known.where("group <> head").drop("head"), known.drop("head")
    other = lambda rows: rows.withColumnsRenamed({"a": "b", "group": "other", "home": "b_home"})
    late = apart.join(other(every), place).where("group <> other AND (home OR b_home)")
    core = F.size("core")
    own = classes.where((F.col("sets") > 1) & (core / (2 * F.col("size") - core) >= least))
    return (first.unionByName(_alike(late, classes, least))
            .unionByName(own.select(F.col("class_id").alias("src"), F.col("class_id").alias("dst"))))


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group the documents whose signature sets have a likeness of ``least`` or more.

    Returns one row per distinct set: its ``fingerprint`` and ``group_id``, the
    smallest document id that a chain of such pairs reaches.

    Null texts count as empty, and all empty texts are copies of each other.
    A null id counts as the smallest.  Repeated rows count as copies.
    """
    folder = work_folder(docs.sparkSession, "spot-signatures")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                        F.col("text").cast("string").alias("text"))
    sets = (with_signatures(texts, "text", "signatures").groupBy("signatures")
            .agg(F.min("key").alias("first"))
            .select(F.monotonically_increasing_id().alias("set_id"), "*", fingerprint("signatures").alias("fingerprint")))
    sets = _stored(sets, f"{folder}/sets")
    # so many of a set's rarest signatures must hold one of any set alike; those outside the core never do
    reach = F.size("core") + 1 - F.ceil(F.col("size") * least - 1e-9).cast("int")
    cores = _stored(_with_cores(sets).withColumn("reach", reach).where("reach > 0"), f"{folder}/cores")
    classes = cores.groupBy("core", "size", "reach").agg(F.min("set_id").alias("class_id"), F.count(F.lit(1)).alias("sets"))
    classes = _stored(classes, f"{folder}/classes")
    links = _stored(_links(classes, least, folder), f"{folder}/links")

    linked = (cores.join(classes.select("core", "size", "class_id"), ["core", "size"])
              .join(connected_components(links).withColumnRenamed("node", "class_id"), "class_id")
              .select("set_id", "component"))
    found = sets.join(linked, "set_id", "left")
    smallest = found.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("smallest"))
    group = F.coalesce("smallest", "first")
    return found.join(smallest, "component", "left").select("fingerprint", F.when(group != NO_ID, group).alias("group_id"))
