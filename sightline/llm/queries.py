"""The corpus operators applied to the tables of one data folder.

Each function takes a session and the folder of the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import (
    centroids,
    decontamination,
    importance,
    language_model,
    packing,
    quality,
    quality_rules,
    sharding,
    simhash,
    spot_signatures,
    substring_dedup,
    token_files,
    toxicity,
)
from sightline.llm.token_ids import tokenizer_path
from sightline.session import work_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def substring_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document left after cutting 20-word runs seen earlier."""
    kept = substring_dedup.remove_repeats(_read(spark, folder, "documents"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[ \\t-\\r]+"), lambda x: x != "")
    return kept.select("document.doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, copies together."""
    dealt = sharding.assign_shards(_read(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def _held_out(parts: int, part: int) -> Column:
    """Documents kept out of learning: one in ``parts``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    labels = _read(spark, folder, "labels").where(~_held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(_read(spark, folder, "documents"), labels)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its half-edited copy, compared,
    with the group of documents that are alike."""
    docs = _read(spark, folder, "documents")
    compared = spot_signatures.compare_with_edited(docs).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.fingerprint("signatures").alias("fingerprint"),
        spot_signatures.fingerprint("edited_signatures").alias("edited_fingerprint"), "near_edited", "near_next")
    groups = spot_signatures.near_copies(docs).withColumnRenamed("fingerprint", "of")
    # null-safe, as a plain equality would filter the texts by their fingerprints before anything else
    return compared.join(groups, F.col("fingerprint").eqNullSafe(F.col("of"))).drop("of")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    labels = _read(spark, folder, "labels").where(~_held_out(4, 2)).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(_read(spark, folder, "documents"), labels)
    return scored.select("document.doc_id", "score").select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.CUT_OFF).cast("int").alias("predicted"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to files and read back."""
    target = work_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), target)
    return token_files.read_token_files(spark, target)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage, and the items they come from."""
    found = decontamination.find_benchmark(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words can be told from the words around them."""
    scored = language_model.score_documents(_read(spark, folder, "documents"))
    return scored.select("document.doc_id", "n_words", "log_likelihood", "per_word")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every usable embedding, with its distance to the cluster's centroid."""
    found = centroids.cluster_vectors(_read(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text rules and likeness to well-labelled documents, for every document."""
    docs = _read(spark, folder, "documents")
    judged = quality_rules.judge_documents(docs, _read(spark, folder, "labels").where("quality = 1"))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "log_ratio")


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark; the others have no rank."""
    drawn = importance.draw_like_target(_read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark"))
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")
