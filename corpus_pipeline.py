"""Prepare a document table for language-model training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, word runs
seen earlier in the corpus are cut, documents that hold benchmark passages go,
and what is left is packed into training sequences.

``run(spark, folder)`` applies all stages to the folder's documents.  Between
stages the rows are stored in the session's shared checkpoint folder, so a
lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import decontamination, packing, simhash, substring_dedup, toxicity
from sightline.llm.token_ids import tokenizer_path
from sightline.session import work_folder

#: Word runs of this length that occur earlier are cut.
REPEAT_WORDS = 20
#: So many consecutive words of a benchmark item make a passage.
PASSAGE_WORDS = 10
SEQUENCE_TOKENS = 2048


def _as_documents(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Bring ``text`` and the packed ``document`` columns back to the given columns."""
    return rows.select(*(F.col("text") if name == "text" else F.col(f"document.`{name}`").alias(name) for name in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity, learnt from the folder's labels, lies below the cut-off."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, labels)
    return _as_documents(scored.where(F.col("score") < toxicity.CUT_OFF), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the word runs that occur earlier; ``n_chars`` follows the text."""
    cut = _as_documents(substring_dedup.remove_repeats(docs, REPEAT_WORDS), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    found = decontamination.find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), PASSAGE_WORDS)
    return _as_documents(found.where(F.col("n_hit") == 0), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``STAGES`` to the folder's documents; returns the packed pieces."""
    target = work_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
