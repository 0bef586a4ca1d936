"""Wrongly decoded letters in delivered texts and site names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.encoding import repair_encoding
from sightline.sources.tables import SourceTables

SIGHTING_TEXTS = ("scheme", "common_name", "scientific_name", "observer", "notes")


def text_repairs(t: SourceTables) -> DataFrame:
    """Every distinct text that a repair changes, with the result and its number of rows."""
    texts = [t.sightings.select(F.lit(f"sightings.{c}").alias("source"), F.col(c).alias("text")) for c in SIGHTING_TEXTS]
    texts.append(t.sites.select(F.lit("sites.name").alias("source"), F.col("name").alias("text")))
    distinct = reduce(DataFrame.unionByName, texts).groupBy("source", "text").agg(F.count(F.lit(1)).alias("n_rows"))
    return distinct.select("source", "text", repair_encoding(F.col("text")).alias("repaired"), "n_rows").where("text <> repaired")


def repaired_sightings(t: SourceTables) -> DataFrame:
    """The delivered rows with repaired texts."""
    return t.sightings.withColumns({c: repair_encoding(F.col(c)) for c in SIGHTING_TEXTS})
