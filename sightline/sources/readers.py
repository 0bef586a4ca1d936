"""Readers for the ways tables arrive besides Parquet: semicolon-separated
text with decimal commas (spreadsheet exports and the count-table export)
and a relational database read in parallel over an id range.

Text is read with every column as a string and converted by the declared
schema afterwards, so a bad value becomes NULL instead of failing the file
or silently changing the column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_from_text(df: DataFrame, schema: T.StructType, na: str = "NA", decimal_comma: bool = True) -> DataFrame:
    """Convert string columns to ``schema``: ``na`` and empty fields are NULL,
    decimal commas are read as points, TRUE/FALSE as booleans."""
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        c = F.when(c.isNull() | (c == F.lit(na)) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)) and decimal_comma:
            c = F.replace(c, F.lit(","), F.lit("."))
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(F.upper(c) == "TRUE", F.lit(True)).when(F.upper(c) == "FALSE", F.lit(False))
        else:
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def read_semicolon_csv(spark: SparkSession, path: str, schema: T.StructType, na: str = "NA") -> DataFrame:
    """Read ``;``-separated text with a header and decimal commas into ``schema``."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.option("sep", ";").option("header", True).option("multiLine", True)
           .option("escape", '"').schema(text_schema).csv(path))
    return typed_from_text(raw, schema, na)


def read_database(spark: SparkSession, url: str, table: str, id_column: str, lower: int, upper: int,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table (or a parenthesised query) in ``partitions``
    parallel range reads over ``id_column``."""
    return spark.read.jdbc(url, table, column=id_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def read_tsv_snapshot(spark: SparkSession, path: str, schema: T.StructType, na: str = "NA") -> DataFrame:
    """Read a tab-separated snapshot typed by its declared schema: ``NA`` is
    NULL, dates may be stored as day numbers since 1970-01-01, booleans as
    0/1 or TRUE/FALSE."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.option("sep", "\t").option("header", True).schema(text_schema).csv(path)
    out = []
    for f in schema.fields:
        c = F.when(F.col(f.name).isin(na, ""), F.lit(None).cast("string")).otherwise(F.col(f.name))
        if isinstance(f.dataType, T.DateType):
            c = F.when(c.rlike(r"^-?\d+$"), F.date_from_unix_date(c.cast("int"))).otherwise(c.try_cast("date"))
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(F.upper(c).isin("1", "TRUE"), F.lit(True)).when(F.upper(c).isin("0", "FALSE"), F.lit(False))
        else:
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return raw.select(*out)


def read_layer(spark: SparkSession, path: str, wkt_column: str = "geom_wkt", fmt: str = "parquet") -> DataFrame:
    """A table of features with WKT text (Parquet or CSV with a header), with
    the parsed geometry added as ``g``; rows whose text does not parse keep
    ``g`` NULL."""
    from sightline.functions.geometry import parse_wkt

    df = spark.read.parquet(path) if fmt == "parquet" else spark.read.option("header", True).csv(path)
    return df.withColumn("g", parse_wkt(F.col(wkt_column)))
