"""Compare a Spark DataFrame with the rows of a DuckDB query as multisets.

Floating-point values are compared to seven significant digits, NaN counts
as NULL and column order must match.
"""

from __future__ import annotations

import collections
import datetime
import decimal
import math

import duckdb

SOURCE_TABLES = ("schemes", "species", "scheme_species", "zones", "persons", "sites", "site_backups",
                 "visits", "samples", "observations", "visit_values", "sightings", "scheme_metadata", "work_plans", "outlines", "field_values")


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.7g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.7g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def differences(df, con, sql: str, show: int = 5) -> list[str]:
    """Human-readable differences between ``df`` and ``sql``; empty when equal."""
    spark_rows = collections.Counter(tuple(norm(x) for x in r) for r in df.collect())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = collections.Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    if df.columns != cols:
        return [f"columns differ: {df.columns} vs {cols}"]
    if spark_rows == duck_rows:
        return []
    extra = list((spark_rows - duck_rows).elements())
    missing = list((duck_rows - spark_rows).elements())
    out = [f"{len(extra)} rows only in Spark, {len(missing)} only in SQL"]
    out += [f"  spark: {r}" for r in extra[:show]]
    out += [f"  sql:   {r}" for r in missing[:show]]
    return out
