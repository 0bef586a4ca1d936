"""Declared schemas of the fieldwork source tables and a lazy loader.

Every table is read with its declared schema, so a file that drifts from
the schema fails loudly instead of silently changing column types.  Only
the columns a job selects are read: Parquet column pruning and predicate
pushdown happen in the scan because the plans are declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _B, _I, _D = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # fixed-size dimension tables
    "schemes": _schema(("scheme_id", _L), ("name", _S), ("species_group", _S),
                       ("scheme_type", _S), ("measure", _S)),
    "species": _schema(("species_id", _L), ("common_name", _S), ("scientific_name", _S),
                       ("species_group", _S)),
    "scheme_species": _schema(("scheme_id", _L), ("species_id", _L), ("is_primary", _B)),
    "zones": _schema(("zone_id", _L), ("layer", _S), ("name", _S), ("geom_wkt", _S)),
    # hand-kept counting seasons and sampling set-up, one row per scheme, protocol and brood
    "scheme_metadata": _schema(("scheme_id", _L), ("protocol", _S), ("generation", _I), ("selection", _S),
                               ("cycle_years", _I), ("visits_per_season", _I), ("start_year", _I),
                               ("priority", _S), ("season_start", _S), ("season_end", _S), ("is_active", _B)),
    # growing tables
    "persons": _schema(("person_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
                       ("city", _S), ("postal_code", _S), ("outside_account", _S),
                       ("is_staff", _B)),
    "sites": _schema(("site_id", _L), ("scheme_id", _L), ("name", _S), ("parent_id", _L),
                     ("is_active", _B), ("is_sample", _B), ("claimant_id", _L), ("region", _S),
                     ("geom_wkt", _S), ("created", _TS), ("updated", _TS)),
    "site_backups": _schema(("site_id", _L), ("person_id", _L), ("interested", _B),
                            ("updated", _TS)),
    "visits": _schema(("visit_id", _L), ("scheme_id", _L), ("site_id", _L), ("protocol", _S),
                      ("person_id", _L), ("start_date", _DATE), ("end_date", _DATE),
                      ("start_time", _S), ("end_time", _S), ("status", _I),
                      ("validation_status", _I), ("for_targets", _B), ("for_analysis", _B),
                      ("notes", _S), ("source", _S), ("created", _TS), ("updated", _TS),
                      ("track_wkt", _S), ("co_observer_ids", T.ArrayType(_L, True))),
    "samples": _schema(("sample_id", _L), ("visit_id", _L), ("site_id", _L),
                       ("not_counted", _B), ("is_complete", _B), ("notes", _S),
                       ("x", _D), ("y", _D)),
    "observations": _schema(("observation_id", _L), ("sample_id", _L), ("species_id", _L),
                            ("activity", _S), ("life_stage", _S), ("sex", _S),
                            ("number_min", _L), ("number_max", _L), ("count_type", _S),
                            ("abundance_code", _S), ("validation_status", _I), ("notes", _S),
                            ("x", _D), ("y", _D)),
    "visit_values": _schema(("visit_id", _L), ("attribute_id", _L), ("attribute", _S),
                            ("value", _S), ("unit", _S)),
    # planned fieldwork, outlines and field notes; ``kind`` says what a row is
    "work_plans": _schema(("plan_id", _L), ("kind", _S), ("parent_id", _L), ("scheme_id", _L), ("site_id", _L),
                          ("protocol", _S), ("name", _S), ("start_date", _DATE), ("end_date", _DATE),
                          ("year", _I), ("cycle_years", _I), ("target", _S), ("unit", _S), ("cycle_target", _S)),
    "outlines": _schema(("outline_id", _L), ("kind", _S), ("scheme_id", _L), ("name", _S), ("parcel_id", _L),
                        ("survey_date", _DATE), ("n_observers", _I), ("crop", _S), ("stated_ha", _D),
                        ("geom_wkt", _S)),
    "field_values": _schema(("kind", _S), ("site_id", _L), ("sample_id", _L), ("observation_id", _L),
                            ("attribute_id", _L), ("attribute", _S), ("value", _S), ("unit", _S),
                            ("created", _TS)),
    # one outside delivery, all text
    "sightings": _schema(("record_id", _S), ("scheme", _S), ("common_name", _S),
                         ("scientific_name", _S), ("date_text", _S), ("x_text", _S),
                         ("y_text", _S), ("count_text", _S), ("abundance_code", _S),
                         ("observer", _S), ("status", _S), ("notes", _S),
                         ("delivered", _TS)),
}

#: Tables whose size does not grow with the data; broadcasting them is safe.
FIXED_SIZE = frozenset({"schemes", "species", "scheme_species", "zones", "scheme_metadata"})


class SourceTables:
    """Lazy access to the source tables stored as ``<root>/<name>.parquet``.

    ``tables.visits`` returns a DataFrame; nothing is read until an action
    runs.  Tables can be replaced (for example by a filtered or streamed
    version) with ``with_table``.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name!r} and no root folder to read it from")
            self._frames[name] = (
                self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/{name}.parquet")
            )
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "SourceTables":
        """A copy in which ``name`` is served by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return SourceTables(self.spark, self.root, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_tables(spark: SparkSession, root: str) -> SourceTables:
    """Source tables stored as Parquet files below ``root``."""
    return SourceTables(spark, root)


def from_frames(spark: SparkSession, **frames: DataFrame) -> SourceTables:
    """Source tables served by in-memory DataFrames (for tests and streams)."""
    return SourceTables(spark, None, frames)
