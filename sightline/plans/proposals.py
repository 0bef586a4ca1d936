"""New sites for places where sightings lie close together outside all sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.graph import connected_components
from sightline.plans import deliveries
from sightline.session import work_folder
from sightline.sources.tables import SourceTables


def _between_cells(points: DataFrame, groups: DataFrame, max_gap: float) -> DataFrame:
    """Pairs ``(src, dst)`` of cell groups with a point each at most ``max_gap`` apart.

    ``points`` may be a few of the cells' points; ``groups`` gives each cell's
    group so far, and cells of one group are not compared again.  Each cell asks
    half of its neighbours, and is asked by the others.  The pairs are stored.
    """
    known = points.join(groups, "cell")
    steps = F.array(*(F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)))
    asked = known.select("scheme_id", "group", "x", "y", F.explode(steps).alias("step"), "cell_x", "cell_y").select(
        "scheme_id", F.col("group").alias("src"), F.col("x").alias("ax"), F.col("y").alias("ay"),
        (F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"))
    near = F.hypot(F.col("ax") - F.col("x"), F.col("ay") - F.col("y")) <= max_gap
    return (asked.join(known.withColumnRenamed("group", "dst"), ["scheme_id", "cell_x", "cell_y"])
            .where((F.col("src") != F.col("dst")) & near)
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint())


def close_groups(points: DataFrame, max_gap: float) -> DataFrame:
    """Add ``group`` to distinct ``points(scheme_id, x, y)``: points of a scheme that
    steps of at most ``max_gap`` connect share one.

    Points in one grid cell are always that close, so only cells are linked:
    first by their outermost points, then, where that left neighbours apart,
    by all their points.
    """
    spark, folder = points.sparkSession, work_folder(points.sparkSession, "close-groups")
    side = max_gap / 1.4143  # the diagonal is just below max_gap
    placed = points.withColumns({"cell_x": F.floor(F.col("x") / side), "cell_y": F.floor(F.col("y") / side)})
    cells = placed.select("scheme_id", "cell_x", "cell_y").distinct().withColumn("cell", F.monotonically_increasing_id())
    cells.write.parquet(f"{folder}/cells")
    cells = spark.read.schema(cells.schema).parquet(f"{folder}/cells")
    placed = placed.join(cells, ["scheme_id", "cell_x", "cell_y"])
    outer = placed.groupBy("scheme_id", "cell_x", "cell_y", "cell").agg(F.array_distinct(F.array(*(
        end(F.struct(*order)).getField("at") for end in (F.min, F.max) for order in (
            (F.col("x"), F.struct("x", "y").alias("at")), (F.col("y"), F.struct("x", "y").alias("at")))))).alias("ends"))
    outer = outer.select("scheme_id", "cell_x", "cell_y", "cell", F.explode("ends").alias("at")).select("*", "at.x", "at.y")
    groups = cells.select("cell", F.col("cell").alias("group"))
    for compared in (outer, placed):
        joined = connected_components(_between_cells(compared, groups, max_gap))
        groups = groups.join(joined.withColumnRenamed("node", "group"), "group", "left").select(
            "cell", F.coalesce("component", "group").alias("group"))
    return placed.join(groups, "cell").select("scheme_id", "x", "y", "group")


def site_proposals(t: SourceTables, max_gap: float = 100.0, min_points: int = 5) -> DataFrame:
    """Groups of sightings outside every existing and proposed site of their
    scheme, with their extent, where at least ``min_points`` positions lie close together."""
    unusable = (F.col("status_class") == "rejected") | F.coalesce(F.col("count") == 0, F.lit(False))
    path = f"{work_folder(t.spark, 'site-proposals')}/outside"
    deliveries.sightings_outside_sites(t, keep=("status_class", "count")).where(
        F.col("proposed_site_id").isNull() & ~unusable).select("scheme_id", "date", "x", "y").write.parquet(path)
    rows = t.spark.read.schema("scheme_id bigint, date date, x double, y double").parquet(path)
    grouped = close_groups(rows.select("scheme_id", "x", "y").distinct(), max_gap)
    return (rows.groupBy("scheme_id", "x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
            .join(grouped, ["scheme_id", "x", "y"]).groupBy("scheme_id", "group")
            .agg(F.count(F.lit(1)).alias("n_points"), F.sum("n").alias("n_sightings"), F.min("first").alias("first_date"),
                 F.max("last").alias("last_date"), F.min("x").alias("x_min"), F.min("y").alias("y_min"),
                 F.max("x").alias("x_max"), F.max("y").alias("y_max"))
            .where(F.col("n_points") >= min_points).drop("group"))
