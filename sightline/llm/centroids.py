"""Cluster embedding vectors around centroids, in whole numbers.

Vectors are scaled to integers first, so that distances, sums and centroids
are exact: every run gives the same clusters, however the rows are dealt out.
Distances to the centroids are Spark expressions over the vector and literal
arrays, and a round of training is one grouped sum with a row per centroid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.session import work_folder

#: Components beyond this size count as this size, so that squared distances fit in a long.
LARGEST = 2 ** 27

Centroid = tuple[int, ...]


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``(vec_id, vector, norm)`` with ``floor(scale * x)`` for every component ``x``, and the vector's squared length.

    Vectors that are null, have not exactly ``size`` components, or hold a
    null or a number that is not finite are left out.
    """
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN counts as larger than infinity
    whole = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("long")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("found"))
            .where((F.size("found") == size) & F.forall("found", finite))
            .select("vec_id", F.transform("found", whole).alias("vector"))
            .withColumn("norm", F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[Centroid]:
    """The vectors with the ``k`` smallest hashes of ``seed`` and id, in that order.

    Ids that are missing hash as empty text; equal hashes go by the vector.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [tuple(row.vector) for row in vectors.orderBy(drawn, "vector").limit(k).collect()]


def nearest(centroids: list[Centroid]) -> Column:
    """``(distance, cluster)`` of the centroid nearest to ``vector`` by squared distance; ties go to the smaller number.

    Uses ``norm``, the vector's squared length, so that a component costs one product per centroid.
    """
    def distance(centroid: Centroid) -> Column:
        literal = F.split(F.lit(" ".join(str(-2 * c) for c in centroid)), " ").cast("array<long>")
        start = F.col("norm") + F.lit(sum(c * c for c in centroid)).cast("long")
        return F.aggregate(F.zip_with("vector", literal, lambda x, c: x * c), start, lambda a, x: a + x)
    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids))))


def moved(vectors: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    columns = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    sums = (vectors.select("vector", nearest(centroids)["cluster"].alias("cluster"))
            .groupBy("cluster").agg(F.count(F.lit(1)), *columns).collect())  # one row per centroid
    means = {cluster: tuple(total // count for total in totals) for cluster, count, *totals in sums}
    return [means.get(i, centroid) for i, centroid in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, k: int = 8, size: int = 64, scale: int = 1024, rounds: int = 10,
                    seed: int = 3) -> DataFrame:
    """Assign every vector of ``vectors(vec_id, embedding)`` to one of ``k`` clusters.

    Starts from ``k`` vectors drawn by a hash of their ids and moves each
    centroid ``rounds`` times to the floored mean of its vectors.  Returns
    ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors) and ``centroid``.

    Unusable vectors (see ``whole_vectors``) get no row, and an empty table
    gives an empty one.  Rows that repeat or lack an id each count and get a
    row.  With fewer than ``k`` vectors there are as many clusters.  Other
    columns are ignored.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "centroids")
    whole_vectors(vectors, size, scale).write.parquet(f"{folder}/vectors")
    stored = spark.read.schema("vec_id long, vector array<long>, norm long").parquet(f"{folder}/vectors")
    centroids = first_centroids(stored, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(stored, centroids)
    best = nearest(centroids or [(0,) * size])
    stored.select("vec_id", best.alias("best")).select("vec_id", "best.*").write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema("vec_id long, distance long, cluster int").parquet(f"{folder}/assigned")
    clusters = spark.createDataFrame(list(enumerate(map(list, centroids))), "cluster int, centroid array<long>")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance")).scalar()
    about = clusters.join(sums, "cluster").withColumn("inertia", total)
    return assigned.join(F.broadcast(about), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
