"""K-means jobs over the point and seed-centroid tables, and over document embeddings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions import is_valid_vector
from sparkmine.operators import kmeans as ops
from sparkmine.runtime import StepStore, literal_table, matching_store, run_folder
from sparkmine.sources.tables import read_table, stored
from sparkmine.sources.vectors import parse_points, parse_seed_centroids

WIDTH = 8
ITERATIONS = 20


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_points(read_table(spark, tables_dir, "points"), WIDTH).rows


def _seeds(spark: SparkSession, tables_dir: str, centroid_set: str) -> ops.Centroids:
    return ops.centroids_of(parse_seed_centroids(read_table(spark, tables_dir, "start_centroids"), centroid_set, WIDTH))


def point_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated points ``point_id, features``; they and the quarantined rows are written."""
    return stored(parse_points(read_table(spark, tables_dir, "points"), WIDTH), "points")


def seed_centroids(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    """The seed set ``cluster, center`` (fails when a centre is malformed)."""
    return parse_seed_centroids(read_table(spark, tables_dir, "start_centroids"), centroid_set, WIDTH)


def assign_clusters(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    return ops.assign_clusters(_points(spark, tables_dir), _seeds(spark, tables_dir, centroid_set))


def update_centroids(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    return ops.update_centroids(_points(spark, tables_dir), _seeds(spark, tables_dir, centroid_set))


def clustering_cost(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    """One row ``n_points, cost``: total squared distance to the nearest seed."""
    a = ops.assign_clusters(_points(spark, tables_dir), _seeds(spark, tables_dir, centroid_set))
    return a.agg(
        F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("cost")
    )


def _run(spark, tables_dir, centroid_set="random", decimals=None, out_dir=None, write_assignments=False):
    root = run_folder(spark, "kmeans", out_dir)
    store = StepStore(spark, f"{root}/state")
    return ops.kmeans(
        _points(spark, tables_dir), _seeds(spark, tables_dir, centroid_set), ITERATIONS, store, decimals, write_assignments
    ), root


def _state(raw_points: DataFrame, seeds: DataFrame, out_dir: str, iterations: int, decimals: int | None) -> StepStore:
    """The finished iterations of this very run under ``out_dir``."""
    start = sorted(ops.centroids_of(seeds).items())
    return matching_store(out_dir, raw_points.select("point_id", "features"), start=start, iterations=iterations, decimals=decimals)


def run_kmeans(
    raw_points: DataFrame,
    seeds: DataFrame,
    out_dir: str,
    iterations: int = ITERATIONS,
    centroid_decimals: int | None = None,
) -> DataFrame:
    """The whole k-means job.

    Quarantines invalid point rows (``<out_dir>/quarantine``), runs the Lloyd
    iterations with each iteration's assignments under ``<out_dir>/state``
    (a stopped run resumes there with the same result), and writes the cost
    history (``<out_dir>/history``) and final centroids (``<out_dir>/centroids``).
    ``seeds`` is a ``cluster, center`` table.  Returns ``iteration, cost, n_clusters``.
    """
    spark = raw_points.sparkSession
    width = len(seeds.first()["center"])
    parsed = parse_points(raw_points, width)
    parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    result = ops.kmeans(
        parsed.rows, ops.centroids_of(seeds), iterations, _state(raw_points, seeds, out_dir, iterations, centroid_decimals), centroid_decimals, True
    )
    ops.history_table(spark, result).write.mode("overwrite").parquet(f"{out_dir}/history")
    ops.centroid_table(spark, result).write.mode("overwrite").parquet(f"{out_dir}/centroids")
    return spark.read.parquet(f"{out_dir}/history")


def kmeans_clustering(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    seeds = seed_centroids(spark, tables_dir, centroid_set)
    return run_kmeans(read_table(spark, tables_dir, "points"), seeds, run_folder(spark, "kmeans-job"))


def kmeans_final_centroids(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    """``cluster, center, size`` after 20 iterations, as written to the run folder."""
    out = run_folder(spark, "kmeans-centroids")
    run_kmeans(read_table(spark, tables_dir, "points"), seed_centroids(spark, tables_dir, centroid_set), out)
    return spark.read.parquet(f"{out}/centroids")


def kmeans_silhouettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``centroid_set, cluster, size, silhouette`` of the last clusters from every seed set."""
    sets = [r[0] for r in read_table(spark, tables_dir, "start_centroids").select("centroid_set").distinct().collect()]
    points = _points(spark, tables_dir).persist()
    # The last assignment uses the centroids that the iterations before it leave.
    runs = ops.kmeans_many(points, {name: _seeds(spark, tables_dir, name) for name in sets}, ITERATIONS - 1)
    found = [
        ops.silhouettes(ops.with_nearest(points, runs[name].centroids)).select(F.lit(name).alias("centroid_set"), "*")
        for name in sorted(sets) if runs[name].centroids
    ]
    if not found:
        return literal_table(spark, [], "centroid_set string, cluster int, size long, silhouette double")
    return reduce(DataFrame.unionByName, found)


def kmeans_cluster_history(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    result, _ = _run(spark, tables_dir, centroid_set)
    return ops.cluster_history_table(spark, result)


def kmeans_rounded_history(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    """Cost history when centroids are rounded to 2 decimals (half to even) after every update."""
    result, _ = _run(spark, tables_dir, centroid_set, decimals=2)
    return ops.history_table(spark, result)


def kmeans_seed_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``centroid_set, iteration, cost, n_clusters`` for every seed set in the table."""
    sets = [r[0] for r in read_table(spark, tables_dir, "start_centroids").select("centroid_set").distinct().collect()]
    seeds = {name: _seeds(spark, tables_dir, name) for name in sorted(sets)}
    results = ops.kmeans_many(_points(spark, tables_dir), seeds, ITERATIONS)
    rows = [(name, it, cost, n) for name in sorted(results) for it, cost, n in results[name].costs()]
    return literal_table(spark, rows, "centroid_set string, iteration int, cost double, n_clusters int")


def embedding_points(embeddings: DataFrame, width: int = 64) -> DataFrame:
    """Embedding rows with ``width`` finite values as points ``point_id, features`` (doubles)."""
    return embeddings.select(
        F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("features")
    ).filter(is_valid_vector("features", width))


def embedding_kmeans(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """K-means over document embeddings seeded with the ``k`` valid vectors of lowest id."""
    points = embedding_points(read_table(spark, tables_dir, "embeddings"))
    first = points.orderBy("point_id").limit(k).collect()
    seeds = {i: list(r["features"]) for i, r in enumerate(first)}
    store = StepStore(spark, run_folder(spark, "embedding-kmeans"))
    return ops.history_table(spark, ops.kmeans(points, seeds, ITERATIONS, store))


def _two_decimals(col):
    """Space-separated numbers with at most two decimals (trailing zeros dropped)."""
    return F.array_join(
        F.transform(col, lambda x: F.regexp_replace(F.regexp_replace(F.format_number(F.bround(x, 2), 2), ",", ""), "\\.?0+$", "")),
        " ",
    )


def run_write_kmeans_results(raw_points: DataFrame, seeds: DataFrame, out_dir: str) -> DataFrame:
    """Run k-means and write it as plain text.

    ``<out_dir>/iterations/iteration=i/``: ``centroid<TAB>point`` lines, vectors
    as space-separated numbers with at most 2 decimals; ``<out_dir>/centroids``:
    one final centroid per line; ``<out_dir>/cost``: ``Iteration: i Cost: c``.
    Returns the cost lines.
    """
    spark = raw_points.sparkSession
    run_kmeans(raw_points, seeds, f"{out_dir}/run")
    state = _state(raw_points, seeds, f"{out_dir}/run", ITERATIONS, None)
    hist = state.history()
    centers = hist.select("iteration", "cluster", "next_center")
    # The centroid used in iteration i is the seed for i = 0, else the update of iteration i - 1.
    used = ops.centroids_of(seeds)
    used_tab = literal_table(spark, [(0, c, v) for c, v in used.items()], "iteration int, cluster int, center array<double>")
    used_tab = used_tab.unionByName(
        centers.select((F.col("iteration") + 1).alias("iteration"), "cluster", F.col("next_center").alias("center"))
    )
    assigned = spark.read.parquet(f"{state.root}/assignments")
    points = parse_points(raw_points, len(next(iter(used.values())))).rows
    lines = (
        assigned.withColumn("iteration", F.col("step").cast("int"))
        .join(points, "point_id")
        .join(used_tab, ["iteration", "cluster"])
        .select("iteration", F.concat(_two_decimals(F.col("center")), F.lit("\t"), _two_decimals(F.col("features"))).alias("value"))
    )
    lines.write.mode("overwrite").partitionBy("iteration").text(f"{out_dir}/iterations")
    final = spark.read.parquet(f"{out_dir}/run/centroids")
    final.select(_two_decimals(F.col("center")).alias("value")).coalesce(1).write.mode("overwrite").text(f"{out_dir}/centroids")
    cost = spark.read.parquet(f"{out_dir}/run/history").select(
        "iteration", F.format_string("Iteration: %d Cost: %s", F.col("iteration"), F.col("cost")).alias("value")
    )
    cost.orderBy("iteration").select("value").coalesce(1).write.mode("overwrite").text(f"{out_dir}/cost")
    return spark.read.text(f"{out_dir}/cost")


def write_kmeans_results(spark: SparkSession, tables_dir: str, centroid_set: str = "random") -> DataFrame:
    return run_write_kmeans_results(
        read_table(spark, tables_dir, "points"), seed_centroids(spark, tables_dir, centroid_set), run_folder(spark, "kmeans-text")
    )
