"""Lloyd's k-means from supplied seed centroids.

Centroids are model-sized (``k`` rows of ``d`` doubles), so they travel to the
executors as a literal array inside the plan and come back to the driver as
``k`` rows of sums after each pass; points never leave the cluster.  Each
iteration is one aggregation over the stored points: assign every point to
its nearest centroid (squared Euclidean distance, lowest cluster id on exact
ties) and sum size, cost and coordinates per cluster, pre-aggregated map-side.
A centroid that receives no point is dropped for good, so ``k`` can shrink.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sparkmine.functions import sq_dist
from sparkmine.functions.columns import UNROLL_MAX_TERMS
from sparkmine.runtime import StepStore, literal_table, reused

Centroids = dict[int, list[float]]



def centroids_of(df: DataFrame) -> Centroids:
    """Collect a model-sized centroid table ``cluster, center`` to the driver."""
    return {int(r["cluster"]): [float(x) for x in r["center"]] for r in df.collect()}


def with_nearest(df: DataFrame, centroids: Centroids, features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centroid, lowest id on ties) and ``sq_dist`` to ``df``.

    For model-sized ``k * d`` each distance is plain arithmetic in its own
    column, so it compiles into whole-stage generated code (array functions
    with lambdas are interpreted per element).  The centroid numbers sit in
    one array literal read through an index the optimizer cannot fold, so
    every iteration reuses the compiled code.  The smallest distance is taken
    with ``least`` and the first centroid in id order that attains it wins.
    Wider models fall back to array functions.
    """
    ids = sorted(centroids)
    width = len(centroids[ids[0]]) if ids else 0
    if not ids or len(ids) * width > UNROLL_MAX_TERMS:
        return df.withColumn("_near", _nearest_array(centroids, features)).withColumns(
            {"cluster": F.col("_near.cluster"), "sq_dist": F.col("_near.sq_dist")}
        ).drop("_near")
    # Written as SQL text: one parse instead of hundreds of expression-building calls.
    flat = ", ".join(f"{float(x)!r}D" for c in ids for x in centroids[c])
    staged = df.selectExpr("*", f"array({flat}) AS _c", f"size({features}) * 0 AS _z")
    dists = [
        " + ".join(
            f"(get({features}, {j}) - get(_c, _z + {i * width + j})) * (get({features}, {j}) - get(_c, _z + {i * width + j}))"
            for j in range(width)
        )
        + f" AS _d{i}"
        for i in range(len(ids))
    ]
    staged = staged.selectExpr("*", *dists)
    names = [f"_d{i}" for i in range(len(ids))]
    best = f"least({', '.join(names)})" if len(names) > 1 else names[0]
    staged = staged.selectExpr("*", f"{best} AS sq_dist")
    pick = "CASE " + " ".join(f"WHEN {n} = sq_dist THEN {c}" for n, c in zip(names, ids)) + " END"
    return staged.selectExpr("*", f"CAST({pick} AS INT) AS cluster").drop("_c", "_z", *names)


def _nearest_array(centroids: Centroids, features: str = "features") -> Column:
    """struct(sq_dist, cluster) of the nearest centroid using array functions (any width)."""
    cents = F.array(
        *[
            F.struct(F.lit(c).alias("cluster"), F.array(*[F.lit(float(x)) for x in centroids[c]]).alias("center"))
            for c in sorted(centroids)
        ]
    )
    return F.array_min(
        F.transform(
            cents, lambda c: F.struct(sq_dist(features, c["center"]).alias("sq_dist"), c["cluster"].alias("cluster"))
        )
    )


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """``point_id, cluster, sq_dist`` for every point (``point_id, features``)."""
    return with_nearest(points.select("point_id", "features"), centroids).select("point_id", "cluster", "sq_dist")


def _cluster_sums(assigned: DataFrame, width: int) -> dict[int, tuple[int, float, list[float]]]:
    sums = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("sq_dist").alias("cost"),
        *[F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(width)],
    )
    return {
        int(r["cluster"]): (int(r["size"]), float(r["cost"]), [float(r[f"s{j}"]) for j in range(width)])
        for r in sums.collect()
    }


def update_centroids(points: DataFrame, centroids: Centroids) -> DataFrame:
    """One update: ``cluster, center, size`` for every centroid that receives a point."""
    width = len(next(iter(centroids.values())))
    assigned = with_nearest(points.select("features"), centroids)
    sums = _cluster_sums(assigned, width)
    rows = [(c, [s / n for s in vec], n) for c, (n, _, vec) in sorted(sums.items())]
    return literal_table(points.sparkSession, rows, "cluster int, center array<double>, size long")


def silhouettes(assigned: DataFrame) -> DataFrame:
    """``cluster, size, silhouette``: mean silhouette of each cluster of ``features, cluster``, over all points.

    Distances are squared Euclidean, so the mean distance from a point to a
    whole cluster is its distance to the cluster's mean plus the cluster's mean
    distance to it.  Three scans give the exact value, no pair of points meets.
    A point alone in its cluster, or without another cluster, counts 0.
    """
    first = assigned.first()
    if first is None:
        return assigned.select("cluster", F.lit(0).cast("long").alias("size"), F.lit(0.0).alias("silhouette"))
    sums = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col("features")[j]).alias(f"m{j}") for j in range(len(first["features"]))]
    ).collect()
    means = {r["cluster"]: (r["n"], F.array(*[F.lit(x) for x in r[2:]])) for r in sums}
    center = F.element_at(F.create_map(*[x for c, (_, m) in means.items() for x in (F.lit(c), m)]), F.col("cluster"))
    spread = dict(assigned.groupBy("cluster").agg(F.avg(sq_dist("features", center))).collect())
    clusters = F.array(*[
        F.struct(F.lit(c).alias("cluster"), F.lit(n).cast("double").alias("n"), m.alias("center"), F.lit(spread[c]).alias("spread"))
        for c, (n, m) in means.items()
    ])
    far = F.transform(clusters, lambda c: F.struct(
        c["cluster"].alias("cluster"), c["n"].alias("n"), (sq_dist("features", c["center"]) + c["spread"]).alias("d")
    ))
    own = F.filter("far", lambda c: c["cluster"] == F.col("cluster"))[0]
    placed = assigned.select("cluster", far.alias("far")).select(
        "cluster",
        F.try_divide(own["d"] * own["n"], own["n"] - 1).alias("a"),
        F.array_min(F.transform(F.filter("far", lambda c: c["cluster"] != F.col("cluster")), lambda c: c["d"])).alias("b"),
    )
    s = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.greatest("a", "b"))), F.lit(0.0))
    return placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.avg(s).alias("silhouette"))


def round_half_even(x: float, decimals: int) -> float:
    """Round the shortest decimal form of ``x`` half to even (2.675 -> 2.68)."""
    q = Decimal(1).scaleb(-decimals)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_EVEN))


@dataclass
class KMeansResult:
    """Per-iteration history and the centroids left after the last update."""

    history: list[tuple[int, int, int, float]] = field(default_factory=list)  # (iteration, cluster, size, cost)
    centroids: Centroids = field(default_factory=dict)
    sizes: dict[int, int] = field(default_factory=dict)  # sizes in the last assignment
    in_use: dict[int, int] = field(default_factory=dict)  # centroids used by each iteration

    def costs(self) -> list[tuple[int, float, int]]:
        """(iteration, total cost, centroids in use) per iteration."""
        by_it: dict[int, list] = {}
        for it, _, size, cost in self.history:
            by_it.setdefault(it, []).append(cost)
        return [(it, float(sum(c)), self.in_use.get(it, len(c))) for it, c in sorted(by_it.items())]


def kmeans(
    points: DataFrame,
    seeds: Centroids,
    iterations: int = 20,
    store: StepStore | None = None,
    centroid_decimals: int | None = None,
    write_assignments: bool = False,
) -> KMeansResult:
    """Run ``iterations`` Lloyd steps from ``seeds`` over ``points`` (``point_id, features``).

    Iteration ``i`` assigns with the current centroids and reports its cost
    before the update.  With ``centroid_decimals`` every new centroid is
    rounded half to even.  With a ``store`` the points are stored once, each
    iteration's centroids and history rows are recorded there (so a stopped
    run resumes at its last finished iteration), and with
    ``write_assignments`` each iteration's assignments are written as well.
    """
    result = KMeansResult(centroids={c: list(v) for c, v in seeds.items()})
    if not seeds:
        return result
    width = len(next(iter(seeds.values())))
    spark = points.sparkSession
    start = 0
    if store is not None:
        done = store.last_finished()
        if done is None:
            points = store.save("points", 0, points.select("point_id", "features"))
        else:
            points = store.load("points", 0)
            hist = store.history().collect()
            result.history = sorted(
                (int(r["iteration"]), int(r["cluster"]), int(r["size"]), float(r["cost"])) for r in hist
            )
            last = [r for r in hist if r["iteration"] == done]
            result.centroids = {int(r["cluster"]): list(r["next_center"]) for r in last}
            result.sizes = {int(r["cluster"]): int(r["size"]) for r in last}
            result.in_use = {int(r["iteration"]): int(r["in_use"]) for r in hist}
            start = done + 1
    for it in range(start, iterations):
        cents = result.centroids
        result.in_use[it] = len(cents)
        assigned = with_nearest(points.select("point_id", "features"), cents)
        if store is not None and write_assignments:
            # Assign once: the cached assignment feeds both the sums and the written table.
            assigned = assigned.persist(StorageLevel.MEMORY_AND_DISK)
            sums = _cluster_sums(assigned, width)
            store.save("assignments", it, assigned.select("point_id", "cluster", "sq_dist"))
            assigned.unpersist()
        else:
            sums = _cluster_sums(assigned, width)
        new = {}
        for c, (n, cost, vec) in sorted(sums.items()):
            center = [s / n for s in vec]
            if centroid_decimals is not None:
                center = [round_half_even(x, centroid_decimals) for x in center]
            new[c] = center
            result.history.append((it, c, n, cost))
        result.centroids = new
        result.sizes = {c: n for c, (n, _, _) in sums.items()}
        if store is not None:
            rows = [(it, c, sums[c][0], sums[c][1], new[c], len(cents)) for c in sorted(new)]
            store.finish(
                it,
                literal_table(
                    spark, rows, "iteration int, cluster int, size long, cost double, next_center array<double>, in_use int"
                ),
            )
    return result


def _sql_doubles(values: list[float]) -> str:
    return "array(" + ", ".join("CAST('NaN' AS DOUBLE)" if v != v else f"{float(v)!r}D" for v in values) + ")"


def kmeans_many(points: DataFrame, seeds: dict[str, Centroids], iterations: int = 20) -> dict[str, KMeansResult]:
    """Several k-means runs over the same points, one aggregation per iteration for all of them.

    Points are replicated once per run and the run index is part of the
    grouping key, like a parameter grid.  Each run's centroids are padded to
    the largest ``k`` with NaN coordinates, which never win the minimum.
    """
    names = sorted(seeds)
    results = {n: KMeansResult(centroids={c: list(v) for c, v in seeds[n].items()}) for n in names}
    if not names or not any(seeds.values()):
        return results
    width = len(next(v for n in names for v in seeds[n].values()))
    base = points.select("features").withColumn("run", F.explode(F.array(*[F.lit(i) for i in range(len(names))])))
    base = reused(base)
    for it in range(iterations):
        kmax = max(len(results[n].centroids) for n in names)
        ids, flats = [], []
        for n in names:
            cs = sorted(results[n].centroids)
            ids.append(cs + [-1] * (kmax - len(cs)))
            flat = [x for c in cs for x in results[n].centroids[c]]
            flats.append(flat + [float("nan")] * (width * (kmax - len(cs))))
        staged = base.selectExpr(
            "*",
            f"element_at(array({', '.join(_sql_doubles(f) for f in flats)}), run + 1) AS _c",
            f"element_at(array({', '.join('array(' + ', '.join(str(i) for i in row) + ')' for row in ids)}), run + 1) AS _ids",
            "size(features) * 0 AS _z",
        )
        dnames = [f"_d{i}" for i in range(kmax)]
        staged = staged.selectExpr(
            "*",
            *[
                " + ".join(
                    f"(get(features, {j}) - get(_c, _z + {i * width + j})) * (get(features, {j}) - get(_c, _z + {i * width + j}))"
                    for j in range(width)
                )
                + f" AS {d}"
                for i, d in enumerate(dnames)
            ],
        )
        best = f"least({', '.join(dnames)})" if kmax > 1 else dnames[0]
        staged = staged.selectExpr("*", f"{best} AS sq_dist")
        pos = "CASE " + " ".join(f"WHEN {d} = sq_dist THEN {i}" for i, d in enumerate(dnames)) + " END"
        assigned = staged.selectExpr("run", "features", "sq_dist", f"CAST(get(_ids, {pos}) AS INT) AS cluster")
        sums = assigned.groupBy("run", "cluster").agg(
            F.count(F.lit(1)).alias("size"),
            F.sum("sq_dist").alias("cost"),
            *[F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(width)],
        ).collect()
        by_run: dict[int, dict] = {}
        for r in sums:
            by_run.setdefault(int(r["run"]), {})[int(r["cluster"])] = (
                int(r["size"]), float(r["cost"]), [float(r[f"s{j}"]) for j in range(width)]
            )
        for i, n in enumerate(names):
            res = results[n]
            res.in_use[it] = len(res.centroids)
            got = by_run.get(i, {})
            res.centroids = {c: [v / size for v in vec] for c, (size, _, vec) in sorted(got.items())}
            res.sizes = {c: size for c, (size, _, _) in got.items()}
            res.history += [(it, c, size, cost) for c, (size, cost, _) in sorted(got.items())]
    base.unpersist()
    return results


def history_table(spark, result: KMeansResult) -> DataFrame:
    """``iteration, cost, n_clusters`` per iteration."""
    return literal_table(spark, result.costs(), "iteration int, cost double, n_clusters int")


def cluster_history_table(spark, result: KMeansResult) -> DataFrame:
    """``iteration, cluster, size, cost`` per iteration and cluster with points."""
    return literal_table(spark, result.history, "iteration int, cluster int, size long, cost double")


def centroid_table(spark, result: KMeansResult) -> DataFrame:
    """``cluster, center, size``: centroids after the last update with their last sizes."""
    rows = [(c, result.centroids[c], result.sizes.get(c, 0)) for c in sorted(result.centroids)]
    return literal_table(spark, rows, "cluster int, center array<double>, size long")
