"""Bipartite SimRank (Jeh and Widom) on a sparse edge table.

Edges are distinct pairs ``a, b`` between side A and side B.  From the
identity, each iteration sets, for ``x != y`` on one side,
``s(x, y) = decay / (|N(x)| |N(y)|) * sum of s_other(i, j)`` over neighbours
``i`` of ``x`` and ``j`` of ``y``, where ``s_other`` is the other side's score
from the previous iteration; the diagonal stays 1.

Scores are stored sparsely, one row per unordered pair ``x < y`` with a
positive score, and mirrored (plus the implicit diagonal) when read.  The
double sum is two join-and-aggregate rounds: first over the neighbours of
``x``, then over the neighbours of ``y``, each pre-aggregated map-side.  Each round is a
sparse matrix product; a vertex with many neighbours is cut into pieces on both sides,
every two pieces meet in a task of their own, and their partial sums are added up.
Every iteration is written to the run folder (lineage cut, resume point and
per-iteration output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.runtime import StepStore, broadcast_if_small, reused, small_partitions

# Neighbours of a vertex that are joined in one task.
PIECE = 4096
# Edges for each shuffle partition; an edge stands for dozens of scored pairs.
PARTITION_EDGES = 20_000


def _full(scores: DataFrame, vertices: DataFrame) -> DataFrame:
    """Symmetric scores with the diagonal: ``u, v, s``."""
    return (
        scores.select(F.col("x").alias("u"), F.col("y").alias("v"), "s")
        .unionByName(scores.select(F.col("y").alias("u"), F.col("x").alias("v"), "s"))
        .unionByName(vertices.select(F.col("id").alias("u"), F.col("id").alias("v"), F.lit(1.0).alias("s")))
    )


def popular_vertices(deg: DataFrame, piece: int) -> DataFrame | None:
    """``id, pieces`` of the vertices in ``deg`` (``x, d``) with more than ``piece`` neighbours; None without any."""
    popular = deg.where(F.col("d") > piece).select(F.col("x").alias("id"), F.ceil(F.col("d") / piece).cast("int").alias("pieces"))
    n = popular.count()
    return broadcast_if_small(popular, rows=n) if n else None


def join_in_pieces(left: DataFrame, right: DataFrame, key: str, popular: DataFrame | None) -> DataFrame:
    """Inner join on ``key``, with the rows of a popular key spread over ``pieces ** 2`` tasks."""
    if popular is None:
        return left.join(right, key)
    sides = []
    for df, own, other in ((left, "_i", "_j"), (right, "_j", "_i")):
        pieces = F.coalesce("pieces", F.lit(1))
        row = F.xxhash64(*[c for c in df.columns if c != key])
        sides.append(
            df.join(popular.withColumnRenamed("id", key), key, "left")
            .select(*df.columns, F.pmod(row, pieces).cast("int").alias(own), F.explode(F.sequence(F.lit(0), pieces - 1)).alias(other))
        )
    return sides[0].join(sides[1], [key, "_i", "_j"]).drop("_i", "_j")


def _side_step(nbr: DataFrame, other_full: DataFrame, deg: DataFrame, decay: float, popular: DataFrame | None) -> DataFrame:
    """New ``x < y`` scores of one side from the other side's full scores.

    ``nbr`` is ``x, n`` (``n`` a neighbour on the other side); ``deg`` is ``x, d``;
    ``popular`` holds the other side's vertices with many neighbours.
    """
    half = (
        join_in_pieces(nbr, other_full.withColumnRenamed("u", "n"), "n", popular)
        .groupBy("x", "v")
        .agg(F.sum("s").alias("t"))
    )
    pairs = (
        join_in_pieces(half, nbr.select(F.col("x").alias("y"), F.col("n").alias("v")), "v", popular)
        .filter(F.col("x") < F.col("y"))
        .groupBy("x", "y")
        .agg(F.sum("t").alias("acc"))
    )
    dx = deg.select(F.col("x"), F.col("d").alias("dx"))
    dy = deg.select(F.col("x").alias("y"), F.col("d").alias("dy"))
    return (
        pairs.join(dx, "x").join(dy, "y")
        .select("x", "y", (F.lit(decay) * F.col("acc") / (F.col("dx") * F.col("dy"))).alias("s"))
        .filter(F.col("s") > 0)
    )


def bipartite_simrank(
    edges: DataFrame, store: StepStore, decay: float = 0.8, iterations: int = 3, piece: int = PIECE
) -> DataFrame:
    """``iteration, side, x, y, score`` for every iteration, sides ``'a'`` and ``'b'``.

    ``edges`` holds distinct ``a, b`` pairs.  A stopped run resumes at the last
    finished iteration kept in ``store``.
    """
    spark = edges.sparkSession
    e = reused(edges.select("a", "b").distinct())
    na = e.select(F.col("a").alias("x"), F.col("b").alias("n"))
    nb = e.select(F.col("b").alias("x"), F.col("a").alias("n"))
    deg_a = reused(na.groupBy("x").agg(F.count(F.lit(1)).alias("d")))
    deg_b = reused(nb.groupBy("x").agg(F.count(F.lit(1)).alias("d")))
    popular_a, popular_b = popular_vertices(deg_a, piece), popular_vertices(deg_b, piece)
    va, vb = deg_a.select(F.col("x").alias("id")), deg_b.select(F.col("x").alias("id"))
    empty = spark.range(0).select(
        F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), F.lit(0.0).alias("s")
    )
    done = store.last_finished()
    if done is None:
        sa, sb, start = empty, empty, 1
    else:
        sa, sb, start = store.load("a", done), store.load("b", done), done + 1
    with small_partitions(spark, -(-e.count() // PARTITION_EDGES)):
        for it in range(start, iterations + 1):
            new_a = _side_step(na, _full(sb, vb), deg_a, decay, popular_b)
            new_b = _side_step(nb, _full(sa, va), deg_b, decay, popular_a)
            sa = store.save("a", it, new_a)
            sb = store.save("b", it, new_b)
            store.finish(it, {"iteration": it})
    for table in (e, deg_a, deg_b):
        table.unpersist()
    paths_a = [store._path("a", i) for i in range(1, iterations + 1)]
    paths_b = [store._path("b", i) for i in range(1, iterations + 1)]
    if not paths_a:
        return spark.range(0).select(
            F.lit(0).alias("iteration"), F.lit("a").alias("side"), F.lit(0).cast("long").alias("x"),
            F.lit(0).cast("long").alias("y"), F.lit(0.0).alias("score"),
        )
    a = spark.read.option("basePath", f"{store.root}/a").parquet(*paths_a).select(F.col("step").cast("int").alias("iteration"), F.lit("a").alias("side"), "x", "y", F.col("s").alias("score"))
    b = spark.read.option("basePath", f"{store.root}/b").parquet(*paths_b).select(F.col("step").cast("int").alias("iteration"), F.lit("b").alias("side"), "x", "y", F.col("s").alias("score"))
    return a.unionByName(b)


def iteration_summary(scores: DataFrame, iterations: int = 3, sides: tuple[str, str] = ("a", "b")) -> DataFrame:
    """``iteration, side, pairs, max_score, total_score`` from :func:`bipartite_simrank` output.

    One row for each of ``iterations`` and ``sides``, with zeros where no pair scored.
    """
    spark = scores.sparkSession
    grid = spark.range(1, iterations + 1).select(
        F.col("id").cast("int").alias("iteration"), F.explode(F.array(*[F.lit(s) for s in sides])).alias("side")
    )
    # Summed up before the join, which would gather all pairs of an iteration and side in one task.
    found = scores.groupBy("iteration", "side").agg(F.count("score").alias("pairs"), F.max("score").alias("max_score"), F.sum("score").alias("total_score"))
    return grid.join(found, ["iteration", "side"], "left").select(
        "iteration", "side", *[F.coalesce(c, F.lit(zero)).alias(c) for c, zero in (("pairs", 0), ("max_score", 0.0), ("total_score", 0.0))]
    )


def top_similar(scores: DataFrame, n: int = 5) -> DataFrame:
    """``id, rank, other_id, score``: each vertex's ``n`` most similar others (score to 12 decimals desc, id asc).

    ``scores`` holds one side's ``x < y, score`` pairs.  The top-n window is
    limited per partition before its shuffle.
    """
    both = scores.select(F.col("x").alias("id"), F.col("y").alias("other_id"), "score").unionByName(
        scores.select(F.col("y").alias("id"), F.col("x").alias("other_id"), "score")
    )
    w = Window.partitionBy("id").orderBy(F.round("score", 12).desc(), F.col("other_id").asc())
    return (
        both.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("id", "rank", "other_id", "score")
    )


def suggest_neighbours(edges: DataFrame, scores: DataFrame, n: int = 10) -> DataFrame:
    """``a, rank, b, score``: vertices of side B that are most like the neighbours of each ``a``.

    ``scores`` holds side B's ``x < y, score`` pairs.  The score of ``b`` is its
    mean similarity to all neighbours of ``a``; neighbours themselves are left
    out.  Order: score to 9 decimals descending, then ``b``.
    """
    edges = reused(edges.select("a", "b").distinct())
    alike = scores.select(F.col("x").alias("h"), F.col("y").alias("b"), "score").unionByName(
        scores.select(F.col("y").alias("h"), F.col("x").alias("b"), "score")
    )
    degree = edges.groupBy("a").agg(F.count(F.lit(1)).alias("d"))
    found = (
        edges.withColumnRenamed("b", "h").join(alike, "h")
        .groupBy("a", "b").agg(F.sum("score").alias("total"))
        .join(edges, ["a", "b"], "left_anti")
        .join(degree, "a")
        .select("a", "b", (F.col("total") / F.col("d")).alias("score"))
        .filter(F.col("score") > 0)
    )
    w = Window.partitionBy("a").orderBy(F.round("score", 9).desc(), F.col("b").asc())
    return found.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select("a", "rank", "b", "score")
