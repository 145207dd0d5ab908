"""PageRank by power iteration and by Monte Carlo random walks.

Edges are the distinct directed links ``src, dst`` (self-loops kept).  The
vertices are every id at either end; ``N`` is their count and ``outdeg(u)``
the number of distinct out-neighbours.  With teleport ``t`` the rank solves
``r(v) = t/N + (1 - t) (sum over u -> v of r(u)/outdeg(u) + D/N)`` where ``D``
is the rank held by pages without out-links, spread evenly over all pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sparkmine.functions import uniform_sql
from sparkmine.runtime import (
    StepStore,
    checkpointed,
    literal_table,
    reused,
    with_dense_index,
    without_adaptive_planning,
)

# Pages whose ranks are broadcast; every step sends them through the driver, so there are few.
BROADCAST_PAGES = 100_000


def transition_table(edges: DataFrame) -> DataFrame:
    """``src, dst, prob`` with ``prob = 1 / outdeg(src)``; dangling pages have no rows."""
    e = reused(edges.select("src", "dst").distinct())
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    return e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("prob"))


def vertex_table(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``id, outdeg`` for every id at either end, plus ``vertices`` when given (0 for pages without out-links)."""
    e = edges.select("src", "dst").distinct()
    outdeg = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outdeg"))
    ids = e.select(F.explode(F.array("src", "dst")).alias("id"))
    if vertices is not None:
        ids = ids.union(vertices.select("id"))
    ids = ids.distinct()
    return ids.join(outdeg, "id", "left").select("id", F.coalesce("outdeg", F.lit(0)).cast("long").alias("outdeg"))


def pagerank(
    edges: DataFrame,
    store: StepStore,
    teleport: float = 0.2,
    iterations: int = 40,
    vertices: DataFrame | None = None,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """``id, rank`` after ``iterations`` synchronous power steps from ``1/N``.

    With ``chosen`` (distinct ``id``) the ranks are personalised: the start,
    the teleports and the rank of pages without out-links go to those pages
    only, in equal shares.

    The transition table ``src, dst, prob, dst_dangling, dst_share`` is checkpointed
    once, spread evenly over all tasks when the ranks can be broadcast, else
    hash-partitioned and sorted by ``src``.  A step joins it with the current ranks
    (broadcast when the vertex count is within the broadcast bound, else a
    shuffle of the vertex-sized rank table only) and sums contributions by
    ``dst`` with map-side pre-aggregation, so a page with a huge in-degree does
    not overload a task.  Pages without in-links get the constant teleport
    share, so no join back to the old ranks is needed.  Each step's ranks are
    written to ``store`` (lineage cut and resume point) while the dangling
    mass for the next step is measured in the same pass.  ``vertices``
    (``id``) adds pages that appear in no link; they count in ``N`` and hold
    only teleport mass.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = reused(edges.select("src", "dst").distinct())
    saved = store.saved_steps("ranks")
    if not saved:
        outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
        has_in = e.select(F.col("dst").alias("id")).distinct().withColumn("has_in", F.lit(True))
        verts = (
            vertex_table(e, vertices)
            .join(has_in, "id", "left")
            .select("id", (F.col("outdeg") == 0).alias("dangling"), F.coalesce("has_in", F.lit(False)).alias("has_in"))
        )
        marks = verts.withColumn("target", F.lit(1)) if chosen is None else verts.join(
            chosen.select("id", F.lit(1).alias("target")), "id", "left"
        )
        obs = Observation("init")
        verts = store.save("vertices", 0, marks.observe(obs, F.count("target").alias("n")))
        targets = max(int(obs.get["n"]), 1)
        obs = Observation("rank-0")
        ranks = store.save(
            "ranks",
            0,
            verts.select("id", "dangling", (F.coalesce("target", F.lit(0)) / F.lit(float(targets))).alias("rank")).observe(
                obs, F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("d")
            ),
        )
        dangling = float(obs.get["d"] or 0.0)
        done = 0
    else:
        # A finished iteration is a complete rank table; resume from the newest one.
        done = saved[-1]
        ranks = store.load("ranks", done)
        dangling = float(ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0)
    verts = store.load("vertices", 0)
    n, targets = verts.agg(F.count(F.lit(1)), F.greatest(F.count("target"), F.lit(1))).first()
    verts = verts.select("id", "dangling", "has_in", (F.coalesce("target", F.lit(0)) / F.lit(float(targets))).alias("share"))
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    small = n <= BROADCAST_PAGES
    # Checkpointed (the recovery source after a lost executor) and cached, since
    # every iteration scans it; both keep its partitioning.
    trans = (
        e.join(outdeg, "src")
        .join(verts.select(F.col("id").alias("dst"), F.col("dangling").alias("dst_dangling"), F.col("share").alias("dst_share")), "dst")
        .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("prob"), "dst_dangling", "dst_share")
        .repartition(parts, "src", *(["dst"] if small else []))
    )
    trans = checkpointed(trans if small else trans.sortWithinPartitions("src")).persist(StorageLevel.MEMORY_AND_DISK)
    no_in = verts.filter(~F.col("has_in")).select("id", "dangling", "share")
    for step in range(done + 1, iterations + 1):
        cur = ranks.select(F.col("id").alias("src"), "rank")
        # Without the hint Spark would still broadcast a rank table of up to 10 MB in every step.
        cur = F.broadcast(cur) if small else cur.repartition(parts, "src").hint("merge")
        base = F.lit(teleport + (1.0 - teleport) * dangling) * F.col("share")
        flowed = (
            trans.join(cur, "src")
            .groupBy(F.col("dst").alias("id"), F.col("dst_dangling").alias("dangling"), F.col("dst_share").alias("share"))
            .agg(F.sum(F.col("rank") * F.col("prob")).alias("inflow"))
            .select("id", "dangling", (base + F.lit(1.0 - teleport) * F.col("inflow")).alias("rank"))
        )
        new = flowed.unionByName(no_in.select("id", "dangling", base.alias("rank")))
        obs = Observation(f"rank-{step}")
        ranks = store.save(
            "ranks", step, new.observe(obs, F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("d"))
        )
        dangling = float(obs.get["d"] or 0.0)
        store.release("ranks", step - 1)
    trans.unpersist()
    return ranks.select("id", "rank")


def most_linked(edges: DataFrame, n: int = 10) -> DataFrame:
    """``id`` of the ``n`` pages that most distinct other pages link to, smaller ids first on ties."""
    heads = edges.select("src", "dst").distinct().groupBy(F.col("dst").alias("id")).agg(
        F.count(F.when(F.col("src") != F.col("dst"), 1)).alias("links")
    )
    tails = edges.select(F.col("src").alias("id"), F.lit(0).alias("links"))
    counted = heads.unionByName(tails).groupBy("id").agg(F.max("links").alias("links"))
    return counted.orderBy(F.col("links").desc(), F.col("id").asc()).limit(n).select("id")


def top_ranked(ranks: DataFrame, n: int = 100, rel_tol: float = 1e-12) -> DataFrame:
    """``position, id, rank`` of the ``n`` highest ranks; ranks equal within ``rel_tol`` go by smaller id."""
    first = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(n).agg(F.min("rank")).first()[0]
    if first is None:
        return literal_table(ranks.sparkSession, [], "position int, id long, rank double")
    # Pages clearly above the n-th rank (fewer than n), then those tied with it by smallest id.
    above = ranks.where(F.col("rank") > first * (1 + rel_tol))
    tied = ranks.where(F.col("rank").between(first * (1 - rel_tol), first * (1 + rel_tol))).orderBy("id").limit(n)
    clear = [(int(r["id"]), float(r["rank"])) for r in above.collect()]
    clear.sort(key=lambda x: (-x[1], x[0]))
    groups: list[list[tuple[int, float]]] = []
    for page in clear:
        if groups and groups[-1][0][1] - page[1] <= rel_tol * groups[-1][0][1]:
            groups[-1].append(page)
        else:
            groups.append([page])
    ordered = [page for group in groups for page in sorted(group)]
    ordered += [(int(r["id"]), float(r["rank"])) for r in tied.collect()]
    rows = [(i + 1, page, rank) for i, (page, rank) in enumerate(ordered[:n])]
    return literal_table(ranks.sparkSession, rows, "position int, id long, rank double")


def move_table(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Everything a random walk can do next, as ``move, id, first, outdeg``, with the numbers of links and pages.

    Moves 0, 1, ... are the distinct links in ``(src, dst)`` order, so the links of a page are
    ``first .. first + outdeg - 1``; after them come jumps, one to every page.  ``id`` is the page
    a move leads to, ``first`` and ``outdeg`` its own links.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = with_dense_index(edges.select("src", "dst").distinct(), ["src", "dst"], "move")
    first = links.groupBy(F.col("src").alias("id")).agg(F.min("move").alias("first"), F.count(F.lit(1)).alias("outdeg"))
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    pages = with_dense_index(ids, ["id"], "page").join(first, "id", "left").select(
        "page", "id", F.coalesce("first", F.lit(-1)).alias("first"), F.coalesce("outdeg", F.lit(0)).alias("outdeg")
    )
    n_links = links.count()
    jumps = pages.select((F.col("page") + n_links).alias("move"), "id", "first", "outdeg")
    moves = links.select("move", F.col("dst").alias("id")).join(pages.drop("page"), "id").select(jumps.columns).unionByName(jumps)
    moves = checkpointed(moves.repartition(parts, "move").sortWithinPartitions("move"))
    return moves, n_links, moves.count() - n_links


# Walkers of one row that draw their next move at once.
PACKET = 4096
# Steps taken by one job.
STEPS_PER_JOB = 5


def take_step(walkers: DataFrame, moves: DataFrame, walks: int, links: int, pages: int, teleport: float, seed: int) -> DataFrame:
    """Let all walkers stop or move on.

    A row of ``walkers`` and of the result is a move with the page it leads to (as in ``moves``): ``n0``
    walkers of every page's first walk have just come by it, and ``v0`` came before; ``n1`` and ``v1``
    count the second walk, and so on.  Draws are keyed by step, move and the walker's place in the row, so
    each walker has its own and a rerun repeats them.  Only counts per move are shuffled, summed
    before that: a page that draws many walkers costs one row per link.
    """
    each = range(walks)
    end = [" + ".join(f"n{k}" for k in range(r + 1)) for r in each]
    # Packet -1 is the row itself, which keeps the counts so far.  SQL text, as chained steps of column objects are slow to build.
    rows = walkers.selectExpr(
        "move", "first", "outdeg", "step", *[f"v{r} + n{r} AS v{r}" for r in each], *[f"{end[r]} AS end{r}" for r in each],
        f"explode(IF({end[-1]} > 0, concat(array(-1L), sequence(0L, {end[-1]} - 1, {PACKET}L)), array(-1L))) AS packet",
    ).selectExpr("*", f"explode(sequence(packet, IF(packet < 0, packet, least(packet + {PACKET}, end{walks - 1}) - 1))) AS walker")

    stops, where = (uniform_sql(seed, "move", "walker", "step", str(i)) for i in range(2))
    along = f"CAST(IF(outdeg > 0, first + floor({where} * outdeg), {links} + floor({where} * {pages})) AS LONG)"
    walk = " + ".join(f"CAST(walker >= end{r} AS INT)" for r in each)
    gone = rows.where(f"walker < 0 OR {stops} >= {float(teleport)!r}D").selectExpr(
        f"IF(walker < 0, move, {along}) AS move", "step", f"IF(walker < 0, NULL, {walk}) AS r",
        *[f"IF(walker < 0, v{r}, NULL) AS v{r}" for r in each],
    )
    counted = gone.groupBy("move").agg(
        F.expr("max(step) + 1 AS step"), *[F.expr(f"count_if(r = {r}) AS n{r}") for r in each],
        *[F.expr(f"coalesce(sum(v{r}), 0L) AS v{r}") for r in each],
    )
    return counted.join(moves, "move").select(walkers.columns)


def random_walk_visits(
    edges: DataFrame,
    store: StepStore,
    walks: int = 5,
    teleport: float = 0.2,
    seed: int = 42,
    count_start: bool = False,
) -> tuple[DataFrame, int]:
    """Visit counts of ``walks`` random walks started at every vertex.

    Before each step a walker stops with probability ``teleport``; otherwise it moves to a
    uniform out-neighbour, or to a uniform vertex when it has none.  All walkers advance
    together, as counts per link.  A job takes ``STEPS_PER_JOB`` steps and writes the
    walkers left and the visits on the way to ``store``, where a stopped run resumes.  Returns
    ``id, r, visits`` per walk index ``r`` (so estimates for fewer walks per vertex reuse the
    same walks) and N.
    """
    spark = edges.sparkSession
    moves, links, pages = move_table(edges)
    moves = moves.persist(StorageLevel.MEMORY_AND_DISK)
    now, seen = [f"n{r}" for r in range(walks)], [f"v{r}" for r in range(walks)]
    step = store.last_finished()
    if step is None:
        start = {"step": F.lit(0), **{c: F.lit(1).cast("long") for c in now}, **{c: F.lit(0 if count_start else -1).cast("long") for c in seen}}
        store.save("walkers", 0, moves.where(F.col("move") >= links).withColumns(start))
        store.finish(0, {"alive": pages * walks})
        step = 0
    alive = store.history().orderBy(F.desc("step")).first()["alive"]
    some = reduce(Column.__add__, [F.col(c) for c in now])
    with without_adaptive_planning(spark):
        while alive:
            walkers = store.load("walkers", step)
            if step:
                walkers = walkers.where(some > 0).withColumns({c: F.lit(0).cast("long") for c in seen})
            for _ in range(STEPS_PER_JOB):
                walkers = take_step(walkers, moves, walks, links, pages, teleport, seed)
            step += STEPS_PER_JOB
            obs = Observation(f"walk-{step}")
            store.save("walkers", step, walkers.observe(obs, F.sum(some).alias("n")))
            alive = int(obs.get["n"] or 0)
            store.finish(step, {"alive": alive})
    moves.unpersist()
    done = [store._path("walkers", s) for s in store.finished_steps() if s]
    if not done:
        return moves.select("id", F.lit(0).alias("r"), F.lit(0).cast("long").alias("visits")).limit(0), pages
    visited = spark.read.parquet(*done).groupBy("id").agg(*[F.sum(c).alias(c) for c in seen])
    return visited.select("id", F.posexplode(F.array(*seen)).alias("r", "visits")).where(F.col("visits") > 0), pages


def monte_carlo_estimate(visited: DataFrame, verts: DataFrame, n: int, walks: int, teleport: float = 0.2) -> DataFrame:
    """``id, visits, estimate`` using walk indexes ``r < walks``; ``estimate = t * visits / (N * walks)``."""
    v = visited.filter(F.col("r") < walks).groupBy("id").agg(F.sum("visits").alias("visits"))
    return verts.select("id").join(v, "id", "left").select(
        "id",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        (F.lit(teleport) * F.coalesce("visits", F.lit(0)) / F.lit(float(n * walks))).alias("estimate"),
    )


def estimate_error(exact: DataFrame, estimates: dict[int, DataFrame], ks=(10, 30, 50, 100)) -> DataFrame:
    """``walks, k, mean_error, total_error`` over the top ``min(k, N)`` pages by estimate (ties: smaller id)."""
    spark = exact.sparkSession
    kmax = max(ks)
    rows = []
    for walks, est in sorted(estimates.items()):
        top = (
            est.orderBy(F.col("estimate").desc(), F.col("id").asc())
            .limit(kmax)
            .join(exact, "id")
            .select("id", "estimate", "rank")
            .toPandas()
            .sort_values(["estimate", "id"], ascending=[False, True])
        )
        errs = (top["estimate"] - top["rank"]).abs().tolist()
        for k in ks:
            m = min(k, len(errs))
            total = float(sum(errs[:m]))
            rows.append((int(walks), int(k), total / m if m else 0.0, total))
    return literal_table(spark, rows, "walks int, k int, mean_error double, total_error double")
