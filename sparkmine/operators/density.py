"""Densest subgraph by parallel peeling (Bahmani, Kumar and Vassilvitskii).

Edges are an undirected multigraph ``lo <= hi``: every row is one edge, a
repeated edge counts again and a self-loop adds 2 to its vertex's degree.
For a vertex set ``S``, ``e(S)`` counts the edges with both ends in ``S`` and
``density(S) = e(S) / |S|``.  A pass removes, at once, every vertex whose
degree inside ``S`` is at most ``2 (1 + eps) density(S)``.  The answer is the
densest of the sets seen, the starting set included, with densities compared
exactly as fractions and the earliest set winning ties.

Plan shape: identical edges are first collapsed into ``(lo, hi, mult)``, which
keeps multigraph semantics and shrinks the data that each pass shuffles.  A
pass is one grouped degree count and two anti joins that drop the edges of
removed vertices (the removed set is broadcast when its size allows).  Several
``eps`` values peel together: every row carries a ``run`` id that is part of
every grouping and join key, so a sweep costs one job per pass, not one per
``eps``.  Each pass writes the shrunken vertex and edge tables to the run
folder, which cuts lineage and lets a stopped job resume at its last pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sparkmine.runtime import BROADCAST_MAX_ROWS, StepStore, literal_table, reused, scalar_row


def collapse_edges(edges: DataFrame) -> DataFrame:
    """``lo, hi, mult``: identical edges merged, with their multiplicity."""
    return edges.groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("mult"))


def _ends(edges: DataFrame) -> DataFrame:
    cols = ["run"] if "run" in edges.columns else []
    mult = F.col("mult") if "mult" in edges.columns else F.lit(1).cast("long")
    return edges.select(*cols, F.explode(F.array("lo", "hi")).alias("id"), mult.alias("mult"))


def induced_degrees(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``id, degree`` over the edges with both ends in ``vertices`` (all ends when None).

    A self-loop adds 2.  Members of ``vertices`` without an induced edge get 0.
    """
    if vertices is not None:
        v = vertices.select("id")
        edges = edges.join(v.withColumnRenamed("id", "lo"), "lo", "left_semi").join(
            v.withColumnRenamed("id", "hi"), "hi", "left_semi"
        )
    deg = _ends(edges).groupBy("id").agg(F.sum("mult").cast("long").alias("degree"))
    if vertices is None:
        return deg
    return vertices.select("id").join(deg, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0).cast("long")).alias("degree")
    )


def subgraph_density(edges: DataFrame) -> DataFrame:
    """One row ``n_vertices, n_edges, density`` for the whole multigraph.

    Every edge has two ends, so the edge count is half the summed multiplicity
    of the ends; one aggregation gives both figures.
    """
    stats = _ends(edges).agg(
        F.count_distinct("id").alias("n"), F.coalesce(F.sum("mult"), F.lit(0)).alias("ends")
    )
    return stats.select(
        F.col("n").cast("long").alias("n_vertices"),
        (F.col("ends") / 2).cast("long").alias("n_edges"),
        F.coalesce(F.try_divide((F.col("ends") / 2).cast("double"), F.col("n").cast("double")), F.lit(0.0)).alias(
            "density"
        ),
    )


@dataclass
class PeelingRun:
    """Result of peeling for one ``eps``: the trace and where the densest set is."""

    epsilon: float
    trace: list[tuple[int, int, int]] = field(default_factory=list)  # (pass, |S|, e(S)) after each pass
    n0: int = 0
    e0: int = 0
    best_pass: int = 0  # 0 means the starting set

    @property
    def passes(self) -> int:
        return len(self.trace)

    def size_edges(self, p: int) -> tuple[int, int]:
        return (self.n0, self.e0) if p == 0 else self.trace[p - 1][1:]

    def best(self) -> tuple[int, int]:
        return self.size_edges(self.best_pass)


def _denser(a: tuple[int, int], b: tuple[int, int]) -> bool:
    """Whether set ``a`` = (n, e) is strictly denser than ``b``, compared as fractions."""
    (na, ea), (nb, eb) = a, b
    if na == 0:
        return False
    if nb == 0:
        return ea > 0
    return ea * nb > eb * na


def peel(
    edges: DataFrame, epsilons: list[float], store: StepStore, vertices: DataFrame | None = None
) -> tuple[list[PeelingRun], DataFrame]:
    """Peel ``edges`` (``lo, hi``) for every ``eps`` in ``epsilons`` at once.

    The starting set is every edge end, or ``vertices`` (``id``) when given:
    then only edges with both ends in it count and its isolated members start
    with degree 0.

    Returns one :class:`PeelingRun` per ``eps`` and a table ``run, id, removed_at``
    giving the pass (from 1) in which each vertex left the set.  The densest
    set of run ``r`` is the vertices of run ``r`` with ``removed_at > best_pass``.
    """
    spark = edges.sparkSession
    runs = [PeelingRun(float(eps)) for eps in epsilons]
    run_ids = F.array(*[F.lit(i) for i in range(len(runs))])
    done = store.last_finished()
    if done is None:
        if vertices is not None:
            v = vertices.select("id").distinct()
            edges = edges.join(v.withColumnRenamed("id", "lo"), "lo", "left_semi").join(
                v.withColumnRenamed("id", "hi"), "hi", "left_semi"
            )
        base = reused(collapse_edges(edges))
        verts = _ends(base).select("id").distinct() if vertices is None else vertices.select("id").distinct()
        cur_e = store.save("edges", 0, base.withColumn("run", F.explode(run_ids)))
        cur_v = store.save("vertices", 0, verts.withColumn("run", F.explode(run_ids)))
        stats = base.agg(F.coalesce(F.sum("mult"), F.lit(0)).alias("e")).first()
        n0, e0 = verts.count(), stats["e"]
        store.finish(0, {"run": -1, "n": int(n0), "e": int(e0)})
        start = 1
    else:
        cur_e = store.load("edges", done)
        cur_v = store.load("vertices", 0) if done == 0 else store.load("scored", done).filter(~F.col("gone")).select("run", "id")
        start = done + 1
    hist = store.history().collect()
    for row in hist:
        if row["step"] == 0:
            for r in runs:
                r.n0, r.e0 = row["n"], row["e"]
    for row in sorted(hist, key=lambda r: r["step"]):
        if row["step"] > 0:
            runs[row["run"]].trace.append((row["step"], row["n"], row["e"]))
    sizes = {i: r.size_edges(r.passes) for i, r in enumerate(runs)}

    step = start
    while any(n > 0 for n, _ in sizes.values()):
        active = [i for i, (n, _) in sizes.items() if n > 0]
        # Remove v when deg(v) * n * den <= 2 * num * e, with 1 + eps = num / den: exact integers.
        bounds = {}
        for i in active:
            frac = 1 + Fraction(str(runs[i].epsilon))
            n, e = sizes[i]
            bounds[i] = (n * frac.denominator, 2 * frac.numerator * e)
        scale = F.create_map(*[x for i in active for x in (F.lit(i), F.lit(bounds[i][0]))])
        limit = F.create_map(*[x for i in active for x in (F.lit(i), F.lit(bounds[i][1]))])
        deg = _ends(cur_e).groupBy("run", "id").agg(F.sum("mult").alias("deg"))
        lhs = F.coalesce(F.col("deg"), F.lit(0)).cast("decimal(38,0)") * F.element_at(scale, F.col("run")).cast(
            "decimal(38,0)"
        )
        rhs = F.element_at(limit, F.col("run")).cast("decimal(38,0)")
        scored_obs = Observation(f"scored-{step}")
        scored = (
            cur_v.filter(F.col("run").isin(active))
            .join(deg, ["run", "id"], "left")
            .select("run", "id", (lhs <= rhs).alias("gone"))
            .observe(
                scored_obs,
                F.sum(F.col("gone").cast("long")).alias("n_gone"),
                *[F.sum(((F.col("run") == i) & ~F.col("gone")).cast("long")).alias(f"n{i}") for i in active],
            )
        )
        # One table per pass: the members of S with a flag for those this pass removes.
        scored = store.save("scored", step, scored)
        nxt_v = scored.filter(~F.col("gone")).select("run", "id")
        n_removed = int(scored_obs.get["n_gone"] or 0)
        removed = scored.filter("gone").select("run", "id")
        gone = F.broadcast(removed) if n_removed <= BROADCAST_MAX_ROWS else removed
        gone = gone.select("run", F.col("id").alias("_gone"))
        edge_obs = Observation(f"edges-{step}")
        nxt_e = (
            cur_e.filter(F.col("run").isin(active))
            .join(gone.withColumnRenamed("_gone", "lo"), ["run", "lo"], "left_anti")
            .join(gone.withColumnRenamed("_gone", "hi"), ["run", "hi"], "left_anti")
            .observe(edge_obs, *[F.sum(F.when(F.col("run") == i, F.col("mult"))).alias(f"e{i}") for i in active])
        )
        nxt_e = store.save("edges", step, nxt_e)
        n_by_run, e_by_run = scored_obs.get, edge_obs.get
        rows = []
        for i in active:
            n, e = int(n_by_run.get(f"n{i}") or 0), int(e_by_run.get(f"e{i}") or 0)
            runs[i].trace.append((step, n, e))
            sizes[i] = (n, e)
            rows.append((step, i, n, e))
        store.finish(
            step,
            scalar_row(spark, {"step": step, "run": F.array(*[F.lit(int(r[1])).cast("long") for r in rows])})
            .select("step", F.posexplode("run").alias("_i", "run"))
            .select(
                "step",
                F.col("run").cast("long").alias("run"),
                F.element_at(F.array(*[F.lit(r[2]) for r in rows]), F.col("_i") + 1).cast("long").alias("n"),
                F.element_at(F.array(*[F.lit(r[3]) for r in rows]), F.col("_i") + 1).cast("long").alias("e"),
            ),
        )
        store.release("edges", step - 1)
        cur_e, cur_v = nxt_e, nxt_v
        step += 1

    for r in runs:
        best = 0
        for p in range(1, r.passes + 1):
            if _denser(r.size_edges(p), r.size_edges(best)):
                best = p
        r.best_pass = best
    if all(r.passes == 0 for r in runs):  # nothing to peel
        nothing = spark.range(0)
        return runs, nothing.select(F.lit(0).alias("run"), "id", F.lit(0).alias("removed_at"))
    scored_all = spark.read.option("basePath", f"{store.root}/scored").parquet(f"{store.root}/scored")
    removed_all = scored_all.filter("gone").select("run", "id", F.col("step").cast("int").alias("removed_at"))
    return runs, removed_all


def peeling_trace_table(spark, run: PeelingRun) -> DataFrame:
    """``iteration, n_vertices, degree_sum, density`` after each pass (iteration 0 = first pass)."""
    rows = [(p - 1, n, 2 * e, (e / n) if n else 0.0) for p, n, e in run.trace]
    return literal_table(spark, rows, "iteration int, n_vertices long, degree_sum long, density double")


def densest_set(removed: DataFrame, run_index: int, run: PeelingRun) -> DataFrame:
    """``id`` of every vertex in the densest set of one run."""
    return removed.filter((F.col("run") == run_index) & (F.col("removed_at") > run.best_pass)).select("id")
