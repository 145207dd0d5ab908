"""Densest-subgraph jobs over the contact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators import density as ops
from sparkmine.runtime import StepStore, matching_store, run_folder
from sparkmine.sources.graphs import parse_contact_edges
from sparkmine.sources.tables import read_table, stored

SWEEP_EPSILONS = (0.0, 0.05, 0.1, 0.5, 1.0)


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_contact_edges(read_table(spark, tables_dir, "contacts")).rows


def contact_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact multigraph ``lo, hi, seen_at``, one row per observation; they and the quarantined rows are written."""
    return stored(parse_contact_edges(read_table(spark, tables_dir, "contacts")), "contact_edges")


def induced_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.induced_degrees(_edges(spark, tables_dir))


def subgraph_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.subgraph_density(_edges(spark, tables_dir))


def peeling_trace(spark: SparkSession, tables_dir: str, epsilon: float = 0.05) -> DataFrame:
    store = StepStore(spark, run_folder(spark, "peeling"))
    runs, _ = ops.peel(_edges(spark, tables_dir), [epsilon], store)
    return ops.peeling_trace_table(spark, runs[0])


def run_densest_subgraph(edges: DataFrame, epsilon: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """The whole peeling job over an edge table ``lo, hi`` (one row per edge).

    Per-pass state goes to ``<out_dir>/state`` so that a stopped job, run
    again with the same folder, resumes after its last finished pass.  Writes
    ``<out_dir>/trace`` and ``<out_dir>/densest`` and returns the densest set
    (``id``).  Without ``out_dir`` a fresh folder under the checkpoint root is used.
    """
    spark = edges.sparkSession
    root = run_folder(spark, "densest", out_dir)
    runs, removed = ops.peel(edges.select("lo", "hi"), [epsilon], matching_store(root, edges.select("lo", "hi"), epsilon=epsilon))
    ops.peeling_trace_table(spark, runs[0]).write.mode("overwrite").parquet(f"{root}/trace")
    ops.densest_set(removed, 0, runs[0]).write.mode("overwrite").parquet(f"{root}/densest")
    return spark.read.parquet(f"{root}/densest")


def densest_contact_group(spark: SparkSession, tables_dir: str, epsilon: float = 0.05) -> DataFrame:
    return run_densest_subgraph(_edges(spark, tables_dir), epsilon)


def densest_subgraph_epsilon_sweep(
    spark: SparkSession, tables_dir: str, epsilons: tuple[float, ...] = SWEEP_EPSILONS
) -> DataFrame:
    """Passes and the best set's size, edges and density for each ``eps``, peeled together."""
    store = StepStore(spark, run_folder(spark, "peeling-sweep"))
    runs, _ = ops.peel(_edges(spark, tables_dir), list(epsilons), store)
    rows = []
    for r in runs:
        n, e = r.best()
        rows.append((r.epsilon, r.passes, n, e, (e / n) if n else 0.0))
    return spark.createDataFrame(
        rows, "epsilon double, passes int, n_vertices long, n_edges long, density double"
    )
