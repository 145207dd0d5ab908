"""Bipartite SimRank jobs over the membership table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import simrank as ops
from sparkmine.runtime import matching_store, run_folder, small_partitions
from sparkmine.sources.graphs import distinct_memberships
from sparkmine.sources.tables import read_table


def run_simrank(
    edges: DataFrame, out_dir: str | None = None, decay: float = 0.8, iterations: int = 3,
    side_names: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """SimRank over a bipartite edge table ``a, b``; every iteration's scores kept under ``out_dir``.

    Run again with the same ``out_dir`` after a stop, it resumes at the last
    finished iteration.  Returns ``iteration, side, x, y, score`` with the
    sides named by ``side_names``.
    """
    spark = edges.sparkSession
    root = run_folder(spark, "simrank", out_dir)
    scores = ops.bipartite_simrank(edges, matching_store(root, edges.select("a", "b"), decay=decay, iterations=iterations), decay, iterations)
    names = F.when(F.col("side") == "a", F.lit(side_names[0])).otherwise(F.lit(side_names[1]))
    return scores.withColumn("side", names)


def _memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_memberships(read_table(spark, tables_dir, "memberships"))


def member_group_simrank(spark: SparkSession, tables_dir: str, decay: float = 0.8, iterations: int = 3) -> DataFrame:
    """Final scores ``side ('member'|'group'), x, y, score`` for pairs ``x < y`` with a positive score."""
    s = run_simrank(_memberships(spark, tables_dir), None, decay, iterations, ("member", "group"))
    return s.filter(F.col("iteration") == iterations).select("side", "x", "y", "score")


def simrank_iteration_summary(spark: SparkSession, tables_dir: str, decay: float = 0.8, iterations: int = 3) -> DataFrame:
    s = run_simrank(_memberships(spark, tables_dir), None, decay, iterations, ("member", "group"))
    return ops.iteration_summary(s, iterations, ("member", "group"))


def simrank_top_similar(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    s = run_simrank(_memberships(spark, tables_dir), None, 0.8, 3, ("member", "group"))
    final = s.filter((F.col("iteration") == 3) & (F.col("side") == "member"))
    return ops.top_similar(final, n).withColumnRenamed("id", "member_id")


def run_group_suggestions(memberships: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """``member_id, rank, group_id, score``: up to ``n`` groups per member that are most like the member's own.

    Writes ``<out_dir>/suggestions``, replacing an earlier run's; the
    similarities under ``<out_dir>`` let a stopped run resume.
    """
    edges = distinct_memberships(memberships)
    alike = run_simrank(edges, out_dir).filter("iteration = 3 AND side = 'b'")
    found = ops.suggest_neighbours(edges, alike, n).withColumnsRenamed({"a": "member_id", "b": "group_id"})
    with small_partitions(memberships.sparkSession, -(-edges.count() // ops.PARTITION_EDGES)):
        found.write.mode("overwrite").parquet(f"{out_dir}/suggestions")
    return memberships.sparkSession.read.parquet(f"{out_dir}/suggestions")


def group_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten groups to suggest to each member."""
    return run_group_suggestions(read_table(spark, tables_dir, "memberships"), run_folder(spark, "group-suggestions"))
