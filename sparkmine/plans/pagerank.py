"""PageRank jobs over the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators import pagerank as ops
from sparkmine.runtime import StepStore, matching_store, run_folder
from sparkmine.sources.graphs import distinct_links, parse_link_edges
from sparkmine.sources.tables import read_table

WALK_COUNTS = (1, 3, 5)
TOP_K = (10, 30, 50, 100)


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_links(read_table(spark, tables_dir, "links"))


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links ``src, dst, first_found_at, n_seen``, written and read back."""
    path = f"{run_folder(spark, 'parsed-links')}/links"
    parse_link_edges(read_table(spark, tables_dir, "links")).write.parquet(path)
    return spark.read.parquet(path)


def transition_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.transition_table(_links(spark, tables_dir))


def run_pagerank(edges: DataFrame, out_dir: str | None = None, teleport: float = 0.2, iterations: int = 40) -> DataFrame:
    """Exact PageRank of an edge table ``src, dst``; per-step ranks kept under ``<out_dir>/state``.

    Run again with the same ``out_dir`` after a stop, it resumes at the last
    finished iteration.  Writes the final ``<out_dir>/ranks`` and returns it.
    """
    spark = edges.sparkSession
    root = run_folder(spark, "pagerank", out_dir)
    ranks = ops.pagerank(edges, matching_store(root, edges.select("src", "dst"), teleport=teleport, iterations=iterations), teleport, iterations)
    ranks.write.mode("overwrite").parquet(f"{root}/ranks")
    return spark.read.parquet(f"{root}/ranks")


def pagerank_power(spark: SparkSession, tables_dir: str, teleport: float = 0.2, iterations: int = 40) -> DataFrame:
    return run_pagerank(_links(spark, tables_dir), None, teleport, iterations)


def run_personalized_pagerank(
    links: DataFrame, chosen: DataFrame | None = None, out_dir: str | None = None, teleport: float = 0.2, iterations: int = 40
) -> DataFrame:
    """``id, rank`` as seen from the pages ``chosen`` (``id``): teleports lead only to them.

    Without ``chosen`` they are the ten pages that most other pages link to.
    Chosen ids that the link table does not hold are left out; when none is
    left, every rank is 0.  Writes ``<out_dir>/ranks``; a stopped run resumes.
    """
    spark = links.sparkSession
    root = run_folder(spark, "pagerank-personal", out_dir)
    edges = distinct_links(links)
    chosen = ops.most_linked(edges, 10) if chosen is None else chosen.select("id").distinct()
    for_pages = matching_store(root, chosen).root
    store = matching_store(for_pages, edges.select("src", "dst"), teleport=teleport, iterations=iterations)
    ops.pagerank(edges, store, teleport, iterations, chosen=chosen).write.mode("overwrite").parquet(f"{root}/ranks")
    return spark.read.parquet(f"{root}/ranks")


def pagerank_personalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of all pages as seen from the ten most linked ones."""
    return run_personalized_pagerank(read_table(spark, tables_dir, "links"))


def top_ranked_pages(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return ops.top_ranked(pagerank_power(spark, tables_dir), n)


def _monte_carlo(spark, tables_dir, walks, seed, count_start, teleport=0.2) -> DataFrame:
    edges = _links(spark, tables_dir)
    store = StepStore(spark, run_folder(spark, "walks"))
    visited, n = ops.random_walk_visits(edges, store, walks, teleport, seed, count_start)
    verts = ops.vertex_table(edges)
    return ops.monte_carlo_estimate(visited, verts, n, walks, teleport)


def pagerank_monte_carlo(spark: SparkSession, tables_dir: str, walks: int = 5, seed: int = 42) -> DataFrame:
    """Estimate ``0.2 * visits / (N * walks)``, start pages not counted (expected rank minus ``0.2/N``)."""
    return _monte_carlo(spark, tables_dir, walks, seed, count_start=False)


def pagerank_monte_carlo_unbiased(spark: SparkSession, tables_dir: str, walks: int = 5, seed: int = 42) -> DataFrame:
    """As :func:`pagerank_monte_carlo` but counting each walk's start page, which removes the bias."""
    return _monte_carlo(spark, tables_dir, walks, seed, count_start=True)


def run_pagerank_error(
    links: DataFrame,
    out_dir: str | None = None,
    walk_counts: tuple[int, ...] = WALK_COUNTS,
    ks: tuple[int, ...] = TOP_K,
    seed: int = 42,
) -> DataFrame:
    """The whole PageRank job: exact ranks, walk estimates per walk count, and their top-K error.

    One walk simulation with ``max(walk_counts)`` walks per page serves every
    walk count (an estimate for ``R`` uses walks ``0 .. R-1``).  Writes
    ``ranks``, ``estimates/walks=R`` and ``error`` under ``out_dir``.
    """
    spark = links.sparkSession
    root = run_folder(spark, "pagerank-error", out_dir)
    edges = distinct_links(links)
    exact = run_pagerank(edges, f"{root}/exact")
    visited, n = ops.random_walk_visits(edges, StepStore(spark, f"{root}/walks"), max(walk_counts), 0.2, seed)
    verts = ops.vertex_table(edges)
    estimates = {}
    for r in walk_counts:
        est = ops.monte_carlo_estimate(visited, verts, n, r)
        est.write.mode("overwrite").parquet(f"{root}/estimates/walks={r}")
        estimates[r] = spark.read.parquet(f"{root}/estimates/walks={r}")
    err = ops.estimate_error(exact, estimates, ks)
    err.write.mode("overwrite").parquet(f"{root}/error")
    return spark.read.parquet(f"{root}/error")


def pagerank_estimate_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_pagerank_error(read_table(spark, tables_dir, "links"))
