import numpy as np

from sparkmine.operators import simrank as ops
from sparkmine.plans import simrank
from tests.conftest import duck_query


def test_matches_dense_numpy(spark, sf0001):
    got = simrank.member_group_simrank(spark, sf0001).toPandas()
    e = duck_query(sf0001, "select distinct member_id, group_id from memberships")
    a, b = np.unique(e.member_id), np.unique(e.group_id)
    ai, bi = {v: i for i, v in enumerate(a)}, {v: i for i, v in enumerate(b)}
    m = np.zeros((len(a), len(b)))
    for x, y in zip(e.member_id, e.group_id):
        m[ai[x], bi[y]] = 1
    da, db = m.sum(1), m.sum(0)
    sa, sb = np.eye(len(a)), np.eye(len(b))
    for _ in range(3):
        na = 0.8 * (m @ sb @ m.T) / np.outer(da, da)
        nb = 0.8 * (m.T @ sa @ m) / np.outer(db, db)
        np.fill_diagonal(na, 1)
        np.fill_diagonal(nb, 1)
        sa, sb = na, nb
    for side, s, idx in (("member", sa, ai), ("group", sb, bi)):
        part = got[got.side == side]
        assert len(part) == int((s[np.triu_indices(len(idx), 1)] > 0).sum())
        vals = np.array([s[idx[x], idx[y]] for x, y in zip(part.x, part.y)])
        assert np.abs(vals - part.score.values).max() < 1e-12
        assert (part.x < part.y).all() and (part.score > 0).all() and (part.score <= 1).all()


def test_summary_pairs_never_fall(spark, sf0001):
    s = simrank.simrank_iteration_summary(spark, sf0001).toPandas()
    for side in ("member", "group"):
        pairs = s[s.side == side].sort_values("iteration")["pairs"].tolist()
        assert pairs == sorted(pairs)


def test_resume_gives_the_same_scores(spark, sf0001, scratch_dir):
    from sparkmine.sources.graphs import distinct_memberships
    from sparkmine.sources.tables import read_table

    edges = distinct_memberships(read_table(spark, sf0001, "memberships"))
    partial = simrank.run_simrank(edges, scratch_dir, iterations=2)
    assert partial.select("iteration").distinct().count() == 2
    resumed = simrank.run_simrank(edges, scratch_dir, iterations=3).filter("iteration = 3").toPandas()
    fresh = simrank.run_simrank(edges, None, iterations=3).filter("iteration = 3").toPandas()
    key = ["side", "x", "y"]
    a = resumed.sort_values(key).reset_index(drop=True)
    b = fresh.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a[key].values == b[key].values).all()
    assert np.abs(a["score"].values - b["score"].values).max() < 1e-15


def test_summary_has_a_row_for_every_iteration_and_side(spark):
    from sparkmine.operators.simrank import iteration_summary, top_similar

    scores = spark.createDataFrame([(1, "a", 5, 6, 0.8)], "iteration int, side string, x long, y long, score double")
    rows = {(r["iteration"], r["side"]): (r["pairs"], r["total_score"]) for r in iteration_summary(scores).collect()}
    assert len(rows) == 6 and rows[1, "a"] == (1, 0.8) and rows[3, "b"] == (0, 0.0)
    near = spark.createDataFrame([(1, 2, 0.3), (1, 3, 0.1 + 0.2)], "x long, y long, score double")
    assert [r["other_id"] for r in top_similar(near).where("id = 1").orderBy("rank").collect()] == [2, 3]


def test_small_pieces_give_the_same_scores(spark, scratch_dir):
    from sparkmine.operators.simrank import bipartite_simrank, popular_vertices
    from sparkmine.runtime import StepStore

    # Group 1000 holds every member, and member 0 is in every group.
    pairs = {(m, 1000) for m in range(40)} | {(0, 1000 + g) for g in range(12)} | {(m, 1001 + m % 11) for m in range(40)}
    edges = spark.createDataFrame(sorted(pairs), "a long, b long")
    scores = []
    for piece in (4096, 3):
        found = bipartite_simrank(edges, StepStore(spark, f"{scratch_dir}/{piece}"), piece=piece)
        scores.append({(r.iteration, r.side, r.x, r.y): r.score for r in found.collect()})
    assert scores[0].keys() == scores[1].keys() and len(scores[0]) > 1000
    assert max(abs(s - scores[1][k]) for k, s in scores[0].items()) < 1e-12
    degrees = edges.groupBy(edges.b.alias("x")).count().withColumnRenamed("count", "d")
    assert {(r.id, r.pieces) for r in popular_vertices(degrees, 3).where("id = 1000").collect()} == {(1000, 14)}
    assert popular_vertices(degrees, 40) is None


def test_summary_adds_scores_up_before_it_joins_them(spark):
    scores = spark.createDataFrame([(1, "a", 1, 2, 0.5), (1, "a", 1, 3, 0.25), (2, "b", 4, 5, 0.1)], "iteration int, side string, x long, y long, score double")
    got = ops.iteration_summary(scores, 2)
    assert {tuple(r) for r in got.collect()} == {(1, "a", 2, 0.5, 0.75), (1, "b", 0, 0.0, 0.0), (2, "a", 0, 0.0, 0.0), (2, "b", 1, 0.1, 0.1)}
    joined = got._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1]
    assert "Aggregate" in joined


def test_large_graphs_are_scored_in_small_partitions(spark, scratch_dir, monkeypatch):
    from sparkmine.runtime import StepStore

    seen, save = [], StepStore.save
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(k) for k in keys]
    monkeypatch.setattr(StepStore, "save", lambda *a: seen.append([spark.conf.get(k) for k in keys]) or save(*a))
    monkeypatch.setattr(ops, "PARTITION_EDGES", 1)
    edges = spark.createDataFrame([(a, b) for a in range(6) for b in range(3)], "a long, b long")
    assert ops.bipartite_simrank(edges, StepStore(spark, scratch_dir), iterations=1).count() == 15 + 3
    assert seen == [["18", "8m"]] * 2
    assert [spark.conf.get(k) for k in keys] == before
