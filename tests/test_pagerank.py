import numpy as np
import pytest

from sparkmine.operators import pagerank as ops
from sparkmine.plans import pagerank, reference_sql
from sparkmine.runtime import StepStore
from tests.conftest import assert_frames_match, duck_query


def _numpy_ranks(d):
    e = duck_query(d, "select distinct src, dst from links")
    ids = np.unique(np.concatenate([e.src.values, e.dst.values]))
    pos = {v: i for i, v in enumerate(ids)}
    s = np.array([pos[v] for v in e.src])
    t = np.array([pos[v] for v in e.dst])
    n = len(ids)
    out = np.bincount(s, minlength=n)
    r = np.full(n, 1 / n)
    for _ in range(40):
        dangling = r[out == 0].sum()
        r = 0.2 / n + 0.8 * (np.bincount(t, weights=r[s] / out[s], minlength=n) + dangling / n)
    return ids, r


def test_transition_table(spark, sf001):
    got = pagerank.transition_table(spark, sf001).toPandas()
    assert_frames_match(got, duck_query(sf001, reference_sql("transition_table")), ["src", "dst"])


def test_power_iteration_matches_numpy(spark, sf0001):
    ids, r = _numpy_ranks(sf0001)
    got = pagerank.pagerank_power(spark, sf0001).toPandas().set_index("id").loc[ids]
    assert np.abs(got["rank"].values - r).max() < 1e-12
    assert abs(got["rank"].sum() - 1) < 1e-9


def test_monte_carlo_within_bounds(spark, sf0001):
    ids, r = _numpy_ranks(sf0001)
    n, walks = len(ids), 5
    for unbiased in (False, True):
        fn = pagerank.pagerank_monte_carlo_unbiased if unbiased else pagerank.pagerank_monte_carlo
        est = fn(spark, sf0001).toPandas().set_index("id").loc[ids]["estimate"].values
        expect = r if unbiased else r - 0.2 / n
        assert (np.abs(est - expect) <= 20 * np.sqrt(0.2 * r / (n * walks)) + 5 / (n * walks)).all()
        # A rerun with the same seed repeats exactly.
        again = fn(spark, sf0001).toPandas().set_index("id").loc[ids]["estimate"].values
        assert (est == again).all()


def test_estimate_error_matches_numpy(spark, sf0001, scratch_dir):
    ids, r = _numpy_ranks(sf0001)
    exact = dict(zip(ids, r))
    got = pagerank.run_pagerank_error(spark.read.parquet(f"{sf0001}/links.parquet"), scratch_dir).toPandas()
    want = {}
    for walks in (1, 3, 5):
        est = spark.read.parquet(f"{scratch_dir}/estimates/walks={walks}").toPandas().sort_values(["estimate", "id"], ascending=[False, True])
        assert len(est) == len(ids) and abs(est.estimate.sum() - 0.8) <= 0.8 * 6 / np.sqrt(len(ids) * walks)
        for k in (10, 30, 50, 100):
            top = est.head(k)
            total = sum(abs(e - exact[i]) for i, e in zip(top.id, top.estimate))
            want[walks, k] = (total / len(top), total)
    assert {(w, k) for w, k in zip(got.walks, got.k)} == want.keys()
    for row in got.itertuples():
        assert np.allclose((row.mean_error, row.total_error), want[row.walks, row.k], rtol=1e-9)


def test_walkers_of_a_busy_page_draw_in_packets(spark, scratch_dir, monkeypatch):
    from sparkmine.operators import pagerank as ops
    from sparkmine.runtime import StepStore

    # 400 pages link to page 0 alone, which links to two pages without links.
    edges = spark.createDataFrame([(i, 0) for i in range(3, 403)] + [(0, 1), (0, 2)], "src long, dst long")
    counts = []
    for packet in (4096, 7):
        monkeypatch.setattr(ops, "PACKET", packet)
        visits, n = ops.random_walk_visits(edges, StepStore(spark, f"{scratch_dir}/{packet}"), 3)
        counts.append(sorted(map(tuple, visits.collect())))
    assert counts[0] == counts[1] and n == 403
    seen = {(i, r): v for i, r, v in counts[0]}
    for r in range(3):  # about 320 first arrivals, and 0.512 of those before come again
        assert 540 < seen[0, r] < 780 and 190 < seen[1, r] < 340


def test_walks_agree_with_bounds(spark, sf0001):
    ids, r = _numpy_ranks(sf0001)
    n, walks = len(ids), 2
    est = pagerank.pagerank_monte_carlo(spark, sf0001, walks=walks).toPandas().set_index("id").loc[ids]["estimate"].values
    assert (np.abs(est - (r - 0.2 / n)) <= 20 * np.sqrt(0.2 * r / (n * walks)) + 5 / (n * walks)).all()


def test_power_iteration_resumes(spark, sf0001, scratch_dir):
    edges = pagerank._links(spark, sf0001)
    first = pagerank.run_pagerank(edges, scratch_dir, iterations=3).toPandas().set_index("id")
    more = pagerank.run_pagerank(edges, scratch_dir, iterations=5).toPandas().set_index("id")
    fresh = pagerank.run_pagerank(edges, None, iterations=5).toPandas().set_index("id").loc[more.index]
    assert np.abs(more["rank"].values - fresh["rank"].values).max() < 1e-15
    assert len(first) == len(more)


def test_extra_vertices_hold_teleport_mass(spark, scratch_dir):
    from sparkmine.operators import pagerank as ops
    from sparkmine.runtime import StepStore

    edges = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    extra = spark.createDataFrame([(3,)], "id long")
    ranks = {r["id"]: r["rank"] for r in ops.pagerank(edges, StepStore(spark, scratch_dir), 0.2, 40, extra).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-12
    # Page 3 has no links: it keeps the teleport share plus its spread of dangling mass.
    assert abs(ranks[1] - ranks[2]) < 1e-12 and ranks[3] < ranks[1]


def test_many_tied_pages_go_by_smallest_id(spark):
    from sparkmine.operators.pagerank import top_ranked

    ranks = spark.createDataFrame([(i, 0.01 + (i % 7) * 1e-17) for i in range(400, 0, -1)] + [(999, 0.5)], "id long, rank double")
    assert [r["id"] for r in top_ranked(ranks, 100).orderBy("position").collect()] == [999, *range(1, 100)]
    assert top_ranked(ranks.limit(0), 5).count() == 0


def test_another_graph_in_a_used_folder_gets_its_own_ranks(spark, scratch_dir):
    first = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "src long, dst long")
    second = spark.createDataFrame([(7, 8), (8, 9), (9, 8)], "src long, dst long")
    ranks = [{r["id"]: r["rank"] for r in pagerank.run_pagerank(e, scratch_dir, iterations=5).collect()} for e in (first, second, first)]
    fresh = {r["id"]: r["rank"] for r in pagerank.run_pagerank(second, None, iterations=5).collect()}
    assert set(ranks[0]) == {1, 2, 3} and ranks[1] == fresh and ranks[2] == ranks[0]


def test_personalised_ranks_match_power_iteration(spark):
    links = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (5, 5), (6, 5), (1, 2)]
    table = spark.createDataFrame(links, "src long, dst long")
    a = np.zeros((6, 6))
    for u, v in set(links):
        a[v - 1, u - 1] = 1.0
    out = a.sum(axis=0)

    def ranks(chosen):
        e = np.isin(np.arange(1, 7), chosen) / len(chosen)
        r = e
        for _ in range(40):
            r = 0.2 * e + 0.8 * (a @ (r / np.maximum(out, 1)) + r[out == 0].sum() * e)
        return r

    for chosen in ([2, 3], [1, 2, 3, 4, 5, 6]):
        pages = spark.createDataFrame([(i,) for i in [*chosen, 99]], "id long")
        got = dict(pagerank.run_personalized_pagerank(table, pages).collect())
        assert np.allclose([got[i] for i in range(1, 7)], ranks(chosen), atol=1e-12) and len(got) == 6
    assert [r["id"] for r in pagerank.ops.most_linked(table, 3).collect()] == [1, 2, 3]


def test_ranks_of_many_pages_are_joined_without_a_broadcast(spark, scratch_dir, monkeypatch):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 4), (5, 1)], "src long, dst long")
    got = []
    for pages in (ops.BROADCAST_PAGES, 4):
        monkeypatch.setattr(ops, "BROADCAST_PAGES", pages)
        ranks = ops.pagerank(edges, StepStore(spark, f"{scratch_dir}/{pages}"), iterations=4)
        got.append({r["id"]: round(r["rank"], 12) for r in ranks.collect()})
    assert got[0] == got[1] and len(got[0]) == 5


def test_many_ranks_are_never_broadcast(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ops, "BROADCAST_PAGES", 0)
    plans = []

    class Store(StepStore):
        def save(self, name, step, df, partition_by=None):
            if name == "ranks" and step:
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().save(name, step, df, partition_by)

    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long")
    ranks = ops.pagerank(edges, Store(spark, scratch_dir), iterations=2)
    assert sum(r["rank"] for r in ranks.collect()) == pytest.approx(1.0)
    assert len(plans) == 2 and not any("BroadcastExchange" in plan for plan in plans)
