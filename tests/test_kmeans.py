import numpy as np

from sparkmine.operators import kmeans as ops
from sparkmine.plans import kmeans, reference_sql
from sparkmine.runtime import StepStore
from tests.conftest import assert_frames_match, duck_query


def _points(spark, pts):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "point_id long, features array<double>")


def test_golden_case(spark):
    pts = _points(spark, [(0, 0), (0, 1), (1, 0), (10, 10), (10, 11)])
    seeds = {0: [0.0, 0.0], 1: [10.0, 10.0], 2: [100.0, 100.0]}
    plain = ops.kmeans(pts, seeds, 2)
    costs = plain.costs()
    assert costs[0][1] == 3.0 and costs[0][2] == 3
    assert abs(costs[1][1] - 1.833333333) < 1e-6 and costs[1][2] == 2
    rounded = ops.kmeans(pts, seeds, 2, centroid_decimals=2)
    assert rounded.costs()[1][1] == 1.8334 or abs(rounded.costs()[1][1] - 1.8334) < 1e-9


def test_round_half_even_on_shortest_form():
    assert ops.round_half_even(2.675, 2) == 2.68
    assert ops.round_half_even(0.125, 2) == 0.12
    assert ops.round_half_even(-1.005, 2) == -1.0


def test_ties_go_to_lower_cluster(spark):
    pts = _points(spark, [(0, 0)])
    got = ops.assign_clusters(pts, {3: [1.0, 0.0], 1: [-1.0, 0.0]}).first()
    assert got["cluster"] == 1 and got["sq_dist"] == 1.0


def test_matches_reference_sql(spark, sf001):
    for name, keys in (("assign_clusters", ["point_id"]), ("clustering_cost", ["n_points"])):
        assert_frames_match(getattr(kmeans, name)(spark, sf001).toPandas(), duck_query(sf001, reference_sql(name)), keys)


def test_history_matches_numpy_and_resumes(spark, sf001, scratch_dir):
    from sparkmine.sources.tables import read_table

    seeds = kmeans.seed_centroids(spark, sf001)
    hist = kmeans.run_kmeans(read_table(spark, sf001, "points"), seeds, scratch_dir).orderBy("iteration").toPandas()
    pts = kmeans.point_table(spark, sf001).toPandas()
    x = np.stack(pts["features"].to_numpy())
    cents = {r["cluster"]: np.array(r["center"]) for r in seeds.collect()}
    for it in range(20):
        ks = sorted(cents)
        m = np.stack([cents[k] for k in ks])
        d = ((x[:, None, :] - m[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        assert abs(hist["cost"][it] - d.min(1).sum()) <= 1e-9 * d.min(1).sum()
        cents = {ks[j]: x[a == j].mean(0) for j in range(len(ks)) if (a == j).any()}
    assert (np.diff(hist["cost"]) <= 1e-6).all()
    # Re-running on the same folder resumes from the finished iterations and gives the same history.
    again = kmeans.run_kmeans(read_table(spark, sf001, "points"), seeds, scratch_dir).orderBy("iteration").toPandas()
    assert np.allclose(again["cost"], hist["cost"], rtol=1e-12)


def test_store_records_each_iteration(spark, sf0001, scratch_dir):
    pts = kmeans.point_table(spark, sf0001)
    seeds = ops.centroids_of(kmeans.seed_centroids(spark, sf0001))
    store = StepStore(spark, scratch_dir)
    ops.kmeans(pts, seeds, 3, store, write_assignments=True)
    assert store.finished_steps() == [0, 1, 2]


def test_runs_together_equal_runs_apart(spark, sf001):
    pts = kmeans.point_table(spark, sf001)
    seeds = {name: ops.centroids_of(kmeans.seed_centroids(spark, sf001, name)) for name in ("random", "spread")}
    # A third made-up seed set whose far centroid loses all its points and is dropped.
    seeds["odd"] = {0: [0.0] * 8, 5: [1e6] * 8}
    together = ops.kmeans_many(pts, seeds, 6)
    for name, s in seeds.items():
        apart = ops.kmeans(pts, s, 6)
        a, b = together[name].costs(), apart.costs()
        assert [x[0] for x in a] == [x[0] for x in b] and [x[2] for x in a] == [x[2] for x in b]
        assert np.allclose([x[1] for x in a], [x[1] for x in b], rtol=1e-9)
    assert together["odd"].costs()[-1][2] == 1


def test_text_output_layout(spark, sf0001, scratch_dir):
    import re

    from sparkmine.sources.tables import read_table

    seeds = kmeans.seed_centroids(spark, sf0001)
    cost = [r["value"] for r in kmeans.run_write_kmeans_results(read_table(spark, sf0001, "points"), seeds, scratch_dir).collect()]
    assert len(cost) == 20 and all(re.fullmatch(r"Iteration: \d+ Cost: \S+", line) for line in cost)
    number = r"-?\d+(\.\d{1,2})?"
    cents = [r["value"] for r in spark.read.text(f"{scratch_dir}/centroids").collect()]
    assert cents and all(re.fullmatch(rf"{number}( {number}){{7}}", line) for line in cents)
    lines = spark.read.text(f"{scratch_dir}/iterations/iteration=0").collect()
    assert len(lines) == kmeans.point_table(spark, sf0001).count()
    assert all(re.fullmatch(rf"{number}( {number}){{7}}\t{number}( {number}){{7}}", r["value"]) for r in lines)


def test_silhouettes_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(c, 2.0, (20, 3)) for c in (0, 4, 90)] + [[[500.0, 0, 0]], [[7.0, 7, 7]] * 3])
    label = np.array([0] * 20 + [1] * 20 + [2] * 20 + [5] + [7] * 3)
    d = ((x[:, None] - x[None]) ** 2).sum(-1)
    s = np.zeros(len(x))
    for i, c in enumerate(label):
        mates = (label == c) & (np.arange(len(x)) != i)
        if mates.any():
            a, b = d[i, mates].mean(), min(d[i, label == o].mean() for o in set(label) - {c})
            s[i] = (b - a) / max(a, b)
    data = spark.createDataFrame([(r.tolist(), int(c)) for r, c in zip(x, label)], "features array<double>, cluster int")
    got = {r["cluster"]: (r["size"], r["silhouette"]) for r in ops.silhouettes(data).collect()}
    assert set(got) == set(label.tolist())
    for c, (size, value) in got.items():
        assert size == (label == c).sum() and abs(value - s[label == c].mean()) < 1e-9
    assert ops.silhouettes(data.filter("cluster = 1")).first()["silhouette"] == 0
    assert ops.silhouettes(data.filter("cluster = 99")).count() == 0


def test_silhouettes_of_both_seed_sets(spark, sf001):
    rows = kmeans.kmeans_silhouettes(spark, sf001).collect()
    for name in ("random", "spread"):
        history = kmeans.kmeans_cluster_history(spark, sf001, name).filter("iteration = 19").collect()
        assert {(r["cluster"], r["size"]) for r in rows if r["centroid_set"] == name} == {(r["cluster"], r["size"]) for r in history}
    assert all(-1 <= r["silhouette"] <= 1 for r in rows)


def test_centroids_match_numpy(spark, sf0001):
    rows = duck_query(sf0001, "select distinct on (point_id) point_id, features from points order by point_id").features
    x = np.array([f for f in rows if f is not None and len(f) == 8 and np.isfinite(np.array(f, float)).all()], float)
    seeds = duck_query(sf0001, "select cluster, center from start_centroids where centroid_set = 'random' order by cluster")
    centers = {int(c): np.array(v, float) for c, v in zip(seeds.cluster, seeds.center)}
    wanted = []
    for _ in range(20):
        ids = sorted(centers)
        far = np.stack([((x - centers[c]) ** 2).sum(1) for c in ids], axis=1)
        nearest = np.array(ids)[far.argmin(1)]
        centers = {c: x[nearest == c].mean(0) for c in ids if (nearest == c).any()}
        wanted.append({c: (v, int((nearest == c).sum())) for c, v in centers.items()})
    for job, want in ((kmeans.update_centroids, wanted[0]), (kmeans.kmeans_final_centroids, wanted[-1])):
        got = {r["cluster"]: (r["center"], r["size"]) for r in job(spark, sf0001).collect()}
        assert got.keys() == want.keys()
        for c, (center, size) in want.items():
            assert got[c][1] == size and np.allclose(got[c][0], center, rtol=1e-9, atol=1e-9)
