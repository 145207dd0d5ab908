import numpy as np
import pytest

from sparkmine.plans import friends, reference_sql, simrank
from tests.conftest import assert_frames_match, duck_query


@pytest.mark.parametrize("job,keys", [
    (friends.friend_suggestion_accuracy, ["k"]),
])
def test_matches_reference_sql(spark, sf001, job, keys):
    got = job(spark, sf001).toPandas()
    assert len(got)
    assert_frames_match(got, duck_query(sf001, reference_sql(job.__name__)), keys)


def test_accuracy_without_friendships_is_zero(spark):
    none = spark.createDataFrame([], "user_id long, friends string")
    none = none.selectExpr("user_id", "user_id AS friend_id")
    rows = friends.ops.suggestion_accuracy(none).collect()
    assert sorted(r["k"] for r in rows) == list(range(1, 11))
    assert all(r["hits"] == r["n_suggested"] == r["n_hidden"] == r["recall_at_k"] == 0 for r in rows)


def test_group_suggestions_match_dense_matrices(spark, scratch_dir):
    rng = np.random.default_rng(5)
    adj = rng.random((12, 9)) < 0.25
    adj[0] = False
    pairs = [(int(m) + 100, int(g) + 500) for m, g in zip(*np.nonzero(adj))]
    table = spark.createDataFrame(pairs + pairs[:3], "member_id long, group_id long")

    def step(n, other):
        d = np.maximum(n.sum(1), 1)
        s = 0.8 * (n @ other @ n.T) / np.outer(d, d)
        np.fill_diagonal(s, 1.0)
        return s

    n = adj.astype(float)
    members, groups = np.eye(12), np.eye(9)
    for _ in range(3):
        members, groups = step(n, groups), step(n.T, members)
    want = set()
    for m in range(12):
        if not adj[m].any():
            continue
        score = groups[:, adj[m]].mean(axis=1)
        best = sorted((-round(score[g], 9), g) for g in range(9) if not adj[m, g] and score[g] > 0)
        want |= {(m + 100, r + 1, g + 500, round(score[g], 8)) for r, (_, g) in enumerate(best[:10])}
    for _ in range(2):  # a second run replaces the first one's output
        got = simrank.run_group_suggestions(table, scratch_dir)
        assert {(r[0], r[1], r[2], round(r[3], 8)) for r in got.collect()} == want
