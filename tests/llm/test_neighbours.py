import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import neighbours


def brute(vectors, queries, k):
    """The exact answers: ``{query: [(score, id), ...]}`` by score, then id."""
    found = {}
    for q, x in queries:
        scores = [(-float((np.array(x, float) * np.array(v, float)).sum()), i) for i, v in vectors if i != q and len(v) == len(x)]
        found[q] = [(i, -s) for s, i in sorted(set(scores))[:k]]
    return found


def answers(found):
    rows = {}
    for r in found.orderBy("query_id", "rank").collect():
        rows.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(rows[r.query_id])
    return rows


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(2)
    rows = [(i * 3, (rng.normal(size=6) * rng.choice([1, 5])).tolist()) for i in range(40)]
    rows += [(1000 + i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for i in range(300)]  # equal ones answer by id
    rows += [(2000 + i, [1.0, float(i)]) for i in range(3)] + [rows[0], rows[50]]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [None] + [1.0] * 5]
    df = spark.createDataFrame(rows + [(3000 + i, v) for i, v in enumerate(odd)] + [(None, rows[1][1])], "vec_id long, embedding array<double>")
    df = df.withColumn("score", F.lit("clash"))
    got = answers(neighbours.nearest_vectors(df, df, 5))
    want = brute(rows, rows, 5)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]])
    assert neighbours.nearest_vectors(df.limit(0), df).count() == 0
    assert neighbours.nearest_vectors(df, df.limit(0)).count() == 0


@pytest.mark.parametrize("factor", [32, 8])
def test_recall_on_corpus_embeddings(spark, sf001, monkeypatch, factor):
    monkeypatch.setattr(neighbours, "SHARD_FACTOR", factor)
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in df.collect() if r.embedding]
    got = answers(neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0")))
    want = brute(rows, [r for r in rows if r[0] % 20 == 0], 20)
    assert got.keys() == want.keys()
    assert np.mean([len(dict(got[q]).keys() & dict(want[q]).keys()) / 20 for q in want]) >= 0.95


def test_graph_finds_neighbours_among_near_copies():
    rng = np.random.default_rng(9)
    x = np.concatenate([rng.normal(size=(2000, 16)), rng.normal(size=16) + rng.normal(size=(1000, 16)) * 1e-3])
    nodes = neighbours.padded(x / np.linalg.norm(x, axis=1, keepdims=True))
    found, _ = neighbours.beam_search(nodes, neighbours.build_graph(nodes), neighbours.start_nodes(len(nodes)), nodes[::20], neighbours.BEAM)
    exact = np.argsort(-(nodes[::20].astype(float) @ nodes.T.astype(float)), axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(exact.tolist(), found.tolist())]) >= 0.9
