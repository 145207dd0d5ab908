import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import embeddings



def brute(rows, min_cosine):
    ok = lambda v, label: label is not None and v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    use = [(i, np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if ok(v, label)]
    links = {i: set() for i, _, _ in rows}
    for i, a, la in use:
        for j, b, lb in use:
            if i != j and la == lb and len(a) == len(b) and a @ b >= min_cosine:
                links[i].add(j)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


@pytest.mark.parametrize("asking_rows", [16384, 7])
def test_links_match_brute_force(spark, monkeypatch, asking_rows):
    monkeypatch.setattr(embeddings, "ASKING_ROWS", asking_rows)
    rng = np.random.default_rng(8)
    rows = []
    for centre in rng.normal(size=(60, 16)):
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows) * 5 + 3, (centre + rng.normal(size=16) * rng.choice([0, 0.02, 0.15])).tolist(), int(rng.integers(0, 2))))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1e-200] * 16, [1e200] * 16, [1.0] * 15, [1.0] * 15]
    rows += [(10_000 + i, v, 1) for i, v in enumerate(odd)] + [(20_000, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embeddings.near_duplicate_vectors(df).collect()}
    want = {i: w for i, w in brute([r for r in rows if r[0] not in (10_006, 10_007)], 0.98).items()}
    assert {i: got[i] for i in want} == want
    assert got[10_006] == (1, 10_006, True) and got[10_007] == (1, 10_006, False)
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_corpus_embeddings_match_brute_force(spark, sf001):
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in df.collect()]
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embeddings.near_duplicate_vectors(df).collect()}
    assert got == brute(rows, 0.98)
