import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import periodic


def brute(words, least):
    """Every run, found by comparing the words with themselves shifted by each period."""
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + q - start >= 2 * q:
                    runs.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in runs.items() if e - s >= least)


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("block", [1 << 20, 3])
def test_runs_match_brute_force(monkeypatch, block):
    monkeypatch.setattr(periodic, "BLOCK", block)
    rng = np.random.default_rng(4)
    for _ in range(400):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 60))
        if len(words) and rng.random() < 0.5:
            words = np.resize(words[: rng.integers(1, len(words) + 1)], len(words))
        found = periodic.periodic_runs(np.r_[words, 9].astype(np.int32), 2)
        assert sorted((int(s), int(e - s), int(q)) for s, e, q in zip(*found)) == brute(words.tolist(), 2)


def test_texts_collapse_to_one_period(spark):
    # Made up: stuck phrases, and texts without words.
    texts = [
        None, "", " \n ", "one two", "a\tb " * 6, "so it goes " * 5 + "and so it goes", "x " * 30_000, "x " * 11,
        "A a " * 8, "é é " * 12, " ".join(map(str, range(3000))) + " " + "1 2 3 " * 900, "y " * 12 + "z " * 12,
    ]
    rows = [(i if i != 3 else None, t) for i, t in enumerate(texts)] + [(4, texts[4])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in periodic.collapse_runs(df).collect())
    want = []
    for i, text in rows:
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = brute(words, 12) if len(words) < 10_000 else [(0, len(words), 1)]
        want.append((str(i), runs, collapsed(words, runs)))
    assert got == sorted(want)
    assert periodic.collapse_runs(df.limit(0)).count() == 0


def test_corpus_texts_match_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect() if len((r.text or "").split()) < 600}
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic.collapse_runs(docs).collect()}
    assert len(texts) > 50
    for doc_id, words in texts.items():
        assert found[doc_id] == brute(words, 12)
