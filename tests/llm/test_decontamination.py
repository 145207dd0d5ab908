import itertools
import random

from pyspark.sql import functions as F

from sparkmine.llm import decontaminate as dc
from sparkmine.runtime import literal_table


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_seeds_survive_any_three_replaced_words_in_fifteen():
    for gone in itertools.combinations(range(15), 3):
        assert any(not {i + o for o in m} & set(gone) for m in dc.MASKS for i in range(15 - m[-1]))


def test_finds_passages_with_replaced_words_and_leaves_others(spark):
    rng = random.Random(5)
    item = words(rng, 30)
    edited = ["other" if i % 6 == 3 else w for i, w in enumerate(item)]
    half = [w if i % 2 else "other" for i, w in enumerate(item)]
    fill = lambda n: words(rng, n)
    short = words(rng, 5)
    docs = [
        (1, " ".join(fill(40) + item + fill(10))), (2, " ".join(fill(7) + edited).upper().replace(" ", ", ")), (3, " ".join(half)),
        (4, " ".join(item[:9] + fill(30))), (5, " ".join(fill(5) + item[10:28])), (6, None), (7, ""), (8, " ".join(short) + "."),
        (None, " ".join(item)), (9, " ".join(fill(2000) + item + fill(2000) + item)), (9, " ".join(fill(3))),
    ]
    df = literal_table(spark, docs, "doc_id long, text string").withColumn("item_id", F.lit("x")).withColumn("seed", F.lit(1))
    bench = literal_table(spark, [(7, " ".join(item)), (8, " ".join(short)), (9, None), (10, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in dc.find_leaks(df, bench).collect()}
    assert set(got) == {(1, 7), (2, 7), (5, 7), (8, 8), (None, 7), (9, 7)}
    assert (got[1, 7]["first_word"], got[1, 7]["same_words"], got[1, 7]["similarity"]) == (40, 30, 1.0)
    assert got[2, 7]["same_words"] == 25 and got[5, 7]["first_word"] == -5
    kept = dc.without_leaks(df, bench)
    assert kept.columns == df.columns and sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "4", "6", "7", "9"]
    assert dc.find_leaks(df.limit(0), bench).count() == 0 and dc.find_leaks(df, bench.limit(0)).count() == 0


def test_corpus_leaks_match_a_plain_search(spark, sf001):
    docs, bench = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    items = [(r["item_id"], r["text"]) for r in bench.collect()]
    want = {(d["doc_id"], i) for d in docs.select("doc_id", "text").collect() for i, t in items if t in d["text"]}
    got = {(r["doc_id"], r["item_id"]) for r in dc.find_leaks(docs, bench).collect()}
    assert want and got == want


def test_short_masks_survive_replaced_words():
    for n in range(5, 11):
        for gone in itertools.combinations(range(n), n - -(-4 * n // 5)):
            assert any(not {i + o for o in m} & set(gone) for m in dc.SHORT_MASKS for i in range(n - m[-1])), (n, gone)


def test_leaks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(dc, "CHUNK_WORDS", 13)
    rng = random.Random(8)
    items = {n: words(rng, n) for n in (3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 15, 22)}
    docs = {}
    for i in range(260):
        item = list(rng.choice(list(items.values())))
        for place in rng.sample(range(len(item)), min(len(item), rng.choice([0, 0, 1, 2, 3, 4]))):
            item[place] = "other"
        docs[i] = words(rng, rng.randrange(0, 40)) + item + words(rng, rng.randrange(0, 40))

    def leaked(doc, item):
        width = min(15, len(item))
        for first in range(-len(item), len(doc)):
            same = [0 <= first + i < len(doc) and doc[first + i] == w for i, w in enumerate(item)]
            if any(5 * sum(same[i : i + width]) >= 4 * width for i in range(len(item) - width + 1)):
                return True
        return False

    want = {(d, n) for d, doc in docs.items() for n, item in items.items() if leaked(doc, item)}
    df = literal_table(spark, [(i, " ".join(d)) for i, d in docs.items()], "doc_id long, text string")
    bench = literal_table(spark, [(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    for rows in (dc.BROADCAST_MAX_ROWS, 200):  # at once, and in parts
        monkeypatch.setattr(dc, "BROADCAST_MAX_ROWS", rows)
        assert {(r.doc_id, r.item_id) for r in dc.find_leaks(df, bench).collect()} == want
    assert len(want) > 100


def test_one_word_repeated_many_times(spark):
    rng = random.Random(1)
    item = words(rng, 5) + ["ha"] * 12 + words(rng, 5)
    rows = [(1, "ha " * 60_000), (2, "ha " * 500 + " ".join(item)), (3, "what is the capital of france " * 2)]
    bench = literal_table(spark, [(None, " ".join(item)), (5, "What is the capital of France?")], "item_id long, text string")
    found = dc.find_leaks(literal_table(spark, rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, None), (2, None), (3, 5)}
