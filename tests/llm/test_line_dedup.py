import random

from pyspark.sql import functions as F

from sparkmine.llm import line_dedup as ld
from sparkmine.runtime import literal_table


def line(rng, n=12):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def test_shortest_passages_cover_every_longer_one_without_leaving_it():
    rng = random.Random(2)
    for _ in range(60):
        sizes = rng.choices([0, 1, 3, 7, 12, 30, 55], k=14)
        shortest = ld.shortest_passages([line(rng, n).encode() for n in sizes])
        for first in range(14):
            for end in range(first + 1, 15):
                full = [i for i in range(first, end) if sizes[i]]
                words = sum(sizes[first:end])
                inside = {i for a, b in shortest if first <= a and b <= end for i in range(a, b)}
                enough = words >= 50 or (words >= 16 and len(full) >= 2)
                assert inside >= set(full) if enough else not inside


def test_short_passages_go_whole(spark):
    rng = random.Random(4)
    passages = [[line(rng, 60 // n + 1) for _ in range(n)] for n in (2, 3, 4, 5, 6) for _ in range(8)]
    # Paragraphs with blank lines between them, and a line that repeats at once.
    passages += [[line(rng), "", line(rng)], [line(rng)] * 2]
    texts = [[line(rng) for _ in range(rng.randrange(1, 4))] + p + [line(rng)] for p in passages for _ in range(3)]
    rows = [(i, "\n".join(t)) for i, t in enumerate(texts)]
    out = ld.drop_repeated_passages(literal_table(spark, rows, "doc_id long, text string")).collect()
    assert sorted(r["removed_chunks"] for r in out) == [0] * len(passages) + [1] * 2 * len(passages)
    left = {r["doc_id"]: r["text"].split("\n") for r in out}
    for i, p in enumerate(passages):
        own = [[x for x in texts[d] if x not in p] for d in range(3 * i, 3 * i + 3)]
        got = [left[d] for d in range(3 * i, 3 * i + 3)]
        assert sum(g == o for g, o in zip(got, own)) == 2 and sum(g == texts[3 * i + k] for k, g in enumerate(got)) == 1


def test_repeated_passages_stay_once(spark):
    rng = random.Random(3)
    passage = [line(rng) for _ in range(12)]
    long_line = line(rng, 60)
    texts = {i: [line(rng) for _ in range(3)] + passage + [line(rng) for _ in range(4)] for i in range(6)}
    texts |= {i: [line(rng), long_line, line(rng)] for i in range(6, 9)}
    texts |= {9: ["Short line.", "All rights reserved."], 10: ["Short line.", "All rights reserved."], 11: [line(rng) for _ in range(30)]}
    rows = [(i, "\n".join(t)) for i, t in texts.items()] + [(12, None), (13, ""), (None, "\n\n"), (11, "\n".join(texts[11]))]
    df = literal_table(spark, rows, "doc_id long, text string").withColumn("removed_chunks", F.lit("own")).withColumn("chunk", F.lit(7))
    out = ld.drop_repeated_passages(df)
    assert out.columns == [*df.columns, "removed_chunks_"]
    got = [(r["doc_id"], r["text"], r["removed_chunks_"]) for r in out.collect()]
    assert len(got) == len(rows)
    # Whole lines go, in order, and only lines that stand elsewhere.
    for i, text, removed in got:
        if i in texts:
            left = iter(texts[i])
            assert all(any(x == y for y in left) for x in (text.split("\n") if text else []))
            assert removed or text == "\n".join(texts[i])
    everything = [x for _, t, _ in got for x in (t or "").split("\n")]
    assert all(x in everything for x in passage) and everything.count(long_line) == 1
    copies = sum(everything.count(x) for x in passage)
    assert copies == 12
    own = [x for i, t in texts.items() for x in t if x not in passage and i < 9 and x != long_line]
    assert all(x in everything for x in own)
    odd = {(i, t, n) for i, t, n in got if i not in texts}
    assert odd == {(12, None, 0), (13, "", 0), (None, "\n\n", 0)}
    assert all(n == 0 for i, _, n in got if i in (9, 10, 11))
    assert ld.drop_repeated_passages(df.limit(0)).count() == 0
