import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sparkmine.llm import simhash
from sparkmine.llm.links import components
from sparkmine.runtime import literal_table


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", low) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, bits, distance):
    group = dict(zip(ids, ids))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in zip(ids, bits):
        for j, b in zip(ids, bits):
            if i < j and (a ^ b).bit_count() <= distance:
                x, y = root(i), root(j)
                group[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def test_trie_join_connects_all_near_fingerprints(spark):
    rng = random.Random(1)
    bits = {0, 1, 3, 7, 2**64 - 1, 2**63}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            for _ in range(rng.randrange(4)):
                centre ^= 1 << rng.randrange(64)
            bits.add(centre)
    ids, bits = [100 + 3 * i for i in range(len(bits))], sorted(bits, key=lambda _: rng.random())
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    entries = spark.createDataFrame(list(zip(ids, signed)), "id long, bits long")
    want = {i: c for i, c in brute_components(ids, bits, 3).items() if i != c}
    for trie_rows in (100_000, 3):  # the second cuts tries into pairs of subtries
        links = simhash.near_fingerprints(entries, 3, trie_rows)
        assert {r["id"]: r["component_id"] for r in components(links).collect()} == want


def test_groups_of_texts_match_brute_force(spark):
    rng = random.Random(4)
    base = [rng.choice(["Alpha", "beta", "Gämma", "dELTA", "x1"]) + str(rng.randrange(99)) for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), "\t".join(base) + "\n", " ".join(base[:-1]), " ".join(base[:200]), "one", "one two",
             "ONE\x0btwo", "", None, " \n ", "a b c d", "a b c d", "z " * 3000]
    rows = [(10 * i + 5, t) for i, t in enumerate(texts)]
    df = literal_table(spark, rows, "doc_id long, text string").withColumn("bits", F.lit("x"))
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_texts(df, 3, 3).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = brute_components([i for i, _ in rows], prints, 3)
    assert got == {i: (f"{p:016x}", groups[i]) for (i, _), p in zip(rows, prints)}
    assert simhash.near_duplicate_texts(df.limit(0), 3, 3).count() == 0
    odd = literal_table(spark, [(None, "lonely words"), (None, "one two"), (3, "one two"), (3, "one two")], "doc_id long, text string")
    assert sorted(str(r["component_id"]) for r in simhash.near_duplicate_texts(odd, 3, 3).collect()) == ["3", "3", "3", "None"]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(500, 600)] + [(7, 7), (2000, 1999)]
    got = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 61)} | {i: 500 for i in [*range(501, 600), 1000]} | {2000: 1999}
    assert got == want
