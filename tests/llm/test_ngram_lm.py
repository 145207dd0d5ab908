import math
import random
import re
import tempfile
from collections import Counter

import numpy as np
from pyarrow import fs
from pyspark.sql import functions as F

from sparkmine.llm import jobs, ngram_lm
from sparkmine.runtime import literal_table


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", low) if w] + [None]


class PlainModel:
    """The same model with dictionaries, straight from its definition."""

    def __init__(self, texts):
        self.pairs = Counter(p for t in texts for p in zip(["begin", *map(str, tokens(t))], tokens(t)))
        self.words = Counter(w for t in texts for w in tokens(t))
        self.types = Counter(w for _, w in self.pairs)
        self.after = {}
        for (v, _), n in self.pairs.items():
            self.after.setdefault(v, []).append(n)
        self.d2, self.d1 = self.discount(self.pairs), self.discount(self.types)

    @staticmethod
    def discount(counts):
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            d = [0] + [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if all(0 < d[k] <= k for k in (1, 2, 3)):
                return d
        return [0, 0.5, 1.0, 1.5]

    def share(self, w):
        k, total = self.types[w], len(self.pairs)
        left = sum(self.d1[min(n, 3)] for n in self.types.values())
        return (k - self.d1[min(k, 3)]) / total + left / total / (len(self.words) + 1)

    def p(self, v, w):
        follows = self.after.get(v)
        if not follows:
            return self.share(w)
        n = self.pairs[v, w]
        return (n - self.d2[min(n, 3)] + sum(self.d2[min(x, 3)] for x in follows) * self.share(w)) / sum(follows)


def test_scores_match_the_definition_and_sum_to_one(spark, scratch_dir):
    rng = random.Random(2)
    vocab = [f"Wort{i}é" for i in range(60)]
    texts = [" ".join(rng.choices(vocab, weights=range(60, 0, -1), k=rng.randrange(40))) for _ in range(80)] + ["", None]
    model = ngram_lm.train_ngram_model(literal_table(spark, [(t,) for t in texts], "text string"), f"{scratch_dir}/model")
    plain = PlainModel(texts)
    assert (model.words, model.tokens, model.pair_types) == (len(plain.words), sum(plain.words.values()), len(plain.pairs))
    known = [w for w in plain.words]
    for v in ("begin", str(known[0]), "unseen"):
        assert abs(sum(plain.p(v, w) for w in known) + plain.p(v, "unseen") - 1) < 1e-9

    rows = [(i, t) for i, t in enumerate(texts)] + [(900, "never seen words"), (None, "WORT1é wort2é"), (901, "x" * 3_000_000 + " wort1é")]
    df = literal_table(spark, rows, "doc_id long, text string").withColumn("word", F.lit(1))
    got = {r["doc_id"]: r for r in ngram_lm.score_texts(df, model).collect()}
    for i, text in rows:
        own, r = tokens(text), got[i]
        score = sum(math.log10(plain.p(v, w)) for v, w in zip(["begin", *map(str, own)], own))
        base = sum(math.log10((plain.words[w] + 1) / (model.tokens + model.words + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in plain.words for w in own))
        assert math.isclose(r["score"], score, rel_tol=1e-9) and math.isclose(r["base_score"], base, rel_tol=1e-9)
    assert ngram_lm.score_texts(df.limit(0), model).count() == 0


def test_parts_outside_mounted_folders_leave_no_files(tmp_path, monkeypatch):
    store, scratch = tmp_path / "store", tmp_path / "scratch"
    store.mkdir()
    scratch.mkdir()
    monkeypatch.setattr(tempfile, "tempdir", str(scratch))
    np.arange(5).tofile(store / "0003.word")
    arrays = ngram_lm.ModelArrays(str(store))
    # A file system that stands for a remote one, as it isn't the local one itself.
    arrays.files, arrays.root = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "store"
    assert arrays.array(3, "word").tolist() == [0, 1, 2, 3, 4]
    assert not list(scratch.iterdir())


def test_untrained_model_scores(spark, scratch_dir):
    none = literal_table(spark, [], "text string")
    model = ngram_lm.train_ngram_model(none, f"{scratch_dir}/none")
    row = ngram_lm.score_texts(literal_table(spark, [(1, "a b")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["score"], row["base_score"]) == (3, 0, 0.0, 0.0)


def test_held_out_texts_score_above_single_words(spark, sf001):
    held = jobs.document_likelihood(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
