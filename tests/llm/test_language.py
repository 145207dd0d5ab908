import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from sparkmine.llm import jobs, language
from sparkmine.runtime import literal_table


def test_best_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    sizes = np.array([0, 5, 1, 4, 0, 6])
    scores = -rng.random((sizes.sum(), 3)).astype(np.float32) * 9
    got = language.best_path(scores, sizes, 4.0)
    for a, n in zip(np.cumsum(sizes) - sizes, sizes):
        value = lambda path: sum(scores[a + t, s] for t, s in enumerate(path)) - 4 * sum(x != y for x, y in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(3), repeat=int(n))))
        assert abs(value(got[a : a + n]) - best) < 1e-4


def test_mixed_text_gets_spans_and_odd_rows_a_result(spark):
    rng = random.Random(1)
    vocab = {"aa": "the of and with this that which from".split(), "bb": "der und nicht über schön zwischen".split(), "ru": "это также потому который".split()}
    say = lambda lang, n: " ".join(rng.choices(vocab[lang], k=n))
    train = [(say(lang, 60), lang) for lang in vocab for _ in range(5)] + [(None, "aa"), ("text", None), ("", "bb")]
    model = language.train_language_model(literal_table(spark, train, "text string, lang string"))
    assert model.languages == ["aa", "bb", "ru"]
    first, second = say("aa", 40), say("bb", 30)
    rows = [(1, f"{first}. {second}!"), (2, say("ru", 5)), (3, None), (4, ""), (5, "12 -- 34"), (6, "日本語"), (None, say("bb", 9)), (7, say("aa", 50_000))]
    df = literal_table(spark, rows, "doc_id long, text string").withColumn("lang", F.lit("zz"))
    got = {r["doc_id"]: r for r in language.identify_languages(df, model).collect()}
    spans = [(s["lang"], s["start"], s["end"]) for s in got[1]["spans"]]
    assert spans == [("aa", 0, len(first)), ("bb", len(first) + 2, len(first) + 2 + len(second))]
    assert {i: r["lang_pred"] for i, r in got.items() if i != 6} == {1: "bb" if len(second.replace(" ", "")) > len(first.replace(" ", "")) else "aa", 2: "ru", 3: "und", 4: "und", 5: "und", None: "bb", 7: "aa"}
    assert got[6]["lang_pred"] in model.languages and got[2]["score"] == 1.0 and got[3]["score"] == 0.0 and got[3]["spans"] == []
    assert language.identify_languages(df.limit(0), model).count() == 0
    nothing = language.train_language_model(literal_table(spark, [(None, None)], "text string, lang string"))
    assert {r["lang_pred"] for r in language.identify_languages(df, nothing).collect()} == {"und"}


def test_held_out_accuracy(spark, sf001):
    found = jobs.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.98


def test_marks_alone_are_no_letters_and_all_planes_count(spark):
    model = language.train_language_model(literal_table(spark, [("the of and \U00030000\U00030001", "en")], "text string, lang string"))
    texts = ["\u2764\ufe0f", "\u0301 \u0301", "e\u0301te\u0301", "\U00030000\U00030005", "\U0002f800"]
    rows = literal_table(spark, list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(rows, model).collect()}
    assert got == {0: ("und", 0.0), 1: ("und", 0.0), 2: ("en", 1.0), 3: ("en", 1.0), 4: ("en", 1.0)}


def test_texts_in_several_known_languages_stay(spark):
    rng = random.Random(2)
    vocab = {"aa": "the of and with this that which from".split(), "bb": "der und nicht über schön zwischen".split(), "cc": "это также потому который".split()}
    say = lambda lang, n: " ".join(rng.choices(vocab[lang], k=n))
    model = language.train_language_model(literal_table(spark, [(say(lang, 300), lang) for lang in vocab], "text string, lang string"))
    noise = " ".join("".join(rng.choices("qxzjkvwypfg", k=6)) for _ in range(60))
    texts = [" ".join(say(lang, 30) for lang in vocab), say("bb", 4), "日本語の文章です", noise, "12 -- 34", None, say("aa", 30) + " 日本語"]
    rows = literal_table(spark, list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in language.in_known_languages(rows, model).collect()} == {0, 1, 6}
