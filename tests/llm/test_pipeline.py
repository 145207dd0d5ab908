import corpus_pipeline as pipeline
from pyspark.sql import functions as F

from sparkmine.llm import simhash
from sparkmine.runtime import literal_table


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = literal_table(spark, [(-1, None, None), (-2, "", "en"), (-3, "12 - 3", None)], "doc_id long, text string, lang string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    items = [r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    counts = []
    for name, stage in pipeline.STAGES:
        columns, before = docs.columns, docs
        docs = stage(spark, docs, sf001).checkpoint()
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
        if name == "language":
            assert {r["doc_id"] for r in before.select("doc_id").subtract(docs.select("doc_id")).collect()} == {-1, -2, -3}
        if name == "line_dedup":
            assert docs.where(F.char_length("text") != F.col("n_chars")).count() == 0
            assert docs.agg(F.sum("n_chars")).first()[0] < before.agg(F.sum("n_chars")).first()[0]
        if name == "decontamination":
            assert not any(i in r["text"] for r in docs.select("text").collect() for i in items)
    assert counts[0] == counts[1] > counts[2] > counts[3] == counts[4] > 0.8 * counts[0]


def test_one_row_per_group_with_null_ids_and_repeats(spark):
    rows = [(None, "a b"), (4, "a b"), (3, "A b"), (3, "a b"), (None, "c d e"), (None, "c d e"), (9, "x y"), (9, "x y")]
    docs = literal_table(spark, rows, "doc_id long, text string").withColumn("doc_key", F.lit("own"))
    got = simhash.one_text_per_group(docs, 3, 3)
    assert got.columns == docs.columns
    ids = sorted(str(r["doc_id"]) for r in got.collect())
    assert ids == ["3", "9", "None"]


def test_run_returns_tokens(spark, sf0001):
    out = pipeline.run(spark, sf0001)
    assert out.columns == ["doc_id", "token_ids", "text"] and out.count() > 100
