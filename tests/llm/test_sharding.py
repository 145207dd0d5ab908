import zlib

from pyspark.sql import functions as F

from sparkmine.llm import shards
from sparkmine.runtime import literal_table


def placed(df, n, store):
    return shards.shard_documents(df, n, store).toPandas()


def check_places(rows):
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_shards_have_near_equal_bytes_and_gapless_places(spark, scratch_dir):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr("repeat('é', cast(id % 97 as int))").alias("text"))
    rows = placed(docs, 8, f"{scratch_dir}/map")
    texts = {i: "é" * (i % 97) for i in range(5000)}
    assert all(s == len(texts[i].encode()) + 1 for i, s in zip(rows["doc_id"], rows["size"]))
    assert all(c == zlib.crc32(texts[i].encode()) for i, c in zip(rows["doc_id"], rows["text_crc32"]))
    held = rows.groupby("shard")["size"].sum()
    assert len(held) == 8 and held.max() <= 1.01 * held.mean()
    check_places(rows)


def test_growing_edits_the_stored_map_and_moves_few_slots(spark, scratch_dir):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    store = f"{scratch_dir}/map"
    before = placed(docs, 4, store).set_index("doc_id")["shard"]
    after = placed(docs, 5, store)
    assert shards.map_versions(spark, store) == [1, 2] and set(after["map_version"]) == {2}
    check_places(after)
    after = after.set_index("doc_id")["shard"]
    moved = before != after.loc[before.index]
    assert 0.1 < moved.mean() < 0.3
    held = after.value_counts()
    assert held.max() <= 1.1 * held.min()
    assert shards.read_slot_map(spark, store, 1).agg(F.max("shard")).first()[0] == 3


def test_odd_rows_and_an_empty_table(spark, scratch_dir):
    rows = [(None, None), (None, "a"), (3, None), (4, ""), (4, ""), (5, "x" * 200_000)]
    docs = literal_table(spark, rows, "doc_id long, text string").withColumn("shard", F.lit("other"))
    out = placed(docs, 3, f"{scratch_dir}/odd")
    assert sorted(out["size"]) == [1, 1, 1, 1, 2, 200_001]
    check_places(out)
    assert placed(docs.limit(0), 3, f"{scratch_dir}/none").empty
