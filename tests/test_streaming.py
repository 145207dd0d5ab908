import pytest
from pyspark.sql import functions as F

from sparkmine.plans import reference_sql
from sparkmine.streaming import jobs
from sparkmine.streaming.runner import KeyedTable
from tests.conftest import assert_frames_match, duck_query

CASES = [
    ("streaming_item_counts", ["item"]),
    ("streaming_pair_counts", ["item_a", "item_b"]),
    ("streaming_contact_degrees", ["account_id"]),
    ("streaming_link_indegree", ["page_id"]),
    ("ratings_upsert_stream", ["user_id", "item_id"]),
    ("daily_item_rating_counts", ["item_id", "day"]),
    ("streaming_title_scores", ["item_id"]),
]


def _normalise(df):
    for col in df.columns:
        if str(df[col].dtype).startswith("datetime64"):
            df[col] = df[col].dt.tz_localize(None) if df[col].dt.tz is not None else df[col]
            df[col] = df[col].astype("datetime64[us]")
        if col == "day":
            df[col] = df[col].astype(str)
    return df


def test_a_table_stored_as_a_folder_streams_like_a_file(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/baskets.parquet").repartition(3).write.parquet(f"{scratch_dir}/baskets.parquet")
    both = [sorted(map(str, jobs.streaming_item_counts(spark, d).collect())) for d in (sf0001, scratch_dir)]
    assert both[0] == both[1] and both[0]


def test_late_files_change_only_what_they_touch(spark, sf0001, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    newer = F.pmod(F.xxhash64("user_id", "rated_at"), F.lit(3)) == 0
    ratings.filter(newer).write.parquet(f"{tables}/ratings.parquet")
    jobs.streaming_title_scores(spark, tables, out)
    ratings.filter(~newer).write.mode("append").parquet(f"{tables}/ratings.parquet")
    got = _normalise(jobs.streaming_title_scores(spark, tables, out).toPandas())
    want = _normalise(duck_query(sf0001, reference_sql("streaming_title_scores")))
    assert_frames_match(got, want, ["item_id"])


def test_a_merge_rewrites_only_its_buckets(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir, ["id"], buckets=16)
    assert table.rows() is None
    table.merge(0, spark.range(100).selectExpr("id", "'old' AS v"))
    change = spark.createDataFrame([(5, "new"), (500, "new")], "id long, v string")
    for _ in range(2):  # a repeated batch replaces its first attempt
        assert 1 <= len(table.merge(1, change)) <= 2
    assert dict(table.rows().collect()) == {**{i: "old" for i in range(100)}, 5: "new", 500: "new"}
