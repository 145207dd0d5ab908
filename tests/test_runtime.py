import pytest
from pyspark.sql import functions as F

from sparkmine import runtime


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_folder_gets_a_private_one():
    s = _Session("local[2]")
    root = runtime.checkpoint_root(s)
    assert root and s.sparkContext.dir == root
    assert runtime.checkpoint_root(s) == root


def test_cluster_session_without_folder_is_an_error():
    with pytest.raises(RuntimeError):
        runtime.checkpoint_root(_Session("yarn"))


def test_dense_index_follows_order_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    got = runtime.with_dense_index(df, ["k"], "i").orderBy("i").collect()
    assert [r["i"] for r in got] == list(range(1000))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_literal_table_and_scalar_row(spark):
    t = runtime.literal_table(spark, [(1, [1.0, 2.0], "a"), (2, [], "b")], "n int, v array<double>, s string")
    assert [tuple(r) for r in t.collect()] == [(1, [1.0, 2.0], "a"), (2, [], "b")]
    assert runtime.literal_table(spark, [], "n int").count() == 0
    row = runtime.scalar_row(spark, {"a": 1, "b": 2.5, "c": True}).first()
    assert (row["a"], row["b"], row["c"]) == (1, 2.5, True)
    assert dict(runtime.scalar_row(spark, {"a": 1}).dtypes)["a"] == "bigint"


def test_step_store_marks_only_finished_steps(spark, scratch_dir):
    store = runtime.StepStore(spark, scratch_dir)
    store.save("x", 0, spark.range(3))
    assert store.last_finished() is None
    store.finish(0, {"v": 1})
    store.save("x", 1, spark.range(2))
    assert store.finished_steps() == [0] and store.saved_steps("x") == [0, 1]
    store.release("x", 0)
    assert store.saved_steps("x") == [1]
    # A step written by an earlier run is never deleted by a new store.
    runtime.StepStore(spark, scratch_dir).release("x", 1)
    assert store.saved_steps("x") == [1]
