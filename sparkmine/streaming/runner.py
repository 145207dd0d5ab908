"""Stream sources and the upsert sink shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.runtime import list_children, literal_table, path_exists


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` as they appear in ``tables_dir``.

    The table is ``<name>.parquet``, a file or a folder of files, plus any later
    ``<name>-<part>.parquet``.
    """
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}{{,-*}}.parquet")


@dataclass
class KeyedTable:
    """A Parquet table with one row per key that batches of changed rows are merged into.

    Rows lie in ``buckets`` hash buckets of the columns ``by`` (the keys by
    default).  A merge rewrites only the buckets that its rows fall into, under
    the batch's own version, and then records which version of every bucket is
    current; so readers never see half a batch, and a repeated batch replaces
    its first attempt.  Large tables want more buckets, so that one holds about
    what a few tasks can rewrite.
    """

    spark: SparkSession
    root: str
    keys: list[str]
    by: list[str] | None = None
    buckets: int = 32

    def _current(self, before: int | None = None) -> dict[int, int]:
        """Version of every filled bucket, as of the last merge (older than ``before``)."""
        done = [int(v) for v in list_children(self.spark, f"{self.root}/current") if v.isdigit()]
        done = [v for v in done if before is None or v < before]
        while done:
            path = f"{self.root}/current/{max(done)}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return {r["bucket"]: r["version"] for r in self.spark.read.parquet(path).collect()}
            done.remove(max(done))
        return {}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/rows/{v}/_bucket={b}" for b, v in sorted(versions.items())])

    def rows(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The table, or the given buckets of it; None before anything was merged."""
        current = self._current()
        wanted = current if buckets is None else {b: current[b] for b in buckets}
        return self._read(wanted) if wanted else None

    def merge(self, version: int, changes: DataFrame) -> list[int]:
        """Put ``changes``, one whole row per key, in place of the rows of those keys; the buckets rewritten."""
        bucket = F.pmod(F.xxhash64(*(self.by or self.keys)), F.lit(self.buckets)).cast("int")
        # Stored first, so that the stream's stateful steps run once however often the changes are read.
        changes.write.mode("overwrite").parquet(f"{self.root}/changes/{version}")
        changes = self.spark.read.parquet(f"{self.root}/changes/{version}")
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
        current = self._current(before=version)
        old = {b: current[b] for b in touched if b in current}
        merged = self._read(old).join(changes.select(*self.keys), self.keys, "left_anti").unionByName(changes) if old else changes
        # Rebalancing gives a bucket one file, or several where it is large.
        merged = merged.withColumn("_bucket", bucket).hint("rebalance", "_bucket")
        merged.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/rows/{version}")
        current.update({b: version for b in touched})
        table = literal_table(self.spark, sorted(current.items()), "bucket int, version long")
        table.write.mode("overwrite").parquet(f"{self.root}/current/{version}")
        return touched


def run_upserts(
    changes: DataFrame,
    out_dir: str,
    keys: list[str],
    summary_key: str | None = None,
    summary: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run a streaming aggregation over what is available and return its maintained result table.

    Each batch's changed rows are merged into the :class:`KeyedTable` at
    ``<out_dir>/rows``.  With ``summary``, a second table at ``<out_dir>/summary``
    keeps one row per ``summary_key``, aggregated anew for the buckets that a
    batch touched.  A later run with the same folder continues where this one
    stopped.  State is kept in RocksDB, on disk, because keys never expire.
    """
    spark = changes.sparkSession
    by = [summary_key] if summary_key else None
    table = KeyedTable(spark, f"{out_dir}/rows", keys, by)
    totals = KeyedTable(spark, f"{out_dir}/summary", by or keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = table.merge(batch_id, batch)
        if summary and touched:
            totals.merge(batch_id, summary(table.rows(touched)))

    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
    )
    with disk_backed_state(spark):
        writer.start().awaitTermination()
    rows = (totals if summary else table).rows()
    if rows is None:
        rows = spark.createDataFrame([], changes.schema)
        return summary(rows) if summary else rows
    return rows


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Keep the state of streams started in this block in RocksDB, unless the session names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    if before.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_appends(rows: DataFrame, out_dir: str) -> None:
    """Append a stream of rows (such as a quarantine) to ``<out_dir>/rows`` as Parquet, exactly once."""
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
