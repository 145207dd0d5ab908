"""Where iterative and streaming jobs keep their state, and how they cut lineage.

Iterative jobs write each finished step as a Parquet table under a run folder
and read it back.  That write is the lineage cut (no growing plans over 40
iterations), it survives losing any executor, and it lets a stopped run resume
from its last finished step.  Run folders live under the cluster's shared
``spark.checkpoint.dir``; a local session without one gets a private temporary
folder, which is the only place this library ever picks a folder itself.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

# Largest row count we hand to a broadcast join without letting Spark decide.
BROADCAST_MAX_ROWS = 2_000_000


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to Python workers.

    Modules whose functions run inside pandas/Arrow tasks call this at import
    so that executors need only NumPy and pandas, not this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Private folders picked for local sessions that name no checkpoint folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder;
    on a cluster a missing setting is an error, since executors cannot share
    a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="sparkmine-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """``out_dir`` when given, else a new folder for this run under the checkpoint root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def scalar_row(spark: SparkSession, values: dict) -> DataFrame:
    """A one-row DataFrame of literal values, built without a Python worker."""
    def typed(v):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return F.lit(v)
        return F.lit(v).cast("long" if isinstance(v, int) else "double")

    return spark.range(1).select(*[typed(v).alias(k) for k, v in values.items()])


def _lit(v):
    if isinstance(v, (list, tuple)):
        return F.array(*[_lit(x) for x in v])
    return F.lit(v)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small driver-made table, built from literals inside the JVM.

    ``schema`` is a DDL string such as ``"a int, b array<double>"``; columns
    are cast to it.  Meant for model-sized results (histories, centroids).
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(", ")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[_lit(v).alias(n) for v, (n, _) in zip(r, fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(n).cast(t).alias(n) for n, t in fields]
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reused(df: DataFrame) -> DataFrame:
    """Cache ``df`` (memory, spilling to disk) when it is not cached yet.

    Operators that read their input several times call this so the input's
    scan, parsing and deduplication run once; lost blocks are recomputed from
    lineage.
    """
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        return df
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None):
    """Mark ``df`` for a broadcast join only when its row count is within ``max_rows``.

    ``rows`` may pass a count already known; otherwise one count job measures it.
    Beyond the bound the plain DataFrame is returned and Spark shuffles both sides.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


@dataclass
class StepStore:
    """Per-step tables of an iterative job under one run folder.

    ``save(name, step, df)`` writes ``<root>/<name>/step=<n>`` and returns the
    table read back; ``finish(step, history_df)`` records the step's history row
    last, so a step counts as finished only when everything it wrote is complete.
    """

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self._written: set[str] = set()

    def _path(self, name: str, step: int) -> str:
        return f"{self.root}/{name}/step={step:06d}"

    def save(self, name: str, step: int, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = self._path(name, step)
        df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
        self._written.add(path)
        return self.spark.read.parquet(path)

    def release(self, name: str, step: int) -> None:
        """Delete a step table this store wrote itself during this run; others are kept."""
        path = self._path(name, step)
        if path in self._written:
            fs, jpath = _fs(self.spark, path)
            fs.delete(jpath, True)
            self._written.discard(path)

    def load(self, name: str, step: int) -> DataFrame:
        return self.spark.read.parquet(self._path(name, step))

    def finish(self, step: int, history: DataFrame | dict) -> None:
        """Record step ``step`` as finished with its history row(s).

        ``history`` is a DataFrame or a dict of scalars (built as a one-row
        table inside the JVM, which is much cheaper than shipping Python rows).
        """
        if isinstance(history, dict):
            history = scalar_row(self.spark, {"step": step, **history})
        history.coalesce(1).write.mode("overwrite").parquet(self._path("history", step))

    def finished_steps(self) -> list[int]:
        done = []
        for child in list_children(self.spark, f"{self.root}/history"):
            if child.startswith("step=") and path_exists(
                self.spark, f"{self.root}/history/{child}/_SUCCESS"
            ):
                done.append(int(child.split("=", 1)[1]))
        return sorted(done)

    def saved_steps(self, name: str) -> list[int]:
        """Steps of table ``name`` whose write completed."""
        done = []
        for child in list_children(self.spark, f"{self.root}/{name}"):
            if child.startswith("step=") and path_exists(self.spark, f"{self.root}/{name}/{child}/_SUCCESS"):
                done.append(int(child.split("=", 1)[1]))
        return sorted(done)

    def last_finished(self) -> int | None:
        steps = self.finished_steps()
        return steps[-1] if steps else None

    def history(self) -> DataFrame | None:
        steps = self.finished_steps()
        if not steps:
            return None
        paths = [self._path("history", s) for s in steps]
        return self.spark.read.parquet(*paths)


def matching_store(root: str, inputs: DataFrame, **params) -> StepStore:
    """The step store under ``root`` of a run over exactly these rows and parameters.

    Its folder is named by a checksum of both, so a stopped run that is started
    again resumes, while other data or parameters in the same ``root`` start afresh.
    """
    spark = inputs.sparkSession
    row = F.xxhash64(*[F.col(f"`{c}`") for c in inputs.columns])
    rows = inputs.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 32)))).first()
    name = hashlib.sha256(repr((tuple(rows), sorted(params.items()))).encode()).hexdigest()[:16]
    return StepStore(spark, f"{root}/state/{name}")


def with_dense_index(df: DataFrame, order_cols: list[str], name: str = "idx") -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... following ``order_cols`` (which must be unique).

    The rows are range-partitioned by a global sort, numbered within each
    partition, and offset by the sizes of the partitions before it.  Only the
    per-partition counts (one row per partition) reach the driver.  The result
    is checkpointed so the numbering never changes on recomputation.
    """
    tagged = checkpointed(
        df.orderBy(*order_cols).select(
            "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
        )
    )
    counts = sorted(tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += n
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(0).cast("long"))
    offset = F.element_at(F.create_map(*offsets), F.col("_pid"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.withColumn(name, (offset + local).cast("long")).drop("_pid", "_mid")


def sized_partitions(df: DataFrame, rows: int, rows_per_partition: int = 1_000_000) -> DataFrame:
    """Spread ``df`` over ``ceil(rows / rows_per_partition)`` partitions.

    Iterative jobs that scan the same table hundreds of times want partitions
    of a sensible size: small inputs collapse to one partition (a global
    aggregate then needs no exchange), large ones spread over many tasks.
    """
    parts = max(1, -(-rows // rows_per_partition))
    return df.coalesce(1) if parts == 1 else df.repartition(parts)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shuffle_files_removed(spark: SparkSession):
    """Run a block in which every query drops its shuffle files when it ends.

    Otherwise they stay until the driver collects garbage, and a long loop
    that writes each step fills the disks with the shuffles of all steps.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


@contextmanager
def small_partitions(spark: SparkSession, at_least: int):
    """Run a block whose shuffles end in many partitions of a few MB each.

    For joins that turn a row into many: with partitions of the usual size a task
    would aggregate several GB.  Shuffles start with ``at_least`` partitions, or the
    session's number if that is higher.
    """
    parts = max(at_least, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with _setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"), _setting(spark, "spark.sql.shuffle.partitions", str(parts)):
        yield


def without_adaptive_planning(spark: SparkSession):
    """Run a block with adaptive query execution off, restoring the setting afterwards.

    For driver loops of small global aggregations over cached rows there is
    no shuffle for AQE to re-plan, and its bookkeeping costs more than the
    aggregation itself.  Jobs with real shuffles keep AQE on.
    """
    return _setting(spark, "spark.sql.adaptive.enabled", "false")
