"""Linear SVM jobs over the labelled-example table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import svm as ops
from sparkmine.runtime import literal_table, run_folder
from sparkmine.sources.tables import read_table, stored
from sparkmine.sources.vectors import parse_labelled_examples

WIDTH = 10
C_GRID = (1, 10, 50, 100, 200, 300, 400, 500)


def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_labelled_examples(read_table(spark, tables_dir, "examples"), WIDTH).rows


def example_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated examples ``example_id, features, label, split``; they and the quarantined rows are written."""
    return stored(parse_labelled_examples(read_table(spark, tables_dir, "examples"), WIDTH), "examples")


def _split(examples: DataFrame, name: str) -> DataFrame:
    return examples.filter(F.col("split") == name)


def svm_batch_first_step(spark: SparkSession, tables_dir: str, c: float = 100.0, eta: float = 3e-7) -> DataFrame:
    model, objective, delta = ops.first_batch_step(_split(_examples(spark, tables_dir), "train"), c, eta)
    return literal_table(spark, [(model.w, model.b, objective, delta)], "w array<double>, b double, objective double, delta double")


def run_svm_batch(examples: DataFrame, out_dir: str | None = None, c: float = 100.0, eta: float = 3e-7,
                  eps: float = 0.25, max_steps: int = 1000) -> ops.SvmTraining:
    """Full-gradient training on the train split; writes ``history`` and ``model`` under ``out_dir``."""
    spark = examples.sparkSession
    t = ops.svm_batch(_split(examples, "train"), c, eta, eps, max_steps)
    if out_dir is not None:
        ops.history_table(spark, t).write.mode("overwrite").parquet(f"{out_dir}/history")
        ops.model_table(spark, t).write.mode("overwrite").parquet(f"{out_dir}/model")
    return t


def svm_batch_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = run_svm_batch(_examples(spark, tables_dir), run_folder(spark, "svm-batch"))
    return literal_table(
        spark, [(t.steps, t.converged, t.model.w, t.model.b, t.objective)],
        "steps int, converged boolean, w array<double>, b double, objective double",
    )


def svm_batch_test_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _examples(spark, tables_dir)
    t = run_svm_batch(ex)
    return ops.svm_error(_split(ex, "test"), t.model)


def svm_sgd_training(spark: SparkSession, tables_dir: str, c: float = 100.0, eta: float = 1e-4, eps: float = 0.001) -> DataFrame:
    """One-row-at-a-time training: ``n_train, n_test, objective, error_rate``."""
    ex = _examples(spark, tables_dir)
    train, test = _split(ex, "train"), _split(ex, "test")
    t = ops.svm_local_descent(train, [c], batch_size=1, eta=eta, eps=eps)[float(c)]
    out = run_folder(spark, "svm-sgd")
    ops.history_table(spark, t).write.mode("overwrite").parquet(f"{out}/history")
    ops.model_table(spark, t).write.mode("overwrite").parquet(f"{out}/model")
    err = ops.svm_error(test, t.model).first()
    return literal_table(
        spark, [(train.count(), err["n"], t.objective, err["error_rate"])],
        "n_train long, n_test long, objective double, error_rate double",
    )


def svm_c_sweep(spark: SparkSession, tables_dir: str, cs: tuple[int, ...] = C_GRID) -> DataFrame:
    """Test error of row-at-a-time training for each penalty ``C`` (all trained together)."""
    ex = _examples(spark, tables_dir)
    train, test = _split(ex, "train"), _split(ex, "test")
    fits = ops.svm_local_descent(train, [float(c) for c in cs], batch_size=1, eta=1e-4, eps=0.001)
    rows = []
    for c in cs:
        err = ops.svm_error(test, fits[float(c)].model).first()
        rows.append((int(c), err["n"], err["error_rate"]))
    return literal_table(spark, rows, "c int, n_test long, error_rate double")


def run_svm_minibatch(
    raw_examples: DataFrame,
    out_dir: str,
    batch_size: int = 20,
    c: float = 100.0,
    eta: float = 1e-5,
    eps: float = 0.01,
) -> DataFrame:
    """The whole mini-batch SVM job.

    Validates examples (rejects to ``<out_dir>/quarantine``), trains on the
    train split in batches of ``batch_size`` rows, writes ``model`` and the
    per-round objective ``history``, and returns the test error row
    ``n_test, errors, error_rate``.
    """
    spark = raw_examples.sparkSession
    parsed = parse_labelled_examples(raw_examples, WIDTH)
    parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    parsed.rows.write.mode("overwrite").parquet(f"{out_dir}/examples")
    ex = spark.read.parquet(f"{out_dir}/examples")
    t = ops.svm_local_descent(_split(ex, "train"), [c], batch_size, eta, eps)[float(c)]
    ops.model_table(spark, t).write.mode("overwrite").parquet(f"{out_dir}/model")
    ops.history_table(spark, t).write.mode("overwrite").parquet(f"{out_dir}/history")
    return ops.svm_error(_split(ex, "test"), t.model).select(
        F.col("n").alias("n_test"), "errors", "error_rate"
    )


def svm_minibatch_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_svm_minibatch(read_table(spark, tables_dir, "examples"), run_folder(spark, "svm-minibatch"))
