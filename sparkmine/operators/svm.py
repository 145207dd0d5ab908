"""Linear soft-margin SVM trained by descent on the primal objective.

``f(w, b) = 0.5 |w|^2 + C * sum_i max(0, 1 - m_i)`` with ``m_i = y_i (w . x_i + b)``:
a sum over rows, not a mean, and ``b`` is not regularised.  A descent step on
a set of rows first moves ``w`` by ``-eta * (w - C * sum y_i x_i)`` over the
rows with ``m_i < 1``, then moves ``b`` by ``-eta * (-C * sum y_i)`` over the
rows whose margin under the *new* ``w`` and the old ``b`` is below 1.
Progress is ``delta = 100 |f_prev - f| / f_prev``.

Full-gradient training (:func:`svm_batch`) is a driver loop of global
aggregations over the stored training rows; the model (``d + 1`` doubles) is
the only state that moves.  Row-at-a-time and small-batch training
(:func:`svm_local_descent`) cannot afford one Spark job per row, so each round
every shard (a hash bucket of example ids) runs the sequential updates over its
own rows in an Arrow-batched task, and the shard models are averaged weighted
by shard size (parallel SGD, Zinkevich et al. 2010).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sparkmine.functions.columns import UNROLL_MAX_TERMS, Constants
from sparkmine.runtime import literal_table, ship_by_value, sized_partitions, without_adaptive_planning

ship_by_value(__name__)


@dataclass
class SvmModel:
    w: list[float]
    b: float = 0.0


@dataclass
class SvmTraining:
    """A trained model with its objective history ``(step, objective, delta)``."""

    model: SvmModel
    steps: int = 0
    converged: bool = False
    objective: float = 0.0
    history: list[tuple[int, float, float]] = field(default_factory=list)


def _vec(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def margin(model: SvmModel) -> Column:
    """``y (w . x + b)`` of each row (``features``, ``label``)."""
    w = Constants([*model.w, model.b], "features")
    total = F.lit(0.0)
    for j in range(len(model.w)):
        total = total + F.get(F.col("features"), j) * w[j]
    return F.col("label") * (total + w[len(model.w)])


def svm_gradient(data: DataFrame, model: SvmModel, c: float = 100.0) -> tuple[list[float], float]:
    """``(grad_w, grad_b)`` of the objective at ``model``, in one scan.

    ``grad_w = w - C * sum y x`` and ``grad_b = -C * sum y``, both over the rows
    with margin strictly below 1 (zero sums when no row violates).
    """
    width = len(model.w)
    m = margin(model)
    yv = F.when(m < 1, F.col("label")).otherwise(F.lit(0.0))
    row = data.agg(F.sum(yv).alias("gb"), *[F.sum(yv * F.col("features")[j]).alias(f"g{j}") for j in range(width)]).first()
    grad_w = [float(model.w[j]) - c * float(row[f"g{j}"] or 0.0) for j in range(width)]
    return grad_w, -c * float(row["gb"] or 0.0)


def _margin_sql(model: SvmModel) -> str:
    """The margin as one SQL expression, the dot product written out term by term."""
    if len(model.w) > UNROLL_MAX_TERMS:
        w = ", ".join(repr(float(v)) for v in model.w)
        dotp = f"aggregate(zip_with(features, array({w}), (x, v) -> x * v), 0D, (s, t) -> s + t)"
    else:
        # Weights and bias sit in one array literal read through a non-foldable index,
        # so every step reuses the same compiled code.
        consts = ", ".join(f"{float(v)!r}D" for v in [*model.w, model.b])
        refs = [f"get(array({consts}), size(features) * 0 + {j})" for j in range(len(model.w) + 1)]
        dotp = " + ".join(f"get(features, {j}) * {refs[j]}" for j in range(len(model.w))) or "0D"
        return f"label * ({dotp} + {refs[-1]})"
    return f"label * ({dotp} + {float(model.b)!r}D)"


def _pass_w(data: DataFrame, model: SvmModel, width: int):
    """One scan at ``model``: hinge sum and ``sum y x`` over rows with margin < 1.

    Built as one SQL expression string per step: the per-step plan is the same
    shape with new constants, and parsing one string is far cheaper than
    assembling the expression tree column by column.
    """
    grads = ", ".join(f"sum(IF(m < 1, label * features[{j}], 0D))" for j in range(width))
    row = (
        data.selectExpr("features", "label", f"{_margin_sql(model)} AS m")
        .selectExpr(f"array(sum(greatest(0D, 1D - m)), {grads}) AS r")
        .collect()[0]["r"]
    )
    return float(row[0] or 0.0), np.array([float(v or 0.0) for v in row[1:]])


def _pass_b(data: DataFrame, model: SvmModel) -> float:
    """``sum y`` over rows with margin < 1 at ``model``."""
    return float(data.selectExpr(f"sum(IF({_margin_sql(model)} < 1, label, 0D)) AS g").collect()[0]["g"] or 0.0)


# Feature values in one partition of the rows that full-gradient descent scans (8 MB of doubles).
PARTITION_VALUES = 1_000_000


def _svm_batch_scans(
    data: DataFrame, n: int, c: float, eta: float, eps: float, max_steps: int
) -> SvmTraining:
    """Full-gradient descent as a driver loop of scans.

    Each step is two scans: one at the new ``w`` and old ``b`` for the bias
    step, and one at the new model that yields both its objective and the next
    step's gradient.
    """
    width = len(data.first()["features"])
    per_partition = max(1, PARTITION_VALUES // max(1, width))
    data = sized_partitions(data, n, per_partition).persist(StorageLevel.MEMORY_AND_DISK)
    model = SvmModel([0.0] * width, 0.0)
    hinge, g = _pass_w(data, model, width)
    f_prev = 0.5 * 0.0 + c * hinge
    out = SvmTraining(model, objective=f_prev)
    for step in range(1, max_steps + 1):
        w = np.array(model.w)
        w = w - eta * (w - c * g)
        gb = -c * _pass_b(data, SvmModel(list(w), model.b))
        model = SvmModel([float(x) for x in w], model.b - eta * gb)
        hinge, g = _pass_w(data, model, width)
        f = 0.5 * float(w @ w) + c * hinge
        delta = 100.0 * abs(f_prev - f) / f_prev if f_prev else 0.0
        out.history.append((step, f, delta))
        out.model, out.steps, out.objective = model, step, f
        f_prev = f
        if delta < eps:
            out.converged = True
            break
    data.unpersist()
    return out


def svm_batch(
    data: DataFrame,
    c: float = 100.0,
    eta: float = 3e-7,
    eps: float = 0.25,
    max_steps: int = 1000,
    rows: int | None = None,
) -> SvmTraining:
    """Full-gradient descent from ``w = 0, b = 0`` until ``delta < eps`` or ``max_steps``.

    ``data`` has ``features array<double>, label double``.  The rows are
    cached once in partitions sized to their count; each step is then two
    global aggregations whose results are model-sized.
    """
    # Counted, looked at and dealt out from one copy, so the rows are read and checked once.
    data = data.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    n = rows if rows is not None else data.count()
    try:
        if n == 0:
            return SvmTraining(SvmModel([], 0.0))
        with without_adaptive_planning(data.sparkSession):
            return _svm_batch_scans(data, n, c, eta, eps, max_steps)
    finally:
        data.unpersist()


def first_batch_step(data: DataFrame, c: float = 100.0, eta: float = 3e-7):
    """One full-gradient step from zero: ``(model, objective, delta)``."""
    t = svm_batch(data, c, eta, eps=float("inf"), max_steps=1)
    return t.model, t.objective, t.history[0][2]


def _shard_pass(cs: np.ndarray, now: np.ndarray, mean: np.ndarray, eta: float, batch_size: int):
    """One pass over a shard for all penalties ``cs`` at once, as a ``mapInPandas`` function.

    ``now`` holds the model each penalty starts from and ``mean`` its running
    average, one row of ``d`` weights and a bias each.  The shard streams
    through in Arrow batches, so its size never has to fit in memory.
    """

    def run(frames):
        w, b = now[:, :-1].copy(), now[:, -1].copy()
        path, hinge, rows, steps = np.zeros_like(now), np.zeros(len(cs)), 0, 0
        for pdf in frames:
            if not len(pdf):
                continue
            x, y = np.stack(pdf["features"].to_numpy()), pdf["label"].to_numpy(dtype=float)[:, None]
            hinge += np.maximum(0, 1 - y * (x @ mean[:, :-1].T + mean[:, -1])).sum(axis=0)
            rows += len(y)
            for start in range(0, len(y), batch_size):
                xb, yb = x[start : start + batch_size], y[start : start + batch_size]
                loss = np.maximum(0, 1 - yb * (xb @ w.T + b))
                pull = ((loss > 0) * yb).T @ xb
                reach = loss.sum(axis=0) / np.maximum((pull * pull).sum(axis=1), 1e-300)
                w = (1 - eta) * w + np.minimum(eta * cs, reach)[:, None] * pull
                loss = np.maximum(0, 1 - yb * (xb @ w.T + b))
                pull = ((loss > 0) * yb).sum(axis=0)
                b = b + np.minimum(eta * cs, loss.sum(axis=0) / np.maximum(pull * pull, 1e-300)) * pull
                path[:, :-1] += w
                path[:, -1] += b
                steps += 1
        if rows:
            last = np.column_stack([w, b]) * rows
            sums = np.column_stack([hinge, np.full(len(cs), rows), np.full(len(cs), steps), last, path * rows / steps])
            model, part = np.indices(sums.shape)
            yield pd.DataFrame({"model": model.ravel(), "part": part.ravel(), "total": sums.ravel()})

    return run


SHARD_ROWS = 50_000


def svm_local_descent(
    data: DataFrame,
    cs: list[float],
    batch_size: int = 1,
    eta: float = 1e-4,
    eps: float = 0.001,
    shard_rows: int = SHARD_ROWS,
    seed: int = 42,
) -> dict[float, SvmTraining]:
    """Train one model per penalty in ``cs`` by sharded descent with averaging.

    Rows (``example_id, features, label``) are hashed into shards of about
    ``shard_rows`` and keep one seeded order.  Every round each shard makes one
    pass of ``batch_size``-row steps from the current model, for all penalties
    together, and the next model is the size-weighted mean over the shards.  A
    step is ``eta``, or shorter where that already brings the linearised hinge
    loss of its rows to zero, so long feature vectors cannot throw the model
    about.

    The trained model is the running average of all models visited, later
    rounds weighing more; its objective settles although single steps never
    do.  ``delta`` is the percent change of that objective per update, and a
    penalty is finished when the smoothed ``D = D/2 + delta/2`` (from 0) falls
    below ``eps``.  An average moves less with every round, so this always
    happens and no limit on rounds is needed.  Without rows the model is empty.
    """
    n = data.count()
    if n == 0:
        return {float(c): SvmTraining(SvmModel([], 0.0)) for c in cs}
    shards = -(-n // shard_rows)
    order = F.xxhash64(F.lit(seed), "example_id")
    base = (
        data.select("features", "label", order.alias("_order"), "example_id")
        .repartition(shards, "_order")
        .sortWithinPartitions("_order", "example_id")
        .select("features", "label")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    width = len(base.first()["features"])
    results = {float(c): SvmTraining(SvmModel([0.0] * width, 0.0), objective=float(c) * n) for c in cs}
    active = np.array(list(results))
    now, mean = np.zeros((len(active), width + 1)), np.zeros((len(active), width + 1))
    smooth, steps, done = np.zeros(len(active)), 1.0, 0
    while len(active):
        # One job scores the averages of the rounds so far and makes the next round.
        found = (
            base.mapInPandas(_shard_pass(active, now, mean, eta, batch_size), "model int, part int, total double")
            .groupBy("model", "part").agg(F.sum("total")).collect()
        )
        sums = np.zeros((len(active), 3 + 2 * (width + 1)))
        for model, part, total in found:
            sums[model, part] = total
        going = np.ones(len(active), dtype=bool)
        for i, c in enumerate(active.tolist() if done else []):
            t = results[c]
            f = 0.5 * float(mean[i, :-1] @ mean[i, :-1]) + c * float(sums[i, 0])
            delta = 100.0 * abs(t.objective - f) / t.objective / steps if t.objective else 0.0
            smooth[i] = smooth[i] / 2 + delta / 2
            t.history.append((done, f, delta))
            t.model, t.steps, t.objective = SvmModel(mean[i, :-1].tolist(), float(mean[i, -1])), done, f
            t.converged = bool(smooth[i] < eps)
            going[i] = not t.converged
        done += 1
        now = sums[:, 3 : 4 + width] / n
        mean = mean + (sums[:, 4 + width :] / n - mean) * (2 / (done + 1))
        # Shards advance side by side, so a round is as many updates as one shard makes.
        steps = float(sums[0, 2]) / shards
        active, now, mean, smooth = active[going], now[going], mean[going], smooth[going]
    base.unpersist()
    return results


def svm_error(data: DataFrame, model: SvmModel) -> DataFrame:
    """One row ``n, errors, error_rate``: rows with margin < 0 (a zero margin is correct)."""
    m = margin(model)
    return data.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum((m < 0).cast("long")), F.lit(0)).alias("errors"),
    ).select("n", "errors", F.coalesce(F.try_divide(F.col("errors").cast("double"), F.col("n")), F.lit(0.0)).alias("error_rate"))


def history_table(spark, training: SvmTraining) -> DataFrame:
    return literal_table(spark, training.history, "step int, objective double, delta double")


def model_table(spark, training: SvmTraining) -> DataFrame:
    return literal_table(
        spark,
        [(training.model.w, training.model.b, training.objective, training.steps, training.converged)],
        "w array<double>, b double, objective double, steps int, converged boolean",
    )
