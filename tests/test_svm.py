import numpy as np
import pytest

from sparkmine.operators import svm as ops
from sparkmine.plans import svm


def _numpy_train(d_pdf):
    x = np.stack(d_pdf["features"].to_numpy())
    y = d_pdf["label"].to_numpy()
    return x, y


def test_batch_steps_match_numpy(spark, sf001):
    train = svm.example_table(spark, sf001).filter("split = 'train'")
    x, y = _numpy_train(train.toPandas())
    c, eta = 100.0, 3e-7
    w, b = np.zeros(x.shape[1]), 0.0

    def f(w, b):
        return 0.5 * w @ w + c * np.maximum(0, 1 - y * (x @ w + b)).sum()

    for _ in range(5):
        m = y * (x @ w + b)
        w = w - eta * (w - c * (y[m < 1, None] * x[m < 1]).sum(0))
        m = y * (x @ w + b)
        b = b - eta * (-c * y[m < 1].sum())
    got = ops.svm_batch(train, c, eta, eps=0.0, max_steps=5)
    assert np.allclose(got.model.w, w, rtol=1e-9, atol=1e-12)
    assert abs(got.model.b - b) < 1e-12
    assert abs(got.objective - f(w, b)) <= 1e-9 * f(w, b)


@pytest.mark.parametrize("batch_size, eta, eps", [(1, 1e-4, 0.001), (20, 1e-5, 0.01)])
def test_local_descent_settles_and_beats_the_majority_label(spark, sf001, batch_size, eta, eps):
    ex = svm.example_table(spark, sf001)
    train, test = ex.filter("split = 'train'"), ex.filter("split = 'test'")
    x, y = _numpy_train(train.toPandas())
    majority = test.filter("label = -1").count() / test.count()
    for c, fit in ops.svm_local_descent(train, [1.0, 100.0, 500.0], batch_size, eta, eps).items():
        w, b = np.array(fit.model.w), fit.model.b
        f = 0.5 * w @ w + c * np.maximum(0, 1 - y * (x @ w + b)).sum()
        assert fit.converged and len(fit.history) == fit.steps
        assert abs(fit.objective - f) <= 1e-9 * f
        assert f < 0.4 * c * len(y)  # the zero model scores c for every row
        assert ops.svm_error(test, fit.model).first()["error_rate"] < majority / 2


def test_local_descent_over_many_shards_and_input_layouts(spark, sf001):
    train = svm.example_table(spark, sf001).filter("split = 'train'")
    one = ops.svm_local_descent(train, [100.0], shard_rows=200)[100.0]
    same = ops.svm_local_descent(train.repartition(7), [10.0, 100.0], shard_rows=200)[100.0]
    assert one.converged and np.allclose(one.model.w, same.model.w, rtol=1e-6, atol=1e-9)
    assert one.steps == same.steps


def test_training_on_no_rows_gives_an_empty_model(spark):
    none = spark.createDataFrame([], "example_id long, features array<double>, label double")
    assert ops.svm_local_descent(none, [1.0])[1.0].model.w == []


def test_zero_margin_counts_as_correct(spark):
    data = spark.createDataFrame([([0.0], 1.0), ([0.0], -1.0)], "features array<double>, label double")
    err = ops.svm_error(data, ops.SvmModel([1.0], 0.0)).first()
    assert err["errors"] == 0 and err["error_rate"] == 0.0


def test_gradient_matches_numpy(spark):
    rows = [([1.0, 2.0], 1.0), ([2.0, -1.0], -1.0), ([0.5, 0.5], 1.0), ([3.0, 3.0], 1.0)]
    data = spark.createDataFrame(rows, "features array<double>, label double")
    model = ops.SvmModel([0.2, -0.1], 0.05)
    gw, gb = ops.svm_gradient(data, model, c=10.0)
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    m = y * (x @ np.array(model.w) + model.b)
    assert np.allclose(gw, np.array(model.w) - 10.0 * (y[m < 1, None] * x[m < 1]).sum(0))
    assert abs(gb - (-10.0 * y[m < 1].sum())) < 1e-12


def _test_error(x, y, w, b):
    """Share of rows on the wrong side; a margin of zero is right."""
    return float((y * (x @ w + b) < 0).mean())


def test_minibatch_job_writes_what_it_returns(spark, sf0001, scratch_dir):
    row = svm.run_svm_minibatch(spark.read.parquet(f"{sf0001}/examples.parquet"), scratch_dir).first().asDict()
    model = spark.read.parquet(f"{scratch_dir}/model").first().asDict()
    history = spark.read.parquet(f"{scratch_dir}/history").toPandas()
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    table = svm.example_table(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/examples.parquet")
    assert table.count() + quarantine.count() == raw.dropDuplicates(["example_id"]).count()
    x, y = _numpy_train(table.where("split = 'test'").toPandas())
    assert row["error_rate"] == pytest.approx(_test_error(x, y, np.array(model["w"]), model["b"]))
    assert row["error_rate"] < (y < 0).mean() + 0.02 and len(history) >= 1


def test_penalty_sweep_matches_single_runs(spark, sf0001):
    table = svm.example_table(spark, sf0001)
    x, y = _numpy_train(table.where("split = 'test'").toPandas())
    got = {r["c"]: (r["n_test"], r["error_rate"]) for r in svm.svm_c_sweep(spark, sf0001).collect()}
    assert len(got) == 8 and {n for n, _ in got.values()} == {len(y)}
    c = min(got)
    fit = ops.svm_local_descent(table.where("split = 'train'"), [float(c)], batch_size=1, eta=1e-4, eps=0.001)[float(c)]
    assert got[c][1] == pytest.approx(_test_error(x, y, np.array(fit.model.w), fit.model.b))


def test_full_gradient_training_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3))
    rows = spark.createDataFrame([(r.tolist(), float(np.sign(r[0]))) for r in x], "features array<double>, label double")
    trained = ops.svm_batch(rows.mapInArrow(counted, rows.schema), eta=1e-4, max_steps=3)
    assert trained.steps == len(trained.history) and read.value == 60
