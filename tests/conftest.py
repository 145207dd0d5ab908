"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparkmine-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sparkmine-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="sparkmine-out-")


def duck_query(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` as a view; pandas result."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')"
            )
    return con.execute(sql).df()


def assert_frames_match(got, want, keys, rel=1e-9, abs_=1e-9):
    """Same rows (matched on ``keys``), same columns; floats within tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys).reset_index(drop=True)
    w = want.sort_values(keys).reset_index(drop=True)
    for col in got.columns:
        for a, b in zip(g[col].tolist(), w[col].tolist()):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
                    assert (a is None or math.isnan(a)) and (b is None or math.isnan(b)), (col, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (col, a, b)
            elif hasattr(a, "tolist") or hasattr(b, "tolist"):
                assert list(a) == list(b), (col, a, b)
            else:
                assert a == b, (col, a, b)
