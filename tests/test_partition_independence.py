"""The same inputs and seed give the same answer however the input is partitioned."""

import numpy as np
from sparkmine.operators import pagerank as pr_ops
from sparkmine.plans import pagerank
from sparkmine.runtime import StepStore


def _rows(df, keys):
    return sorted(tuple(r) for r in df.select(*keys).collect())


def test_random_walks(spark, sf0001, scratch_dir):
    edges = pagerank._links(spark, sf0001)
    results = []
    for parts in (1, 7):
        visited, _ = pr_ops.random_walk_visits(edges.repartition(parts), StepStore(spark, f"{scratch_dir}/{parts}"), 2)
        results.append(visited.toPandas().sort_values(["id", "r"]).reset_index(drop=True))
    assert np.array_equal(results[0].values, results[1].values)
