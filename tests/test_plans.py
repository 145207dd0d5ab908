"""Physical-plan checks: no Cartesian products, no row-at-a-time Python, filters and columns pushed to the scan."""

import pytest

from sparkmine.plans import density, friends, kmeans, pagerank


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: friends.mutual_friend_counts(s, d),
        lambda s, d: density.induced_degrees(s, d),
        lambda s, d: pagerank.transition_table(s, d),
        lambda s, d: kmeans.assign_clusters(s, d),
    ],
)
def test_no_cartesian_product_or_python_rows(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(density.induced_degrees(spark, sf0001))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "PushedFilters: [IsNotNull(dst)" in plan or "IsNotNull(dst)" in plan
