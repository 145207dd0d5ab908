import pytest

from sparkmine.plans import  kmeans, pagerank, reference_sql


def test_bad_seed_set_fails(spark):
    from sparkmine.sources.vectors import parse_seed_centroids

    raw = spark.createDataFrame([("s", 0, [1.0, 2.0]), ("s", 1, [1.0])], "centroid_set string, cluster int, center array<double>")
    with pytest.raises(ValueError):
        parse_seed_centroids(raw, "s", 2)
    assert parse_seed_centroids(raw, "other", 2).count() == 0
