"""Vector tables: points to cluster, seed centroids and labelled examples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions import is_valid_vector
from sparkmine.sources.tables import Parsed


def _vector_reason(col: str, width: int):
    c = F.col(col)
    return (
        F.when(c.isNull(), F.lit("null array"))
        .when(F.size(c) != width, F.lit("wrong length"))
        .otherwise(F.lit("non-finite value"))
    )


def parse_points(raw: DataFrame, width: int = 8, id_col: str = "point_id", features: str = "features") -> Parsed:
    """One validated row per point: ``point_id, features``.

    Rows of one id are copies.  A point is valid when its array is non-null,
    holds exactly ``width`` values and every value is non-null and finite.
    Rejects carry a reason: null array, wrong length or non-finite value.
    """
    one = raw.dropDuplicates([id_col]).select(F.col(id_col).alias("point_id"), F.col(features).alias("features"))
    ok = is_valid_vector("features", width)
    rows = one.filter(ok)
    quarantine = one.filter(~ok).withColumn("reason", _vector_reason("features", width))
    return Parsed(rows, quarantine)


def parse_seed_centroids(raw: DataFrame, centroid_set: str = "random", width: int = 8) -> DataFrame:
    """The seed centroids ``cluster, center`` of one named set.

    A seed set is model-sized (one row per cluster), so it is checked on the
    driver: every centre must hold ``width`` finite values and cluster ids must
    be unique within the set, else ``ValueError``.  An unknown name gives no rows.
    """
    seeds = raw.filter(F.col("centroid_set") == F.lit(centroid_set)).select(
        F.col("cluster").cast("int").alias("cluster"), F.col("center").cast("array<double>").alias("center")
    )
    rows = seeds.collect()
    clusters = [r["cluster"] for r in rows]
    if len(set(clusters)) != len(clusters):
        raise ValueError(f"seed set {centroid_set!r} repeats a cluster id")
    for r in rows:
        c = r["center"]
        if c is None or len(c) != width or any(v is None or not math.isfinite(v) for v in c):
            raise ValueError(f"seed set {centroid_set!r}: cluster {r['cluster']} is not {width} finite values")
    return seeds


def parse_labelled_examples(
    raw: DataFrame, width: int = 10, id_col: str = "example_id", features: str = "features"
) -> Parsed:
    """One validated row per example: ``example_id, features, label, split``.

    Rows of one id are copies.  Valid means ``width`` finite features, a label
    of exactly +1 or -1 (never coerced) and a split of 'train' or 'test'.
    Rejects carry a reason: bad vector, bad label or bad split.
    """
    one = raw.dropDuplicates([id_col]).select(
        F.col(id_col).alias("example_id"), F.col(features).cast("array<double>").alias("features"), "label", "split"
    )
    vec_ok = is_valid_vector("features", width)
    label_ok = F.coalesce(F.col("label").isin(1.0, -1.0), F.lit(False))
    split_ok = F.coalesce(F.col("split").isin("train", "test"), F.lit(False))
    rows = one.filter(vec_ok & label_ok & split_ok)
    reason = (
        F.when(~vec_ok, F.lit("bad vector")).when(~label_ok, F.lit("bad label")).otherwise(F.lit("bad split"))
    )
    quarantine = one.filter(~(vec_ok & label_ok & split_ok)).withColumn("reason", reason)
    return Parsed(rows, quarantine)
