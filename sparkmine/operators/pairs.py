"""Pairs of members that share a group, with hot groups spread over many tasks.

Several operators need, for every group ``g``, the ordered pairs ``(x, y)`` of
its distinct members: mutual friends (a group is one friend list) and
co-purchase graphs (a group is one order).  A plain self join on ``g`` sends a whole group to one task, and its
``d**2`` pairs with it.  Here a group with more than ``chunk`` members is
split: its left copies are hashed into ``ceil(d / chunk)`` salt buckets and
its right copies replicated once per bucket, so each task builds at most
``chunk * d`` pairs.  Small groups keep a single bucket and are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.runtime import broadcast_if_small, reused

DEFAULT_CHUNK = 4096


def group_sizes(df: DataFrame, group: str) -> DataFrame:
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))


def co_member_pairs(
    df: DataFrame,
    group: str,
    member: str,
    left_cols: list[str] | None = None,
    right_cols: list[str] | None = None,
    chunk: int = DEFAULT_CHUNK,
    include_self: bool = False,
) -> DataFrame:
    """Join ``df`` with itself on ``group``: columns ``group, x, y`` plus extras.

    ``df`` holds one row per distinct ``(group, member)``.  ``left_cols`` and
    ``right_cols`` are carried from the two sides with ``_l``/``_r`` suffixes.
    Pairs with ``x == y`` are dropped unless ``include_self``.
    """
    df = reused(df)
    left_cols = left_cols or []
    right_cols = right_cols or []
    heavy = (
        group_sizes(df, group)
        .filter(F.col("_size") > F.lit(chunk))
        .select(group, F.ceil(F.col("_size") / F.lit(chunk)).cast("int").alias("_salts"))
    )
    tagged = df.join(broadcast_if_small(heavy), group, "left").withColumn(
        "_salts", F.coalesce(F.col("_salts"), F.lit(1))
    )
    left = tagged.select(
        group,
        F.col(member).alias("x"),
        *[F.col(c).alias(f"{c}_l") for c in left_cols],
        F.pmod(F.xxhash64(F.col(member)), F.col("_salts")).cast("int").alias("_salt"),
    )
    right = tagged.select(
        group,
        F.col(member).alias("y"),
        *[F.col(c).alias(f"{c}_r") for c in right_cols],
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
    )
    pairs = left.join(right, [group, "_salt"]).drop("_salt")
    if not include_self:
        pairs = pairs.filter(F.col("x") != F.col("y"))
    return pairs
