"""Edge tables: undirected contact observations and directed hyperlinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.sources.tables import Parsed


def parse_contact_edges(raw: DataFrame, src: str = "src", dst: str = "dst", time_col: str = "seen_at") -> Parsed:
    """The undirected contact multigraph: one edge ``lo <= hi`` per observation.

    Every row with both ends is an edge, repeats and reversed repeats included;
    a self-loop has ``lo = hi``.  Rows with a missing end go to the quarantine.
    """
    ok = F.col(src).isNotNull() & F.col(dst).isNotNull()
    rows = raw.filter(ok).select(
        F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"), F.col(time_col).alias("seen_at")
    )
    quarantine = raw.filter(~ok).withColumn("reason", F.lit("missing end"))
    return Parsed(rows, quarantine)


def parse_link_edges(raw: DataFrame, src: str = "src", dst: str = "dst", time_col: str = "found_at") -> DataFrame:
    """Distinct directed links with their first sighting and number of sightings.

    Self-links are kept.  The grouping pre-aggregates map-side, so a page that
    collects a large share of all links does not load one task.
    """
    return (
        raw.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.min(time_col).alias("first_found_at"), F.count(F.lit(1)).alias("n_seen"))
    )


def distinct_links(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(src, dst)`` pairs with both ends present."""
    return raw.filter(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("src"), F.col(dst).alias("dst")
    ).distinct()


def distinct_memberships(raw: DataFrame, left: str = "member_id", right: str = "group_id") -> DataFrame:
    """Distinct bipartite pairs ``(a, b)``; repeats count once."""
    return raw.filter(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.col(left).alias("a"), F.col(right).alias("b")
    ).distinct()
