"""Friend suggestions by mutual friends.

Input is a directed edge table ``user_id -> friend_id`` (one row per distinct
pair, no self edges), read as: the list of ``user_id`` holds ``friend_id``.
For every list and every ordered pair of distinct ids ``x, y`` in it, ``y``
is a candidate for ``x``; ``mutual(x, y)`` is the number of lists holding
both.  Candidates already in ``x``'s own list are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.pairs import co_member_pairs
from sparkmine.runtime import reused


def mutual_friend_counts(edges: DataFrame) -> DataFrame:
    """``user_id, candidate_id, mutual`` for every non-friend candidate.

    The pairs of each list are built by a self join on the list owner (hot
    lists are split across tasks) and counted with map-side pre-aggregation;
    existing friends are removed by an anti join on the pair.
    """
    edges = reused(edges)
    pairs = co_member_pairs(edges, "user_id", "friend_id")
    counts = pairs.groupBy(F.col("x").alias("user_id"), F.col("y").alias("candidate_id")).agg(
        F.count(F.lit(1)).alias("mutual")
    )
    known = edges.select("user_id", F.col("friend_id").alias("candidate_id"))
    return counts.join(known, ["user_id", "candidate_id"], "left_anti")


def recommend_friends(edges: DataFrame, n: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """Top-``n`` suggestions per user: ``user_id, suggestions array<long>``.

    Order: mutual count descending, then id ascending.  A user gets a row when
    their own list is non-empty or they have a candidate; with no candidate the
    array is empty.  The top-n uses ``row_number`` with a limit, which Spark
    applies per partition before the shuffle, so a user with very many
    candidates only ships ``n`` of them from each partition.
    """
    edges = reused(edges)
    if counts is None:
        counts = mutual_friend_counts(edges)
    # Users without a candidate come in as rows without one, so the candidates are computed only once.
    return (
        top_candidates(counts, n)
        .unionByName(edges.select("user_id").distinct(), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(), F.struct("rank", "candidate_id")))).alias("_top"))
        .select("user_id", F.transform("_top", lambda s: s["candidate_id"]).alias("suggestions"))
    )


def top_candidates(counts: DataFrame, n: int = 10) -> DataFrame:
    """``user_id, rank, candidate_id``: each user's first ``n`` candidates by mutual count, then id."""
    w = Window.partitionBy("user_id").orderBy(F.col("mutual").desc(), F.col("candidate_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select("user_id", "rank", "candidate_id")
    )


def suggestion_accuracy(edges: DataFrame, n: int = 10) -> DataFrame:
    """How many hidden friendships the suggestions recover, for the first ``k = 1..n`` suggestions.

    Friendships whose ids add up to a multiple of 5 are hidden, suggestions
    come from the rest.  Returns ``k, n_hidden, n_suggested, hits,
    precision_at_k, recall_at_k``, a ratio being 0 when its divisor is.
    """
    edges = reused(edges)
    hide = F.pmod(F.col("user_id") + F.col("friend_id"), F.lit(5)) == 0
    hidden = edges.filter(hide).select("user_id", F.col("friend_id").alias("candidate_id"), F.lit(1).alias("hit"))
    by_rank = (
        top_candidates(mutual_friend_counts(edges.filter(~hide)), n)
        .join(hidden, ["user_id", "candidate_id"], "left")
        .groupBy("rank")
        .agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits"))
    )
    # A suggestion at position ``rank`` counts for every k from there on; the zeros keep empty k.
    none = edges.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("k"), F.lit(0).alias("n"), F.lit(0).alias("hits"))
    totals = (
        by_rank.select(F.explode(F.sequence(F.col("rank"), F.lit(n))).alias("k"), "n", "hits")
        .unionByName(none)
        .groupBy("k")
        .agg(F.sum("n").alias("n_suggested"), F.sum("hits").alias("hits"))
    )
    n_hidden = F.lit(hidden.count()).cast("long")

    def ratio(total):
        return F.coalesce(F.try_divide(F.col("hits").cast("double"), total), F.lit(0.0))

    return totals.select(
        "k", n_hidden.alias("n_hidden"), "n_suggested", "hits",
        ratio(F.col("n_suggested")).alias("precision_at_k"), ratio(n_hidden).alias("recall_at_k"),
    )


def suggestion_lines(recs: DataFrame) -> DataFrame:
    """``user_id, line``: the id, a tab, then the suggestions joined by commas (no trailing comma)."""
    return recs.select(
        "user_id",
        F.concat(
            F.col("user_id").cast("string"),
            F.lit("\t"),
            F.array_join(F.transform("suggestions", lambda x: x.cast("string")), ","),
        ).alias("line"),
    )
