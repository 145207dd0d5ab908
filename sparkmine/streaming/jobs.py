"""The streaming jobs: running item and pair counts, contact partners, link in-degree,
current ratings, title scores and daily rating counts.

Every job takes ``(spark, tables_dir)`` plus an optional ``out_dir`` (a fresh
folder under the checkpoint root when omitted), runs its stream over what is
available, and returns the current table.  Running it again on the same
``out_dir`` continues from the checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions import tokens, utc_day
from sparkmine.operators.itemsets import item_pairs
from sparkmine.runtime import run_folder
from sparkmine.sources.ratings import rating_validity
from sparkmine.streaming.runner import run_appends, run_upserts, table_stream


def _basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed baskets, first arrival of each basket id only, with their distinct items."""
    s = table_stream(spark, tables_dir, "baskets").dropDuplicates(["basket_id"])
    return s.select("basket_id", "placed_at", F.array_sort(F.array_distinct(tokens("line"))).alias("items"))


def streaming_item_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``item, baskets, first_placed_at``: running basket count and earliest basket time per item."""
    out = run_folder(spark, "stream-items", out_dir)
    changes = (
        _basket_items(spark, tables_dir)
        .select(F.explode("items").alias("item"), "placed_at")
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("baskets"), F.min("placed_at").alias("first_placed_at"))
    )
    return run_upserts(changes, out, ["item"])


def streaming_pair_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``item_a < item_b, baskets``: running co-occurrence counts of every item pair."""
    out = run_folder(spark, "stream-pairs", out_dir)
    changes = (
        item_pairs(_basket_items(spark, tables_dir))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    return run_upserts(changes, out, ["item_a", "item_b"])


def streaming_contact_degrees(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``account_id, partners, first_seen_at, last_seen_at`` over streamed contacts.

    The stream keeps one state row per (account, partner) with its first and
    last sighting; the per-account table aggregates those rows, so no account's
    partner list is ever gathered in one place.
    """
    out = run_folder(spark, "stream-contacts", out_dir)
    s = table_stream(spark, tables_dir, "contacts").filter(
        F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    both = s.select(F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                      F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("e"), "seen_at")
    changes = both.groupBy(F.col("e.a").alias("account_id"), F.col("e.b").alias("partner_id")).agg(
        F.min("seen_at").alias("first_seen_at"), F.max("seen_at").alias("last_seen_at")
    )
    return run_upserts(
        changes, out, ["account_id", "partner_id"], "account_id",
        lambda pairs: pairs.groupBy("account_id").agg(
            F.count(F.lit(1)).alias("partners"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        ),
    )


def streaming_link_indegree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``page_id, in_links, first_linked_at``: distinct linking pages and first link time per page."""
    out = run_folder(spark, "stream-links", out_dir)
    s = table_stream(spark, tables_dir, "links").filter(F.col("src") != F.col("dst"))
    changes = s.groupBy(F.col("dst").alias("page_id"), F.col("src").alias("src_id")).agg(
        F.min("found_at").alias("first_linked_at")
    )
    return run_upserts(
        changes, out, ["page_id", "src_id"], "page_id",
        lambda pairs: pairs.groupBy("page_id").agg(
            F.count(F.lit(1)).alias("in_links"), F.min("first_linked_at").alias("first_linked_at")
        ),
    )


def _valid_ratings(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Streamed rating events: invalid ones appended to ``<out>/quarantine``, valid ones deduplicated."""
    s = table_stream(spark, tables_dir, "ratings")
    ok, reason = rating_validity()
    run_appends(s.filter(~ok).withColumn("reason", reason), f"{out}/quarantine")
    return s.filter(ok).dropDuplicates(["user_id", "item_id", "rating", "rated_at"])


def ratings_upsert_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``user_id, item_id, rating, rated_at, n_events``: the current rating of every pair.

    The latest ``rated_at`` wins, the larger rating on equal times, so late
    events never replace newer ones and the result does not depend on arrival order.
    """
    out = run_folder(spark, "stream-ratings", out_dir)
    changes = _valid_ratings(spark, tables_dir, out).groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("m"), F.count(F.lit(1)).alias("n_events")
    )
    cur = run_upserts(changes, f"{out}/current", ["user_id", "item_id"])
    return cur.select("user_id", "item_id", F.col("m.rating").alias("rating"), F.col("m.rated_at").alias("rated_at"), "n_events")


def daily_item_rating_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``item_id, day, n_ratings, avg_rating`` per title and UTC day; late events count in their own day."""
    out = run_folder(spark, "stream-daily", out_dir)
    changes = (
        _valid_ratings(spark, tables_dir, out)
        .withColumn("day", utc_day("rated_at"))
        .groupBy("item_id", "day")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    )
    return run_upserts(changes, f"{out}/daily", ["item_id", "day"])


def streaming_title_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``item_id, n_users, mean_rating, last_rated_at`` per title, each user counting with their newest rating only."""
    out = run_folder(spark, "stream-titles", out_dir)
    changes = _valid_ratings(spark, tables_dir, out).groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("m")
    )
    return run_upserts(
        changes, f"{out}/titles", ["user_id", "item_id"], "item_id",
        lambda current: current.groupBy("item_id").agg(
            F.count(F.lit(1)).alias("n_users"),
            F.avg(F.col("m.rating").cast("double")).alias("mean_rating"),
            F.max("m.rated_at").alias("last_rated_at"),
        ),
    )
