"""Friend-suggestion jobs over the adjacency table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators import friends as ops
from sparkmine.runtime import run_folder
from sparkmine.sources.friends import parse_friend_lists
from sparkmine.sources.tables import read_table, stored


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_friend_lists(read_table(spark, tables_dir, "friend_lists")).rows


def parse_friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed friendship edges ``user_id, friend_id``; they and the quarantined rows are written."""
    return stored(parse_friend_lists(read_table(spark, tables_dir, "friend_lists")), "friend_edges")


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mutual_friend_counts(_edges(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``user_id, suggestions``; edges, rejects and one text line per user are written to a run folder."""
    return run_friend_suggestions(read_table(spark, tables_dir, "friend_lists"), run_folder(spark, "friends"), n)


def friend_suggestion_accuracy(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Precision and recall of the first 1 to ``n`` suggestions on hidden friendships."""
    return ops.suggestion_accuracy(_edges(spark, tables_dir), n)


def write_friend_suggestions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Run the whole job into a fresh run folder and return ``user_id, line`` as written."""
    out = run_folder(spark, "friend-suggestions")
    recs = run_friend_suggestions(read_table(spark, tables_dir, "friend_lists"), out, n)
    return ops.suggestion_lines(recs)


def run_friend_suggestions(raw_lists: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """The whole job: parse lists, count mutual friends, write one text line per user.

    Writes ``<out_dir>/edges`` and ``<out_dir>/quarantine`` (Parquet) and
    ``<out_dir>/suggestions`` as a text folder of ``user<TAB>id,id,...`` lines,
    replacing earlier output.  Returns the suggestions read back from Parquet.
    """
    spark = raw_lists.sparkSession
    parsed = parse_friend_lists(raw_lists)
    parsed.rows.write.mode("overwrite").parquet(f"{out_dir}/edges")
    parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    edges = spark.read.parquet(f"{out_dir}/edges")
    recs = ops.recommend_friends(edges, n)
    recs.write.mode("overwrite").parquet(f"{out_dir}/suggestions_table")
    recs = spark.read.parquet(f"{out_dir}/suggestions_table")
    ops.suggestion_lines(recs).select("line").write.mode("overwrite").text(f"{out_dir}/suggestions")
    return recs
