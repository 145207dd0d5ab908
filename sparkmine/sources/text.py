"""Readers for plain-text inputs, one record per line.

These turn text files into the DataFrames the parsers and operators take:
basket lines, adjacency lines (``user<TAB>id,id,...``), edge pairs, vector
lines and rating triples.  Line numbers, where a layout needs them (vectors
and their labels are paired by position), are assigned in file order by a
distributed numbering: the scan records each row's file, split offset and
order within its split, and a dense index follows that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions import WHITESPACE, tokens
from sparkmine.runtime import with_dense_index


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, value`` for every line of the text file(s) at ``path``, numbered from 0 in file order."""
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return with_dense_index(raw, ["_file", "_block", "_pos"], "line_no").select("line_no", "value")


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """``basket_id, line, placed_at``: one basket per line, numbered in file order (no time)."""
    return numbered_lines(spark, path).select(
        F.col("line_no").alias("basket_id"), F.col("value").alias("line"), F.lit(None).cast("timestamp").alias("placed_at")
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, friends`` from ``user<TAB>id,id,...`` lines; a missing list reads as null."""
    parts = F.split(F.col("value"), "\t", 2)
    return (
        spark.read.text(path)
        .filter(F.trim("value") != "")
        .select(
            F.trim(parts[0]).cast("long").alias("user_id"),
            F.when(F.size(parts) > 1, parts[1]).alias("friends"),
        )
    )


def _fields(n: int):
    """The white-space-separated tokens of ``value``; a line with fewer than ``n`` of them is an error."""
    t = tokens(F.col("value"))
    short = F.raise_error(F.concat(F.lit(f"expected {n} fields: "), F.col("value"))).cast("array<string>")
    return F.when(F.size(t) >= n, t).otherwise(short)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """``src, dst`` from lines of two white-space-separated integers; blank lines are skipped, shorter ones fail."""
    t = _fields(2)
    return (
        spark.read.text(path)
        .filter(F.size(tokens("value")) > 0)
        .select(t[0].cast("long").alias("src"), t[1].cast("long").alias("dst"))
    )


def read_vectors(spark: SparkSession, path: str, sep: str = WHITESPACE) -> DataFrame:
    """``id, features``: one vector per line, ``id`` the line number; ``sep`` is a regex."""
    return numbered_lines(spark, path).filter(F.trim("value") != "").select(
        F.col("line_no").alias("id"),
        F.filter(F.split(F.trim(F.col("value")), sep), lambda x: x != "").cast("array<double>").alias("features"),
    )


def read_labeled(spark: SparkSession, features_path: str, labels_path: str, sep: str = ",") -> DataFrame:
    """``example_id, features, label``: features and labels paired by line number.

    Raises ``ValueError`` when the two files have different numbers of records.
    """
    x = read_vectors(spark, features_path, sep)
    y = numbered_lines(spark, labels_path).filter(F.trim("value") != "").select(
        F.col("line_no").alias("id"), F.trim("value").cast("double").alias("label")
    )
    nx, ny = x.count(), y.count()
    if nx != ny:
        raise ValueError(f"{nx} feature rows but {ny} labels")
    return x.join(y, "id").withColumnRenamed("id", "example_id")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, item_id, rating`` from lines of three white-space-separated numbers; blank lines are skipped, shorter ones fail."""
    t = _fields(3)
    return (
        spark.read.text(path)
        .filter(F.size(tokens("value")) > 0)
        .select(t[0].cast("long").alias("user_id"), t[1].cast("long").alias("item_id"), t[2].cast("int").alias("rating"))
    )
