"""Adjacency lists: one row per user with a comma-separated list of friend ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.sources.tables import Parsed

_EDGE_BLANKS = "^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$"


def parse_friend_lists(raw: DataFrame, user_col: str = "user_id", list_col: str = "friends") -> Parsed:
    """Directed friendship edges ``user_id -> friend_id``, one per distinct pair.

    Rows of one user are copies, so one is kept.  The list is split on commas,
    each token trimmed of white space and empty tokens dropped, so a trailing
    comma or a null list gives nothing.  A row holding any token that is not a
    decimal integer goes to the quarantine whole.  A repeated friend appears
    once and a user listing themself is dropped.  Direction stays as written.
    """
    one = raw.dropDuplicates([user_col])
    toks = F.filter(
        F.transform(
            F.split(F.coalesce(F.col(list_col), F.lit("")), ","),
            lambda t: F.regexp_replace(t, _EDGE_BLANKS, ""),
        ),
        lambda t: t != F.lit(""),
    )
    ids = F.transform(toks, lambda t: t.try_cast("long"))
    bad = F.exists(
        F.arrays_zip(toks.alias("t"), ids.alias("i")),
        lambda z: ~z["t"].rlike("^[+-]?[0-9]+$") | z["i"].isNull(),
    )
    parsed = one.select(F.col(user_col).alias("user_id"), ids.alias("ids"), bad.alias("bad"))
    rows = (
        parsed.filter(~F.col("bad"))
        .select("user_id", F.explode(F.array_distinct("ids")).alias("friend_id"))
        .filter(F.col("friend_id") != F.col("user_id"))
    )
    quarantine = raw.join(parsed.filter("bad").select(F.col("user_id").alias(user_col)), user_col, "left_semi")
    quarantine = quarantine.dropDuplicates([user_col]).withColumn("reason", F.lit("non-numeric id"))
    return Parsed(rows, quarantine)
