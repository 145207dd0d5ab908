"""Find licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the copyright
statement and a few spellings.  The canonical form drops all of that, so a whole text
equals a known licence exactly when their digests are equal, and one hash join
finds every match.  The same lookup runs over each paragraph and each line of a
document, since a file mostly carries its licence as a header or a one-line notice.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.license_texts import LICENSE_TEXTS
from sparkmine.runtime import broadcast_if_small, literal_table

# Spellings that licence guidelines treat as the same word.
EQUIVALENT_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "acknowledgement": "acknowledgment", "favour": "favor", "honour": "honor",
    "noncommercial": "non commercial", "https": "http",
}


COPYRIGHT_MARKS = ("copyright", "(c)", "©")
# Words that follow "copyright" in the prose of licences, where no holder is named.
PROSE_WORDS = (
    "notices?|holders?|owners?|ownership|licen[sc]es?|laws?|statements?|disclaimers?|interests?|rights?|treaty|treaties|"
    "infringements?|protections?|claims?|status|lines?|information|material|legislation|acts?|doctrines?|permissions?|"
    "and|or|on|in|to|for|is|are|as|of|if|does|resulting|that|with|under|"
    r"the\s+(?:software|library)"
)
# Statements whose end is known wherever their lines break: forms to fill in, as in "Copyright (c) <year> <name>",
# and those of the Free Software Foundation in its licences.  The groups are the white space, which stays.
COMPLETE_STATEMENT = (
    r"copyright(\s*)(?:\(c\)|©)?(\s*)(?:[<\[{]\w+[>\]}]|_{3,})(\s*)(?:[<\[{]\w+(\s*)\w*(\s*)\w*(\s*)\w*[>\]}]|_{3,})?"
    r"(?:\.?(\s+)all(\s+)rights(\s+)reserved)?|"
    r"copyright[ \t:]*(?:\(c\)|©)?(?:[ \t,.]*[<\[{][^<>\[\]{}\n]*[>\]}]){1,8}|"
    r"copyright(\s+)\(c\)(\s+)(?:\d{4},(\s+))?\d{4},?(\s+)free(\s+)software(\s+)foundation,(\s+)inc\.,?(\s*)(?:<https?://fsf\.org/>)?"
)
WHITE_SPACE = " " + "".join(f"${i}" for i in range(1, 18)) + " "
# Where a copyright statement begins: a mark with a year or a second mark, or at the head of a line one with a holder.
# "(c)" alone also numbers paragraphs, so without a year it counts only at the head of the text.
STATEMENT = (
    r"(?m)copyright[ \t:,]*(?:\(c\)(?!\s+year\s+name\s+of\s+author)|©|(?=\d{4}))|(?:\(c\)|©)[ \t]*(?:copyright\b|(?=\d{4}))|"
    rf"^[ \t*#/;-]*(?:©|copyright[ \t:]+(?!(?:{PROSE_WORDS})\b)(?=\p{{L}}))|\A[\s*#/;-]*\(c\)"
)
# Stands for the beginning of a statement until its end is known.
STATEMENT_WORD = "copyrightstatement"
OPENING_WORDS = 3


def _contains_any(column: str, words: Iterable[str]) -> Column:
    return reduce(operator.or_, [F.contains(F.col(column), F.lit(w)) for w in words])


def with_canonical_lines(df: DataFrame, text: str, lines: str, openings: Iterable[str] = ()) -> DataFrame:
    """Replace column ``text`` by ``lines``: its lines in lower case, one spelling and single spaces.

    Copyright statements go.  They end with their line or where one of ``openings``, the
    canonical first words of licences, follows.  Each step is its own projection, so that
    Spark computes it once however often the next step refers to it; the costly
    replacements run only on texts that hold what they look for.
    """
    df = df.withColumn(text, F.lower(text))
    marked = F.regexp_replace(F.regexp_replace(text, COMPLETE_STATEMENT, WHITE_SPACE), STATEMENT, f" {STATEMENT_WORD} ")
    df = df.withColumn(text, F.when(_contains_any(text, COPYRIGHT_MARKS), marked).otherwise(F.col(text)))
    df = df.withColumn(text, F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))
    same = F.col(text)
    for spelling, standard in EQUIVALENT_WORDS.items():
        same = F.regexp_replace(same, rf"\b{spelling}\b", standard)
    df = df.withColumn(text, F.when(_contains_any(text, EQUIVALENT_WORDS), same).otherwise(F.col(text)))
    end = "|".join([*(rf" {words}\b" for words in openings), " ?$"])
    statement = rf"(?m)(?:\b{STATEMENT_WORD}\b[^\n]*?|^ ?all rights reserved)(?={end})"
    held = _contains_any(text, [STATEMENT_WORD, "all rights reserved"])
    df = df.withColumn(text, F.when(held, F.regexp_replace(text, statement, "")).otherwise(F.col(text)))
    return df.withColumn(lines, F.transform(F.split(text, "\n"), lambda x: F.trim(x))).drop(text)


def whole_text(lines: str) -> Column:
    """The canonical text that canonical ``lines`` make up."""
    return F.array_join(F.array_remove(lines, ""), " ")


def paragraphs(lines: str) -> Column:
    """The paragraphs of several lines in canonical ``lines``, when these hold more than one: ``scope, line, part``."""
    begins = F.transform(lines, lambda x, i: F.when((x != "") & ((i == 0) | (F.get(lines, i - 1) == "")), i + 1))
    begins = F.filter(begins, lambda i: i.isNotNull())
    texts = F.split(F.btrim(F.array_join(lines, "\n"), F.lit("\n")), "\n\n+")
    each = F.zip_with(begins, texts, lambda i, x: F.struct(i.alias("line"), x.alias("part")))
    several = F.transform(
        F.filter(each, lambda p: F.contains(p["part"], F.lit("\n"))),
        lambda p: F.struct(F.lit("paragraph").alias("scope"), p["line"].alias("line"), F.translate(p["part"], "\n", " ").alias("part")),
    )
    return F.when(F.array_contains(lines, ""), F.when(F.size(begins) > 1, several))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with the library: ``license_id, text``."""
    return literal_table(spark, LICENSE_TEXTS, "license_id string, text string")


def license_openings(known: DataFrame) -> list[str]:
    """The distinct first words of the canonical texts of ``known`` (``text``)."""
    words = F.split(whole_text("lines"), " ")
    first = with_canonical_lines(known.select("text").dropna(), "text", "lines").select(
        F.array_join(F.slice(words, 1, OPENING_WORDS), " ").alias("opening")
    )
    return sorted(r["opening"] for r in first.where("opening != ''").distinct().collect())


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``) that are or carry a known licence.

    Returns one row per document, licence and scope: ``doc_id, license_id, scope,
    occurrences, first_line``; ``scope`` is ``document`` when the whole text is
    the licence (``first_line`` 0), else ``paragraph`` for several lines between blank
    ones or ``line``, with the first matching line, counted from 1.  Null and empty texts match nothing; rows with equal ids count
    as one document, and so do rows without an id when their texts are equal; other columns of ``docs`` are ignored.  ``known`` adds or
    replaces licences (``license_id, text``); equal texts under several ids all match.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    openings = license_openings(known)
    digests = with_canonical_lines(known.select("license_id", "text").dropna(), "text", "lines", openings)
    digests = digests.select("license_id", whole_text("lines").alias("part")).where("part != ''")
    digests = digests.select("license_id", F.sha2("part", 256).alias("digest")).distinct()

    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")
    texts = with_canonical_lines(docs.select("doc_id", unnamed, "text").where(F.col("text").isNotNull()), "text", "lines", openings)

    def part(scope: str, line: Column, text: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), line.alias("line"), text.alias("part"))

    whole = F.array(part("document", F.lit(0), whole_text("lines")))
    each = F.transform("lines", lambda x, i: part("line", i + 1, x))
    none = F.filter(whole, lambda p: F.lit(False))
    parts = texts.select(
        "doc_id", "unnamed", F.inline(F.when(F.size("lines") > 1, F.concat(whole, F.coalesce(paragraphs("lines"), none), each)).otherwise(whole))
    )
    hits = parts.where("part != ''").select("doc_id", "unnamed", "scope", "line", F.sha2("part", 256).alias("digest")).join(
        broadcast_if_small(digests), "digest"
    )
    return hits.groupBy("doc_id", "unnamed", "license_id", "scope").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line").alias("first_line")
    ).drop("unnamed")
