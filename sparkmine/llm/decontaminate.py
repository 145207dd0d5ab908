"""Find benchmark passages in training texts, even with some words replaced.

Spaced seeds look at five of up to nine neighbouring words and ignore the rest,
so a replaced word only spoils the seeds that look at it.  The three masks below
were chosen so that any three replaced words in fifteen still leave a seed
untouched; items of up to ten words have two shorter masks of their own.  Seeds of the
corpus meet those of the benchmark by hash, in a broadcast join; each hit fixes an
alignment of a text with an item, and the words around it are compared one by one on
the spot.  Texts are cut into overlapping chunks first, which are dealt to all tasks: a hit
carries only its surroundings, and a very long text keeps no task busy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import text_key
from sparkmine.runtime import BROADCAST_MAX_ROWS, checkpointed

MASKS = ((0, 3, 4, 5, 8), (0, 1, 5, 7, 8), (0, 2, 3, 5, 7))
SPAN = 1 + max(m[-1] for m in MASKS)
# For items of 3 to 10 words: one replaced word in five, or two in ten, leave a seed untouched.
SHORT_MASKS = ((0, 1, 2), (0, 1, 4))
SHORT_ITEM = range(3, 11)
# Words whose seeds are taken from one chunk.
CHUNK_WORDS = 256


def text_words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def hashed_words(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def seed(mask: tuple[int, ...], at: Column) -> Column:
    """Hash of the hashed words that ``mask`` looks at from place ``at`` of column ``words``; none count after the end."""
    return F.xxhash64(F.lit(",".join(map(str, mask))), *[F.get("words", at + o) for o in mask])


def item_seeds(items: DataFrame) -> DataFrame:
    """``seed, item_key, item_at`` of all places of ``items`` (``item_key``, ``words``)."""
    size = F.size("words")

    def places(mask: tuple[int, ...], span: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(size - span, F.lit(0))), lambda at: F.struct(seed(mask, at).alias("seed"), at.alias("item_at"))
        )

    none = F.array().cast("array<struct<seed:bigint,item_at:int>>")
    found = [places(m, SPAN) for m in MASKS]
    found += [F.when(size.between(max(m[-1] + 1, SHORT_ITEM[0]), SHORT_ITEM[-1]), places(m, m[-1] + 1)).otherwise(none) for m in SHORT_MASKS]
    return items.select("item_key", hashed_words(F.col("words")).alias("words")).select("item_key", F.inline(F.concat(*found)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 15, min_similarity: float = 0.8) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that occur in ``docs`` (``doc_id``, ``text``).

    An item leaks into a document when, in one alignment of the two, some
    ``min_words`` neighbouring words (all words of a shorter item) agree in at
    least ``min_similarity`` of their places.  Returns one row per document and
    item: ``doc_id, doc_key, item_id, first_word`` (where the item begins in the
    document, from 0, negative if its start is cut off), ``item_words``, ``same_words``
    and ``similarity`` of the best window.  ``doc_key`` is :func:`~sparkmine.llm.common.text_key`.
    Null or empty texts and items match nothing, repeated rows count once, items with a
    null id are found like others, and an item of one or two words is found only at the
    end of a text.  A benchmark with more seeds than can be broadcast is searched in several parts.
    """
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = checkpointed(items.withColumn("item_key", F.xxhash64(F.col("item_id").cast("string"), F.lit("\x00"), F.col("words"))))
    short = F.size("words").between(SHORT_ITEM[0], SHORT_ITEM[-1])
    longest, n_words, n_short = items.agg(F.max(F.size("words")), F.sum(F.size("words")), F.count(F.when(short, 1))).first()
    longest, n_words = longest or 1, n_words or 0
    masks = MASKS + (SHORT_MASKS if n_short else ())

    words = docs.select("doc_id", text_key().alias("doc_key"), text_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    step = max(CHUNK_WORDS, longest)
    begin = F.greatest(F.col("chunk") - longest, F.lit(0))
    chunks = words.select("doc_id", "doc_key", "all", F.explode(F.sequence(F.lit(0), F.size("all") - 1, F.lit(step))).alias("chunk")).select(
        "doc_id", "doc_key", "chunk", begin.alias("begin"), F.least(F.size("all"), F.col("chunk") + step).alias("end"),
        F.array_join(F.slice("all", begin + 1, F.col("chunk") - begin + step + longest), " ").alias("text"),
    )
    chunks = chunks.repartition("doc_key", "chunk")
    places = chunks.withColumn("words", hashed_words(F.split("text", " "))).select(
        "doc_key", "chunk", "begin", "words", F.explode(F.sequence("chunk", F.col("end") - 1)).alias("at")
    )
    hashed = places.select("doc_key", "chunk", "at", F.explode(F.array(*[seed(m, F.col("at") - F.col("begin")) for m in masks])).alias("seed"))

    parts = max(1, -(-(len(MASKS) + len(SHORT_MASKS)) * n_words // BROADCAST_MAX_ROWS))
    found = []
    for part in range(parts):
        some = items.where(F.pmod("item_key", F.lit(parts)) == part)
        hits = hashed.join(F.broadcast(item_seeds(some)), "seed")
        hits = hits.select("doc_key", "chunk", "item_key", (F.col("at") - F.col("item_at")).alias("first_word")).distinct()
        # Words are joined again for hits only: the chunks are dealt out twice, but no row carries words while seeds are looked up.
        hits = chunks.join(hits, ["doc_key", "chunk"]).withColumn("words", F.split("text", " "))
        found.append(hits.join(F.broadcast(some.withColumnRenamed("words", "item")), "item_key"))
    first = F.col("first_word") - F.col("begin")
    aligned = reduce(DataFrame.unionByName, found).select(
        "doc_id", "doc_key", "item_id", "first_word", F.size("item").alias("item_words"),
        F.transform("item", lambda w, i: F.coalesce((F.get("words", first + i) == w).cast("int"), F.lit(0))).alias("same"),
    )
    window = F.least(F.lit(min_words), F.col("item_words"))
    best = F.array_max(
        F.transform(
            F.sequence(F.lit(1), F.col("item_words") - window + 1),
            lambda i: F.aggregate(F.slice("same", i, window), F.lit(0), lambda a, x: a + x),
        )
    )
    same = F.aggregate("same", F.lit(0), lambda a, x: a + x).alias("same_words")
    # Most hits by chance agree in hardly more words than their seed; only others are looked at window by window.
    likely = aligned.withColumn("same_words", same).where(F.col("same_words") >= min_similarity * window)
    leaks = likely.withColumn("similarity", best / window).where(F.col("similarity") >= min_similarity)
    top = F.max_by(F.struct("first_word", "item_words", "same_words", "similarity"), F.struct("same_words", -F.col("first_word")))
    return leaks.groupBy("doc_id", "doc_key", "item_id").agg(top.alias("best")).select("doc_id", "doc_key", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns and order of columns stay."""
    leaked = find_leaks(docs, benchmark, **limits).select("doc_key").distinct()
    return docs.join(leaked, text_key() == leaked["doc_key"], "left_anti")
