"""Remove passages of several lines that occur more than once in a corpus.

A passage is a run of whole lines that is long enough: two lines with some words
between them, or one line of many words.  From every line the shortest passage that
begins there and the shortest that ends there are taken.  Together these cover every
line of any longer passage without leaving it, so a repeated passage is found whole
wherever it begins and however few lines it has.  They are matched by hash over the
whole corpus; a repeated one is removed only after its bytes were compared with the
copy that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import SLICE_BYTES, free_name, text_key, text_slices, tidy
from sparkmine.runtime import checkpointed, ship_by_value

ship_by_value(__name__)

MIN_LINES = 2
# A line with this many words is a passage by itself.
LONG_LINE_WORDS = 50
# Lines with fewer words together are headings, signatures and other short lines that repeat by nature.
MIN_WORDS = 16


def shortest_passages(lines: list[bytes]) -> list[tuple[int, int]]:
    """First line and end of the shortest passages from and up to every line of ``lines``, in order.

    Blank lines count for nothing: passages begin and end with other lines.
    """
    at, words = [], [0]
    for i, line in enumerate(lines):
        if n := len(line.split()):
            at.append(i)
            words.append(words[-1] + n)

    def long_enough(first: int, end: int) -> bool:
        n = words[end] - words[first]
        return n >= LONG_LINE_WORDS or (n >= MIN_WORDS and end - first >= MIN_LINES)

    found, first = set(), 0
    for end in range(1, len(at) + 1):
        while long_enough(first, end):  # the shortest from here, as it was too short one line ago
            found.add((at[first], at[end - 1] + 1))
            first += 1
        if first:  # the shortest up to here, as it is too short one line later
            found.add((at[first - 1], at[end - 1] + 1))
    return sorted(found)


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_key, text`` to one ``doc_key, first_line, end_line, hash`` row per shortest passage."""
    import xxhash

    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        keys, firsts, ends, hashes = [], [], [], []
        for key, text in zip(batch["doc_key"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()):
            lines = text.split(b"\n")
            for first, end in shortest_passages(lines):
                keys.append(key)
                firsts.append(first)
                ends.append(end)
                hashes.append(xxhash.xxh64_intdigest(b"\n".join(lines[first:end])) - (1 << 63))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(firsts, pa.int32()), pa.array(ends, pa.int32()), pa.array(hashes, pa.int64())],
            ["doc_key", "first_line", "end_line", "hash"],
        )


def _passage_texts(key: str, listed: str):
    """Documents with a list of passages to one ``doc_key, first_line, end_line, body`` row per listed passage."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_key", "first_line", "end_line", "body"]
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            out, size = [], 0
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for doc, text, wanted in zip(batch[key].to_pylist(), texts, batch[listed].to_pylist()):
                lines = text.split(b"\n")
                for passage in wanted:
                    first, end = passage["first_line"], passage["end_line"]
                    out.append((doc, first, end, b"\n".join(lines[first:end])))
                    size += len(out[-1][-1])
                    if size > SLICE_BYTES:  # passages overlap, so together they can be longer than the text
                        yield table(out)
                        out, size = [], 0
            yield table(out)

    return rows


def _remaining(texts: pd.Series, drops: pd.Series) -> pd.Series:
    """Each text without the lines of its listed passages; texts with nothing listed pass unchanged."""
    out = []
    for text, drop in zip(texts, drops):
        if text is not None and drop is not None and len(drop):
            lines, kept, at = text.encode().split(b"\n"), [], 0
            for first, end in sorted((p["first_line"], p["end_line"]) for p in drop):
                kept += lines[at:first]
                at = max(at, end)
            text = b"\n".join(kept + lines[at:]).decode()
        out.append(text)
    return pd.Series(out, dtype=object)


def _joined(passages: Column) -> Column:
    """How many separate runs of lines the listed ``passages`` make up."""
    start = F.struct(F.lit(-1).alias("end"), F.lit(0).alias("runs"))
    return F.aggregate(
        F.array_sort(passages),
        start,
        lambda a, p: F.struct(
            F.greatest(a["end"], p["end_line"]).alias("end"),
            (a["runs"] + (p["first_line"] > a["end"]).cast("int")).alias("runs"),
        ),
        lambda a: a["runs"],
    )


def repeated_passages(keyed: DataFrame, key: str) -> DataFrame:
    """Shortest passages of ``keyed`` (``text`` and the document key in column ``key``) that repeat an earlier one.

    Returns ``doc_key, first_line, end_line``.  The first copy, by smallest document key
    and then place, is not listed, nor is a copy that shares lines with it.
    """
    place = ["doc_key", "first_line", "end_line"]
    texts = keyed.where(F.length("text") > 0).select(F.col(key).alias("doc_key"), "text")
    passages = checkpointed(
        texts.mapInArrow(tidy(_passage_rows), "doc_key long, first_line int, end_line int, hash long").distinct()
    )
    first = passages.groupBy("hash").agg(
        F.min(F.struct(*place)).alias("first"), F.count(F.lit(1)).alias("copies")
    ).where("copies > 1").select("hash", "first")
    repeats = checkpointed(passages.join(first, "hash").select("hash", *place, "first"))

    listed = free_name(keyed, "passages")
    wanted = repeats.groupBy(F.col("doc_key").alias(key)).agg(
        F.collect_list(F.struct("first_line", "end_line")).alias(listed)
    )
    # All columns pass through here, so that Spark can use the same shuffle of the documents for their final join.
    bodies = keyed.join(wanted, key).mapInArrow(
        tidy(_passage_texts(key, listed)), "doc_key long, first_line int, end_line int, body binary"
    )
    copies = repeats.join(bodies.dropDuplicates(place), place)
    is_first = F.col("first") == F.struct(*place)
    shares_lines = (F.col("first.doc_key") == F.col("doc_key")) & (F.col("first_line") < F.col("first.end_line"))
    kept = copies.where(is_first).select("hash", F.col("body").alias("kept_body"))
    return copies.where(~shares_lines).join(kept, "hash").where(F.col("body") == F.col("kept_body")).select(*place)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``removed_chunks``, how many runs of lines each row lost.

    Every row and column of ``docs`` (``doc_id``, ``text`` and any others) stays;
    an existing ``removed_chunks`` keeps its name and the new column gets an
    underscore.  The first copy of a passage stays where it is, except for lines that
    repeat a still earlier passage; a document made of repeats keeps blank lines at
    most.  Rows equal in id and text are one document and stay equal.  Null and empty
    texts are unchanged; an empty table gives an empty table.
    """
    key, drop, count = (free_name(docs, n) for n in ("doc_key", "drop_passages", "removed_chunks"))
    remaining = F.pandas_udf(_remaining, "string")
    keyed = docs.withColumn(key, text_key())
    listed = repeated_passages(keyed, key).groupBy(F.col("doc_key").alias(key)).agg(
        F.collect_set(F.struct("first_line", "end_line")).alias(drop)
    )
    marked = keyed.join(listed, key, "left")
    columns = [remaining("text", drop).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return marked.select(*columns, F.coalesce(_joined(F.col(drop)), F.lit(0)).alias(count))
