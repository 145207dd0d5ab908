"""Group spelling variants: words of a corpus that differ in one letter, each with its more frequent form.

Every edit that could turn a word into another one is looked up before anything is
shuffled.  The vocabulary is small enough to send to all tasks as blocked Bloom
filters, one for each word length: a word sets four bits in one 64-bit block.  Hashes of
edited words follow from the word's own by arithmetic, so edits are never spelled out.
Only hits are joined with the vocabulary, and what a hash alone let through is sorted out
by comparing the two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import BASE, BASE_INVERSE, mixed
from sparkmine.runtime import checkpointed, ship_by_value

ship_by_value(__name__)

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
# How many times as frequent as a word its form must be.
RATIO = 2
BITS_PER_WORD = 16
# Words of this length and longer share a filter.
LONGEST = 64
# Bound of all filters together, in blocks of eight bytes.  A larger vocabulary sets more
# bits in each, so more edits reach the join; none is missed.
MAX_BLOCKS = 1 << 22
# Edits looked up at once inside a task.
BLOCK = 1 << 20


@dataclass
class Filters:
    """Bloom filter blocks of all word lengths, end to end, and the letters that words are made of."""

    blocks: np.ndarray
    starts: np.ndarray  # first block of each length, LONGEST + 2 entries
    letters: np.ndarray


def _values(letters: np.ndarray) -> np.ndarray:
    return mixed((letters.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def block_and_bits(starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hashed word and the four bits it sets there."""
    shard = np.minimum(lengths, LONGEST)
    size = (starts[shard + 1] - starts[shard]).astype(np.uint64)
    block = starts[shard] + ((hashes >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return block, bits


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, end to end, and the bounds of each word."""
    text = "".join(words.to_pylist())
    lengths = np.array([len(w) for w in words.to_pylist()], np.int64)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), np.r_[0, np.cumsum(lengths)]


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        points, bounds = _spelled(batch["word"])
        lengths = np.diff(bounds)
        at = np.arange(len(points)) - np.repeat(bounds[:-1], lengths)
        sums = np.add.reduceat(_values(points) * _powers(BASE, int(lengths.max()))[at], bounds[:-1])
        yield pa.RecordBatch.from_arrays(
            [batch["word"], batch["n"], pa.array(lengths.astype(np.int32)), pa.array(mixed(sums).view(np.int64))],
            ["word", "n", "length", "hash"],
        )


def _set_bits(starts: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            block, bits = block_and_bits(starts, batch["length"].to_numpy(), hashes)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return rows


def _probe(filters: Filters):
    """Edits of every word that pass the filter: letters left out, and letters replaced by larger ones.

    The other edits lead from the other word of a pair to this one.
    """
    letters, values = filters.letters, _values(filters.letters)

    def hits(lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        block, bits = block_and_bits(filters.starts, lengths, hashes)
        there = filters.starts[np.minimum(lengths, LONGEST) + 1] > filters.starts[np.minimum(lengths, LONGEST)]
        return there & (filters.blocks[np.where(there, block, 0)] & bits == bits)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK // max(1, len(letters)))
        for batch in batches:
            if not batch.num_rows:
                continue
            points, bounds = _spelled(batch["word"])
            lengths = np.diff(bounds)
            word = np.repeat(np.arange(len(lengths)), lengths)
            powers = _powers(BASE, int(lengths.max()))
            power = powers[np.arange(len(points)) - bounds[word]]
            value = _values(points)
            sums = np.r_[np.uint64(0), np.cumsum(value * power)]
            whole = sums[bounds[1:]] - sums[bounds[:-1]]
            source = batch["hash"].to_numpy()
            for lo in range(0, len(points), step):
                at = slice(lo, lo + step)
                w = word[at]
                after = sums[bounds[w + 1]] - sums[lo + 1 : lo + 1 + len(w)]
                shorter = mixed(whole[w] - value[at] * power[at] - after + after * np.uint64(BASE_INVERSE))
                hit = np.flatnonzero(hits(lengths[w] - 1, shorter))
                from_word, edits = [source[w[hit]]], [shorter[hit]]
                place, letter = np.nonzero(letters > points[at][:, None])
                w = w[place]
                replaced = mixed(whole[w] + (values[letter] - value[at][place]) * power[at][place])
                hit = np.flatnonzero(hits(lengths[w], replaced))
                from_word.append(source[w[hit]])
                edits.append(replaced[hit])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(from_word)), pa.array(np.concatenate(edits).view(np.int64))], ["source", "hash"]
                )

    return rows


def build_filters(vocabulary: DataFrame, max_blocks: int = MAX_BLOCKS) -> Filters:
    """Fit a filter for each word length in ``vocabulary`` (``word, length, hash``); at most ``max_blocks`` in all."""
    shard = F.least("length", F.lit(LONGEST))
    sizes = np.zeros(LONGEST + 1)
    for length, n in vocabulary.groupBy(shard.alias("shard")).count().collect():
        sizes[length] = n * BITS_PER_WORD / 64
    sizes *= min(1, (max_blocks - LONGEST) / max(1, sizes.sum()))
    starts = np.r_[0, np.cumsum(np.ceil(sizes))].astype(np.int64)
    made = vocabulary.select("length", "hash").mapInArrow(_set_bits(starts), "block long, bits long")
    made = made.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(max(1, starts[-1]), np.uint64)
    blocks[made["block"].to_numpy()] = made["bits"].to_numpy().view(np.uint64)
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    points = sorted({ord(r.letter) for r in letters.collect() if r.letter})
    return Filters(blocks, starts, np.array(points, np.uint32))


def count_words(texts: DataFrame, pattern: str = LETTERS, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of letters in ``text`` with A-Z lower-cased, long and frequent enough."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select(F.explode(F.regexp_extract_all(lower, F.lit(pattern), F.lit(0))).alias("word"))
    counted = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def near_words(vocabulary: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """All pairs ``a, b`` of words in ``vocabulary`` (``word, length, hash, n``) that are one edit apart, both ways round."""
    edits = vocabulary.select("word", "hash").mapInArrow(_probe(build_filters(vocabulary, max_blocks)), "source long, hash long")
    other = vocabulary.select("hash", F.col("word").alias("b"), F.col("n").alias("n_b"))
    source = vocabulary.select(F.col("hash").alias("source"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    pairs = edits.distinct().join(other, "hash").join(source, "source").where(F.levenshtein("a", "b", 1) == 1)
    ways = F.array(F.struct("a", "b", "n_a", "n_b"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b")
    ))
    return pairs.select("a", "b", "n_a", "n_b").distinct().select(F.inline(ways))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for the links ``word, form``: the last word reached from each one.

    Every pass doubles the distance; a form is at least twice as frequent as its word,
    so there are about as many passes as the logarithm of the digits of the largest count.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while roots.where("moved").limit(1).count():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = checkpointed(
            roots.join(ahead, "root", "left")
            .select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved"))
        )
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = RATIO, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Link each word to the more frequent word it is probably a variant of.

    ``words`` has distinct ``word`` and its count ``n``; rows with a null are left out.  Two words
    are near if one inserted, deleted or replaced code point turns one into the other.
    Returns one row per word: ``word``, ``form`` (its most frequent near word, the smallest in
    code-point order among equals, or null unless it occurs ``ratio`` times as often),
    ``root`` (the last word reached by following forms), ``n``, ``n_near`` (near words)
    and ``form_n``.  ``ratio`` must be above 1, so that forms never go in circles.
    """
    known = words.where("word IS NOT NULL AND word <> '' AND n IS NOT NULL").select("word", F.col("n").cast("long").alias("n"))
    vocabulary = checkpointed(known.mapInArrow(_hash_words, "word string, n long, length int, hash long"))
    best = F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("form")))
    near = near_words(vocabulary, max_blocks).groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    linked = checkpointed(
        vocabulary.select("word", "n").join(near, "word", "left").withColumn("frequent", -F.col("best.n") >= ratio * F.col("n")).select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("frequent"), F.col("best.form")).alias("form"), F.when(F.col("frequent"), -F.col("best.n")).alias("form_n"),
        )
    )
    roots = follow_forms(linked.where("form IS NOT NULL"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
