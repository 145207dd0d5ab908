"""Periodic runs: stretches of words that repeat with a fixed period, as in stuck generators and pasted tables.

The texts of a slice share one suffix array, in which no two texts have a word in
common.  Sorting by prefixes of doubled length leaves a rank for every stretch of
1, 2, 4, ... words, and two stretches are equal when their ranks are.  That gives
the common prefix of neighbouring suffixes, and how far a repetition reaches back.

A square is a stretch of ``h`` words that occurs twice in a row.  If another word
follows the second copy than follows the first, the two suffixes part after exactly
``h`` words, so they lie in different children of an interval of depth ``h``.  It is
enough to look from every suffix of the smaller child ``h`` words ahead and back.
All other squares of a run are rotations of this one, to its left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sparkmine.llm.common import text_slices
from sparkmine.runtime import ship_by_value

ship_by_value(__name__)

MIN_WORDS = 12
# Text searched at once inside a task, in bytes; a longer text is searched on its own.
SLICE = 1 << 20
# Suffixes that look for their square at once.
BLOCK = 1 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


class Runs(NamedTuple):
    """First word, word after the last one and smallest period of every run."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def sorted_suffixes(tokens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and the rank of the 1, 2, 4, ... tokens from every place until all ranks differ.

    The last token must occur nowhere else.  A rank is the place, in the order of
    suffixes, of the first one that begins with the same tokens.
    """
    n = len(tokens)
    slots = np.arange(n, dtype=np.int32)
    order = np.argsort(tokens).astype(np.int32)
    keys, pending = tokens[order], slots
    first, rank, ranks = slots.copy(), np.empty(n, np.int32), []
    while True:
        new = np.r_[True, keys[1:] != keys[:-1]]
        first[pending] = np.maximum.accumulate(np.where(new, pending, 0))
        rank = rank.copy()
        rank[order[pending]] = first[pending]
        ranks.append(rank)
        alone = new & np.r_[new[1:], True]
        pending = pending[~alone]
        if not len(pending):
            return order, ranks
        at = order[pending]
        keys = first[pending].astype(np.int64) << 32 | rank[at + (1 << len(ranks) - 1)]
        by_key = np.argsort(keys)
        order[pending], keys = at[by_key], keys[by_key]


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Tokens that each suffix shares with the one before it in order; 0 for the first and after the last."""
    shared = np.zeros(len(order) + 1, np.int32)
    slots = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b = order[slots - 1], order[slots]
    for level in reversed(range(len(ranks))):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int32) << level
        a, b = a + step, b + step
    shared[slots] = b - order[slots]
    return shared


def interval_halves(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots where suffixes part, with the bounds of those before and after that share as many tokens."""
    nodes = np.flatnonzero(shared)
    depth = shared[nodes]
    gaps = np.flatnonzero(shared == 0)
    least = [shared]
    while 1 << len(least) <= np.diff(gaps).max(initial=1):
        width, low = 1 << len(least) - 1, least[-1]
        least.append(np.r_[np.minimum(low[:-width], low[width:]), np.zeros(width, np.int32)])
    low, high = nodes.copy(), nodes + 1
    for level in reversed(range(len(least))):
        width = 1 << level
        low -= width * (least[level][np.maximum(low - width, 0)] >= depth)
        high += width * (least[level][high] > depth)
    return nodes, low - 1, high


def branching_squares(order: np.ndarray, shared: np.ndarray, slot_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and period of each square after which another token follows than in its middle."""
    nodes, low, high = interval_halves(shared)
    before = nodes - low <= high - nodes  # the smaller half looks, the other one is looked for
    start, size = np.where(before, low, nodes), np.minimum(nodes - low, high - nodes)
    other, other_end = np.where(before, nodes, low), np.where(before, high, nodes)
    found = [(np.zeros(0, np.int64),) * 2]
    ends = np.cumsum(size)
    at = 0
    while at < len(nodes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + BLOCK, side="right")))
        node = np.repeat(np.arange(at, to), size[at:to])
        place = order[start[node] + np.arange(len(node)) + done - (ends - size)[node]].astype(np.int64)
        depth = shared[nodes[node]]
        for there in (place + depth, place - depth):
            inside = (there >= 0) & (there < len(order))
            slot = slot_of[np.where(inside, there, 0)]
            hit = inside & (slot >= other[node]) & (slot < other_end[node])
            found.append((np.minimum(place, there)[hit], depth[hit]))
        at = to
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def periodic_runs(tokens: np.ndarray, min_length: int = MIN_WORDS) -> Runs:
    """Every longest stretch with a period of at most half its length, by start and period.

    The last token must occur nowhere else.
    """
    order, ranks = sorted_suffixes(tokens)
    square, period = branching_squares(order, common_prefixes(order, ranks), ranks[-1])
    start = square.copy()
    for level in reversed(range(len(ranks))):  # rotate to the left as long as the tokens agree
        back = start - (1 << level)
        inside = back >= 0
        back = np.where(inside, back, 0)
        start -= (inside & (ranks[level][back] == ranks[level][back + period])).astype(np.int64) << level
    end = square + 2 * period
    by_stretch = np.lexsort((period, end, start))
    start, end, period = start[by_stretch], end[by_stretch], period[by_stretch]
    # Multiples of a period have the same stretch.
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    keep = smallest & (end - start >= min_length)
    start, end, period = start[keep], end[keep], period[keep]
    by_start = np.lexsort((period, start))
    return Runs(start[by_start], end[by_start], period[by_start])


def _collapse(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                texts = [t.split() for t in part["text"].cast(pa.large_binary()).to_pylist()]
                numbers, used = [], 0
                for words in texts:
                    number = dict(zip(dict.fromkeys(words), count(used)))
                    numbers.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                    used += len(number) + 1
                    numbers.append(np.array([used - 1], np.int32))  # ends the text
                runs = periodic_runs(np.concatenate(numbers), min_words)
                bounds = np.cumsum([0] + [len(words) + 1 for words in texts])
                of_text = np.searchsorted(runs.start, bounds)
                edges = np.zeros(bounds[-1] + 1, np.int64)
                np.add.at(edges, runs.start + runs.period, 1)
                np.add.at(edges, runs.end, -1)
                kept = np.cumsum(edges) == 0
                out = []
                for i, words in enumerate(texts):
                    if of_text[i] < of_text[i + 1]:
                        words = [words[k] for k in np.flatnonzero(kept[bounds[i] : bounds[i] + len(words)])]
                    out.append(b" ".join(words))
                first = np.repeat(bounds[:-1], np.diff(of_text))
                fields = [pa.array(x.astype(np.int64)) for x in (runs.start - first, runs.end - runs.start, runs.period)]
                listed = pa.ListArray.from_arrays(
                    pa.array(of_text.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                )
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], listed, pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"]
                )

    return rows


def collapse_runs(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find periodic stretches of words, and the texts with each of them cut to its first period.

    ``texts`` has ``doc_id`` and ``text``; other columns are left out.  Words are separated
    by ASCII white space and compared exactly.  Returns one row per input row:
    ``doc_id``, ``runs`` (an array of ``start, length, period`` in words, by start and
    period) and ``collapsed``, the words left, with single spaces.  A run has at least
    ``min_words`` words and two periods, and no word beside it continues it.  A null or
    blank text has no runs and collapses to an empty one.  A task holds one slice of
    texts at a time, or one longer text: about 200 bytes for each of its words.
    """
    schema = T.StructType([
        texts.schema["doc_id"], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType()),
    ])
    return texts.select("doc_id", "text").mapInArrow(_collapse(min_words), schema)
