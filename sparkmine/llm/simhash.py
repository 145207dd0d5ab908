"""Near copies of texts: 64-bit SimHash fingerprints and a binary trie self-join.

Fingerprints that differ in few bits belong to near copies.  Equal fingerprints
are one entry.  The others are found with binary tries: the join walks pairs of
nodes down together, adds up the bits in which their paths differ, and leaves a
pair as soon as the sum passes the allowed distance.

To spread the work, each fingerprint is filed under each of ``distance + 1`` bit
fields; two fingerprints within the distance agree in one field at least, so
every link is found in the trie of some field value.  A field value with very many
fingerprints is dealt out as pairs of subtries, chosen by the same bit budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import free_name, text_key, text_slices, tidy
from sparkmine.llm.links import Forest, components
from sparkmine.runtime import checkpointed, ship_by_value

ship_by_value(__name__)

BITS = 64
# Fingerprints under one field value beyond which its trie is split into subtries.
TRIE_ROWS = 100_000
# Node pairs followed at once.
FRONT = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of ``text``: bit i is set when over half of the shingle hashes have it."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts, (ends[k - 1 :] - 1).tolist())])
    hashes = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), FRONT):
        ones += np.unpackbits(hashes[at : at + FRONT], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, doc_key, bits`` of every row of ``docs``; ``bits`` is the fingerprint as a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            texts = batch["text"].cast(pa.large_binary())
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["doc_key"], pa.array(bits)], ["doc_id", "doc_key", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", text_key().alias("doc_key"), "text")
    return keyed.mapInArrow(tidy(rows), f"doc_id {kind}, doc_key long, bits long")


def trie_links(group: np.ndarray, bits: np.ndarray, side: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all entries within ``distance`` bits of each other in the same group.

    The arrays describe entries sorted by ``group, side, bits``.  ``side`` is 0 in
    a group that is joined with itself; a group with sides 1 and 2 joins these two.
    Returns positions of linked entries, enough of them to connect every near pair.

    A node of a trie is a range of sorted entries that share their leading bits.
    """
    forest = Forest(len(group))
    change = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (side[1:] != side[:-1]), True])
    start, end = change[:-1], change[1:]
    own = side[start] == 0
    pair = np.flatnonzero((side[start[:-1]] == 1) & (side[start[1:]] == 2) & (group[start[:-1]] == group[start[1:]])) if len(start) > 1 else np.zeros(0, int)
    nodes = np.concatenate([
        np.stack([start[own], end[own], start[own], end[own]]),
        np.stack([start[pair], end[pair], start[pair + 1], end[pair + 1]]),
    ], axis=1)
    stack = [(BITS, nodes, np.zeros(nodes.shape[1], np.int8))]
    while stack:
        left, nodes, spent = stack.pop()
        if nodes.shape[1] > FRONT:
            half = nodes.shape[1] // 2
            stack += [(left, nodes[:, :half], spent[:half]), (left, nodes[:, half:], spent[half:])]
            continue
        # Every path below stays within the budget: the two nodes are one group.
        sure = spent + left <= distance
        if sure.any():
            _link_nodes(forest, nodes[:, sure])
            nodes, spent = nodes[:, ~sure], spent[~sure]
        same = (nodes[0] == nodes[2]) & (nodes[1] - nodes[0] == 1)
        nodes, spent = nodes[:, ~same], spent[~same]
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        if single.any():
            a, b = nodes[0, single], nodes[2, single]
            near = np.bitwise_count(bits[a] ^ bits[b]) <= distance
            forest.add(a[near], b[near])
            nodes, spent = nodes[:, ~single], spent[~single]
        if not nodes.shape[1]:
            continue
        left -= 1
        cut_a, cut_b = _first_with_bit(bits, nodes[0], nodes[1], left), _first_with_bit(bits, nodes[2], nodes[3], left)
        a0, a1 = (nodes[0], cut_a), (cut_a, nodes[1])
        b0, b1 = (nodes[2], cut_b), (cut_b, nodes[3])
        itself = nodes[0] == nodes[2]
        below = [(a0, b0, 0, None), (a1, b1, 0, None), (a0, b1, 1, None), (a1, b0, 1, ~itself)]
        parts, costs = [], []
        for x, y, cost, only in below:
            keep = (x[0] < x[1]) & (y[0] < y[1]) & (spent + cost <= distance)
            keep = keep if only is None else keep & only
            parts.append(np.stack([x[0][keep], x[1][keep], y[0][keep], y[1][keep]]))
            costs.append(spent[keep] + np.int8(cost))
        stack.append((left, np.concatenate(parts, axis=1), np.concatenate(costs)))
    return forest.links()


def _link_nodes(forest: Forest, nodes: np.ndarray) -> None:
    """Link all entries of both nodes of each pair."""
    for lo, hi in ((nodes[0], nodes[1]), (nodes[2], nodes[3])):
        sizes = hi - lo
        first = np.repeat(lo, sizes)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        forest.add(first, first + within)
    forest.add(nodes[0], nodes[2])


def _first_with_bit(bits: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """In each sorted range ``lo..hi`` with equal higher bits, the first entry that has ``bit`` set."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        middle = (lo + hi) // 2
        has = (bits[np.minimum(middle, len(bits) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        hi = np.where(open_ & has, middle, hi)
        lo = np.where(open_ & ~has, middle + 1, lo)
    return lo


def _join_tries(distance: int):
    """A task over rows sorted by trie, side and bits; works on whole tries, some at a time."""

    def links_of(rows: pa.Table) -> pa.RecordBatch:
        tries = rows["trie"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        bits = rows["bits"].to_numpy().view(np.uint64)
        order = np.lexsort((bits, rows["side"].to_numpy(), tries))
        ids = rows["id"].to_numpy()[order]
        a, b = trie_links(tries[order], bits[order], rows["side"].to_numpy()[order], distance)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tries = batch["trie"].to_pylist()
            cut = next((i for i in range(len(tries) - 1, 0, -1) if tries[i] != tries[i - 1]), 0)
            if cut == 0 and waiting and waiting[-1]["trie"][-1].as_py() != tries[0]:
                yield links_of(pa.Table.from_batches(waiting))
                waiting = []
            elif cut:
                yield links_of(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield links_of(pa.Table.from_batches(waiting))

    return tasks


def near_fingerprints(entries: DataFrame, distance: int, trie_rows: int = TRIE_ROWS) -> DataFrame:
    """Links ``a, b`` between ids of ``entries`` (``id``, distinct ``bits``) that connect all near pairs."""
    width = -(-BITS // (distance + 1))
    fields = F.array(*[
        F.struct(
            F.lit(i).alias("field"),
            F.shiftrightunsigned("bits", i * width).bitwiseAND(F.lit((1 << min(width, BITS - i * width)) - 1)).alias("value"),
        )
        for i in range(distance + 1)
    ])
    filed = entries.select("id", "bits", F.inline(fields))
    # Field values with more than trie_rows entries, and into how many bits' worth of subtries they are cut.
    large = (
        filed.groupBy("field", "value").count().where(F.col("count") > trie_rows)
        .select("field", "value", F.least(F.lit(8), F.ceil(F.log2(F.col("count") / trie_rows))).cast("int").alias("depth"))
    )
    # The subtrie of an entry is named by its lowest bits outside the shared field.
    outside = F.when(F.col("field") == 0, F.shiftrightunsigned("bits", width)).otherwise(F.col("bits"))
    filed = filed.join(large, ["field", "value"], "left").withColumn(
        "node", F.when(F.col("depth").isNotNull(), outside.bitwiseAND((F.expr("shiftleft(1L, depth)") - 1))).otherwise(F.lit(0))
    )
    others = F.filter(
        F.sequence(F.lit(0).cast("long"), F.expr("shiftleft(1L, coalesce(depth, 0)) - 1")),
        lambda other: F.bit_count(other.bitwiseXOR(F.col("node"))) <= distance,
    )
    dealt = filed.select("id", "bits", "field", "value", "node", F.explode(others).alias("other")).select(
        F.xxhash64("field", "value", F.least("node", "other"), F.greatest("node", "other")).alias("trie"),
        F.when(F.col("node") == F.col("other"), 0).when(F.col("node") < F.col("other"), 1).otherwise(2).cast("int").alias("side"),
        "bits", "id",
    )
    return dealt.repartition("trie").sortWithinPartitions("trie").mapInArrow(tidy(_join_tries(distance)), "a long, b long")


def near_duplicate_texts(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id`` long, ``text``) whose fingerprints are linked.

    Two fingerprints link when at most ``distance`` of their 64 bits differ;
    groups are closed under links.  Returns one row per input row: ``doc_id,
    fingerprint`` (16 hex digits), ``component_id``, the smallest id of the group,
    and ``doc_key`` (:func:`~sparkmine.llm.common.text_key`).  Null, empty and blank texts have fingerprint zero and link like any
    other; rows with a null id get their group's id but name no group unless they
    are alone in it (then null); repeated rows share a group.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    entries = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    grouped = components(near_fingerprints(entries.where("id IS NOT NULL"), distance))
    named = entries.join(grouped, "id", "left").select("bits", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "doc_key"
    )


def one_text_per_group(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id; all columns stay.

    Rows with null ids stay only where their whole group has none, one per group.
    """
    found = near_duplicate_texts(docs, shingle_words, distance)
    nameless = F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("nameless")
    first = F.min_by("doc_key", F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key"))
    kept = found.groupBy("component_id", nameless).agg(first.alias("kept_key")).select("kept_key")
    key = free_name(docs, "doc_key")
    stays = docs.withColumn(key, text_key()).join(kept, F.col(key) == F.col("kept_key"), "left_semi")
    return stays.dropDuplicates([key]).drop(key)
