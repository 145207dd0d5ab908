"""Nearest neighbours by inner product, searched in one pruned graph per shard.

Vectors are spread over shards by hash.  In each shard every vector is a node with a few
edges.  A greedy search for the vector itself through the graph so far proposes
neighbours; of these, an edge is left out when a kept one leads closer to its target
(by more than ``SLACK``), so the kept ones point in different directions.  Queries visit
every shard, follow the edges with a beam of the best nodes met, and their best
answers from all shards are merged.

Distances in the graph are Euclidean.  One more coordinate gives all vectors the same length,
which makes the nearest vector the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmine.llm.embeddings import usable as comparable
from sparkmine.runtime import broadcast_if_small, checkpointed, ship_by_value

ship_by_value(__name__)

EDGES = 32
BEAM = 64
SLACK = 1.2
# A shard holds this many times the root of the number of vectors, so that shards grow in
# number and size alike, up to what a task can hold.
SHARD_FACTOR = 32
MAX_SHARD = 1 << 19
# Vectors searched or pruned together inside a task.
TOGETHER = 512


def padded(x: np.ndarray) -> np.ndarray:
    """Vectors in single precision, scaled to a length of at most one, plus the coordinate that makes it one."""
    x = x / np.abs(x).max()  # so that squares neither overflow nor vanish
    x /= np.sqrt((x * x).sum(axis=1).max())
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))]).astype(np.float32)


def start_nodes(n: int, beam: int = BEAM) -> np.ndarray:
    """Where every search of a graph with ``n`` nodes begins: everywhere in a small one."""
    return np.random.default_rng(3).permutation(n)[:beam].astype(np.int32)


def beam_search(nodes: np.ndarray, edges: np.ndarray, starts: np.ndarray, asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each asked vector, and those whose edges were followed on the way; -1 fills up.

    All searches take their steps together: each follows the edges of its nearest node not followed yet.
    """
    n, width = len(asked), max(beam, len(starts))
    ids = np.full((n, width), -1, np.int32)
    far = np.full((n, width), np.inf, np.float32)
    open_ = np.zeros((n, width), bool)
    ids[:, : len(starts)], open_[:, : len(starts)] = starts, True
    far[:, : len(starts)] = -(asked @ nodes[starts].T)
    order = np.argsort(far, axis=1)
    ids, far, open_ = (np.take_along_axis(x, order, axis=1)[:, :beam] for x in (ids, far, open_))
    followed, live = [], np.arange(n)
    while len(live):
        at = open_[live].argmax(axis=1)
        more = open_[live, at]
        live, at = live[more], at[more]
        if not len(live):
            break
        open_[live, at] = False
        step = np.full(n, -1, np.int32)
        step[live] = ids[live, at]
        followed.append(step)
        ahead = edges[step[live]]
        new = (ahead >= 0) & ~(ahead[:, :, None] == ids[live][:, None, :]).any(axis=2)
        reach = np.where(new, -np.matmul(nodes[ahead], asked[live][:, :, None])[:, :, 0], np.inf)
        all_far = np.concatenate([far[live], reach], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(all_far, best, axis=1), axis=1), axis=1)
        far[live] = np.take_along_axis(all_far, best, axis=1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], np.where(new, ahead, -1)], axis=1), best, axis=1)
        open_[live] = np.take_along_axis(np.concatenate([open_[live], new], axis=1), best, axis=1)
    return ids, np.column_stack(followed) if followed else np.zeros((n, 0), np.int32)


def pruned(nodes: np.ndarray, of: np.ndarray, near: np.ndarray, edges: int) -> np.ndarray:
    """At most ``edges`` of the proposed neighbours ``near`` (rows of node numbers, -1 fills up) of the nodes ``of``."""
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = np.where(near == of[:, None], -1, near)
    x = nodes[near]
    far = np.where(near >= 0, 2 - 2 * np.matmul(x, nodes[of][:, :, None])[:, :, 0], np.inf)
    between = 2 - 2 * np.matmul(x, x.transpose(0, 2, 1))
    kept = np.full((len(of), edges), -1, np.int32)
    rows = np.arange(len(of))
    for k in range(edges):
        best = far.argmin(axis=1)
        some = np.isfinite(far[rows, best])
        if not some.any():
            break
        kept[some, k] = near[rows, best][some]
        far[(SLACK**2 * between[rows, best] <= far) & some[:, None]] = np.inf
        far[rows, best] = np.inf
    return kept


def build_graph(nodes: np.ndarray, edges: int = EDGES, beam: int = BEAM) -> np.ndarray:
    """Edges of every node, as rows of node numbers filled up with -1; starts from random edges."""
    n, rng, starts = len(nodes), np.random.default_rng(5), start_nodes(len(nodes), beam)
    graph = rng.integers(0, n, (n, edges), dtype=np.int32)
    order = rng.permutation(n)
    for lo in range(0, n, TOGETHER):
        of = order[lo : lo + TOGETHER]
        _, followed = beam_search(nodes, graph, starts, nodes[of], beam)
        graph[of] = pruned(nodes, of, np.concatenate([followed, graph[of]], axis=1), edges)
        # The way back: each new neighbour considers the node, too.
        a, b = np.repeat(of, edges), graph[of].ravel()
        a, b = a[b >= 0].astype(np.int32), b[b >= 0]
        by_target = np.argsort(b, kind="stable")
        a, b = a[by_target], b[by_target]
        target, first, size = np.unique(b, return_index=True, return_counts=True)
        for size_class in np.unique(np.ceil(np.log2(size))):
            chosen = np.flatnonzero(np.ceil(np.log2(size)) == size_class)
            for at in range(0, len(chosen), TOGETHER):
                part = chosen[at : at + TOGETHER]
                place = np.arange(size[part].max())
                back = np.where(place < size[part][:, None], a[np.minimum(first[part][:, None] + place, len(a) - 1)], -1)
                graph[target[part]] = pruned(nodes, target[part], np.concatenate([graph[target[part]], back], axis=1), edges)
    return graph


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _build(shard: pa.Table) -> pa.Table:
    graph = build_graph(padded(_matrix(shard["embedding"])))
    edges = pa.ListArray.from_arrays(pa.array(np.arange(len(graph) + 1, dtype=np.int32) * EDGES), pa.array(graph.ravel()))
    lists = [shard["ids"].cast(pa.list_(pa.int64())), shard["embedding"].cast(pa.list_(pa.float64()))]
    columns = [shard["width"], shard["shard"], *lists, pa.array(np.arange(len(graph), dtype=np.int32)), edges]
    return pa.table(columns, ["width", "shard", "ids", "embedding", "node", "edges"])


def _ask(k: int):
    def search(shard: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(shard) and len(asking):
            shard = shard.sort_by("node")
            vectors, edges, ids = _matrix(shard["embedding"]), _matrix(shard["edges"]), shard["ids"].combine_chunks()
            bounds, ids = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
            nodes, starts = padded(vectors), start_nodes(len(vectors))
            query_ids, queries = asking["query_id"].to_numpy(), _matrix(asking["embedding"])
            for lo in range(0, len(queries), TOGETHER):
                query, name = queries[lo : lo + TOGETHER], query_ids[lo : lo + TOGETHER]
                scaled = query / np.abs(query).max(axis=1, keepdims=True)
                near, _ = beam_search(nodes, edges, starts, np.column_stack([scaled, np.zeros(len(query))]).astype(np.float32), BEAM)
                row, place = np.nonzero(near >= 0)
                node = near[row, place]
                score = (query[row] * vectors[node]).sum(axis=1)
                copies = np.diff(bounds)[node]  # one answer for each id of the vector
                pick = np.repeat(np.arange(len(node)), copies)
                vec_id = ids[bounds[node][pick] + np.arange(len(pick)) - np.repeat(np.cumsum(copies) - copies, copies)]
                row, score = row[pick], score[pick]
                other = vec_id != name[row]
                row, score, vec_id = row[other], score[other], vec_id[other]
                order = np.lexsort((vec_id, -score, row))
                row, score, vec_id = row[order], score[order], vec_id[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((name[row[best]], vec_id[best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, nearly always the exact ones.

    Both tables have ``vec_id`` (long) and ``embedding`` (an array of numbers); a query never finds
    its own id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id.  Rows without an id take no part,
    nor do vectors that are null, empty, zero or hold null or non-finite components, and
    vectors of unequal length don't meet.  Repeated rows count once.  Vectors a million times
    shorter than the longest one look alike to the graph.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.where(comparable(F.col("vec_id"), F.col("embedding"))).withColumn("width", F.size("embedding"))

    # Equal vectors are one node, which answers with its smallest ids.
    names = [F.xxhash64(F.lit(i), F.col("embedding")).alias(f"name{i}") for i in range(2)]
    named = usable(vectors).select("vec_id", "embedding", "width", *names)
    by_id = Window.partitionBy("name0", "name1").orderBy("vec_id")
    ids = named.select("name0", "name1", "vec_id").distinct().withColumn("place", F.row_number().over(by_id))
    ids = ids.where(F.col("place") <= k + 1).groupBy("name0", "name1").agg(F.collect_list("vec_id").alias("ids"))
    distinct = named.groupBy("name0", "name1").agg(F.first("embedding").alias("embedding"), F.first("width").alias("width"))
    nodes = checkpointed(distinct.join(ids, ["name0", "name1"]))

    asking = usable(queries).withColumnRenamed("vec_id", "query_id").distinct()
    size = F.least(F.lit(MAX_SHARD), F.ceil(SHARD_FACTOR * F.sqrt("n")))
    sizes = nodes.groupBy("width").agg(F.count(F.lit(1)).alias("n")).withColumn("size", size)
    asked = asking.groupBy("width").agg(F.count(F.lit(1)).alias("asked"))
    # A shard is searched by one task for about as many queries as it has vectors.
    plan = checkpointed(sizes.join(asked, "width").select(
        "width", F.ceil(F.col("n") / F.col("size")).alias("shards"), F.ceil(F.col("asked") / F.col("size")).alias("parts")
    ))
    plan = broadcast_if_small(plan)
    shard = F.pmod(F.col("name0"), "shards").cast("int").alias("shard")
    graph = checkpointed(
        nodes.join(plan, "width").select("width", shard, "ids", "embedding").groupBy("width", "shard").applyInArrow(
            _build, "width int, shard int, ids array<long>, embedding array<double>, node int, edges array<int>"
        )
    )

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))

    place = ["width", "shard", "part"]
    there = graph.join(plan, "width").select("*", every("parts").alias("part")).drop("shards", "parts")
    sent = asking.join(plan, "width").select(
        "width", every("shards").alias("shard"), F.pmod(F.xxhash64("query_id"), "parts").cast("int").alias("part"), "query_id", "embedding"
    )
    found = there.groupBy(*place).cogroup(sent.groupBy(*place)).applyInArrow(_ask(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
