"""Near copies among embedding vectors, through a product-quantised index.

Unit vectors fall into coarse inverted lists, one per centroid.  What is left after
subtracting the centroid is cut into subspaces, each stored as one byte: the nearest
of 256 code words.  A vector is compared with the codes of a list through a table of
its distances to all code words, and only close ones are checked with the exact cosine.

Nothing is lost on the way.  Two vectors closer than the radius that lie in different
lists are both within the radius of the plane half-way between the two centroids, so a
vector is entered in every list for which that holds.  And a code's distance is off by at
most its own quantisation error, which is stored and allowed for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.links import Forest, components
from sparkmine.runtime import broadcast_if_small, checkpointed, ship_by_value

ship_by_value(__name__)

LISTS = 16
SUBSPACES = 8
CODE_WORDS = 256
# Vectors the centroids and code words are fitted on; all vectors are indexed.
TRAINING_ROWS = 16384
# Vectors of one list that ask at once; a list with more is searched in several tasks.
ASKING_ROWS = 16384
# Distances held at once inside a task.
BLOCK = 1 << 22


@dataclass
class Index:
    """Fitted centroids and code words for unit vectors padded with zeros to ``width``."""

    width: int
    centroids: np.ndarray  # lists x width
    words: np.ndarray  # subspaces x code words x width of a subspace


def unit_vectors(values: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column scaled to length one, in double precision, padded with zeros."""
    lengths = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), width))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit_centers(rows: np.ndarray, k: int, seed: int, steps: int = 10) -> np.ndarray:
    """``k`` centres of ``rows`` by Lloyd's method from random rows; an empty centre stays where it is."""
    picks = np.random.default_rng(seed).choice(len(rows), k, replace=len(rows) < k)
    centers = rows[picks].copy()
    for _ in range(steps):
        nearest = squared_distances(rows, centers).argmin(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=k)[:, None]
        centers = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers)
    return centers


def fit_index(sample: np.ndarray, lists: int = LISTS) -> Index:
    """Fit the coarse centroids and the code words of their residuals on unit vectors."""
    centroids = fit_centers(sample, lists, seed=1)
    left = sample - centroids[squared_distances(sample, centroids).argmin(axis=1)]
    parts = np.split(left, SUBSPACES, axis=1)
    return Index(sample.shape[1], centroids, np.stack([fit_centers(p, CODE_WORDS, seed=2 + i) for i, p in enumerate(parts)]))


def _enter(index: Index, radius: float):
    """Home list, lists to be entered in and code of every vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = np.sqrt(squared_distances(index.centroids, index.centroids))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit_vectors(batch["embedding"], index.width)
            far = squared_distances(x, index.centroids)
            home = far.argmin(axis=1)
            own = far[np.arange(len(x)), home][:, None]
            # Distance to the plane half-way to each other centroid, times twice that centroid's distance.
            reached = far - own <= 2 * radius * between[home] + 1e-9
            row, entered = np.nonzero(reached)
            bounds = np.r_[0, np.cumsum(np.bincount(row, minlength=len(x)))].astype(np.int32)
            left = np.split(x - index.centroids[home], SUBSPACES, axis=1)
            code = np.stack([squared_distances(p, w).argmin(axis=1) for p, w in zip(left, index.words)], axis=1).astype(np.uint8)
            off = np.sqrt(sum(((p - w[c]) ** 2).sum(1) for p, w, c in zip(left, index.words, code.T)))
            flat = pa.array(x.ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], batch["copies"], batch["space"], pa.array(home.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(entered.astype(np.int32))),
                    pa.array([c.tobytes() for c in code], pa.binary()), pa.array(off),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * index.width), flat),
                ],
                ["id", "copies", "space", "home", "lists", "code", "off", "unit"],
            )

    return rows


def _search(index: Index, radius: float, min_cosine: float):
    """Search each list: asking vectors (``asks``) come first, then every vector entered there."""

    def close(asking: dict, entered: dict) -> tuple[np.ndarray, np.ndarray]:
        """Positions of asking and entered vectors with at least the wanted cosine."""
        step = max(1, BLOCK // max(1, len(entered["id"])))
        found = []
        for lo in range(0, len(asking["id"]), step):
            ask = asking["unit"][lo : lo + step]
            for home in np.unique(entered["home"]):
                there = np.flatnonzero(entered["home"] == home)
                left = np.split(ask - index.centroids[home], SUBSPACES, axis=1)
                far = np.zeros((len(ask), len(there)))
                for part, words, code in zip(left, index.words, entered["code"][there].T):
                    far += squared_distances(part, words)[:, code]
                a, b = np.nonzero(np.sqrt(far) <= radius + entered["off"][there] + 1e-6)
                b = there[b]
                for at in range(0, len(a), BLOCK // index.width):
                    x, y = a[at : at + BLOCK // index.width], b[at : at + BLOCK // index.width]
                    exact = (ask[x] * entered["unit"][y]).sum(axis=1) >= min_cosine
                    found.append((lo + x[exact], y[exact]))
        if not found:
            return np.zeros(0, int), np.zeros(0, int)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def finished(asking: dict) -> pa.RecordBatch:
        a, b = asking["forest"].links()
        return result(np.r_[asking["id"], asking["id"][a]], np.r_[asking["id"], asking["id"][b]],
                      np.r_[asking["links"], np.zeros(len(a), np.int64)])

    def result(a, b, links) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(links)], ["a", "b", "links"])

    def columns(batch: pa.RecordBatch) -> dict:
        return {
            "id": batch["id"].to_numpy(), "copies": batch["copies"].to_numpy(), "home": batch["home"].to_numpy(),
            "off": batch["off"].to_numpy(), "unit": batch["unit"].flatten().to_numpy().reshape(-1, index.width),
            "code": np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, SUBSPACES),
        }

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, asking, parts = None, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            places, asks = batch["place"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            edge = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (asks[1:] != asks[:-1]), True])
            for lo, hi in zip(edge[:-1].tolist(), edge[1:].tolist()):
                run = columns(batch.slice(lo, hi - lo))
                if places[lo] != place:
                    if asking:
                        yield finished(asking)
                    place, asking, parts = places[lo], None, []
                if asks[lo]:
                    parts.append(run)
                    continue
                if asking is None:
                    if not parts:  # nobody asks in this list
                        continue
                    asking = {k: np.concatenate([p[k] for p in parts]) for k in ("id", "unit")}
                    asking |= {"links": np.zeros(len(asking["id"]), np.int64), "forest": Forest(len(asking["id"]))}
                a, b = close(asking, run)
                other = asking["id"][a] != run["id"][b]
                a, b = a[other], b[other]
                np.add.at(asking["links"], a, run["copies"][b])
                # All that ask near one vector are connected through it, by one link each at most.
                order = np.argsort(b, kind="stable")
                a, b = a[order], b[order]
                met, first = np.unique(b, return_index=True)
                asking["forest"].add(a, a[first][np.searchsorted(met, b)])
                yield result(run["id"][met], asking["id"][a[first]], np.zeros(len(met), np.int64))
        if asking:
            yield finished(asking)

    return rows


def usable(label: Column, embedding: Column) -> Column:
    """Whether a vector can be compared: a label, and finite components that are not all zero."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(embedding, lambda x: x != 0)
    return F.coalesce(label.isNotNull() & ~odd & some, F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, lists: int = LISTS) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (an array of numbers) and ``label``.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether the
    vector is the one that stands for its group).  Vectors without a label, null,
    zero or with null or non-finite components link with nothing; vectors of
    unequal length don't link; equal vectors do.  The index is fitted on at most
    ``TRAINING_ROWS`` vectors and holds all of them.
    """
    radius = float(np.sqrt(2 - 2 * min_cosine))
    numbers = F.col("embedding").cast("array<double>")
    keyed = vectors.select("vec_id", "label", numbers.alias("embedding")).withColumn(
        "embedding", F.when(usable(F.col("label"), F.col("embedding")), F.col("embedding"))
    )
    # Equal vectors are one entry; two hashes together name it.
    names = [F.xxhash64(F.lit(i), F.col("label"), F.col("embedding")).alias(f"name{i}") for i in range(2)]
    keyed = keyed.select("vec_id", "label", "embedding", *names)
    entries = checkpointed(
        keyed.where("embedding IS NOT NULL AND vec_id IS NOT NULL").groupBy("name0", "name1").agg(
            F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
            F.xxhash64(F.first("label"), F.size(F.first("embedding"))).alias("space"), F.first("embedding").alias("embedding"),
        )
    )
    sample = entries.select("id", "embedding").orderBy(F.xxhash64("id")).limit(TRAINING_ROWS).toArrow()
    longest = entries.agg(F.max(F.size("embedding"))).first()[0]
    alone = vectors.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    if longest is None:
        return alone
    width = -(-longest // SUBSPACES) * SUBSPACES
    index = fit_index(unit_vectors(sample["embedding"].combine_chunks(), width), lists)

    entered = checkpointed(
        entries.select("id", "copies", "space", "embedding").mapInArrow(
            _enter(index, radius),
            "id long, copies long, space long, home int, lists array<int>, code binary, off double, unit array<double>",
        )
    )
    large = entered.groupBy("space", F.col("home").alias("list")).count().where(F.col("count") > ASKING_ROWS)
    large = large.select("space", "list", F.ceil(F.col("count") / ASKING_ROWS).cast("int").alias("tasks"))
    row = ["id", "copies", "space", "home", "code", "off", "unit"]
    visits = F.concat(
        F.array(F.struct(F.col("home").alias("list"), F.lit(True).alias("asks"))),
        F.transform("lists", lambda x: F.struct(x.alias("list"), F.lit(False).alias("asks"))),
    )
    placed = entered.select(*row, F.inline(visits)).join(broadcast_if_small(large), ["space", "list"], "left")
    tasks = F.coalesce("tasks", F.lit(1))
    own_task = F.array(F.pmod(F.xxhash64("id"), tasks))
    every_task = F.sequence(F.lit(0).cast("long"), tasks.cast("long") - 1)
    placed = placed.withColumn("task", F.explode(F.when(F.col("asks"), own_task).otherwise(every_task)))
    found = checkpointed(
        placed.select(F.xxhash64("space", "list", "task").alias("place"), "asks", *row)
        .repartition("place").sortWithinPartitions("place", F.desc("asks"))
        .mapInArrow(_search(index, radius, min_cosine), "a long, b long, links long")
    )
    links = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b"))
    result = (
        entries.select("name0", "name1", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
        .select("name0", "name1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
    )
    is_entry = F.col("embedding").isNotNull()
    one = keyed.select("vec_id", *[F.when(is_entry, F.col(n)).alias(n) for n in ("name0", "name1")])
    return one.join(result, ["name0", "name1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
