"""Even output shards through a fixed set of virtual slots.

Records hash into a few thousand slots that never change.  A small versioned
map says which shard holds each slot; balancing or growing edits that map and
moves whole slots, so a record's slot can be computed anywhere without looking
at the data.  Bytes are summed per slot before anything is planned: the planner
sees one row per slot, never one per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import text_key
from sparkmine.runtime import checkpointed, list_children, path_exists

SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(text_key(), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(keyed: DataFrame) -> DataFrame:
    """Bytes and rows of every slot in use."""
    return keyed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def plan_slot_map(sizes: DataFrame, shards: int, current: DataFrame | None = None, tolerance: float = 0.01) -> DataFrame:
    """Which shard holds each slot: ``virtual_slot, shard``, from ``virtual_slot, bytes``.

    Slots are visited from the largest down.  A slot without a shard goes to the
    lightest one.  With a ``current`` map a slot stays where it is unless its
    shard is over the even share by more than ``tolerance`` and the move leaves
    the lightest shard below it, so an edit moves few slots.  Shards of
    ``current`` beyond ``shards`` are emptied.
    """
    placed = sizes.select("virtual_slot", F.col("bytes").cast("long").alias("bytes"))
    if current is None:
        placed = placed.withColumn("shard", F.lit(-1))
    else:
        old = current.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("shard"))
        placed = placed.join(old, "virtual_slot", "left").withColumn("shard", F.coalesce("shard", F.lit(-1)))
    slots = F.array_sort(
        F.collect_list(F.struct((-F.col("bytes")).alias("minus"), "virtual_slot", F.col("shard").cast("int").alias("shard")))
    )
    held = F.array(*[
        F.coalesce(F.sum(F.when(F.col("shard") == s, F.col("bytes"))), F.lit(0)).cast("long") for s in range(shards)
    ])
    one = placed.agg(slots.alias("slots"), held.alias("held"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("total"))
    limit = F.col("total") / F.lit(shards) * F.lit(1 + tolerance)

    def place(state, slot):
        size, lightest = -slot["minus"], F.array_min(state["held"])
        target = F.array_position(state["held"], lightest).cast("int") - 1
        own = F.get(state["held"], slot["shard"])
        stays = (slot["shard"] >= 0) & ((own <= limit) | (lightest + size >= own))
        to = F.when(stays, slot["shard"]).otherwise(target)
        held_now = F.transform(
            state["held"],
            lambda x, i: x + F.when(i == to, size).otherwise(F.lit(0)) - F.when(i == slot["shard"], size).otherwise(F.lit(0)),
        )
        return F.struct(held_now.alias("held"), F.concat(state["shards"], F.array(to)).alias("shards"))

    start = F.struct(F.col("held").alias("held"), F.array().cast("array<int>").alias("shards"))
    shard_of = F.aggregate("slots", start, place, lambda s: s["shards"])
    return one.select(F.inline(F.arrays_zip(F.col("slots.virtual_slot").alias("virtual_slot"), shard_of.alias("shard"))))


def map_versions(spark: SparkSession, store: str) -> list[int]:
    """Versions of the slot map that were written completely."""
    found = [c.removeprefix("version=") for c in list_children(spark, store) if c.startswith("version=")]
    return sorted(int(v) for v in found if path_exists(spark, f"{store}/version={v}/_SUCCESS"))


def publish_slot_map(slot_map: DataFrame, store: str) -> tuple[int, DataFrame]:
    """Write ``slot_map`` as the next version under ``store``; earlier versions stay readable."""
    spark = slot_map.sparkSession
    version = max(map_versions(spark, store), default=0) + 1
    path = f"{store}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return version, spark.read.parquet(path)


def read_slot_map(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The slot map of ``version``, or the latest one."""
    version = version or max(map_versions(spark, store))
    return spark.read.parquet(f"{store}/version={version}")


def shard_documents(docs: DataFrame, shards: int, store: str, slots: int = SLOTS) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards of near equal bytes.

    A map already under ``store`` is edited, else a first one is planned; the
    map used becomes the next version.  Returns ``doc_id, size, text_crc32,
    shard, slot, virtual_slot, map_version`` where ``slot`` is the row's place in
    its shard, counted from 0 without gaps.  Null texts count as empty, null ids
    are spread by their text, repeats of a row share a virtual slot, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    keyed = checkpointed(with_slots(docs, slots))
    sizes = checkpointed(slot_sizes(keyed))
    current = read_slot_map(spark, store) if map_versions(spark, store) else None
    version, slot_map = publish_slot_map(plan_slot_map(sizes, shards, current), store)

    in_shard = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("before")
    )
    # At most `slots` rows, so this side of the join always fits a broadcast.
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        keyed.withColumn("place", F.row_number().over(in_slot))
        .join(F.broadcast(starts), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"),
            "virtual_slot", F.lit(version).alias("map_version"),
        )
    )
