"""Cutting a corpus into training shards of near-equal bytes.

Texts fall into blocks by hash, so equal texts share a block. The blocks, in a
fixed order, are the atoms of a minimax contiguous partition: binary search
finds the smallest capacity at which a greedy fill needs no more than the given
number of shards, and the shards are cut within that capacity. There are at
most 65,536 blocks whatever the corpus, so the search runs over one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.expressions import once
from logtide.llm.storage import documents, staged

BLOCKS = 1 << 16
#: Rows that one task numbers.
ROWS_PER_PART = 250_000


def _sum(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size)


def _greedy_cuts(sizes: Column, capacity: Column) -> Column:
    """Positions where a fill in order starts a further shard."""
    start = F.struct(
        F.lit(0).alias("at"), F.lit(0).cast("long").alias("filled"), F.array().cast("array<int>").alias("cuts")
    )

    def add(state: Column, size: Column) -> Column:
        fits = state["filled"] + size <= capacity
        return F.struct(
            (state["at"] + 1).alias("at"),
            F.when(fits, state["filled"] + size).otherwise(size).alias("filled"),
            F.when(fits, state["cuts"]).otherwise(F.array_append(state["cuts"], state["at"])).alias("cuts"),
        )

    return F.aggregate(sizes, start, add, lambda state: state["cuts"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity at which the ordered ``sizes`` fit into ``shards`` contiguous shards."""
    largest = F.coalesce(F.array_max(sizes), F.lit(0)).cast("long")
    low = F.greatest(largest, F.ceil(_sum(sizes) / shards))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2)
        fits = F.size(_greedy_cuts(sizes, middle)) < shards
        return F.when(state["low"] >= state["high"], state).otherwise(
            F.struct(
                F.when(fits, state["low"]).otherwise(middle + 1).alias("low"),
                F.when(fits, middle).otherwise(state["high"]).alias("high"),
            )
        )

    # At the mean plus the largest size, every shard but the last holds the mean or more.
    bounds = F.struct(low.alias("low"), (low + largest).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda state: state["low"])


def balanced_cuts(sizes: Column, shards: int, capacity: Column, latest: Column) -> Column:
    """Cuts within ``capacity``, each as near as possible to an even share of what is left.

    ``latest`` holds the cuts of the same fill from the far end: a shard may
    end early only if the rest still fits into the shards that are left.
    """
    count = F.size(sizes)
    start = F.struct(
        F.lit(0).alias("at"), F.lit(0).cast("long").alias("filled"), _sum(sizes).alias("left"),
        F.array().cast("array<int>").alias("cuts"),
    )

    def add(state: Column, size: Column) -> Column:
        after = shards - 1 - F.size(state["cuts"])
        rest_fits = count - state["at"] <= F.coalesce(F.get(latest, after - 1), count)
        share = (state["filled"] + state["left"]) / (after + 1)
        even = (after > 0) & rest_fits & (state["filled"] > 0) & (state["filled"] + size / 2 > share)
        cut = even | (state["filled"] + size > capacity)
        return F.struct(
            (state["at"] + 1).alias("at"),
            F.when(cut, size).otherwise(state["filled"] + size).alias("filled"),
            (state["left"] - size).alias("left"),
            F.when(cut, F.array_append(state["cuts"], state["at"])).otherwise(state["cuts"]).alias("cuts"),
        )

    return F.aggregate(sizes, start, add, lambda state: state["cuts"])


def plan_shards(blocks: DataFrame, shards: int) -> DataFrame:
    """``block, shard`` for a bounded table of ``block, size``.

    Blocks of more than half a shard come first, largest first, so that what
    follows can even out around them.
    """
    listed = F.collect_list(F.struct("block", F.col("size").cast("long").alias("size")))

    def order(blocks: Column) -> Column:
        rank = lambda total: lambda b: F.struct(
            F.when(b["size"] * 2 * shards > total, -b["size"]).otherwise(0).alias("rank"), b["block"], b["size"]
        )
        return once(_sum(F.transform(blocks, lambda b: b["size"])), lambda total: F.array_sort(F.transform(blocks, rank(total))))

    def cut(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda b: b["size"])
        return once(sizes, lambda sizes: once(smallest_capacity(sizes, shards), lambda capacity: within(sizes, capacity)))

    def within(sizes: Column, capacity: Column) -> Column:
        latest = _greedy_cuts(F.reverse(sizes), capacity)
        return once(latest, lambda latest: balanced_cuts(sizes, shards, capacity, latest))

    ordered = blocks.agg(listed.alias("blocks")).select(once(F.col("blocks"), order).alias("blocks"))
    cuts = ordered.select(once(F.col("blocks"), lambda b: F.struct(b.alias("blocks"), cut(b).alias("cuts"))).alias("plan"))
    return cuts.select("plan.cuts", F.posexplode("plan.blocks").alias("at", "b")).select(
        "b.block", F.size(F.filter("cuts", lambda cut: cut <= F.col("at"))).alias("shard")
    )


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Put every row into one of ``shards`` shards: ``doc_id, size, text_crc32, shard, slot``.

    A row's size is the UTF-8 length of its text plus 8; a null text counts
    as empty. Equal texts share a shard. ``slot`` numbers a shard's rows from 0 without gaps.
    """
    rows = staged(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(BLOCKS)).cast("int").alias("block"),
        ),
        "shards",
    )
    blocks = rows.groupBy("block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    plan = plan_shards(blocks, shards).join(blocks.select("block", "rows"), "block")
    parts = F.ceil(F.sum("rows").over(Window.partitionBy("shard")) / ROWS_PER_PART)
    plan = staged(plan.select("block", "shard", parts.alias("parts")), "shards")

    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("parts")).alias("part")
    placed = rows.join(F.broadcast(plan), "block").select("doc_id", "size", "text_crc32", "shard", part)
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    numbered = placed.withColumn("place", place).join(starts, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards; the law that holds is that of near-equal bytes."""
    placed = shard_by_bytes(documents(spark, base_dir), 24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
