"""Byte-balanced shards by histogram sort: splitters are refined against exact
byte counts until they meet a tolerance, and rows then move once."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripcast.llm.texts import read_table
from tripcast.sources.staging import materialize

KEY_BITS = 63
#: Probes set between the two sides of each open splitter in one round.
PROBES = 32
#: Bytes a splitter may be off, as a share of a shard.
TOLERANCE = 1e-4
#: Key ranges of like row counts, for each shard, whose rows are numbered side by
#: side. They cut large groups of copies too.
RANGES_PER_SHARD = 64


def sort_key(text_crc: Column, doc_id: Column) -> Column:
    """63 bits in which equal texts lie together and their copies apart, so a
    splitter can fall inside a large group of copies."""
    spread = F.xxhash64(doc_id).bitwiseAND((1 << 31) - 1)
    return F.shiftleft(text_crc.bitwiseAND((1 << 32) - 1), 31) + spread


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted `bounds` are at most `key`, by halving steps."""
    if not bounds:
        return F.lit(0)
    starts = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    further = lambda low, step: F.when(F.get(starts, low + step - 1) <= key, low + step).otherwise(low)
    return F.aggregate(steps, F.lit(0), further)


def _below(rows: DataFrame, probes: list[int]) -> list[int]:
    """Exact bytes of the rows whose key is below each of the sorted probes."""
    found = rows.groupBy(_range_of(F.col("key"), probes).alias("range")).agg(F.sum("size").alias("bytes")).collect()
    sizes = {r["range"]: r["bytes"] for r in found}
    below, total = [], 0
    for i in range(len(probes)):
        total += sizes.get(i, 0)
        below.append(total)
    return below


def find_splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut `rows` (key, size) into `shards` runs of near-equal bytes.

    Each round counts the bytes below probes spread between the nearest keys
    known on either side of every open target. A splitter is done when it
    is within tolerance or no key is left between its sides.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    known = {0: 0, 1 << KEY_BITS: total}
    while True:
        keys = sorted(known)
        counts = [known[k] for k in keys]
        probes, best = set(), []
        for target in targets:
            i = min(max(bisect_right(counts, target), 1), len(keys) - 1)
            low, high = keys[i - 1], keys[i]
            near = min((low, high), key=lambda k: abs(known[k] - target))
            best.append(min(near, (1 << KEY_BITS) - 1))
            if abs(known[near] - target) > tolerance * total / shards and high - low > 1:
                step = max(1, (high - low) // (PROBES + 1))
                probes.update(range(low + step, high, step))
        if not probes:
            return best
        known.update(zip(sorted(probes), _below(rows, sorted(probes))))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Gives every document a shard of near-equal bytes and a gapless slot.

    Returns doc_id, size (UTF-8 bytes of the text plus one; a null text has
    none), text_crc32, shard and slot. Documents with equal texts share a
    shard unless a splitter falls among them. Repeated rows keep a slot each;
    their order among themselves is free. An empty table gives no rows.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    narrow = docs.select("doc_id", (F.octet_length(data) + F.lit(1)).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    rows = materialize(narrow.withColumn("key", sort_key(F.col("text_crc32"), F.col("doc_id"))))
    splitters = find_splitters(rows, shards)
    even = find_splitters(rows.select("key", F.lit(1).alias("size")), shards * RANGES_PER_SHARD, tolerance=0.5)
    starts = sorted({*splitters, *even} - {0})
    counts = {r["range"]: r["count"] for r in rows.groupBy(_range_of(F.col("key"), starts).alias("range")).count().collect()}
    offsets, shard_of, filled = [], [], 0
    for i, start in enumerate([0, *starts]):
        shard = bisect_right(splitters, start)
        if not shard_of or shard != shard_of[-1]:
            filled = 0
        offsets.append(filled)
        shard_of.append(shard)
        filled += counts.get(i, 0)
    lookup = lambda values: F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), F.col("range"))
    order = Window.partitionBy("range").orderBy("key", "doc_id")
    return (
        rows.withColumn("range", _range_of(F.col("key"), starts))
        .withColumn("place", F.row_number().over(order) - 1)
        .select("doc_id", "size", "text_crc32", lookup(shard_of).cast("int").alias("shard"), (lookup(offsets) + F.col("place")).alias("slot"))
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
