"""Cutting a corpus into shards of nearly equal size that keep equal texts together.

Texts are ordered by a hash, so equal texts are neighbours and form an atomic group. The
shards are stretches of that order, and the largest one is as small as any such cut allows.
Its capacity is found by binary search: filling shards one after the other shows whether a
capacity will do.

The search runs on sums over blocks of the order, not on single groups. Blocks in which no
feasible cut can lie stay whole; the others are split by further bits of the hash, until the
cuts fall between groups. So the driver sees some ten thousand numbers at any corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.storage import materialize

FIRST_BITS, MORE_BITS = 12, 6


class _Blocks:
    """Blocks in order: the first and last hash in each, and its size."""

    def __init__(self, rows: list):
        rows = sorted(rows)
        self.first = [r[0] for r in rows]
        self.last = [r[1] for r in rows]
        self.sizes = [r[2] for r in rows]
        self.ends = np.cumsum(np.array(self.sizes, object)) if rows else np.zeros(0, object)
        self.single = [a == b for a, b in zip(self.first, self.last)]

    def after_whole_blocks(self, start: int, capacity: int) -> int:
        """The number of blocks full when a shard that starts at block ``start`` is full."""
        before = self.ends[start - 1] if start else 0
        return int(np.searchsorted(self.ends, before + capacity, side="right"))

    def farthest(self, at: int, capacity: int) -> int:
        """Where a shard from size ``at`` on ends, if all but single groups could be cut."""
        to = at + capacity
        block = int(np.searchsorted(self.ends, to, side="right"))
        if block < len(self.ends) and self.single[block]:
            to = max(at, self.ends[block] - self.sizes[block])
        return min(to, self.ends[-1])

    def cuts(self, capacity: int, shards: int) -> list[int]:
        """The block at which each shard after the first starts, and the end."""
        at, found = 0, []
        for _ in range(shards):
            at = self.after_whole_blocks(at, capacity)
            found.append(at)
        return found

    def reaches(self, capacity: int, shards: int) -> list[int]:
        at, found = 0, []
        for _ in range(shards):
            at = self.farthest(at, capacity)
            found.append(at)
        return found


def _smallest(low: int, high: int, will_do) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if will_do(middle) else (middle + 1, high)
    return low


def shard_starts(sizes: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest possible size of the largest shard, and the hash at which each shard after
    the first starts. ``sizes`` has the longs ``hash`` and ``size`` (above 0); rows of equal
    hash stay together."""
    def blocks(rows: DataFrame, bits: int) -> list:
        return [tuple(r) for r in rows.groupBy(F.shiftright("hash", 64 - bits).alias("block")).agg(
            F.min("hash"), F.max("hash"), F.sum("size")).drop("block").collect()]

    bits = FIRST_BITS
    found = _Blocks(blocks(sizes, bits))
    while found.sizes:
        total = found.ends[-1]
        high = _smallest(-(-total // shards), total, lambda c: found.cuts(c, shards)[-1] == len(found.sizes))
        low = _smallest(-(-total // shards), high, lambda c: found.reaches(c, shards)[-1] == total)
        # A cut of the best capacity lies between where the mildest and the strictest leave it.
        stretches: list[list[int]] = []
        for first, reach in zip(found.cuts(low, shards), found.reaches(high, shards)):
            last = min(int(np.searchsorted(found.ends, reach, side="right")), len(found.sizes) - 1)
            if stretches and first <= stretches[-1][1]:
                stretches[-1][1] = max(stretches[-1][1], last)
            elif first <= last:
                stretches.append([first, last])
        stretches = [(a, b) for a, b in stretches if not all(found.single[a:b + 1])]
        if not stretches:
            return high, [found.first[c] for c in found.cuts(high, shards)[:-1] if c < len(found.sizes)]
        bits = min(64, bits + MORE_BITS)
        again = F.lit(False)
        for a, b in stretches:
            again = again | F.col("hash").between(found.first[a], found.last[b])
        kept = [(found.first[i], found.last[i], found.sizes[i]) for i in range(len(found.sizes))
                if not any(a <= i <= b for a, b in stretches)]
        found = _Blocks(kept + blocks(sizes.where(again), bits))
    return 0, []


def number_within(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with a column ``name`` that numbers the rows of each ``key`` from 0 without
    gaps. A key's rows are numbered in as many parts as there are shuffle partitions, and
    each part starts where the ones before it end."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(rows.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")), "parts")
    counts = rows.groupBy(key, "__part").count()
    before = counts.select(key, "__part", (F.sum("count").over(Window.partitionBy(key).orderBy("__part"))
                                           - F.col("count")).alias("__before"))
    own = F.row_number().over(Window.partitionBy(key, "__part").orderBy(*order)) - 1
    return rows.withColumn("__own", own).join(before, [key, "__part"]) \
        .withColumn(name, F.col("__before") + F.col("__own")).drop("__part", "__before", "__own")


def shard_of(text: Column, starts: list[int]) -> Column:
    """The shard of a text, given where the shards start."""
    place = F.xxhash64(F.coalesce(text, F.lit("")))
    shard = F.lit(0)
    for start in starts:
        shard = shard + (place >= start).cast("int")
    return shard


def shard_texts(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every row of ``docs`` (columns ``doc_id`` and ``text``) with its shard: doc_id, size
    (UTF-8 bytes of the text and 8 more), text_crc32, shard (from 0) and slot (its place in the
    shard, without gaps from 0). Equal texts, null and empty ones among them, share a shard; with few
    different texts some shards stay empty."""
    text = F.coalesce("text", F.lit(""))
    sized = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")), "sized")
    _, starts = shard_starts(sized, shards)
    shard = F.lit(0)
    for start in starts:
        shard = shard + (F.col("hash") >= start).cast("int")
    return number_within(sized.withColumn("shard", shard), "shard", ["doc_id", "hash"], "slot") \
        .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write ``docs`` to the new folder ``path``, one folder per shard."""
    text = F.coalesce("text", F.lit(""))
    _, starts = shard_starts(materialize(docs.select(
        F.xxhash64(text).alias("hash"), (F.octet_length(text) + 8).cast("long").alias("size")), "sized"), shards)
    docs.withColumn("shard", shard_of(F.col("text"), starts)).write.partitionBy("shard").parquet(path)
