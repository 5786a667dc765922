"""Joining large fact tables to small code tables and to per-patient tables.

Code tables (item concepts, allow-lists, grouping rules) are fixed in size, but their size
is still checked before they are turned into literals or broadcast; above the limit the
join falls back to a shuffle join that Spark plans and adaptive execution re-plans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Code tables up to this many entries become literal sets or maps inside the scan's
# filter and projection (pushed to Parquet, no join at all).
MAX_LITERAL_ENTRIES = 5_000
# Per-patient tables up to this many rows are broadcast to the fact table's tasks
# (about 25 bytes a row: well under the default broadcast limits).
MAX_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class CodeTable:
    """A small (key, value) code table. Within the size limit it is held as literal pairs,
    which become a set or map inside the scan's filter and projection; above it only the
    DataFrame is kept and lookups become joins."""

    frame: DataFrame
    pairs: tuple | None

    @classmethod
    def of(cls, table: DataFrame, key: str, value: str | None = None,
           limit: int = MAX_LITERAL_ENTRIES) -> "CodeTable":
        cols = [F.col(key).alias("key")]
        cols.append((F.col(value) if value else F.lit(None)).alias("value"))
        rows = table.select(*cols).where(F.col("key").isNotNull())
        # The size check reads at most limit + 1 raw rows in one stage; repeats are removed
        # here rather than with a shuffle. (A table with many repeated rows may fall back
        # to a join although few distinct pairs exist; the result is the same.)
        found = rows.limit(limit + 1).collect()
        pairs = None
        if len(found) <= limit:
            pairs = tuple(dict.fromkeys((r["key"], r["value"]) for r in found))
        return cls(rows.distinct(), pairs)

    @property
    def keys(self) -> list:
        return [k for k, _ in self.pairs]


def keep_listed(rows: DataFrame, column: str, codes: CodeTable) -> DataFrame:
    """Rows whose ``column`` equals a key of ``codes`` (a semi join)."""
    if codes.pairs is not None:
        return rows.where(F.col(column).isin(codes.keys))
    return rows.join(codes.frame.select(F.col("key").alias("__key")),
                     F.col(column) == F.col("__key"), "left_semi")


def attach_code(rows: DataFrame, column: str, codes: CodeTable, alias: str) -> DataFrame:
    """Inner join of ``rows`` to a (key, value) code table: adds ``alias`` = value and drops
    rows whose key is absent or maps to null."""
    if codes.pairs is not None:
        kept = [(k, v) for k, v in codes.pairs if v is not None]
        if not kept:
            return rows.where(F.lit(False)).withColumn(alias, F.lit(None).cast("string"))
        mapping = F.create_map(*[F.lit(x) for pair in kept for x in pair])
        return rows.where(F.col(column).isin([k for k, _ in kept])) \
            .withColumn(alias, mapping[F.col(column)])
    right = codes.frame.where(F.col("value").isNotNull()) \
        .select(F.col("key").alias("__key"), F.col("value").alias(alias))
    return rows.join(right, F.col(column) == F.col("__key"), "inner").drop("__key")


def in_window(ts: Column, end: Column, length: Column) -> Column:
    """``end - length <= ts <= end``, both ends inclusive."""
    return (ts >= end - length) & (ts <= end)
