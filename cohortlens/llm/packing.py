"""Packing texts into training sequences of a fixed length.

Only the number of pieces of each length matters for a plan, so best-fit decreasing runs over
a histogram with one entry per length, however many texts there are. It opens, fills and
splits whole runs of equal sequences. A piece then takes the slot with its number among the
pieces of its length. While texts are tokenized, every task numbers its own pieces of each
length; adding what earlier tasks have gives the number without a sort or a shuffle.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tokens import default_tokenizer, token_ids
from cohortlens.storage import materialize

#: The most rows of earlier counts that go to every task; beyond it they are joined by shuffle.
MAX_BROADCAST_COUNTS = 2_000_000


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts: (length, first, count, sequence, offset) says that the
    pieces of a length numbered from ``first`` on take one slot each at ``offset`` of the
    sequences from ``sequence`` on."""
    slots, opened, sequences = [], {}, 0
    rooms: list[int] = []  # of sequences that aren't full, in order
    for length in sorted(histogram, reverse=True):
        first, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (capacity // length))
                opened[capacity] = [(sequences, new)]
                insort(rooms, capacity)
                sequences += new
                continue
            room = rooms[at]
            start, count = opened[room].pop()
            used = min(count, left)
            slots.append((length, first, used, start, capacity - room))
            if used < count:
                opened[room].append((start + used, count - used))
            if not opened[room]:
                del opened[room], rooms[at]
            if room > length:
                if room - length not in opened:
                    opened[room - length] = []
                    insort(rooms, room - length)
                opened[room - length].append((start, used))
            first, left = first + used, left - used
    return slots


def _pieces(tokenizer: str, capacity: int, separator: int, keep_ids: bool):
    def run(batches):
        seen: Counter = Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows, kept = [], []
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, token_ids(batch.column("text"), tokenizer)):
                ids = np.append(ids, separator).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                piece = 0
                while start < len(ids):
                    cut = ids[start:end]
                    rows.append((doc_id, piece, start, len(cut), zlib.crc32(cut.tobytes()), part, seen[len(cut)]))
                    kept.append(cut)
                    seen[len(cut)] += 1
                    start, end, piece = end, end + capacity, piece + 1
                if len(rows) >= 2000:
                    yield _batch(rows, kept, keep_ids)
                    rows, kept = [], []
            if rows:
                yield _batch(rows, kept, keep_ids)
    return run


_PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
          "ids_crc32": pa.int64(), "part": pa.int32(), "local": pa.int64()}


def _batch(rows: list[tuple], kept: list[np.ndarray], keep_ids: bool) -> pa.RecordBatch:
    columns = {n: pa.array(c, t) for (n, t), c in zip(_PIECE.items(), zip(*rows))}
    if keep_ids:
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
        columns["ids"] = pa.ListArray.from_arrays(offsets, np.concatenate(kept).astype(np.int32))
    return pa.RecordBatch.from_pydict(columns)


def pack(docs: DataFrame, capacity: int = 2048, separator: int = 0, tokenizer: str | None = None,
         keep_ids: bool = True) -> DataFrame:
    """Place all texts of ``docs`` (columns ``doc_id`` and ``text``; null counts as empty) in
    as few sequences of at most ``capacity`` tokens as best-fit decreasing finds.

    A text's tokens are followed by ``separator``. Only a text of more than ``capacity``
    tokens is cut, into full pieces after a first one that may be shorter. One row per piece:
    doc_id, piece (from 0), start (tokens of the text before it), length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit numbers), sequence_id, offset (its place there,
    without gaps from 0) and, with ``keep_ids``, ids.
    """
    spark = docs.sparkSession
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, local long"
    pieces = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(tokenizer or default_tokenizer(), capacity, separator, keep_ids),
        schema + (", ids array<int>" if keep_ids else "")), "pieces")
    counts = materialize(pieces.groupBy("length", "part").count(), "piece-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(plan(histogram, capacity), "length long, first long, n long, sequence long, offset long")
    earlier = counts.select("length", "part", (F.sum("count").over(
        Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("earlier"))
    if counts.count() <= MAX_BROADCAST_COUNTS:
        earlier = F.broadcast(earlier)
    numbered = pieces.join(earlier, ["length", "part"]).withColumn("number", F.col("earlier") + F.col("local"))
    # The plan's size depends on the number of different lengths alone.
    placed = numbered.join(F.broadcast(slots.withColumnRenamed("length", "slot_length")),
                           (F.col("length") == F.col("slot_length")) & (F.col("number") >= F.col("first"))
                           & (F.col("number") < F.col("first") + F.col("n")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
                         "offset", *(["ids"] if keep_ids else []))
