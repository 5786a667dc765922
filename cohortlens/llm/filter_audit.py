"""What each filter of a corpus takes out, in every order in which the filters can be applied.

Whether a text fails a filter is decided once, as a bit of its mask; all orders follow from how
many texts have each mask. The one filter that looks at other texts fails copies of a text with a
smaller doc_id. Copies are found in radix tries: texts are dealt out by ranges of their first
bytes, each task puts whole texts into a compressed trie whose ends hold the smallest doc_id, and
a text is a copy if its end holds a smaller one than its own.

Every task that reads texts first looks for copies among its own, so a text with many copies
reaches its range about once a task. Ranges follow a sample of different texts. Where more texts
share their first bytes than a range should have, a hash of the whole text spreads them, which
keeps copies together.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.storage import materialize

FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = re.compile(rb"[#$%&*|]")

#: Texts that a task holds while it looks for copies among them, and texts that a range should
#: have, in bytes.
HELD_BYTES = 32 << 20
RANGE_BYTES = 64 << 20

#: How many first bytes ranges can differ in, and how many sampled texts stand for a range.
PREFIX_BYTES = 64
SAMPLED_PER_RANGE = 20


def own_failures(text: bytes) -> int:
    """The mask of the filters that look at the text alone. A fails texts of under 100 words, B
    those with under 80 different words in 100, C those with over 10 capital letters (A-Z) in 100
    characters, and D those with any of ``#$%&*|``. Words are parted by ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * len(text.decode())) << 2 | (_MARKS.search(text) is not None) << 3)


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of byte strings. An end holds the smallest number put there."""

    __slots__ = ("label", "below", "least")

    def __init__(self, label: bytes = b"", least: int | None = None):
        self.label, self.below, self.least = label, {}, least

    def insert(self, text: bytes, number: int) -> TextTrie:
        """The node at which ``text`` ends, for as long as the trie lives."""
        node, at = self, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = child = TextTrie(text[at:], number)
                return child
            if not text.startswith(child.label, at):
                shared = shared_length(child.label, text[at:at + len(child.label)])
                fork = TextTrie(child.label[:shared])
                fork.below[child.label[shared]] = child
                child.label = child.label[shared:]
                node.below[text[at]] = child = fork
            node, at = child, at + len(child.label)
        if node.least is None or number < node.least:
            node.least = number
        return node


def range_starts(sample: list[bytes], ranges: int) -> list[bytes]:
    """The first bytes at which ranges of about equally many texts begin, each as short as tells
    it from the texts before. Bytes that more than a range's texts share come several times."""
    sample = sorted(sample)
    starts = []
    for i in range(1, ranges):
        at = i * len(sample) // ranges
        if 0 < at < len(sample):
            before, first = sample[at - 1], sample[at]
            starts.append(first if before == first else first[:shared_length(before, first) + 1])
    return sorted(starts)


def range_of(text: bytes, starts: list[bytes]) -> int:
    prefix = text[:PREFIX_BYTES]
    low, high = bisect_left(starts, prefix), bisect_right(starts, prefix)
    return high if high - low < 2 else low + 1 + zlib.crc32(text) % (high - low)


_JUDGED = {"doc_id": pa.int64(), "part": pa.string(), "mask": pa.int32()}
_SENT = _JUDGED | {"text": pa.binary(), "to": pa.int32()}


def _batches(rows: list[tuple], schema: dict, most: int = 2000):
    """Record batches of few enough rows and bytes."""
    while rows:
        held, n = 0, 0
        while n < min(most, len(rows)) and held < HELD_BYTES:
            held += len(rows[n][3] or b"") if len(schema) > 3 else 0
            n += 1
        yield pa.RecordBatch.from_pydict({k: pa.array(c, t) for (k, t), c in zip(schema.items(), zip(*rows[:n]))})
        rows = rows[n:]


def _least_of_each(starts: list[bytes], ranges: int):
    """Judge texts one by one and find copies among those that a task holds at a time. Only rows
    that may still be copies of others keep their text."""
    def settled(held):
        rows = []
        for i, (doc_id, part, mask, text, node) in enumerate(held):
            if doc_id is None:
                rows.append((doc_id, part, mask, None, i % ranges))
            elif node.least < doc_id:
                rows.append((doc_id, part, mask | _COPY, None, i % ranges))
            else:
                rows.append((doc_id, part, mask, text, range_of(text, starts)))
        return rows

    def run(batches):
        trie, held, size = TextTrie(), [], 0
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for doc_id, part, text in zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(), texts):
                text = text.as_py() or b""
                held.append((doc_id, part, own_failures(text), text, None if doc_id is None else trie.insert(text, doc_id)))
                size += len(text)
                if size > HELD_BYTES:
                    yield from _batches(settled(held), _SENT)
                    trie, held, size = TextTrie(), [], 0
        yield from _batches(settled(held), _SENT)
    return run


def _least_of_all(batches):
    """Find copies among the texts of a range."""
    trie, waiting = TextTrie(), []
    for batch in batches:
        done = []
        for doc_id, part, mask, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "mask", "text"))):
            if text is None:
                done.append((doc_id, part, mask))
            else:
                waiting.append((doc_id, part, mask, trie.insert(text, doc_id)))
        yield from _batches(done, _JUDGED)
    for first in range(0, len(waiting), 2000):
        yield from _batches([(doc_id, part, mask | _COPY * (node.least < doc_id))
                             for doc_id, part, mask, node in waiting[first:first + 2000]], _JUDGED)


def judge(docs: DataFrame, part: str = "lang") -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text`` and ``part``): doc_id, part and
    mask, in which bit ``i`` says that the text fails ``FILTERS[i]``.

    A null text counts as empty, a null part as the empty string. A row without a doc_id is no
    copy, and rows that repeat a doc_id aren't copies of each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    n_texts, n_bytes = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // RANGE_BYTES + 1)
    wanted = ranges * SAMPLED_PER_RANGE / max(1, n_texts)
    digest = F.xxhash64("text")
    sample = texts.where(F.pmod(digest, F.lit(1_000_000)) < F.lit(int(wanted * 1_000_000) + 1)) \
        .select(digest.alias("digest"), F.substring(F.encode("text", "UTF-8"), 1, PREFIX_BYTES).alias("start")).distinct()
    starts = range_starts([bytes(r.start) for r in sample.collect()], ranges)
    return texts.mapInArrow(_least_of_each(starts, ranges), "doc_id long, part string, mask int, text binary, to int") \
        .repartitionById(ranges, F.col("to")).mapInArrow(_least_of_all, "doc_id long, part string, mask int")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What every filter does at every step of every order, for each value of ``part``.

    ``labels`` has doc_id, quality and toxic; of repeated doc_ids any 1 counts. Columns: part,
    filter_order, step (from 1), and numbers of texts: kept after the step; removed by it;
    redundant (they fail its filter but were removed earlier); unique_fails (they fail no other
    filter); good_lost and toxic_lost (removed by the step, with quality or toxic 1); shapley
    (removed by the step's filter, summed over all orders).
    """
    marked = labels.where("doc_id is not null and (quality = 1 or toxic = 1)") \
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = materialize(judge(docs, part).join(marked, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")), "masks")

    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = masks.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))) \
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    bits = lambda chosen: reduce(Column.__add__, [F.when(chosen(F.instr("filter_order", f)), 1 << i).otherwise(0)
                                                  for i, f in enumerate(FILTERS)])
    earlier = F.col("mask").bitwiseAND(bits(lambda place: place < F.col("step"))) != 0
    own = bits(lambda place: place == F.col("step"))
    fails = F.col("mask").bitwiseAND(own) != 0
    count = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0))
    # A text that fails m filters is removed by each of them in one of m orders.
    turns = F.expr(f"{len(orders)} div greatest(1, bit_count(mask))")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~earlier & ~fails).alias("kept"), count(~earlier & fails).alias("removed"),
        count(earlier & fails).alias("redundant"), count(F.col("mask") == own).alias("unique_fails"),
        count(~earlier & fails, "good").alias("good_lost"), count(~earlier & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * turns).otherwise(0)).alias("shapley"))
