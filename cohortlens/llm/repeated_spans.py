"""Removing every byte that lies in a string of fixed length which also starts earlier.

All suffixes of all texts are sorted only as far as the threshold, by most significant digit
first; the suffixes that are still together after the last digit start with the same string.
The digits are hashes of content at growing depth, so that a digit settles many suffixes:

1. The first digit of a suffix is the least hash among the short strings in its first
   ``length`` bytes. Neighbouring suffixes mostly have it from the same place, so a *run* of
   them is one row. A digit that occurs once in the corpus ends the matter for its run.
2. The second digit is a run's whole content. All suffixes of a run that has an equal one
   further up are repeats.
3. The first run of each content whose first digit occurs with other content too is cut in
   two, by the side on which its suffixes reach far beyond the short string. The third digit
   takes in the nearest bytes on that side.
4. Where that is still shared, the single suffixes are compared, by the hash of their first
   ``length`` bytes.

A digit's earliest place is an aggregate that Spark combines before the shuffle, and places
are joined from written tables, so a passage that a third of all texts share is no hot spot.
Equal strings agree in a 64-bit hash of their first digit and one of their whole.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.joins import small_enough
from cohortlens.llm.text_bytes import SubstringHashes, TextChunk, mix, random_numbers, signed, text_chunks
from cohortlens.storage import discard, materialize

_SAMPLES = 64  # short strings that are compared for a suffix's first digit
_SIDE = _SAMPLES // 2
_CHUNK = 1 << 18  # bytes of text whose hashes fit a processor's cache


class _Runs:
    """The runs of a chunk: the text of each, its first suffix, how many it has, and digits."""

    def __init__(self, chunk: TextChunk, length: int):
        width = length - _SAMPLES + 1
        self.length, self.hashes = length, SubstringHashes(chunk.data, random_numbers(7, 256))
        samples = mix(self.hashes.every(width)) if len(chunk.data) >= length else np.zeros(_SAMPLES, np.uint64)
        # The low bits say where a sample stands, so that the first of equal ones is least.
        low = np.uint64(0xFFFFFFFF)
        least = (samples & ~low) | np.arange(len(samples), dtype=np.uint64)
        step = 1
        while step < _SAMPLES:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        anchor = (least & low).astype(np.int64)
        sizes = np.diff(chunk.offsets)
        text = np.repeat(np.arange(len(sizes)), sizes)[:len(anchor)] if len(chunk.data) >= length else anchor[:0]
        anchor = anchor[:len(text)]
        whole = np.arange(len(text)) + length <= chunk.offsets[text + 1]
        change = (np.diff(anchor) != 0) | (np.diff(text) != 0)
        self.at = np.flatnonzero(whole & np.concatenate([[True], change | ~whole[:-1]])[:len(whole)])
        last = np.flatnonzero(whole & np.concatenate([change | ~whole[1:], [True]])[-len(whole):]) if len(whole) else self.at
        self.text, self.count = text[self.at], last - self.at + 1
        self.start = self.at - chunk.offsets[self.text]
        self.anchor = anchor[self.at]
        self.last, self.width = last, width
        self.first_digit = samples[self.anchor]

    @cached_property
    def second_digit(self) -> np.ndarray:
        return mix(self.hashes.between(self.at, self.last + self.length) + mix(self.count.astype(np.uint64)))

    @cached_property
    def left(self) -> pa.Array:
        """The third digit of the suffixes that reach far to the left, null where none does."""
        return self._near(self.anchor - _SIDE, self.anchor, self.anchor - self.at >= _SIDE)

    @cached_property
    def right(self) -> pa.Array:
        end = self.anchor + self.width
        return self._near(end, end + _SIDE, self.anchor - self.last < _SIDE)

    def _near(self, starts: np.ndarray, ends: np.ndarray, there: np.ndarray) -> pa.Array:
        # Half a hash will do: two that agree by chance only have their suffixes compared.
        digits = mix(self.hashes.between(np.where(there, starts, 0), np.where(there, ends, 0)))
        return pa.array((digits >> np.uint64(32)).astype(np.uint32).view(np.int32), mask=~there)

    def suffixes(self, chosen: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(run, start in its text, hash of the first bytes) of the suffixes on one side of
        some runs."""
        turn = self.anchor[chosen] - _SIDE + 1  # from here on suffixes reach to the right
        last = self.at[chosen] + self.count[chosen]
        low = np.where(right, np.maximum(self.at[chosen], turn), self.at[chosen])
        count = np.maximum(np.where(right, last, np.minimum(last, turn)) - low, 0)
        run = np.repeat(chosen, count)
        at = np.repeat(low, count) + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        return run, at - self.at[run] + self.start[run], mix(self.hashes.between(at, at + self.length))


def _each_chunk(batches, emit):
    for batch in batches:
        for chunk in text_chunks(batch.column("text"), _CHUNK):
            yield emit(batch.slice(chunk.first, chunk.last - chunk.first), chunk)


def _first_digits(length: int):
    emit = lambda rows, chunk: pa.RecordBatch.from_arrays([signed(_Runs(chunk, length).first_digit)], ["digit_1"])
    return lambda batches: _each_chunk(batches, emit)


_RUN = "digit_1 long, digit_2 long, left int, right int, doc_id long, start int, suffixes int"


def _runs(length: int):
    def emit(rows, chunk):
        r = _Runs(chunk, length)
        return pa.RecordBatch.from_arrays([
            signed(r.first_digit), signed(r.second_digit), r.left, r.right, rows.column("doc_id").take(pa.array(r.text)),
            pa.array(r.start.astype(np.int32)), pa.array(r.count.astype(np.int32))],
            ["digit_1", "digit_2", "left", "right", "doc_id", "start", "suffixes"])
    return lambda batches: _each_chunk(batches, emit)


def _open_suffixes(length: int):
    """The suffixes of the runs in ``open``: twice a run's start, and one more for its right."""
    def emit(rows, chunk):
        r = _Runs(chunk, length)
        wanted = rows.column("open")
        key = np.repeat(np.arange(rows.num_rows), np.diff(wanted.offsets.to_numpy())) << 33
        key = key + wanted.flatten().to_numpy()
        run = np.searchsorted((r.text << 33) + r.start * 2, key & ~np.int64(1))
        run, start, digit = r.suffixes(run, (key & 1) == 1)
        return pa.RecordBatch.from_arrays([
            signed(r.first_digit[run]), signed(digit), rows.column("doc_id").take(pa.array(r.text[run])),
            pa.array(start.astype(np.int32))], ["digit_1", "digit_4", "doc_id", "start"])
    return lambda batches: _each_chunk(batches, emit)


def repeated_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, suffixes): stretches of suffixes whose first ``length`` bytes are those
    of an earlier one, in a text with a smaller doc_id or further up in the same text."""
    place = F.struct("doc_id", "start")
    shared = materialize(texts.mapInArrow(_first_digits(length), "digit_1 long").groupBy("digit_1").count()
                         .where("count > 1").select("digit_1"), "shared-digits")
    runs = materialize(texts.mapInArrow(_runs(length), _RUN).join(small_enough(shared, "8"), "digit_1"), "runs")
    contents = materialize(runs.groupBy("digit_1", "digit_2").agg(
        F.min(F.struct("doc_id", "start", "left", "right")).alias("first"), F.count("*").alias("times")), "contents")
    copies = materialize(
        runs.join(contents.where("times > 1").select("digit_1", "digit_2", "first.doc_id", "first.start")
                  .toDF("digit_1", "digit_2", "first_doc", "first_start"), ["digit_1", "digit_2"])
        .where(place > F.struct("first_doc", "first_start")).select("doc_id", "start", "suffixes"), "copies")
    discard(shared, runs)

    sides = contents.select("digit_1", "first.doc_id", F.explode(F.array(*[
        F.struct(F.col(f"first.{side}").alias("digit_3"), (F.col("first.start").cast("long") * 2 + i).alias("half"))
        for i, side in enumerate(("left", "right"))])).alias("side")) \
        .select("digit_1", "doc_id", "side.*").where("digit_3 is not null")
    still_shared = materialize(sides.groupBy("digit_1", "digit_3").count().where("count > 1")
                               .select("digit_1", "digit_3"), "shared-sides")
    halves = materialize(sides.join(small_enough(still_shared, "16"), ["digit_1", "digit_3"]).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("half")).alias("open")), "open-runs")
    suffixes = texts.join(small_enough(halves, "8 + 8 * size(open)"), "doc_id").mapInArrow(
        _open_suffixes(length), "digit_1 long, digit_4 long, doc_id long, start int")
    suffixes = materialize(suffixes, "suffixes")
    discard(contents, still_shared, halves)
    firsts = materialize(suffixes.groupBy("digit_1", "digit_4").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                         .where("times > 1").drop("times"), "first-suffixes")
    single = materialize(suffixes.join(firsts, ["digit_1", "digit_4"]).where(place > F.col("first"))
                         .select("doc_id", "start", F.lit(1).alias("suffixes")), "single-suffixes")
    discard(suffixes, firsts)
    return copies.unionByName(single)


_RESULT = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
           "starts array<long>, ends array<long>")


def _unbroken(batches):
    """Each text's overlapping and touching spans as one. Spans are start * 2**32 + end."""
    for batch in batches:
        merged = []
        for spans in batch.column("spans"):
            both = np.sort(spans.values.to_numpy(zero_copy_only=False))
            start, end = both >> 32, np.maximum.accumulate(both & 0xFFFFFFFF)
            gap = start[1:] > end[:-1]
            merged.append((start[np.concatenate([[True], gap])] << 32) + end[np.concatenate([gap, [True]])])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(merged, pa.list_(pa.int64()))], ["doc_id", "spans"])


def _cut(keep_text: bool):
    """What is left of each text without its ``spans``."""
    def run(batches):
        for batch in batches:
            columns = [[] for _ in range(7)]
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer((text.as_py() or "").encode("utf-8"), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    both = spans.values.to_numpy(zero_copy_only=False)
                    np.add.at(change, both >> 32, 1)
                    np.add.at(change, both & 0xFFFFFFFF, -1)
                removed = np.cumsum(change)[:-1] > 0
                steps = np.diff(np.concatenate([[0], removed.astype(np.int8), [0]]))
                kept = data[~removed].tobytes()
                starts = np.flatnonzero(steps == 1)
                for column, value in zip(columns, (len(data), int(removed.sum()), len(starts), hashlib.sha256(kept).hexdigest(),
                                                   starts, np.flatnonzero(steps == -1), kept if keep_text else None)):
                    column.append(value)
            names = [f.split()[0] for f in _RESULT.split(", ")] + ["kept"]
            arrays = [batch.column("doc_id"), *map(pa.array, columns[:4]), pa.array(columns[4], pa.list_(pa.int64())),
                      pa.array(columns[5], pa.list_(pa.int64())), pa.array(columns[6], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names)
    return run


def _numbered(texts: DataFrame) -> DataFrame | None:
    """``texts`` with a ``number`` that is unique and in order of doc_id, then text, nulls last; None
    if the doc_ids will do as they are."""
    if not texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").take(1):
        return None
    in_order = texts.orderBy(F.col("doc_id").asc_nulls_last(), F.coalesce("text", F.lit("")))
    return materialize(in_order.withColumn("number", F.monotonically_increasing_id()), "numbered-texts")


def remove_repeated_spans(docs: DataFrame, length: int = 100, keep_text: bool = True) -> DataFrame:
    """Remove from the UTF-8 bytes of each text every byte inside a string of ``length`` bytes
    (at least 96) that also starts earlier: in a text with a smaller doc_id, or further up in
    the same text. Overlaps count, and strings are judged on the input.

    One row per row of ``docs`` (columns ``doc_id`` and ``text``; null counts as empty): doc_id,
    n_bytes, n_removed, n_spans (unbroken removed stretches), kept_sha256 (of what is left),
    starts and ends of the stretches, and kept, the bytes left, if ``keep_text``; they may
    begin or end inside a character. Rows that share a doc_id come in the order of their texts,
    and rows without one come last.
    """
    if length < _SAMPLES + _SIDE:
        raise ValueError(f"length must be at least {_SAMPLES + _SIDE}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    numbered = _numbered(texts)
    if numbered is not None:
        found = remove_repeated_spans(numbered.select(F.col("number").alias("doc_id"), "text"), length, keep_text)
        return numbered.select("number", "doc_id").join(found.withColumnRenamed("doc_id", "number"), "number").drop("number")
    end = F.col("start").cast("long") + F.col("suffixes") + (length - 1)
    repeats = repeated_suffixes(texts, length)
    spans = materialize(repeats.groupBy("doc_id").agg(
        F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + end).alias("spans"))
        .mapInArrow(_unbroken, "doc_id long, spans array<long>"), "spans")
    return texts.join(small_enough(spans, "8 + 8 * size(spans)"), "doc_id", "left").mapInArrow(_cut(keep_text), _RESULT + ", kept binary")
