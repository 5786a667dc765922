"""Benchmark decontamination with a positional inverted index.

``build_index`` stores the postings of every word of the training texts: for each segment (a
few megabytes of whole texts) a dictionary of its words and, word by word, the positions at
which they stand. ``search`` looks up every window of the benchmark items in each segment.
It starts from a window's rarest word, shifts its positions by the word's place in the
window, and keeps the starts at which the next rarer words have a posting too. What is left
after the last word is an exact phrase match. Proximity matches need all words of a window
near the rarest one, in any order.

A segment holds whole texts and all their postings, so searching shuffles no postings, and a
word that makes up a third of the corpus is spread over all segments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_bytes import TextChunk, text_chunks, words
from cohortlens.storage import materialize

#: Benchmark text in one block, on average; Spark's driver and each task hold one block at a time.
BLOCK_BYTES = 8 << 20
#: Training text in one segment of the index.
SEGMENT_BYTES = 2 << 20

_INDEX = "doc_ids array<long>, word_offsets binary, terms binary, term_offsets binary, positions binary"
_HITS = "doc_id long, segment long, row long, n_words long, starts array<int>, ends array<int>, items array<string>, near_items array<string>"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first: high bytes are mostly equal."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return len(planes.ravel()).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (columns ``doc_id`` and ``text``), stored as one row
    per segment in the session's checkpoint folder. Null texts have no words."""
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for chunk in text_chunks(batch.column("text"), SEGMENT_BYTES):
                hashes, offsets = words(chunk)
                order = np.argsort(hashes, kind="stable")
                by_term = hashes[order]
                firsts = np.flatnonzero(np.concatenate([[True], by_term[1:] != by_term[:-1]])) \
                    if len(hashes) else np.zeros(0, np.int64)
                columns = [offsets.astype(np.int32), by_term[firsts], np.append(firsts, len(hashes)).astype(np.int32),
                           order.astype(np.int32)]
                doc_ids = pa.ListArray.from_arrays([0, chunk.last - chunk.first], ids[chunk.first:chunk.last])
                yield pa.RecordBatch.from_arrays([doc_ids, *[pa.array([_packed(c)], pa.binary()) for c in columns]],
                                                 ["doc_ids", "word_offsets", "terms", "term_offsets", "positions"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return materialize(texts.mapInArrow(run, _INDEX), "positional-index")


@dataclass
class Windows:
    """The windows of a block of benchmark items: their words' numbers in ``terms``, window
    by window; where each window starts; and the item of each."""

    terms: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    items: np.ndarray


def _windows(item_ids: list, texts: list, size: int) -> Windows:
    texts = pa.array([t or "" for t in texts], pa.large_string())
    _, offsets, data = texts.buffers()
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    hashes, offsets = words(TextChunk(0, len(texts), data, np.frombuffer(offsets, np.int64)[:len(texts) + 1]))
    terms, numbers = np.unique(hashes, return_inverse=True)
    counts = np.diff(offsets)
    per_item = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    items = np.repeat(np.arange(len(counts)), per_item)
    place = np.arange(len(items)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    lengths = np.minimum(counts[items], size)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    within = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)
    ids = np.array([None if i is None else str(i) for i in item_ids], object)
    return Windows(terms, numbers[np.repeat(offsets[items] + place, lengths) + within], starts, ids[items])


class Segment:
    """One row of the index, opened for look-ups."""

    def __init__(self, row: dict):
        self.word_offsets = _unpacked(row["word_offsets"], np.int32)
        self.terms = _unpacked(row["terms"], np.uint64)
        self.term_offsets = _unpacked(row["term_offsets"], np.int32).astype(np.int64)
        self.positions = _unpacked(row["positions"], np.int32).astype(np.int64)
        self.total = len(self.positions)
        counts = np.diff(self.term_offsets)
        # Sorted by term and then by position, so one binary search finds a posting.
        self.postings = np.repeat(np.arange(len(counts)), counts) * (self.total + 1) + self.positions

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The number of each word in the dictionary, -1 if it has none."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def next_posting(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """The first position from ``positions`` on at which each word stands; far beyond the
        segment if there is none."""
        keys = terms * (self.total + 1) + np.maximum(positions, 0)
        at = np.searchsorted(self.postings, keys)
        found = self.postings[np.minimum(at, self.total - 1)]
        there = (at < self.total) & (found < (terms + 1) * (self.total + 1))
        return np.where(there, found - terms * (self.total + 1), 1 << 60)

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.word_offsets, positions, side="right") - 1


def _matches(segment: Segment, windows: Windows, slack: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(window, start) of the exact matches, and (window, text) of the proximity matches."""
    numbers = segment.find(windows.terms)[windows.words]
    lengths = np.diff(windows.offsets)
    alive = np.flatnonzero(np.minimum.reduceat(numbers, windows.offsets[:-1]) >= 0) if len(lengths) else lengths
    counts = np.diff(segment.term_offsets)
    window_parts, start_parts, near_windows, near_docs = [], [], [], []
    for length in np.unique(lengths[alive]):
        chosen = alive[lengths[alive] == length]
        terms = numbers[windows.offsets[chosen][:, None] + np.arange(length)]
        rarity = np.argsort(counts[terms], axis=1, kind="stable")
        rarest = np.take_along_axis(terms, rarity[:, :1], axis=1)[:, 0]
        # A group of windows has few postings in all, however frequent their words are.
        totals = np.cumsum(counts[rarest])
        for part in np.split(np.arange(len(chosen)),
                             np.unique(np.searchsorted(totals, np.arange(1 << 20, totals[-1], 1 << 20)))):
            if not len(part):
                continue
            number = counts[rarest[part]]
            which = np.repeat(part, number)
            place = np.arange(len(which)) - np.repeat(np.cumsum(number) - number, number)
            anchor = segment.positions[segment.term_offsets[rarest[which]] + place]
            doc = segment.doc_of(anchor)
            low, high = segment.word_offsets[doc], segment.word_offsets[doc + 1]
            start = anchor - rarity[which, 0]
            exact = np.flatnonzero((start >= low) & (start + length <= high))
            near = np.arange(len(which))
            for i in range(1, length):
                slot = rarity[which[exact], i]
                wanted = start[exact] + slot
                exact = exact[segment.next_posting(terms[which[exact], slot], wanted) == wanted]
                reach = length - 1 + slack
                first = np.maximum(anchor[near] - reach, low[near])
                found = segment.next_posting(terms[which[near], rarity[which[near], i]], first)
                near = near[found < np.minimum(anchor[near] + reach + 1, high[near])]
            window_parts.append(chosen[which[exact]])
            start_parts.append(start[exact])
            near_windows.append(chosen[which[near]])
            near_docs.append(doc[near])
    joined = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in
              (window_parts, start_parts, near_windows, near_docs)]
    return joined[0], joined[1], joined[2], joined[3]


def _runs(covered: np.ndarray) -> tuple[list[int], list[int]]:
    steps = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1).tolist(), np.flatnonzero(steps == -1).tolist()


def _search(windows: Windows, slack: int):
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment({n: batch.column(n)[row].as_py() for n in batch.schema.names[2:]})
                window, start, near_window, near_doc = _matches(segment, windows, slack)
                change = np.zeros(segment.total + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + np.diff(windows.offsets)[window], -1)
                covered = np.cumsum(change)[:-1] > 0
                items: dict[int, set] = {}
                near_items: dict[int, set] = {}
                for doc, item in zip(segment.doc_of(start).tolist(), windows.items[window]):
                    items.setdefault(doc, set()).add(item)
                for doc, item in zip(near_doc.tolist(), windows.items[near_window]):
                    near_items.setdefault(doc, set()).add(item)
                offsets = segment.word_offsets
                spans = {doc: _runs(covered[offsets[doc]:offsets[doc + 1]]) for doc in items}
                doc_ids = batch.column("doc_ids")[row].values
                n = len(doc_ids)
                listed = lambda found, doc: sorted(x for x in found.get(doc, ()) if x is not None)
                yield pa.RecordBatch.from_arrays([
                    doc_ids, pa.array(np.full(n, batch.column(0)[row].as_py())), pa.array(np.arange(n)),
                    pa.array(np.diff(offsets).astype(np.int64)),
                    pa.array([spans.get(d, ([], []))[0] for d in range(n)], pa.list_(pa.int32())),
                    pa.array([spans.get(d, ([], []))[1] for d in range(n)], pa.list_(pa.int32())),
                    pa.array([listed(items, d) for d in range(n)], pa.list_(pa.string())),
                    pa.array([listed(near_items, d) for d in range(n)], pa.list_(pa.string()))],
                    ["doc_id", "segment", "row", "n_words", "starts", "ends", "items", "near_items"])
    return run


def search(index: DataFrame, benchmark: DataFrame, size: int = 10, slack: int = 5) -> DataFrame:
    """Benchmark items (columns ``item_id`` and ``text``) in the indexed texts.

    A window is ``size`` words in a row of an item; an item of fewer words, but not none, is
    one window. One row per indexed text: doc_id, n_words, hits (the runs of words inside an
    occurrence of a window, as an array of (start, end) in words), items (item_ids with an
    occurring window, as sorted strings) and near_items (item_ids with a window whose words
    all stand within ``size`` - 1 + ``slack`` words of its rarest one, in any order; exact
    matches are among them). An item without an item_id hits words but isn't listed.
    """
    blocks = benchmark.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = blocks // BLOCK_BYTES + 1
    numbered = index.select(F.monotonically_increasing_id().alias("segment"), *index.columns)
    found = None
    for block in range(blocks):
        # Items with equal texts may be many, so their ids take part in the choice of a block.
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        windows = _windows([r.item_id for r in rows], [r.text for r in rows], size)
        part = numbered.mapInArrow(_search(windows, slack), _HITS)
        if blocks > 1:
            # Once its matches are written, a block's windows are no longer held.
            part = materialize(part, "benchmark-matches")
        found = part if found is None else found.unionByName(part)
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    if blocks > 1:
        found = found.groupBy("segment", "row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list(F.arrays_zip("starts", "ends"))).alias("spans"),
            union("items").alias("items"), union("near_items").alias("near_items"))
        found = found.withColumn("spans", _merged("spans"))
    else:
        found = found.withColumn("spans", F.arrays_zip("starts", "ends"))
    return found.select("doc_id", "n_words", F.transform("spans", lambda s: F.struct(
        s["starts"].alias("start"), s["ends"].alias("end"))).alias("hits"), "items", "near_items")


def _merged(spans: str):
    """Runs that overlap or touch, joined."""
    empty = F.array().cast("array<struct<starts:int,ends:int>>")
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, s: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
        last(done)["starts"].alias("starts"), F.greatest(last(done)["ends"], s["ends"]).alias("ends"))))
    return F.aggregate(F.array_sort(spans), empty, lambda done, s: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["ends"] >= s["starts"]), joined(done, s))
        .otherwise(F.concat(done, F.array(s))))


def n_hit():
    """The number of words in ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the texts in which a window of a benchmark item occurs. Columns are
    unchanged; rows with a null doc_id stay."""
    hit = materialize(search(build_index(docs), benchmark, size, slack=0).where(F.size("hits") > 0)
                      .select(F.col("doc_id").alias("hit_id")), "contaminated")
    return docs.join(hit, docs["doc_id"] == hit["hit_id"], "left_anti")
