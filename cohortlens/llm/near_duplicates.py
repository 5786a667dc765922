"""Near-duplicate texts: an n-gram Jaccard join by MinHash bands.

1. One pass over the texts hashes each text's words and n-grams and takes its MinHash
   signature, cut into bands. Texts of equal words form a class; one of each goes on.
2. Texts that agree in a band are candidates. Bands and rows are chosen so that a pair at
   the threshold is found with the wanted probability.
3. Candidates that hang together are verified against each other on their full n-gram sets,
   in blocks of bounded size. A block returns a count of links and one edge per text, never
   its pairs, so a group of thousands of near copies costs rows in proportion to its members.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.text_bytes import mix, random_numbers, signed, text_chunks, words
from cohortlens.storage import materialize

#: N-grams and texts in a block of candidates, on average; a task compares two blocks.
BLOCK_GRAMS, BLOCK_TEXTS = 100_000, 512
#: Cells of the table of texts and n-grams that a task holds at once.
TABLE_CELLS = 4 << 20


def band_plan(threshold: float, recall: float, max_hashes: int = 100) -> tuple[int, int]:
    """(bands, rows): the most rows per band, hence the fewest false candidates, that find a
    pair at ``threshold`` with probability ``recall`` within ``max_hashes`` hashes."""
    plans = []
    for rows in range(1, max_hashes + 1):
        missed = 1 - threshold ** rows
        bands = 1 if missed <= 0 else math.ceil(math.log(1 - recall) / math.log(missed))
        if bands * rows <= max_hashes:
            plans.append((bands, rows))
    if not plans:
        raise ValueError("no plan reaches this recall within max_hashes")
    return plans[-1]


def gram_hashes(word_hashes: np.ndarray, offsets: np.ndarray, size: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each n-gram of ``size`` words, text by text, and where each text's n-grams
    start. A text of fewer words, but not none, has one n-gram: all of its words."""
    counts = np.diff(offsets)
    factors = random_numbers(2, size)
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    grams = np.zeros(len(word_hashes), np.uint64)
    short_first = offsets[:-1][(counts > 0) & (counts < size)]
    short_count = counts[(counts > 0) & (counts < size)]
    short = np.zeros(len(short_first), np.uint64)
    for i in range(size):
        grams += padded[i:i + len(grams)] * factors[i]
        short += np.where(i < short_count, padded[short_first + i] * factors[i], np.uint64(i + 1))
    grams[short_first] = short
    left = np.repeat(offsets[1:], counts) - np.arange(len(grams))
    kept = left >= size
    kept[short_first] = True
    gram_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(grams[kept]), np.concatenate([[0], np.cumsum(gram_counts)])


def _signatures(size: int, bands: int, rows: int):
    def run(batches):
        masks, factors = random_numbers(3, bands * rows), random_numbers(4, bands * rows) | np.uint64(1)
        row_factors = random_numbers(5, rows)
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                hashes, offsets = words(chunk)
                grams, gram_offsets = gram_hashes(hashes, offsets, size)
                full = np.flatnonzero(np.diff(gram_offsets))
                if not len(full):
                    continue
                starts = gram_offsets[full]
                place = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
                place = place.astype(np.uint64) + np.uint64(1)
                same = [np.add.reduceat(mix(hashes ^ (place * f)), offsets[full])
                        for f in random_numbers(6, 2)]
                values = np.zeros((len(full), bands), np.uint64)
                for i in range(bands * rows):
                    least = np.minimum.reduceat((grams ^ masks[i]) * factors[i], starts)
                    values[:, i // rows] += mix(least) * row_factors[i % rows]
                ids = batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first).take(pa.array(full))
                yield pa.RecordBatch.from_arrays(
                    [ids, signed(same[0]), signed(same[1]), pa.array(np.diff(gram_offsets)[full]),
                     pa.ListArray.from_arrays(np.arange(0, values.size + 1, bands, dtype=np.int32),
                                              signed(values.ravel()))],
                    ["doc_id", "words_1", "words_2", "n_grams", "bands"])
    return run


def _gram_sets(size: int):
    """Each text's n-gram hashes, sorted and without repeats, as bytes."""
    def run(batches):
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                grams, offsets = gram_hashes(*words(chunk), size)
                rest = batch.slice(chunk.first, chunk.last - chunk.first).drop_columns(["text"])
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sets, pa.binary())],
                                                 [*rest.schema.names, "grams"])
    return run


def _verify(threshold: float):
    """Links between the two blocks of a task (or within one block): for each text their
    number, counting copies, and the smallest text that it hangs together with."""
    cells = TABLE_CELLS

    def run(table: pa.Table) -> pa.Table:
        ids, order = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        copies = table.column("copies").to_numpy()[order]
        first = (table.column("block").to_numpy() == table.column("low").to_numpy())[order]
        sets = table.column("grams").to_pylist()
        sets = [np.frombuffer(sets[i], np.uint64) for i in order]
        counts = np.array([len(s) for s in sets])
        found, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(times > 1) - 1
        texts = np.repeat(np.arange(len(sets)), counts)
        kept = times[where] > 1
        texts, grams = texts[kept], shared[where[kept]]
        order = np.argsort(grams, kind="stable")
        texts, grams = texts[order], grams[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        width = max(1, cells // len(sets))
        for first_gram in range(0, int((times > 1).sum()), width):
            a, b = np.searchsorted(grams, [first_gram, first_gram + width])
            has = np.zeros((len(sets), min(width, int(grams[-1]) + 1 - first_gram)), np.float32)
            has[texts[a:b], grams[a:b] - first_gram] = 1
            both += has @ has.T
        linked = both >= threshold * (counts[:, None] + counts[None, :] - both) - 1e-6
        if table.column("low")[0] != table.column("high")[0]:
            linked &= first[:, None] != first[None, :]
        np.fill_diagonal(linked, False)
        root = np.arange(len(ids))
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
            if (least == root).all():
                break
            root = least
        links = linked @ copies
        kept = links > 0
        return pa.table({"doc_id": ids[kept], "links": links[kept].astype(np.int64),
                         "root": ids[root[kept]]})
    return run


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8,
                    recall: float = 0.9999) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored):
    doc_id, class_id and n_links.

    Two texts are linked when the Jaccard similarity of their sets of n-grams of ``size``
    words is at least ``threshold``; a text of fewer words counts as one n-gram. n_links is
    the number of other texts linked to this one, copies included. class_id is the smallest
    doc_id among the texts that hang together by links. A text without words, null included,
    has no links and is its own class. A doc_id stands for one text; rows that repeat it with
    the same text count as copies. A pair exactly at the threshold becomes a candidate
    with probability ``recall``, a more similar one with a higher probability.
    """
    bands, rows = band_plan(threshold, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = materialize(texts.mapInArrow(
        _signatures(size, bands, rows),
        "doc_id long, words_1 long, words_2 long, n_grams long, bands array<long>"), "signatures")
    classes = materialize(signatures.groupBy("words_1", "words_2").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "classes")

    distinct = signatures.join(classes.select(F.col("first_id").alias("doc_id"), "copies"), "doc_id")
    banded = distinct.select("doc_id", F.posexplode("bands").alias("band", "value")) \
        .select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    buckets = materialize(banded.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .where("least < most").select("bucket", "least"), "buckets")
    groups = materialize(connected_components(
        banded.join(buckets, "bucket").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
        .join(distinct.select(F.col("doc_id").alias("node"), "copies", "n_grams"), "node"), "groups")
    # A few very long texts need no more blocks than there are of them.
    wanted = F.greatest(F.ceil(F.sum("n_grams") / BLOCK_GRAMS), F.ceil(F.count("*") / BLOCK_TEXTS))
    sizes = materialize(groups.groupBy("component").agg(F.least(wanted, F.count("*")).cast("int").alias("blocks")), "sizes")
    candidates = groups.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", "copies", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))

    sets = texts.join(candidates, "doc_id").mapInArrow(
        _gram_sets(size), "doc_id long, component long, copies long, blocks int, block int, grams binary")
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "component", "copies", "block", "grams",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = materialize(paired.groupBy("component", "low", "high").applyInArrow(
        _verify(threshold), "doc_id long, links long, root long"), "links")

    linked = materialize(links.groupBy("doc_id").agg(F.sum("links").alias("links")).join(
        connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
        .withColumnRenamed("node", "doc_id"), "doc_id"), "linked")
    by_class = materialize(classes.join(linked.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "words_1", "words_2", F.coalesce("component", "first_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        .where("n_links > 0"), "by_class")
    found = signatures.select("doc_id", "words_1", "words_2").join(by_class, ["words_1", "words_2"]) \
        .groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return texts.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near duplicates of a text with a smaller doc_id: of each class
    the text with the smallest doc_id stays. Columns are unchanged."""
    extra = materialize(near_duplicates(docs, **options).where("class_id <> doc_id")
                        .select(F.col("doc_id").alias("dropped_id")), "extra")
    return docs.join(extra, docs["doc_id"] == extra["dropped_id"], "left_anti")
