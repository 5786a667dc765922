"""Choosing texts that resemble a target collection, by importance resampling.

Words are counted in hashed buckets. A bucket's gain is the logarithm of how much likelier it is
in the target than in the corpus, a text's weight is the mean gain of its words, and random noise
that depends on the doc_id alone turns the highest weights into a draw without replacement.

Weights are exact sums of whole numbers. Bit ``i`` of a text's counts, over all buckets, is one
plane of bits, and so is bit ``j`` of the gains; buckets that have both add ``2 ** (i + j)``
each, so a weight is a few ANDs and bit counts over packed planes, whatever the text's length.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.text_bytes import text_chunks
from cohortlens.storage import materialize

#: Lower-case ASCII letters, digits and bytes beyond ASCII stay; capitals become lower case and
#: all else a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))

#: Texts whose planes are in memory at a time.
_TEXTS_AT_ONCE = 256


def _bucket_counts(texts: pa.Array, buckets: int, longest_run: int):
    """For runs of texts: the number of the first one, how many there are, each one's number of
    features and words, and the counts of features as (text, bucket, count)."""
    for chunk in text_chunks(texts):
        data = chunk.data.tobytes()
        for first in range(0, chunk.last - chunk.first, _TEXTS_AT_ONCE):
            last = min(first + _TEXTS_AT_ONCE, chunk.last - chunk.first)
            found, n_words = [], []
            for start, end in zip(chunk.offsets[first:last], chunk.offsets[first + 1:last + 1]):
                words = data[start:end].translate(_WORD_BYTES).split()
                runs = words + [b" ".join(words[i:i + n]) for n in range(2, longest_run + 1)
                                for i in range(len(words) - n + 1)]
                found.append(np.fromiter(map(zlib.crc32, runs), np.uint32, len(runs)) % np.uint32(buckets))
                n_words.append(len(words))
            n_features = np.array([len(f) for f in found])
            cells, counts = np.unique(np.repeat(np.arange(len(found)) * buckets, n_features) + np.concatenate(found),
                                      return_counts=True)
            yield chunk.first + first, n_features, np.array(n_words), cells // buckets, cells % buckets, counts


def bucket_totals(texts: DataFrame, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. ``buckets`` rows reach the driver."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, bucket, count in _bucket_counts(batch.column("text"), buckets, longest_run):
                total += np.bincount(bucket, count, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        totals[bucket] = n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down; one is added to every count."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    width = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, width))), axis=1).view(np.uint64)


def gain_planes(gain: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The bits of signed gains as (what a bit adds, plane). Numbers are in two's complement, so
    the highest bit subtracts."""
    bits = int(np.abs(gain).max(initial=0)).bit_length() + 1
    return [((-1 if b == bits - 1 else 1) << b, _packed((gain >> b & 1).astype(bool)[None])) for b in range(bits)]


def weighted_sums(n_texts: int, text: np.ndarray, bucket: np.ndarray, count: np.ndarray, buckets: int,
                  planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Each text's sum of count times gain over its buckets."""
    sums = np.zeros(n_texts, np.int64)
    for b in range(int(count.max(initial=0)).bit_length()):
        has = (count >> b & 1).astype(bool)
        rows, place = np.unique(text[has], return_inverse=True)  # long texts alone have high bits
        bits = np.zeros((len(rows), buckets), bool)
        bits[place, bucket[has]] = True
        counted = _packed(bits)
        for adds, plane in planes:
            sums[rows] += (adds << b) * np.bitwise_count(counted & plane).sum(1, dtype=np.int64)
    return sums


def weigh_texts(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest_run: int = 1) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id`` and ``text``): doc_id, n_words, n_features
    and weight.

    A word is a run of ASCII letters, digits and characters beyond ASCII, the case of ASCII letters
    aside. Features are all runs of 1 to ``longest_run`` words. ``weight`` is their mean gain
    towards the texts of ``target`` in thousandths, rounded down, and 0 for a text without
    words, such as a null one.
    """
    planes = gain_planes(gains(bucket_totals(docs, buckets, longest_run), bucket_totals(target, buckets, longest_run)))

    def run(batches):
        for batch in batches:
            for first, n_features, n_words, text, bucket, count in _bucket_counts(batch.column("text"), buckets, longest_run):
                sums = weighted_sums(len(n_words), text, bucket, count, buckets, planes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(n_words)), pa.array(n_words), pa.array(n_features),
                     pa.array(sums // np.maximum(n_features, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             buckets: int = 10_000, longest_run: int = 1) -> DataFrame:
    """``weigh_texts`` with score and rank: the draw of ``percent`` of the texts that have at least
    ``min_words`` words.

    ``score`` is the weight plus Gumbel noise in thousandths, which follows from ``seed`` and the
    doc_id. The highest scores are drawn, ties going to the smaller doc_id, and ``rank`` numbers
    them from 1; it is null for all others. A row without a doc_id has no score and is never
    drawn. Of rows that repeat a doc_id each is a text of its own.
    """
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / 4294967296.0
    scored = materialize(weigh_texts(docs, target, buckets, longest_run).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored")
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()

    # Scores are whole numbers in a range of some ten thousand, so their histogram is small at
    # any size and gives each score's first rank.
    histogram = sorted(scored.where(eligible).groupBy("score").count().collect(), reverse=True)
    wanted = sum(n for _, n in histogram) * percent // 100
    firsts, above = [], 0
    for score, n in histogram:
        if above >= wanted:
            break
        firsts.append((score, above))
        above += n
    lowest = firsts[-1][0] if firsts else None
    reached = eligible & (F.col("score") >= lowest) if firsts else F.lit(False)
    starts = F.broadcast(scored.sparkSession.createDataFrame(firsts, "score long, above long"))
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "weight", "n_features", "n_words"))
    ranked = scored.where(reached).withColumn("place", place).join(starts, "score") \
        .withColumn("rank", F.col("above") + F.col("place"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")).unionByName(
        scored.where(~F.coalesce(reached, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank")))
