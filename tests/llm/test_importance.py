import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.importance import gain_planes, resample, weighted_sums
from tests.llm.brute import word_list

SCHEMA = "doc_id long, text string, weight string, score int"


def plain(docs, target, percent, min_words, buckets, longest_run):
    def features(text):
        words = word_list(text)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(d, *features(t)) for d, t in docs]
    corpus, wanted = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(buckets)}
    rows = []
    for d, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([d, n, len(f), weight, None if d is None else weight + noise, None])
    drawn = sorted((r for r in rows if r[1] >= min_words and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(drawn[:len(drawn) * percent // 100], 1):
        row[5] = rank
    return {tuple(r) for r in rows}


def test_sums_over_bit_planes_are_exact():
    rng = np.random.default_rng(1)
    gain = rng.integers(-9000, 9000, 130)
    counts = rng.integers(0, 2000, (7, 130)) * (rng.random((7, 130)) < 0.4)
    text, bucket = counts.nonzero()
    found = weighted_sums(7, text, bucket, counts[text, bucket], 130, gain_planes(gain))
    assert found.tolist() == (counts * gain).sum(1).tolist()
    assert weighted_sums(2, text[:0], bucket[:0], text[:0], 130, gain_planes(gain)).tolist() == [0, 0]


@pytest.mark.parametrize("longest_run, buckets", [(1, 10_000), (2, 97)])
def test_same_draw_as_a_plain_version(spark, longest_run, buckets):
    rng = random.Random(longest_run)
    vocabulary = ["the", "The", "été", "Über", "a1", "x", "pulse", "fever", "sepsis", "日本"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ".", "-"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(400)] + [(1000, None), (1001, ""), (1002, text(30_000)), (None, text(50))]
    target = [text(12) + " sepsis fever" for _ in range(9)] + [None, ""]
    rows = spark.createDataFrame([(*d, "own", 7) for d in docs], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(rows, wanted, percent=30, min_words=5, buckets=buckets, longest_run=longest_run).collect()
    assert len(found) == len(docs)
    assert {tuple(r) for r in found} == plain(docs, target, 30, 5, buckets, longest_run)


def test_equal_scores_go_to_the_smaller_id_and_repeated_rows_count_each(spark):
    docs = spark.createDataFrame([(5, "a b c", None, None)] * 4 + [(6, "a b c", None, None)], SCHEMA)
    found = resample(docs, docs, percent=60, min_words=1).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).collect() == []
    some = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    assert [tuple(r)[:3] for r in resample(some, none, min_words=1, percent=100).collect()] == [(1, 2, 2)]
