import os
import random
import zlib
from collections import defaultdict

import pytest

from cohortlens.llm.sharding import shard_starts, shard_texts, write_shards

SCHEMA = "doc_id long, text string, size string, shard string"


def best_capacity(sizes, shards):
    def fits(capacity):
        used, left = 1, capacity
        for size in sizes:
            if size > capacity:
                return False
            if size > left:
                used, left = used + 1, capacity
            left -= size
        return used <= shards
    low, high = 1, sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


@pytest.mark.parametrize("case", ["many", "hot", "few", "near"])
def test_largest_shard_is_as_small_as_can_be(spark, case):
    rng = random.Random(case)
    hashes = {"many": [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(6000)], "few": [5, -7, 2 ** 62],
              "hot": [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(500)], "near": [2 ** 40 + i for i in range(900)]}[case]
    rows = [(h, rng.randint(1, 500)) for h in hashes]
    if case == "hot":
        rows += [(hashes[3], 400)] * 300
    groups = defaultdict(int)
    for h, size in rows:
        groups[h] += size
    capacity, starts = shard_starts(spark.createDataFrame(rows, "hash long, size long"), 7)
    assert capacity == best_capacity([groups[h] for h in sorted(groups)], 7)
    filled = defaultdict(int)
    for h, size in groups.items():
        filled[sum(h >= s for s in starts)] += size
    assert max(filled.values()) == capacity and max(filled) < 7


def test_every_text_has_one_slot_and_copies_stay_together(spark, tmp_path):
    rng = random.Random(3)
    texts = ["é" * rng.randint(0, 90) + str(rng.randrange(200)) for _ in range(700)] + [None, "", None]
    docs = spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = shard_texts(docs, 5).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in found:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        shard_of[raw].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    write_shards(docs.select("doc_id", "text"), str(tmp_path / "shards"), 5)
    read = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {(r.doc_id, r.text, r.shard) for r in read} == {(r.doc_id, texts[r.doc_id], r.shard) for r in found}


def test_empty_table(spark):
    assert shard_texts(spark.createDataFrame([], SCHEMA)).collect() == []
