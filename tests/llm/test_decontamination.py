import random

import pytest

from cohortlens.llm import decontamination
from cohortlens.llm.decontamination import build_index, drop_contaminated, n_hit, search
from tests.llm.brute import word_list

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id int"


def expected(docs, items, size):
    result = {}
    windows = []
    for row in items:
        found = word_list(row[1])
        n = min(size, len(found))
        windows += [(row[0], found[i:i + n]) for i in range(len(found) - n + 1) if n]
    for row in docs:
        found, hit, ids = word_list(row[1]), set(), set()
        for item, window in windows:
            for i in range(len(found) - len(window) + 1):
                if found[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    ids.add(item)
        result[row[0]] = (len(found), len(hit), sorted(str(i) for i in ids if i is not None))
    return result


def made_up():
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", "Été", "b2"] + [f"w{i}" for i in range(40)]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, make(rng.choice([1, 2, 4, 6, 15])), 0) for i in range(20)]
    items += [(50, None, 1), (51, "", 1), (52, "... !", 1), (None, make(5), 2), (1, items[1][1], 3)]
    docs = []
    for i in range(60):
        parts = [make(rng.choice([0, 3, 30]))] + [rng.choice(items)[1] or "" for _ in range(rng.choice([0, 1, 3]))]
        docs.append((i, rng.choice([" ", ", "]).join(parts + [make(4)]).upper() if i % 7 == 0 else " ".join(parts), None))
    return docs + [(100, None, "x"), (101, "", "x"), (102, "the of " * 100_000, "x")], items


@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs, items = made_up()
    docs = docs[:-1] if block_bytes == 200 else docs
    found = search(build_index(spark.createDataFrame(docs, DOCS).repartition(3)),
                   spark.createDataFrame(items, ITEMS), size=6).select("*", n_hit().alias("n_hit")).collect()
    short = [d for d in docs if d[0] != 102]
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found if r.doc_id != 102} == expected(short, items, 6)
    assert len(found) == len(docs)
    assert all(set(r["items"]) <= set(r.near_items) for r in found)


@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_index_in_many_partitions(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 1)
    docs, items = made_up()
    docs = docs[:-1] + [(200 + i, f"more text w{i} w{i + 1}", None) for i in range(20)]
    index = build_index(spark.createDataFrame(docs, DOCS))
    spread = spark.createDataFrame(spark.sparkContext.parallelize(index.collect(), 70), index.schema)
    found = search(spread, spark.createDataFrame(items, ITEMS), size=6).select("*", n_hit().alias("n_hit")).collect()
    assert len(found) == len(docs) > 70
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected(docs, items, 6)


def test_proximity_takes_any_order_within_reach(spark):
    item = "alpha beta gamma delta"
    docs = [(1, "gamma x alpha delta y beta", None), (2, "alpha beta gamma", None),
            (3, "alpha " + "x " * 20 + "beta gamma delta", None), (4, "alpha beta", None), (5, "gamma delta", None)]
    found = search(build_index(spark.createDataFrame(docs, DOCS).coalesce(1)),
                   spark.createDataFrame([(9, item, 0)], ITEMS), size=4, slack=3).collect()
    assert {r.doc_id for r in found if r.near_items} == {1}
    assert not any(r["items"] for r in found)


def test_drop_contaminated_keeps_clean_rows_and_columns(spark):
    item = " ".join(f"q{i}" for i in range(12))
    rows = [(1, "before " + item + " after", "a"), (2, "clean text", "b"), (3, None, None), (4, "", "c")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = drop_contaminated(docs, spark.createDataFrame([(7, item, 0)], ITEMS))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[1:]


def test_large_ids_beside_a_null_one(spark):
    item = " ".join(f"q{i}" for i in range(12))
    large = (1 << 53) + 1
    rows = [(None, item, "a"), (large, item, "b"), (large + 1, "clean text", "c"), (None, "clean text", "d")]
    docs, items = spark.createDataFrame(rows, DOCS).coalesce(1), spark.createDataFrame([(7, item, 0)], ITEMS)
    found = search(build_index(docs), items).collect()
    assert {(r.doc_id, r.n_words, bool(r.hits)) for r in found} == {
        (None, 12, True), (large, 12, True), (large + 1, 2, False), (None, 2, False)}
    assert {r[2] for r in drop_contaminated(docs, items).collect()} == {"a", "c", "d"}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some words", None)], DOCS), spark.createDataFrame([], ITEMS)
    found = search(build_index(docs), items).collect()
    assert [(r.doc_id, r.n_words, r.hits, r["items"]) for r in found] == [(1, 2, [], [])]
    assert search(build_index(docs.limit(0)), items).collect() == []
