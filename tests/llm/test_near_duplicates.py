import random

import pytest

from cohortlens.llm import near_duplicates as near_duplicates_module
from cohortlens.llm.components import connected_components
from cohortlens.llm.near_duplicates import band_plan, keep_one_of_each, near_duplicates
from tests.llm.brute import word_list

SCHEMA = "doc_id long, text string, class_id string, bucket int"


def grams(text, size=5):
    found = word_list(text)
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def brute_force(rows, threshold=0.8):
    sets = [(row[0], grams(row[1])) for row in rows]
    links = {i: set() for i, _ in sets}
    for n, (i, a) in enumerate(sets):
        for j, b in sets[n + 1:]:
            if a and b and len(a & b) >= threshold * len(a | b):
                links[i].add(j)
                links[j].add(i)
    expected = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        expected[i] = (min(seen), len(links[i]))
    return expected


def made_up_texts():
    """Invented texts: originals, copies, and copies with some words changed."""
    rng = random.Random(7)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(3000)]
    texts = []
    for n in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 40, 150, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, len(copy) // 25])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", ", "]).join(copy))
    texts += ["", None, "   ...", "one", "One!", "x" * 300_000, "a b " * 60_000, "a b " * 60_000]
    rng.shuffle(texts)
    return [(i * 3, t, "x", 1) for i, t in enumerate(texts)]


def test_equals_brute_force(spark):
    rows = made_up_texts()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


@pytest.mark.parametrize("texts, grams, cells", [(512, 100_000, 4 << 20), (64, 100_000, 5_000), (512, 2_000, 1)])
def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch, texts, grams, cells):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_TEXTS", texts)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_GRAMS", grams)
    monkeypatch.setattr(near_duplicates_module, "TABLE_CELLS", cells)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        copy = list(base)
        copy[rng.randrange(150)] = f"new{i}"
        rows.append((i, " ".join(copy), None, None))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute_force(rows)


def test_keeps_one_of_each_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text, "a", 1), (3, text + " more", "b", None), (4, "other words here", None, 2), (9, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[2], rows[3]]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows(spark):
    rows = [(1, "some words that are here twice", None, 0)] * 2
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.class_id, r.n_links) for r in found] == [(1, 1, 1)] * 2


@pytest.mark.parametrize("recall", [0.9, 0.99, 0.9999])
def test_band_plan_reaches_the_recall(recall):
    bands, rows = band_plan(0.8, recall)
    assert 1 - (1 - 0.8 ** rows) ** bands >= recall
    assert bands * rows <= 100


def test_components_of_a_chain_a_star_and_loops(spark):
    chain = [(i + 1, i) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 140)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (200, 201), (201, 200), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
