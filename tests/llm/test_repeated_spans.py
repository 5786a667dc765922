import hashlib
import random

import pytest

from cohortlens.llm import joins
from cohortlens.llm.repeated_spans import remove_repeated_spans

SCHEMA = "doc_id long, text string, start string, spans int"


def expected(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        removed = set()
        for i in range(len(text) - length + 1):
            window = text[i:i + length]
            if window in seen:
                removed |= set(range(i, i + length))
            seen.add(window)
        kept = bytes(b for i, b in enumerate(text) if i not in removed)
        spans = sum(i - 1 not in removed for i in removed)
        result[doc_id] = (len(text), len(removed), spans, hashlib.sha256(kept).hexdigest(), kept)
    return result


@pytest.mark.parametrize("limit", [64 << 20, 0])
def test_equals_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(9)
    make = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [make(n) for n in (60, 99, 100, 101, 150, 400)] + ["ab" * 130, "z" * 333]
    rows = []
    for i in range(70):
        parts = [make(rng.choice([0, 1, 40, 200])) + rng.choice(passages) for _ in range(rng.randint(0, 4))]
        rows.append((i - 5, "".join(parts), "own", 1))
    rows += [(200, None, None, None), (201, "", "a", 1), (202, rows[9][1], "a", 1), (203, rows[9][1], "a", 1)]
    changed = list(rows[10][1] or make(300))
    for i in range(0, len(changed), 130):
        changed[i] = "X"
    rows.append((204, "".join(changed), None, None))
    found = remove_repeated_spans(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in found} == expected(rows, 100)


def test_empty_and_short_tables(spark):
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).collect() == []
    short = spark.createDataFrame([(1, "abc", None, None), (2, "abc", None, None)], SCHEMA)
    assert [r.n_removed for r in remove_repeated_spans(short).collect()] == [0, 0]


def test_repeated_and_missing_ids(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(150))
    texts = ["b" + passage, "a" + passage, "c" + passage[:120], None, passage, passage + "x", "short"]
    ids = [4, 4, 4, 4, None, None, 1]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in zip(ids, texts)], SCHEMA).repartition(3)
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or ""))
    plain = expected([(place, texts[i]) for place, i in enumerate(order)], 100)
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in remove_repeated_spans(docs).collect()]
    assert sorted(found, key=str) == sorted([(ids[i], *plain[place]) for place, i in enumerate(order)], key=str)
