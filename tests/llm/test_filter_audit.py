import random
import re
from collections import Counter
from itertools import permutations

import pytest

from cohortlens.llm import filter_audit
from cohortlens.llm.filter_audit import TextTrie, audit_filters, judge, range_of, range_starts

SCHEMA = "doc_id long, text string, lang string, mask string, n int"
LABELS = "doc_id long, quality int, toxic int"


def plain_masks(docs):
    least = {}
    for d, t, *_ in docs:
        if d is not None:
            least[t or ""] = min(d, least.get(t or "", d))
    masks = []
    for d, t, lang, *_ in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                 bool(re.search(r"[#$%&*|]", t)), d is not None and least[t] < d)
        masks.append((d, lang or "", "".join(f for f, bad in zip("ABCDE", fails) if bad)))
    return masks


def plain_audit(docs, labels):
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, x in labels if x == 1 and d is not None}
    found, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang, *_ in docs}:
        rows = [(d, f) for d, p, f in plain_masks(docs) if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, letter in enumerate(order, 1):
                out = [r for r in left if letter in r[1]]
                gone = sum(letter in f for _, f in rows) - len(out)
                left = [r for r in left if letter not in r[1]]
                shapley[part, letter] += len(out)
                found[part, order, step] = [len(left), len(out), gone, sum(f == letter for _, f in rows),
                                            sum(d in good for d, _ in out), sum(d in toxic for d, _ in out)]
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def corpus(rng, n=300):
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 5, 99, 100, 130, 250]))) for _ in range(60)]
    odd = ["", None, " \t", "ÀÉ A#", "X" * 9, "a\x0bb", "日本 " * 100, "same start " * 30 + "1", "same start " * 30 + "2", "same start " * 30]
    docs = [(i, rng.choice(base + odd) if rng.random() < 0.7 else (rng.choice(base) + rng.choice([" A", " |", " ABCDEFGH" * 9])),
             rng.choice(["en", "de", None, ""]), "own", 3) for i in range(n)]
    return docs + [(7, docs[7][1], "en", None, None), (None, "", "en", None, None), (None, base[3], None, None, None)]


def test_masks_equal_plain_ones(spark, monkeypatch):
    docs = corpus(random.Random(4))
    rows = spark.createDataFrame(docs, SCHEMA).repartition(6)
    letters = lambda mask: "".join(f for i, f in enumerate("ABCDE") if mask >> i & 1)
    for held in (1 << 25, 500):
        monkeypatch.setattr(filter_audit, "HELD_BYTES", held)
        found = [(r.doc_id, r.part, letters(r.mask)) for r in judge(rows).collect()]
        assert Counter(found) == Counter(plain_masks(docs))


def test_audit_equals_every_order_applied_in_turn(spark):
    docs = corpus(random.Random(5), 120)
    labels = [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(0, 120, 2)] + [(None, 1, 1), (4, None, None), (9999, 1, 1)]
    found = audit_filters(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r) for r in found} == plain_audit(docs, labels) and len(found) == 3 * 600


def test_tries_keep_the_least_number_of_each_text():
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 9))).encode() for _ in range(2000)]
    trie = TextTrie()
    ends = {i: trie.insert(texts[i], i) for i in rng.sample(range(2000), 2000)}
    assert all(ends[i].least == texts.index(t) for i, t in enumerate(texts))


def test_ranges_are_even_also_where_texts_start_alike():
    rng = random.Random(7)
    alike = b"the same beginning of more than sixty-four bytes, which many texts have in common: "
    texts = [(alike if i % 2 else b"") + str(rng.random()).encode() for i in range(4000)]
    starts = range_starts([t[:filter_audit.PREFIX_BYTES] for t in texts[:1000]], 20)
    sizes = Counter(range_of(t, starts) for t in texts)
    assert set(sizes) <= set(range(20)) and max(sizes.values()) < 500
    assert max(len(s) for s in starts if not alike.startswith(s)) < 8


@pytest.mark.parametrize("docs", [[], [(1, None, None, None, None)]])
def test_empty_tables(spark, docs):
    found = audit_filters(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([], LABELS)).collect()
    assert len(found) == 600 * len(docs)
