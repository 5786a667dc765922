import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.quality_rules import LEVELS, binomial_tail, choose_levels, judge_texts, keep_good_texts
from cohortlens.llm.text_measures import measure_texts

SCHEMA = "doc_id long, text string, lang string, n_words string, runs int"


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + n for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for n in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def odd_texts():
    rng = random.Random(4)
    words = ["a", "b", "Été", "x#", "$$", "naïve", "𝔘ni", "c d", "!"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", "\n\n", "\x0b", "\r\n"])
                     for _ in range(rng.choice([0, 1, 4, 5, 6, 30, 200]))) for _ in range(120)]
    return texts + [None, "", " \n ", "\n", "w " * 50_000, " ".join(f"w{i}" for i in range(30_000))]


def test_measures_equal_plain_python(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "en", "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, places string, hashes int")
    found = measure_texts(docs).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(texts[r.doc_id]), r
        assert (r.lang, r.places, r.hashes) == ("en", "clash", 1)
    assert len(found) == len(texts)


@pytest.mark.parametrize("p", [0.02, 0.3])
def test_binomial_tail_is_exact(spark, p):
    cases = [(k, n) for n in (1, 5, 40, 900) for k in range(0, n + 1, max(1, n // 9)) if k <= n * p]
    df = spark.createDataFrame(cases, "k long, n long")
    for r in df.select("*", binomial_tail("k", "n", p).alias("tail")).collect():
        exact = sum(math.comb(r.n, i) * p ** i * (1 - p) ** (r.n - i) for i in range(r.k + 1))
        assert r.tail == pytest.approx(exact, rel=1e-8)


def test_levels_stop_at_the_first_failure(spark):
    rows = [("en", True, LEVELS + 1)] * 1000 + [("en", True, 7)] * 60 + [("de", True, LEVELS + 1)] * 20 \
        + [(None, True, LEVELS + 1)] * 500 + [("en", False, 1)] * 300
    found = choose_levels(spark.createDataFrame(rows, "stratum string, good boolean, rejected_at int"), 0.02, 0.05)
    assert {r.stratum: r.level for r in found.collect()} == {"en": 6, None: LEVELS}


def test_rejects_junk_and_keeps_clean_texts(spark):
    rng = random.Random(6)
    clean = [" ".join(f"word{rng.randrange(10_000)}" for _ in range(60)) for _ in range(600)]
    junk = [" ".join(f"word{rng.randrange(10_000)}###" for _ in range(60)) for _ in range(50)]
    rows = [(i, t, "en", None, i) for i, t in enumerate(clean + junk + ["too short", None])]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(0, 650)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    kept = keep_good_texts(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(600))
    few = judge_texts(docs, labels.where("doc_id < 50"))
    assert few.where("level > 0").count() == 0
    assert few.where(F.col("kept")).count() == 650


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_texts(docs, labels).collect() == []
