import random
import re
from itertools import product

import numpy as np
import pytest

from cohortlens.llm.secret_scan import (SecretTagger, find_secrets, made_up_harmless, made_up_secret, pattern_spans,
                                        scan_texts, tokens_of, training_sequences)

SCHEMA = "doc_id long, text string, spans string, kind int"
WORDS = "patient was seen on ward with pressure low été and then über discharged to home token secret api".split()


def prose(rng, n=60):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(1)
    rows = [s for _ in range(700) for s in training_sequences(prose(rng), rng)]
    return SecretTagger.fit(np.stack([f for f, _ in rows]), np.stack([t for _, t in rows]))


def test_patterns_equal_their_plain_form():
    rng = random.Random(2)
    pieces = ["token", "SECRET", "api_key", "apiKey", "passw", "passwd", "ſecret", "=", ":", " ", "  ", '"', "'", "AKIA", "ABCDEF12", "0123456789abcdef", "deadbeef", "é", "\n", "x.y"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
        plain = [("assign", m.start(), m.end()) for m in assign if len(m[2]) >= 8]
        plain += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        plain += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        found = tokens_of([text])
        longest = max(found.ends - found.starts, default=0)
        assert [s[:3] for s in pattern_spans(text)] == [s[:3] for s in pattern_spans(text, int(longest))] == plain


def test_best_tags_equal_those_of_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(60):
        model = SecretTagger(transitions=rng.normal(size=(3, 3)).astype(np.float32))
        lengths = rng.integers(0, 7, 5)
        firsts = np.concatenate([[0], np.cumsum(lengths)])
        scores = rng.normal(size=(firsts[-1], 3)).astype(np.float32) * 2
        scores[rng.random(firsts[-1]) < 0.3, 0] += 9
        tags = model.tag(scores, firsts)
        for a, b in zip(firsts, firsts[1:]):
            def total(path):
                steps = (0, *path, 0)
                return sum(scores[a + i, s] for i, s in enumerate(path)) + sum(model.transitions[x, y] for x, y in zip(steps, steps[1:]))
            assert total(tuple(tags[a:b])) == pytest.approx(max(map(total, product(range(3), repeat=b - a))), abs=1e-4)


def test_finds_new_secrets_and_leaves_other_strings_alone(tagger):
    rng = random.Random(4)
    found = false = 0
    for _ in range(300):
        secret, value = made_up_secret(rng)
        before, after = prose(rng, 20) + " ", " " + prose(rng, 20)
        spans = scan_texts([before + secret + after], tagger)[0]
        found += any(s["start"] <= len(before) + value and s["end"] >= len(before + secret) - 1 for s in spans)
        false += bool(scan_texts([before + made_up_harmless(rng, WORDS) + after], tagger)[0])
    assert found > 285 and false < 15


def test_every_row_has_spans_in_characters(spark, tagger):
    key = "Q7rT2mZx9LpW4vKc8NbY3sHd6JfG"  # made up for this test
    digest = "0123456789abcdef" * 2
    texts = [f"é日本 bearer {key} é", f"token = \"{digest}\" é", None, "", "no secret here", "word " * 200_000 + f"auth={key}"]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)] + [(None, texts[1], None, None)] * 2, SCHEMA)
    found = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(docs, tagger).collect()), key=str)
    pair = [("assign", 0, 41), ("hex", 9, 41)]
    at = texts[5].index(key)
    assert found == [(0, [("tagged", 11, 11 + len(key))]), (1, pair), (2, []), (3, []), (4, []),
                     (5, [("tagged", at, at + len(key))]), (None, pair), (None, pair)]


def test_fits_a_model_by_itself_and_takes_empty_tables(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, prose(rng), None, None) for i in range(40)] + [(99, None, None, None)], SCHEMA)
    assert find_secrets(docs).count() == 41
    assert find_secrets(docs.limit(0)).collect() == []
