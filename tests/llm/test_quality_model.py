import random

import numpy as np
import pytest

from cohortlens.llm.quality_model import AdditiveModel, score_quality

SCHEMA = "doc_id long, text string, symbols string, score int"


def test_learns_single_effects_and_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6000, 4))
    y = ((x[:, 0] > 0.5) | (x[:, 1] * x[:, 2] > 0.3)).astype(float)
    model = AdditiveModel.fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.93
    assert (1, 2) in [(i, j) for i, j, _ in model.pairs]
    assert AdditiveModel.fit(x[:0], y[:0]).score(x[:2]) == pytest.approx([0.5, 0.5])


def test_scores_held_out_texts_well_and_every_row(spark):
    rng = random.Random(8)
    good = lambda: " ".join(f"word{rng.randrange(9999)}" for _ in range(rng.randint(20, 80)))
    junk = [lambda: good().upper(), lambda: good().replace(" ", " ### "), lambda: "same words again " * 20]
    rows = [(i, good() if i % 3 else rng.choice(junk)(), "own", 7) for i in range(900)]
    docs = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(found) == 902 and all(0 <= r.score <= 1 for r in found.values())
    tested = [r for r in found.values() if r.held_out and r.doc_id < 900]
    assert len(tested) > 200
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in tested]) > 0.97


def test_no_labels_and_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "a", None, None)], SCHEMA)
    assert [r.score for r in score_quality(docs, none).collect()] == [0.5]
    assert score_quality(docs.limit(0), none).collect() == []
