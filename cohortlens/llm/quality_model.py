"""A quality classifier that can be read: a generalised additive model with interactions.

A text's score is a sum of look-ups: one table per measure, by the measure's bin, and a few
tables for pairs of measures. The tables are learned by cyclic boosting: measure after
measure, round after round, a tree of at most three leaves over the bins is fitted to what
the sum still gets wrong, and a small part of it is added to the measure's table.

Measures are built-in expressions over whole texts. Fitting takes a bounded sample of the
labelled texts; scoring adds bins for all texts, batch by batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_measures import measure_texts, share
from cohortlens.storage import materialize

#: The most labelled texts that a model is fitted on; of more, a sample by doc_id is taken.
MAX_FIT_ROWS = 100_000


def features() -> dict[str, Column]:
    """What the model sees of a text."""
    return {
        "log_words": F.log1p("n_words"), "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "n_words"), "marks": share("n_marks", "n_words"),
        "capitals": share("n_capitals", "word_chars"), "digits": share("n_digits", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_runs": share("n_repeat_words", "n_words"),
        "different_words": share("n_different_words", "n_words"), "words_per_line": share("n_words", "n_lines"),
    }


def _leaf_values(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The value of each bin under the best two cuts, found one after the other."""
    cuts = [0, len(gradient)]
    for _ in range(2):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            if b - a < 2:
                continue
            gain = (g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1))
            best = max(best, (float(gain.max()), a + 1 + int(gain.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    sums = [_leaf_values(gradient[a:b].sum(), weight[a:b].sum()) for a, b in zip(cuts, cuts[1:])]
    return np.repeat(sums, np.diff(cuts))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the cells' values of the best cut across both of a pair's measures."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda s: (s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1],
                       s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1])
    if min(g.shape) < 2:
        return 0.0, np.zeros(g.shape)
    gain = sum(a ** 2 / (b + 1) for a, b in zip(parts(g), parts(w)))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = np.zeros(g.shape)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            values[rows, columns] = _leaf_values(gradient[rows, columns].sum(), weight[rows, columns].sum())
    return float(gain.max()), values


@dataclass
class AdditiveModel:
    """Bin edges and a table per feature; pairs as (feature, feature, table) over coarser bins."""

    start: float = 0.0
    edges: list = field(default_factory=list)
    coarse: list = field(default_factory=list)
    tables: list = field(default_factory=list)
    pairs: list = field(default_factory=list)

    @staticmethod
    def _bins(x: np.ndarray, edges: list) -> list:
        return [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(edges)]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 100, rate: float = 0.15,
            n_pairs: int = 5) -> AdditiveModel:
        """``y`` is 0 or 1. Without rows of both classes every score is the share of 1."""
        share_good = (y.sum() + 0.5) / (len(y) + 1)
        model = cls(float(np.log(share_good / (1 - share_good))))
        if len(np.unique(y)) < 2:
            return model
        quantiles = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n, method="higher")) for c in x.T]
        model.edges, model.coarse = quantiles(bins), quantiles(8)
        single, double = cls._bins(x, model.edges), cls._bins(x, model.coarse)
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        total = np.full(len(y), model.start)

        def missing():
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for table, own in zip(model.tables, single):
                error, weight = missing()
                step = rate * _shallow_tree(np.bincount(own, error, len(table)), np.bincount(own, weight, len(table)))
                table += step
                total += step[own]

        def cells(i, j, values):
            shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
            return np.bincount(double[i] * shape[1] + double[j], values, shape[0] * shape[1]).reshape(shape)

        error, weight = missing()
        gains = {(i, j): _quadrants(cells(i, j, error), cells(i, j, weight))[0] for i, j in combinations(range(x.shape[1]), 2)}
        chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
        model.pairs = [(i, j, np.zeros((len(model.coarse[i]) + 1, len(model.coarse[j]) + 1))) for i, j in chosen]
        for _ in range(rounds // 2):
            for i, j, table in model.pairs:
                error, weight = missing()
                step = rate * _quadrants(cells(i, j, error), cells(i, j, weight))[1]
                table += step
                total += step[double[i], double[j]]
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        total = np.full(len(x), self.start)
        for table, own in zip(self.tables, self._bins(x, self.edges)):
            total += table[own]
        double = self._bins(x, self.coarse)
        for i, j, table in self.pairs:
            total += table[double[i], double[j]]
        return 1 / (1 + np.exp(-total))


def held_out(doc_id: str) -> Column:
    """Whether a text is kept out of fitting: a third of all, by its doc_id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def score_quality(docs: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id`` and ``text``; null counts as empty):
    doc_id, held_out, score (the probability of good quality) and predicted (1 from 0.5 on).

    ``labels`` has doc_id and quality, 1 for good and 0 for bad; other values and nulls don't
    count. The model is fitted on labelled texts that aren't held out, on a sample of about
    ``max_fit_rows`` if there are more, and sees nothing but measures of the text.
    """
    names = list(features())
    measured = materialize(measure_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
                           .select("doc_id", *[c.cast("double").alias(n) for n, c in features().items()]), "features")
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality") \
        .where(~held_out("doc_id"))
    wanted = max_fit_rows / max(1, known.count())
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(wanted * 1_000_000))
    rows = measured.join(sample, "doc_id").select("quality", *names).toPandas()
    model = AdditiveModel.fit(rows[names].to_numpy(float), rows["quality"].to_numpy(float))

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
