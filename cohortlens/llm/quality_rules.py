"""Quality rules whose cutoffs are chosen with a guarantee.

A rule rejects a text when one of its measures is above a cutoff. Cutoffs tighten together
through a fixed series of levels, from mild to strict. On texts that are labelled good, the
share that a level rejects is tested with exact binomial probabilities: a level passes only
if so few good texts are rejected that a true share above ``max_rejected`` is ruled out. In
each stratum the levels are tested from the mildest on and the first failure ends the series,
which needs no correction for the number of levels; for the number of strata the error is
divided by it. So with probability 1 - ``error``, in no stratum does the chosen level reject
more than ``max_rejected`` of the good texts. A stratum with too few labels gets no cutoffs.

Everything here is a DataFrame expression; the measured texts are written once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.text_measures import MEASURES, measure_texts, share
from cohortlens.storage import materialize

LEVELS = 20


def _rules() -> dict[str, tuple[Column, float, float]]:
    """What each rule measures, with its mildest and its strictest cutoff."""
    return {
        "symbols per word": (share("n_symbols", "n_words"), 2.0, 0.1),
        "exclamation and question marks per word": (share("n_marks", "n_words"), 2.0, 0.2),
        "capitals per character": (share("n_capitals", "word_chars"), 0.9, 0.2),
        "digits per character": (share("n_digits", "word_chars"), 0.9, 0.3),
        "lines equal to an earlier one": (share("n_dup_lines", "n_lines"), 0.95, 0.4),
        "words seen before": (1 - share("n_different_words", "n_words"), 0.98, 0.6),
        "characters per word": (share("word_chars", "n_words"), 100.0, 20.0),
    }


def _first_rejecting_level() -> Column:
    """The mildest level at which a rule rejects the text; ``LEVELS`` + 1 if none does."""
    found = []
    for value, mild, strict in _rules().values():
        way = F.greatest((F.lit(mild) - value) / (mild - strict) * (LEVELS - 1), F.lit(-0.5))
        found.append(F.when(value > strict, F.floor(way).cast("int") + 2))
    return F.least(*found, F.lit(LEVELS + 1))


def _log_factorial(n: Column) -> Column:
    """By Stirling's series, from the table below 10 on."""
    n = n.cast("double")
    series = ((n + 0.5) * F.log(n) - n + 0.5 * math.log(2 * math.pi) + 1 / (12 * n)
              - 1 / (360 * n * n * n) + 1 / (1260 * F.pow(n, F.lit(5))))
    small = F.array(*[F.lit(math.lgamma(i + 1)) for i in range(10)])
    return F.when(n < 10, F.get(small, n.cast("int"))).otherwise(series)


def binomial_tail(k: str, n: str, p: float) -> Column:
    """The probability of at most ``k`` successes in ``n`` trials of probability ``p``. Above
    the mean, where no test here can pass, it is given as 1."""
    top = (_log_factorial(F.col(n)) - _log_factorial(F.col(k)) - _log_factorial(F.col(n) - F.col(k))
           + F.col(k) * math.log(p) + (F.col(n) - F.col(k)) * math.log(1 - p))
    # Terms shrink from k down; beyond this many deviations they are below rounding.
    terms = F.least(F.col(k), F.ceil(40 * F.sqrt(F.col(n) * p * (1 - p)) + 50)).cast("int")
    start = F.struct(F.exp(top).alias("term"), F.exp(top).alias("total"))

    def add(state: Column, i: Column) -> Column:
        j = F.col(k) - i  # the successes of the term before
        term = state["term"] * (j + 1) / (F.col(n) - j) * ((1 - p) / p)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    summed = F.aggregate(F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>")),
                         start, add, lambda s: s["total"])
    return F.when(F.col(k) > F.col(n) * p, F.lit(1.0)).otherwise(summed)


def choose_levels(labelled: DataFrame, max_rejected: float, error: float) -> DataFrame:
    """(stratum, level): the strictest level that passes, from rows (stratum, good, first
    rejecting level ``rejected_at``). Strata without one are left out."""
    good = labelled.where("good").groupBy("stratum", "rejected_at").count()
    strata = good.groupBy("stratum").agg(F.sum("count").alias("n"))
    tested = strata.select("stratum", "n", F.count("*").over(Window.partitionBy(F.lit(1))).alias("strata"),
                           F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("level"))
    rejected = tested.join(good.select(F.col("stratum").alias("own"), "rejected_at", "count"),
                           F.col("stratum").eqNullSafe(F.col("own")) & (F.col("rejected_at") <= F.col("level")), "left") \
        .groupBy("stratum", "n", "strata", "level").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("k"))
    failed = binomial_tail("k", "n", max_rejected) > error / F.col("strata")
    return rejected.withColumn("failed", failed).groupBy("stratum").agg(
        (F.coalesce(F.min(F.when(F.col("failed"), F.col("level"))), F.lit(LEVELS + 1)) - 1).alias("level")) \
        .where("level > 0")


def judge_texts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.02,
                error: float = 0.05) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text`` and ``stratum``): doc_id, the
    measures, base_failed, rejected_at (the mildest rejecting level, 21 if none), level (the
    one chosen for its stratum, 0 if none) and kept.

    base_failed is true for fewer than 10 words, or if more than a fifth of the words lie in
    repeated runs. ``labels`` has doc_id and quality (1: good); rows with a null in either
    don't count. Only labelled texts that pass the base rules count as holdouts. A null
    stratum is a stratum of its own. A null or empty text has no words, so it isn't kept.
    """
    measured = measure_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                         F.col(stratum).cast("string").alias("stratum"), "text"))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = materialize(measured.withColumns({"base_failed": base, "rejected_at": _first_rejecting_level()}),
                           "measured")
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    holdout = measured.where("not base_failed").join(good, "doc_id").withColumn("good", F.lit(True))
    levels = materialize(choose_levels(holdout, max_rejected, error), "levels")
    judged = measured.join(levels.withColumnRenamed("stratum", "own"), F.col("stratum").eqNullSafe(F.col("own")), "left")
    level = F.coalesce("level", F.lit(0))
    return judged.select("doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & (F.col("rejected_at") > level))
                         .alias("kept"), "rejected_at", level.alias("level"))


def keep_good_texts(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the texts that the rules reject. Columns are unchanged; a row with a
    null doc_id stays."""
    rejected = materialize(judge_texts(docs, labels, **options).where("not kept")
                           .select(F.col("doc_id").alias("rejected_id")), "rejected")
    return docs.join(rejected, docs["doc_id"] == rejected["rejected_id"], "left_anti")
