"""Countable properties of a text, as built-in column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_marks", "n_digits", "n_different_words")


def measure_texts(docs: DataFrame, window: int = 5) -> DataFrame:
    """``docs`` with the long columns ``MEASURES`` in place of ``text``; other columns stay.

    - n_words, word_chars: words, and the characters in them.
    - n_symbols, n_marks, n_capitals, n_digits: characters of ``#*$%&|<>``, exclamation and
      question marks, capital letters, ASCII digits.
    - n_lines, n_dup_lines: lines with a word, and those equal to an earlier one.
    - n_repeat_words: words inside a run of ``window`` words that occurs twice or more in the
      text, its first occurrence included. Runs are compared by 64-bit hashes.
    - n_different_words.

    A null text counts as empty.
    """
    others = [c for c in docs.columns if c != "text"]
    named = {c: f"own_{i}" for i, c in enumerate(others)}  # so that no name can clash
    text = F.coalesce("text", F.lit(""))
    step = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in named.items()], text.alias("text"))
    kept = list(named.values())

    trimmed = F.btrim("text", F.lit(SPACE))
    count = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    step = step.select(
        *kept, F.when(trimmed != "", F.split(trimmed, _SPACES)).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"),
        count(r"[#*$%&|<>]+").alias("n_symbols"), count("[!?]+").alias("n_marks"),
        count(r"\p{Lu}+").alias("n_capitals"), count("[0-9]+").alias("n_digits"))
    kept += ["n_symbols", "n_marks", "n_capitals", "n_digits"]
    step = step.select(
        *kept, F.length(F.array_join("words", "")).alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    kept += ["word_chars", "n_lines", "n_dup_lines"]
    following = lambda i: [F.get("hashes", i + n) for n in range(1, window)]
    step = step.select(
        *kept, F.size("hashes").alias("n_words"), F.size(F.array_distinct("hashes")).alias("n_different_words"),
        F.when(F.size("hashes") >= window, F.slice(F.transform("hashes", lambda h, i: F.xxhash64(h, *following(i))),
                                                   F.lit(1), F.size("hashes") - (window - 1)))
        .otherwise(F.array().cast("array<bigint>")).alias("runs"))
    kept += ["n_words", "n_different_words"]
    # Most texts repeat no run, so only the others sort theirs.
    step = step.select(*kept, F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
        F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("place"))))).alias("runs"))
    step = step.select(*kept, F.sort_array(F.transform(F.filter(
        "runs", lambda r, i: (F.get("runs", i + 1)["run"] == r["run"])
        | ((i > 0) & (F.get("runs", F.greatest(i - 1, F.lit(0)))["run"] == r["run"]))),
        lambda r: r["place"])).alias("places"))
    covered = F.transform("places", lambda p, i: F.least(F.lit(window), F.coalesce(
        F.get("places", i + 1), p + window) - p))
    step = step.select(*kept, F.coalesce(F.aggregate(covered, F.lit(0), lambda n, c: n + c),
                                         F.lit(0)).alias("n_repeat_words"))
    return step.select(*[F.col(n).alias(c) for c, n in named.items()],
                       *[F.col(m).cast("long").alias(m) for m in MEASURES])


def share(part: str, whole: str) -> Column:
    """``part`` per ``whole``, 0 where there is none."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
