"""Removing repeated lines, also where copies differ by a few characters.

Lines within ``max_edits`` edits of each other are found by a segment-partition join. A line
is cut into ``max_edits`` + 1 segments; of two such lines, one has a segment that the other
contains unchanged, near the same place. Every line puts its segments and the substrings that
can match a segment of a line at most ``max_edits`` shorter into one index, keyed by segment
number, the shorter line's length, and content. Keys with a single line are dropped by an
aggregate of a few numbers per key.

Lines that share a key are paired only if their pairs of neighbouring characters allow so few
edits, which costs one comparison of two numbers, so a crowd of lines with a common part makes
no crowd of pairs. A banded bit-parallel edit distance then decides.

Everything is a DataFrame expression. Lines are known by two 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.joins import small_enough
from cohortlens.storage import materialize

_LINE = ["line_1", "line_2"]
#: Matches what has a word: a letter or a digit.
_WORD = r"[\p{L}\p{N}]"


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line_no, line, length, line_1, line_2) of the lines that can count as repeated:
    those with a word and those of ``min_chars`` characters."""
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.withColumn("length", F.length("line")).where(
        (F.col("length") >= min_chars) | F.col("line").rlike(_WORD)).withColumns(
        {"line_1": F.xxhash64("line"), "line_2": F.xxhash64(F.lit(1), "line")})


def _keys(max_edits: int) -> Column:
    """(key, indexed) of a line's segments and of its substrings that may match a segment of
    a line that is up to ``max_edits`` shorter. Of two lines of equal length, the one whose
    substring lies further on finds the other."""
    parts, keys = max_edits + 1, []
    for shorter in range(max_edits + 1):
        other = F.col("length") - shorter
        for i in range(parts):
            start, end = F.floor(other * i / parts), F.floor(other * (i + 1) / parts)
            # With i segments changed before this one and the rest after it, it has moved by
            # no more than the edits on either side allow.
            for shift in range(max(-i, shorter - (max_edits - i)) if shorter else 0, min(i, shorter + max_edits - i) + 1):
                content = F.substr("line", (start + shift + 1).cast("int"), (end - start).cast("int"))
                keys.append(F.struct(F.xxhash64(other, F.lit(i), content).alias("key"),
                                     F.lit(shorter == 0 and shift == 0).alias("indexed")))
    return F.array(*keys)


def _neighbours(line: str) -> Column:
    """The line's pairs of neighbouring characters as 64 bits: a bit is set if an odd number
    of pairs fall on it. One edit changes at most four pairs."""
    chars = F.split(line, "")
    place = lambda c, i: F.pmod(F.xxhash64(c, F.get("chars", i + 1)), F.lit(64)).cast("int")
    bits = F.transform("chars", lambda c, i: F.call_function("shiftleft", F.lit(1).cast("long"), place(c, i)))
    return chars, F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def within_edits(a: str, b: str, max_edits: int) -> Column:
    """Whether two strings, given as columns of their characters, are within ``max_edits``
    edits (at most 30).

    Column by column of the distance table, only the ``2 * max_edits + 1`` rows around the
    diagonal are kept, as bits that say where the distance rises or falls by one from row to
    row. The distance itself is followed along the diagonal that ends in the last cell.
    """
    width = 2 * max_edits + 1
    mask = F.lit((1 << width) - 1).cast("long")
    flip = lambda x: x.bitwiseXOR(mask)
    zero = F.lit(0).cast("long")
    ahead = F.size(a) - F.size(b)

    def equal(c: Column, j: Column) -> Column:
        bits = [F.when(F.get(a, j + (i - max_edits)) == c, F.lit(1 << i).cast("long")).otherwise(zero)
                for i in range(width)]
        total = bits[0]
        for bit in bits[1:]:
            total = total + bit
        return F.struct(total.alias("same"), j.alias("column"))

    def step(state: Column, now: Column) -> Column:
        up, down, same = state["up"], state["down"], now["same"]
        diagonal = (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down).bitwiseAND(mask)
        bound = lambda d: F.struct(
            d.alias("kept"), down.bitwiseOR(flip(d.bitwiseOR(up))).alias("right"), d.bitwiseAND(up).alias("left"))
        move = lambda s: F.struct(
            s["left"].bitwiseOR(flip(F.shiftright(s["kept"], 1).bitwiseOR(s["right"]))).alias("up"),
            F.shiftright(s["kept"], 1).bitwiseAND(s["right"]).alias("down"),
            (state["distance"] + F.when(
                (now["column"] >= -ahead) & (F.call_function("shiftright", s["kept"], ahead + max_edits)
                                             .bitwiseAND(F.lit(1).cast("long")) == 0), 1).otherwise(0)).alias("distance"))
        return F.get(F.transform(F.transform(F.array(diagonal), bound), move), F.lit(0))

    start = F.struct(F.lit(((1 << width) - 1) ^ ((1 << max_edits) - 1)).cast("long").alias("up"), zero.alias("down"),
                     F.abs(ahead).alias("distance"))
    distance = F.aggregate(F.transform(b, equal), start, step, lambda s: s["distance"])
    return (F.abs(ahead) <= max_edits) & (distance <= max_edits)


def similar_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of different lines within ``max_edits`` edits: their hashes as (line_1, line_2,
    other_1, other_2), each pair once or in both orders."""
    keyed = lines.select(*_LINE, F.inline(_keys(max_edits)))
    shared = materialize(keyed.groupBy("key").agg(
        F.min("line_1").alias("least"), F.max("line_1").alias("most"), F.max("indexed").alias("indexed"))
        .where("indexed and least < most").select("key"), "shared-keys")
    members = materialize(keyed.join(small_enough(shared, "8"), "key").distinct(), "members")
    ids = materialize(members.select(*_LINE).distinct(), "member-lines")
    chars, neighbours = _neighbours("line")
    texts = materialize(lines.select(*_LINE, "line").join(small_enough(ids, "16"), _LINE).dropDuplicates(_LINE)
                        .select(*_LINE, chars.alias("chars")).withColumn("neighbours", neighbours), "member-texts")
    members = materialize(members.join(texts.select(*_LINE, F.size("chars").alias("length"), "neighbours"), _LINE), "members")
    other = members.where("indexed").select("key", *[F.col(c).alias(f"other_{c}") for c in (*_LINE, "length", "neighbours")])
    pairs = members.join(other, "key").where(
        (F.col("line_1") != F.col("other_line_1")) & (F.col("length") - F.col("other_length")).between(0, max_edits)
        & (F.bit_count(F.col("neighbours").bitwiseXOR(F.col("other_neighbours"))) <= 4 * max_edits)) \
        .select(*_LINE, F.col("other_line_1").alias("other_1"), F.col("other_line_2").alias("other_2")).distinct()
    text = texts.select(*_LINE, "chars")
    both = pairs.join(text, _LINE).join(text.toDF("other_1", "other_2", "other_chars"), ["other_1", "other_2"])
    return both.where(within_edits("chars", "other_chars", max_edits)).select(*_LINE, "other_1", "other_2")


def repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 25) -> DataFrame:
    """(doc_id, removed): the numbers, from 0 and in order, of the lines that an earlier line
    repeats; documents without one are left out. See ``remove_repeated_lines``."""
    min_chars = max(min_chars, max_edits + 1)
    lines = _lines(docs, min_chars)
    place = F.struct("doc_id", "line_no")
    firsts = materialize(lines.groupBy(*_LINE).agg(F.min(place).alias("first"), F.count("*").alias("times")), "first-lines")
    copies = lines.select(*_LINE, place.alias("place")).join(
        materialize(firsts.where("times > 1").select(*_LINE, "first"), "copied-lines"), _LINE) \
        .where("place > first").select("place.*")

    pairs = materialize(similar_lines(lines.where(F.col("length") >= min_chars), max_edits), "similar-lines")
    pairs = pairs.unionByName(pairs.toDF("other_1", "other_2", *_LINE)).distinct()
    near = pairs.join(firsts.select(*_LINE, "first"), _LINE).join(
        firsts.select(F.col("line_1").alias("other_1"), F.col("line_2").alias("other_2"), F.col("first").alias("other_first")),
        ["other_1", "other_2"]).where("first > other_first").select("first.*")
    return materialize(copies.unionByName(near).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("line_no")).alias("removed")), "repeated-lines")


def remove_repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 25) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the int columns n_lines and
    n_removed after its own columns (an own column of that name is replaced).

    Lines are what line feeds separate. A line is removed if an earlier one, in a document
    with a smaller doc_id or further up in the same one, is within ``max_edits`` edits of it.
    Of lines of fewer than ``min_chars`` characters, only exact copies are removed, since
    different short lines are often a few edits apart, and only if they have a letter or a
    digit: blank lines and rules structure a text. A null text stays null and has no lines; rows with equal doc_id count as one.
    """
    removed = small_enough(repeated_lines(docs, max_edits, min_chars), "8 + 4 * size(removed)").select(
        F.col("doc_id").alias("__repeated_in"), F.col("removed").alias("__repeated"))
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.select(*own).join(removed, F.col("doc_id") == F.col("__repeated_in"), "left")
    joined = joined.withColumn("__lines", F.when(F.col("__repeated").isNotNull(), F.split("text", "\n")))
    # The stretches between removed lines, one after the other.
    kept = F.flatten(F.transform(F.concat(F.array(F.lit(-1)), "__repeated"), lambda at, i: F.slice(
        "__lines", at + 2, F.coalesce(F.get("__repeated", i), F.size("__lines")) - at - 1)))
    text = F.when(F.col("__repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    line_feeds = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    return joined.select(*[text.alias(c) if c == "text" else c for c in own],
                         F.coalesce(line_feeds + 1, F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("__repeated"), F.lit(0)).alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with repeated lines taken out; a text of which no word is left goes. Columns
    are unchanged, with ``n_chars``, where there is one, counted anew for changed texts."""
    own = {c: f"__own_{c}" for c in ("n_lines", "n_removed") if c in docs.columns}
    cleaned = remove_repeated_lines(docs.withColumnsRenamed(own), **options)
    cleaned = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(_WORD))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cleaned.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
