import random

from pyspark.sql import functions as F

from cohortlens.llm.line_dedup import drop_repeated_lines, remove_repeated_lines, within_edits

SCHEMA = "doc_id long, text string, removed string, n_chars long"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, line, edits):
    chars = list(line)
    for _ in range(edits):
        i = rng.randrange(len(chars) + 1)
        chars[i:i + rng.choice([0, 1])] = rng.choice(["", "x", "é", "7"])
    return "".join(chars)


def test_edit_distance_equals_the_full_table(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(600):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(0, 30)))
        pairs.append((a, changed(rng, a, rng.randint(0, 5))))
    df = spark.createDataFrame(pairs, "a string, b string")
    chars = lambda c: F.when(F.col(c) == "", F.array().cast("array<string>")).otherwise(F.split(c, ""))
    df = df.withColumns({"ca": chars("a"), "cb": chars("b")})
    for k in (0, 1, 2, 4):
        for r in df.select("a", "b", within_edits("ca", "cb", k).alias("near")).collect():
            assert r.near == (distance(r.a, r.b) <= k), (r.a, r.b, k)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcdefgh  ") for _ in range(rng.randint(8, 40))) for _ in range(25)]
    docs = []
    for i in range(50):
        lines = [changed(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3, 4])) for _ in range(rng.randint(0, 6))]
        docs.append((i, "\n".join(lines), "own", 5))
    docs += [(60, "ab\n--\n\nab c", "own", 5), (61, "ab\n--\n\nab d\nab c", "own", 5)]
    docs += [(90, None, None, None), (91, "", "a", 0), (92, "\n\n", "a", 2), (93, "z" * 100_000 + "\n" + "z" * 99_999, "b", 1)]
    found = remove_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(4), 2, 12).collect()
    earlier, seen, expected = [], set(), {}
    for doc_id, text, _, _ in docs[:-1]:
        kept = []
        for line in (text or "").split("\n"):
            copied = line in seen and any(c.isalnum() for c in line)
            if not copied and (len(line) < 12 or all(abs(len(line) - len(e)) > 2 or distance(line, e) > 2 for e in earlier)):
                kept.append(line)
            seen.add(line)
            if len(line) >= 12:
                earlier.append(line)
        expected[doc_id] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in found if r.doc_id != 93} == expected
    assert {r.doc_id: r.text for r in found}[93] == "z" * 100_000
    assert {r.removed for r in found} == {"own", None, "a", "b"}


def test_texts_without_a_line_left_go(spark):
    line = "This line is long enough to count."
    rows = [(1, f"{line}\nand more", "x", 43), (2, line, "x", 34), (3, f"{line}\n \n", "x", 36),
            (4, f"new\n{line.replace('T', 't')}", "x", 38), (5, None, "x", None), (6, "", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], (4, "new", "x", 3), rows[4], rows[5]]


def test_nothing_is_left_of_a_full_copy(spark):
    text = "A heading\n\nThis line is long enough to count.\n***\nAll rights reserved."
    docs = spark.createDataFrame([(1, text, "x", len(text)), (2, text, "x", len(text)), (3, "***", "x", 3)], SCHEMA)
    assert sorted(r.doc_id for r in drop_repeated_lines(docs).collect()) == [1, 3]
    removed = remove_repeated_lines(docs).where("doc_id = 2").first()
    assert (removed.text, removed.n_lines, removed.n_removed) == ("\n***", 5, 3)


def test_own_counts_stay(spark):
    rows = [(1, "A line that comes twice here.\nmore", 777, "x"), (2, "A line that comes twice here.\nother", 778, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, n_removed string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == [rows[0], (2, "other", 778, "y")]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
