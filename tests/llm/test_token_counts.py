import os
from concurrent.futures import ThreadPoolExecutor

from tokenizers import Tokenizer

from cohortlens.llm.token_counts import TokenTotals, changes, count_tokens
from cohortlens.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens int, tokens string"


def rows_of(df):
    return {(r.source, r.lang): (r.texts, r.tokens) for r in df.collect()}


def test_totals_follow_inserts_deletes_revisions_and_repeats(spark, tmp_path):
    size = lambda text: len(Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids)
    texts = [(1, "one text", "en", "a"), (2, "zwei Wörter", "de", "a"), (3, "three more words", "en", None),
             (4, None, None, "b"), (5, "", "en", "b"), (5, "", "en", "b")]
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], SCHEMA)
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().collect() == []
    counted = count_tokens(docs)
    assert totals.commit("first", changes(None, counted))
    expected = {("a", "en"): (1, size("one text")), ("a", "de"): (1, size("zwei Wörter")),
                (None, "en"): (1, size("three more words")), ("b", None): (1, 0), ("b", "en"): (2, 0)}
    assert rows_of(totals.totals()) == expected
    assert not totals.commit("first", changes(None, counted))

    new = spark.createDataFrame([(1, "one longer text now", "en", "a", 1, "x"), (9, "hello", "en", "c", 1, "x")], SCHEMA)
    assert totals.commit("second", changes(counted.where("doc_id in (1, 2)"), count_tokens(new)))
    expected |= {("a", "en"): (1, size("one longer text now")), ("c", "en"): (1, size("hello"))}
    del expected["a", "de"]
    assert rows_of(totals.totals()) == expected


def test_an_unfinished_or_doubled_attempt_does_not_count(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    one = spark.createDataFrame([("a", "en", "t", 1, 5)], "source string, lang string, tokenizer string, texts long, tokens long")
    totals.commit("x", one)
    lost = spark.createDataFrame([("a", "en", "t", 1, 5, "zz-lost")],
                                 "source string, lang string, tokenizer string, texts long, tokens long, attempt string")
    lost.write.mode("append").parquet(str(tmp_path / "totals/deltas"))
    assert rows_of(totals.totals()) == {("a", "en"): (1, 5)}
    spark.createDataFrame([("x", "zz-lost")], "batch string, attempt string").write.mode("append").parquet(str(tmp_path / "totals/commits"))
    assert rows_of(totals.totals()) == {("a", "en"): (1, 5)}


def test_commits_at_once_all_count(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    one = spark.createDataFrame([("a", "en", "t", 1, 5)], "source string, lang string, tokenizer string, texts long, tokens long")
    with ThreadPoolExecutor(4) as pool:
        assert all(pool.map(lambda i: totals.commit(str(i), one), range(8)))
    assert rows_of(totals.totals()) == {("a", "en"): (8, 40)}


def test_a_changed_tokenizer_file_is_another_version(spark, tmp_path):
    changed = tmp_path / os.path.basename(default_tokenizer())
    with open(default_tokenizer()) as file:
        changed.write_text(file.read() + "\n")
    docs = spark.createDataFrame([(1, "one text", "en", "a", 1, "x")], SCHEMA)
    versions = {count_tokens(docs, path).first()["tokenizer"] for path in (default_tokenizer(), str(changed))}
    assert len(versions) == 2 and {v.split("@")[0] for v in versions} == {changed.name}
