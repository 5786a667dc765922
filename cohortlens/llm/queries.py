"""The corpus operators applied to the tables of a folder: each function takes a SparkSession
and the folder that holds ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (decontamination, filter_audit, importance, line_dedup, near_duplicates, packing,
                            quality_model, quality_rules, repeated_spans, secret_scan, sharding, token_counts, warc)
from cohortlens.storage import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it, with cutoffs that
    reject at most 2% of the good texts of a language."""
    return quality_rules.judge_texts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def documents_without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier."""
    return repeated_spans.remove_repeated_spans(_table(spark, tables_dir, "documents"), keep_text=False).drop("kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they hit."""
    found = decontamination.search(decontamination.build_index(_table(spark, tables_dir, "documents")),
                                   _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", decontamination.n_hit().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "items", "near_items", "hits")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines taken out that repeat an earlier line or are within two
    edits of one."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts and tokens by source, language and tokenizer, from new totals to which all
    documents are committed as one batch."""
    totals = token_counts.TokenTotals(spark, scratch_path(spark, "token-totals"))
    counted = token_counts.count_tokens(_table(spark, tables_dir, "documents"))
    totals.commit("documents", token_counts.changes(None, counted))
    return totals.totals()


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from a model fitted on the labelled ones."""
    return quality_model.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), keep_ids=False)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal size that keep copies together."""
    return sharding.shard_texts(_table(spark, tables_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives, and what the archives say about each."""
    return warc.archive_and_list(_table(spark, tables_dir, "pages"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters takes out of every language, for all orders of the filters."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's wording, and the tenth that is drawn by it."""
    return importance.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each pattern every document holds, and where all of its secrets are."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secret_scan.find_secrets(_table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
