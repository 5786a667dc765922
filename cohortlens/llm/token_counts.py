"""Token totals by source, language and tokenizer, kept current by signed changes.

A batch of inserted, deleted and revised texts is added up to one signed row per group, so a
commit costs as much as the batch, not as the corpus. Committing a batch twice changes
nothing: every attempt writes rows under a name of its own, one small row then says which
attempt made the batch, and only the first attempt so named counts. An attempt that was lost
half-way is never named.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tokens import default_tokenizer, token_ids

GROUP = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, texts long, tokens long, attempt string"
_COMMITS = "batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) of each row of ``docs``, with the file's
    name and a digest of its content as the tokenizer's version. A null text has no tokens."""
    path = tokenizer or default_tokenizer()
    with open(path, "rb") as file:
        version = f"{os.path.basename(path)}@{hashlib.file_digest(file, 'sha256').hexdigest()[:12]}"

    def run(batches):
        for batch in batches:
            counts = [len(ids) for ids in token_ids(batch.column("text"), path)]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(counts, pa.int64())],
                                             [*rest.schema.names, "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                          F.col("lang").cast("string").alias("lang"), "text").mapInArrow(
        run, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed changes (source, lang, tokenizer, texts, tokens) from counts as ``count_tokens``
    gives them: ``before`` holds deleted texts and the old counts of revised ones, ``after``
    inserted texts and the new counts. A text that moves to another source is in both."""
    parts = [counts.select(*GROUP, F.lit(sign).cast("long").alias("texts"), (F.col("n_tokens") * sign).alias("tokens"))
             for counts, sign in ((before, -1), (after, 1)) if counts is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


class TokenTotals:
    """Totals stored in the folder ``path``, which must be shared by the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commit(self, batch: str, signed: DataFrame) -> bool:
        """Add a batch of ``changes``; False, and nothing happens, if it was committed before. Every
        attempt has folders of its own, so several can run at once; of attempts at one batch the
        one that began first counts."""
        if self._read("commits", _COMMITS).where(F.col("batch") == batch).limit(1).count():
            return False
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        signed.groupBy(*GROUP).agg(F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens")) \
            .withColumn("attempt", F.lit(attempt)).write.parquet(f"{self.path}/deltas/{attempt}")
        self.spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1) \
            .write.parquet(f"{self.path}/commits/{attempt}")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, texts, tokens) of all committed batches; null is a group
        of its own, and groups without texts and tokens are left out."""
        counted = self._read("commits", _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return self._read("deltas", _DELTAS).join(counted.select("attempt"), "attempt").groupBy(*GROUP).agg(
            F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens")).where("texts <> 0 or tokens <> 0")
