"""The six source tables of a study, read from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("chartevents", "labevents", "diagnoses_icd", "d_items", "allow_lists", "dx_rules")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class ClinicalTables:
    """Bedside readings, lab results as text, coded diagnoses, and three code tables.

    Tables come from a folder (read on first use) or are given as DataFrames."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables {sorted(unknown)}")
        self.spark = spark
        self.base_dir = base_dir
        self._frames = dict(frames)

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "ClinicalTables":
        return cls(spark, base_dir)

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise ValueError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "ClinicalTables":
        merged = {n: self._frames[n] for n in self._frames}
        merged.update(frames)
        return ClinicalTables(self.spark, self.base_dir, **merged)

    chartevents = property(lambda self: self._get("chartevents"))
    labevents = property(lambda self: self._get("labevents"))
    diagnoses_icd = property(lambda self: self._get("diagnoses_icd"))
    d_items = property(lambda self: self._get("d_items"))
    allow_lists = property(lambda self: self._get("allow_lists"))
    dx_rules = property(lambda self: self._get("dx_rules"))
