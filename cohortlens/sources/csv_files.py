"""Readers for the study's text inputs: header CSV tables, headerless measurement and
diagnosis files, and one-code-per-line lists. Every cell is read as text first and
converted with checks, so malformed rows are dropped (or raise with ``strict``) instead of
failing the job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import parse_decimal_text, parse_timestamp_text, strip_whitespace


def table_name_for(path: str) -> str:
    """The last run of word characters before an optional '.csv' ending, or the path
    itself: 'a/LAB.csv' gives 'LAB', 'my-file.csv' gives 'file', 'x.csv.gz' gives 'gz'."""
    found = re.findall(r"(\w+)(?:\.csv)?$", path)
    return found[-1] if found else path


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header line as text columns, every cell as stored. Only if a quoted cell holds a
    line break must whole files be read by one task each; a first scan by lines tells."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = bool(spark.read.text(path).where(quotes % 2 == 1).take(1))
    return spark.read.options(header=True, multiLine=broken, escape='"').csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """``read_cells``, registered as a temporary view under ``name`` (by default the name taken from
    the path)."""
    df = read_cells(spark, path)
    df.createOrReplaceTempView(name or table_name_for(path))
    return df


def open_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every CSV of a folder as a table for SQL, named after its path. Hidden files don't count."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    paths = sorted(f.getPath().toString() for f in found if f.getPath().getName()[0] not in "._")
    names = [table_name_for(p) for p in paths]
    if len(set(names)) < len(names):
        raise ValueError(f"{folder} has several files for one table: {', '.join(names)}")
    return {name: read_csv_table(spark, p, name) for name, p in zip(names, paths)}


def _check_strict(df: DataFrame, bad, what: str) -> None:
    n_bad = df.where(bad).limit(1).count()
    if n_bad:
        raise ValueError(f"malformed {what} rows in input")


def read_measurements(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Headerless ``patient,item,time,value`` lines (extra columns ignored) as typed rows:
    patient_id, item_id (text), ts (zone-free), value. Rows whose time or value is missing,
    unparsable or NaN are dropped, or raise when ``strict``."""
    raw = spark.read.schema("c0 string, c1 string, c2 string, c3 string") \
        .option("header", False).option("mode", "PERMISSIVE").csv(path)
    typed = raw.select(strip_whitespace("c0").alias("patient_id"),
                       strip_whitespace("c1").alias("item_id"),
                       parse_timestamp_text("c2").alias("ts"),
                       parse_decimal_text("c3").alias("value"))
    bad = (F.col("ts").isNull() | F.col("value").isNull() | F.col("patient_id").isNull()
           | F.col("item_id").isNull())
    if strict:
        _check_strict(typed, bad, "measurement")
    return typed.where(~bad)


def read_diagnosis_codes(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``patient,code`` lines; codes stay text ('042' is not a number)."""
    raw = spark.read.schema("patient_id string, code string").option("header", False).csv(path)
    return raw.where(F.col("code").isNotNull() & (F.col("code") != "") & F.col("patient_id").isNotNull())


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """One code per line (CRLF or LF, blank lines skipped) as distinct item_id text."""
    raw = spark.read.text(path)
    return (raw.select(strip_whitespace("value").alias("item_id"))
            .where(F.col("item_id") != "").distinct())


def extract_measurements(spark: SparkSession, view: str, require_item_and_time: bool,
                         strict: bool = False) -> DataFrame:
    """Typed (patient_id, item_id, ts, value) rows from a raw header table registered as
    ``view`` with SUBJECT_ID, ITEMID, CHARTTIME and VALUENUM text columns. Rows need a
    non-empty VALUENUM; lab extracts (``require_item_and_time``) also need ITEMID and
    CHARTTIME. Rows whose time or value does not parse are dropped (or raise when strict)."""
    where = "VALUENUM IS NOT NULL AND VALUENUM <> ''"
    if require_item_and_time:
        where += " AND CHARTTIME IS NOT NULL AND CHARTTIME <> '' AND ITEMID IS NOT NULL AND ITEMID <> ''"
    raw = spark.sql(f"SELECT SUBJECT_ID, ITEMID, CHARTTIME, VALUENUM FROM `{view}` WHERE {where}")
    typed = raw.select(F.col("SUBJECT_ID").alias("patient_id"), F.col("ITEMID").alias("item_id"),
                       parse_timestamp_text("CHARTTIME").alias("ts"),
                       parse_decimal_text("VALUENUM").alias("value"))
    bad = F.col("ts").isNull() | F.col("value").isNull()
    if strict:
        _check_strict(typed, bad, "measurement")
    return typed.where(~bad)


def extract_diagnoses(spark: SparkSession, view: str) -> DataFrame:
    """(patient_id, code) from a raw header table with SUBJECT_ID and ICD9_CODE text columns,
    where the code is non-empty; codes stay text."""
    return spark.sql(f"SELECT SUBJECT_ID AS patient_id, ICD9_CODE AS code FROM `{view}` "
                     "WHERE ICD9_CODE IS NOT NULL AND ICD9_CODE <> ''")
