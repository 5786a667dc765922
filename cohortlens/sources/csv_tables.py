"""A study's source tables read from CSV files: either narrow files without a header line, or a
hospital's full exports. Every cell is read as text; what does not parse becomes null, and the
study's own validation then drops the row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import parse_decimal_text, parse_timestamp_text, strip_whitespace
from cohortlens.sources.csv_files import read_cells
from cohortlens.sources.tables import ClinicalTables

#: The columns that a study reads. Lab times and numbers stay text, as labs export them.
_COLUMNS = {
    "chartevents": {"row_id": "long", "subject_id": "long", "hadm_id": "long", "icustay_id": "long",
                    "itemid": "long", "charttime": "timestamp_ntz", "valuenum": "double"},
    "labevents": {"row_id": "long", "subject_id": "long", "hadm_id": "long", "itemid": "long",
                  "charttime": "string", "valuenum": "string"},
    "diagnoses_icd": {"row_id": "long", "subject_id": "long", "hadm_id": "long", "seq_num": "int",
                      "icd9_code": "string"},
}
_OPTIONAL = {"hadm_id", "icustay_id", "seq_num"}
#: The fields of a narrow file, by position.
_NARROW = {"chartevents": "subject_id string, itemid string, charttime string, valuenum string",
           "labevents": "subject_id string, itemid string, charttime string, valuenum string",
           "diagnoses_icd": "subject_id string, icd9_code string"}


def _number(text: Column) -> Column:
    endless = strip_whitespace(text).isin("Infinity", "-Infinity")
    return F.coalesce(parse_decimal_text(text), F.when(endless, strip_whitespace(text).try_cast("double")))


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "timestamp_ntz":
        return parse_timestamp_text(text)
    return _number(text) if kind == "double" else strip_whitespace(text).try_cast(kind)


def _source_rows(raw: DataFrame, table: str) -> DataFrame:
    """Text columns, found by name in any case, as rows of ``table`` that name a patient."""
    found = {name.strip().lower(): F.col(f"`{name}`") for name in raw.columns}
    columns = [(_typed(found[name], kind) if name in found else F.lit(None).cast(kind)).alias(name)
               for name, kind in _COLUMNS[table].items()]
    return raw.select(*columns).where(F.col("subject_id").isNotNull())


def read_narrow_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Lines without a header as rows of ``table``: patient, item, time and number, or patient and
    code. Further fields are ignored. Equal lines are separate rows."""
    raw = spark.read.schema(_NARROW[table]).option("escape", '"').csv(path)
    return _source_rows(raw, table).withColumn("row_id", F.monotonically_increasing_id())


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A full export with a header line as rows of ``table``. Order and case of the columns don't
    matter."""
    raw = read_cells(spark, path)
    missing = set(_COLUMNS[table]) - _OPTIONAL - {name.strip().lower() for name in raw.columns}
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return _source_rows(raw, table)


def _listed(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    return spark.read.text(path).select(F.lit(list_name).alias("list_name"), F.col("value").alias("line"))


def tables_from_narrow_files(spark: SparkSession, *, chart: str, labs: str, diagnoses: str, chart_list: str,
                             lab_list: str, d_items: DataFrame, dx_rules: DataFrame) -> ClinicalTables:
    """Source tables from three headerless CSV files and two files with one item id per line."""
    return ClinicalTables(
        spark, chartevents=read_narrow_file(spark, chart, "chartevents"),
        labevents=read_narrow_file(spark, labs, "labevents"),
        diagnoses_icd=read_narrow_file(spark, diagnoses, "diagnoses_icd"),
        allow_lists=_listed(spark, chart_list, "chart").unionByName(_listed(spark, lab_list, "lab")),
        d_items=d_items, dx_rules=dx_rules)


def tables_from_exports(spark: SparkSession, *, chart: str, labs: str, diagnoses: str, allow_lists: DataFrame,
                        d_items: DataFrame, dx_rules: DataFrame) -> ClinicalTables:
    """Source tables from three full CSV exports with header lines."""
    return ClinicalTables(
        spark, chartevents=read_export(spark, chart, "chartevents"), labevents=read_export(spark, labs, "labevents"),
        diagnoses_icd=read_export(spark, diagnoses, "diagnoses_icd"),
        allow_lists=allow_lists, d_items=d_items, dx_rules=dx_rules)
