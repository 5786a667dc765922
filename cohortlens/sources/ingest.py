"""Validation of delivered rows into clean typed tables, with a quarantine.

Deliveries repeat rows: a re-delivered row carries the same row_id and identical content,
so it counts once. Validity checks never depend on other rows, so they run before the copies
are collapsed, and every operator filters to the rows it needs before the one shuffle on
row_id that collapses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import first_failing, parse_decimal_text, parse_timestamp_text

CHART_COLUMNS = ["row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime", "valuenum"]
LAB_COLUMNS = ["row_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum"]
DIAGNOSIS_COLUMNS = ["row_id", "subject_id", "hadm_id", "seq_num", "icd9_code"]

CHART_REASONS = ("missing_time", "missing_value", "nan_value")
LAB_REASONS = ("missing_item", "bad_time", "bad_value")
DIAGNOSIS_REASONS = ("missing_code",)


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per row_id. Rows sharing a row_id are identical copies, so a DISTINCT over
    any projection that keeps row_id leaves exactly one per row_id. It plans as a hash
    aggregate on the projected columns (partially applied before the shuffle), where keeping
    "any one row per row_id" would need a sort-based aggregate."""
    return df.distinct()


#: How many rows a task gets where tables of any size are grouped by keys that hardly repeat.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows``, about ``n_rows`` of them, dealt out by ``keys`` so that a task's share stays the same however large
    the table is. Grouping by these and further columns then needs no other shuffle."""
    if n_rows <= ROWS_PER_TASK:
        return rows
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK)), *keys)


# Bedside readings -------------------------------------------------------------------------

def chart_reason() -> Column:
    return first_failing([
        (F.col("charttime").isNotNull(), "missing_time"),
        (F.col("valuenum").isNotNull(), "missing_value"),
        (~F.isnan("valuenum"), "nan_value"),
    ])


def chart_valid(chartevents: DataFrame) -> Column:
    return F.col("charttime").isNotNull() & F.col("valuenum").isNotNull() & ~F.isnan("valuenum")


def valid_chart_rows(chartevents: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid readings with copies not yet collapsed: enough for min, max and existence."""
    return chartevents.where(chart_valid(chartevents)).select(*CHART_COLUMNS, *extra)


def chart_readings(chartevents: DataFrame) -> DataFrame:
    """Validated readings, one row per row_id."""
    return collapse_copies(valid_chart_rows(chartevents))


def chart_quarantine(chartevents: DataFrame) -> DataFrame:
    """Rejected readings, one row per row_id, with the first failing check."""
    return collapse_copies(
        chartevents.select("row_id", "subject_id", chart_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Lab results ------------------------------------------------------------------------------

def typed_lab_rows(labevents: DataFrame) -> DataFrame:
    """Lab rows with parsed time and number and the first failing check, copies kept."""
    return labevents.select(
        "row_id", "subject_id", "hadm_id", "itemid",
        parse_timestamp_text("charttime").alias("charttime"),
        parse_decimal_text("valuenum").alias("valuenum"),
    ).withColumn("reason", first_failing([
        (F.col("itemid").isNotNull(), "missing_item"),
        (F.col("charttime").isNotNull(), "bad_time"),
        (F.col("valuenum").isNotNull(), "bad_value"),
    ]))


def valid_lab_rows(labevents: DataFrame) -> DataFrame:
    return typed_lab_rows(labevents).where(F.col("reason").isNull()).select(*LAB_COLUMNS)


def lab_results(labevents: DataFrame) -> DataFrame:
    """Parsed, validated lab results, one row per row_id."""
    return collapse_copies(valid_lab_rows(labevents))


def lab_quarantine(labevents: DataFrame) -> DataFrame:
    return collapse_copies(
        typed_lab_rows(labevents).where(F.col("reason").isNotNull())
        .select("row_id", "subject_id", "reason")
    )


# Diagnoses --------------------------------------------------------------------------------

def diagnosis_valid() -> Column:
    return F.col("icd9_code").isNotNull() & (F.col("icd9_code") != "")


def diagnoses(diagnoses_icd: DataFrame) -> DataFrame:
    """Diagnoses with a code, kept exactly as stored (text, case and spaces unchanged).

    Diagnosis row ids are unique as delivered, so no collapsing shuffle is needed."""
    return diagnoses_icd.where(diagnosis_valid()).select(*DIAGNOSIS_COLUMNS)


def diagnosis_quarantine(diagnoses_icd: DataFrame) -> DataFrame:
    return diagnoses_icd.where(~F.coalesce(diagnosis_valid(), F.lit(False))).select(
        "row_id", "subject_id", F.lit("missing_code").alias("reason"))
