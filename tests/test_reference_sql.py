"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from cohortlens.plans import queries as q
from cohortlens.plans import study_sql as sql
from cohortlens.streaming import stream_sql

TABLES = ["chartevents", "labevents", "diagnoses_icd", "d_items", "allow_lists", "dx_rules"]

# query function name -> reference SQL constant
PAIRS = {
    "load_allow_lists": "LOAD_ALLOW_LISTS_SQL",
    "chart_allowed_readings": "CHART_ALLOWED_READINGS_SQL",
    "lab_allowed_results": "LAB_ALLOWED_RESULTS_SQL",
    "select_diagnoses": "SELECT_DIAGNOSES_SQL",
    "group_diagnoses": "GROUP_DIAGNOSES_SQL",
    "unmatched_diagnosis_codes": "UNMATCHED_DIAGNOSIS_CODES_SQL",
    "chart_concepts": "CHART_CONCEPTS_SQL",
    "chart_concepts_corrected": "CHART_CONCEPTS_CORRECTED_SQL",
    "lab_concepts": "LAB_CONCEPTS_SQL",
    "allow_list_audit": "ALLOW_LIST_AUDIT_SQL",
    "study_patients": "STUDY_PATIENTS_SQL",
    "patients_with_sepsis_code": "PATIENTS_WITH_SEPSIS_CODE_SQL",
    "case_patients": "CASE_PATIENTS_SQL",
    "case_patients_corrected": "CASE_PATIENTS_CORRECTED_SQL",
    "control_patients": "CONTROL_PATIENTS_SQL",
    "cohort_labels": "COHORT_LABELS_SQL",
    "cohort_labels_corrected": "COHORT_LABELS_CORRECTED_SQL",
    "first_low_pressure": "FIRST_LOW_PRESSURE_SQL",
    "index_times": "INDEX_TIMES_SQL",
    "index_times_corrected": "INDEX_TIMES_CORRECTED_SQL",
    "case_index_times": "CASE_INDEX_TIMES_SQL",
    "control_index_times": "CONTROL_INDEX_TIMES_SQL",
    "sepsis_patient_readings": "SEPSIS_PATIENT_READINGS_SQL",
    "sustained_low_episodes": "SUSTAINED_LOW_EPISODES_SQL",
    "episode_spans": "EPISODE_SPANS_SQL",
    "observation_window_readings": "OBSERVATION_WINDOW_READINGS_SQL",
    "window_lab_results": "WINDOW_LAB_RESULTS_SQL",
    "chart_means": "CHART_MEANS_SQL",
    "lab_means": "LAB_MEANS_SQL",
    "lab_means_corrected": "LAB_MEANS_CORRECTED_SQL",
    "diagnosis_counts": "DIAGNOSIS_COUNTS_SQL",
    "last_value_before_index": "LAST_VALUE_BEFORE_INDEX_SQL",
    "labeled_features": "LABELED_FEATURES_SQL",
    "labeled_features_corrected": "LABELED_FEATURES_CORRECTED_SQL",
    "feature_dictionary": "FEATURE_DICTIONARY_SQL",
    "feature_count": "FEATURE_COUNT_SQL",
    "encoded_features": "ENCODED_FEATURES_SQL",
    "ingest_chart_readings": "INGEST_CHART_READINGS_SQL",
    "ingest_lab_results": "INGEST_LAB_RESULTS_SQL",
    "ingest_diagnoses": "INGEST_DIAGNOSES_SQL",
    "export_feature_csv": "LABELED_FEATURES_CORRECTED_SQL",
    "reading_quality_report": "READING_QUALITY_REPORT_SQL",
    "late_arrival_summary": "LATE_ARRIVAL_SUMMARY_SQL",
    "hourly_vital_means": "HOURLY_VITAL_MEANS_SQL",
    "episodes_per_day": "EPISODES_PER_DAY_SQL",
    "concept_value_stats": "CONCEPT_VALUE_STATS_SQL",
    "feature_coverage": "FEATURE_COVERAGE_SQL",
    "cohort_summary": "COHORT_SUMMARY_SQL",
    "window_reading_counts": "WINDOW_READING_COUNTS_SQL",
    "vitals_at_lab_time": "VITALS_AT_LAB_TIME_SQL",
    "stream_chart_ingest": "STREAM_CHART_INGEST_SQL",
    "stream_late_readings": "STREAM_LATE_READINGS_SQL",
    "stream_low_pressure_alerts": "STREAM_LOW_PRESSURE_ALERTS_SQL",
    "stream_hourly_vitals": "STREAM_HOURLY_VITALS_SQL",
    "stream_monitoring_sessions": "STREAM_MONITORING_SESSIONS_SQL",
    "stream_missing_pressure": "STREAM_MISSING_PRESSURE_SQL",
    "stream_case_detection": "STREAM_CASE_DETECTION_SQL",
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _folders(data_dir):
    names = ["sf0.001", "odd"]
    return [os.path.join(data_dir, n) for n in names if os.path.isdir(os.path.join(data_dir, n))]


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in _folders(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, duck, name):
    for folder, con in duck.items():
        df = getattr(q, name)(spark, folder)
        got = _rows(df.collect())
        reference = getattr(sql, PAIRS[name], None) or getattr(stream_sql, PAIRS[name])
        expected = _rows(con.execute(reference).fetchall())
        assert len(got) == len(expected), (folder, name)
        assert got == expected, (folder, name)
