"""A small cohort written for these tests: seven made-up patients whose readings sit on the
edges of every rule (window ends, exactly 90, exactly 30 minutes, urine items missing from
the allow-list, diagnoses only, nothing recognised). The fixed code tables (items, lists,
rules) are the shipped ones."""

from datetime import datetime

from cohortlens.sources.tables import ClinicalTables, read_table

# Items of the shipped dictionary used below.
HR, SBP_ART, SBP_NI, SBP_MAN = 3010, 3021, 3022, 3140
URINE_LISTED, URINE_UNLISTED, UNKNOWN_ITEM = 4101, 4105, 9999
BUN, LACTATE, CREATININE = 6006, 7003, 5912

CHART = [
    # patient, item, time, value
    (1, HR, "2024-01-03 07:59:59", 70.0),
    (1, HR, "2024-01-03 08:00:00", 80.0),
    (1, HR, "2024-01-04 14:00:00", 100.0),
    (1, HR, "2024-01-04 14:00:01", 130.0),
    (1, SBP_ART, "2024-01-05 12:00:00", 85.0),
    (2, SBP_ART, "2024-01-05 10:00:00", 85.0),
    (2, SBP_NI, "2024-01-05 10:20:00", 90.0),
    (2, SBP_ART, "2024-01-05 10:31:00", 90.0),
    (3, SBP_MAN, "2024-01-05 10:00:00", 85.0),
    (3, SBP_MAN, "2024-01-05 10:30:00", 80.0),
    (3, SBP_MAN, "2024-01-05 10:40:00", 95.0),
    (3, SBP_MAN, "2024-01-05 10:50:00", 90.0),
    (3, SBP_MAN, "2024-01-05 11:30:00", 88.0),
    (4, SBP_ART, "2024-01-05 10:00:00", 80.0),
    (4, URINE_LISTED, "2024-01-05 10:30:00", 200.0),
    (4, SBP_ART, "2024-01-05 11:00:00", 80.0),
    (4, URINE_UNLISTED, "2024-01-05 12:00:00", 100.0),
    (6, UNKNOWN_ITEM, "2024-01-05 10:00:00", 1.0),
]

LABS = [
    (1, BUN, "2024-01-04 00:00:00", "20"),
    (1, BUN, "2024-01-06 00:00:00", "40"),
    (6, LACTATE, "2024-01-05 10:00:00", "1"),
    (7, CREATININE, "2024-01-05 00:00:00", "2"),
]

DIAGNOSES = [(1, "78552"), (1, "25000"), (1, "25001"), (2, "99592"), (3, "99592"),
             (4, "42822"), (5, "2080"), (5, "5712"), (6, "4019"), (7, "78552")]

# Expected labelled features: patient -> (label, {feature: value}).
LITERAL = {
    1: (1, {"78552": 1.0, "bun": 30.0, "diabetes": 2.0, "heart_rate": 90.0}),
    2: (0, {"99592": 1.0, "sbp": 265.0 / 3}),
    3: (0, {"99592": 1.0, "sbp": 87.6}),
    4: (0, {"heart_failure": 1.0, "sbp": 80.0}),
    5: (0, {"immunocompromised": 1.0, "liver_disease": 1.0}),
    7: (1, {"78552": 1.0, "creatinine": 2.0}),
}
CORRECTED = {
    1: (1, {"bun": 20.0, "diabetes": 2.0, "heart_rate": 90.0}),
    2: (1, {}),
    3: (0, {"sbp": 87.6}),
    4: (0, {"heart_failure": 1.0, "sbp": 80.0, "urine_output": 150.0}),
    5: (0, {"immunocompromised": 1.0, "liver_disease": 1.0}),
    7: (1, {}),
}
LITERAL_INDEX = {1: "2024-01-04 14:00:00", 2: "2024-01-05 10:31:00", 3: "2024-01-05 11:30:00",
                 4: "2024-01-05 11:00:00", 7: "2024-01-04 02:00:00"}
CORRECTED_INDEX = {1: "2024-01-04 14:00:00", 2: "2024-01-04 12:00:00", 3: "2024-01-05 11:30:00",
                   4: "2024-01-05 12:00:00", 7: "2024-01-04 02:00:00"}
EPISODES = {(2, "2024-01-05 10:00:00", "2024-01-05 10:31:00"),
            (4, "2024-01-05 10:00:00", "2024-01-05 11:00:00")}


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def golden_tables(spark, code_dir: str, copies: bool = True) -> ClinicalTables:
    """The cohort as source tables. Each reading is also delivered a second time under the
    same row_id when ``copies`` is set, which must not change any result."""
    chart_rows = []
    for i, (p, item, t, v) in enumerate(CHART):
        chart_rows.append((1000 + i, p, None, None, item, ts(t), ts(t), str(v), v, None, 0))
    lab_rows = [(2000 + i, p, None, item, t, v, v, None, None) for i, (p, item, t, v) in enumerate(LABS)]
    if copies:
        chart_rows += chart_rows[:5]
        lab_rows += lab_rows[:2]
    dx_rows = [(3000 + i, p, None, 1, code) for i, (p, code) in enumerate(DIAGNOSES)]
    chart = spark.createDataFrame(
        chart_rows, "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
                    "itemid bigint, charttime timestamp_ntz, storetime timestamp_ntz, value string, "
                    "valuenum double, valueuom string, error tinyint")
    labs = spark.createDataFrame(
        lab_rows, "row_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, "
                  "charttime string, value string, valuenum string, valueuom string, flag string")
    dx = spark.createDataFrame(
        dx_rows, "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string")
    return ClinicalTables(spark, None, chartevents=chart, labevents=labs, diagnoses_icd=dx,
                          d_items=read_table(spark, code_dir, "d_items"),
                          allow_lists=read_table(spark, code_dir, "allow_lists"),
                          dx_rules=read_table(spark, code_dir, "dx_rules"))
