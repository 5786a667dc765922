import os

import pytest

from cohortlens.functions import parse_decimal_text, parse_timestamp_text
from cohortlens.operators import concepts
from cohortlens.sources.tables import read_table

GROUPS = {
    "5712": "liver_disease",
    "V5865": "immunocompromised", "V580": "immunocompromised", "V581": "immunocompromised",
    "042": "immunocompromised", "2080": "immunocompromised", "20280": "immunocompromised",
    "20000": "hematologic_malignancy", "20410": "hematologic_malignancy",
    "20800": "hematologic_malignancy",
    "4280": "heart_failure", "42822": "heart_failure",
    "5856": "organ_insufficiency", "51883": "organ_insufficiency",
    "25000": "diabetes", "25001": "diabetes",
    "99590": "99590", "99591": "99591", "99592": "99592", "99593": "99593", "99594": "99594",
    "78552": "78552",
    "1400": "solid_tumor", "1659": "solid_tumor", "1749": "solid_tumor", "1790": "solid_tumor",
    "1991": "solid_tumor",
}
# Codes no rule matches, including odd stored forms.
UNMATCHED = ["1399", "1690", "1760", "V5811", "E8790", "4019", "0389", "1.5", "v5865",
             " 4280", "785.52", "V58", "?", "", "ICD9:4280"]


@pytest.fixture(scope="module")
def rules(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "dx_rules")


def test_grouping_and_selection_agree(spark, rules):
    codes = list(GROUPS) + UNMATCHED
    dx = spark.createDataFrame([(i, i, c) for i, c in enumerate(codes)],
                               "row_id bigint, subject_id bigint, icd9_code string")
    grouped = {r["icd9_code"]: r["group_name"] for r in concepts.group_diagnoses(dx, rules).collect()}
    assert grouped == GROUPS
    selected = {r["icd9_code"] for r in concepts.select_diagnoses(dx, rules).collect()}
    assert selected == set(GROUPS)
    unmatched = {r["icd9_code"] for r in concepts.unmatched_diagnosis_codes(dx, rules).collect()}
    assert unmatched == set(UNMATCHED)


def test_allow_list_lines_are_cleaned(spark):
    # made-up raw lines: CRLF endings, a leading space, a repeat and a blank last line
    lines = [("chart", 1, "3021\r"), ("chart", 2, " 3050\r"), ("chart", 3, "3021\r"),
             ("chart", 4, ""), ("lab", 1, "5803")]
    df = spark.createDataFrame(lines, "list_name string, line_no int, line string")
    got = sorted(tuple(r) for r in concepts.allow_list_codes(df).collect())
    assert got == [("chart", "3021"), ("chart", "3050"), ("lab", "5803")]


def test_text_parsing(spark):
    values = ["2.410E+01", " 7 ", "-3.5", ".5", "1,5", "NaN", "nan", ">100", "＜0.1", "", None,
              "1e999", "abc"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal_text("v")).collect()]
    assert got == [24.1, 7.0, -3.5, 0.5] + [None] * 9
    times = ["2121-02-03 04:05:06", "2121-02-03 04:05:06 ", "2121-02-30 00:00:00",
             "2121-02-03T04:05:06", "", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(parse_timestamp_text("t")).collect()]
    assert got[0] == got[1] and got[0] is not None and got[2:] == [None] * 4


def test_join_path_for_large_rule_tables_agrees(spark, rules):
    codes = list(GROUPS) + UNMATCHED
    dx = spark.createDataFrame([(i, i, c) for i, c in enumerate(codes)],
                               "row_id bigint, subject_id bigint, icd9_code string")
    by_joins = {r["icd9_code"]: r["group_name"] for r in concepts._group_by_joins(dx, rules).collect()}
    assert by_joins == GROUPS
