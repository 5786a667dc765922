"""Diagnosis rules mean the same whether they become one expression or joins."""

import pytest

from cohortlens.operators import concepts

RULES = [(1, 1, "a", "exact", "042", None), (2, 2, "b", "range", "500", "400"), (3, 3, "c", "range", "401", "405"),
         (4, 4, "d", "prefix", "V5", None), (5, 9, "rest", "prefix", "", None)]
SCHEMA = "rule_id int, priority int, group_name string, kind string, code_from string, code_to string"


@pytest.mark.parametrize("rules", [RULES, RULES[:-1]])
def test_joins_and_expression_agree(spark, rules, monkeypatch):
    codes = ["042", "0420", "4019", "450", "V58", "", None, "x"]
    rows = spark.createDataFrame([(i, 1, c) for i, c in enumerate(codes)], "row_id long, subject_id long, icd9_code string")
    table = spark.createDataFrame(rules, SCHEMA)
    found = []
    for limit in (5000, 0):
        monkeypatch.setattr(concepts, "MAX_LITERAL_ENTRIES", limit)
        found.append(sorted((r.row_id, r.group_name) for r in concepts.group_diagnoses(rows, table).collect()))
    assert found[0] == found[1]


@pytest.mark.parametrize("limit", [5000, 0])
def test_unknown_kinds_are_refused(spark, limit, monkeypatch):
    monkeypatch.setattr(concepts, "MAX_LITERAL_ENTRIES", limit)
    rows = spark.createDataFrame([(1, 1, "042")], "row_id long, subject_id long, icd9_code string")
    with pytest.raises(ValueError, match="unknown diagnosis rule kind"):
        concepts.group_diagnoses(rows, spark.createDataFrame([(1, 1, "a", "regex", "x", None)], SCHEMA)).collect()
