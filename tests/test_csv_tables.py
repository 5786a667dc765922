"""Source tables from small hand-written CSV files."""

import datetime as dt

import pytest

from cohortlens.sources import csv_tables


def _file(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes(text.encode())
    return str(path)


def test_narrow_files(spark, tmp_path):
    # Made-up lines: equal ones, a further field, a bad time, a junk number, no patient.
    chart = _file(tmp_path, "chart.csv", "7,211,2121-01-03 07:59:59,70.5\n7,211,2121-01-03 07:59:59,70.5\n"
                                         "8,51,2121-02-30 00:00:00,85,more\n8,51,2121-01-03 08:00:00,70d\nx,51,,1\n")
    rows = csv_tables.read_narrow_file(spark, chart, "chartevents")
    at = dt.datetime(2121, 1, 3, 7, 59, 59)
    got = [(r.subject_id, r.itemid, r.charttime, r.valuenum) for r in rows.orderBy("row_id").collect()]
    assert got == [(7, 211, at, 70.5), (7, 211, at, 70.5), (8, 51, None, 85.0), (8, 51, at.replace(hour=8, minute=0, second=0), None)]
    assert rows.select("row_id").distinct().count() == 4
    codes = _file(tmp_path, "codes.csv", '1,042\n2," V5865"\n3,\n')
    assert [r.icd9_code for r in csv_tables.read_narrow_file(spark, codes, "diagnoses_icd").collect()] == ["042", " V5865", None]


def test_exports_are_read_by_column_name(spark, tmp_path):
    # Made-up export with a note that holds a comma, quotes and a line break.
    path = _file(tmp_path, "chart.csv", 'VALUENUM,NOTE,Itemid,CHARTTIME,SUBJECT_ID,ROW_ID\n'
                                        '70,"said ""fine"",\nslept",211,2121-01-03 08:00:00,7,1\nNaN,,211,,7,2\n')
    rows = csv_tables.read_export(spark, path, "chartevents").orderBy("row_id").collect()
    assert [(r.row_id, r.subject_id, r.hadm_id, r.itemid, r.valuenum) for r in rows] == [(1, 7, None, 211, 70.0), (2, 7, None, 211, None)]
    with pytest.raises(ValueError, match="charttime"):
        csv_tables.read_export(spark, _file(tmp_path, "short.csv", "ROW_ID,SUBJECT_ID,ITEMID,VALUENUM\n1,7,211,70\n"), "chartevents")
