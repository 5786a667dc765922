import os

from cohortlens.functions import strip_whitespace
from cohortlens.sources import csv_files, ingest


def test_table_name_for():
    assert csv_files.table_name_for("a/LAB.csv") == "LAB"
    assert csv_files.table_name_for("my-file.csv") == "file"
    assert csv_files.table_name_for("x.csv.gz") == "gz"


def _write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_code_list_handles_crlf_and_blank_lines(spark, scratch):
    path = _write(os.path.join(scratch, "list.csv"), "6\r\n51\r\n\r\n51\r\n")
    assert sorted(r[0] for r in csv_files.read_code_list(spark, path).collect()) == ["51", "6"]


def test_measurements_drop_bad_rows(spark, scratch):
    # made-up readings: bad value, NaN, empty time, impossible date, extra column
    text = ("1,211,2024-01-03 07:59:59,70\n1,211,2024-01-03 08:00:00,abc\n"
            "1,211,2024-01-03 08:00:00,NaN\n1,211,,70\n1,211,2024-02-30 00:00:00,1\n"
            "2,51,2024-01-05 10:00:00,85,extra\n")
    path = _write(os.path.join(scratch, "chart.csv"), text)
    rows = csv_files.read_measurements(spark, path).collect()
    assert [(r.patient_id, r.item_id, r.value) for r in rows] == [("1", "211", 70.0), ("2", "51", 85.0)]
    import pytest
    with pytest.raises(ValueError):
        csv_files.read_measurements(spark, path, strict=True)


def test_diagnosis_codes_stay_text(spark, scratch):
    path = _write(os.path.join(scratch, "dx.csv"), "1,042\n2,V5865\n3,\n")
    assert [tuple(r) for r in csv_files.read_diagnosis_codes(spark, path).collect()] == \
        [("1", "042"), ("2", "V5865")]


def test_csv_table_registers_view(spark, scratch):
    path = _write(os.path.join(scratch, "LAB.csv"), "SUBJECT_ID,ITEMID\n7,0042\n")
    csv_files.read_csv_table(spark, path)
    assert spark.sql("SELECT ITEMID FROM LAB").collect()[0][0] == "0042"


def test_header_extracts(spark, scratch):
    # made-up raw rows in the header layout: an empty value, an empty time, a junk number
    chart = _write(os.path.join(scratch, "CHART.csv"),
                   "ROW_ID,SUBJECT_ID,ITEMID,CHARTTIME,VALUENUM\n1,7,211,2024-01-03 07:59:59,70\n"
                   "2,7,211,2024-01-03 08:00:00,\n3,8,51,,85\n4,8,51,2024-01-03 08:00:00,x\n")
    csv_files.read_csv_table(spark, chart, "chart_raw")
    rows = csv_files.extract_measurements(spark, "chart_raw", require_item_and_time=False).collect()
    assert [(r.patient_id, r.value) for r in rows] == [("7", 70.0)]
    dx = _write(os.path.join(scratch, "DX.csv"), "SUBJECT_ID,ICD9_CODE\n1,042\n2,\n")
    csv_files.read_csv_table(spark, dx, "dx_raw")
    assert [tuple(r) for r in csv_files.extract_diagnoses(spark, "dx_raw").collect()] == [("1", "042")]


def test_large_tables_are_dealt_out_before_copies_collapse(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).selectExpr("id % 1000 row_id", "id % 1000 valuenum")
    single = ingest.collapse_copies(ingest.spread(rows, 2000, "row_id"))
    assert single.rdd.getNumPartitions() == 20 and single.count() == 1000
    assert ingest.spread(rows, 100, "row_id") is rows


def test_all_white_space_is_trimmed_without_searching_for_a_pattern(spark, capsys):
    cells = spark.createDataFrame([(" \t\r\n\x0b\f1 2\r\n ",), (" 3",), ("  ",), (None,)], "cell string")
    found = cells.select(strip_whitespace("cell").alias("cell"))
    assert [r.cell for r in found.collect()] == ["1 2", " 3", "", None]
    spark.range(1).selectExpr("string(id) cell").select(strip_whitespace("cell")).explain()
    assert "regexp" not in capsys.readouterr().out
