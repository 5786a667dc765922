import base64
import gzip
import hashlib
import io

from pyspark.sql import functions as F

from cohortlens.llm.warc import _open, archive_and_list, format_record, read_archives, read_records, write_pages

SCHEMA = "page_id long, url string, html string, sha1 string"


def pages(spark):
    rows = [(i, f"http://made-up.example/{i}", f"<p>page {i % 7} é</p>\r\n\r\nWARC/1.1\r\n" * (i % 7), "x") for i in range(60)]
    rows += [(100, None, None, None), (101, "http://a.example/\r\nWARC-Type: other", "", "y"), (102, "u", "z" * 3_000_000, None)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(4)


def expected(rows, least):
    payload = {r[0]: (r[2] or "").encode() for r in rows}
    result = {}
    for page_id, data in payload.items():
        same = max(i for i, d in payload.items() if d == data)
        revisit = len(data) >= least and same != page_id
        result[page_id] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                           "revisit" if revisit else "response", same if revisit else None)
    return result


def test_listing_equals_plain_python(spark):
    rows, df = pages(spark)
    for least in (0, 30):
        found = archive_and_list(df, least).collect()
        assert {r.page_id: tuple(r)[1:] for r in found} == expected(rows, least)
        assert len(found) == len(rows)


def test_payloads_come_back_and_filters_reach_the_reader(spark, tmp_path):
    rows, df = pages(spark)
    write_pages(df, str(tmp_path / "a"))
    responses = read_archives(spark, str(tmp_path / "a")).where("record_type = 'response'")
    assert "Filter" not in responses._jdf.queryExecution().executedPlan().toString().split("BatchScan")[0]
    kinds = expected(rows, 0)
    assert {r.record_id: r.payload for r in responses.collect()} == {
        f"<urn:page:{r[0]}>": r[2] or "" for r in rows if kinds[r[0]][2] == "response"}
    one = read_archives(spark, str(tmp_path / "a"), ("target_uri", "record_type")).where(
        F.col("target_uri").startswith("http://a.example"))
    assert [tuple(r) for r in one.collect()] == [("response", "http://a.example/%0D%0AWARC-Type: other")]


def test_compressed_files_of_others(spark, tmp_path):
    row = dict(record_id="<a>", record_type="response", target_uri="u", record_date="2024-01-01T00:00:00Z",
               refers_to=None, payload_digest=None, payload="some text", payload_bytes=None)
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    with open(tmp_path / "b.warc.gz", "wb") as file:
        for record in (info, format_record(row), format_record(row | {"payload": None, "record_id": "<b>"})):
            file.write(gzip.compress(record))
    found = read_archives(spark, str(tmp_path)).select("record_type", "payload_bytes", "payload").collect()
    assert [tuple(r) for r in found] == [("warcinfo", 5, "abcde"), ("response", 9, "some text"), ("response", 0, "")]


def test_skipped_payloads_are_not_read():
    row = dict.fromkeys(["record_id", "target_uri", "record_date", "refers_to", "payload_digest", "payload_bytes"])
    data = format_record(row | {"record_type": "response", "payload": "p" * 1_000_000}) * 3
    stream = io.BytesIO(data)
    read = stream.read
    stream.read = lambda *a: (_ for _ in ()).throw(AssertionError("read a payload"))
    assert list(read_records(stream, [], ["record_type"])) == [("response",)] * 3
    assert read() == b""


def test_empty_table(spark):
    assert archive_and_list(spark.createDataFrame([], SCHEMA)).collect() == []


def test_wrong_and_malformed_lengths():
    def record(outer, inner, body=b"twelve bytes"):
        http = b"HTTP/1.1 200 OK\r\nContent-Length: " + inner + b"\r\n\r\n" + body
        head = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: "
        return head + (outer or str(len(http)).encode()) + b"\r\n\r\n" + http + b"\r\n\r\n"

    data = b"".join(record(b"", inner) for inner in (b"12", b"12, 12", b"5", b"", b"many", b"-3")) + record(b"51, 51", b"12")
    found = list(read_records(io.BytesIO(data), [], ["payload_bytes", "payload"]))
    assert found[:6] == [(12, "twelve bytes")] * 6 and len(found) == 7 and found[6][1].startswith("twelve")


def test_paths_of_object_stores():
    assert _open("file:///tmp/x")[1] == _open("/tmp/x")[1] == "/tmp/x"
    assert _open("s3a://bucket/folder?region=eu-west-1")[1] == "bucket/folder"
