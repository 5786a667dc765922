"""Streaming jobs fed one file per micro-batch, stopped halfway and restarted from their
checkpoints, must end equal to the whole-table result."""

import math
import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortlens.sources.tables import ClinicalTables
from cohortlens.streaming import stream_sql
from cohortlens.streaming.jobs import (CaseDetection, HourlyVitals, LateReadings, LowPressureAlerts, MissingPressure,
                                       MonitoringSessions, ingest_stream)
from cohortlens.plans.study import Study
from cohortlens.config import CORRECTED

FILES = 8


def _deliveries(tables_dir, folder):
    """Write the delivered readings as FILES files in order of storetime, then row_id; file times
    increase so the source sees that order. Readings without a storetime come in the first file
    and second copies of a reading in the last one."""
    table = pq.read_table(os.path.join(tables_dir, "chartevents.parquet"))
    order = pc.sort_indices(table, sort_keys=[("storetime", "ascending"), ("row_id", "ascending")],
                            null_placement="at_start")
    table = table.take(order)
    seen, copy = set(), []
    for row_id in table["row_id"].to_pylist():
        copy.append(row_id in seen)
        seen.add(row_id)
    assert any(copy) and table["storetime"].null_count
    table = pa.concat_tables([table.filter(pc.invert(pa.array(copy))), table.filter(pa.array(copy))])
    size = math.ceil(table.num_rows / FILES)
    paths = []
    for i in range(FILES):
        path = os.path.join(folder, f"delivery-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def setup(spark, data_dir, tmp_path_factory):
    tables_dir = os.path.join(data_dir, "sf0.001")
    staged = str(tmp_path_factory.mktemp("staged"))
    paths = _deliveries(tables_dir, staged)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["chartevents", "labevents", "diagnoses_icd", "d_items", "allow_lists", "dx_rules"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return tables_dir, paths, con


def _rows(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _run_in_two_parts(make_job, paths, source):
    os.makedirs(source)
    half = len(paths) // 2
    for i, p in enumerate(paths):
        if i == half:
            make_job().run(source, files_per_batch=1)  # stop here, restart below
        os.link(p, os.path.join(source, os.path.basename(p)))
        t = os.stat(p).st_mtime
        os.utime(os.path.join(source, os.path.basename(p)), (t, t))
    job = make_job()
    job.run(source, files_per_batch=1)
    job.finish()
    with pytest.raises(ValueError, match="finished"):
        make_job().run(source)
    return job.result()


@pytest.mark.parametrize("name", ["late", "alerts", "hourly", "cases", "sessions", "pressure"])
def test_restarted_stream_equals_whole_table(spark, setup, tmp_path, name):
    tables_dir, paths, con = setup
    out = str(tmp_path / "out")
    d_items = ClinicalTables.read(spark, tables_dir).d_items
    makers = {
        "late": (lambda: LateReadings(spark, out), stream_sql.STREAM_LATE_READINGS_SQL),
        "alerts": (lambda: LowPressureAlerts(spark, out, d_items), stream_sql.STREAM_LOW_PRESSURE_ALERTS_SQL),
        "hourly": (lambda: HourlyVitals(spark, out, d_items), stream_sql.STREAM_HOURLY_VITALS_SQL),
        "cases": (lambda: CaseDetection(spark, out, d_items,
                                        Study.read(spark, tables_dir, CORRECTED).sepsis_codes()),
                  stream_sql.STREAM_CASE_DETECTION_SQL),
        "sessions": (lambda: MonitoringSessions(spark, out), stream_sql.STREAM_MONITORING_SESSIONS_SQL),
        "pressure": (lambda: MissingPressure(spark, out, d_items), stream_sql.STREAM_MISSING_PRESSURE_SQL),
    }
    make, sql = makers[name]
    got = _run_in_two_parts(make, paths, str(tmp_path / "source")).collect()
    assert _rows(got) == _rows(con.execute(sql).fetchall())
    # Only jobs that count or report single readings have to remember every row_id.
    assert os.path.exists(os.path.join(out, "_checkpoint", "state")) == (name in ("late", "sessions"))


def test_restarted_ingest_writes_each_row_once(spark, setup, tmp_path):
    tables_dir, paths, con = setup
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    os.makedirs(source)
    for i, p in enumerate(paths):
        if i == len(paths) // 2:
            ingest_stream(spark, source, out, files_per_batch=1)
        os.link(p, os.path.join(source, os.path.basename(p)))
    got = ingest_stream(spark, source, out, files_per_batch=1).collect()
    assert _rows(got) == _rows(con.execute(stream_sql.STREAM_CHART_INGEST_SQL).fetchall())
