import random
from datetime import datetime, timedelta

from cohortlens.operators.episodes import episode_spans, first_low, sustained_low_episodes

SCHEMA = "subject_id bigint, charttime timestamp_ntz, valuenum double"


def walk(readings, low=90.0, sustain=timedelta(minutes=30)):
    """The detector as a row-by-row state machine over one patient's (time, value) pairs."""
    out, run = [], None
    for t, v in sorted(readings):
        if run is None:
            if v < low:
                run = {"onset": t, "confirmed": None, "n": 1, "min": v}
        elif v > low:
            if run["confirmed"]:
                out.append((run["onset"], run["confirmed"], t, run["n"], run["min"]))
            run = None
        else:
            run["n"] += 1
            run["min"] = min(run["min"], v)
            if run["confirmed"] is None and t > run["onset"] + sustain:
                run["confirmed"] = t
    if run and run["confirmed"]:
        out.append((run["onset"], run["confirmed"], None, run["n"], run["min"]))
    return out


def random_series(rng, patients=40):
    rows, base = [], datetime(2121, 3, 1)
    for p in range(patients):
        t = base + timedelta(minutes=rng.randrange(0, 5000))
        for _ in range(rng.randrange(1, 60)):
            # steps of 0 to 3 hours, whole minutes, so ties and long gaps both occur
            t += timedelta(minutes=rng.choice([0, 0, 5, 10, 20, 30, 31, 45, 90, 180]))
            rows.append((p, t, float(rng.choice([70, 85, 89, 90, 90, 91, 95, 120]))))
    return rows


def test_matches_sequential_walk(spark):
    rng = random.Random(7)
    rows = random_series(rng)
    df = spark.createDataFrame(rows, SCHEMA)
    expected = set()
    for p in {r[0] for r in rows}:
        for onset, confirmed, end, n, lo in walk([(t, v) for q, t, v in rows if q == p]):
            expected.add((p, onset, confirmed, end, n, lo))
    got = {tuple(r) for r in episode_spans(df).collect()}
    assert got == expected
    assert {tuple(r) for r in sustained_low_episodes(df).collect()} == {e[:3] for e in expected}


def test_result_does_not_depend_on_partitioning(spark):
    rows = random_series(random.Random(11), patients=10)
    a = {tuple(r) for r in sustained_low_episodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    b = {tuple(r) for r in sustained_low_episodes(
        spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert a == b


def test_edges():
    t0 = datetime(2121, 1, 1, 10)
    def m(k):
        return t0 + timedelta(minutes=k)
    # exactly 30 minutes is not enough; 31 is
    assert walk([(m(0), 85), (m(30), 85)]) == []
    assert walk([(m(0), 85), (m(31), 90)])[0][:2] == (m(0), m(31))
    # 90 cannot start a run
    assert walk([(m(0), 90), (m(40), 85)]) == []


def test_first_low_is_strict(spark):
    t0 = datetime(2121, 1, 1, 10)
    df = spark.createDataFrame([(1, t0, 90.0), (1, t0 + timedelta(hours=1), 89.0), (2, t0, 90.0)], SCHEMA)
    assert [tuple(r) for r in first_low(df).collect()] == [(1, t0 + timedelta(hours=1))]
