"""Controls for each case that were still monitored as long after their first reading.

A control's record is cut into cells of one window's length, counted from its first reading. A
time in a cell has a reading in the window before it if it is not before the cell's first reading
or at most a window after the last reading of the cell before. So two numbers per cell decide,
however many readings there are.

Patients stand on a circle, in the order of a hash. In its cell, a case looks at its own block of
the circle and the next one; a case that finds too few controls looks again in wider blocks, until
they make up the whole circle. So cases are compared with few controls each, not with all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import split_bucket
from cohortlens.operators import lookup
from cohortlens.storage import materialize

#: Controls in a block at first, on average, and how many times wider blocks are at each new look.
BLOCK_CONTROLS, WIDER = 32, 8


def _elapsed(later: str):
    return F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col(later))


def monitored_cells(readings: DataFrame, patients: DataFrame, window_hours: int) -> DataFrame:
    """(subject_id, first_ts, length, cell, since, until) of ``patients`` (subject_id, first_ts,
    last_ts): in the cell, a time has a reading in the window before it from ``since`` on and up to
    ``until``. Both and the record's ``length`` are microseconds after the first reading."""
    size = window_hours * 3_600_000_000
    if patients.count() <= lookup.MAX_BROADCAST_ROWS:
        patients = F.broadcast(patients)
    own = readings.select("subject_id", "charttime").join(patients, "subject_id") \
        .select("subject_id", "first_ts", _elapsed("last_ts").alias("length"), _elapsed("charttime").alias("at")) \
        .groupBy("subject_id", "first_ts", "length", F.expr(f"at div {size}").alias("own_cell")) \
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    none = F.lit(None).cast("long")
    both = F.array(F.struct(F.col("own_cell").alias("cell"), F.col("first").alias("since"), none.alias("until")),
                   F.struct((F.col("own_cell") + 1).alias("cell"), none.alias("since"), (F.col("last") + size).alias("until")))
    return own.select("subject_id", "first_ts", "length", F.inline(both)).where(F.col("cell") * size <= F.col("length")) \
        .groupBy("subject_id", "first_ts", "length", "cell").agg(F.min("since").alias("since"), F.max("until").alias("until"))


def matched_sets(labels: DataFrame, index_times: DataFrame, readings: DataFrame, n_controls: int = 4,
                 window_hours: int = 30, seed: str = "42") -> DataFrame:
    """Each case with up to ``n_controls`` controls: case_id, subject_id, label and index_ts, the
    case itself included.

    A case takes part if it has an index time that is not before its first reading. A control's
    index time is as long after its own first reading. It must not be after the control's last
    reading, and the ``window_hours`` up to it must hold a reading. Of such controls a case gets the
    next ones in the order of a hash of subject_id and ``seed``, going on from the start at the
    end; a control may serve several cases."""
    spans = readings.groupBy("subject_id").agg(F.min("charttime").alias("first_ts"), F.max("charttime").alias("last_ts"))
    patients = materialize(labels.select("subject_id", "label").join(spans, "subject_id"), "record-spans")
    place = split_bucket(seed, "subject_id")
    cases = materialize(
        patients.where("label = 1").join(index_times.select("subject_id", "index_ts"), "subject_id").where("index_ts >= first_ts")
        .select(F.col("subject_id").alias("case_id"), "index_ts", (F.col("index_ts") - F.col("first_ts")).alias("elapsed"),
                _elapsed("index_ts").alias("at"), place.alias("case_place"))
        .withColumn("cell", F.expr(f"at div {window_hours * 3_600_000_000}")), "matched-cases")
    controls = patients.where("label = 0").select("subject_id", "first_ts", "last_ts")
    cells = materialize(monitored_cells(readings, controls, window_hours).withColumn("place", place), "monitored-cells")
    sizes = materialize(cells.groupBy("cell").agg(F.count("*").alias("size")), "cell-sizes")

    sets = cases.select("case_id", F.col("case_id").alias("subject_id"), F.lit(1).alias("label"), "index_ts")
    waiting, per_block = cases, BLOCK_CONTROLS
    by_place = Window.partitionBy("case_id").orderBy("behind", "place", "subject_id")
    while not waiting.isEmpty():
        blocks = sizes.select("cell", F.ceil(F.col("size") / per_block).alias("blocks"))
        block = lambda c: F.shiftright(F.col(c) * F.col("blocks"), 32)
        looking = waiting.join(blocks, "cell").withColumn("case_block", block("case_place"))
        near = looking.withColumn("block", F.explode(F.array_distinct(F.array(
            "case_block", F.pmod(F.col("case_block") + 1, F.col("blocks"))))))
        # Controls behind the case in its own block come last on the circle.
        behind = F.struct("place", "subject_id") < F.struct("case_place", "case_id")
        found = near.join(cells.join(blocks, "cell").withColumn("block", block("place")).drop("blocks"), ["cell", "block"]) \
            .where("at <= length and (at >= since or at <= until)").withColumn("behind", behind) \
            .where("blocks <= 2 or block <> case_block or not behind") \
            .withColumn("rank", F.row_number().over(by_place)).where(F.col("rank") <= n_controls)
        found = materialize(found.select("case_id", "subject_id", F.lit(0).alias("label"), (F.col("first_ts") + F.col("elapsed"))
                                         .alias("index_ts"), "rank", (F.col("blocks") <= 2).alias("all_seen")), "found-controls")
        full = found.where(F.col("rank") == n_controls).select("case_id")
        sets = sets.unionByName(found.where("all_seen").unionByName(found.where("not all_seen").join(full, "case_id", "left_semi"))
                                .select(*sets.columns))
        waiting = materialize(looking.where("blocks > 2").join(full, "case_id", "left_anti").select(*cases.columns), "waiting-cases")
        per_block *= WIDER
    return sets
